"""forecourt: Spark jobs that turn a vehicle dealer's raw operational data into report tables.

The library lands daily customer-address CSV exports with lineage and safe reruns, cleans
the customer, sales, after-sales and address tables under two rule profiles, flags
duplicate and orphaned records, and builds a monthly sales mart and a yearly after-sales
activity mart together with data-quality reports.

Every operator is a plain function over ``Column`` or ``DataFrame``; only
:mod:`forecourt.sources` and :mod:`forecourt.plans` touch storage.
"""

__version__ = "0.1.0"
