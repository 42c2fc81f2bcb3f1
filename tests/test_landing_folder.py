"""Exports landed as files in branch folders go through the same rules as landed-file rows."""

import datetime as dt
import os
import tempfile

from forecourt.plans.ingest import ingest_addresses
from forecourt.sources.landing import read_landing_folder
from forecourt.streaming.ingest import ingest_new_files

from seed import landed

NOW = dt.datetime(2026, 7, 1)
# Made-up exports for the test, one with a quoted line break and CRLF endings.
FILES = {
    "branch_a/customer_address_20260101.csv": 'id,customer_id,address,city,province,created_at\r\n'
                                              '1,1,"Jl. A,\r\nBlok 2",bekasi,JAWA BARAT,2026-01-01 10:00:00\r\n',
    "branch_b/customer_address_20260101.csv": "id,customer_id,address,city,province,created_at\n2,2,b,c,d,\n",
    "branch_b/readme.txt": "not an export\n",
}


def write_tree(root, files):
    for rel, body in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write(body)


def test_folder_matches_table_form(spark, warehouse):
    root = tempfile.mkdtemp(prefix="landing-")
    write_tree(root, FILES)
    files = read_landing_folder(spark, root)
    assert sorted(r.file_path for r in files.collect()) == sorted(FILES)
    from_folder = ingest_addresses(warehouse, files, now=NOW).appended
    expected = ingest_addresses(type(warehouse).scratch(spark), landed(spark, list(FILES.items())),
                                now=NOW).appended
    assert sorted(map(tuple, from_folder.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    assert {r.address for r in from_folder.collect()} == {"Jl. A,\r\nBlok 2", "b"}


def test_folder_stream_loads_each_file_once(spark, warehouse):
    root = tempfile.mkdtemp(prefix="landing-")
    progress = tempfile.mkdtemp(prefix="progress-")
    write_tree(root, {k: v for k, v in FILES.items() if "branch_a" in k})
    ingest_new_files(warehouse, root, progress, clock=NOW, csv_folder=True)
    write_tree(root, {k: v for k, v in FILES.items() if "branch_b" in k})
    ingest_new_files(warehouse, root, progress, clock=NOW, csv_folder=True)
    ingest_new_files(warehouse, root, progress, clock=NOW, csv_folder=True)
    assert sorted(r.id for r in warehouse.read("customer_addresses_raw").collect()) == [1, 2]
