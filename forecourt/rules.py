"""Cleaning rules: lookup tables, bands, prefixes and the two rule profiles.

The ``sql`` profile reproduces the SQL cleaning script, whose tables feed the marts; the
``python`` profile reproduces the alternative pandas cleaning script.
"""

from __future__ import annotations

from dataclasses import dataclass

# Canonical city spellings for the SQL rules, keyed by the upper-cased value.
CITY_CANON = {
    "JAKARTA PUSAT": "Jakarta Pusat",
    "JAKARTA UTARA": "Jakarta Utara",
    "JAKARTA SELATAN": "Jakarta Selatan",
    "JAKARTA BARAT": "Jakarta Barat",
    "JAKARTA TIMUR": "Jakarta Timur",
    "TANGERANG SELATAN": "Tangerang Selatan",
}

# Canonical province spellings for the SQL rules, keyed by the upper-cased value.
PROVINCE_CANON = {
    "DKI JAKARTA": "DKI Jakarta",
    "JAWA BARAT": "Jawa Barat",
    "JAWA TENGAH": "Jawa Tengah",
    "JAWA TIMUR": "Jawa Timur",
}

# Legal-form prefixes that mark a company name (each must be followed by a space).
COMPANY_PREFIXES_SQL = ("PT", "CV", "UD")
COMPANY_PREFIXES_PYTHON = ("PT", "CV", "UD", "KOPERASI", "YAYASAN")

# Date-of-birth text that stands for "unknown" and becomes null before parsing.
DOB_SENTINELS = ("1900-01-01",)

# Price classes as (lower bound inclusive, label), highest first; anything else is UNKNOWN.
PRICE_BANDS = ((400_000_000, "HIGH"), (250_000_000, "MEDIUM"), (100_000_000, "LOW"))
PRICE_BAND_DEFAULT = "UNKNOWN"

# Service priority from the visit count: above 10 is HIGH, 5 to 10 is MED, else LOW.
PRIORITY_BANDS = ((11, "HIGH"), (5, "MED"))
PRIORITY_BAND_DEFAULT = "LOW"

# Thousands separators removed from a price before it is read as a whole number.
GROUP_CHARS_SQL = "."
GROUP_CHARS_PYTHON = ".,"

# Field values the address loader reads as missing.
ADDRESS_NULL_TOKENS = ("", "NA", "NULL", "n/a")

# Columns every landed address file must have, in report order.
REQUIRED_ADDRESS_COLUMNS = ("id", "customer_id", "address", "city", "province", "created_at")

# Landed daily address exports are named like this (checked on the base name, case-sensitive).
ADDRESS_FILE_PATTERN = r"^customer_address_.*\.csv\z"
ADDRESS_FILE_PREFIX = "customer_address_"

# Keys that make sales "the same sale entered twice".
DUPLICATE_KEYS = ("customer_id", "model", "invoice_date")

# Label for activity rows whose customer has no address parts, when asked for.
NO_ADDRESS_LABEL = "No address on file"

# Service type codes the source system knows.
SERVICE_TYPES = ("BP", "PM", "GR")


@dataclass(frozen=True)
class Profile:
    """One set of cleaning rules."""

    name: str
    company_prefixes: tuple[str, ...]
    group_chars: str
    lenient_dates: bool
    orphan_fan_out: bool


SQL = Profile("sql", COMPANY_PREFIXES_SQL, GROUP_CHARS_SQL, lenient_dates=False, orphan_fan_out=True)
PYTHON = Profile("python", COMPANY_PREFIXES_PYTHON, GROUP_CHARS_PYTHON, lenient_dates=True,
                 orphan_fan_out=False)
PROFILES = {"sql": SQL, "python": PYTHON}


def profile(name: str | Profile) -> Profile:
    """Resolve a profile by name."""
    if isinstance(name, Profile):
        return name
    try:
        return PROFILES[name]
    except KeyError:
        raise ValueError(f"unknown profile {name!r}; expected one of {sorted(PROFILES)}") from None
