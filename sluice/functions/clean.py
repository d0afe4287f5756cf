"""Column expressions of the cleaning rules.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "n/a"

# Code -> label tables of the clean load.  Codes are matched after trimming
# spaces and upper-casing; anything else becomes 'n/a'.
MARITAL_STATUS_LABELS = {"S": "Single", "M": "Married"}
CRM_GENDER_LABELS = {"F": "Female", "M": "Male"}
PRODUCT_LINE_LABELS = {"M": "Mountain", "R": "Road", "S": "other Sales", "T": "Touring"}
ERP_GENDER_LABELS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Country codes written out; other values are kept as delivered.
COUNTRY_CODE_NAMES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Default reference date of rules that compare with "today".
DEFAULT_AS_OF = dt.date(2026, 1, 1)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and carriage returns stay."""
    return F.trim(col(c))


def strip_cr(c: Column | str) -> Column:
    """Remove every carriage return."""
    return F.translate(col(c), "\r", "")


def decode(code: Column | str, labels: dict[str, str], default: str = NA) -> Column:
    """Label of a code matched case- and padding-insensitively; ``default`` otherwise (null included)."""
    key = F.upper(trim_spaces(code))
    out = None
    for raw, label in labels.items():
        out = F.when(key == raw, label) if out is None else out.when(key == raw, label)
    return out.otherwise(default)


def marital_status_label(c: Column | str) -> Column:
    return decode(c, MARITAL_STATUS_LABELS)


def crm_gender_label(c: Column | str) -> Column:
    return decode(c, CRM_GENDER_LABELS)


def product_line_label(c: Column | str) -> Column:
    return decode(c, PRODUCT_LINE_LABELS)


def erp_gender_label(c: Column | str) -> Column:
    return decode(strip_cr(c), ERP_GENDER_LABELS)


def country_name(c: Column | str) -> Column:
    """Country codes written out; null gives 'n/a'; other values trimmed and kept (blank gives '')."""
    v = trim_spaces(strip_cr(c))
    up = F.upper(v)
    out = F.when(col(c).isNull(), NA)
    for code, name in COUNTRY_CODE_NAMES.items():
        out = out.when(up == code, name)
    return out.otherwise(v)


def maintenance_flag(c: Column | str) -> Column:
    return trim_spaces(strip_cr(c))


def int_to_date(c: Column | str) -> Column:
    """yyyymmdd integer to a date; null when <= 0, not 8 digits or not a calendar date."""
    c = col(c)
    text = c.cast("string")
    return F.when((c > 0) & (F.length(text) == 8), F.try_to_date(text, "yyyyMMdd"))


def erp_customer_number(c: Column | str) -> Column:
    """ERP birth-data customer number without its 'NAS' prefix (case-sensitive)."""
    c = col(c)
    return F.when(c.startswith("NAS"), F.substring(c, 4, 1 << 30)).otherwise(c)


def location_customer_number(c: Column | str) -> Column:
    """ERP location customer number with every dash removed."""
    return F.translate(col(c), "-", "")


def category_id(prd_key: Column | str) -> Column:
    """First five characters of the product key with '-' made '_'."""
    return F.translate(F.substring(col(prd_key), 1, 5), "-", "_")


def product_number(prd_key: Column | str) -> Column:
    """Characters 7 to the end of the product key ('' when shorter)."""
    return F.substring(col(prd_key), 7, 1 << 30)


def repaired_sales(s: Column | str, q: Column | str, p: Column | str) -> Column:
    """Line amount by the rule sales = quantity x |price|, from the raw values."""
    s, q, p = col(s), col(q), col(p)
    expected = q * F.abs(p)
    bad = s.isNull() | (s <= 0) | (q.isNotNull() & p.isNotNull() & (s != expected))
    return F.when(bad, expected).otherwise(s)


def repaired_price(s: Column | str, q: Column | str, p: Column | str) -> Column:
    """Unit price: raw sales divided by quantity (truncated) when the raw price is null or not positive."""
    s, q, p = col(s), col(q), col(p)
    return F.when(p.isNull() | (p <= 0), truncated_div(s, q)).otherwise(p)


def truncated_div(a: Column | str, b: Column | str) -> Column:
    """Integer division truncated toward zero; null when b is 0 or null."""
    a, b = col(a), col(b)
    return F.when(b != 0, (a.cast("long") / b.cast("long")).cast("long")).cast("int")


def as_of_lit(as_of: dt.date | str | None) -> Column:
    value = as_of or DEFAULT_AS_OF
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))
