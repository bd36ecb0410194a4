"""Person keys: the only identity shared by filings, voters and campaign records.

A person is ``lower(zip + '+' + first + '+' + last)``.  It is a heuristic:
namesakes in one ZIP merge and people who move split.  Matching is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from donorlens.functions.text import extract_or_null

# Filed names read "LAST, FIRST MIDDLE".  The first name is the text after the
# first comma-space up to the next space; the last name is the leading run of
# characters that are neither space nor comma.
FIRST_NAME_PATTERN = ", ([^ ]*)"
LAST_NAME_PATTERN = "^[^ ,]*"


def first_name(name: Column) -> Column:
    """First name from a filed name; NULL when the name has no ', '."""
    return extract_or_null(name, FIRST_NAME_PATTERN, 1)


def last_name(name: Column) -> Column:
    """Last name from a filed name, possibly empty; NULL only for a NULL name."""
    return F.regexp_extract(name, LAST_NAME_PATTERN, 0)


def person_key(zip_code: Column, first: Column, last: Column) -> Column:
    """``lower(zip+first+last)``; NULL when any part is NULL (no trimming)."""
    return F.lower(F.concat(zip_code, F.lit("+"), first, F.lit("+"), last))


def key_from_full_name(zip_code: Column, name: Column) -> Column:
    """Person key from a ZIP and a filed ``LAST, FIRST M`` name."""
    return person_key(zip_code, first_name(name), last_name(name))


def key_from_parts(zip_code: Column, first: Column, last: Column) -> Column:
    """Person key from separate columns, as filed: no trimming, no ZIP cut."""
    return person_key(zip_code, first, last)
