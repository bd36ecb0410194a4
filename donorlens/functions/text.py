"""Text expressions whose NULL handling the report depends on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from donorlens.sources.schemas import MONEY


def extract_or_null(s: Column, pattern: str, group: int = 0) -> Column:
    """First match of ``pattern`` in ``s`` (or of its ``group``), NULL when none.

    Spark's ``regexp_extract`` returns ``''`` when nothing matches, which would
    turn an unparsable value into a real, shared empty value.  Guarding with
    ``rlike`` keeps "no match" apart from "matched an empty string".
    """
    return F.when(s.rlike(pattern), F.regexp_extract(s, pattern, group))


def amount_text(amount: Column) -> Column:
    """Money as plain decimal text without trailing fractional zeros.

    250.00 -> '250', 25.50 -> '25.5', -20.00 -> '-20'; never exponent form.
    """
    plain = amount.cast(MONEY).cast("string")
    return F.regexp_replace(plain, r"\.?0+$", "")


def join_or_null(items: Column, sep: str = ",") -> Column:
    """Join the non-NULL elements of an array; NULL when there are none."""
    kept = F.filter(items, lambda x: x.isNotNull())
    return F.when(F.size(kept) > 0, F.array_join(kept, sep))


def sorted_distinct_or_null(items: Column, sep: str = ",") -> Column:
    """Join the distinct non-NULL elements in code-point order; NULL when none."""
    return join_or_null(F.array_sort(F.array_distinct(items)), sep)
