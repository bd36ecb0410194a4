"""Per-donor, per-cycle giving profiles.

A profile holds the total, the largest gift, the number of gifts with an
amount, the donor's k largest gifts as text ('$250 BETA,$100 ALPHA') and their
stated employment (' NURSE/CLINIC,...').

Skew: one donor may file a large share of all rows.  Profiles are therefore
built in two aggregation stages.  The first counts gifts per (donor, cycle,
amount, committee name, employment item); Spark combines these counts on the
map side, so a frequent donor's repeated gifts shrink to a few rows before any
shuffle.  The second stage groups those rows per (donor, cycle) and derives
every metric from the counts: sums are weighted, the top-k list repeats a gift
up to its count, and the repeated employment list repeats each item.  No task
ever holds one donor's raw gifts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.text import amount_text, join_or_null, sorted_distinct_or_null
from donorlens.sources.schemas import MONEY, MONEY_SUM

KEY = ("donor_key", "cycle")
DEFAULT_K = 5
DISTINCT_EMPLOYMENT_CYCLES = (2020,)


def gift_text(amount: Column, committee: Column) -> Column:
    """'$' + amount + ' ' + committee name; NULL when either is NULL."""
    return F.concat(F.lit("$"), amount_text(amount), F.lit(" "), committee)


def employment_item(occupation: Column, employer: Column) -> Column:
    """' ' + occupation + '/' + employer, with the leading space; NULL when either is NULL."""
    return F.concat(F.lit(" "), occupation, F.lit("/"), employer)


def keyed(gifts: DataFrame) -> DataFrame:
    """Gifts with a person key; a NULL key never forms a donor."""
    return gifts.where(F.col("donor_key").isNotNull())


def _gift_order(amount: Column, committee: Column) -> list[Column]:
    """Sort fields for 'largest first': amount descending with NULLs last, then name."""
    return [amount.isNull(), -amount, committee.isNull(), committee]


def gift_counts(gifts: DataFrame, by=()) -> DataFrame:
    """Stage one: gifts counted per donor, cycle, amount, committee and employment."""
    g = keyed(gifts).select(
        *by,
        *KEY,
        F.col("transaction_amt").alias("amount"),
        "cmte_nm",
        employment_item(F.col("occupation"), F.col("employer")).alias("item"),
    )
    return g.groupBy(*by, *KEY, "amount", "cmte_nm", "item").agg(F.count(F.lit(1)).alias("n"))


def _with_rank(counted: DataFrame, by=()) -> DataFrame:
    """Counted gifts with their ``gift_rank`` in the donor's cycle.

    The aggregation that follows groups by the same keys, so this costs a sort but no shuffle.
    """
    order = _gift_order(F.col("amount"), F.col("cmte_nm"))
    return counted.withColumn("gift_rank", F.row_number().over(Window.partitionBy(*by, *KEY).orderBy(*order)))


def _ranked_gifts(amount: Column, committee: Column, n: Column, k: int) -> Column:
    """Struct of one counted gift with its sort fields, for ``collect_list``; NULL past rank k."""
    order = _gift_order(amount, committee)
    gift = F.struct(
        order[0].alias("o1"),
        order[1].alias("o2"),
        order[2].alias("o3"),
        order[3].alias("o4"),
        gift_text(amount, committee).alias("text"),
        n.alias("n"),
    )
    return F.when(F.col("gift_rank") <= k, gift)


def _top_list(ranked: Column, k: int) -> Column:
    """Join the texts of the first k gifts of a sorted list of counted gifts.

    Gifts whose text is NULL still take their rank; their text is skipped.
    """
    first = F.slice(F.array_sort(ranked), 1, k)
    expanded = F.flatten(
        F.transform(first, lambda x: F.array_repeat(x["text"], F.least(x["n"], F.lit(k)).cast("int")))
    )
    return join_or_null(F.slice(expanded, 1, k))


def _employment(items: Column, distinct: Column | bool) -> Column:
    """Employment list from counted ``struct(item, n)`` values."""
    distinct_list = sorted_distinct_or_null(F.transform(items, lambda x: x["item"]))
    repeated_list = join_or_null(
        F.flatten(
            F.transform(F.array_sort(items), lambda x: F.array_repeat(x["item"], x["n"].cast("int")))
        )
    )
    if isinstance(distinct, bool):
        return distinct_list if distinct else repeated_list
    return F.when(distinct, distinct_list).otherwise(repeated_list)


def donor_profile(
    gifts: DataFrame,
    distinct_employment_cycles: Iterable[int] = DISTINCT_EMPLOYMENT_CYCLES,
    k: int = DEFAULT_K,
    by=(),
) -> DataFrame:
    """One profile row per (donor_key, cycle) with at least one gift.

    ``gifts`` are kept gifts with ``donor_key``.  Employment items are distinct
    in the cycles listed in ``distinct_employment_cycles`` and repeated (one
    per gift) in the others.  ``by`` names extra grouping columns (such as a
    district code) that lead the key.
    """
    return profiles_from_counts(gift_counts(gifts, by), distinct_employment_cycles, k, by)


def profiles_from_counts(
    counted: DataFrame,
    distinct_employment_cycles: Iterable[int] = DISTINCT_EMPLOYMENT_CYCLES,
    k: int = DEFAULT_K,
    by=(),
) -> DataFrame:
    """Stage two: profiles from counted gifts (``gift_counts`` rows)."""
    amount, n = F.col("amount"), F.col("n")
    cycles = [int(c) for c in distinct_employment_cycles]
    agg = _with_rank(counted, by).groupBy(*by, *KEY).agg(
        F.sum(amount * n).alias("total"),
        F.max(amount).alias("largest"),
        F.sum(F.when(amount.isNotNull(), n).otherwise(F.lit(0))).alias("number_of_donations"),
        F.collect_list(_ranked_gifts(amount, F.col("cmte_nm"), n, k)).alias("_ranked"),
        F.collect_list(
            F.when(F.col("item").isNotNull(), F.struct(F.col("item").alias("item"), n.alias("n")))
        ).alias("_items"),
    )
    distinct = F.col("cycle").isin(cycles) if cycles else False
    return agg.select(
        *by,
        *KEY,
        F.col("total").cast(MONEY_SUM).alias("total"),
        F.col("largest").cast(MONEY).alias("largest"),
        F.col("number_of_donations").cast("long").alias("number_of_donations"),
        _top_list(F.col("_ranked"), k).alias("list"),
        _employment(F.col("_items"), distinct).alias("employment"),
    )


def top_gifts(gifts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Each donor's k largest single gifts per cycle, ranked 1..k.

    Ranks order amounts descending (NULLs last), then committee names in
    code-point order (NULLs last).  Spark limits each partition to k rows per
    group before the shuffle, so a frequent donor costs k rows per task.
    """
    w = Window.partitionBy(*KEY).orderBy(
        F.col("transaction_amt").desc_nulls_last(), F.col("cmte_nm").asc_nulls_last()
    )
    ranked = keyed(gifts).select(
        *KEY, "transaction_amt", "cmte_nm", F.row_number().over(w).alias("gift_rank")
    )
    return ranked.where(F.col("gift_rank") <= k).select(
        *KEY, F.col("gift_rank").cast("long").alias("gift_rank"), "transaction_amt", "cmte_nm"
    )


def top_gift_lists(gifts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Each donor's k largest gifts per cycle as one text list."""
    counted = (
        keyed(gifts)
        .groupBy(*KEY, F.col("transaction_amt").alias("amount"), "cmte_nm")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    agg = _with_rank(counted).groupBy(*KEY).agg(
        F.collect_list(_ranked_gifts(F.col("amount"), F.col("cmte_nm"), F.col("n"), k)).alias("_r")
    )
    return agg.select(*KEY, _top_list(F.col("_r"), k).alias("list"))


def employment_history(gifts: DataFrame, distinct: bool) -> DataFrame:
    """Each donor's occupation/employer items per cycle as one sorted list.

    With ``distinct`` each item appears once; without, once per gift.
    """
    counted = (
        keyed(gifts)
        .groupBy(*KEY, employment_item(F.col("occupation"), F.col("employer")).alias("item"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    agg = counted.groupBy(*KEY).agg(
        F.collect_list(
            F.when(F.col("item").isNotNull(), F.struct(F.col("item").alias("item"), F.col("n")))
        ).alias("_items")
    )
    return agg.select(*KEY, _employment(F.col("_items"), distinct).alias("employment"))
