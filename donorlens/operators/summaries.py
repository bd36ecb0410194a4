"""Summaries of district and national giving built from the kept gifts.

All of them are grouped aggregations that Spark combines on the map side, so a
hot committee or donor shrinks to one partial row per task before the shuffle.
Distinct donor counts are exact unless the function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.sources.schemas import MONEY, MONEY_SUM


def _money_sum(col: str = "transaction_amt"):
    return F.sum(col).cast(MONEY_SUM)


def gift_totals(gifts: DataFrame, by) -> DataFrame:
    """Gifts (rows), distinct non-NULL donors and dollars per group."""
    return gifts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_gifts"),
        F.countDistinct("donor_key").alias("n_donors"),
        _money_sum().alias("total"),
    )


def conduit_recipient_totals(reattributed: DataFrame, flag_col: str = "via_conduit") -> DataFrame:
    """Per cycle and real recipient: gifts and dollars via the conduit and directly."""
    via = F.col(flag_col)
    amt = F.col("transaction_amt")
    return reattributed.groupBy("cycle", "cmte_id").agg(
        F.count(F.when(via, F.lit(1))).alias("conduit_gifts"),
        F.sum(F.when(via, amt)).cast(MONEY_SUM).alias("conduit_total"),
        F.count(F.when(~via, F.lit(1))).alias("direct_gifts"),
        F.sum(F.when(~via, amt)).cast(MONEY_SUM).alias("direct_total"),
    )


def donor_committee_totals(gifts: DataFrame) -> DataFrame:
    """Per donor, cycle and recipient committee: gifts, dollars and largest gift."""
    return (
        gifts.where(F.col("donor_key").isNotNull())
        .groupBy("donor_key", "cycle", "cmte_id")
        .agg(
            F.count(F.lit(1)).alias("n_gifts"),
            _money_sum().alias("total"),
            F.max("transaction_amt").cast(MONEY).alias("largest"),
        )
    )


def committee_top_donors(donor_committee: DataFrame, k: int = 10) -> DataFrame:
    """The k donors who gave each committee the most per cycle.

    A row-number window with a rank limit: Spark keeps at most k rows per
    committee in each task before the shuffle, so a hot committee stays cheap.
    """
    w = Window.partitionBy("cycle", "cmte_id").orderBy(
        F.col("total").desc_nulls_last(), F.col("donor_key").asc()
    )
    ranked = donor_committee.select(
        "cycle", "cmte_id", "donor_key", "total", F.row_number().over(w).alias("donor_rank")
    )
    return ranked.where(F.col("donor_rank") <= k).select(
        "cycle", "cmte_id", F.col("donor_rank").cast("long").alias("donor_rank"), "donor_key", "total"
    )


def co_giving_pairs(gifts: DataFrame) -> DataFrame:
    """Per cycle, unordered committee pairs with the number of donors who gave to both.

    Donors are first grouped by the set of committees they gave to, and each
    distinct set is expanded into its pairs once, weighted by the number of
    donors that share it.  Pair rows are therefore produced per distinct
    committee set, not per donor.
    """
    sets = (
        gifts.where(F.col("donor_key").isNotNull() & F.col("cmte_id").isNotNull())
        .select("cycle", "donor_key", "cmte_id")
        .distinct()
        .groupBy("cycle", "donor_key")
        .agg(F.array_sort(F.collect_list("cmte_id")).alias("cmtes"))
        .where(F.size("cmtes") >= 2)
    )
    weighted = sets.groupBy("cycle", "cmtes").agg(F.count(F.lit(1)).alias("w"))
    first = weighted.select("cycle", "cmtes", "w", F.posexplode("cmtes").alias("i", "cmte_a"))
    pairs = first.select(
        "cycle",
        "w",
        "cmte_a",
        F.explode(F.slice("cmtes", F.col("i") + 2, F.size("cmtes"))).alias("cmte_b"),
    )
    return pairs.groupBy("cycle", "cmte_a", "cmte_b").agg(F.sum("w").cast("long").alias("n_shared_donors"))


def cycle_totals_side_by_side(
    profiles: DataFrame, cycles=(2018, 2020), metrics=("total", "largest", "number_of_donations")
) -> DataFrame:
    """Profile metrics of each cycle in one row per donor; missing cycles stay NULL."""
    cols = [
        F.max(F.when(F.col("cycle") == F.lit(c), F.col(m))).alias(f"{m}_{c}")
        for m in metrics
        for c in cycles
    ]
    return profiles.where(F.col("cycle").isin(list(cycles))).groupBy("donor_key").agg(*cols)


def light_profiles(gifts: DataFrame) -> DataFrame:
    """Total, largest and count per (donor_key, cycle), without the text lists."""
    return (
        gifts.where(F.col("donor_key").isNotNull())
        .groupBy("donor_key", "cycle")
        .agg(
            _money_sum().alias("total"),
            F.max("transaction_amt").cast(MONEY).alias("largest"),
            F.count("transaction_amt").alias("number_of_donations"),
        )
    )


def new_donors(side: DataFrame, new: int = 2020, old: int = 2018) -> DataFrame:
    """Donors with a profile in ``new`` and none in ``old``."""
    return side.where(
        F.col(f"number_of_donations_{new}").isNotNull() & F.col(f"number_of_donations_{old}").isNull()
    ).select("donor_key", f"total_{new}", f"number_of_donations_{new}")


def lapsed_donors(side: DataFrame, old: int = 2018, new: int = 2020) -> DataFrame:
    """Donors with a profile in ``old`` and none in ``new``."""
    return side.where(
        F.col(f"number_of_donations_{old}").isNotNull() & F.col(f"number_of_donations_{new}").isNull()
    ).select("donor_key", f"total_{old}", f"largest_{old}")


def donor_growth(side: DataFrame, old: int = 2018, new: int = 2020) -> DataFrame:
    """Change in total between two cycles for donors with both profiles."""
    both = side.where(
        F.col(f"number_of_donations_{old}").isNotNull() & F.col(f"number_of_donations_{new}").isNotNull()
    )
    return both.select(
        "donor_key",
        f"total_{old}",
        f"total_{new}",
        (F.col(f"total_{new}") - F.col(f"total_{old}")).cast("decimal(29,2)").alias("change"),
    )


def largest_donors(profiles: DataFrame, cycle: int = 2020, k: int = 100) -> DataFrame:
    """The k donors with the largest totals in ``cycle``, ranked.

    The global top k is taken with a per-task top k and a merge; the rank is
    then numbered over those k rows only.
    """
    top = (
        profiles.where(F.col("cycle") == F.lit(cycle))
        .orderBy(F.col("total").desc_nulls_last(), F.col("donor_key").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("total").desc_nulls_last(), F.col("donor_key").asc())
    return top.select(
        F.row_number().over(w).cast("long").alias("donor_rank"),
        "donor_key",
        "total",
        "number_of_donations",
    )


def monthly_totals(gifts: DataFrame) -> DataFrame:
    """Gifts and dollars per cycle and calendar month of the gift date."""
    return (
        gifts.withColumn("month", F.trunc("transaction_dt", "month"))
        .groupBy("cycle", "month")
        .agg(F.count(F.lit(1)).alias("n_gifts"), _money_sum().alias("total"))
    )


def committee_monthly_trends(gifts: DataFrame) -> DataFrame:
    """Per recipient committee, cycle and month: gifts, donors, dollars and the running total.

    ``cumulative_total`` adds the committee's dollars of the cycle month by
    month; undated gifts form a NULL month with no running total.  The window
    runs over the aggregated months, a few dozen rows per committee and
    cycle, so a committee holding most gifts never lands whole in one task.
    """
    monthly = (
        gifts.withColumn("month", F.trunc("transaction_dt", "month"))
        .groupBy("cmte_id", "cycle", "month")
        .agg(
            F.count(F.lit(1)).alias("n_gifts"),
            F.countDistinct("donor_key").alias("n_donors"),
            _money_sum().alias("total"),
        )
    )
    so_far = (
        Window.partitionBy("cmte_id", "cycle")
        .orderBy(F.col("month").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.withColumn(
        "cumulative_total", F.when(F.col("month").isNotNull(), F.sum("total").over(so_far).cast(MONEY_SUM))
    )


def refund_summary(gifts: DataFrame) -> DataFrame:
    """Refunds (negative amounts) per donor and cycle."""
    return (
        gifts.where(F.col("donor_key").isNotNull() & (F.col("transaction_amt") < 0))
        .groupBy("donor_key", "cycle")
        .agg(F.count(F.lit(1)).alias("n_refunds"), _money_sum().alias("refund_total"))
    )


def donor_sketches(gifts: DataFrame, by, lg_k: int = 14) -> DataFrame:
    """Exact gift counts and a mergeable HyperLogLog sketch of donor keys per group.

    Sketches (Apache DataSketches HLL) can be stored per period and merged
    later with ``hll_union_agg``, so dashboards refresh without rescanning
    gifts.  Small groups are held as exact hash lists inside the sketch.
    """
    return gifts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_gifts"),
        F.hll_sketch_agg("donor_key", lg_k).alias("donor_sketch"),
    )


def approx_donor_counts(gifts: DataFrame, by, lg_k: int = 14) -> DataFrame:
    """Exact gift counts and approximate distinct donors per group.

    With ``lg_k`` = 14 the relative standard error is about 0.8%.  Sketches
    are merged across tasks, so no task ever holds a group's keys.
    """
    return donor_sketches(gifts, by, lg_k).select(
        *by, "n_gifts", F.hll_sketch_estimate("donor_sketch").cast("double").alias("approx_donors")
    )


# The stored sketches of ``monthly_donor_sketches`` per ZIP and cycle.
MONTHLY_SKETCH_SCHEMA = "zip5 string, month date, n_gifts long, total decimal(28,2), donor_sketch binary, cycle int"


def monthly_donor_sketches(gifts: DataFrame, by, lg_k: int = 14) -> DataFrame:
    """Per group and calendar month of the gift date: gifts, dollars and a donor sketch.

    Stored once, these rows answer distinct-donor questions for any run of
    months by merging sketches (``rollup_donor_sketches``) instead of
    rescanning gifts.  Undated gifts fall in a NULL month.
    """
    return (
        gifts.withColumn("month", F.trunc("transaction_dt", "month"))
        .groupBy(*by, "month")
        .agg(
            F.count(F.lit(1)).alias("n_gifts"),
            _money_sum().alias("total"),
            F.hll_sketch_agg("donor_key", lg_k).alias("donor_sketch"),
        )
    )


def rollup_donor_sketches(sketches: DataFrame, by, first_month=None, last_month=None) -> DataFrame:
    """Merge stored monthly sketches per group, optionally over a run of months.

    ``first_month`` and ``last_month`` (dates or ``'YYYY-MM-01'`` text) bound
    the months taken, both included; with a bound set, undated gifts are left
    out.  Gift counts and dollars add up exactly; distinct donors are
    estimated from the merged sketch, so a donor giving in several months
    counts once.
    """
    if first_month is not None:
        sketches = sketches.where(F.col("month") >= F.to_date(F.lit(str(first_month))))
    if last_month is not None:
        sketches = sketches.where(F.col("month") <= F.to_date(F.lit(str(last_month))))
    return sketches.groupBy(*by).agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.sum("n_gifts").alias("n_gifts"),
        F.sum("total").cast(MONEY_SUM).alias("total"),
        F.hll_sketch_estimate(F.hll_union_agg("donor_sketch")).cast("double").alias("approx_donors"),
    )


def approx_gift_quantiles(gifts: DataFrame, by, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile gift per group from mergeable quantile sketches."""
    amt = F.col("transaction_amt").cast("double")
    q = F.percentile_approx(amt, [0.5, 0.9], accuracy)
    return (
        gifts.where(F.col("transaction_amt").isNotNull())
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n_gifts"), q.alias("_q"))
        .select(*by, "n_gifts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )
