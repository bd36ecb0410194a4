"""Checks that surface filing and data problems the report silently absorbs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.operators.contributions import CONDUIT_IDS, RECIPIENT_PATTERN
from donorlens.functions.text import extract_or_null
from donorlens.sources.schemas import MONEY_SUM


def repeated_rows(contributions: DataFrame) -> DataFrame:
    """Row ids (``sub_id``) loaded more than once, with their number of copies."""
    return (
        contributions.groupBy("sub_id")
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def amended_refilings(contributions: DataFrame) -> DataFrame:
    """Transactions (cycle, committee, tran_id) filed in two or more versions.

    Copies of one row share their ``sub_id``, so versions are first reduced to
    one row per ``sub_id`` and then counted per transaction.
    """
    keyed = contributions.where(
        F.col("cycle").isNotNull() & F.col("cmte_id").isNotNull() & F.col("tran_id").isNotNull()
    )
    versions = keyed.groupBy("cycle", "cmte_id", "tran_id", "sub_id").agg(
        F.max((F.col("amndt_ind") == F.lit("A")).cast("int")).alias("is_a"),
        F.min("transaction_amt").alias("lo"),
        F.max("transaction_amt").alias("hi"),
    )
    per_tran = versions.groupBy("cycle", "cmte_id", "tran_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.sum(F.coalesce(F.col("is_a"), F.lit(0))).cast("long").alias("n_amended"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    return per_tran.where(F.col("n_versions") >= 2).select(
        "cycle",
        "cmte_id",
        "tran_id",
        "n_versions",
        "n_amended",
        F.coalesce(F.col("lo") != F.col("hi"), F.lit(False)).alias("amounts_differ"),
    )


def out_of_cycle(contributions: DataFrame) -> DataFrame:
    """Rows dated outside their cycle's two calendar years, or undated."""
    dt = F.col("transaction_dt")
    start = F.make_date(F.col("cycle") - 1, F.lit(1), F.lit(1))
    end = F.make_date(F.col("cycle"), F.lit(12), F.lit(31))
    issue = F.when(dt.isNull(), "missing").when(dt < start, "early").when(dt > end, "late")
    return (
        contributions.select("sub_id", "cycle", "transaction_dt", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
        .dropDuplicates(["sub_id"])
    )


def unknown_recipients(reattributed: DataFrame, committees: DataFrame) -> DataFrame:
    """Recipients credited by gifts but missing from that cycle's committee list."""
    listed = committees.select("cycle", "cmte_id").distinct()
    lost = reattributed.where(F.col("cmte_id").isNotNull()).join(listed, ["cycle", "cmte_id"], "left_anti")
    return lost.groupBy("cycle", "cmte_id").agg(
        F.count(F.lit(1)).alias("n_gifts"), F.sum("transaction_amt").cast(MONEY_SUM).alias("total")
    )


def unresolved_conduit_gifts(
    contributions: DataFrame,
    committees: DataFrame,
    conduit_ids: Sequence[str] = CONDUIT_IDS,
    pattern: str = RECIPIENT_PATTERN,
) -> DataFrame:
    """Conduit gifts whose real recipient cannot be credited, with the reason."""
    conduit = contributions.where(F.col("cmte_id").isin(list(conduit_ids))).select(
        "sub_id", "cycle", "memo_text", extract_or_null(F.col("memo_text"), pattern, 0).alias("extracted_id")
    )
    listed = committees.select("cycle", F.col("cmte_id").alias("extracted_id")).distinct()
    listed = listed.withColumn("_listed", F.lit(True))
    joined = conduit.join(listed, ["cycle", "extracted_id"], "left")
    reason = F.when(F.col("extracted_id").isNull(), "no_id").when(
        F.col("_listed").isNull(), "unknown_committee"
    )
    return joined.select(
        "sub_id", "cycle", "memo_text", "extracted_id", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def committee_id_conflicts(committees: DataFrame) -> DataFrame:
    """Committee ids listed two or more times in one cycle, with their names."""
    return (
        committees.groupBy("cycle", "cmte_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("cmte_nm")).alias("names"),
        )
        .where(F.col("n_rows") >= 2)
    )


def key_name_variants(gifts: DataFrame) -> DataFrame:
    """Donor keys built from two or more distinct filed names."""
    return (
        gifts.where(F.col("donor_key").isNotNull())
        .select("donor_key", "name")
        .distinct()
        .groupBy("donor_key")
        .agg(F.array_sort(F.collect_list("name")).alias("names"))
        .select("donor_key", F.size("names").cast("long").alias("n_names"), "names")
        .where(F.col("n_names") >= 2)
    )


def unkeyed_gifts(gifts: DataFrame) -> DataFrame:
    """Kept gifts whose filed name yields no person key."""
    return gifts.where(F.col("donor_key").isNull()).select("sub_id", "cycle", "name", "transaction_amt")


def earmark_double_filings(
    contributions: DataFrame,
    conduit_ids: Sequence[str] = CONDUIT_IDS,
    pattern: str = RECIPIENT_PATTERN,
    earmark_type: str = "15E",
) -> DataFrame:
    """Earmarked gifts filed both through the conduit and by their recipient.

    A conduit row credited (by its memo) to committee X and a row that X
    filed itself as an earmarked receipt describe the same gift when donor
    name (ignoring case), five-digit ZIP, date and amount agree; the report
    counts it twice.  Rows are
    grouped on that description and each side counted, so a description
    repeated many times costs one group, never all pairs.
    """
    via = F.col("cmte_id").isin(list(conduit_ids))
    credited = F.when(via, extract_or_null(F.col("memo_text"), pattern, 0)).otherwise(F.col("cmte_id"))
    side = F.when(via, "conduit").when(F.col("transaction_tp") == F.lit(earmark_type), "recipient")
    rows = contributions.select(
        "cycle",
        credited.alias("cmte_id"),
        F.lower(F.col("name")).alias("donor_name"),
        F.substring("zip_code", 1, 5).alias("zip5"),
        "transaction_dt",
        "transaction_amt",
        side.alias("side"),
    ).where(
        F.col("side").isNotNull() & F.col("cmte_id").isNotNull() & F.col("donor_name").isNotNull()
        & F.col("zip5").isNotNull() & F.col("transaction_dt").isNotNull() & F.col("transaction_amt").isNotNull()
    )
    keys = ["cycle", "cmte_id", "donor_name", "zip5", "transaction_dt", "transaction_amt"]
    return (
        rows.groupBy(*keys)
        .agg(
            F.count(F.when(F.col("side") == "conduit", 1)).alias("n_conduit_rows"),
            F.count(F.when(F.col("side") == "recipient", 1)).alias("n_recipient_rows"),
        )
        .where((F.col("n_conduit_rows") > 0) & (F.col("n_recipient_rows") > 0))
    )
