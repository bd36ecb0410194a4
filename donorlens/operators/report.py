"""Cycles side by side and the final donor report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.sources import schemas

REPORT_CYCLES = (2018, 2020)
ANCHOR_CYCLE = 2020


def compare_cycles(
    profiles: DataFrame,
    cycles: Sequence[int] = REPORT_CYCLES,
    anchor: int | None = ANCHOR_CYCLE,
    by=(),
) -> DataFrame:
    """One row per donor with each profile metric once per cycle (``total_2018``...).

    With ``anchor``, only donors with a profile in that cycle are kept, which
    is what a left join from the anchor cycle's profiles gives.  With
    ``anchor=None`` every donor of any listed cycle is kept.  A missing cycle
    leaves its columns NULL (its count too, never 0).  ``by`` names extra
    grouping columns that lead the key.
    """
    cols = []
    for metric, _ in schemas.PROFILE_METRICS:
        for c in cycles:
            cols.append(F.max(F.when(F.col("cycle") == F.lit(c), F.col(metric))).alias(f"{metric}_{c}"))
    wide = profiles.where(F.col("cycle").isin(list(cycles))).groupBy(*by, "donor_key").agg(*cols)
    if anchor is not None:
        if anchor not in cycles:
            raise ValueError("anchor must be one of cycles")
        wide = wide.where(F.col(f"number_of_donations_{anchor}").isNotNull())
    return wide


def report_columns(cycles: Sequence[int] = REPORT_CYCLES) -> list[str]:
    return schemas.report_schema(tuple(cycles)).fieldNames()


def attach_lookups(
    donors: DataFrame,
    voters: DataFrame,
    contacts: DataFrame,
    campaign: DataFrame,
    cycles: Sequence[int] = REPORT_CYCLES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Left-join the collapsed lookups to donors by exact key equality.

    ``voters``, ``contacts`` and ``campaign`` are one row per key
    (``voter_key``, ``contact_key``, ``campaign_key``), so no join multiplies
    rows; unmatched lookups stay NULL.  ``keep`` names donor columns (such as
    a district code) carried in front of the report columns.
    """
    out = donors.join(voters, donors["donor_key"] == voters["voter_key"], "left")
    out = out.join(contacts, out["donor_key"] == contacts["contact_key"], "left")
    out = out.join(campaign, out["donor_key"] == campaign["campaign_key"], "left")
    return out.select(*keep, *report_columns(cycles))


def order_report(report: DataFrame) -> DataFrame:
    """Largest campaign givers first, NULLs last, then by key."""
    return report.orderBy(F.col("total_to_candidate").desc_nulls_last(), F.col("donor_key").asc())


def report_changes(earlier: DataFrame, later: DataFrame, total: str) -> DataFrame:
    """Donors that only ``later`` has, or whose rows differ in any column; NULL equals NULL.

    ``changed_columns`` lists the differing columns in report order. ``total`` names the
    column shown from both reports.
    """
    old = earlier.select(F.struct(*earlier.columns).alias("old"))
    both = later.join(old, later["donor_key"] == F.col("old.donor_key"), "left")
    differs = [F.when(~F.col(c).eqNullSafe(F.col("old")[c]), F.lit(c)) for c in later.columns]
    added = F.col("old").isNull()
    changed = F.when(added, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    rows = both.select(
        "donor_key",
        F.when(added, "added").otherwise("changed").alias("change"),
        changed.alias("changed_columns"),
        F.col("old")[total].alias(f"{total}_before"),
        F.col(total).alias(f"{total}_after"),
    )
    return rows.where((F.col("change") == "added") | (F.size("changed_columns") > 0))
