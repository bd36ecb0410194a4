"""Jobs from contributions to district donor profiles, one step at a time.

Each job returns one stage of the report pipeline for the default district
(state '36', district '12'); the ``Scope`` arguments choose another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.operators import contributions as contrib
from donorlens.operators import profiles, report
from donorlens.plans.district import Scope, fits_broadcast, kept_gifts, zip_set
from donorlens.sources.tables import load_tables

GIFT_TABLES = ("districts", "zip_areas", "contributions", "committees")


def _tables(spark: SparkSession, data_dir: str):
    return load_tables(spark, data_dir, GIFT_TABLES)


def build_conduit_reattribution(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Every contribution with a recipient, conduit gifts credited to the memo's committee."""
    t = load_tables(spark, data_dir, ("contributions",))
    g = contrib.reattribute_conduits(
        t.contributions.select("cycle", "sub_id", "cmte_id", "memo_text"), scope.conduit_ids, scope.pattern
    )
    return g.select("cycle", "sub_id", "cmte_id")


def build_zip_restricted_gifts(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Reattributed gifts whose donor ZIP is in the district's ZIP set."""
    t = _tables(spark, data_dir)
    return contrib.zip_restricted_gifts(
        t.contributions,
        zip_set(t, scope),
        scope.conduit_ids,
        scope.pattern,
        fits_broadcast(t.zip_areas, scope.max_broadcast_rows),
    )


def build_named_gifts(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """The kept gifts: district gifts to committees known in their cycle, with names."""
    t = _tables(spark, data_dir)
    return kept_gifts(t, scope).select(*contrib.KEPT_GIFT_COLUMNS)


def district_gifts(spark: SparkSession, data_dir: str, scope: Scope = Scope(), extra_cols=()) -> DataFrame:
    """Kept gifts of the district with their donor key."""
    return kept_gifts(_tables(spark, data_dir), scope, extra_cols=extra_cols)


def build_donor_keys(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Each kept gift's person key, derived from its filed name and ZIP."""
    return district_gifts(spark, data_dir, scope).select("sub_id", "cycle", "name", "donor_key")


def build_top_gifts(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Each donor's five largest kept gifts per cycle, ranked."""
    return profiles.top_gifts(district_gifts(spark, data_dir, scope), scope.k)


def build_top_gift_lists(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Each donor's five largest gifts per cycle as one text list."""
    return profiles.top_gift_lists(district_gifts(spark, data_dir, scope), scope.k)


def build_employment_distinct(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Each donor's distinct occupation/employer items per cycle."""
    return profiles.employment_history(district_gifts(spark, data_dir, scope), distinct=True)


def build_employment_repeated(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Each donor's occupation/employer items per cycle, one per gift."""
    return profiles.employment_history(district_gifts(spark, data_dir, scope), distinct=False)


def build_donor_cycle_profiles(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Per donor and cycle: total, largest, count, top-five list and employment."""
    return profiles.donor_profile(
        district_gifts(spark, data_dir, scope), scope.distinct_employment_cycles, scope.k
    )


def build_cycles_side_by_side(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Both cycles' profiles in one row, for donors of the anchor cycle."""
    prof = build_donor_cycle_profiles(spark, data_dir, scope)
    return report.compare_cycles(prof, scope.cycles, scope.anchor)


def build_cycles_side_by_side_either(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Both cycles' profiles in one row, for donors of any cycle."""
    prof = build_donor_cycle_profiles(spark, data_dir, scope)
    return report.compare_cycles(prof, scope.cycles, None)


def reattributed_with_flag(spark: SparkSession, data_dir: str, scope: Scope = Scope(), cols=()) -> DataFrame:
    """Nationwide gifts credited to a known recipient id, with a ``via_conduit`` flag.

    Conduit gifts whose memo names no committee are left out.
    """
    t = load_tables(spark, data_dir, ("contributions",))
    base = t.contributions.select(*dict.fromkeys(["cycle", "sub_id", "cmte_id", "memo_text", *cols]))
    g = contrib.reattribute_conduits(base, scope.conduit_ids, scope.pattern, flag_col="via_conduit")
    return g.where(F.col("cmte_id").isNotNull())


def national_keyed_gifts(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Nationwide reattributed gifts with a person key from their five-character ZIP."""
    g = reattributed_with_flag(spark, data_dir, scope, ("name", "zip_code", "transaction_amt"))
    g = g.withColumn("zip5", contrib.zip5(F.col("zip_code")))
    return contrib.with_donor_key(g)
