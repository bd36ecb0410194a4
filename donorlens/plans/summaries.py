"""Jobs that summarise district and national giving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.operators import contributions as contrib
from donorlens.operators import geo, summaries
from donorlens.plans.district import Scope, fits_broadcast, zip_set
from donorlens.plans.gifts import (
    GIFT_TABLES,
    district_gifts,
    national_keyed_gifts,
    reattributed_with_flag,
)
from donorlens.session import checkpoint_root, new_work_dir
from donorlens.sources.tables import load_tables


def _listed_committee_gifts(spark: SparkSession, data_dir: str, scope: Scope, extra_cols: tuple = ()) -> DataFrame:
    """Keyed district gifts to committees listed that cycle, each gift once however often its committee is listed."""
    t = load_tables(spark, data_dir, GIFT_TABLES)
    g = contrib.zip_restricted_gifts(
        t.contributions, zip_set(t, scope), scope.conduit_ids, scope.pattern,
        fits_broadcast(t.zip_areas, scope.max_broadcast_rows), extra_cols,
    )
    listed = contrib.listed_committees(t.committees)
    if fits_broadcast(t.committees, scope.max_broadcast_rows):
        listed = F.broadcast(listed)
    return contrib.with_donor_key(g.join(listed, ["cycle", "cmte_id"], "left_semi"))


def build_committee_district_totals(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Per cycle and recipient: the district's gifts, donors and dollars.

    A committee listed twice in a cycle is counted once: gifts are matched to
    the distinct listed ids with a semi join.
    """
    return summaries.gift_totals(_listed_committee_gifts(spark, data_dir, scope), ("cycle", "cmte_id"))


def build_conduit_recipient_totals(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Nationwide, per cycle and real recipient: conduit versus direct gifts."""
    g = reattributed_with_flag(spark, data_dir, scope, ("transaction_amt",))
    return summaries.conduit_recipient_totals(g)


def build_zip_cycle_totals(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Gifts, donors and dollars per district ZIP and cycle."""
    return summaries.gift_totals(district_gifts(spark, data_dir, scope), ("zip5", "cycle"))


def build_employer_totals(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """District giving per cycle and stated employer."""
    return summaries.gift_totals(district_gifts(spark, data_dir, scope), ("cycle", "employer"))


def build_occupation_totals(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """District giving per cycle and stated occupation."""
    return summaries.gift_totals(district_gifts(spark, data_dir, scope), ("cycle", "occupation"))


def build_donor_committee_totals(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Per donor, cycle and committee: gifts, dollars and largest gift."""
    return summaries.donor_committee_totals(district_gifts(spark, data_dir, scope))


def build_co_giving_committee_pairs(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Committee pairs sharing district donors in a cycle."""
    return summaries.co_giving_pairs(district_gifts(spark, data_dir, scope))


def build_committee_top_donors(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """The ten district donors who gave each committee the most per cycle."""
    return summaries.committee_top_donors(build_donor_committee_totals(spark, data_dir, scope), 10)


def _side_by_side(spark, data_dir, scope):
    prof = summaries.light_profiles(district_gifts(spark, data_dir, scope))
    return summaries.cycle_totals_side_by_side(prof, scope.cycles)


def build_new_donors(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """District donors of 2020 who did not give in 2018."""
    return summaries.new_donors(_side_by_side(spark, data_dir, scope))


def build_lapsed_donors(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """District donors of 2018 who did not give in 2020."""
    return summaries.lapsed_donors(_side_by_side(spark, data_dir, scope))


def build_donor_growth(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Change in giving for donors of both cycles."""
    return summaries.donor_growth(_side_by_side(spark, data_dir, scope))


def build_largest_district_donors(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """The hundred district donors with the largest 2020 totals."""
    prof = summaries.light_profiles(district_gifts(spark, data_dir, scope))
    return summaries.largest_donors(prof, 2020, 100)


def build_monthly_gift_totals(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """District gifts and dollars per cycle and calendar month."""
    return summaries.monthly_totals(district_gifts(spark, data_dir, scope, extra_cols=("transaction_dt",)))


def build_committee_cycle_trends(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """District gifts, donors and dollars per recipient committee, cycle and month, with running dollars."""
    g = _listed_committee_gifts(spark, data_dir, scope, ("transaction_dt",))
    return summaries.committee_monthly_trends(g)


def build_refund_summary(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Refunds per district donor and cycle."""
    return summaries.refund_summary(district_gifts(spark, data_dir, scope))


def build_district_donor_counts(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """For every district of the state: donors and dollars per cycle, in one pass.

    A donor key starts with its ZIP code, so donors are counted per ZIP and the
    counts are added up over each district's ZIPs.
    """
    t = load_tables(spark, data_dir, GIFT_TABLES)
    mapping = state_zip_districts(t, scope)
    gifts = state_gifts(t, scope, mapping).where(F.col("donor_key").isNotNull())
    per_zip = gifts.groupBy("zip5", "cycle").agg(
        F.countDistinct("donor_key").alias("n_donors"), F.sum("transaction_amt").alias("total")
    )
    return in_districts(per_zip, mapping, scope).groupBy("district_fips_code", "cycle").agg(
        F.sum("n_donors").alias("n_donors"), F.sum("total").cast("decimal(28,2)").alias("total")
    )


def state_zip_districts(t, scope: Scope) -> DataFrame:
    """Distinct (district code, ZIP) pairs of the scope's state, checkpointed.

    The pairs feed two joins (the ZIP semi join and the join to districts);
    storing them once keeps the spatial join from running twice.
    """
    checkpoint_root(t.districts.sparkSession)
    state = t.districts.where(F.col("state_fips_code") == F.lit(scope.state))
    pairs = geo.district_zip_pairs(state, t.zip_areas, scope.cell_degrees)
    codes = state.select("geo_id", "district_fips_code")
    return pairs.join(codes, "geo_id").select("district_fips_code", "zip_code").distinct().checkpoint()


def state_gifts(t, scope: Scope, mapping: DataFrame) -> DataFrame:
    """Kept gifts of all the state's districts with ``zip5`` and ``donor_key``, one row per gift."""
    g = contrib.named_gifts(
        t.contributions, t.committees, mapping.select("zip_code").distinct(), scope.conduit_ids, scope.pattern,
        fits_broadcast(mapping, scope.max_broadcast_rows), fits_broadcast(t.committees, scope.max_broadcast_rows),
    )
    return contrib.with_donor_key(g)


def in_districts(rows: DataFrame, mapping: DataFrame, scope: Scope) -> DataFrame:
    """``rows`` with ``zip5``, repeated for each district that the ZIP intersects."""
    m = mapping.select("district_fips_code", F.col("zip_code").alias("zip5"))
    return rows.join(F.broadcast(m) if fits_broadcast(mapping, scope.max_broadcast_rows) else m, "zip5")


def build_approx_zip_donor_counts(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Approximate distinct donors per district ZIP and cycle."""
    return summaries.approx_donor_counts(district_gifts(spark, data_dir, scope), ("zip5", "cycle"))


def build_approx_committee_donor_counts(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Approximate nationwide distinct donors per recipient and cycle."""
    return summaries.approx_donor_counts(national_keyed_gifts(spark, data_dir, scope), ("cycle", "cmte_id"))


def store_monthly_donor_sketches(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> str:
    """Write the district's per-(ZIP, cycle, month) donor sketches; return the folder.

    The table is partitioned by cycle below the shared folder, so a range
    rollup reads only the cycles it needs.  It holds one small row per ZIP
    and month whatever the number of gifts.
    """
    g = district_gifts(spark, data_dir, scope, extra_cols=("transaction_dt",))
    path = new_work_dir(spark, "monthly_donor_sketches")
    summaries.monthly_donor_sketches(g, ("zip5", "cycle")).write.partitionBy("cycle").parquet(path)
    return path


def build_donor_sketch_rollup(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """District gifts, dollars and approximate donors per ZIP and cycle, from stored monthly sketches.

    The gifts are scanned once to store the monthly sketches; the answer is
    then the merge of those sketches, the same merge a dashboard runs for
    any run of months without touching the gifts again.
    """
    path = store_monthly_donor_sketches(spark, data_dir, scope)
    stored = spark.read.schema(summaries.MONTHLY_SKETCH_SCHEMA).parquet(path)
    return summaries.rollup_donor_sketches(stored, ("zip5", "cycle"))


def build_approx_committee_gift_quantiles(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Nationwide median and 90th percentile gift per recipient and cycle."""
    g = reattributed_with_flag(spark, data_dir, scope, ("transaction_amt",))
    return summaries.approx_gift_quantiles(g, ("cycle", "cmte_id"))
