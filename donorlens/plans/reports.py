"""Jobs that build, store and export the donor report, and read it back."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.operators import identity, profiles, propensity, report, summaries
from donorlens.plans import district
from donorlens.plans.district import Scope
from donorlens.plans.summaries import in_districts, state_gifts, state_zip_districts
from donorlens.session import checkpoint_root, new_work_dir
from donorlens.sources import schemas
from donorlens.sources.tables import load_tables, write_table

# Options that make a CSV round trip exact: values are written as they are
# (no trimming of leading spaces), quotes are doubled, an empty string is a
# quoted "" and NULL is written as nothing.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
}
# A reader also takes text equal to its NULL marker for NULL, so the marker is a control
# character that no field consists of.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\x01"}


def _stored(spark: SparkSession, df: DataFrame, job: str, out: str | None, partition_by=()) -> str:
    return write_table(df, out or new_work_dir(spark, job), partition_by)


def _read_report(spark: SparkSession, path: str, schema) -> DataFrame:
    return report.order_report(spark.read.schema(schema).parquet(path))


def build_donor_report(
    spark: SparkSession, data_dir: str, scope: Scope = Scope(), out: str | None = None
) -> DataFrame:
    """The district donor report, stored as a table and read back in report order."""
    t = load_tables(spark, data_dir)
    rows = district.donor_report(spark, t, scope, ordered=False)
    path = _stored(spark, rows, "donor_report", out)
    return _read_report(spark, path, schemas.report_schema(scope.cycles))


def build_donor_report_either_cycle(
    spark: SparkSession, data_dir: str, scope: Scope = Scope(), out: str | None = None
) -> DataFrame:
    """The donor report for donors of any cycle, stored and read back."""
    return build_donor_report(spark, data_dir, replace(scope, anchor=None), out)


def build_donor_report_lookups(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Voter, contact and campaign lookups attached to the side-by-side profiles."""
    t = load_tables(spark, data_dir)
    checkpoint_root(spark)
    prof = district.district_profiles(t, scope)
    wide = report.compare_cycles(prof, scope.cycles, scope.anchor).checkpoint(eager=True)
    return district.report_from_side_by_side(spark, t, wide, scope)


def build_donor_report_all_districts(
    spark: SparkSession, data_dir: str, scope: Scope = Scope(), out: str | None = None
) -> DataFrame:
    """The donor report of every district of the state, in one pass over contributions.

    A donor key starts with its ZIP code, so each donor's row is built once, with
    its lookups, and only then repeated for every district that the ZIP
    intersects.  Stored partitioned by district.
    """
    t = load_tables(spark, data_dir)
    checkpoint_root(spark)
    mapping = state_zip_districts(t, scope)
    by = ("zip5",)
    prof = profiles.donor_profile(
        state_gifts(t, scope, mapping), scope.distinct_employment_cycles, scope.k, by=by
    )
    wide = report.compare_cycles(prof, scope.cycles, scope.anchor, by=by).checkpoint(eager=True)
    keys = wide.select("donor_key")
    if district.fits_broadcast(keys, scope.max_broadcast_rows):
        keys = F.broadcast(keys)
    voters, contacts, campaign = district.lookups(t, keys)
    donors = report.attach_lookups(wide, voters, contacts, campaign, scope.cycles, keep=by)
    rows = in_districts(donors, mapping, scope).drop("zip5")
    rows = rows.select(F.lit(scope.state).alias("state_fips_code"), *rows.columns)
    path = _stored(spark, rows, "donor_report_all_districts", out, partition_by=("district_fips_code",))
    cols = ["state_fips_code", "district_fips_code", *report.report_columns(scope.cycles)]
    # A district code must stay text: the reader would take the folder name '01' for a number.
    return spark.read.schema(rows.schema).parquet(path).select(*cols)


def build_donor_report_csv_export(
    spark: SparkSession, data_dir: str, scope: Scope = Scope(), out: str | None = None
) -> DataFrame:
    """Export the report as a folder of CSV files and read it back with the report schema."""
    t = load_tables(spark, data_dir)
    rows = district.donor_report(spark, t, scope, ordered=False)
    path = out or new_work_dir(spark, "donor_report_csv")
    rows.write.options(**CSV_OPTIONS).csv(path)
    schema = schemas.report_schema(scope.cycles)
    back = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    return report.order_report(back)


def _report(spark: SparkSession, data_dir: str, scope: Scope) -> DataFrame:
    return district.donor_report(spark, load_tables(spark, data_dir), scope, ordered=False)


def build_match_rate_summary(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """How many report rows found a voter, a contact, a campaign total, and all three."""
    r = _report(spark, data_dir, scope)
    v, c, g = (F.col("voter_key").isNotNull(), F.col("contact_key").isNotNull(),
               F.col("total_to_candidate").isNotNull())
    return r.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(v, 1)).alias("n_voter"),
        F.count(F.when(c, 1)).alias("n_contact"),
        F.count(F.when(g, 1)).alias("n_campaign"),
        F.count(F.when(v & c & g, 1)).alias("n_all"),
    )


def build_enrollment_breakdown(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Party enrollment of the district's 2020 donors: donors and 2020 dollars."""
    r = _report(spark, data_dir, scope)
    return r.groupBy("enrollment").agg(
        F.count(F.lit(1)).alias("n_donors"),
        F.sum("total_2020").cast("decimal(38,2)").alias("total_2020"),
    )


def build_prospects_without_campaign_gift(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """District donors of 2020 who never gave to the campaign, largest first."""
    r = _report(spark, data_dir, scope)
    return (
        r.where(F.col("total_to_candidate").isNull())
        .select("donor_key", "total_2020", "enrollment", "contact_key", "PreferredEmail")
        .orderBy(F.col("total_2020").desc_nulls_last(), F.col("donor_key").asc())
    )


def build_campaign_donors_outside_report(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Campaign givers with no 2020 giving profile in the district."""
    t = load_tables(spark, data_dir)
    prof = summaries.light_profiles(district.kept_gifts(t, scope))
    donors = prof.where(F.col("cycle") == F.lit(2020)).select(F.col("donor_key").alias("campaign_key"))
    totals = identity.campaign_totals(t.campaign_gifts).where(F.col("campaign_key").isNotNull())
    return totals.join(donors, "campaign_key", "left_anti")


def build_campaign_donor_propensity(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """Each district donor (either cycle) scored for giving to the campaign."""
    rows = _report(spark, data_dir, replace(scope, anchor=None)).checkpoint()
    scored, _ = propensity.score_donors(propensity.donor_features(rows))
    return scored
