"""Jobs for the campaign: whom to ask, for how much, what will come in, and what changed."""

from __future__ import annotations

import datetime
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.operators import campaign, propensity, report
from donorlens.plans import district
from donorlens.plans.district import Scope
from donorlens.session import checkpoint_root, new_work_dir
from donorlens.sources import schemas
from donorlens.sources.tables import DonorTables, load_tables, write_table
from donorlens.streaming.store import VersionedTable


def build_campaign_donor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign's donors by how recently, how often and how much they gave."""
    checkpoint_root(spark)
    return campaign.donor_segments(load_tables(spark, data_dir, ("campaign_gifts",)).campaign_gifts)


def build_campaign_receipts_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = datetime.date(2020, 6, 28),
    election: datetime.date = datetime.date(2020, 11, 3),
    errors_out: str | None = None,
) -> DataFrame:
    """What each week up to the election will bring in, next to what it did.

    The forecast's error, next to that of repeating the recent weekly average, is written
    as a one-row table to ``errors_out``.
    """
    checkpoint_root(spark)
    weeks = campaign.receipts_forecast(load_tables(spark, data_dir, ("campaign_gifts",)).campaign_gifts, as_of, election)
    write_table(campaign.forecast_errors(weeks), errors_out or new_work_dir(spark, "campaign_receipts_forecast_errors"))
    return weeks.select("week", "forecast", "actual")


def build_suggested_ask_amounts(spark: SparkSession, data_dir: str, scope: Scope = Scope()) -> DataFrame:
    """How much to ask each district donor (of any cycle) to give the campaign."""
    t = load_tables(spark, data_dir)
    donors = district.donor_report(spark, t, replace(scope, anchor=None), ordered=False)
    return campaign.suggested_asks(propensity.donor_features(donors), campaign.usual_gifts(t.campaign_gifts))


def tables_as_of(tables: DonorTables, day: datetime.date) -> DonorTables:
    """The tables with only the filings and campaign gifts dated on or before ``day``."""
    return replace(
        tables,
        contributions=tables.contributions.where(F.col("transaction_dt") <= F.lit(day)),
        campaign_gifts=tables.campaign_gifts.where(F.to_date("Receipt_Date") <= F.lit(day)),
    )


def dated_report(spark: SparkSession, tables: DonorTables, scope: Scope, day: datetime.date, root: str) -> DataFrame:
    """The donor report stored under ``day`` below ``root``; it is built only if there is none yet."""
    reports = VersionedTable(spark, root, schemas.report_schema(scope.cycles))
    number = int(day.strftime("%Y%m%d"))
    if not reports.has(number):
        reports.write(number, district.donor_report(spark, tables, scope, ordered=False))
    return reports.read(before=number + 1)


def build_donor_report_changes(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    as_of: datetime.date = datetime.date(2020, 6, 30),
    today: datetime.date | None = None,
    reports_dir: str | None = None,
) -> DataFrame:
    """District donors who are new in the report since ``as_of``, or whose row changed.

    Both reports stay stored under their dates below ``reports_dir``, so a later run with
    the same folder compares with what was reported then. ``today`` is a day after ``as_of``.
    """
    tables = load_tables(spark, data_dir)
    root = reports_dir or new_work_dir(spark, "dated_reports")
    today = today or max(datetime.date.today(), as_of + datetime.timedelta(days=1))
    if today <= as_of:
        raise ValueError("today must be later than as_of")
    earlier = dated_report(spark, tables_as_of(tables, as_of), scope, as_of, root)
    later = dated_report(spark, tables, scope, today, root)
    return report.report_changes(earlier, later, f"total_{scope.anchor or max(scope.cycles)}")
