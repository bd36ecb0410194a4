"""Report-level rules: empty districts, all districts in one pass, ordering."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from donorlens.plans import reports
from donorlens.plans.district import Scope
from tests.reference import bag


def test_unknown_district_gives_an_empty_report_with_all_columns(spark, small_dir):
    df = reports.build_donor_report(spark, small_dir, replace(Scope(), district="DISTRICT"))
    assert len(df.columns) == 57 and df.count() == 0


def test_all_districts_equal_single_district_reports(spark, mid_dir):
    every = reports.build_donor_report_all_districts(spark, mid_dir)
    for district in ("12", "01"):
        single = reports.build_donor_report(spark, mid_dir, replace(Scope(), district=district))
        part = every.where(F.col("district_fips_code") == district).drop("state_fips_code", "district_fips_code")
        assert bag(part.collect()) == bag(single.collect())
    assert every.select("district_fips_code", "donor_key").distinct().count() == every.count()


def test_report_order(spark, mid_dir):
    rows = reports.build_donor_report(spark, mid_dir).collect()
    keys = [(r.total_to_candidate is None, -(r.total_to_candidate or 0), r.donor_key) for r in rows]
    assert keys == sorted(keys)
    assert len({r.donor_key for r in rows}) == len(rows)


def test_district_codes_stay_text(spark, small_dir):
    rows = reports.build_donor_report_all_districts(spark, small_dir)
    assert dict(rows.dtypes)["district_fips_code"] == "string"
    assert all(len(r[0]) == 2 for r in rows.select("district_fips_code").distinct().collect())
    assert reports.build_donor_report_all_districts(spark, small_dir, Scope(state="00")).collect() == []
