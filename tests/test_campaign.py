"""Campaign jobs: reference SQL, hand-made receipts, and a report that changes."""

from __future__ import annotations

import datetime
import random
from decimal import Decimal
from importlib import resources

import pytest
from pyspark.sql import functions as F

from donorlens.operators import campaign, propensity
from donorlens.plans import campaign as jobs
from donorlens.plans import reports
from tests.reference import compare, duck

RECEIPTS = "Receipt_ID string, Receipt_Date timestamp_ntz, Donor_First_Name string, Donor_Last_Name string, Donor_ZIP string, Amount decimal(18,2)"


def receipts(spark, rows):
    """Gifts made up for the test: (day, amount), each repeated once in the export."""
    made = [(str(i), datetime.datetime.combine(d, datetime.time(23, 30)), "A", f"B{i}", "1", Decimal(str(a))) for i, (d, a) in enumerate(rows)]
    return spark.createDataFrame(made + made, RECEIPTS)


@pytest.mark.parametrize("table", ["odd_dir", "mid_dir"])
def test_segments_match_reference(spark, request, table):
    data_dir = request.getfixturevalue(table)
    sql = resources.files("donorlens.plans").joinpath("campaign_donor_segments.sql").read_text()
    ok, _, differences = compare(duck(data_dir), sql, jobs.build_campaign_donor_segments(spark, data_dir))
    assert ok, differences


def test_rows_below_over_many_ranges(spark):
    values = [random.Random(1).randrange(300) for _ in range(4000)]
    got = campaign.rows_below(spark.createDataFrame([(v,) for v in values], "v int"), "v").collect()
    assert {r.v: r.below for r in got} == {v: sum(w < v for w in values) for v in set(values)}


def test_forecast_follows_a_trend_and_ignores_later_receipts(spark):
    as_of, election = datetime.date(2020, 6, 28), datetime.date(2020, 7, 21)
    monday = datetime.date(2020, 5, 4)
    past = [(monday + datetime.timedelta(weeks=w, days=w % 7), 100 + 10 * w) for w in range(8)]
    later = [(datetime.date(2020, 6, 29), 70), (datetime.date(2020, 7, 5), -20), (datetime.date(2020, 7, 26), 5), (datetime.date(2020, 7, 27), 9)]
    rows = campaign.receipts_forecast(receipts(spark, past + later), as_of, election).orderBy("week").collect()
    assert [(r.week.day, r.actual) for r in rows] == [(29, 50), (6, 0), (13, 0), (20, 5)]
    assert [r.forecast for r in rows] == pytest.approx([180, 190, 200, 210])
    without = campaign.receipts_forecast(receipts(spark, past), as_of, election).orderBy("week").collect()
    assert [r.forecast for r in without] == [r.forecast for r in rows]
    assert {r.forecast for r in campaign.receipts_forecast(receipts(spark, later), as_of, election).collect()} == {None}


def test_forecast_error_is_stored(spark, mid_dir, tmp_path):
    jobs.build_campaign_receipts_forecast(spark, mid_dir, errors_out=f"{tmp_path}/errors")
    row = spark.read.parquet(f"{tmp_path}/errors").first()
    assert row.n_weeks == 19 and row.forecast_error < row.recent_average_error


def test_asks_learn_from_similar_donors(spark):
    """Donors made up for the test give the campaign a tenth of their largest gift."""
    r = random.Random(2)
    rows = [(f"d{i}", float(r.choice([100, 500, 2500])), i % 5 == 0) for i in range(400)]
    features = spark.createDataFrame(rows, "donor_key string, largest double, holdout boolean")
    features = features.select("*", *[(F.log1p("largest") if f == "log_largest_2020" else F.lit(0.0)).alias(f) for f in propensity.FEATURES])
    gifts = spark.createDataFrame([(k, v / 10) for k, v, _ in rows[:300]], "donor_key string, gift double")
    got = {x.donor_key: x for x in campaign.suggested_asks(features, gifts).collect()}
    assert len(got) == 400
    assert sum(got[k].suggested_ask == v / 10 for k, v, _ in rows) > 380
    assert {x.basis for x in got.values()} == {"similar donors"} and got["d0"].model_error < got["d0"].median_error
    plain = campaign.suggested_asks(features, gifts.withColumn("gift", F.lit(40.0))).collect()
    assert {(x.suggested_ask, x.basis) for x in plain} == {(Decimal("35.00"), "median gift")}
    assert campaign.suggested_asks(features, gifts.limit(0)).count() == 0


def test_report_changes(spark, small_dir, tmp_path):
    as_of, root = datetime.date(2020, 6, 30), str(tmp_path / "reports")
    got = {r.donor_key: r for r in jobs.build_donor_report_changes(spark, small_dir, reports_dir=root).collect()}
    after = {r.donor_key: r.asDict() for r in reports.build_donor_report(spark, small_dir).collect()}
    before = {r.donor_key: r.asDict() for r in spark.read.parquet(f"{root}/v=000020200630").collect()}
    want = {k: [c for c in row if k in before and row[c] != before[k][c]] for k, row in after.items() if before.get(k) != row}
    assert {k: r.changed_columns for k, r in got.items()} == want
    for k, r in got.items():
        assert r.change == ("changed" if k in before else "added")
        assert (r.total_2020_before, r.total_2020_after) == (before.get(k, {}).get("total_2020"), after[k]["total_2020"])
    # A later run compares with the stored reports, not with rebuilt ones.
    again = jobs.build_donor_report_changes(spark, small_dir, as_of=datetime.date.today(), today=datetime.date(2300, 1, 1), reports_dir=root)
    assert again.count() == 0
    with pytest.raises(ValueError):
        jobs.build_donor_report_changes(spark, small_dir, as_of=as_of, today=as_of)
