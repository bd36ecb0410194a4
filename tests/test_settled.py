"""Settled gifts: hand-made filings with a known outcome, and reference SQL over the odd tables."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from donorlens.operators import giving, settlement
from donorlens.plans import settled
from donorlens.plans.settled_sql import SETTLED_SQL, settled_sql
from tests.reference import compare, duck

CONDUIT = "C00401224"
SCHEMA = (
    "sub_id long, cycle int, cmte_id string, amndt_ind string, tran_id string, file_num long, transaction_tp string, "
    "memo_text string, name string, zip_code string, transaction_dt date, transaction_amt decimal(18,2)"
)


def filing(sub_id, cmte_id="C1", amndt="N", tran_id=None, file_num=1, tp="15", memo=None, amount="10.00", cycle=2020, name="DOE, JANE"):
    date = datetime.date(2020, 5, 1)
    return (sub_id, cycle, cmte_id, amndt, tran_id, file_num, tp, memo, name, "100012222", date, Decimal(amount) if amount else None)


def reasons(spark, rows):
    """Row ids with their reasons, for filings made up for the test."""
    filings = settlement.credited_filings(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = sorted((r.sub_id, r.reason or "") for r in settlement.judged_filings(filings).collect())
    kept = sorted(r.sub_id for r in settlement.settled_gifts(filings).collect())
    assert kept == [i for i, reason in found if not reason]
    return found


def test_amendments_replace_earlier_versions(spark):
    rows = [
        filing(1, tran_id="T"), filing(2, amndt="A", tran_id="T", file_num=2), filing(3, amndt="A", tran_id="T", file_num=2),
        filing(4, tran_id="T", file_num=3),  # a later row stays: no amendment follows it
        filing(5, tran_id="T", cycle=2018), filing(6, cmte_id="C2", tran_id="T"),
        filing(7, tran_id=" "), filing(8, amndt="A", tran_id=" ", file_num=2), filing(9), filing(10, amndt="A", file_num=2),
        filing(11, cmte_id=None, tran_id="T"), filing(12, cmte_id=None, amndt="A", tran_id="T", file_num=5),
    ]
    old = {1, 2, 11}
    assert reasons(spark, rows) == [(i, "older version" if i in old else "") for i in range(1, 13)]


def test_conduit_rows_cancel_receipts_one_by_one(spark):
    memo = "EARMARKED FOR ALPHA (C7)"
    rows = [
        filing(1, cmte_id=CONDUIT, memo=memo), filing(2, cmte_id=CONDUIT, memo=memo), filing(2, cmte_id=CONDUIT, memo=memo),
        filing(12, cmte_id="C7", tp="15E"), filing(11, cmte_id="C7", tp="15E"), filing(13, cmte_id="C7", tp="15E"),
        filing(14, cmte_id="C7", tp="15"), filing(15, cmte_id="C7", tp="15E", amount="10.01"),
        filing(16, cmte_id="C7", tp="15E", name="NO COMMA"), filing(17, cmte_id=CONDUIT, memo=memo, name="NO COMMA"),
        filing(18, cmte_id="C7", tp="15E", amount=None), filing(19, cmte_id=CONDUIT, memo=memo, amount=None),
    ]
    want = {11: "filed twice", 12: "filed twice"}
    assert reasons(spark, rows) == sorted([(i, want.get(i, "")) for i in (1, 2, *range(11, 20))] + [(2, "repeat")])


def test_an_older_conduit_row_cancels_nothing(spark):
    rows = [
        filing(1, cmte_id=CONDUIT, memo="C7", tran_id="T"), filing(2, cmte_id=CONDUIT, memo="C7", tran_id="T", amndt="A", file_num=2, amount="20.00"),
        filing(3, cmte_id="C7", tp="15E"), filing(4, cmte_id="C7", tp="15E", amount="20.00"),
    ]
    assert reasons(spark, rows) == [(1, "older version"), (2, ""), (3, ""), (4, "filed twice")]


def test_lifecycle_over_uneven_cycles(spark):
    totals = spark.createDataFrame(
        [("a", 2012, Decimal(5)), ("a", 2020, Decimal(9)), ("b", 2018, Decimal(-1)), ("b", 2020, Decimal(2)), ("c", 2012, Decimal(0))],
        "donor_key string, cycle int, total decimal(28,2)",
    )
    got = sorted((r.donor_key, r.cycle, r.status, r.amount, r.change) for r in giving.donor_lifecycle(totals, [2012, 2018, 2019, 2020]).collect())
    assert got == [
        ("a", 2012, "new", 5, None), ("a", 2018, "lapsed", 0, -5), ("a", 2019, "gone", 0, 0), ("a", 2020, "returned", 9, 9),
        ("b", 2020, "new", 2, None),
    ]


def test_every_removed_row_has_a_table(spark, odd_dir, tmp_path):
    out = str(tmp_path / "settled")
    gifts = settled.build_settled_contributions(spark, odd_dir, out=out)
    removed = spark.read.parquet(f"{out}/outcome=removed")
    assert gifts.count() + removed.count() == spark.read.parquet(f"{odd_dir}/contributions.parquet").count()
    assert {r.reason for r in removed.select("reason").distinct().collect()} >= {"repeat", "older version"}


@pytest.fixture(scope="module")
def con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", SETTLED_SQL)
def test_matches_reference(spark, con, odd_dir, name):
    ok, _, (missing, extra) = compare(con, settled_sql(name), getattr(settled, "build_" + name)(spark, odd_dir))
    assert ok, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"


def test_repeated_rows_change_nothing(spark, small_dir, tmp_path):
    for name in ("contributions", "committees", "districts", "zip_areas"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        table = table.union(table.where(F.col("cycle") == 2020)) if name[0] == "c" else table
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    for build in (settled.build_committee_donor_retention, settled.build_donors_at_limit):
        assert sorted(build(spark, str(tmp_path)).collect()) == sorted(build(spark, small_dir).collect())


def test_estimates_divide_shared_zips(spark):
    gifts = spark.createDataFrame(
        [(2020, "11111", Decimal(10)), (2020, "111112222", None), (2020, "22222", Decimal(8)), (2020, "33333", Decimal(1)), (2018, None, Decimal(3))],
        "cycle int, zip_code string, transaction_amt decimal(18,2)",
    )
    shares = spark.createDataFrame([("A", "11111", 0.25), ("B", "11111", 0.5), ("A", "22222", 1.0), ("B", "22222", 0.6)], "geo_id string, zip_code string, area_share double")
    got = {(r.cycle, r.geo_id): (r.est_gifts, r.est_total) for r in giving.district_estimates(gifts, shares).collect()}
    want = {(2020, "A"): (0.5 + 1 / 1.6, 2.5 + 8 / 1.6), (2020, "B"): (1 + 0.6 / 1.6, 5 + 4.8 / 1.6), (2020, None): (1.5, 3.5), (2018, None): (1, 3)}
    assert got == {k: pytest.approx(v) for k, v in want.items()}
