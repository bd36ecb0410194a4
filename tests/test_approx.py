"""Sketch-based summaries stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from donorlens.plans import gifts, summaries


def test_approx_donor_counts_within_five_percent(spark, mid_dir):
    approx = summaries.build_approx_committee_donor_counts(spark, mid_dir)
    exact = gifts.national_keyed_gifts(spark, mid_dir).groupBy("cycle", "cmte_id").agg(
        F.countDistinct("donor_key").alias("exact"), F.count(F.lit(1)).alias("rows")
    )
    rows = approx.join(exact, ["cycle", "cmte_id"]).collect()
    assert rows and all(r.n_gifts == r.rows for r in rows)
    assert all(abs(r.approx_donors - r.exact) <= 0.05 * r.exact for r in rows)
    zips = summaries.build_approx_zip_donor_counts(spark, mid_dir).join(
        summaries.build_zip_cycle_totals(spark, mid_dir), ["zip5", "cycle"]
    ).collect()
    assert zips and all(abs(r.approx_donors - r.n_donors) <= 0.05 * r.n_donors for r in zips)


def test_quantiles_within_one_percent_of_rank(spark, mid_dir):
    q = summaries.build_approx_committee_gift_quantiles(spark, mid_dir).collect()
    g = gifts.reattributed_with_flag(spark, mid_dir, cols=("transaction_amt",)).where(
        F.col("transaction_amt").isNotNull()
    )
    amounts = {}
    for r in g.select("cycle", "cmte_id", "transaction_amt").collect():
        amounts.setdefault((r.cycle, r.cmte_id), []).append(float(r.transaction_amt))
    import math

    for r in q:
        values = sorted(amounts[(r.cycle, r.cmte_id)])
        n = len(values)
        assert r.n_gifts == n
        slack = max(1, math.ceil(0.01 * n))
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_stored_monthly_sketches_roll_up_within_five_percent(spark, mid_dir):
    from donorlens.operators import summaries as ops

    rolled = {(r.zip5, r.cycle): r for r in summaries.build_donor_sketch_rollup(spark, mid_dir).collect()}
    exact = {(r.zip5, r.cycle): r for r in summaries.build_zip_cycle_totals(spark, mid_dir).collect()}
    assert rolled and rolled.keys() == exact.keys()
    for key, r in rolled.items():
        assert r.n_gifts == exact[key].n_gifts and r.total == exact[key].total
        assert abs(r.approx_donors - exact[key].n_donors) <= 0.05 * exact[key].n_donors

    # A run of months: merged sketches against exact distinct donors of the same gifts.
    stored = spark.read.parquet(summaries.store_monthly_donor_sketches(spark, mid_dir))
    first, last = "2019-04-01", "2020-03-01"
    ranged = {(r.zip5, r.cycle): r for r in ops.rollup_donor_sketches(stored, ("zip5", "cycle"), first, last).collect()}
    g = gifts.district_gifts(spark, mid_dir, extra_cols=("transaction_dt",)).where(
        F.col("transaction_dt").between(F.to_date(F.lit(first)), F.last_day(F.to_date(F.lit(last))))
    )
    truth = {
        (r.zip5, r.cycle): r
        for r in g.groupBy("zip5", "cycle").agg(
            F.countDistinct("donor_key").alias("donors"), F.count(F.lit(1)).alias("n")
        ).collect()
    }
    assert ranged and ranged.keys() == truth.keys()
    for key, r in ranged.items():
        assert r.n_gifts == truth[key].n
        assert abs(r.approx_donors - truth[key].donors) <= 0.05 * truth[key].donors
