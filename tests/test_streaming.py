"""Streams and incremental stores: several batches, restarts and re-runs give the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from donorlens.plans import gifts, people
from donorlens.plans.district import Scope, zip_set
from donorlens.sources import schemas
from donorlens.sources.tables import load_tables, read_table
from donorlens.streaming import jobs
from donorlens.streaming.profiles import ProfileStore, upsert_profile_batches
from donorlens.streaming.report_refresh import ReportStore, refresh_report
from tests.reference import bag


def _split_files(spark, df, folder, n):
    """Write ``df`` as ``n`` files in ``folder`` (by ranges of a row number)."""
    ranked = df.withColumn("_k", F.monotonically_increasing_id())
    cuts = ranked.approxQuantile("_k", [i / n for i in range(1, n)], 0.0)
    bounds = [None] + cuts + [None]
    for i in range(n):
        part = ranked
        if bounds[i] is not None:
            part = part.where(F.col("_k") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("_k") <= bounds[i + 1])
        part.drop("_k").coalesce(1).write.parquet(os.path.join(folder, f"batch{i}"))
    return [os.path.join(folder, f"batch{i}") for i in range(n)]


def _stage(spark, tmp_path, data_dir, table, n):
    """(landing folder of ``table``, folder of tables) with the table in ``n`` files."""
    src = read_table(spark, data_dir, table)
    parts = _split_files(spark, src, str(tmp_path / "parts"), n)
    tables = tmp_path / "landing"
    landing = tables / f"{table}.parquet"
    landing.mkdir(parents=True)
    files = []
    for i, p in enumerate(parts):
        for f in sorted(os.listdir(p)):
            if f.endswith(".parquet"):
                target = landing / f"part-{i}.parquet"
                os.link(os.path.join(p, f), target)
                files.append(target)
    return str(landing), str(tables)


def test_kept_gifts_stream_in_batches_and_restart(spark, tmp_path, mid_dir):
    landing, _ = _stage(spark, tmp_path, mid_dir, "contributions", 3)
    t = load_tables(spark, mid_dir, ("districts", "zip_areas", "committees"))
    zips = zip_set(t, Scope()).checkpoint()
    from donorlens.streaming.campaign import stream_kept_gifts

    work = str(tmp_path / "work")
    q = stream_kept_gifts(spark, landing, t, zips, f"{work}/sink", f"{work}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    # A restart with nothing new must not write anything twice.
    q = stream_kept_gifts(spark, landing, t, zips, f"{work}/sink", f"{work}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    got = spark.read.parquet(f"{work}/sink")
    want = gifts.district_gifts(spark, mid_dir)
    cols = got.columns
    assert bag(got.select(*cols).collect()) == bag(want.select(*cols).collect())


def test_profile_stream_equals_batch_profiles(spark, tmp_path, mid_dir):
    landing, _ = _stage(spark, tmp_path, mid_dir, "contributions", 3)
    t = load_tables(spark, mid_dir, ("districts", "zip_areas", "committees"))
    from donorlens.streaming.profiles import stream_profiles

    work = str(tmp_path / "work")
    stream_profiles(spark, landing, t, f"{work}/store", f"{work}/ck", max_files_per_trigger=1).awaitTermination()
    store = ProfileStore(spark, f"{work}/store")
    assert len(store.profiles.versions()) == 3
    want = gifts.build_donor_cycle_profiles(spark, mid_dir)
    assert bag(store.current().collect()) == bag(want.select(*store.current().columns).collect())


def test_profile_upserts_are_idempotent_and_resume(spark, tmp_path, mid_dir):
    t = load_tables(spark, mid_dir, ("districts", "zip_areas", "committees", "contributions"))
    c = t.contributions
    parts = [c.where(F.col("sub_id") % 2 == 0), c.where(F.col("sub_id") % 2 == 1)]
    root = str(tmp_path / "store")
    upsert_profile_batches(spark, root, t, [(0, parts[0])])
    first = bag(ProfileStore(spark, root).current().collect())
    # Re-applying batch 0 changes nothing; then the run resumes with batch 1.
    store = upsert_profile_batches(spark, root, t, [(0, parts[0]), (1, parts[1])])
    assert store.profiles.versions() == [0, 1]
    assert bag(store.profiles.read(before=1).collect()) == first
    want = gifts.build_donor_cycle_profiles(spark, mid_dir)
    assert bag(store.current().collect()) == bag(want.select(*store.current().columns).collect())


def test_campaign_streams(spark, tmp_path, mid_dir):
    _, tables = _stage(spark, tmp_path, mid_dir, "campaign_gifts", 2)
    out = str(tmp_path / "out")
    totals = jobs.build_streaming_campaign_totals(spark, tables, out=out, max_files_per_trigger=1)
    assert bag(totals.collect()) == bag(people.build_campaign_totals(spark, mid_dir).collect())
    daily = jobs.build_streaming_daily_campaign_receipts(spark, tables, out=out + "d", max_files_per_trigger=1)
    g = read_table(spark, mid_dir, "campaign_gifts")
    want = g.groupBy(F.to_date("Receipt_Date").alias("receipt_day")).agg(
        F.count(F.lit(1)).alias("n_receipts"), F.sum("Amount").cast(schemas.MONEY_SUM).alias("total")
    )
    assert bag(daily.collect()) == bag(want.collect())


def test_refresh_recomputes_donors_only(spark, tmp_path, mid_dir, monkeypatch):
    asked, rows_for = [], ReportStore._rows_for
    monkeypatch.setattr(ReportStore, "_rows_for", lambda self, keys, batch: asked.append(keys) or rows_for(self, keys, batch))
    t = load_tables(spark, mid_dir, ("districts", "zip_areas", "committees", "contributions", "voters"))
    store = refresh_report(spark, str(tmp_path), t, [(0, {"contributions": t.contributions}), (1, {"voters": t.voters})])
    donors = store.profiles.current().select("donor_key")
    assert asked[1].count() > 0
    assert asked[1].join(donors, "donor_key", "left_anti").count() == 0
