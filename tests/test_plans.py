"""Physical plans: no pair-all joins, no Python outside the geometry kernel, one scan."""

from __future__ import annotations

import pytest

from donorlens.plans import gifts, people, quality, reports, summaries
from donorlens.plans.district import Scope, district_profiles
from donorlens.operators import report
from donorlens.sources.tables import load_tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    gifts.build_named_gifts, gifts.build_donor_cycle_profiles, gifts.build_top_gifts,
    summaries.build_co_giving_committee_pairs, summaries.build_committee_top_donors,
    summaries.build_district_donor_counts, people.build_consolidated_voters, quality.build_amended_refilings,
    reports.build_match_rate_summary,
]


@pytest.mark.parametrize("fn", JOBS, ids=lambda f: f.__name__)
def test_no_pair_all_joins(spark, small_dir, fn):
    text = plan_text(fn(spark, small_dir))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_python_only_in_the_geometry_kernel(spark, small_dir):
    text = plan_text(gifts.build_donor_cycle_profiles(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    t = load_tables(spark, small_dir, ("contributions",))
    from donorlens.operators import contributions as contrib

    assert "Python" not in plan_text(contrib.reattribute_conduits(t.contributions))


def test_profiles_read_contributions_once(spark, small_dir):
    t = load_tables(spark, small_dir)
    wide = report.compare_cycles(district_profiles(t, Scope()))
    text = plan_text(wide)
    assert text.count("contributions.parquet") == 1


def test_filters_reach_the_scan(spark, small_dir):
    text = plan_text(gifts.build_zip_restricted_gifts(spark, small_dir))
    assert "PushedFilters: [IsNotNull(cmte_id)" in text
    t = load_tables(spark, small_dir, ("districts",))
    from donorlens.operators import geo

    assert "EqualTo(state_fips_code,36)" in plan_text(geo.select_district(t.districts, "36", "12"))


def test_hot_keys_are_combined_before_the_shuffle(spark, small_dir):
    # Profiles: the first aggregation runs partially on the map side.
    text = plan_text(gifts.build_donor_cycle_profiles(spark, small_dir))
    assert "partial_count(1)" in text
    assert text.count("Exchange hashpartitioning") >= 2
    # Top gifts: Spark limits each task to k rows per donor before the shuffle.
    top = plan_text(gifts.build_top_gifts(spark, small_dir))
    assert "WindowGroupLimit" in top
