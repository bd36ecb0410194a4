"""Every query with reference SQL returns the same bag of rows as DuckDB.

Run over the small tables with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from donorlens.plans import geography, gifts, people, quality, reports, summaries
from donorlens.plans.reference_sql import QUERIES, reference_sql
from donorlens.streaming import jobs as streaming
from tests.reference import compare, duck

MODULES = (geography, gifts, people, quality, reports, summaries, streaming)


def job(name):
    for m in MODULES:
        fn = getattr(m, "build_" + name, None)
        if fn is not None:
            return fn
    return None


NAMES = [n for n in QUERIES if job(n) is not None]


@pytest.fixture(scope="module")
def con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, con, odd_dir, name):
    ok, cols, (missing, extra) = compare(con, reference_sql(name), job(name)(spark, odd_dir))
    assert ok, f"{name}: missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"


def test_most_queries_have_reference_sql():
    assert len(NAMES) >= 50
