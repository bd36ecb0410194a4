"""Profiles agree with a direct computation on random gifts, at any partitioning."""

from __future__ import annotations

from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from donorlens.operators import profiles

KEYS = ["10001+ann+lee", "10002+bo+ray"]
NAMES = ["ALPHA", "BETA", None]
JOBS = [("NURSE", "CLINIC"), ("RN", None), ("CHEF", "CAFE")]

gift = st.tuples(
    st.sampled_from(KEYS), st.sampled_from([2018, 2020]),
    st.one_of(st.none(), st.integers(-50, 300).map(lambda x: D(x) / 2)),
    st.sampled_from(NAMES), st.sampled_from(JOBS),
)


def naive(rows, k=5):
    out = {}
    for key, cycle in {(r[0], r[1]) for r in rows}:
        g = [r for r in rows if (r[0], r[1]) == (key, cycle)]
        amts = [r[2] for r in g if r[2] is not None]
        order = sorted(g, key=lambda r: (r[2] is None, -(r[2] or 0), r[3] is None, r[3] or ""))[:k]
        texts = []
        for r in order:
            if r[2] is not None and r[3] is not None:
                t = format(r[2].quantize(D("0.01")), "f").rstrip("0").rstrip(".")
                texts.append(f"${t} {r[3]}")
        items = sorted(" " + o + "/" + e for _, _, _, _, (o, e) in g if o is not None and e is not None)
        if cycle == 2020:
            items = sorted(set(items))
        out[(key, cycle)] = (
            sum(amts) if amts else None, max(amts) if amts else None, len(amts),
            ",".join(texts) or None, ",".join(items) or None,
        )
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(gift, min_size=1, max_size=25), parts=st.integers(1, 5))
def test_profiles_match_direct_computation(spark, rows, parts):
    df = spark.createDataFrame(
        [(k, c, a, n, o, e) for k, c, a, n, (o, e) in rows],
        "donor_key string, cycle int, transaction_amt decimal(18,2), cmte_nm string, occupation string, employer string",
    ).repartition(parts)
    got = {
        (r.donor_key, r.cycle): (r.total, r.largest, r.number_of_donations, r.list, r.employment)
        for r in profiles.donor_profile(df, (2020,), 5).collect()
    }
    want = naive(rows)
    assert set(got) == set(want)
    for key, (total, largest, count, lst, emp) in want.items():
        g = got[key]
        assert (g[0], g[1], g[2], g[4]) == (total, largest, count, emp)
        assert g[3] == lst
