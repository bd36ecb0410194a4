"""Party scores against a dense solution of the same equations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from donorlens.operators import party_lean

GIFTS = "donor_key string, recipient_id string, transaction_amt double"
COMMITTEES = "cmte_id string, cmte_pty_affiliation string"


def dense_scores(gifts, fixed):
    """Solve all equations at once by least squares, each connected group by itself."""
    weight = {}
    for donor, committee, amount in gifts:
        if donor is not None:
            weight[donor, committee] = weight.get((donor, committee), 0) + amount
    weight = {k: w for k, w in weight.items() if w > 0}
    nodes = sorted({("donor", d) for d, _ in weight} | {("committee", c) for _, c in weight})
    at = {n: i for i, n in enumerate(nodes)}
    flow = np.zeros((len(nodes), len(nodes)))
    for (d, c), w in weight.items():
        flow[at["donor", d], at["committee", c]] = flow[at["committee", c], at["donor", d]] = w
    known = {i: fixed[n[1]] for n, i in at.items() if n[0] == "committee" and n[1] in fixed}
    reached = np.isin(np.arange(len(nodes)), list(known))
    for _ in nodes:
        reached = reached | ((flow @ reached) > 0)
    rows, goal = flow / flow.sum(axis=1, keepdims=True) - np.eye(len(nodes)), np.zeros(len(nodes))
    for i, score in known.items():
        rows[i], goal[i] = np.eye(len(nodes))[i], score
    found = np.zeros(len(nodes))
    found[reached] = np.linalg.solve(rows[np.ix_(reached, reached)], goal[reached])
    return {n: float(found[i]) if reached[i] else None for n, i in at.items()}


def test_scores_match_a_dense_solution(spark, tmp_path):
    r = random.Random(4)
    parties = {f"C{i:02}": ["DEM", "REP", None, "IND"][i % 4] for i in range(40)}
    gifts = [(f"d{r.randrange(150)}", f"C{min(int(r.expovariate(0.1)), 39):02}", float(r.choice([5, 50, 500, -20]))) for _ in range(500)]
    # Far from any party: a chain of free committees; apart: no party at all; one-sided groups.
    gifts += [(f"x{i}", c, 100.0) for i in range(12) for c in (f"F{i}", f"F{i + 1}")] + [("x0", "C00", 1.0), ("x11", "C01", 0.5)]
    gifts += [("alone", "F90", 5.0), ("alone", "F91", 5.0), ("left", "C00", 5.0), ("left", "F80", 3.0), ("right", "C01", 5.0), ("right", "F81", 1.0)]
    gifts += [(None, "C00", 5.0), ("zero", "F70", 5.0), ("zero", "F70", -5.0)]
    rows = [*parties.items(), ("C04", "REP"), ("C08", "DEM"), ("C00", None)]  # C04 has been listed with both parties
    fixed = {c: float(p == "REP") for c, p in parties.items() if p in ("DEM", "REP") and c != "C04"}
    got = party_lean.lean_scores(spark.createDataFrame(gifts, GIFTS), spark.createDataFrame(rows, COMMITTEES)).collect()
    want = dense_scores(gifts, fixed)
    assert len(got) == len(want)
    for row in got:
        score = want[row.kind, row.id]
        assert row.score is None if score is None else row.score == pytest.approx(score, rel=1e-3, abs=1e-12)
    scores = {(r.kind, r.id): r.score for r in got}
    assert (scores["committee", "F80"], scores["donor", "right"], scores["donor", "alone"]) == (0.0, 1.0, None)


def test_without_unplaced_committees(spark):
    gifts = spark.createDataFrame([("a", "C1", 1.0), ("a", "C2", 3.0)], GIFTS)
    committees = spark.createDataFrame([("C1", "DEM"), ("C2", "REP")], COMMITTEES)
    assert {r.id: r.score for r in party_lean.lean_scores(gifts, committees).collect()} == {"a": 0.75, "C1": 0.0, "C2": 1.0}
