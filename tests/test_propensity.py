"""The campaign propensity model ranks held-out givers above non-givers."""

from __future__ import annotations

from dataclasses import replace

from donorlens.operators import propensity
from donorlens.plans import reports
from donorlens.plans.district import Scope


def test_holdout_auc_beats_chance(spark, mid_dir):
    rows = reports._report(spark, mid_dir, replace(Scope(), anchor=None)).checkpoint()
    scored, auc = propensity.score_donors(propensity.donor_features(rows))
    assert auc is not None and auc > 0.6
    assert scored.count() == rows.count()
    assert scored.where("score < 0 OR score > 1").count() == 0
