"""Reviews to reopen after a delivery, and fitted rule weights, against plain Python."""

from collections import defaultdict

import numpy as np
import pytest

from carelens.functions.rules import DEFAULT_RULES
from carelens.operators.refresh import reviews_to_reopen
from carelens.operators.review import latest_decisions
from carelens.operators.weights import fit_log_odds
from carelens.plans import jobs

ORDER = [r.rule_id for r in DEFAULT_RULES]


def test_weights_without_cases_and_with_lopsided_ones(spark, odd_dir):
    ws = jobs._ws(spark, odd_dir)
    none = jobs.weights.rule_weight_fit(ws.trust(), ws.table("review_decisions").limit(0)).collect()
    assert [(r.n_cases, r.coefficient) for r in none] == [(0, 0.0)] * 18
    # A million cases that all have an issue push the odds far out, where plain Newton steps overshoot.
    features, cases = np.array([[1.0, 1.0], [0.0, 1.0]]), np.array([1e6, 3.0])
    weights = fit_log_odds(features, np.array([1e6, 0.0]), cases)
    chance = 1 / (1 + np.exp(-features @ weights))
    assert features.T @ (cases * chance - [1e6, 0.0]) + weights == pytest.approx([0, 0], abs=1e-6)
