"""The weight each scoring rule would need to predict what reviewers decide."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import DEFAULT_RULES
from .audit import fired_rules
from .review import latest_decisions

# Below this step the loss is as good as a parabola: each further Newton step doubles the right digits.
SMALL_STEP = 1e-4
MOST_STEPS = 200


def fit_log_odds(features: np.ndarray, issues: np.ndarray, cases: np.ndarray) -> np.ndarray:
    """Coefficients of the log odds of an issue, with half the sum of their squares as penalty.

    Each row of ``features`` stands for ``cases`` equal cases, ``issues`` of them with an issue.  The
    penalised loss is strictly convex; a step that would raise it is halved, so the minimum is reached.
    """
    def loss(weights):
        odds = features @ weights
        return cases @ np.logaddexp(0, odds) - issues @ odds + weights @ weights / 2

    def step_from(weights):
        chance = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (cases * chance - issues) + weights
        return np.linalg.solve((features.T * (cases * chance * (1 - chance))) @ features + np.eye(len(weights)), slope)

    weights = np.zeros(features.shape[1])
    for _ in range(MOST_STEPS):
        step = step_from(weights)
        if np.abs(step).max() <= SMALL_STEP:
            break
        while loss(weights - step) > loss(weights):
            step = step / 2
        weights = weights - step
    for _ in range(3):
        weights = weights - step_from(weights)
    return weights


def rule_weight_fit(trust: DataFrame, decisions: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Per scoring rule: its present points, the cases it fires on and its fitted coefficient.

    A case is a facility whose latest decision is ``confirmed_issue`` or ``looks_fine``; a rule fires on
    it if it fires on any of its records.  Positive coefficients point to an issue.  The row
    ``intercept`` covers all cases.  A rule that never fires has coefficient 0.

    Cases are counted per combination of rules, so what leaves the cluster grows with the
    combinations that occur (at most 2 to the number of rules), not with the facilities.
    """
    judged = latest_decisions(decisions).where(F.col("decision").isin("confirmed_issue", "looks_fine")).select(
        "unique_id", (F.col("decision") == "confirmed_issue").alias("issue"))
    bits = F.aggregate(F.transform(fired_rules(rules), lambda rule: F.array_position(
        F.array(*[F.lit(r.rule_id) for r in rules]), rule)), F.lit(0).cast("bigint"),
        lambda bits, place: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), (place - 1).cast("int"))))
    counted = (trust.select("unique_id", bits.alias("fired")).join(judged, "unique_id")
               .groupBy("unique_id", "issue").agg(F.bit_or("fired").alias("fired"))
               .groupBy("fired").agg(F.count(F.lit(1)).alias("cases"), F.count_if("issue").alias("issues")).toPandas())
    fired = counted["fired"].to_numpy(np.int64)[:, None] >> np.arange(len(rules)) & 1
    features = np.column_stack([fired, np.ones(len(fired), np.int64)])
    cases = counted["cases"].to_numpy(np.int64)
    weights = fit_log_odds(features.astype(float), counted["issues"].to_numpy(float), cases.astype(float))
    names = [(r.rule_id, r.points) for r in rules] + [("intercept", None)]
    return trust.sparkSession.createDataFrame(
        [(*name, int(n), float(w)) for name, n, w in zip(names, cases @ features, weights)],
        "rule string, points int, n_cases bigint, coefficient double")
