"""Review triage: latest decisions, queues, reasons, and exactly-once log appends."""

import datetime
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carelens.operators import consensus
from carelens.operators.review import (latest_decisions, leverage_reasons, review_queue, sort_queue,
                                       unreviewed_queue)
from carelens.operators.trust import facility_trust
from carelens.operators.validation import validate_decisions
from carelens.plans import jobs
from carelens.sources.logs import append_decisions
from carelens.sources.tables import REVIEW_LOG_SCHEMA, read_facilities

from .conftest import facility_rows

DAY1 = datetime.datetime(2025, 3, 1)
DAY2 = datetime.datetime(2025, 3, 2)


def _decisions(spark, rows):
    return spark.createDataFrame(rows, REVIEW_LOG_SCHEMA)


def test_latest_decision_and_queues(spark):
    trust = facility_trust(facility_rows(spark, [
        {"unique_id": "A", "description": "ICU"}, {"unique_id": "B", "description": "Appendectomy"},
        {"unique_id": "C", "description": "Monthly dialysis camp"}]))
    log = _decisions(spark, [
        ("a1", "A", "r", "needs_field_check", "", 5, DAY1), ("a2", "A", "r", "corrected", "", 5, DAY2),
        ("a2", "A", "r", "corrected", "", 5, DAY2), ("b1", "B", "r", "needs_field_check", "", 5, DAY1),
        ("z1", "Z", "r", "looks_fine", "", 1, DAY1)])
    latest = {r.unique_id: (r.decision, r.n_decisions) for r in latest_decisions(log).collect()}
    assert latest == {"A": ("corrected", 2), "B": ("needs_field_check", 1), "Z": ("looks_fine", 1)}
    queue = {r.unique_id: r.latest_decision for r in review_queue(trust, log).collect()}
    assert queue == {"A": "corrected", "B": "needs_field_check", "C": None}
    assert [r.unique_id for r in unreviewed_queue(trust, log).collect()] == ["C"]


def test_ties_on_time_pick_smallest_action_id(spark):
    log = _decisions(spark, [("b", "A", "r", "looks_fine", "", 1, DAY1), ("a", "A", "r", "corrected", "", 1, DAY1)])
    assert latest_decisions(log).first().action_id == "a"


def test_queues_partition_the_records(spark, sf001):
    trust = facility_trust(read_facilities(spark, os.path.join(sf001, "facilities.parquet")))
    log = spark.read.parquet(os.path.join(sf001, "review_decisions.parquet"))
    reviewed = trust.join(log.select("unique_id").distinct(), "unique_id", "left_semi").count()
    unreviewed = trust.join(log.select("unique_id").distinct(), "unique_id", "left_anti").count()
    assert reviewed + unreviewed == trust.count()
    top = unreviewed_queue(trust, log)
    assert top.join(log, "unique_id", "left_semi").count() == 0


def test_reasons_and_sorting(spark):
    trust = facility_trust(facility_rows(spark, [
        {"unique_id": "A", "name": "b", "description": "ICU"},
        {"unique_id": "B", "name": "a", "description": "Diagnostics, ventilator"}]))
    log = _decisions(spark, [])
    q = review_queue(trust, log)
    reasons = {r.unique_id: r.reasons for r in leverage_reasons(q).collect()}
    assert reasons["A"] == "claims ICU · 3 contradictions · 1 missing support · low trust"
    assert reasons["B"] == "1 contradiction · medium trust"
    assert [r.unique_id for r in sort_queue(q, "name").collect()] == ["B", "A"]


def test_append_is_exactly_once(spark, scratch):
    # Made-up review requests for the test.
    requests = spark.createDataFrame([
        ("r1", "A", None, "corrected", None, 3, DAY2), ("r1", "A", None, "corrected", None, 3, DAY2),
        ("r2", "B", "x" * 201, "looks_fine", "", 2, DAY2), ("r3", "C", "n", "Corrected", "", 2, DAY2),
        ("r4", "D", "n", "looks_fine", None, -1, DAY2)],
        "request_id string, unique_id string, reviewer string, decision string, note string, "
        "leverage_score long, submitted_at timestamp")
    log, quarantine = os.path.join(scratch, "log"), os.path.join(scratch, "quarantine")
    first = append_decisions(spark, validate_decisions(requests), log, quarantine).collect()
    again = append_decisions(spark, validate_decisions(requests), log, quarantine).collect()
    assert len(first) == 1 and first == again
    row = first[0]
    assert (row.unique_id, row.reviewer, row.note, row.reviewed_at) == ("A", "Anonymous reviewer", "", DAY2)
    assert spark.read.parquet(log).count() == 1
    rejected = {r.request_id: r.errors for r in spark.read.parquet(quarantine).collect()}
    assert rejected == {"r2": ["reviewer_too_long"], "r3": ["bad_decision"], "r4": ["negative_leverage"]}
    assert spark.read.parquet(quarantine).where(F.col("request_id") == "r2").count() == 1


def plain_consensus(log, rounds=20):
    latest = {}
    for action, uid, reviewer, decision, at in sorted(log, key=lambda r: r[0], reverse=True):
        if reviewer != "Anonymous reviewer" and decision in consensus.DECISIONS:
            if (uid, reviewer) not in latest or at >= latest[uid, reviewer][0]:
                latest[uid, reviewer] = at, consensus.DECISIONS.index(decision)
    judged = defaultdict(dict)
    for (uid, reviewer), (_, decision) in latest.items():
        judged[uid][reviewer] = decision
    judged = {uid: given for uid, given in judged.items() if len(given) > 1}
    p = {uid: [list(given.values()).count(c) / len(given) for c in range(4)] for uid, given in judged.items()}
    for _ in range(rounds):
        prior = [sum(q[c] for q in p.values()) / len(p) for c in range(4)]
        given, total = defaultdict(float), defaultdict(float)
        for uid, each in judged.items():
            for reviewer, decision in each.items():
                for c in range(4):
                    given[reviewer, c, decision] += p[uid][c]
                    total[reviewer, c] += p[uid][c]
        for uid, each in judged.items():
            new = [prior[c] * math.prod(given[r, c, d] / total[r, c] if total[r, c] else 0 for r, d in each.items()) for c in range(4)]
            p[uid] = [x / sum(new) for x in new]
    return {uid: (len(judged[uid]), q) for uid, q in p.items()}


def test_consensus_equals_plain_estimation(spark, odd_dir):
    log = jobs._ws(spark, odd_dir).table("review_decisions")
    want = plain_consensus([tuple(r) for r in log.select("action_id", "unique_id", "reviewer", "decision", "reviewed_at").collect()])
    got = jobs.consensus_decisions(spark, odd_dir).collect()
    assert len(got) == len(want) > 0
    for row in got:
        n_reviewers, p = want[row.unique_id]
        best = max(range(4), key=lambda c: (round(p[c], 9), -c))
        assert (row.n_reviewers, row.consensus) == (n_reviewers, consensus.DECISIONS[best])
        assert row.probability == pytest.approx(p[best], abs=1e-6)
    assert consensus.consensus_decisions(log.where("false")).count() == 0
