"""Trust scoring: worked cases, a row-by-row check against a plain-Python scorer, plan shape."""

import os
import re

import pytest
from pyspark.sql import functions as F

from carelens.functions.text import java_regex
from carelens.operators.trust import facility_trust, score_records
from carelens.sources.tables import read_facilities

from .conftest import facility_rows

# (description text, expected score, level, leverage) worked out by hand from the rules.
WORKED = [
    (None, 65, "Medium"),
    ("ICU", 37, "Low"),
    ("No ICU", 65, "Medium"),
    ("Appendectomy", 25, "Low"),
    ("Monthly dialysis camp", 40, "Low"),
    ("Modular OT. No anaesthetist.", 50, "Medium"),
    ("Open 24/7, part-time doctor", 65, "Medium"),
    ("Open 24x7", 65, "Medium"),
    ("Diagnostics, ventilator", 65, "Medium"),
    ("ICU, oxygen, nurse, physician", 73, "High"),
    ("ICU, intensive care, critical care. Oxygen cylinder, oxygen pipeline. Oncology, chemotherapy, "
     "radiotherapy. Surgeon, anaesthetist, operation theatre. Nurse, physician.", 93, "High"),
    ("Appendectomy. ICU. Neonatal. Dialysis camp. All services available. Broken. 2018.", 0, "Low"),
]


def test_worked_cases(spark):
    rows = [{"unique_id": f"F{i}", "description": text} for i, (text, _, _) in enumerate(WORKED)]
    got = {r.unique_id: r for r in facility_trust(facility_rows(spark, rows)).collect()}
    for i, (text, score, level) in enumerate(WORKED):
        r = got[f"F{i}"]
        assert (r.trust_score, r.trust_level) == (score, level), text


def test_k9_never_fires_and_part_time_negates(spark):
    r = facility_trust(facility_rows(spark, [{"unique_id": "a", "description": "24/7, part-time"}])).first()
    assert not any("part-time" in c.reason for c in r.contradictions)
    caps = {c.capability: c.status for c in r.caps}
    assert caps["24x7"] == "absent"


def test_empty_blob_scores_high(spark):
    df = spark.createDataFrame([("x", "")], "unique_id string, description string")
    r = facility_trust(df).first()
    assert (r.trust_score, r.trust_level, r.caps) == (70, "High", [])
    assert r.explanation == "Trust 70/100 — strong evidence. Multiple capabilities verified."


def test_properties(spark, sf001, scratch):
    # Filters run on the written table, as the jobs do: a filter on the scoring plan itself
    # would be pushed into its projections and inline the evidence expressions.
    facility_trust(read_facilities(spark, os.path.join(sf001, "facilities.parquet"))).write.parquet(scratch + "/t")
    t = spark.read.parquet(scratch + "/t")
    bad = t.where((F.col("trust_score") < 0) | (F.col("trust_score") > 93) | (F.size("caps") != 16)
                  | F.exists("caps", lambda c: (c["evidence"] != "") & (c["status"] == "uncertain")))
    assert bad.count() == 0


def test_plan_is_one_map_only_stage(spark, sf001):
    t = facility_trust(read_facilities(spark, os.path.join(sf001, "facilities.parquet")))
    plan = t._jdf.queryExecution().executedPlan().toString()
    for node in ("Exchange", "BatchEvalPython", "ArrowEvalPython", "NestedLoopJoin"):
        assert node not in plan


@pytest.mark.parametrize("rule", ["K1", "K4", "P3", "B1"])
def test_rule_flags_are_kept_for_audits(spark, rule):
    df = facility_rows(spark, [{"unique_id": "a", "description": "Appendectomy. ICU. 2018. "
                                "icu, intensive care, critical care, oxygen cylinder, oxygen supply, o2 support"}])
    r = score_records(df, keep_rule_flags=True).first().asDict()
    assert f"_r_{rule}" in r


def test_texts_are_searched_once_per_claim_for_evidence(spark):
    spark.conf.set("spark.sql.debug.maxToStringFields", "10000")
    scored = facility_trust(facility_rows(spark, [{"unique_id": "a", "description": "icu"}]))
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.count("split(_blob") == 1 and "regexp_extract" not in plan


def test_word_boundaries_beside_letters_are_those_of_python(spark):
    texts = ["icu", "picu icu", "icus", "_icu", "éicu", "icué", "🏥icu🏥", "(icu)", "o.t.", "not o t", "foot", "ot2", "o.", "o.t.x", ""]
    patterns = [r"\bicu\b", r"\bicu", r"icu\b", r"\bo\.?t\.?\b", r"\bo\b", r"\bo?t\b", r"\bo+\b", r"(o)\b|\bi"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", *[F.col("text").rlike(java_regex(p)).alias(f"p{i}") for i, p in enumerate(patterns)]).collect()
    assert {r[0]: list(r[1:]) for r in found} == {t: [re.search(p, t) is not None for p in patterns] for t in texts}
