"""Question tables: keyword tagging, stored responses, validation and routing."""

import json

from pyspark.sql import functions as F

from carelens.operators import questions
from carelens.operators.questions import filter_validation, question_tags, response_filters
from carelens.plans import jobs

CAPS = ["24x7", "anesthesiologist", "blood_bank", "dialysis", "emergency_surgery", "icu", "neonatal", "nurse",
        "oncology", "operation_theatre", "oxygen", "pediatric", "physician", "surgeon", "trauma", "ventilator"]
REGIONS = [("Bihar", "Patna"), ("Goa", "Panaji"), ("Jharkhand", "Ranchi")]
Q_SCHEMA = "question_id long, question string, response array<struct<type:string,text:string>>"


def test_questions_of_one_file_are_dealt_evenly_over_all_cores(spark, sf001):
    ws = jobs._ws(spark, sf001)
    asked = questions.response_filters(ws.questions()).where("usable")
    tasks = asked.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) >= spark.sparkContext.defaultParallelism > ws.table("questions").rdd.getNumPartitions()
    assert sorted(ws.questions().collect(), key=str) == sorted(ws.table("questions").collect(), key=str)


def _lists(spark):
    return (spark.createDataFrame([(c,) for c in CAPS], "capability string"),
            spark.createDataFrame(REGIONS, "state string, district string"))


def test_keyword_tags(spark):
    questions = spark.createDataFrame([
        (1, "High-trust ICU facilities in Bihar", None), (2, "Medical desert for dialysis in Patna, Bihar", None),
        (3, "Oxygen or blood bank in Ranchi", None), (4, "NICU goals below par", None),
        (5, "Where don't we have oxygen data in Jharkhand", None), (6, "hi", None), (7, "x" * 501, None)], Q_SCHEMA)
    caps, regions = _lists(spark)
    got = {r.question_id: (r.capability, r.state, r.district, r.trust_level, r.desert_status)
           for r in question_tags(questions, caps, regions).collect()}
    assert got == {1: ("icu", "Bihar", None, "High", None),
                   2: ("dialysis", "Bihar", "Patna", None, "data_desert"),
                   3: ("blood_bank", None, None, None, None),
                   4: ("icu", "Goa", None, "Low", None),
                   5: ("oxygen", "Jharkhand", None, None, None)}


def test_stored_responses(spark):
    # Made-up model responses for the test.
    def text(t):
        return [("text", t)]
    questions = spark.createDataFrame([
        (1, "q1?", None), (2, "q2?", []), (3, "q3?", text('```json\n{"capability": "icu", "state": "Bihar"}\n```')),
        (4, "q4?", [("reasoning", "thinking")]), (5, "q5?", [("text", '{"capability": "ic'), ("text", 'u"}')]),
        (6, "q6?", text('{"min_trust_score": "70"}')), (7, "q7?", text('{"min_trust_score": 70.0}')),
        (8, "q8?", text('{"min_trust_score": 70.5}')), (9, "q9?", text('{"trust_level": "high"}')),
        (10, "q10?", text('{"capability": 5}')), (11, "q11?", text('{"capability": "icu", "notes": 1}')),
        (12, "q12?", text("[1, 2]")), (13, "q13?", text("not json")), (14, "q14?", [("text", None)]),
        (15, "q15?", text('{"desert_status": "medical_desert", "district": null}'))], Q_SCHEMA)
    got = {r.question_id: r for r in response_filters(questions).collect()}
    usable = {k for k, r in got.items() if r.usable}
    assert usable == {3, 5, 6, 7, 11, 15}
    assert (got[3].capability, got[3].state) == ("icu", "Bihar")
    assert got[6].min_trust_score == 70 and got[7].min_trust_score == 70
    assert got[15].desert_status == "medical_desert"
    assert all(r.capability is None for k, r in got.items() if k not in usable)


def test_validation_against_allowlists(spark):
    caps, regions = _lists(spark)
    filters = spark.createDataFrame([
        (1, True, "cardiology", "Bihar", "Patna", 150, None, None),
        (2, True, "icu", "Kerala", "Kochi", 10, None, None),
        (3, True, "icu", "Bihar", "Ranchi", None, None, None),
        (4, True, "", None, "Patna", None, None, None)],
        "question_id long, usable boolean, capability string, state string, district string, "
        "min_trust_score int, trust_level string, desert_status string")
    got = {r.question_id: r for r in filter_validation(filters, caps, regions).collect()}
    assert got[1].warnings == ["unknown_capability", "score_out_of_range"] and got[1].capability is None
    assert got[2].warnings == ["unknown_state"] and (got[2].state, got[2].district) == (None, None)
    assert got[3].warnings == ["unknown_district"] and got[3].district is None
    assert got[4].warnings == [] and (got[4].capability, got[4].district) == ("", "Patna")


def test_only_one_json_object_is_usable(spark):
    # Model answers made up for the test.
    good = '{"capability": "icu", "min_trust_score": "80"}'
    answers = [good, good + ', "end"] junk', good + ', "end"', good + " " + good, "[" + good + "]", '{"min_trust_score": "80\\n"}',
               '{"min_trust_score": "8 0"}', '{"capability": "icu", "capability": "icu"}', '{"capability": "icu"', '"icu"', "```json\n" + good + "\n```"]
    asked = spark.createDataFrame([(i, "?", [("text", a)]) for i, a in enumerate(answers)],
                                  "question_id bigint, question string, response array<struct<type string, text string>>")
    found = {r.question_id: (r.usable, r.min_trust_score) for r in questions.response_filters(asked).collect()}
    assert found == {i: (True, 80) if i in (0, 10) else (False, None) for i in range(11)}


def test_digest_of_answers(spark, odd_dir):
    answers = jobs.answers(spark, odd_dir).cache()
    by_question = {}
    for row in answers.collect():
        by_question.setdefault(row.question_id, []).append(row)
    got = {r.question_id: r for r in questions.answer_digest(answers).collect()}
    assert got.keys() == by_question.keys() and got
    for number, results in by_question.items():
        digest, first = got[number], results[0]
        kinds = [r.kind for r in results]
        assert (digest.n_facilities, digest.n_deserts) == (kinds.count("facility"), kinds.count("desert"))
        assert (digest.path, digest.warnings) == (first.path, first.warnings)
        assert all(digest[c] == first["filter_" + c] for c in questions.FILTER_FIELDS)
        shown = {"facility": ("name", "trust_level", "trust_score"), "desert": ("district", "capability", "status")}
        best = sorted((r for r in results if r.kind), key=lambda r: r["rank"])[:10]
        assert json.loads(digest.sample) == [{c: r[c] for c in shown[r.kind]} for r in best]
