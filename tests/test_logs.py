"""Appends to the review log; the requests are made up for the tests."""

import datetime
import pathlib

import pytest
from carelens.operators.questions import response_filters
from carelens.operators.validation import validate_decisions
from carelens.plans import desk
from carelens.sources.logs import append_decisions, write_log_rows
from carelens.sources.tables import ACTION_LOG_SCHEMA

TIME = datetime.datetime(2025, 1, 1)
REQUESTS = ("request_id string, unique_id string, reviewer string, decision string, note string, "
            "leverage_score bigint, submitted_at timestamp")


def test_one_oversized_leverage_is_quarantined_and_the_rest_is_stored_once(spark, scratch):
    batch = validate_decisions(spark.createDataFrame(
        [("a", "f1", None, "looks_fine", "ok", 3, TIME), ("b", "f1", None, "looks_fine", "ok", 3_000_000_000, TIME),
         ("c", "f2", None, "nonsense", "ok", 1, TIME)], REQUESTS))
    for _ in range(2):
        stored = append_decisions(spark, batch, f"{scratch}/log", f"{scratch}/quarantine")
        assert [(r.unique_id, r.leverage_score) for r in stored.collect()] == [("f1", 3)]
    assert spark.read.parquet(f"{scratch}/log").count() == 1
    held = {r.request_id: r.errors for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert held == {"b": ["leverage_too_large"], "c": ["bad_decision"]}
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 2


ACTIONS = ("request_id string, unique_id string, action_type string, note_text string, override_trust_level string, "
           "planner_name string, submitted_at timestamp")


@pytest.mark.parametrize("plain", [False, True])
def test_actions_are_appended_once_beside_the_rows_of_the_log(spark, scratch, plain):
    later = TIME + datetime.timedelta(days=200)
    old = spark.createDataFrame([("0", "f9", "note", "kept as it is", None, "p", TIME)] * 2, ACTION_LOG_SCHEMA)
    if plain:
        old.write.parquet(f"{scratch}/log")
    else:
        write_log_rows(old, f"{scratch}/log", "created_at")
    facilities = spark.createDataFrame([("f1",), ("f1",), ("f2",)], "unique_id string")
    sent = [("a", "f1", "note", "call them", None, None, TIME), ("a", "f1", "note", "call them", None, None, TIME),
            ("b", "f2", "override", "visited", "High", "Asha", later), ("c", "f3", "note", "who?", None, "p", later),
            ("d", "f2", "override", "no level", None, "p", TIME), ("e", None, "Note", "", "low", "p" * 201, TIME)]
    want = {("f1", "note", "call them", None, "Anonymous planner", TIME), ("f2", "override", "visited", "High", "Asha", later)}
    # A stop after the first rows, then the whole batch, twice.
    for part in (sent[:1], sent, sent):
        got = desk.action_append(spark, spark.createDataFrame(part, ACTIONS), facilities, f"{scratch}/log", f"{scratch}/quarantine")
        assert got.columns == [c.split()[0] for c in ACTION_LOG_SCHEMA.split(", ")]
        assert sorted(tuple(r)[1:] for r in got.collect()) == sorted(w for w in want if len(part) > 1 or w[0] == "f1")
    log = [tuple(r) for r in spark.read.parquet(f"{scratch}/log").select(*got.columns).collect()]
    assert len(log) == 4 and len({r[0] for r in log}) == 3 and {r[1:] for r in log if r[0] != "0"} == want
    held = {r.request_id: r.errors for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert held == {"c": ["unknown_facility"], "d": ["missing_trust_level"],
                    "e": ["bad_action_type", "note_too_short", "bad_trust_level", "planner_name_too_long", "unknown_facility"]}
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 3


def test_an_append_reads_only_the_log_of_its_own_time(spark, scratch):
    # A file made up for the test that fails whoever reads it.
    other = pathlib.Path(scratch, "log", "period=1")
    other.mkdir(parents=True)
    other.joinpath("part-0.parquet").write_text("not a Parquet file")
    batch = validate_decisions(spark.createDataFrame([("a", "f1", None, "looks_fine", "ok", 3, TIME)], REQUESTS))
    for _ in range(2):
        assert append_decisions(spark, batch, f"{scratch}/log").count() == 1
    assert len(list(pathlib.Path(scratch, "log").glob("period=[2-9]*/*.parquet"))) == 1


def test_responses_must_be_one_json_object(spark):
    answers = {1: '{"capability":"icu"}', 2: '{"capability":"icu"} trailing words', 3: '{"capability":"icu"}{"state":"Goa"}',
               4: '{"capability":"icu"},2', 5: '["icu"]', 6: '{"min_trust_score":"0000000070"}',
               7: '{"min_trust_score":"1000000000"}', 8: '{"min_trust_score":"99999999999999999999"}',
               9: '{"min_trust_score":70.5}', 10: '{"min_trust_score":3000000000}', 11: '{"capability":"icu"}],[1'}
    rows = spark.createDataFrame([(i, [("text", text)]) for i, text in answers.items()],
                                 "question_id bigint, response array<struct<type: string, text: string>>")
    got = {r.question_id: (r.usable, r.capability, r.min_trust_score) for r in response_filters(rows).collect()}
    top = 2**31 - 1
    assert got == {1: (True, "icu", None), 6: (True, None, 70), 7: (True, None, 1_000_000_000), 8: (True, None, top),
                   10: (True, None, top), **{i: (False, None, None) for i in (2, 3, 4, 5, 9, 11)}}
