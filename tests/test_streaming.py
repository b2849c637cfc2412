"""Streams resume from their checkpoints and end with the batch jobs' results."""

import os

from carelens.operators.trust import facility_trust
from carelens.operators.validation import validate_decisions
from carelens.sources.logs import append_decisions
from carelens.streaming import jobs as streaming

from .compare import rows_of_spark, same_multiset
from .conftest import facility_rows


def _split(spark, source, folder, parts):
    df = spark.read.parquet(source)
    pieces = df.randomSplit([1.0] * parts, seed=7)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return df, [os.path.join(folder, f"part{i}") for i in range(parts)]


def test_trust_stream_resumes_without_loss_or_duplicates(spark, sf001, scratch):
    df, parts = _split(spark, os.path.join(sf001, "facilities.parquet"), os.path.join(scratch, "parts"), 3)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for i, part in enumerate(parts):
        # Files arrive one at a time; the stream is restarted after each arrival.
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(inbox, f"{i}-{name}"))
        streaming.stream_trust(spark, inbox, out, ck, max_files_per_trigger=1)
    assert same_multiset(rows_of_spark(spark.read.parquet(out)), rows_of_spark(facility_trust(df)))


def test_decision_ingest_matches_batch_append(spark, sf001, scratch):
    requests = os.path.join(sf001, "decision_requests.parquet")
    batch_log, stream_log = os.path.join(scratch, "batch"), os.path.join(scratch, "stream")
    want = append_decisions(spark, validate_decisions(spark.read.parquet(requests)), batch_log, None)
    streaming.ingest_decisions(spark, requests, stream_log, os.path.join(scratch, "q"), os.path.join(scratch, "ck"))
    streaming.ingest_decisions(spark, requests, stream_log, os.path.join(scratch, "q"), os.path.join(scratch, "ck2"))
    assert same_multiset(rows_of_spark(spark.read.parquet(stream_log).select(*want.columns)), rows_of_spark(want))


def test_desert_stream_resumes_to_the_batch_table(spark, sf001, scratch):
    from carelens.operators.coverage import district_deserts
    from carelens.sources.tables import read_snapshot

    df, parts = _split(spark, os.path.join(sf001, "facilities.parquet"), os.path.join(scratch, "parts"), 2)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    out, ck = os.path.join(scratch, "deserts"), os.path.join(scratch, "ck")
    for i, part in enumerate(parts):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(inbox, f"{i}-{name}"))
        streaming.stream_deserts(spark, inbox, out, ck)
    want = district_deserts(facility_trust(df))
    assert same_multiset(rows_of_spark(read_snapshot(spark, out)), rows_of_spark(want))


def test_answer_stream_adds_each_question_once(spark, sf001, scratch):
    from carelens.operators.coverage import desert_map_all
    from carelens.operators.questions import ANSWER_COLUMNS, answer_questions
    from carelens.plans.workspace import Workspace

    ws = Workspace(spark, sf001)
    lookups = (ws.capability_list(), ws.region_list(), ws.trust_records(), ws.deserts(), ws.trust())
    out = os.path.join(scratch, "answers")
    for ck in ("ck1", "ck2"):
        # A second stream over the same questions (a fresh checkpoint) must add nothing.
        streaming.stream_answers(spark, ws.location("questions"), *lookups, out, os.path.join(scratch, ck))
    want = answer_questions(ws.table("questions"), lookups[0], lookups[1], lookups[2],
                            desert_map_all(lookups[3], lookups[4])).select(*ANSWER_COLUMNS)
    assert same_multiset(rows_of_spark(spark.read.parquet(out)), rows_of_spark(want))


def test_streamed_texts_of_few_files_are_scored_by_all_cores(spark, scratch):
    rows = facility_rows(spark, [{"unique_id": f"F{i}", "description": "icu"} for i in range(200)])
    rows.repartition(2).write.parquet(f"{scratch}/inbox")
    streaming.stream_trust(spark, f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/ck")
    written = spark.read.parquet(f"{scratch}/out")
    assert written.count() == 200 and len(written.inputFiles()) >= spark.sparkContext.defaultParallelism > 2
