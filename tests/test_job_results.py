"""Results of whole jobs on a table with nulls and repeated rows, against plain Python."""

import collections
import os

from pyspark.sql import functions as F

from carelens.functions.lexicon import CRITICAL_CAPABILITIES
from carelens.functions.regions import normalize_state
from carelens.operators.questions import FILTER_FIELDS
from carelens.operators.review import leverage_score
from carelens.operators.validation import validate_actions, validate_decisions
from carelens.plans import desk, jobs
from carelens.plans.workspace import Workspace
from carelens.sources.logs import append_actions, write_log_rows
from carelens.sources.tables import read_snapshot
from carelens.streaming import jobs as streaming

from .compare import rows_of_spark, same_multiset


def test_fields_on_which_model_and_keywords_differ(spark, odd_dir):
    model = {r.question_id: r for r in jobs.filter_validation(spark, odd_dir).collect()}
    keywords = {r.question_id: r for r in jobs.question_tags(spark, odd_dir).collect()}
    want = {i: [c for c in FILTER_FIELDS if model[i][c] != keywords[i][c]] for i in model.keys() & keywords.keys()}
    got = jobs.filter_path_agreement(spark, odd_dir).collect()
    assert {r.question_id: r.differing for r in got} == want and len(got) == len(want) > 0
    assert all(r.agree == (not r.differing) for r in got)


def test_deserts_of_clean_regions(spark, odd_dir):
    counts = collections.defaultdict(collections.Counter)
    records = Workspace(spark, odd_dir).trust_records()
    for r in records.select("region_source", "region_state", "region_district", "caps").collect():
        for c in r.caps if r.region_source != "none" else ():
            if c.capability in CRITICAL_CAPABILITIES:
                tally = counts[r.region_state, r.region_district, c.capability]
                tally["all"] += 1
                tally["present"] += c.status == "present" and c.confidence > 0.5
                tally["absent"] += c.status == "absent"
    got = jobs.desert_by_clean_region(spark, odd_dir).collect()
    assert {(r.state, r.district, r.capability): (r.n_facilities, r.n_present, r.n_absent) for r in got} == {
        key: (t["all"], t["present"], t["absent"]) for key, t in counts.items()}
    regions = {(r.state, r.district) for r in jobs.region_list(spark, odd_dir).collect()}
    assert {(r.state, r.district) for r in got} == regions and len(got) == 9 * len(regions)


def test_estimated_spellings_are_near_the_exact_counts(spark, odd_dir):
    raw = Workspace(spark, odd_dir).table("facilities").select(
        "address_stateOrRegion", "address_city", normalize_state(F.col("address_stateOrRegion")).alias("known")).collect()
    exact = {"state": (len({r[0] for r in raw} - {None}), len({r[0] for r in raw if r.known is None} - {None})),
             "district": (len({r[1] for r in raw} - {None}), None)}
    for r in jobs.approx_distinct_raw_places(spark, odd_dir).collect():
        distinct, unrecognized = exact.pop(r.field)
        assert abs(r.approx_distinct - distinct) <= 0.05 * distinct
        assert r.approx_unrecognized is None if unrecognized is None else abs(r.approx_unrecognized - unrecognized) <= 0.05 * unrecognized
    assert not exact


def test_queue_after_a_batch_of_decisions(spark, odd_dir, scratch):
    ws = Workspace(spark, odd_dir)
    write_log_rows(ws.table("review_decisions"), f"{scratch}/log", "reviewed_at")
    requests = ws.table("decision_requests")
    reviewed = {r.unique_id for r in ws.table("review_decisions").collect()}
    reviewed |= {r.unique_id for r in validate_decisions(requests).where("accepted").collect()}
    rows = ws.trust().select("unique_id", "trust_score", leverage_score().alias("leverage_score")).collect()
    want = sorted((-r.leverage_score, r.trust_score, r.unique_id) for r in rows if r.unique_id not in reviewed)[:200]
    for _ in range(2):
        got = desk.review_loop_refresh(spark, ws.trust(), requests, f"{scratch}/log", f"{scratch}/quarantine").collect()
        assert [(-r.leverage_score, r.trust_score, r.unique_id) for r in got] == want
        assert {r.latest_decision for r in got} == {None}


def test_streamed_actions_equal_the_batch(spark, odd_dir, scratch):
    ws = Workspace(spark, odd_dir)
    want = append_actions(spark, validate_actions(ws.table("action_requests"), ws.table("facilities")), f"{scratch}/batch")
    for checkpoint in ("first", "again"):
        streaming.ingest_actions(spark, ws.location("action_requests"), ws.table("facilities"), f"{scratch}/log",
                                 f"{scratch}/quarantine", f"{scratch}/{checkpoint}")
    assert same_multiset(rows_of_spark(spark.read.parquet(f"{scratch}/log").select(*want.columns)), rows_of_spark(want))


def test_latest_decisions_whatever_the_order_of_arrival(spark, odd_dir, scratch):
    log = Workspace(spark, odd_dir).table("review_decisions")
    inbox = f"{scratch}/inbox"
    # The newest half comes first, with a restart in between.
    for part in (log.where("reviewed_at >= '2025-10-01'"), log.where("reviewed_at < '2025-10-01'")):
        part.coalesce(1).write.mode("append").parquet(inbox)
        streaming.stream_latest_decisions(spark, inbox, os.path.join(scratch, "latest"), os.path.join(scratch, "checkpoint"))
    by_facility = collections.defaultdict(dict)
    for r in log.collect():
        by_facility[r.unique_id][r.action_id] = r
    got = {r.unique_id: (r.action_id, r.decision, r.reviewer, r.reviewed_at, r.n_decisions)
           for r in read_snapshot(spark, f"{scratch}/latest").collect()}
    want = {}
    for facility, rows in by_facility.items():
        newest = max(r.reviewed_at for r in rows.values())
        r = min((r for r in rows.values() if r.reviewed_at == newest), key=lambda r: r.action_id)
        want[facility] = (r.action_id, r.decision, r.reviewer, r.reviewed_at, len(rows))
    assert got == want
