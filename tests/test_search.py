"""Search: one-filter search against plain Python, and the batch jobs against one-filter search."""

import collections

from pyspark.sql import functions as F

from carelens.functions.regions import state_spellings
from carelens.operators.questions import answer_questions
from carelens.operators.coverage import desert_map_all
from carelens.operators.search import (best_of_asked_keys, filter_district_keys, filter_state_keys, ranked_facilities,
                                       ranked_search_all_regions)
from carelens.plans.workspace import Workspace


def _expected(records, capability, state, district=None, limit=20):
    spellings = {s.upper() for s in state_spellings(state)}
    keep = []
    for r in records:
        if capability not in r.matched_capabilities:
            continue
        if not ((r.state is not None and r.state.upper() in spellings)
                or (r.pin_state is not None and r.pin_state.upper() == state.upper())):
            continue
        if district is not None and not (r.district == district or (
                r.pin_district is not None and r.pin_district.upper() == district.upper())):
            continue
        keep.append(r)
    keep.sort(key=lambda r: (-r.trust_score, r.unique_id))
    return [(r.unique_id, r.trust_score) for r in keep[:limit]]


def test_one_filter_search_matches_python(spark, sf001):
    ws = Workspace(spark, sf001)
    records = ws.trust_records()
    rows = records.collect()
    for cap, state, district in [("icu", "Maharashtra", None), ("oxygen", "Odisha", None),
                                 ("trauma", "Maharashtra", "Mumbai"), ("dialysis", "Bihar", "Patna")]:
        got = [(r.unique_id, r.trust_score) for r in ranked_facilities(records, cap, state, district).collect()]
        want = _expected(rows, cap, state, district)
        # Equal scores may tie on unique_id (copies); compare the score sequence and the id multiset.
        assert [s for _, s in got] == [s for _, s in want]
        assert collections.Counter(got) == collections.Counter(want)


def test_batch_search_equals_one_filter_search(spark, sf001):
    ws = Workspace(spark, sf001)
    records = ws.trust_records()
    batch = ranked_search_all_regions(records, ws.capability_list(), ws.region_list())
    regions = ws.region_list().collect()
    picks = [("icu", "Maharashtra", None), ("oxygen", regions[0].state, None),
             ("trauma", regions[5].state, regions[5].district), ("nurse", regions[-1].state, regions[-1].district)]
    for cap, state, district in picks:
        cond = (F.col("capability") == cap) & (F.col("state_filter") == state)
        cond = cond & (F.col("district_filter").isNull() if district is None else F.col("district_filter") == district)
        got = [(r.unique_id, r.trust_score) for r in batch.where(cond).orderBy("rank").collect()]
        want = [(r.unique_id, r.trust_score) for r in ranked_facilities(records, cap, state, district).collect()]
        assert got == want


def test_answers_follow_their_filters(spark, sf001):
    ws = Workspace(spark, sf001)
    records = ws.trust_records()
    answers = answer_questions(ws.table("questions"), ws.capability_list(), ws.region_list(), records,
                               desert_map_all(ws.deserts(), ws.trust())).collect()
    by_q = collections.defaultdict(list)
    for a in answers:
        by_q[a.question_id].append(a)
    checked = 0
    for rows in by_q.values():
        f = rows[0]
        if f.kind != "facility":
            continue
        want = ranked_facilities(records, f.filter_capability, f.filter_state, f.filter_district or None, 20,
                                 f.filter_min_trust_score, f.filter_trust_level or None).collect()
        got = sorted(rows, key=lambda r: r.rank)
        assert [(r.unique_id, r.trust_score) for r in got] == [(r.unique_id, r.trust_score) for r in want]
        checked += 1
    assert checked > 0


def test_desert_answers_are_the_rows_of_the_map(spark, odd_dir):
    ws = Workspace(spark, odd_dir)
    deserts, trust = ws.deserts(), ws.trust()
    answers = answer_questions(ws.table("questions"), ws.capability_list(), ws.region_list(), ws.trust_records(),
                               desert_map_all(deserts, trust)).where("filter_desert_status != '' and filter_capability != ''")
    by_q = collections.defaultdict(list)
    for a in answers.collect():
        by_q[a.question_id].append(a)
    mapped = [r for r in deserts.collect() if r.state is not None and r.district is not None]
    for rows in by_q.values():
        f = rows[0]
        spellings = {s.upper() for s in state_spellings(f.filter_state)} if f.filter_state else None
        want = sorted((r.state, r.district, r.capability, r.status) for r in mapped
                      if (r.capability, r.status) == (f.filter_capability, f.filter_desert_status)
                      and (spellings is None or r.state.upper() in spellings)
                      and (not f.filter_district or r.district == f.filter_district))
        got = [(r.state, r.district, r.capability, r.status) for r in sorted(rows, key=lambda r: r.rank or 0) if r.kind]
        assert got == want
        assert [r.rank for r in sorted(rows, key=lambda r: r.rank or 0)] == (list(range(1, len(want) + 1)) or [None])
    assert any(r.kind == "desert" for rows in by_q.values() for r in rows)


def test_only_the_best_claims_that_a_filter_asks_for_are_ranked(spark):
    rows = [(f"f{i}", state, score, level, claims) for i, (state, score, level, claims) in enumerate([
        ("Bihar", 90, "High", ["icu", "oxygen"]), ("BIHAR", 80, "High", ["icu"]), ("Bihar", 80, "High", ["icu"]),
        ("Bihar", 50, "Medium", ["icu"]), ("Goa", 95, "High", ["icu"]), ("Bihar", 99, "High", ["oxygen"])])]
    records = spark.createDataFrame(rows, "unique_id string, state string, trust_score int, trust_level string, "
                                          "matched_capabilities array<string>")
    empty = [F.lit(None).cast("string").alias(c) for c in ("name", "explanation", "district", "pin_state", "pin_district")]
    places = [F.lit(None).cast("double").alias(c) for c in ("latitude", "longitude")]
    filters = spark.createDataFrame([("icu", "Bihar", ""), ("icu", "Bihar", "")], "capability string, state string, district string")
    asked = filters.select("capability", "district", F.explode(filter_state_keys(F.col("state"))).alias("sk"))
    asked = asked.select("capability", "sk", F.explode(filter_district_keys(F.col("district"))).alias("dk"))
    best = best_of_asked_keys(records.select("*", *empty, *places), asked, 2)
    assert sorted(r.unique_id for r in best.collect()) == ["f0", "f1", "f3"]
