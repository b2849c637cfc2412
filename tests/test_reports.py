"""Nearest care, deliveries and reports against plain Python over whole tables and small made-up rows."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carelens.functions.lexicon import CRITICAL_CAPABILITIES
from carelens.operators import coverage, nearest, questions, refresh
from carelens.operators.trust import TRUST_COLUMNS, facility_trust
from carelens.plans import jobs

from .conftest import facility_rows


def rows(df):
    return [tuple(row) for row in df.collect()]


def km(a, b):
    """Angle between two places by the spherical law of cosines' stable form."""
    (lat, lon), (to_lat, to_lon) = (map(math.radians, place) for place in (a, b))
    d = to_lon - lon
    y = math.hypot(math.cos(to_lat) * math.sin(d),
                   math.cos(lat) * math.sin(to_lat) - math.sin(lat) * math.cos(to_lat) * math.cos(d))
    return 6371 * math.atan2(y, math.sin(lat) * math.sin(to_lat) + math.cos(lat) * math.cos(to_lat) * math.cos(d))


def test_nearest_care_is_the_nearest_of_all(spark, odd_dir):
    trust, deserts = jobs._ws(spark, odd_dir).trust(), jobs._ws(spark, odd_dir).deserts()
    on_earth = "latitude between -90 and 90 and longitude between -180 and 180"
    holders = defaultdict(list)
    for uid, score, lat, lon, caps in rows(trust.where(on_earth).select(
            "unique_id", "trust_score", "latitude", "longitude", "matched_capabilities")):
        for cap in caps:
            holders[cap].append(((lat, lon), -score, uid))
    centres = {r[:2]: r[2:4] for r in rows(coverage.district_centroids(trust).where(on_earth))}
    found = rows(nearest.nearest_care(deserts, trust))
    wanted = {r[:4] for r in rows(deserts) if r[3] != "covered" and r[:2] in centres}
    assert {r[:4] for r in found} == wanted and len(found) == len(wanted) > 0
    for state, district, cap, _, uid, score, distance in found[::7]:
        here = centres[state, district]
        least = min(km(here, place) for place, _, _ in holders[cap])
        assert distance == pytest.approx(least, abs=1e-3)
        assert any(h[1:] == (-score, uid) and km(here, h[0]) <= least + 1e-3 for h in holders[cap])


def test_nearest_care_over_any_distance(spark):
    schema = "unique_id string, state string, district string, latitude double, longitude double, trust_score int, matched_capabilities array<string>"
    trust = spark.createDataFrame([
        ("a", "Bihar", "Patna", 10.0, 179.9, 50, []), ("far", "Goa", "Panaji", -10.0, -0.1, 50, ["icu"]),
        ("b", "Goa", "Panaji", 10.0, -179.9, 50, ["oxygen"]), ("c", "Goa", "Panaji", 10.0, -179.9, 60, ["oxygen"]),
        ("d", "Goa", "Panaji", 10.0, -179.9, 60, ["oxygen"]), ("off", "Goa", "Panaji", 95.0, 179.9, 99, ["oxygen"])], schema)
    deserts = spark.createDataFrame([("Bihar", "Patna", c, "data_desert") for c in ("icu", "oxygen", "trauma")],
                                    "state string, district string, capability string, status string")
    found = {r[2]: r[4:] for r in rows(nearest.nearest_care(deserts, trust))}
    assert found["icu"] == ("far", 50, pytest.approx(math.pi * 6371, abs=1e-3))
    assert found["oxygen"][:2] == ("c", 60) and found["oxygen"][2] == pytest.approx(km((10, 179.9), (10, -179.9)), abs=1e-3)
    assert found["trauma"] == (None, None, None)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_delivery_gives_the_table_that_scoring_everything_gives(spark, folder, request):
    tables = request.getfixturevalue(folder)
    ws = jobs._ws(spark, tables)
    before, delivery = ws.table("facilities"), ws.table("facility_reload")
    after = before.join(delivery.select("unique_id"), "unique_id", "left_anti").unionByName(
        delivery.where("not removed").drop("removed"), allowMissingColumns=True)
    updated = jobs.facility_trust_incremental(spark, tables)
    assert updated.columns == [*TRUST_COLUMNS, "rescored"]
    whole = facility_trust(after)
    assert Counter(map(repr, rows(updated.drop("rescored")))) == Counter(map(repr, rows(whole)))

    changes = {r[:3]: r[3:] for r in rows(jobs.daily_refresh(spark, tables))}
    old, new = ({r[:3]: (r[3], r[4]) for r in rows(coverage.district_deserts(t))} for t in (ws.trust(), updated))
    none = (None, 0)
    assert changes == {k: (old.get(k, none)[0], new.get(k, none)[0], old.get(k, none)[1], new.get(k, none)[1])
                       for k in old.keys() | new.keys() if old.get(k, none)[0] != new.get(k, none)[0]}


def test_a_delivery_is_applied_once(spark, odd_dir, monkeypatch):
    first, changes = (sorted(map(repr, rows(job(spark, odd_dir)))) for job in (jobs.facility_trust_incremental, jobs.daily_refresh))

    def scored_again(*_):
        raise AssertionError("scored again")

    monkeypatch.setattr(refresh, "apply_delivery", scored_again)
    monkeypatch.setattr(coverage, "district_deserts", scored_again)
    assert sorted(map(repr, rows(jobs.facility_trust_incremental(spark, odd_dir)))) == first
    assert sorted(map(repr, rows(jobs.daily_refresh(spark, odd_dir)))) == changes


def test_only_new_texts_are_scored(spark):
    schema = "unique_id string, name string, description string, latitude string"
    facilities = spark.createDataFrame([("a", "A", "icu", "1"), ("b", "B", None, "1"), ("c", "C", "x", "1"), ("c", "C", "x", "1"),
                                        ("d", "D", "icu", "1")], schema)
    records = facility_trust(facilities)
    texts = facilities.select("unique_id", refresh.text_digest(facilities).alias("text_digest")).distinct()
    records = records.join(texts, "unique_id")
    delivery = spark.createDataFrame([
        ("a", "A", "ICU", "2", False), ("b", "B", "", "1", False), ("b", "B", "new", "1", False), ("d", None, None, None, True),
        ("e", "E", "icu", "1", False)], schema + ", removed boolean")
    once = refresh.apply_delivery(records, delivery)
    shown = ("unique_id", "latitude", "rescored")
    assert sorted(rows(once.select(*shown))) == [
        ("a", 2.0, False), ("b", 1.0, False), ("b", 1.0, True), ("c", 1.0, False), ("c", 1.0, False), ("e", 1.0, True)]
    again = refresh.apply_delivery(once.drop("rescored"), delivery)
    assert again.where("rescored").count() == 0
    assert sorted(map(repr, rows(again.select(*TRUST_COLUMNS)))) == sorted(map(repr, rows(once.select(*TRUST_COLUMNS))))


def test_state_report_adds_up(spark, odd_dir):
    report = jobs.state_capability_report(spark, odd_dir).collect()
    regions = rows(jobs.region_list(spark, odd_dir))
    districts = Counter(state for state, _ in regions)
    assert {(r.state, r.capability) for r in report} == {(s, c) for s in districts for c in CRITICAL_CAPABILITIES}
    statuses = Counter((r.state, r.capability, r.status) for r in jobs.desert_by_clean_region(spark, odd_dir).collect())
    for r in report:
        assert r.n_districts == districts[r.state] == r.n_covered + r.n_medical_desert + r.n_data_desert
        assert (r.n_covered, r.n_medical_desert) == tuple(statuses[r.state, r.capability, s] for s in ("covered", "medical_desert"))
        assert (r.n_covered == 0) == (r.n_facilities == 0) == (r.mean_trust_score is None)
        assert max(r.n_high_trust, r.n_contradicted) <= r.n_facilities


def test_evidence_of_chosen_capabilities(spark, odd_dir):
    everything = Counter(map(repr, rows(jobs.capability_evidence(spark, odd_dir).where("capability = 'icu'"))))
    assert Counter(map(repr, rows(jobs.capability_evidence_subset(spark, odd_dir, ["icu", "icu", "ICU"])))) == everything
    assert jobs.capability_evidence_subset(spark, odd_dir, []).count() == 0


def test_filters_from_recorded_calls(spark):
    # Questions and model answers made up for the test.
    asked = spark.createDataFrame([(n, "Dialysis in Bihar", None) for n in range(1, 6)],
                                  "question_id bigint, question string, response array<struct<type string, text string>>")
    answer = '{"capability": "icu", "state": "Goa"}'
    calls = spark.createDataFrame([
        (1, "ok", answer, None), (2, "ok", None, [("reasoning", "hm"), ("text", answer)]), (3, "timeout", None, None),
        (4, "ok", "no idea", None)],
        "question_id bigint, status string, content string, parts array<struct<type string, text string>>")
    caps = spark.createDataFrame([("icu",), ("dialysis",)], "capability string")
    regions = spark.createDataFrame([("Goa", "Panaji"), ("Bihar", "Patna")], "state string, district string")
    found = questions.called_filters(asked, calls, caps, regions).orderBy("question_id")
    assert rows(found.select("capability", "state", "path", "status")) == [
        ("icu", "Goa", "model", "ok"), ("icu", "Goa", "model", "ok"), ("dialysis", "Bihar", "keyword", "timeout"),
        ("dialysis", "Bihar", "keyword", "ok"), ("dialysis", "Bihar", "keyword", "not_called")]


def test_new_texts_of_a_delivery_are_dealt_evenly_for_scoring(spark):
    sent = facility_rows(spark, [{"unique_id": f"F{i}", "description": f"icu {i}"} for i in range(40)]).withColumn("removed", F.lit(False))
    records = facility_trust(sent.where("unique_id = 'F1'")).withColumn("text_digest", F.lit("another text"))
    scored = refresh.apply_delivery(records, sent, tasks=5).where("rescored")
    by_task = [r["count"] for r in scored.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(by_task) == 40 and len(by_task) == 5


def test_a_town_full_of_candidates_is_searched_as_one_place(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(nearest, "materialize", lambda df: kept.append(df) or df)
    town = spark.range(500).select(F.lit("icu").alias("capability"), (20.001 + F.col("id") / 1e6).alias("latitude"),
                                   F.lit(75.0).alias("longitude"), F.col("id").alias("best"))
    places = spark.createDataFrame([("a", "icu", 20.0, 75.0), ("b", "icu", -40.0, 10.0), ("c", "none", 20.0, 75.0)],
                                   "place string, capability string, latitude double, longitude double")
    found = {r.place: r.found.best for r in nearest._nearest(places, town, ["place"], "capability").collect()}
    assert found == {"a": 0, "b": 0}
    assert [t.count() for t in kept if "level" in t.columns] == [nearest.LEVELS]


def test_access_to_care_moves_no_pairs_of_districts_and_places(spark):
    trust = facility_trust(facility_rows(spark, [{"unique_id": "a", "description": "icu", "address_stateOrRegion": "Bihar",
                                                  "address_city": "Patna", "latitude": "25", "longitude": "85"}]))
    access = nearest.care_access(trust.localCheckpoint())
    assert "Window" not in access._jdf.queryExecution().optimizedPlan().toString()
    assert access.where("n_suppliers = 1 and access = 1").count() == 1
