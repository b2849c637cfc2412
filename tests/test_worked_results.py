"""Results worked out by hand over a few trust records, desert rows and log entries made up for the test."""

import datetime

import pytest
from pyspark.sql import functions as F

from carelens.operators import coverage, review, search, trust
from carelens.sources.tables import ACTION_LOG_SCHEMA, REVIEW_LOG_SCHEMA

TRUST_SCHEMA = ("unique_id string, name string, state string, district string, latitude double, longitude double, "
                "trust_score int, trust_level string, matched_capabilities array<string>, contradictions array<string>, "
                "missing_supports array<string>, explanation string, "
                "caps array<struct<capability: string, status: string, confidence: double, evidence: string>>")
DAYS = [datetime.datetime(2025, 3, day) for day in range(1, 5)]


@pytest.fixture(scope="module")
def records(spark):
    icu, nurse = ("icu", "present", 0.9, "has ICU"), ("nurse_station", "uncertain", 0.2, "")
    return spark.createDataFrame([
        ("A", "a", "Bihar", "Patna", 10.0, 80.0, 30, "Low", ["icu"], ["x", "y"], ["z"], "e1", [icu, nurse]),
        ("B", "b", "Bihar", "Patna", 20.0, 90.0, 60, "Medium", ["nurse_station"], [], [], "e2", [nurse]),
        ("C", "c", "Bihar", "Gaya", None, 70.0, 90, "High", [], [], [], "e3", [icu]),
        ("D", "d", "Bihar", "12345", 1.0, 1.0, 50, "Medium", [], ["x"], ["z", "w"], "e5", []),
        ("D", "d", "Bihar", None, 1.0, 1.0, 60, "Medium", None, [], [], "e4", []),
        ("D", "d", "Kerala", "Idukki", 5.0, 6.0, 60, "Medium", [], [], [], "e0", [])], TRUST_SCHEMA).cache()


@pytest.fixture(scope="module")
def deserts(spark):
    rows = [("Bihar", "Patna", "icu", "covered"), ("Bihar", "Gaya", "icu", "data_desert"), (None, "Gaya", "icu", "data_desert"),
            ("Bihar", None, "oxygen", "data_desert"), ("Kerala", "Idukki", "icu", "medical_desert")]
    return spark.createDataFrame([(*row, 10, 1, 2, 7, 0.3) for row in rows], (
        "state string, district string, capability string, status string, n_facilities long, n_present long, "
        "n_absent long, n_unknown long, coverage_ratio double"))


def tuples(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def test_leverage_adds_each_part(records):
    # Contradictions count 3, missing supports 2, a high-stakes claim 5, low trust 4, medium trust 2.
    assert tuples(review.leverage_scores(records), "unique_id", "high_stakes", "leverage_score") == [
        ("A", True, 17), ("B", False, 2), ("C", False, 0), ("D", False, 9), ("D", False, 2), ("D", False, 2)]


def test_queues_order_by_leverage_then_score_then_id(spark, records):
    log = spark.createDataFrame([("1", "A", "r", "corrected", "", 1, DAYS[0])], REVIEW_LOG_SCHEMA)
    shown = ("unique_id", "leverage_score", "explanation", "latest_decision")
    assert tuples(review.review_queue(records, log, 3), *shown) == [
        ("A", 17, "e1", "corrected"), ("D", 9, "e5", None), ("B", 2, "e2", None)]
    unreviewed = [("D", 9, "e5", None), ("B", 2, "e2", None), ("D", 2, "e0", None), ("D", 2, "e4", None), ("C", 0, "e3", None)]
    for limit in (1, 2, 3, 200):
        assert tuples(review.unreviewed_queue(records, log, limit), *shown) == unreviewed[:limit]
    with pytest.raises(ValueError):
        review.unreviewed_queue(records, log, 201)


def test_readiness_counts(records):
    assert tuples(review.readiness_summary(records)) == [(6, 2, 1, 2)]
    assert tuples(review.readiness_summary(records.where("false"))) == [(0, 0, 0, 0)]


def test_dossier_has_one_row_per_facility(spark, records):
    decisions = spark.createDataFrame([
        ("1", "D", "r", "corrected", "", 1, DAYS[0]), ("2", "D", "r", "looks_fine", "", 1, DAYS[1]),
        ("2", "D", "r", "looks_fine", "", 1, DAYS[1])], REVIEW_LOG_SCHEMA)
    actions = spark.createDataFrame([
        ("1", "D", "override", "", "Low", "p", DAYS[1]), ("2", "D", "override", "", "High", "p", DAYS[0]),
        ("3", "D", "note", "seen", None, "p", DAYS[2]), ("3", "D", "note", "seen", None, "p", DAYS[2])], ACTION_LOG_SCHEMA)
    found = review.facility_dossier(records.select("unique_id"), records, decisions, actions).where("unique_id in ('C', 'D')")
    assert sorted(tuples(found)) == [("C", 1, 90, 90, 0, None, 0, None), ("D", 3, 50, 60, 2, "looks_fine", 3, "Low")]


def test_lookups_of_records(spark, records):
    assert tuples(trust.lowest_trust(records, 4), "unique_id", "explanation") == [
        ("A", "e1"), ("D", "e5"), ("B", "e2"), ("D", "e0")]
    evidence = trust.capability_evidence(records, ["icu"])
    assert tuples(evidence, "unique_id", "status", "evidence") == [("A", "present", "has ICU"), ("C", "present", "has ICU")]
    assert trust.capability_evidence(records).count() == 4
    wanted = spark.createDataFrame([("D",), ("D",), ("missing",)], "unique_id string")
    assert tuples(search.facility_detail(records, wanted), "unique_id", "explanation") == [("D", "e0")]
    assert tuples(search.capability_labels(records)) == [("icu", "ICU"), ("nurse_station", "Nurse Station")]
    assert tuples(search.tier_breakdown(records.where("trust_level <> 'High'"))) == [(5, 0, 4, 1, "Medium")]
    assert tuples(search.tier_breakdown(records.where("false"))) == [(0, 0, 0, 0, "High")]


def test_desert_lists(deserts):
    assert tuples(coverage.desert_distribution(deserts)) == [
        ("icu", "covered", 1), ("icu", "data_desert", 2), ("icu", "medical_desert", 1), ("oxygen", "data_desert", 1)]
    unknown = [(None, "Gaya", "icu"), ("Bihar", None, "oxygen"), ("Bihar", "Gaya", "icu")]
    shown = ("state", "district", "capability")
    assert tuples(coverage.filter_deserts(deserts, "data_desert"), *shown) == unknown
    assert tuples(coverage.filter_deserts(deserts, "data_desert", limit=2), *shown) == unknown[:2]
    assert tuples(coverage.filter_deserts(deserts, "data_desert", "Gaya"), *shown) == [unknown[0], unknown[2]]
    assert tuples(coverage.desert_capabilities(deserts)) == [("icu",), ("oxygen",)]


def test_desert_map_places_regions_at_their_centroid(deserts, records):
    # Records without both coordinates or a usable district name place nothing.
    assert sorted(tuples(coverage.district_centroids(records))) == [
        ("Bihar", "Patna", 15.0, 85.0, 2), ("Kerala", "Idukki", 5.0, 6.0, 1)]
    shown = ("state", "district", "latitude", "longitude", "n_geolocated_facilities")
    icu = [("Bihar", "Gaya", None, None, 0), ("Bihar", "Patna", 15.0, 85.0, 2), ("Kerala", "Idukki", 5.0, 6.0, 1)]
    assert tuples(coverage.desert_map(deserts, records, "icu"), *shown) == icu
    assert tuples(coverage.desert_map(deserts, records, "icu", "Kerala"), *shown) == icu[2:]
    assert sorted(tuples(coverage.desert_map_all(deserts, records), *shown[:2])) == [row[:2] for row in icu]
    assert tuples(coverage.map_summary(coverage.desert_map(deserts, records, "icu"))) == [(3, 2, 5.0, 15.0, 6.0, 85.0)]
    assert tuples(coverage.map_summary(coverage.desert_map(deserts, records, "icu").where(F.lit(False)))) == [
        (0, 0, None, None, None, None)]
