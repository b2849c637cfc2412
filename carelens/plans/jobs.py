"""Jobs over a folder of input tables: each takes (spark, tables_dir, ...) and returns a DataFrame.

These are the entry points a data team schedules or calls.  Trust records and
deserts come from the ``Workspace`` store, so only the first job after an
input change pays for scoring.  Parameters have defaults so every job can run
over a whole table set unattended; callers pass their own values.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lexicon import CRITICAL_CAPABILITIES
from ..operators import (audit, claims, consensus, coverage, linkage, nearest, questions, refresh, regions, review, search, seen,
                         spelling, trust, validation, weights)
from ..sources.tables import read_snapshot, scoring_tasks, write_snapshot
from .workspace import Workspace

log = logging.getLogger(__name__)


def _ws(spark: SparkSession, tables_dir: str) -> Workspace:
    return Workspace(spark, tables_dir)


# Trust ---------------------------------------------------------------------------------
def facility_trust_build(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Score every facility record and write the facility_trust table (replaced whole).

    Every call scores the present records; later jobs read what it wrote.  ``output`` names a
    further place for the table.  Logs the row count and the 20 lowest-scored records.
    """
    written = _ws(spark, tables_dir).rebuild_trust()
    if output:
        write_snapshot(written, output)
        written = read_snapshot(spark, output)
    log.info("facility_trust: %d rows", written.count())
    for row in trust.lowest_trust(written, 20).collect():
        log.info("lowest trust: %s", row.asDict())
    return written


def capability_evidence(spark, tables_dir, capabilities=None) -> DataFrame:
    return trust.capability_evidence(_ws(spark, tables_dir).trust(), capabilities)


def capability_evidence_subset(spark, tables_dir, capabilities=CRITICAL_CAPABILITIES) -> DataFrame:
    """Cited evidence of every record for the chosen capabilities only."""
    return capability_evidence(spark, tables_dir, capabilities)


def lowest_trust(spark, tables_dir, k: int = 20) -> DataFrame:
    return trust.lowest_trust(_ws(spark, tables_dir).trust(), k)


def trust_findings(spark, tables_dir) -> DataFrame:
    return audit.trust_findings(_ws(spark, tables_dir).trust())


def contradiction_rule_counts(spark, tables_dir) -> DataFrame:
    return audit.contradiction_rule_counts(_ws(spark, tables_dir).trust())


def rule_review_outcomes(spark, tables_dir) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return audit.rule_review_outcomes(ws.trust(), ws.table("review_decisions"))


def rule_weight_fit(spark, tables_dir) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return weights.rule_weight_fit(ws.trust(), ws.table("review_decisions"))


def claim_associations(spark, tables_dir, min_support: float = 0.005, min_confidence: float = 0.3) -> DataFrame:
    return claims.claim_associations(_ws(spark, tables_dir).trust(), min_support, min_confidence)


def pattern_hit_counts(spark, tables_dir) -> DataFrame:
    return audit.pattern_hit_counts_from_records(_ws(spark, tables_dir).trust_records())


def capability_list(spark, tables_dir) -> DataFrame:
    return search.list_capabilities(_ws(spark, tables_dir).trust())


def capability_labels(spark, tables_dir) -> DataFrame:
    return search.capability_labels(_ws(spark, tables_dir).trust())


def leverage_scores(spark, tables_dir) -> DataFrame:
    return review.leverage_scores(_ws(spark, tables_dir).trust())


def duplicate_facility_ids(spark, tables_dir) -> DataFrame:
    return audit.duplicate_facility_ids(_ws(spark, tables_dir).table("facilities"))


def readiness_summary(spark, tables_dir) -> DataFrame:
    return review.readiness_summary(_ws(spark, tables_dir).trust())


# Deserts -------------------------------------------------------------------------------
def district_desert_build(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Classify every raw region and critical capability and write district_desert (replaced whole).

    ``output`` names a further place for the table.  Logs the row count per capability and
    status and a sample of data deserts.
    """
    written = _ws(spark, tables_dir).rebuild_deserts()
    if output:
        write_snapshot(written, output)
        written = read_snapshot(spark, output)
    for row in coverage.desert_distribution(written).collect():
        log.info("deserts: %s", row.asDict())
    for row in coverage.filter_deserts(written, "data_desert", limit=20).collect():
        log.info("data desert: %s", row.asDict())
    return written


def desert_distribution(spark, tables_dir) -> DataFrame:
    return coverage.desert_distribution(_ws(spark, tables_dir).deserts())


def desert_filter(spark, tables_dir, status: str = "data_desert", district: str | None = None,
                  limit: int | None = None) -> DataFrame:
    return coverage.filter_deserts(_ws(spark, tables_dir).deserts(), status, district, limit)


def desert_capability_list(spark, tables_dir) -> DataFrame:
    return coverage.desert_capabilities(_ws(spark, tables_dir).deserts())


def desert_threshold_sweep(spark, tables_dir, thresholds=(0.10, 0.20, 0.30, 0.40, 0.50)) -> DataFrame:
    return coverage.desert_threshold_sweep(_ws(spark, tables_dir).deserts(), thresholds)


def desert_map(spark, tables_dir, capability: str = "icu", state: str | None = None) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return coverage.desert_map(ws.deserts(), ws.trust(), capability, state)


def desert_map_all_capabilities(spark, tables_dir) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return coverage.desert_map_all(ws.deserts(), ws.trust())


def district_centroids(spark, tables_dir, state: str | None = None) -> DataFrame:
    return coverage.district_centroids(_ws(spark, tables_dir).trust(), state)


def desert_map_summary(spark, tables_dir, capability: str = "icu", state: str | None = None) -> DataFrame:
    """Bounding box and counts of a desert map."""
    return coverage.map_summary(desert_map(spark, tables_dir, capability, state))


def desert_by_clean_region(spark, tables_dir) -> DataFrame:
    """Deserts grouped on resolved regions; records resolved from nothing are left out."""
    records = _ws(spark, tables_dir).trust_records().where(F.col("region_source") != "none")
    return coverage.district_deserts(records, keys=("region_state", "region_district"))


def state_capability_report(spark, tables_dir) -> DataFrame:
    return coverage.state_capability_report(_ws(spark, tables_dir).trust_records())


def desert_nearest_care(spark, tables_dir) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return nearest.nearest_care(ws.deserts(), ws.trust())


def care_access_by_district(spark, tables_dir, radius_km: float = 50.0) -> DataFrame:
    return nearest.care_access(_ws(spark, tables_dir).trust(), radius_km)


def misplaced_facilities(spark, tables_dir, radius_km: float = 50.0, min_neighbours: int = 3) -> DataFrame:
    """Facilities far from where the others of their postcode are; postcodes are those of the directory."""
    ws = _ws(spark, tables_dir)
    known = ws.table("pincode_directory").select("pincode").distinct()
    located = trust.located_records(ws.table("facilities"),
                                    [F.col("address_zipOrPostcode").try_cast("bigint").alias("pincode")])
    return nearest.misplaced_facilities(located.join(known, "pincode", "left_semi"), radius_km, min_neighbours)


def coverage_cube(spark, tables_dir) -> DataFrame:
    return coverage.coverage_cube(_ws(spark, tables_dir).trust_records())


# Deliveries ----------------------------------------------------------------------------
def _delivered_trust(ws: Workspace) -> DataFrame:
    """The trust records after the ``facility_reload`` delivery; stored, so applying it again scores nothing."""
    return ws.delivered("delivered_trust", lambda: refresh.apply_delivery(
        ws.trust_records(), ws.table("facility_reload"), scoring_tasks(ws.spark, ws.location("facility_reload"))))


def facility_trust_incremental(spark, tables_dir) -> DataFrame:
    """The facility_trust table after the next delivery, scoring only records with a new text."""
    return _delivered_trust(_ws(spark, tables_dir)).drop("text_digest")


def daily_refresh(spark, tables_dir) -> DataFrame:
    """Apply the next delivery to the trust and desert tables and list the changes of coverage status.

    Each table is switched to only when complete.  The deserts are built from the stored trust records,
    so a rerun after a stop completes the missing table and both agree.
    """
    ws = _ws(spark, tables_dir)
    after = ws.delivered("delivered_deserts", lambda: coverage.district_deserts(_delivered_trust(ws)))
    return refresh.status_changes(ws.deserts(), after)


def reviews_to_reopen(spark, tables_dir) -> DataFrame:
    """Reviewed facilities whose findings the next delivery changes; only facilities it holds are compared."""
    ws = _ws(spark, tables_dir)
    delivered = ws.table("facility_reload").select("unique_id").distinct()
    before, after = (t.join(delivered, "unique_id", "left_semi") for t in (ws.trust(), _delivered_trust(ws)))
    return refresh.reviews_to_reopen(before, after, ws.table("review_decisions"))


def facility_duplicate_links(spark, tables_dir, least: float = linkage.LEAST_WEIGHT) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return linkage.duplicate_links(ws.table("facilities"), ws.table("facility_reload"), least)


def places_seen_by_state(spark, tables_dir) -> DataFrame:
    """Estimates over all deliveries, from the stored sketches of each; only a new delivery is read."""
    ws = _ws(spark, tables_dir)
    delivered = ws.table("facility_reload").where(~F.col("removed"))
    return seen.place_estimates(seen.united(
        ws.delivery_sketches("facilities", ws.table("facilities")), ws.delivery_sketches("facility_reload", delivered)))


# Regions -------------------------------------------------------------------------------
def state_normalization(spark, tables_dir) -> DataFrame:
    return regions.state_normalization(_ws(spark, tables_dir).table("facilities"))


def place_garbage_flags(spark, tables_dir) -> DataFrame:
    return regions.place_garbage_flags(_ws(spark, tables_dir).table("facilities"))


def state_variant_match(spark, tables_dir) -> DataFrame:
    return regions.state_variant_match(_ws(spark, tables_dir).table("facilities"))


def place_title_case(spark, tables_dir) -> DataFrame:
    return regions.place_title_case(_ws(spark, tables_dir).table("pincode_directory"))


def postcode_dedup(spark, tables_dir) -> DataFrame:
    return regions.dedupe_postcodes(_ws(spark, tables_dir).table("pincode_directory"))


def facility_regions(spark, tables_dir) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return regions.facility_regions(ws.table("facilities"), ws.table("pincode_directory"))


def region_list(spark, tables_dir) -> DataFrame:
    return regions.list_regions(facility_regions(spark, tables_dir))


def districts_by_state(spark, tables_dir) -> DataFrame:
    return regions.districts_by_state(region_list(spark, tables_dir))


def postcode_recovery(spark, tables_dir) -> DataFrame:
    return regions.postcode_recovery(facility_regions(spark, tables_dir))


def place_spelling_suggestions(spark, tables_dir) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return spelling.place_spelling_suggestions(ws.table("facilities"), ws.table("pincode_directory"))


def approx_distinct_raw_places(spark, tables_dir) -> DataFrame:
    return regions.approx_distinct_raw_places(_ws(spark, tables_dir).table("facilities"))


# Search --------------------------------------------------------------------------------
def ranked_facility_search(spark, tables_dir, capability: str = "icu", state: str = "Maharashtra",
                           district: str | None = None, limit: int = 20,
                           min_trust_score: int | None = None, trust_level: str | None = None) -> DataFrame:
    records = _ws(spark, tables_dir).trust_records()
    return search.ranked_facilities(records, capability, state, district, limit, min_trust_score,
                                    trust_level)


def search_map_summary(spark, tables_dir, capability: str = "icu", state: str = "Maharashtra") -> DataFrame:
    """Bounding box and counts of a facility search result."""
    return coverage.map_summary(ranked_facility_search(spark, tables_dir, capability, state))


def tier_breakdown(spark, tables_dir, capability: str = "icu", state: str = "Maharashtra",
                   district: str | None = None, limit: int = 20) -> DataFrame:
    return search.tier_breakdown(ranked_facility_search(spark, tables_dir, capability, state, district, limit))


def ranked_search_all_regions(spark, tables_dir, k: int = 20) -> DataFrame:
    ws = _ws(spark, tables_dir)
    records = ws.trust_records()
    return search.ranked_search_all_regions(records, ws.capability_list(), ws.region_list(), k)


def facility_detail(spark, tables_dir, ids: DataFrame | None = None) -> DataFrame:
    """Full records for requested ids; by default every facility under review in the log."""
    ws = _ws(spark, tables_dir)
    ids = ids if ids is not None else ws.table("review_decisions").select("unique_id")
    return search.facility_detail(ws.trust(), ids)


# Questions -----------------------------------------------------------------------------
def _allowlists(spark, tables_dir):
    ws = _ws(spark, tables_dir)
    return ws, ws.capability_list(), ws.region_list()


def question_tags(spark, tables_dir) -> DataFrame:
    ws, caps, regs = _allowlists(spark, tables_dir)
    return questions.question_tags(ws.questions(), caps, regs)


def response_filters(spark, tables_dir) -> DataFrame:
    return questions.response_filters(_ws(spark, tables_dir).questions())


def filter_validation(spark, tables_dir) -> DataFrame:
    ws, caps, regs = _allowlists(spark, tables_dir)
    return questions.filter_validation(questions.response_filters(ws.questions()), caps, regs)


def model_question_filter(spark, tables_dir) -> DataFrame:
    """The filter of every question by the recorded model calls, so that no endpoint is needed."""
    ws, caps, regs = _allowlists(spark, tables_dir)
    return questions.called_filters(ws.questions(), ws.table("model_calls"), caps, regs)


def filter_path_agreement(spark, tables_dir) -> DataFrame:
    ws, caps, regs = _allowlists(spark, tables_dir)
    return questions.filter_path_agreement(ws.questions(), caps, regs)


def answers(spark, tables_dir, asked: DataFrame | None = None) -> DataFrame:
    """Answers with their filters for ``asked`` (default: the questions table)."""
    ws, caps, regs = _allowlists(spark, tables_dir)
    asked = asked if asked is not None else ws.questions()
    return questions.answer_questions(asked, caps, regs, ws.trust_records(),
                                      coverage.desert_map_all(ws.deserts(), ws.trust()))


def question_answers(spark, tables_dir) -> DataFrame:
    return questions.question_answers(answers(spark, tables_dir))


def answer_digest(spark, tables_dir) -> DataFrame:
    return questions.answer_digest(answers(spark, tables_dir))


# Review --------------------------------------------------------------------------------
def latest_decisions(spark, tables_dir) -> DataFrame:
    return review.latest_decisions(_ws(spark, tables_dir).table("review_decisions"))


def review_queue(spark, tables_dir, limit: int = 200) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return review.review_queue(ws.trust(), ws.table("review_decisions"), limit)


def unreviewed_queue(spark, tables_dir, limit: int = 200) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return review.unreviewed_queue(ws.trust(), ws.table("review_decisions"), limit)


def leverage_reasons(spark, tables_dir, limit: int = 200) -> DataFrame:
    return review.leverage_reasons(review_queue(spark, tables_dir, limit))


def sorted_review_queue(spark, tables_dir, sort: str = "name", limit: int = 200) -> DataFrame:
    return review.sort_queue(review_queue(spark, tables_dir, limit), sort)


def latest_decision_counts(spark, tables_dir) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return review.latest_decision_counts(ws.trust(), ws.table("review_decisions"))


def facility_dossier(spark, tables_dir) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return review.facility_dossier(ws.table("facilities"), ws.trust(), ws.table("review_decisions"),
                                   ws.table("planner_actions"))


def decision_history(spark, tables_dir, ids: DataFrame | None = None) -> DataFrame:
    """Decisions of the given facilities; by default of every facility in the facilities table."""
    ws = _ws(spark, tables_dir)
    ids = ids if ids is not None else ws.table("facilities").select("unique_id")
    return review.decision_history(ws.table("review_decisions"), ids)


def action_history(spark, tables_dir, ids: DataFrame | None = None) -> DataFrame:
    """Notes and overrides of the given facilities; by default of every facility."""
    ws = _ws(spark, tables_dir)
    ids = ids if ids is not None else ws.table("facilities").select("unique_id")
    return review.action_history(ws.table("planner_actions"), ids)


def consensus_decisions(spark, tables_dir) -> DataFrame:
    return consensus.consensus_decisions(_ws(spark, tables_dir).table("review_decisions"))


def decision_override_context(spark, tables_dir) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return review.decision_override_context(ws.table("review_decisions"), ws.table("planner_actions"))


def validate_decisions(spark, tables_dir) -> DataFrame:
    return validation.validate_decisions(_ws(spark, tables_dir).table("decision_requests"))


def validate_actions(spark, tables_dir) -> DataFrame:
    ws = _ws(spark, tables_dir)
    return validation.validate_actions(ws.table("action_requests"), ws.table("facilities"))


def table_status(spark, tables_dir) -> DataFrame:
    """Row counts of the derived tables and the logs; NULL for a table that is missing or unreadable.

    The derived tables are those that the two build jobs wrote for the present inputs; none is built here.
    """
    ws = _ws(spark, tables_dir)
    return table_counts(spark, {
        "facility_trust": lambda: read_snapshot(spark, ws.derived_location("trust_records")),
        "district_desert": lambda: read_snapshot(spark, ws.derived_location("district_desert")),
        "planner_actions": lambda: ws.table("planner_actions"),
        "review_decisions": lambda: ws.table("review_decisions")})


def table_counts(spark: SparkSession, tables: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """One row per named table with its row count, NULL when reading it fails."""
    counts = []
    for name, read in tables.items():
        try:
            n = read().count()
        except Exception as fault:
            log.warning("table %s is unreadable: %s", name, fault)
            n = None
        counts.append((name, n))
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")
