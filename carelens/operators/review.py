"""Review triage: leverage, latest decisions, review queues, histories, dossiers.

The review log is append-only and may hold retried copies of a row (equal in
every column); every operator here counts distinct ``action_id`` values, so
copies never change a result.  Queues rank the trust records first and join
the (small) top rows to the log afterwards, so the large side is never
shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.lexicon import HIGH_STAKES_CAPABILITIES
from .search import capability_label

QUEUE_COLUMNS = ["unique_id", "name", "state", "district", "trust_score", "trust_level",
                 "n_contradictions", "n_missing", "matched_capabilities", "contradictions",
                 "explanation", "leverage_score", "latest_decision"]


def leverage_score(high_stakes=HIGH_STAKES_CAPABILITIES) -> Column:
    """3 per contradiction + 2 per missing support + 5 for a high-stakes claim + 4 Low / 2 Medium."""
    hs = F.arrays_overlap("matched_capabilities", F.array(*[F.lit(c) for c in high_stakes]))
    return (3 * F.size("contradictions") + 2 * F.size("missing_supports")
            + F.when(F.coalesce(hs, F.lit(False)), 5).otherwise(0)
            + F.when(F.col("trust_level") == "Low", 4)
            .when(F.col("trust_level") == "Medium", 2).otherwise(0)).cast("int")


def leverage_scores(trust: DataFrame) -> DataFrame:
    hs = F.arrays_overlap("matched_capabilities",
                          F.array(*[F.lit(c) for c in HIGH_STAKES_CAPABILITIES]))
    return trust.select("unique_id", "trust_score", "trust_level",
                        F.size("contradictions").alias("n_contradictions"),
                        F.size("missing_supports").alias("n_missing"),
                        F.coalesce(hs, F.lit(False)).alias("high_stakes"),
                        leverage_score().alias("leverage_score"))


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """Newest decision per facility id (ties: smallest action_id) and its distinct decision count.

    One grouped aggregation: ``min_by`` over (-time, action_id) picks the row,
    partial aggregation runs map-side, so a facility holding a large share of
    the log costs one partial row per task.
    """
    order = F.struct((-F.unix_micros("reviewed_at")).alias("t"), F.col("action_id").alias("a"))
    pick = F.struct("action_id", "decision", "reviewer", "reviewed_at")
    return (decisions.groupBy("unique_id")
            .agg(F.min_by(pick, order).alias("p"), F.count_distinct("action_id").alias("n_decisions"))
            .select("unique_id", "p.action_id", "p.decision", "p.reviewer", "p.reviewed_at",
                    "n_decisions"))


def _queue_candidates(trust: DataFrame) -> DataFrame:
    return trust.select("unique_id", "name", "state", "district", "trust_score", "trust_level",
                        F.size("contradictions").alias("n_contradictions"),
                        F.size("missing_supports").alias("n_missing"),
                        "matched_capabilities", "contradictions", "explanation",
                        leverage_score().alias("leverage_score"))


def _ranked(candidates: DataFrame, limit: int, ties: tuple[str, ...] = ("name", "explanation")) -> DataFrame:
    if not 1 <= limit <= 200:
        raise ValueError(f"limit must be within 1-200, got {limit}")
    return candidates.orderBy(F.desc("leverage_score"), "trust_score", "unique_id", *ties).limit(limit)


def review_queue(trust: DataFrame, decisions: DataFrame, limit: int = 200) -> DataFrame:
    """Top records by leverage with their facility's latest decision (NULL if none).

    The top ``limit`` rows are chosen first (the decision does not affect the
    order); only their ids' log rows are then aggregated.
    """
    top = _ranked(_queue_candidates(trust), limit)
    ids = top.select("unique_id").distinct()
    latest = latest_decisions(decisions.join(F.broadcast(ids), "unique_id", "left_semi"))
    return (top.join(latest.select("unique_id", F.col("decision").alias("latest_decision")),
                     "unique_id", "left")
            .orderBy(F.desc("leverage_score"), "trust_score", "unique_id", "name", "explanation")
            .select(*QUEUE_COLUMNS))


def unreviewed_queue(trust: DataFrame, decisions: DataFrame, limit: int = 200) -> DataFrame:
    """Top records by leverage among facilities with no decision at all (filter before limit).

    Only ids and sort keys meet the log; the full rows are read for the chosen ids alone.
    """
    keys = trust.select("unique_id", "trust_score", leverage_score().alias("leverage_score"))
    unreviewed = keys.join(decisions.select("unique_id").distinct(), "unique_id", "left_anti")
    chosen = _ranked(unreviewed, limit, ties=()).select("unique_id").distinct()
    candidates = _queue_candidates(trust).join(F.broadcast(chosen), "unique_id", "left_semi")
    return (_ranked(candidates, limit)
            .withColumn("latest_decision", F.lit(None).cast("string")).select(*QUEUE_COLUMNS))


def leverage_reasons(queue: DataFrame, high_stakes=HIGH_STAKES_CAPABILITIES) -> DataFrame:
    """Why each queued record has its leverage, in words joined with `` · ``."""
    claimed = F.filter("matched_capabilities", lambda c: c.isin(list(high_stakes)))
    labels = F.array_join(F.transform(claimed, lambda c: capability_label(c)), ", ")

    def counted(n: Column, noun: str) -> Column:
        return F.when(n > 0, F.concat(n.cast("string"), F.lit(" " + noun),
                                      F.when(n == 1, F.lit("")).otherwise(F.lit("s"))))

    parts = F.array_compact(F.array(
        F.when(F.size(claimed) > 0, F.concat(F.lit("claims "), labels)),
        counted(F.col("n_contradictions"), "contradiction"),
        counted(F.col("n_missing"), "missing support"),
        F.when(F.col("trust_level") == "Low", F.lit("low trust"))
        .when(F.col("trust_level") == "Medium", F.lit("medium trust"))))
    reasons = F.when(F.size(parts) > 0, F.array_join(parts, " · ")).otherwise(F.lit("flagged for review"))
    return queue.select("unique_id", "leverage_score", reasons.alias("reasons"))


def sort_queue(queue: DataFrame, sort: str = "leverage") -> DataFrame:
    """Re-sort an already limited queue; ties keep the queue's own order."""
    keys = {"leverage": [F.desc("leverage_score")], "trust": [F.asc("trust_score")],
            "name": [F.collate(F.col("name"), "UNICODE").asc()],
            "district": [F.collate(F.col("district"), "UNICODE").asc()]}
    if sort not in keys:
        raise ValueError(f"sort must be one of {sorted(keys)}")
    in_order = Window.orderBy(F.desc("leverage_score"), "trust_score", "unique_id", "name", "explanation")
    numbered = queue.withColumn("_q", F.row_number().over(in_order))
    by_choice = Window.orderBy(*keys[sort], "_q")
    return numbered.select(F.row_number().over(by_choice).alias("position"), "unique_id", "name",
                           "leverage_score", "trust_score").orderBy("position")


def decision_history(decisions: DataFrame, ids: DataFrame) -> DataFrame:
    """All stored decisions of the given facilities, one per action_id, newest first."""
    rows = decisions.join(ids.select("unique_id").distinct(), "unique_id", "left_semi")
    return (rows.dropDuplicates(["action_id"])
            .select("action_id", "unique_id", "reviewer", "decision", "note", "leverage_score",
                    "reviewed_at")
            .orderBy(F.desc("reviewed_at"), "action_id"))


def action_history(actions: DataFrame, ids: DataFrame) -> DataFrame:
    """All stored notes and overrides of the given facilities, one per action_id, newest first."""
    rows = actions.join(ids.select("unique_id").distinct(), "unique_id", "left_semi")
    return (rows.dropDuplicates(["action_id"])
            .select("action_id", "unique_id", "action_type", "note_text", "override_trust_level",
                    "planner_name", "created_at")
            .orderBy(F.desc("created_at"), "action_id"))


def latest_decision_counts(trust: DataFrame, decisions: DataFrame) -> DataFrame:
    """Trust records counted by their facility's latest decision, or ``unreviewed``.

    Records are counted per id before the join, so the join sees one row per id.
    """
    per_id = trust.groupBy("unique_id").agg(F.count(F.lit(1)).alias("n"))
    latest = latest_decisions(decisions).select("unique_id", "decision")
    return (per_id.join(latest, "unique_id", "left")
            .groupBy(F.coalesce("decision", F.lit("unreviewed")).alias("latest_decision"))
            .agg(F.sum("n").cast("bigint").alias("n_records")))


def facility_dossier(facilities: DataFrame, trust: DataFrame, decisions: DataFrame,
                     actions: DataFrame) -> DataFrame:
    """One row per distinct facility id: records, score range, decisions and planner activity.

    Each source is aggregated to one row per id first; the joins are then
    one-to-one on ``unique_id``.
    """
    records = facilities.groupBy("unique_id").agg(F.count(F.lit(1)).alias("n_records"))
    scores = trust.groupBy("unique_id").agg(F.min("trust_score").alias("min_trust_score"),
                                            F.max("trust_score").alias("max_trust_score"))
    latest = latest_decisions(decisions).select("unique_id", F.col("decision").alias("latest_decision"),
                                                "n_decisions")
    override_order = F.struct((-F.unix_micros("created_at")).alias("t"), F.col("action_id").alias("a"))
    acts = actions.groupBy("unique_id").agg(
        F.count_distinct("action_id").alias("n_actions"),
        F.min_by(F.when(F.col("action_type") == "override", F.col("override_trust_level")),
                 F.when(F.col("action_type") == "override", override_order)).alias("latest_override_level"))
    return (records.join(scores, "unique_id", "left").join(latest, "unique_id", "left")
            .join(acts, "unique_id", "left")
            .select("unique_id", "n_records", "min_trust_score", "max_trust_score",
                    F.coalesce("n_decisions", F.lit(0)).alias("n_decisions"), "latest_decision",
                    F.coalesce("n_actions", F.lit(0)).alias("n_actions"), "latest_override_level"))


def readiness_summary(trust: DataFrame) -> DataFrame:
    """Totals over trust records; zeros for an empty table."""
    return trust.agg(
        F.count(F.lit(1)).alias("total_facilities"),
        F.count_if(F.size("contradictions") > 0).alias("with_contradictions"),
        F.count_if(F.col("trust_level") == "Low").alias("low_trust"),
        F.count_if(F.size("missing_supports") > 0).alias("with_missing"))


def decision_override_context(decisions: DataFrame, actions: DataFrame) -> DataFrame:
    """Every review decision with the planner override of its facility that was in force at its time.

    In force is the latest override created at or before ``reviewed_at`` (ties: smallest action_id),
    also one without a level; ``n_overrides`` counts all of them.  Repeated copies count once.

    Decisions and overrides are put in one order of time, and each decision takes the last override
    before it.  A facility's history is cut into days whose last override is handed on, so one with
    a large part of the log is spread over many tasks.
    """
    decided = decisions.dropDuplicates(["action_id"]).select(
        "unique_id", F.col("reviewed_at").alias("at"), F.struct("action_id", "decision", "reviewed_at", "leverage_score").alias("judged"))
    override = F.struct(F.col("action_id").alias("override_action_id"), "override_trust_level",
                        F.col("created_at").alias("override_at"))
    made = (actions.where("action_type = 'override'").dropDuplicates(["action_id"])
            .groupBy("unique_id", F.col("created_at").alias("at"))
            .agg(F.min_by(override, "action_id").alias("override"), F.count(F.lit(1)).alias("n")))
    log = decided.unionByName(made, allowMissingColumns=True).withColumn("day", F.to_date("at"))

    until_yesterday = Window.partitionBy("unique_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = log.groupBy("unique_id", "day").agg(
        F.max_by("override", F.when(F.col("override").isNotNull(), F.col("at"))).alias("last"), F.sum("n").alias("sum"))
    days = days.select("unique_id", "day", F.last("last", ignorenulls=True).over(until_yesterday).alias("earlier"),
                       F.coalesce(F.sum("sum").over(until_yesterday), F.lit(0)).alias("n_earlier"))
    # At one moment the override comes first.
    so_far = (Window.partitionBy("unique_id", "day").orderBy("at", F.col("judged").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = log.select("unique_id", "day", "judged", F.last("override", ignorenulls=True).over(so_far).alias("today"),
                      F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("n_today")).where("judged is not null")
    same = seen["unique_id"].eqNullSafe(days["unique_id"]) & seen["day"].eqNullSafe(days["day"])
    return seen.join(days, same).select(
        "judged.action_id", seen["unique_id"], "judged.decision", "judged.reviewed_at", "judged.leverage_score",
        F.coalesce("today", "earlier").alias("override"), (F.col("n_today") + F.col("n_earlier")).alias("n_overrides")).select(
        "action_id", "unique_id", "decision", "reviewed_at", "leverage_score", "override.*", "n_overrides")
