"""Validation of incoming review decisions and planner notes/overrides.

Each request gets an ordered array of error codes (``array_compact`` of
``when`` checks) instead of an exception, so a whole batch is split into
accepted and rejected rows in one pass.  Resent copies of a request are equal
in every column and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECISIONS = ("confirmed_issue", "looks_fine", "needs_field_check", "corrected")
ACTION_TYPES = ("note", "override")
TRUST_LEVELS = ("High", "Medium", "Low")
MAX_NOTE = 2000
MIN_NOTE = 3
MAX_NAME = 200
DEFAULT_REVIEWER = "Anonymous reviewer"
DEFAULT_PLANNER = "Anonymous planner"


def _errors(*checks):
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code))
                                     for code, cond in checks]))


def validate_decisions(requests: DataFrame) -> DataFrame:
    """One row per distinct request_id with defaults filled, ``accepted`` and ``errors``."""
    r = requests.dropDuplicates(["request_id"])
    errors = _errors(
        ("bad_decision", F.col("decision").isNull() | ~F.col("decision").isin(list(DECISIONS))),
        ("note_too_long", F.char_length("note") > MAX_NOTE),
        ("missing_leverage", F.col("leverage_score").isNull()),
        ("negative_leverage", F.col("leverage_score") < 0),
        ("reviewer_too_long", F.char_length("reviewer") > MAX_NAME),
        ("missing_facility", F.col("unique_id").isNull()),
    )
    return r.select(
        "request_id", "unique_id",
        F.coalesce("reviewer", F.lit(DEFAULT_REVIEWER)).alias("reviewer"),
        "decision", F.coalesce("note", F.lit("")).alias("note"),
        F.col("leverage_score").cast("bigint").alias("leverage_score"), "submitted_at",
        (F.size(errors) == 0).alias("accepted"), errors.alias("errors"))


def validate_actions(requests: DataFrame, facilities: DataFrame) -> DataFrame:
    """One row per distinct request_id with defaults filled, ``accepted`` and ``errors``.

    Facility existence is checked against the ids of the batch only: the
    facilities scan is pruned to ``unique_id`` and semi-joined to the batch.
    """
    r = requests.dropDuplicates(["request_id"])
    known = (facilities.select("unique_id")
             .join(r.select("unique_id").distinct(), "unique_id", "left_semi")
             .distinct().withColumn("_known", F.lit(True)))
    r = r.join(known, "unique_id", "left")
    errors = _errors(
        ("bad_action_type", F.col("action_type").isNull() | ~F.col("action_type").isin(list(ACTION_TYPES))),
        ("note_too_short", F.col("note_text").isNull() | (F.char_length("note_text") < MIN_NOTE)),
        ("note_too_long", F.char_length("note_text") > MAX_NOTE),
        ("bad_trust_level", F.col("override_trust_level").isNotNull()
         & ~F.col("override_trust_level").isin(list(TRUST_LEVELS))),
        ("planner_name_too_long", F.char_length("planner_name") > MAX_NAME),
        ("unknown_facility", F.col("_known").isNull()),
        ("missing_trust_level", (F.col("action_type") == "override") & F.col("override_trust_level").isNull()),
    )
    return r.select(
        "request_id", "unique_id", "action_type", "note_text", "override_trust_level",
        F.coalesce("planner_name", F.lit(DEFAULT_PLANNER)).alias("planner_name"), "submitted_at",
        (F.size(errors) == 0).alias("accepted"), errors.alias("errors"))
