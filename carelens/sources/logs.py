"""Append-only review and planner logs with exactly-once appends.

Every accepted request gets an ``action_id`` derived from its ``request_id``
(a name-based hash id), so the same request always maps to the same log row.
An append writes only rows whose id is not yet in the log (an anti join), so
rerunning a batch, in whole or after a stop part-way, never adds a request
twice, and existing rows are never touched.  Parquet has no transactions, so
one writer per log is assumed.

Logs are stored in one subfolder per 30 days of their rows' times.  A request
that is sent again keeps its time, so an append reads only the subfolders of
its batch's times, however long the log has grown.  A log that was begun as a
plain folder of files goes on as one, and is read whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import ensure_log, materialize

MAX_LEVERAGE = 2**31 - 1
# Column that names a log's subfolders, and the time that each covers.
PERIOD = "period"
PERIOD_SECONDS = 30 * 24 * 3600


def derived_action_id(request_id: Column, namespace: str) -> Column:
    """A UUID-shaped id from a hash of the namespace and the request id."""
    h = F.sha2(F.concat(F.lit(namespace + ":"), request_id), 256)
    return F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4),
                       h.substr(21, 12))


def _with_period(rows: DataFrame, time: str) -> DataFrame:
    """``rows`` with the number of the 30 days they fall in, counted from 1970 in UTC; -1 without a time."""
    return rows.withColumn(PERIOD, F.coalesce(F.floor(F.unix_seconds(time) / PERIOD_SECONDS), F.lit(-1)).cast("int"))


def write_log_rows(rows: DataFrame, location: str, time: str) -> None:
    """Add rows to the log at ``location`` as they are, in the subfolders of their ``time``."""
    # Few files per subfolder; adaptive execution splits the write of a large one.
    _with_period(rows, time).hint("rebalance", PERIOD).write.mode("append").partitionBy(PERIOD).parquet(location)


def _append_new(rows: DataFrame, location: str, key: str, time: str) -> DataFrame:
    """Add the rows whose ``key`` the log lacks; returns the log's rows for all of them, read back."""
    spark = rows.sparkSession
    log = ensure_log(spark, location, rows.schema)
    in_periods = PERIOD in log.columns or log.isEmpty()
    touched = [r[0] for r in _with_period(rows, time).select(PERIOD).distinct().collect()] if in_periods else []

    def stored() -> DataFrame:
        log = spark.read.schema(rows.schema).parquet(location)
        log = log.where(F.col(PERIOD).isin(touched)) if PERIOD in log.columns else log
        return log.select(*rows.columns).join(rows.select(key), key, "left_semi")

    fresh = rows.join(stored().select(key).distinct(), key, "left_anti")
    if in_periods:
        write_log_rows(fresh, location, time)
    else:
        fresh.write.mode("append").parquet(location)
    return stored().dropDuplicates([key])


def _quarantine(validated: DataFrame, location: str | None) -> None:
    if location is not None:
        _append_new(validated.where(~F.col("accepted")), location, "request_id", "submitted_at")


def append_decisions(spark: SparkSession, validated: DataFrame, log_location: str,
                     quarantine_location: str | None = None) -> DataFrame:
    """Append accepted validated decisions to the review log, quarantine the rest.

    A leverage score that the log's integer column cannot hold sends its request to quarantine too.
    Returns the stored log rows of this batch's accepted requests, read back.
    """
    too_large = F.col("accepted") & (F.col("leverage_score") > MAX_LEVERAGE)
    validated = validated.withColumns({
        "errors": F.when(too_large, F.array(F.lit("leverage_too_large"))).otherwise(F.col("errors")),
        "accepted": F.col("accepted") & ~F.coalesce(too_large, F.lit(False))})
    # The batch is compared with two tables and read back; validate it once.
    validated = materialize(validated)
    accepted = validated.where("accepted")
    rows = accepted.select(
        derived_action_id(F.col("request_id"), "review").alias("action_id"), "unique_id", "reviewer",
        "decision", "note", F.col("leverage_score").cast("int").alias("leverage_score"),
        F.col("submitted_at").alias("reviewed_at"))
    _quarantine(validated, quarantine_location)
    return _append_new(rows, log_location, "action_id", "reviewed_at")


def append_actions(spark: SparkSession, validated: DataFrame, log_location: str,
                   quarantine_location: str | None = None) -> DataFrame:
    """Append accepted validated notes and overrides to the action log, quarantine the rest."""
    validated = materialize(validated)
    accepted = validated.where("accepted")
    rows = accepted.select(
        derived_action_id(F.col("request_id"), "planner").alias("action_id"), "unique_id",
        "action_type", "note_text", "override_trust_level", "planner_name",
        F.col("submitted_at").alias("created_at"))
    _quarantine(validated, quarantine_location)
    return _append_new(rows, log_location, "action_id", "created_at")
