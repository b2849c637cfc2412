"""Review desk jobs: validated appends to the logs, and the refreshed queue after a batch.

Log and quarantine locations are arguments; the logs must be writable Parquet
folders (``ensure_log`` creates them when missing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.review import unreviewed_queue
from ..operators.validation import validate_actions, validate_decisions
from ..sources.logs import append_actions, append_decisions
from ..sources.tables import REVIEW_LOG_SCHEMA


def decision_append(spark: SparkSession, requests: DataFrame, log_location: str,
                    quarantine_location: str) -> DataFrame:
    """Validate decision requests, append accepted ones exactly once, quarantine the rest.

    Returns the stored log rows of this batch's accepted requests.
    """
    return append_decisions(spark, validate_decisions(requests), log_location, quarantine_location)


def action_append(spark: SparkSession, requests: DataFrame, facilities: DataFrame, log_location: str,
                  quarantine_location: str) -> DataFrame:
    """Validate planner requests, append accepted ones exactly once, quarantine the rest."""
    return append_actions(spark, validate_actions(requests, facilities), log_location, quarantine_location)


def review_loop_refresh(spark: SparkSession, trust: DataFrame, requests: DataFrame, log_location: str,
                        quarantine_location: str, limit: int = 200) -> DataFrame:
    """Append a batch of decisions, then rank the unreviewed queue over the updated log."""
    decision_append(spark, requests, log_location, quarantine_location).count()
    log = spark.read.schema(REVIEW_LOG_SCHEMA).parquet(log_location)
    return unreviewed_queue(trust, log, limit)
