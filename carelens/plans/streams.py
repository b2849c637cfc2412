"""Streaming jobs over a folder of input tables, run until the present input is consumed.

Outputs and checkpoints go to ``work`` (default: a new folder under the shared
working folder); the result table is read back and returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_snapshot, scratch_location
from ..streaming import jobs as streaming
from .workspace import Workspace


def _work(spark, work):
    return work or scratch_location(spark, "stream")


def stream_facility_trust(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Score facilities as a stream into a trust table; returns the table."""
    work = _work(spark, work)
    ws = Workspace(spark, tables_dir)
    streaming.stream_trust(spark, ws.location("facilities"), f"{work}/facility_trust", f"{work}/_checkpoint")
    return spark.read.parquet(f"{work}/facility_trust")


def stream_district_desert(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Keep the desert table current from streamed facilities; returns the final table."""
    work = _work(spark, work)
    ws = Workspace(spark, tables_dir)
    streaming.stream_deserts(spark, ws.location("facilities"), f"{work}/district_desert", f"{work}/_checkpoint")
    return read_snapshot(spark, f"{work}/district_desert")


def stream_latest_decision(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Keep the latest decision per facility current from the streamed review log."""
    work = _work(spark, work)
    ws = Workspace(spark, tables_dir)
    streaming.stream_latest_decisions(spark, ws.location("review_decisions"), f"{work}/latest",
                                      f"{work}/_checkpoint")
    return read_snapshot(spark, f"{work}/latest")


def stream_question_answers(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Answer streamed questions against the stored lookups; returns all answers."""
    work = _work(spark, work)
    ws = Workspace(spark, tables_dir)
    streaming.stream_answers(spark, ws.location("questions"), ws.capability_list(), ws.region_list(),
                             ws.trust_records(), ws.deserts(), ws.trust(), f"{work}/answers",
                             f"{work}/_checkpoint")
    return spark.read.parquet(f"{work}/answers")
