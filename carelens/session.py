"""A SparkSession with the settings these jobs are tuned for.

Adaptive execution re-plans joins and partition counts from runtime sizes
(broadcasting only sides measured small, splitting skewed partitions), the
session time zone is UTC, and per-call call-site capture of the Python API is
off: the scoring plan is built from a few thousand column expressions, and
capturing a stack for each costs time per job.  The web UI is off by default;
pass ``spark.ui.enabled=true`` to turn it on.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Checkpoint files go once nothing refers to them, so long-running streams do not pile them up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "carelens", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
