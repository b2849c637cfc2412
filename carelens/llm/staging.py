"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from carelens.sources.tables import work_root


def shared_location(spark: SparkSession, name: str) -> str:
    """A new location in the shared folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    Later steps start from the files, so that neither a lost executor nor a second
    use runs the earlier steps again.
    """
    spark = df.sparkSession
    location = shared_location(spark, name)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)
