"""Table scans and snapshot writes.

Tables are Parquet locations.  Raw inputs are read as given; ``facilities`` is
read with its all-string schema.  A derived table is a folder with one subfolder
per version and a small log of the versions that are complete.  Readers take the
latest logged one, so a run stopped half-way never leaves a partial table, and
readers of the version before are not disturbed.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

# Columns of the raw facilities export that the jobs use; all are text.
FACILITY_COLUMNS = ("unique_id", "name", "description", "specialties", "procedure", "equipment",
                    "capability", "address_stateOrRegion", "address_city", "address_zipOrPostcode",
                    "latitude", "longitude")

REVIEW_LOG_SCHEMA = ("action_id string, unique_id string, reviewer string, decision string, "
                     "note string, leverage_score int, reviewed_at timestamp")
ACTION_LOG_SCHEMA = ("action_id string, unique_id string, action_type string, note_text string, "
                     "override_trust_level string, planner_name string, created_at timestamp")


def table_location(tables_dir: str, name: str) -> str:
    """Location of a named table under a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(location)


def read_facilities(spark: SparkSession, location: str) -> DataFrame:
    """Raw facility records, every column as text (absent text columns stay absent)."""
    df = spark.read.parquet(location)
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def work_root(spark: SparkSession) -> str:
    """The shared working folder: the session's ``spark.checkpoint.dir``, or the one set on its context.

    Where neither is set, a session on one machine gets a new temporary folder; a cluster has to name one.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and context.master.startswith("local") and not context.master.startswith("local-cluster"):
        root = tempfile.mkdtemp(prefix="carelens-")
        context.setCheckpointDir(root)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for derived tables and logs")
    return root.rstrip("/")


def read_if_present(spark: SparkSession, location: str, schema: str | StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``location``; None if nothing is there.  Any other fault is raised."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(location)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scratch_location(spark: SparkSession, name: str) -> str:
    """A new, unique location under the working folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def _versions(location: str) -> str:
    return f"{location.rstrip('/')}/versions"


def _latest_version(spark: SparkSession, location: str) -> str | None:
    versions = read_if_present(spark, _versions(location), "version string")
    return versions.agg(F.max("version")).first()[0] if versions is not None else None


def snapshot_exists(spark: SparkSession, location: str) -> bool:
    """True when a complete version of the table is at ``location``."""
    return _latest_version(spark, location) is not None


def write_snapshot(df: DataFrame, location: str, partition_by=None) -> None:
    """Replace the table at ``location`` by ``df``: readers switch once it is complete."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(f"{location.rstrip('/')}/{version}")
    (df.sparkSession.createDataFrame([(version,)], "version string").coalesce(1)
     .write.mode("append").parquet(_versions(location)))


def read_snapshot(spark: SparkSession, location: str) -> DataFrame:
    version = _latest_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"no complete table at {location}")
    return spark.read.parquet(f"{location.rstrip('/')}/{version}")


def ensure_log(spark: SparkSession, location: str, schema: str | StructType) -> DataFrame:
    """Create an empty typed Parquet log at ``location`` if none is there; idempotent."""
    log = read_if_present(spark, location, schema)
    if log is None:
        spark.createDataFrame([], schema).coalesce(1).write.mode("ignore").parquet(location)
        log = spark.read.schema(schema).parquet(location)
    return log


# Bytes of table files whose texts one task scores.
SCORED_BYTES = 8 << 20


def scoring_tasks(spark: SparkSession, location: str) -> int:
    """How many tasks share the texts of the table at ``location``: one per core or more."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(location)
    size = files.agg(F.sum("length")).first()[0] or 0
    return max(spark.sparkContext.defaultParallelism, -(-size // SCORED_BYTES))


def spread_for_cpu(df: DataFrame, location: str) -> DataFrame:
    """Deal the rows of ``df``, which come from the table at ``location``, evenly over small tasks.

    Text scoring is CPU-bound per record, whereas a scan gives a task whole row groups and a join all
    rows of a key.  Moving the texts once costs little beside scoring them, and no task grows with the table.
    """
    return df.repartition(scoring_tasks(df.sparkSession, location))


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared working folder.

    Used where a small intermediate result feeds several branches of one plan,
    so that its sub-plan runs once instead of once per branch.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
