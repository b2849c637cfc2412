"""Structured Streaming versions of the batch jobs.

Every stream runs with a checkpoint location, so a restart resumes from the
last committed micro-batch, and every sink is idempotent, so a micro-batch
replayed after a failure writes nothing twice:

* log ingest: ``foreachBatch`` into the exactly-once log appends (ids derived
  from request ids, anti-joined against the stored log);
* trust records: the file sink, whose commit log makes it exactly-once;
* deserts and latest decisions: streaming aggregations (state in the state
  store, late rows included because nothing is dropped by a watermark), the
  current table rewritten as a snapshot after each micro-batch;
* answers: each micro-batch's questions answered and appended, skipping
  questions already answered, with all rows of a question in one file.

``available_now`` runs until the input present at start is consumed, then
stops; pass False to keep the stream running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.lexicon import CRITICAL_CAPABILITIES
from ..operators.coverage import DESERT_COLUMNS, DESERT_THRESHOLD, classify_deserts, desert_map_all
from ..operators.questions import ANSWER_COLUMNS, answer_questions
from ..operators.trust import TRUST_COLUMNS, score_records
from ..operators.validation import validate_actions, validate_decisions
from ..sources.logs import append_actions, append_decisions
from ..sources.tables import read_if_present, scoring_tasks, write_snapshot


def read_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table: a folder of files, or one file (its folder, filtered by name)."""
    schema = spark.read.parquet(location).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = os.path.split(location.rstrip("/"))
    files = spark.read.parquet(location).inputFiles()
    if len(files) == 1 and files[0].endswith("/" + name):
        # One file is one split; spread its rows so scoring uses every core.
        one = reader.option("pathGlobFilter", name).parquet(folder)
        return one.repartition(spark.sparkContext.defaultParallelism)
    return reader.parquet(location)


def _dealt(facilities: DataFrame, location: str, max_files_per_trigger: int | None) -> DataFrame:
    """The rows of each micro-batch dealt evenly over tasks for scoring; a batch of few files needs only the cores."""
    spark = facilities.sparkSession
    return facilities.repartition(spark.sparkContext.defaultParallelism if max_files_per_trigger
                                  else scoring_tasks(spark, location))


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_decisions(spark: SparkSession, requests_location: str, log_location: str,
                     quarantine_location: str, checkpoint: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Validate streamed decision requests and append accepted ones to the review log exactly once."""
    def batch(df: DataFrame, _epoch: int) -> None:
        append_decisions(df.sparkSession, validate_decisions(df), log_location, quarantine_location)

    stream = read_stream(spark, requests_location, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(batch), checkpoint, available_now)


def ingest_actions(spark: SparkSession, requests_location: str, facilities: DataFrame,
                   log_location: str, quarantine_location: str, checkpoint: str,
                   available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Validate streamed planner requests against ``facilities`` and append accepted ones exactly once."""
    def batch(df: DataFrame, _epoch: int) -> None:
        append_actions(df.sparkSession, validate_actions(df, facilities), log_location, quarantine_location)

    stream = read_stream(spark, requests_location, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(batch), checkpoint, available_now)


def stream_trust(spark: SparkSession, facilities_location: str, output: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score streamed facility records into the trust table (file sink, exactly once)."""
    scored = score_records(_dealt(read_stream(spark, facilities_location, max_files_per_trigger),
                                  facilities_location, max_files_per_trigger))
    writer = scored.select(*TRUST_COLUMNS).writeStream.format("parquet").option("path", output)
    return _run(writer, checkpoint, available_now)


def stream_deserts(spark: SparkSession, facilities_location: str, output: str, checkpoint: str,
                   threshold: float = DESERT_THRESHOLD, available_now: bool = True,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep district_desert current from streamed facility records.

    Per-region counts are a streaming aggregation (partial counts per micro-batch,
    merged in the state store); each micro-batch rewrites the classified table.
    """
    scored = score_records(_dealt(read_stream(spark, facilities_location, max_files_per_trigger),
                                  facilities_location, max_files_per_trigger))
    caps = list(CRITICAL_CAPABILITIES)
    entries = scored.select("state", "district", F.inline(F.filter("caps", lambda c: c["capability"].isin(caps))))
    counts = (entries.groupBy("state", "district", "capability")
              .agg(F.count(F.lit(1)).alias("n_facilities"),
                   F.count_if((F.col("status") == "present") & (F.col("confidence") > 0.5)).alias("n_present"),
                   F.count_if(F.col("status") == "absent").alias("n_absent"),
                   F.count_if(F.col("status") == "uncertain").alias("n_unknown")))

    def batch(df: DataFrame, _epoch: int) -> None:
        write_snapshot(classify_deserts(df, threshold).select(*DESERT_COLUMNS), output)

    return _run(counts.writeStream.outputMode("complete").foreachBatch(batch), checkpoint, available_now)


def stream_latest_decisions(spark: SparkSession, log_location: str, output: str, checkpoint: str,
                            available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep every facility's latest decision current while the review log streams in.

    Copies are dropped by ``action_id`` (state keeps the ids seen); the latest
    row is a ``min_by`` over (-time, action_id), so a late, older row never
    replaces a newer one.
    """
    log = read_stream(spark, log_location, max_files_per_trigger)
    order = F.struct((-F.unix_micros("reviewed_at")).alias("t"), F.col("action_id").alias("a"))
    latest = (log.dropDuplicates(["action_id"]).groupBy("unique_id")
              .agg(F.min_by(F.struct("action_id", "decision", "reviewer", "reviewed_at"), order).alias("p"),
                   F.count(F.lit(1)).alias("n_decisions")))

    def batch(df: DataFrame, _epoch: int) -> None:
        write_snapshot(df.select("unique_id", "p.action_id", "p.decision", "p.reviewer", "p.reviewed_at",
                                 "n_decisions"), output)

    return _run(latest.writeStream.outputMode("complete").foreachBatch(batch), checkpoint, available_now)


def stream_answers(spark: SparkSession, questions_location: str, capabilities: DataFrame,
                   regions: DataFrame, records: DataFrame, deserts: DataFrame, trust: DataFrame,
                   output: str, checkpoint: str, available_now: bool = True,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Answer streamed questions against fixed lookups and append the answers exactly once."""
    desert_rows = desert_map_all(deserts, trust)

    def batch(df: DataFrame, _epoch: int) -> None:
        session = df.sparkSession
        todo = df.dropDuplicates(["question_id"])
        done = read_if_present(session, output)
        if done is not None:
            known = done.select("question_id").join(todo.select("question_id"), "question_id", "left_semi").distinct()
            todo = todo.join(known, "question_id", "left_anti")
        answered = answer_questions(todo, capabilities, regions, records, desert_rows).select(*ANSWER_COLUMNS)
        answered.repartition("question_id").write.mode("append").parquet(output)

    stream = read_stream(spark, questions_location, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(batch), checkpoint, available_now)
