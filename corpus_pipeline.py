"""From raw documents to training sequences: the stages of the corpus pipeline in order.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame.  ``run`` writes each
result as Parquet in the shared folder and hands it to the next stage, so a stage that is
run again starts from its predecessor's files.  All stages but the last keep the columns of
the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.language import UNKNOWN, fit_languages, identify_languages
from carelens.llm.near_duplicates import near_duplicate_groups
from carelens.llm.queries import tokenizer
from carelens.llm.repeated_passages import repeated_passages
from carelens.llm.source_mix import mixed_documents
from carelens.llm.staging import staged
from carelens.llm.tokens import encode_and_decode
from carelens.sources.tables import read_table, table_location

# Single clean words score 0.15 or more, texts in other scripts 0.06 or less.
LEAST_LIKENESS = 0.1


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language: without any letter, or too unlike the labelled texts of each language.

    If no document names its language, there is none to predict, and the letters alone decide.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= LEAST_LIKENESS)
    return found.where(known).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share at least 80% of their five-word runs, keep the one with the smallest id.

    Rows are told apart by id and text: one that repeats both is dropped, one that repeats only
    the id is judged by its own text.  Rows without an id come after all others.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_key"))
    keyed = docs.withColumn("key", key)
    judged = near_duplicate_groups(keyed, percent=80, id_col="key").groupBy("key").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("copies"))
    found = keyed.join(staged(judged.where("not kept or copies > 1"), "near-duplicate-rows"), "key", "left")
    return (found.where("kept is null").select(*docs.columns)
            .union(found.where("kept").dropDuplicates(["key"]).select(*docs.columns)))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; drop documents left without words."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    found = repeated_passages(docs, carried=others).where("n_removed = 0 or n_removed < n_words")
    found = found.withColumnRenamed("kept_text", "text").withColumn("n_chars", F.length("text").cast("bigint"))
    return found.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its share of the mix."""
    return mixed_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, their number, and the text decoded from them."""
    return encode_and_decode(docs, tokenizer("byte_bpe_50k.json")).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids", "text")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``tables_dir``."""
    docs = read_table(spark, table_location(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
