"""Jobs over a folder of tables: each applies one operator to a whole table and digests its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm import fingerprints as prints
from carelens.llm.hard_negatives import hard_negatives
from carelens.llm.language import fit_languages, identify_languages
from carelens.llm.near_duplicates import near_duplicate_groups
from carelens.llm.neighbours import in_descending_slices
from carelens.llm.repeated_passages import repeated_passages
from carelens.llm.sharding import interleaved_shards
from carelens.llm.source_mix import mix_plan
from carelens.llm.staging import shared_location, staged
from carelens.llm.token_alignment import agreement, align_tokens
from carelens.llm.token_shards import read_token_shards, with_corpus_starts, write_token_shards
from carelens.llm.tokens import count_tokens, encode_and_decode
from carelens.llm.url_rules import judge_urls
from carelens.llm.vector_search import floored, top_matches
from carelens.sources.tables import read_table, table_location

URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
CONTEXT_TOKENS = 2048
TRAINING_SHARDS = 40
# What a shard's file format adds to every document.
RECORD_HEADER_BYTES = 16


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_location(tables_dir, name))


def tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"))


def token_shard_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards, read them back, and give each one's place and checksum."""
    location = shared_location(spark, "token-shards")
    write_token_shards(_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), location)
    documents = read_token_shards(spark, location).select(
        "part", "shard", "place", "doc_id", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
    return with_corpus_starts(documents, location).select("doc_id", "start", "n_tokens", "ids_crc32")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches, by integer inner product, of every vector whose id is divisible by 20."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", floored(F.col("embedding"), 64).alias("vector"))
    return top_matches(vectors.where(F.col("vec_id") % 20 == 0), vectors, 20)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    docs = _table(spark, tables_dir, "documents")
    counted = count_tokens(docs.select(F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
                                                .alias("n_bytes")).alias("doc"), "text"),
                           tokenizer("word_bpe_49k.json"), id_col="doc")
    return counted.select("doc.doc_id", "doc.n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, those removed as repeated passages, and a digest of the rest."""
    found = repeated_passages(_table(spark, tables_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the weighted mix of sources takes from every document."""
    return mix_plan(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last half is the next document's beginning.

    The likeness of a document's fingerprint to its edited copy's and to the next document's
    shows how far the fingerprints tell related texts from unrelated ones.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    slices = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = Window.partitionBy("slice").orderBy("lent", F.desc_nulls_last("doc_id"), "text")
    rows = in_descending_slices(docs, "doc_id", slices).select(
        "*", F.row_number().over(order).alias("place"), F.lead("text").over(order).alias("next"),
        F.length("text").cast("bigint").alias("n_chars"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                      F.substring(F.coalesce("next", F.lit("")), F.lit(1), half))
    rows = rows.withColumn("edited", edited).withColumn("edited_sha256", F.sha2("edited", 256))
    found = prints.fingerprints(rows, prints.lexicon(docs), ["slice", "place"], ["text", "edited"],
                                ["lent", "doc_id", "n_chars", "edited_sha256"])
    following = F.lead("text").over(Window.partitionBy("slice").orderBy("place"))
    return found.withColumn("next", following).where(~F.col("lent")).select(
        "doc_id", "n_chars", "edited_sha256", prints.as_text(F.col("text")).alias("fingerprint"),
        prints.as_text(F.col("edited")).alias("edited_fingerprint"),
        prints.likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        prints.likeness(F.col("text"), F.col("next")).alias("near_next"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learnt without the quarter of them held out."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out"))
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    found = encode_and_decode(_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return found.select("doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training shard and slot of every document; all shards hold as many rows and the same mix of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = staged(_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + RECORD_HEADER_BYTES).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32")), "document-sizes")
    return interleaved_shards(docs, TRAINING_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers divide every document, and how usual the links between their tokens are in the corpus."""
    docs = _table(spark, tables_dir, "documents").select(
        F.struct(F.monotonically_increasing_id().alias("row"), "doc_id").alias("doc"), "text")
    aligned = staged(align_tokens(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"), id_col="doc").select(
        "doc.*", "n_a", "n_b", "n_groups", "n_links", "pairs", "uses",
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")), "aligned-tokens")
    usual = agreement(aligned, "row")
    return aligned.join(usual, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every vector whose id is divisible by 100.

    The labels of ids divisible by 7 are moved on by one of ten, as a share of wrong labels that makes
    near vectors of another label common.
    """
    vectors = _table(spark, tables_dir, "embeddings").select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        floored(F.col("embedding"), 256).alias("vector"))
    return hard_negatives(vectors.where(F.col("vec_id") % 100 == 0), vectors)
