"""Texts to token ids and back, and token counts of texts and of their prefixes."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.prefix_bpe import load_codec, load_counter, load_decoder


# Rows turned into Python objects at a time.
SLICE_ROWS = 500


def map_values(df: DataFrame, id_col: str, value_col: str, outputs: str, convert) -> DataFrame:
    """The id column and ``outputs``, whose Arrow arrays ``convert`` makes from lists of values."""
    kept = df.select(F.col(id_col), F.col(value_col).alias("value") if value_col != id_col else F.col(id_col))

    def run(batches):
        names = [id_col, *(part.split()[0] for part in outputs.split(", "))]
        for batch in batches:
            for low in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(low, SLICE_ROWS)
                yield pa.RecordBatch.from_arrays([rows.column(0), *convert(rows.column(1).to_pylist())], names=names)

    return kept.mapInArrow(run, f"`{id_col}` {kept.schema[0].dataType.simpleString()}, {outputs}")


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's ids in a byte-level BPE vocabulary, as ``tokenizers`` gives them without added tokens.

    Returns the id and ``token_ids``: little-endian unsigned 32-bit integers end to end.
    Null and empty texts have no ids.  Strings of special tokens inside a text become those
    tokens.  Rows that repeat stay repeated; other columns are left out.
    """
    return map_values(docs, id_col, text_col, "token_ids binary", lambda texts: [
        pa.array([load_codec(tokenizer_path).encode(text or "") for text in texts], pa.binary())])


def decode_ids(encoded: DataFrame, tokenizer_path: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """The id column and ``text``: every row's ids decoded, special tokens included; null ids give an empty text."""
    return map_values(encoded, id_col, ids_col, "text string", lambda rows: [
        pa.array([load_decoder(tokenizer_path).decode(ids or b"") for ids in rows], pa.string())])


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's ``token_ids``, as ``encode_texts`` gives them, and the ``text`` that ``decode_ids`` makes of them.

    Both steps run in one pass, so a task needs one Python worker and the ids cross to it once.
    """
    def convert(texts):
        ids = [load_codec(tokenizer_path).encode(text or "") for text in texts]
        return [pa.array(ids, pa.binary()), pa.array(map(load_decoder(tokenizer_path).decode, ids), pa.string())]

    return map_values(docs, id_col, text_col, "token_ids binary, text string", convert)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Exact token counts of every text and of its prefixes, for a word-level BPE vocabulary.

    Returns the id, ``n_tokens`` and ``prefix_tokens``: the token count of the text up to the
    end of each white-space-separated word, so the number of leading words that fit a budget
    is the number of entries that do not exceed it.  Null and empty texts have no tokens.
    Rows that repeat stay repeated; other columns are left out.
    """
    def convert(texts):
        counter = load_counter(tokenizer_path)
        counts = [list(accumulate(counter.word_counts(text or ""))) for text in texts]
        ends = np.r_[0, np.cumsum([len(c) for c in counts])].astype(np.int32)
        return [pa.array([c[-1] if c else 0 for c in counts], pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array([n for c in counts for n in c], pa.int32()))]

    return map_values(docs, id_col, text_col, "n_tokens bigint, prefix_tokens array<int>", convert)


def truncate_texts(counted: DataFrame, tokenizer_path: str, max_tokens: int, id_col: str = "doc_id",
                   text_col: str = "text", prefix_col: str = "prefix_tokens") -> DataFrame:
    """The id and ``text``, cut to its longest prefix of at most ``max_tokens`` tokens; null stays null.

    ``counted`` has each text with the prefix counts that ``count_tokens`` gave for it, which tell
    where to cut: no text is counted again for another budget.
    """
    rows = counted.select(id_col, F.struct(F.col(text_col).alias("text"), F.col(prefix_col).alias("ends")).alias("counted"))
    return map_values(rows, id_col, "counted", "text string", lambda found: [
        pa.array([None if row["text"] is None else load_counter(tokenizer_path).longest_prefix(row["text"], max_tokens, row["ends"])
                  for row in found], pa.string())])
