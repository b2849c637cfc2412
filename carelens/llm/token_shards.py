"""Token ids of a document collection as compressed shards in document order.

A shard is one row of a Parquet table: the ids of consecutive documents as a Re-Pair
grammar (``symbols``, ``rules``, ``rule_lengths``) with, per document, its id, its number
of tokens and where its symbols end.  ``part`` and ``shard`` order the rows.
``symbols`` and ``rules`` are 32-bit integers, stored as the lowest byte of each, then the
second byte of each and so on: the last bytes are nearly all 0 and compress to nothing.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.repair import compress, expand

SHARD_TOKENS = 1 << 20
CACHED_WORDS = 500_000
LONGEST_CACHED = 64
SPACE, LETTER, MARK, VISIBLE = 1, 2, 4, 8


def _kinds() -> bytes:
    """What each byte may begin.  Apostrophes may belong to the letters around them, so they are no marks."""
    kinds = np.zeros(256, dtype=np.uint8)
    kinds[32] = SPACE
    # White space has other first bytes.
    kinds[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = VISIBLE
    kinds[list(string.ascii_letters.encode())] |= LETTER
    kinds[list(string.punctuation.replace("'", "").encode())] |= MARK
    return kinds.tobytes()


KINDS = _kinds()


def _buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where the values of a large binary or text column end, with a first 0, and their joined bytes."""
    _, ends, content = values.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[:len(values) + 1]
    return ends, np.frombuffer(content, dtype=np.uint8)[:ends[-1]]


def _slices(cuts: np.ndarray, content: pa.Buffer) -> pa.Array:
    """The bytes between each two neighbours of ``cuts``."""
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), content])


class WordwiseTokenizer:
    """Encodes texts with the ``tokenizers`` library, each distinct word once.

    In a byte-level vocabulary a new piece always begins with a space before a visible
    character, and with a punctuation mark after a letter.  So the ids of a text are those
    of its parts between such places, here called words.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_padding()
        self.library.no_truncation()
        self.size = self.library.get_vocab_size(with_added_tokens=True)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        # Byte-level vocabularies write every byte as one letter.
        self.n_bytes = np.zeros(self.size, dtype=np.int64)
        for token, i in self.library.get_vocab().items():
            self.n_bytes[i] = len(token)
        self.known = self.known_ids = pa.array([], pa.large_binary())

    def _encode(self, words: pa.Array) -> pa.Array:
        """Ids of each word.  Most words go as one text, whose ids their lengths divide.

        There a word that begins with a mark gets a letter before it, which keeps it apart from the word before.
        """
        if not len(words):
            return words
        ends, content = _buffers(words)
        kinds = np.frombuffer(KINDS, dtype=np.uint8)
        first, second = kinds[content[ends[:-1]]], kinds[content[np.minimum(ends[:-1] + 1, ends[1:] - 1)]]
        marked = first & MARK > 0
        together = marked | (first == SPACE) & (second & VISIBLE > 0)
        order, found = [np.flatnonzero(together), np.flatnonzero(~together)], []
        for low in range(0, len(order[0]), 10_000):
            some = order[0][low:low + 10_000]
            before = pc.if_else(pa.array(marked[some]), pa.scalar(b" a", pa.large_binary()), pa.scalar(b"", pa.large_binary()))
            parts, text = _buffers(pc.binary_join_element_wise(before, words.take(pa.array(some)), pa.scalar(b"", pa.large_binary())))
            (one,) = self.library.encode_batch_fast([text.tobytes().decode()], add_special_tokens=False)
            ids = np.array(one.ids, dtype="<u4")
            borders = np.stack([parts[:-1] + 2 * marked[some], parts[1:]], axis=1).ravel()
            cuts = 4 * np.searchsorted(np.cumsum(self.n_bytes[ids]), borders, side="right")
            found.append(_slices(cuts, pa.py_buffer(ids)).take(pa.array(np.arange(0, len(cuts), 2))))
        alone = self.library.encode_batch_fast([word.decode() for word in words.take(pa.array(order[1])).to_pylist()],
                                               add_special_tokens=False)
        found.append(pa.array([np.array(one.ids, dtype="<u4").tobytes() for one in alone], pa.large_binary()))
        return pa.concat_arrays(found).take(pa.array(np.argsort(np.concatenate(order))))

    def _ids(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words.  Those of short words are kept; when they are too many, only words in use stay."""
        places = pc.fill_null(pc.index_in(words, value_set=self.known), -1).to_numpy(zero_copy_only=False).copy()
        new = words.filter(pa.array(places < 0))
        known, ids = pa.concat_arrays([self.known, new]), pa.concat_arrays([self.known_ids, self._encode(new)])
        places[places < 0] = np.arange(len(self.known), len(known))
        found = ids.take(pa.array(places))
        if len(known) > CACHED_WORDS:
            known, ids = words, found
        short = pc.less_equal(pc.binary_length(known), LONGEST_CACHED)
        self.known, self.known_ids = known.filter(short), ids.filter(short)
        return found

    def _word_starts(self, texts: pa.Array, ends: np.ndarray, content: np.ndarray) -> np.ndarray:
        """Where words begin in ``content``, the joined texts; texts with special strings are one word."""
        begins = np.zeros(len(content) + 1, dtype=bool)
        kinds = np.frombuffer(content.tobytes().translate(KINDS), dtype=np.uint8)
        begins[1:-1] = (kinds[:-1] & LETTER > 0) & (kinds[1:] & MARK > 0)
        begins[:-2] |= (kinds[:-1] == SPACE) & (kinds[1:] & VISIBLE > 0)
        for token in self.special:
            for number in np.flatnonzero(pc.match_substring(texts, token).to_numpy(zero_copy_only=False)).tolist():
                begins[ends[number]:ends[number + 1]] = False
        begins[ends] = True
        return np.flatnonzero(begins)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if not pc.sum(pc.binary_length(texts)).as_py():
            return [b""] * len(texts)
        # Joined with nothing, a part of a longer column becomes a column with buffers of its own.
        texts = pa.concat_arrays([texts.cast(pa.large_string()), pa.array([], pa.large_string())])
        ends, content = _buffers(texts)
        starts = self._word_starts(texts, ends, content)
        words = _slices(starts, texts.buffers()[2]).dictionary_encode()
        ids = self._ids(words.dictionary).take(words.indices)
        cuts, content = _buffers(ids)
        cuts = cuts[np.searchsorted(starts, ends)].tolist()
        return [content[start:end].tobytes() for start, end in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordwiseTokenizer:
    return WordwiseTokenizer(path)


def write_token_shards(docs: DataFrame, tokenizer_path: str, location: str, end_id: int = 0, id_col: str = "doc_id",
                       text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` to each document and write the shards to ``location``.

    Documents are in ascending order of id (nulls first; rows that repeat an id by text).
    Null and empty texts are documents of one id, the end id.  A shard takes whole documents
    until it has 2**20 ids, so a longer document has a shard to itself.  An empty table
    gives an empty table of shards.  Other columns are left out.
    """
    ordered = (docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))

    def shards(batches):
        part, number, held, tokens = TaskContext.get().partitionId(), 0, [], 0
        base = _tokenizer(tokenizer_path).size
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            encoded = _tokenizer(tokenizer_path).encode(batch.column("text"))
            for doc_id, ids in zip(batch.column("id").to_pylist(), encoded):
                held.append((doc_id, ids + end))
                tokens += len(ids) // 4 + 1
                if tokens >= SHARD_TOKENS:
                    yield _shard(part, number, held, base)
                    number, held, tokens = number + 1, [], 0
        if held:
            yield _shard(part, number, held, base)

    ordered.mapInArrow(shards, "part int, shard int, first_rule int, tokens bigint, doc_ids array<bigint>, "
                               "doc_tokens array<int>, doc_ends array<int>, symbols binary, "
                               "rules binary, rule_lengths array<int>").write.parquet(location)


def _packed(values: np.ndarray) -> bytes:
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(content: bytes, start: int = 0, end: int | None = None) -> np.ndarray:
    """The stored integers from number ``start`` to ``end``."""
    columns = np.frombuffer(content, dtype=np.uint8).reshape(4, -1)[:, start:end]
    return np.ascontiguousarray(columns.T).view("<i4").ravel()


def _shard(part: int, number: int, held: list[tuple[int | None, bytes]], base: int) -> pa.RecordBatch:
    counts = np.array([len(ids) // 4 for _, ids in held])
    symbols, rules, lengths, ends = compress(np.frombuffer(b"".join(ids for _, ids in held), dtype="<u4"),
                                             np.cumsum(counts), base)

    def one(values):
        values = values if isinstance(values, pa.Array) else pa.array(values.astype(np.int32))
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([base], pa.int32()),
         pa.array([int(counts.sum())]), one(pa.array([doc_id for doc_id, _ in held], pa.int64())), one(counts),
         one(ends), pa.array([_packed(symbols)]), pa.array([_packed(rules.ravel())]), one(lengths)],
        names=["part", "shard", "first_rule", "tokens", "doc_ids", "doc_tokens", "doc_ends", "symbols", "rules",
               "rule_lengths"])


def read_token_shards(spark: SparkSession, location: str) -> DataFrame:
    """Every document of a shard table: ``part``, ``shard``, ``place``, ``doc_id``, ``n_tokens``, ``token_ids``.

    ``place`` is the number of ids before the document in its shard; ``token_ids`` are
    little-endian unsigned 32-bit integers, the end id included.
    """
    def documents(batches):
        for batch in batches:
            for number in range(batch.num_rows):
                row = {name: batch.column(name)[number] for name in batch.schema.names}
                row = {name: cell.values.to_numpy(zero_copy_only=False) if hasattr(cell, "values") and name != "doc_ids"
                       else cell.as_py() for name, cell in row.items()}
                counts = row["doc_tokens"].astype(np.int64)
                ids = expand(_unpacked(row["symbols"]), _unpacked(row["rules"]).reshape(-1, 2), row["first_rule"])
                ends = np.cumsum(counts)
                content, n = ids.astype("<u4").tobytes(), len(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row["part"]), pa.int32()), pa.array(np.full(n, row["shard"]), pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(ends - counts), pa.array(counts, pa.int64()),
                     pa.array([content[4 * (e - c):4 * e] for e, c in zip(ends.tolist(), counts.tolist())])],
                    names=["part", "shard", "doc_id", "place", "n_tokens", "token_ids"])

    return spark.read.parquet(location).mapInArrow(
        documents, "part int, shard int, doc_id bigint, place bigint, n_tokens bigint, token_ids binary")


def with_corpus_starts(documents: DataFrame, location: str) -> DataFrame:
    """Add ``start``, the number of ids in all documents before, to rows with ``part``, ``shard`` and ``place``.

    Totals are summed per part first, so the only step over the whole collection has one
    row per part.  Select the columns you need first: the rows are joined to their shard's start.
    """
    sizes = documents.sparkSession.read.parquet(location).select("part", "shard", "tokens")

    def before(order, *keys):
        window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("tokens").over(window), F.lit(0))

    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("tokens")).select("part", before("part").alias("part_start"))
    starts = sizes.join(parts, "part").select(
        "part", "shard", (F.col("part_start") + before("shard", "part")).alias("shard_start"))
    return (documents.join(starts, ["part", "shard"]).withColumn("start", F.col("shard_start") + F.col("place"))
            .drop("part", "shard", "place", "shard_start"))


def read_document(shard: dict, number: int) -> np.ndarray:
    """The ids of one document of a shard row, expanding no other document's symbols."""
    first = shard["doc_ends"][number - 1] if number else 0
    return expand(_unpacked(shard["symbols"], first, shard["doc_ends"][number]),
                  _unpacked(shard["rules"]).reshape(-1, 2), shard["first_rule"])
