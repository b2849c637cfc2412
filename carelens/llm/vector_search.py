"""Exact top-k search by inner product, reading sorted lists without random access.

Each dimension of a block of vectors is a list sorted by value, read in steps from the end that
raises a query's score.  What has been read so far bounds every score from below and above;
a query stops reading once few vectors can still reach its k best, and only theirs are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_ROWS, BLOCK_ROWS = 512, 8192
# Shares of the lists after which the bounds are looked at, and the share of vectors few enough to add up.
DEPTHS = (0.25, 0.5, 0.75, 0.9, 1.0)
FEW = 0.03


def floored(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null if the vector or any component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_matches(queries: DataFrame, vectors: DataFrame, k: int, id_col: str = "vec_id",
                vector_col: str = "vector") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, except its own id.

    Both tables have an integer id and an array of integers.  Returns ``query_id``, ``rank``
    (from 1), the vector's id and ``score``; ties go to the smaller id, and a query with fewer
    than ``k`` candidates has them all.  Null ids and null vectors take no part; a shorter
    vector counts as ending in zeros.  Rows that repeat both id and vector count once.
    The vectors stay in blocks, one per task; only the queries are sent to every block.
    """
    def rows(table):
        return table.select(F.col(id_col).cast("bigint").alias("id"),
                            F.col(vector_col).cast("array<bigint>").alias("vector")).dropna().distinct()

    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    searched = rows(vectors).select(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int").alias("block"),
                                    F.lit(False).alias("asks"), "id", "vector")
    asked = rows(queries).select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                 F.lit(True).alias("asks"), "id", "vector")
    found = (searched.unionByName(asked).repartitionById(blocks, F.col("block")).sortWithinPartitions("asks")
             .select("asks", "id", "vector").mapInArrow(lambda batches: _matches(batches, k), "query_id bigint, vec_id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec_id").alias(id_col), "score"))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """The vectors as rows, shorter ones ending in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(sizes), int(sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _matches(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Matches of the queries of one task, which come after all vectors of its block."""
    gathered, block = [], None
    for batch in batches:
        first = batch.num_rows - batch["asks"].true_count
        if first:
            gathered.append(batch.slice(0, first))
        if first == batch.num_rows or not gathered and block is None:
            continue
        if block is None:
            table = pa.Table.from_batches(gathered).combine_chunks()
            block, gathered = SortedLists(table["id"].to_numpy(), _matrix(table["vector"].chunk(0))), []
        for low in range(first, batch.num_rows, QUERY_ROWS):
            asked = batch.slice(low, QUERY_ROWS)
            ids = asked["id"].to_numpy()
            row, column, score = block.best(ids, _matrix(asked["vector"]), k)
            yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(block.ids[column]), pa.array(score.astype(np.int64))],
                                             names=["query_id", "vec_id", "score"])


class SortedLists:
    """A block of vectors with a sorted list of every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.lists = ids, vectors, np.sort(vectors, axis=0)
        self.largest = np.abs(vectors).max(initial=0)

    def bounds(self, queries: np.ndarray, depth: float, kind: type) -> tuple[np.ndarray, np.ndarray]:
        """The least and the highest score that each vector can have after reading ``depth`` of every list."""
        vectors, lists = self.vectors, self.lists
        read = int(np.ceil(depth * len(lists)))
        high, low = lists[-read], lists[read - 1]
        from_top, from_bottom = vectors >= high, vectors <= low
        rising, falling = np.maximum(queries, 0).astype(kind), np.minimum(queries, 0).astype(kind)

        # An unread component lies between the list's other end and the place where reading stands.
        def total(unread_top, unread_bottom):
            return (rising @ np.where(from_top, vectors, unread_top).astype(kind).T
                    + falling @ np.where(from_bottom, vectors, unread_bottom).astype(kind).T)

        return total(lists[0], lists[-1]), total(high, low)

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of ``queries``, rows of the block and scores of each query's k best matches."""
        width = self.vectors.shape[1]
        queries = np.pad(queries[:, :width], ((0, 0), (0, max(0, width - queries.shape[1]))))
        # Sums of integers stay exact.
        kind = np.float32 if np.abs(queries).sum(1).max(initial=0) * self.largest < 2**24 else np.float64
        reading, rows, columns = np.arange(len(queries)), [], []
        for depth in DEPTHS:
            at_least, at_most = self.bounds(queries[reading], depth, kind)
            own = query_ids[reading, None] == self.ids[None, :]
            at_least[own] = -np.inf
            qualifies = ~own
            if len(self.ids) > k:
                qualifies &= at_most >= np.partition(at_least, len(self.ids) - k, axis=1)[:, [len(self.ids) - k]]
            done = (qualifies.mean(1) <= FEW) | (depth == DEPTHS[-1])
            row, column = np.nonzero(qualifies & done[:, None])
            rows.append(reading[row])
            columns.append(column)
            reading = reading[~done]
            if not len(reading):
                break
        row, column = np.concatenate(rows), np.concatenate(columns)
        score = np.concatenate([np.einsum("ij,ij->i", queries[row[i:i + 65536]], self.vectors[column[i:i + 65536]])
                                for i in range(0, len(row), 65536)] or [np.zeros(0)])
        order = np.lexsort((self.ids[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        return row[first], column[first], score[first]
