"""Hard negatives: rows of another label that score almost as high as an anchor's own matches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.cover_tree import CoverTree
from carelens.llm.staging import staged

# Candidates in one cover tree, on average.
BLOCK_ROWS = 8192


class _Block:
    """The candidates of one block and their cover tree."""

    def __init__(self, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches).combine_chunks()
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        vectors = rows["vector"].to_pylist()
        self.vectors = np.zeros((len(vectors), max(map(len, vectors))), dtype=np.int64)
        for row, vector in zip(self.vectors, vectors):
            row[:len(vector)] = vector
        self.tree = CoverTree(self.vectors)

    def query(self, vector: list[int]) -> np.ndarray:
        """A query as long as the candidates; shorter vectors end in zeros."""
        width = self.vectors.shape[1]
        return np.array((vector + [0] * width)[:width], dtype=np.int64)


def _positives(block: _Block, anchor: dict, k: int) -> list[tuple[int, int, int]]:
    own, label = anchor["id"], anchor["label"]
    found = block.tree.best(block.query(anchor["vector"]), k, block.ids,
                            lambda rows: (block.labels[rows] == label) & (block.ids[rows] != own))
    return [(other, 0, score) for score, other in found]


def _negatives(block: _Block, anchor: dict, k: int, least_percent: int) -> list[tuple[int, int, int]]:
    query, label, scored, found = block.query(anchor["vector"]), anchor["label"], {}, []
    for most in set(anchor["wanted"]):
        least = -(-least_percent * most // 100)
        best = block.tree.best(query, k, block.ids, lambda rows: block.labels[rows] != label, least, most, scored)
        found += [(other, most, score) for score, other in best]
    return found


def _search(anchors: DataFrame, candidates: DataFrame, blocks: int, find: Callable[[_Block, dict], list]) -> DataFrame:
    """What ``find`` returns for every anchor in every block: ``anchor_id``, ``other_id``, ``wanted`` and ``score``.

    The candidates of a block come to its task once and stay there; the anchors stream past them.
    """
    of_all = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    none = F.lit(None).cast("array<bigint>").alias("wanted")
    rows = candidates.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"),
                             "id", "label", "vector", none).unionByName(
        anchors.select(of_all, F.lit(True).alias("asks"), "id", "label", "vector", "wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, gathered, block = None, [], None
        for batch in batches:
            ends = np.flatnonzero(np.diff(batch["block"].to_numpy() * 2 + batch["asks"].to_numpy(zero_copy_only=False))) + 1
            for low, high in zip([0, *ends], [*ends, batch.num_rows]):
                part = batch.slice(low, high - low)
                if part["block"][0].as_py() != number:
                    number, gathered, block = part["block"][0].as_py(), [], None
                if not part["asks"][0].as_py():
                    gathered.append(part)
                    continue
                if not gathered and block is None:
                    continue
                if block is None:
                    block, gathered = _Block(gathered), []
                found = [(anchor["id"], *row) for anchor in part.to_pylist() for row in find(block, anchor)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in (zip(*found) if found else [[]] * 4)],
                    names=["anchor_id", "other_id", "wanted", "score"])

    return (rows.repartition(blocks, "block").sortWithinPartitions("block", "asks")
            .mapInArrow(run, "anchor_id bigint, other_id bigint, wanted bigint, score bigint"))


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(anchors: DataFrame, candidates: DataFrame, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "vector", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels that score no higher.

    Both tables have an integer id, a label and an array of integers; a score is the inner product
    with the anchor.  An anchor's positives are its ``positives`` best rows of the same label, other
    than itself.  A negative scores from ``least_percent`` % to 100 % of the positive, so positives
    below zero have none.  Ties go to the smaller id.  Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector take no part; a shorter vector counts as ending in zeros.
    Rows that repeat id, label and vector count once.  Other columns are left out.
    """
    def rows(table):
        return staged(table.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
                                   F.col(vector_col).cast("array<bigint>").alias("vector")).dropna().distinct(), "vectors")

    anchors, candidates = rows(anchors), rows(candidates)
    blocks = max(1, -(-candidates.count() // block_rows))
    found = _search(anchors.withColumn("wanted", F.lit(None).cast("array<bigint>")), candidates, blocks,
                    lambda block, anchor: _positives(block, anchor, positives))
    chosen = staged(_first(found, ["anchor_id"], positives).select(
        "anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    wanted = chosen.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_set("positive_score").alias("wanted"))
    asked = anchors.join(wanted, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    found = _search(asked, candidates, blocks, lambda block, anchor: _negatives(block, anchor, negatives, least_percent))
    nearest = _first(found, ["anchor_id", "wanted"], negatives).withColumnsRenamed(
        {"wanted": "positive_score", "other_id": "negative_id", "score": "negative_score"})
    return chosen.join(nearest, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
