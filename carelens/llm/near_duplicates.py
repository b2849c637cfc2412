"""Near-duplicate documents by the Jaccard similarity of their word shingles.

SetSketch registers, cut into bands, put similar documents into common buckets.
Every document of a bucket is compared with the bucket's hub; the likelihood of their
registers first, then their full shingle sets.  What a hub leaves apart is compared in
blocks inside its bucket, so that no link between two documents of a bucket is lost and
no step writes a row for every pair of a large group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.setsketch import REGISTERS, band_keys, likely_jaccard, registers
from carelens.llm.staging import staged
from carelens.llm.words import text_blocks
from carelens.operators.components import connected_components

# Chance that two documents at exactly the threshold share no bucket, at most.
MISSED = 5e-5
BLOCK_DOCS = 1000
# Six standard deviations of an estimate from 256 registers.
ESTIMATE_MARGIN = 0.15


def near_duplicate_groups(docs: DataFrame, percent: int = 85, shingle: int = 5, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Group documents that are linked by similar word shingles.

    A document's set holds its distinct runs of ``shingle`` words (white space separates
    words, A-Z count as a-z); with fewer words, the whole sequence is its one element.
    Two documents are linked if ``100 * common >= percent * union``.  Returns, per row of
    ``docs``: the id, ``n_shingles`` (size of its set), ``component_id`` (least id reachable
    over links, its own included) and ``kept`` (the id is its component's).

    Null texts and texts without words have no shingles and are linked with nothing.  Rows
    that repeat an id are judged each by its own text.  A text that only rows without an
    id have takes no part in linking.  Other columns of ``docs`` are ignored.  Documents at exactly the
    threshold meet in a bucket with probability 0.99995 or more, closer ones with a higher one.
    """
    width = band_width(percent)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = staged(docs.mapInArrow(
        lambda batches: _sketched(batches, shingle, width),
        f"id {docs.schema['id'].dataType.simpleString()}, n_shingles bigint, set_id binary, registers binary, "
        "bands array<bigint>"), "near-duplicate-sketches")
    sets = sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("label"))

    members = staged(
        sketches.join(sets.withColumnRenamed("label", "id"), ["id", "set_id"], "left_semi")
        .select("set_id", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket")).distinct(),
        "near-duplicate-bands")
    hubs = (members.groupBy("bucket").agg(F.min(F.struct("set_id", "n")).alias("hub"), F.count("*").alias("size"))
            .where("size > 1"))
    members = staged(members.join(hubs, "bucket"), "near-duplicate-buckets")
    wanted = members.select("set_id").distinct().join(sets, "set_id").select(F.col("label").alias("id")).distinct()
    shingles = staged(docs.join(wanted, "id").mapInArrow(
        lambda batches: _shingled(batches, shingle), "set_id binary, n bigint, shingles array<bigint>")
        .join(members.select("set_id").distinct(), "set_id", "left_semi"), "near-duplicate-shingles")

    near_hub = _alike(F.col("n"), F.col("hub.n"), percent)
    pairs = (members.where((F.col("set_id") != F.col("hub.set_id")) & near_hub)
             .select(F.col("set_id").alias("a"), F.col("hub.set_id").alias("b")).distinct())
    links = staged(_verified(_likely(pairs, sketches, percent), shingles, percent), "near-duplicate-links")
    groups = connected_components(links)

    placed = (members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
              .select("bucket", "size", "set_id", F.coalesce("component", "set_id").alias("component")))
    split = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("bucket"))
    parts = F.ceil(F.col("size") / BLOCK_DOCS)
    part = F.pmod(F.xxhash64("set_id"), parts)
    blocks = (placed.join(split, "bucket").join(shingles, "set_id")
              .select("bucket", "set_id", "component", "shingles", part.alias("part"),
                      F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("other"))
              .select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                      "set_id", "component", "shingles")
              .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high"))
    rest = blocks.mapInArrow(lambda batches: _linked_in_blocks(batches, percent), "a binary, b binary")
    groups = connected_components(links.union(rest))

    least = (groups.join(sets.withColumnRenamed("set_id", "node"), "node")
             .groupBy("component").agg(F.min("label").alias("component_id")))
    labels = (sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").join(least, "component", "left")
              .select("set_id", F.coalesce("component_id", "label").alias("component_id")))
    found = sketches.select("id", "n_shingles", "set_id").join(labels, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def band_width(percent: int) -> int:
    """The most registers per band with which pairs at the threshold still meet in a bucket."""
    return max((width for width in range(1, REGISTERS + 1)
                if (1 - (percent / 100) ** width) ** (REGISTERS // width) <= MISSED), default=1)


def _alike(n, m, percent: int):
    """Sets of these sizes can reach the threshold."""
    return F.least(n, m) * 100 >= F.greatest(n, m) * percent


def _shingle_sets(texts: pa.Array, width: int):
    """For every block of texts: row numbers, sorted distinct shingles end to end, and where each row's begin."""
    for low, high, block in text_blocks(texts, fold_case=True):
        starts, doc = block.windows(width)
        counts = np.diff(block.first)
        short = np.flatnonzero((counts > 0) & (counts < width))
        hashes = np.r_[block.spans(starts, starts + width), block.spans(block.first[short], block.first[short + 1])]
        hashes = hashes[np.argsort(np.r_[doc, short], kind="stable")]
        sizes = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        rows = np.flatnonzero(sizes)
        ends = np.cumsum(sizes[rows])
        distinct = []
        for end, size in zip(ends.tolist(), sizes[rows].tolist()):
            one = np.sort(hashes[end - size:end])
            distinct.append(one[np.r_[True, one[1:] != one[:-1]]])
        sizes = np.array([len(one) for one in distinct], dtype=np.int64)
        yield (low, high, rows, np.concatenate(distinct) if distinct else hashes, np.cumsum(sizes) - sizes, sizes)


def _set_ids(elements: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """16 bytes that name a set: sums of two scrambled forms of its elements, with its size."""
    sums = np.stack([np.add.reduceat((elements ^ (elements >> np.uint64(31))) * np.uint64(factor), starts)
                     for factor in (0x94D049BB133111EB, 0xC2B2AE3D27D4EB4F)], axis=1)
    sums[:, 1] ^= sizes.astype(np.uint64) << np.uint64(40)
    return np.ascontiguousarray(sums)


def _binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(rows.tobytes())]
                                                ).cast(pa.binary())


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), pa.array(values.view(np.int64)))


def _sketched(batches: Iterator[pa.RecordBatch], shingle: int, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, rows, elements, starts, sizes in _shingle_sets(batch.column("text"), shingle):
            n = np.zeros(high - low, dtype=np.int64)
            n[rows] = sizes
            sketch = registers(elements, starts) if len(rows) else np.zeros((0, REGISTERS), dtype=np.uint16)
            place = np.full(high - low, -1)
            place[rows] = np.arange(len(rows))
            place = pa.array(place, mask=place < 0)
            bands = band_keys(sketch, width)
            ids = _set_ids(elements, starts, sizes) if len(rows) else np.zeros((0, 2), dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(low, high - low), pa.array(n), _binary(ids).take(place),
                 _binary(sketch).take(place),
                 _lists(bands.ravel(), np.full(len(bands), bands.shape[1])).take(place)],
                names=["id", "n_shingles", "set_id", "registers", "bands"])


def _shingled(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, rows, elements, starts, sizes in _shingle_sets(batch.column("text"), width):
            if len(rows):
                yield pa.RecordBatch.from_arrays(
                    [_binary(_set_ids(elements, starts, sizes)), pa.array(sizes), _lists(elements, sizes)],
                    names=["set_id", "n", "shingles"])


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs whose registers leave it possible that they reach the threshold."""
    one = sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("id"))
    one = sketches.join(one, ["set_id", "id"], "left_semi").select("set_id", "n_shingles", "registers")

    def side(name):
        return one.select(F.col("set_id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                          F.col("registers").alias(f"r_{name}"))

    def estimated(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)
                           for c in ("r_a", "r_b"))
            near = likely_jaccard(left, right, *(batch.column(c).to_numpy() for c in ("n_a", "n_b")))
            yield batch.select(["a", "b"]).filter(pa.array(near >= percent / 100 - ESTIMATE_MARGIN))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(estimated, "a binary, b binary")


def _verified(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the threshold."""
    for name in ("a", "b"):
        pairs = pairs.join(shingles.select(F.col("set_id").alias(name), F.col("n").alias(f"n_{name}"),
                                           F.col("shingles").alias(f"s_{name}")), name)
    common = F.size(F.array_intersect("s_a", "s_b"))
    return pairs.where(common * 100 >= (F.col("n_a") + F.col("n_b") - common) * percent).select("a", "b")


def _linked_in_blocks(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the components that meet in a block; rows of a block arrive one after the other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("bucket", "low", "high")], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        if held and len(keys) and any(held[-1].column(c)[-1] != batch.column(c)[0] for c in ("bucket", "low", "high")):
            yield from _block_links(held, percent)
            held = []
        for start, end in zip(np.r_[0, cuts].tolist(), np.r_[cuts, len(keys)].tolist()):
            if start:
                yield from _block_links(held, percent)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield from _block_links(held, percent)


def _block_links(held: list[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(held)
    ids, group = rows.column("set_id").to_pylist(), np.unique(rows.column("component").to_pylist(), return_inverse=True)[1]
    if not len(ids) or group.min() == group.max():
        return
    lists = rows.column("shingles").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    _, column, uses = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(ids)), sizes), uses[column] > 1
    column = np.cumsum(uses > 1)[column] - 1
    common = np.zeros((len(ids), len(ids)), dtype=np.float32)
    row, column = row[shared], column[shared]
    for low in range(0, int(column.max(initial=-1)) + 1, 4096):
        here = (column >= low) & (column < low + 4096)
        present = np.zeros((len(ids), 4096), dtype=np.float32)
        present[row[here], column[here] - low] = 1
        common += present @ present.T
    union = sizes[:, None] + sizes[None, :] - common
    left, right = np.nonzero(np.triu((common * 100 >= union * percent) & (group[:, None] != group[None, :])))
    _, one = np.unique(np.stack([group[left], group[right]], axis=1), axis=0, return_index=True)
    if len(one):
        yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in side[one]], pa.binary()) for side in (left, right)],
                                         names=["a", "b"])
