"""Removing passages that already stand in an earlier document.

Windows of consecutive words are compared exactly, in buckets.  The bucket of a window is
its minimiser, the least hash of its short word runs.  Neighbouring windows mostly share
it, so they travel to the bucket together, as one stretch of text a little longer than a
window.  Only buckets that more than one document has are sent anything.

A common line gives its bucket windows from every document that has it.  The windows of
such a large bucket are dealt out again, each by a hash of all its words, and compared in
sorted order, so that no task holds more than ``BUCKET_WINDOWS`` of a bucket at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.staging import staged
from carelens.llm.words import WordBlock, text_blocks

RUN = 10
# Windows whose text and hashes a task can hold: some 20 MB.
BUCKET_WINDOWS = 200_000


def repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text",
                      carried: Sequence[str] = ()) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller id.

    A window is ``window`` consecutive words (white space separates them, case counts) of one
    document.  All windows are judged on the texts as given, not on what other removals leave.
    Returns, per row: the id, ``n_words``, ``n_removed`` and ``kept_text``: the text without
    the removed words and the white space after them; the text itself if none is removed.

    Null texts have no words and stay null; empty ones stay empty.  Rows with a null id are
    returned whole and never count as earlier.  Rows that repeat an id do not affect each
    other.  Of the other columns, only those named in ``carried`` are returned as well.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    others = F.struct(F.lit(True).alias("_"), *carried).alias("others")
    others_kind = docs.select(others).schema[0].dataType.simpleString()
    # Both joins with the texts use this key and these columns, so the texts are shuffled once.
    docs = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key")).alias("key"),
                       F.col(text_col).alias("text"), others)
    key = F.struct("id", "text_key").alias("key")
    spans = (_in_buckets(docs, window, BUCKET_WINDOWS).repartition("bin").sortWithinPartitions("bin", "hash", "id")
             .mapInArrow(lambda batches: _repeated(batches, window), f"id {kind}, text_key bigint, first int, last int"))
    removed = spans.groupBy(key).agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    kept = docs.join(removed, "key", "left").select("key.id", "text", "others", "spans").mapInArrow(
        _cut, f"id {kind}, n_words bigint, n_removed bigint, kept_text string, others {others_kind}")
    return kept.select(F.col("id").alias(id_col), "n_words", "n_removed", "kept_text", *[f"others.`{c}`" for c in carried])


def _in_buckets(docs: DataFrame, window: int, most: int) -> DataFrame:
    """Windows that other documents may have, with their bucket ``bin``.

    They are stretches of text (``words``) in buckets of up to ``most`` windows, and single
    windows with a second ``hash`` and their ``places`` in the document where a minimiser has more.
    """
    kind = docs.schema["key"].dataType["id"].dataType.simpleString()
    bins = staged(docs.select("key.*", "text").where("id is not null").mapInArrow(
        lambda batches: _minimisers(batches, window), f"id {kind}, text_key bigint, bin bigint, n bigint"), "passage-bins")
    common = (bins.groupBy("bin").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.sum("n").alias("size"))
              .where("low < high"))
    wanted = bins.join(common, "bin").groupBy(F.struct("id", "text_key").alias("key")).agg(
        F.collect_list("bin").alias("bins"), F.collect_list(F.when(F.col("size") > most, F.col("bin"))).alias("large"))
    return docs.join(wanted, "key").select("key.*", "text", "others", "bins", "large").mapInArrow(
        lambda batches: _packed(batches, window),
        f"bin bigint, hash bigint, id {kind}, text_key bigint, first int, last int, words string, places array<int>")


def _window_bins(block: WordBlock, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, document and minimiser of every window."""
    starts, doc = block.windows(window)
    run = min(RUN, window)
    least = np.full(len(block.hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    places = np.arange(max(len(least) - run + 1, 0))
    least[:len(places)] = block.spans(places, places + run)
    reach, width = 1, window - run + 1
    while reach < width:
        step = min(reach, width - reach)
        least[:-step] = np.minimum(least[:-step], least[step:]) if step < len(least) else least[:-step]
        reach += step
    return starts, doc, least[starts].view(np.int64)


def _minimisers(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, _, block in text_blocks(batch.column("text")):
            _, doc, bins = _window_bins(block, window)
            if len(doc):
                turn = np.flatnonzero(np.r_[True, (bins[1:] != bins[:-1]) | (doc[1:] != doc[:-1])])
                pairs, place = np.unique(np.stack([doc[turn], bins[turn]], axis=1), axis=0, return_inverse=True)
                sizes = np.bincount(place.ravel(), np.diff(np.r_[turn, len(doc)])).astype(np.int64)
                rows = pa.array(pairs[:, 0] + low)
                yield pa.RecordBatch.from_arrays([batch.column("id").take(rows), batch.column("text_key").take(rows),
                                                  pa.array(pairs[:, 1]), pa.array(sizes)],
                                                 names=["id", "text_key", "bin", "n"])


def _seen_earlier(ids: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Which windows (named by two hashes) also occur with a smaller id."""
    order = np.lexsort((ids, two, one))
    a, b, i = one[order], two[order], ids[order]
    heads = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
    seen = np.zeros(len(ids), dtype=bool)
    seen[order] = i > np.repeat(i[heads], np.diff(np.r_[heads, len(i)]))
    return seen


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the stretches in which the last key rises by one and the others stay."""
    change = np.diff(keys[-1]) != 1
    for key in keys[:-1]:
        change |= key[1:] != key[:-1]
    starts = np.flatnonzero(np.r_[True, change])
    return starts, np.r_[starts[1:], len(keys[-1])] - 1


def _packed(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Windows of the wanted bins as stretches of text.

    Of windows that occur several times in a batch, only those of the smallest id travel; the
    others are known to be repeated and pass as spans without text, spread over all buckets.
    Windows of large bins travel as two hashes, equal ones of a document in one row.
    """
    names = ["bin", "hash", "id", "text_key", "first", "last", "words", "places"]
    for batch in batches:
        found = []
        for low, high, block in text_blocks(batch.column("text")):
            starts, doc, bins = _window_bins(block, window)
            wanted, large = np.zeros((2, len(doc)), dtype=bool)
            edges = np.searchsorted(doc, np.arange(high - low + 1))
            for column, chosen in (("bins", wanted), ("large", large)):
                for row, some in enumerate(batch.column(column).slice(low, high - low)):
                    if len(some):
                        here = slice(edges[row], edges[row + 1])
                        chosen[here] = np.isin(bins[here], some.values.to_numpy())
            starts, doc, bins, large = starts[wanted], doc[wanted], bins[wanted], large[wanted]
            found.append((low, block, starts, doc, bins, *(block.spans(starts, starts + window, n) for n in (0, 1)), large))
        if not found:
            continue
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        seen = _seen_earlier(np.concatenate([ids[low + doc] for low, _, _, doc, *_ in found]),
                             *(np.concatenate([part[n] for part in found]) for n in (5, 6)))
        at = 0
        for low, block, starts, doc, bins, one, two, large in found:
            here, at = seen[at:at + len(starts)], at + len(starts)
            single = large & ~here
            if single.any():
                keys = np.stack([doc[single], one[single].view(np.int64), two[single].view(np.int64)])
                order = np.lexsort(keys[::-1])
                keys, word = keys[:, order], (starts - block.first[doc])[single][order].astype(np.int32)
                heads = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(0)])
                rows, none = pa.array(keys[0, heads] + low), pa.nulls(len(heads), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[1, heads]), pa.array(keys[2, heads]), batch.column("id").take(rows),
                     batch.column("text_key").take(rows), none, none, pa.nulls(len(heads), pa.string()),
                     pa.ListArray.from_arrays(np.r_[heads, len(word)].astype(np.int32), pa.array(word))], names=names)
            starts, doc, bins, here = starts[~single], doc[~single], bins[~single], here[~single]
            if not len(starts):
                continue
            first, last = _runs(doc, bins, here, starts)
            word = starts - block.first[doc]
            text = block.data.tobytes()
            rows = pa.array(doc[first] + low)
            begin, end = block.starts[starts[first]].tolist(), block.ends[starts[last] + window - 1].tolist()
            words = [None if known else text[b:e].decode() for known, b, e in zip(here[first].tolist(), begin, end)]
            bucket = np.where(here[first], np.arange(len(first)) * 0x9E3779B97F4A7C1 ^ bins[first], bins[first])
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket), pa.nulls(len(first), pa.int64()), batch.column("id").take(rows), batch.column("text_key").take(rows),
                 pa.array(word[first].astype(np.int32)), pa.array((word[last] + window - 1).astype(np.int32)),
                 pa.array(words, pa.string()), pa.nulls(len(first), pa.list_(pa.int32()))], names=names)


def _repeated(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Spans of words to remove; the rows of a bin arrive one after the other, equal single windows by id."""
    held: list[pa.RecordBatch] = []
    least = None
    for batch in batches:
        single = batch.filter(batch.column("hash").is_valid())
        if single.num_rows:
            keys = [single.column(c).to_numpy() for c in ("id", "bin", "hash")]
            # The window that the last batch ended with may go on in this one.
            keys = keys if least is None else [np.r_[before, key] for before, key in zip(least, keys)]
            seen = _seen_earlier(*keys)[-single.num_rows:]
            begin = np.flatnonzero((keys[1] == keys[1][-1]) & (keys[2] == keys[2][-1]))[0]
            least = [key[begin:begin + 1] for key in keys]
            single = single.filter(pa.array(seen))
            rows, first = pc.list_parent_indices(single.column("places")), pc.list_flatten(single.column("places"))
            yield pa.RecordBatch.from_arrays(
                [single.column("id").take(rows), single.column("text_key").take(rows), first,
                 pc.add(first, pa.scalar(window - 1, pa.int32()))], names=["id", "text_key", "first", "last"])
        known = batch.filter(pc.and_(batch.column("words").is_null(), batch.column("hash").is_null()))
        yield known.select(["id", "text_key", "first", "last"])
        batch = batch.filter(batch.column("words").is_valid())
        if not batch.num_rows:
            continue
        bins = batch.column("bin").to_numpy()
        # Whole bins up to the last one, which may go on in the next batch.
        cut = int(np.searchsorted(bins, bins[-1]))
        if cut or held and held[-1].column("bin")[-1].as_py() != bins[0]:
            yield from _counted([*held, batch.slice(0, cut)], window)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield from _counted(held, window)


def _counted(held: list[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(held).combine_chunks()
    parts = []
    for low, _, block in text_blocks(rows.column("words").combine_chunks() if rows.num_rows else pa.array([], pa.string())):
        starts, row = block.windows(window)
        parts.append((row + low, starts - block.first[row], *(block.spans(starts, starts + window, n) for n in (0, 1))))
    if not parts:
        return
    row, place, one, two = (np.concatenate(column) for column in zip(*parts))
    seen = _seen_earlier(rows.column("id").to_numpy()[row], one, two)
    row, place = row[seen], place[seen]
    if len(row):
        first, last = _runs(row, place)
        take, before = pa.array(row[first]), rows.column("first").to_numpy()[row[first]]
        yield pa.RecordBatch.from_arrays(
            [rows.column("id").take(take).combine_chunks(), rows.column("text_key").take(take).combine_chunks(),
             pa.array((before + place[first]).astype(np.int32)),
             pa.array((before + place[last] + window - 1).astype(np.int32))], names=["id", "text_key", "first", "last"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, block in text_blocks(batch.column("text")):
            counts = np.diff(block.first)
            texts, removed = batch.column("text").slice(low, high - low).to_pylist(), np.zeros(high - low, dtype=np.int64)
            for row, spans in enumerate(batch.column("spans").slice(low, high - low).to_pylist()):
                if not spans:
                    continue
                gone = np.zeros(counts[row] + 1, dtype=np.int64)
                for span in spans:
                    gone[span["first"]] += 1
                    gone[span["last"] + 1] -= 1
                kept = np.cumsum(gone[:-1]) == 0
                removed[row] = counts[row] - kept.sum()
                words = block.first[row] + np.flatnonzero(kept)
                begins = np.r_[block.starts, len(block.data)]
                stops = np.minimum(begins[words + 1], block.offsets[row + 1])
                first, last = _runs(words) if len(words) else (words, words)
                texts[row] = b"".join(block.data[b:e].tobytes() for b, e in zip(
                    begins[words[first]].tolist(), stops[last].tolist())).decode()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(low, high - low), pa.array(counts), pa.array(removed),
                 pa.array(texts, pa.string()), batch.column("others").slice(low, high - low)],
                names=["id", "n_words", "n_removed", "kept_text", "others"])
