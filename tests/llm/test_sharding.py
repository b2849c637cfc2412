"""Shards of equal length that all have the mixture of the whole."""

from collections import Counter

import pytest

from carelens.llm.sharding import interleaved_shards

SCHEMA = "doc_id bigint, source string, shard string, tags map<string,int>"


def dealt(spark, rows, shards, **settings):
    return interleaved_shards(spark.createDataFrame(rows, SCHEMA), shards, **settings).collect()


@pytest.mark.parametrize("cell_rows", [37, 10**6])
def test_every_shard_has_each_source_in_its_share(spark, cell_rows):
    # One source holds two thirds of the rows, and null is a source too.
    names = ["big"] * 670 + ["small"] * 230 + [None] * 93 + ["rare"] * 7
    rows = [(i, name, "old", {"n": i}) for i, name in enumerate(names)]
    got = dealt(spark, rows, 13, cell_rows=cell_rows)
    assert Counter((r.doc_id, r.source) for r in got) == Counter((i, name) for i, name, _, _ in rows)
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(13)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, n) for s, size in sizes.items() for n in range(size)}
    found = Counter((r.shard, r.source) for r in got)
    for source, total in Counter(names).items():
        assert all(abs(found[s, source] - total / 13) <= 2 for s in range(13))
    assert got[0].tags == {"n": got[0].doc_id}
    again = dealt(spark, rows[::-1], 13, cell_rows=cell_rows)
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in got}
    other = dealt(spark, rows, 13, cell_rows=cell_rows, seed=1)
    assert {(r.doc_id, r.shard) for r in other} != {(r.doc_id, r.shard) for r in got}


def test_repeated_rows_null_ids_and_small_tables(spark):
    rows = [(None, "a", None, None)] * 5 + [(1, None, None, None)] * 2
    got = dealt(spark, rows, 3, cell_rows=2)
    assert sorted(Counter(r.shard for r in got).values()) == [2, 2, 3]
    assert len({(r.shard, r.slot) for r in got}) == 7
    assert [(r.shard, r.slot) for r in dealt(spark, rows[:1], 3)] == [(0, 0)]
    assert dealt(spark, [], 3) == []
