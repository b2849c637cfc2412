"""Hard negatives against scoring every row, and the bounds of the cover tree."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from carelens.llm import queries
from carelens.llm.cover_tree import CoverTree
from carelens.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id bigint, label int, vector array<bigint>, score string"


def plain(anchors, rows, positives, negatives, least_percent=80):
    found = set()
    for anchor, label, query in anchors:
        scored = sorted((-sum(x * y for x, y in zip(query, vector)), other, kind) for other, kind, vector in rows)
        for score, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            near = [s for s in scored if s[2] != label and least_percent * -score <= -100 * s[0] <= 100 * -score]
            found |= {(anchor, positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(near[:negatives], 1)}
    return found


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_equals_scoring_every_row(spark, block_rows):
    rng = random.Random(8)
    centres = [[rng.randrange(-40, 40) for _ in range(6)] for _ in range(8)]
    # Few distinct values in each component give many ties; some vectors repeat, some are zero or short.
    rows = [(i, rng.randrange(3), [x + rng.randrange(-4, 5) for x in rng.choice(centres)]) for i in range(600)]
    rows += [(600 + i, i % 3, rows[i][2]) for i in range(30)] + [(700, 1, [0] * 6), (701, 2, []), (702, 9, [5, 5])]
    anchors = rows[::13] + rows[-3:]
    odd = [(None, 1, [1] * 6, ""), (900, None, [1] * 6, ""), (901, 1, None, "")]
    table = spark.createDataFrame([(*r, "x") for r in rows + rows[:5]] + odd, SCHEMA)
    asked = spark.createDataFrame([(*r, "x") for r in anchors] + odd, SCHEMA)
    got = hard_negatives(asked, table, 4, 3, block_rows=block_rows).collect()
    assert Counter(map(tuple, got)) == Counter(plain(anchors, rows, 4, 3))


def test_empty_tables(spark):
    none, one = (spark.createDataFrame(rows, SCHEMA) for rows in ([], [(1, 1, [1], "")]))
    assert [hard_negatives(a, b).count() for a in (none, one) for b in (none, one)] == [0] * 4


def test_query_takes_whole_table(spark, odd_dir):
    rows = []
    for vec_id, label, vector in queries._table(spark, odd_dir, "embeddings").select("vec_id", "label", "embedding").collect():
        if label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            rows.append((vec_id, (label + 1) % 10 if vec_id % 7 == 0 else label, [int(np.floor(256 * x)) for x in vector]))
    rows = [(i, label, list(v)) for i, label, v in {(i, label, tuple(v)) for i, label, v in rows}]
    got = {tuple(r) for r in queries.mined_negatives(spark, odd_dir).collect()}
    assert got == plain([r for r in rows if r[0] % 100 == 0], rows, 5, 5) and got


def test_tree_skips_what_lies_outside():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.integers(-500, 500, (40, 8)), 100, axis=0) + rng.integers(-9, 10, (4000, 8))
    tree, ids = CoverTree(vectors), np.arange(4000)
    for query in vectors[::400]:
        scored = {}
        scores = vectors @ query
        for least, most in ((-np.inf, np.inf), (0, int(scores.max()) // 2), (10**9, 10**10)):
            best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if least <= s <= most)[:7]
            assert tree.best(query, 7, ids, lambda rows: rows >= 0, least, most, scored) == [(-s, i) for s, i in best]
        assert sum(map(len, scored.values())) < 2000
