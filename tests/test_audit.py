"""Audits of the scoring checked against the plain-Python scorer."""

import collections
import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from carelens.operators.trust import facility_trust
from carelens.plans import jobs
from carelens.sources.tables import read_facilities


def _stored_trust(spark, sf001, scratch):
    facility_trust(read_facilities(spark, os.path.join(sf001, "facilities.parquet"))).write.parquet(scratch + "/t")
    return spark.read.parquet(scratch + "/t")


@pytest.mark.parametrize("support, confidence", [(0.005, 0.3), (0.0, 0.0)])
def test_associations_equal_counting_every_set(spark, odd_dir, support, confidence):
    claims = defaultdict(set)
    for row in jobs._ws(spark, odd_dir).trust().select("unique_id", "matched_capabilities").collect():
        claims[row[0]].update(row[1])
    counts = Counter(some for own in claims.values() for size in range(len(own) + 1) for some in combinations(sorted(own), size))
    want = {}
    for some, n in counts.items():
        for then in some if len(some) > 1 else ():
            given = tuple(c for c in some if c != then)
            if n / len(claims) >= support and n / counts[given] >= confidence:
                share = n / counts[given]
                want[",".join(given), then] = (n, n / len(claims), share, share / (counts[then,] / len(claims)))
    got = jobs.claim_associations(spark, odd_dir, support, confidence).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == {k: pytest.approx(v) for k, v in want.items()} and len(got) == len(want) > 0
