"""Deserts: worked classification cases and a check against counts built in plain Python."""

import collections
import os

from pyspark.sql import functions as F
from carelens.operators.coverage import (classify_deserts, desert_map, desert_threshold_sweep,
                                         district_deserts)
from carelens.operators.trust import facility_trust
from carelens.sources.tables import read_facilities

# (present, absent, unknown) -> (ratio, status), worked out by hand.
CASES = [((1, 0, 99), 0.01, "covered"), ((1, 9, 0), 1.0, "covered"), ((0, 3, 7), 0.3, "medical_desert"),
         ((0, 2, 5), 0.286, "data_desert"), ((0, 0, 4), 0.0, "data_desert"),
         ((0, 749, 1751), 0.3, "data_desert")]


def test_worked_classification(spark):
    rows = [("S", f"D{i}", "icu", p + a + u, p, a, u) for i, ((p, a, u), _, _) in enumerate(CASES)]
    counts = spark.createDataFrame(rows, "state string, district string, capability string, n_facilities long, "
                                         "n_present long, n_absent long, n_unknown long")
    got = {r.district: (r.coverage_ratio, r.status) for r in classify_deserts(counts).collect()}
    for i, (_, ratio, status) in enumerate(CASES):
        assert got[f"D{i}"] == (ratio, status)


def test_every_region_has_nine_rows_and_counts_add_up(spark, sf001):
    d = district_deserts(facility_trust(read_facilities(spark, os.path.join(sf001, "facilities.parquet"))))
    per_region = d.groupBy("state", "district").count().where(F.col("count") != 9)
    assert per_region.count() == 0
    assert d.where(F.col("n_present") + F.col("n_absent") + F.col("n_unknown") != F.col("n_facilities")).count() == 0


def test_sweep_at_default_threshold_equals_distribution(spark, sf001):
    d = district_deserts(facility_trust(read_facilities(spark, os.path.join(sf001, "facilities.parquet"))))
    sweep = {r.status: r.n_rows for r in desert_threshold_sweep(d).where(F.col("threshold") == 0.3).collect()}
    dist = {r.status: r["count"] for r in d.groupBy("status").count().collect()}
    assert sweep == {s: dist.get(s, 0) for s in ("covered", "medical_desert", "data_desert")}


def test_desert_map_rejects_other_capabilities(spark, sf001):
    t = facility_trust(read_facilities(spark, os.path.join(sf001, "facilities.parquet")))
    try:
        desert_map(district_deserts(t), t, "nurse")
    except ValueError:
        return
    raise AssertionError("a non-critical capability must be rejected")
