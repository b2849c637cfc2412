"""Derived tables follow their inputs; missing inputs hurt only the jobs that read them."""

import pytest
from pyspark.sql import functions as F

from carelens.plans import jobs
from carelens.plans.workspace import Workspace
from carelens.sources.tables import read_snapshot, write_snapshot

from .conftest import facility_rows


def _tables(spark, folder, facilities):
    facilities.write.mode("overwrite").parquet(f"{folder}/facilities.parquet")
    (spark.createDataFrame([], "pincode bigint, officename string, officetype string, statename string, district string")
     .write.mode("overwrite").parquet(f"{folder}/pincode_directory.parquet"))


def _facilities(spark, names, state):
    return facility_rows(spark, [{"unique_id": n, "name": n, "description": "icu and oxygen supply", "address_city": "Patna",
                                  "address_stateOrRegion": state} for n in names]).coalesce(1)


def test_replaced_facilities_reach_every_derived_table_in_a_running_session(spark, scratch):
    _tables(spark, scratch, _facilities(spark, ["a", "b", "c"], "Bihar"))
    assert jobs.facility_trust_build(spark, scratch).count() == 3
    assert jobs.readiness_summary(spark, scratch).count() > 0
    assert {r.state for r in jobs.region_list(spark, scratch).collect()} == {"Bihar"}
    _tables(spark, scratch, _facilities(spark, ["d"], "Kerala"))
    assert {r.unique_id for r in jobs.lowest_trust(spark, scratch).collect()} == {"d"}
    assert [r.unique_id for r in jobs.facility_trust_build(spark, scratch).collect()] == ["d"]
    assert {r.state for r in jobs.region_list(spark, scratch).collect()} == {"Kerala"}


def test_status_counts_what_was_built_and_gives_null_for_what_is_missing(spark, scratch):
    status = {r.table_name: r.n_rows for r in jobs.table_status(spark, scratch).collect()}
    assert status == dict.fromkeys(["facility_trust", "district_desert", "planner_actions", "review_decisions"])
    _tables(spark, scratch, _facilities(spark, ["a", "a"], "Bihar"))
    jobs.facility_trust_build(spark, scratch)
    jobs.district_desert_build(spark, scratch)
    status = {r.table_name: r.n_rows for r in jobs.table_status(spark, scratch).collect()}
    assert status == {"facility_trust": 2, "district_desert": 9, "planner_actions": None, "review_decisions": None}


def test_jobs_run_without_the_tables_they_do_not_read(spark, scratch):
    spark.createDataFrame([("r", "u", None, "looks_fine", None, 1)],
                          "request_id string, unique_id string, reviewer string, decision string, note string, "
                          "leverage_score bigint").withColumn("submitted_at", F.current_timestamp()
                                                              ).write.parquet(f"{scratch}/decision_requests.parquet")
    assert [r.accepted for r in jobs.validate_decisions(spark, scratch).collect()] == [True]


def test_an_unfinished_version_is_never_read(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, f"{scratch}/table")
    write_snapshot(spark.range(3), f"{scratch}/table")
    spark.range(9).write.parquet(f"{scratch}/table/99999999999999999999-unlogged")
    assert read_snapshot(spark, f"{scratch}/table").count() == 3
    write_snapshot(spark.range(5), f"{scratch}/table")
    assert read_snapshot(spark, f"{scratch}/table").count() == 5


def test_records_of_one_postcode_are_scored_by_many_tasks(spark, scratch):
    facility_rows(spark, [{"unique_id": f"F{i}", "description": "icu", "address_zipOrPostcode": "110001"} for i in range(400)]
                  ).coalesce(1).write.parquet(f"{scratch}/facilities.parquet")
    spark.createDataFrame([(110001, "DELHI", "NEW DELHI")], "pincode bigint, statename string, district string"
                          ).write.parquet(f"{scratch}/pincode_directory.parquet")
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in settings:
        spark.conf.set(name, "-1")
    try:
        records = Workspace(spark, scratch).build_trust_records()
        by_task = [r["count"] for r in records.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sum(by_task) == 400 and max(by_task) <= 2 * 400 / spark.sparkContext.defaultParallelism
