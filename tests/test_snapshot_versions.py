"""Published datasets, and the jobs that publish, compare and sample the yearly snapshots."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tabreg.operators.sampling import smallest_hashes
from tabreg.plans import snapshot_versions, snapshot_versions_sql
from tabreg.sources.csv_io import read_result_runs, write_prediction_run
from tabreg.sources.published import publish, read_published, superseded
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck

JOBS = [
    (snapshot_versions.publish_prepared_rows, snapshot_versions_sql.PUBLISHED_VERSIONS_SQL),
    (snapshot_versions.attribute_changes, snapshot_versions_sql.ATTRIBUTE_CHANGES_SQL),
    (snapshot_versions.sample_parcels_by_county, snapshot_versions_sql.COUNTY_SAMPLE_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql))


def test_change_log_holds_both_values(spark, sf001, scratch):
    counts = snapshot_versions.attribute_changes(spark, sf001, scratch).agg(F.sum(F.expr("appeared + vanished + changed"))).first()[0]
    log = read_published(spark, scratch)
    assert log.count() == counts > 0
    assert log.where("before = after OR change = 'appeared' AND size(before) > 0").count() == 0


def test_readers_only_find_finished_versions(spark, scratch):
    assert read_published(spark, scratch) is None
    one = spark.range(10)
    assert publish(one, scratch) == 1
    held = read_published(spark, scratch)
    with pytest.raises(PySparkException):
        publish(one.union(one.select(F.raise_error(F.lit("broken off")).cast("long"))), scratch)
    assert read_published(spark, scratch).count() == 10
    # A version may be computed from the one it replaces, which stays readable.
    assert publish(read_published(spark, scratch).where("id > 3"), scratch) == 2
    assert publish(one.limit(0), scratch) == 3
    assert (held.count(), read_published(spark, scratch).count(), len(superseded(spark, scratch))) == (10, 0, 2)


def test_empty_run_replaces_an_earlier_one(spark, scratch):
    rows = spark.createDataFrame([(1.0, 2.0)], "predict double, fact double")
    for name in ("a b=c/d 1.5", "other"):
        write_prediction_run(rows, scratch, name)
    assert {r.run for r in read_result_runs(spark, scratch).collect()} == {"a b=c/d 1.5", "other"}
    write_prediction_run(rows.limit(0), scratch, "other")
    assert [r.run for r in read_result_runs(spark, scratch).collect()] == ["a b=c/d 1.5"]


def test_smallest_hashes_of_many_keys(spark):
    """With far more keys than are drawn, the threshold leaves most of them out."""
    keys = spark.range(60_000).selectExpr("id % 3 AS g", "id AS key")
    drawn = smallest_hashes(keys.union(keys), "g", "key", 5, "x:")
    want = keys.withColumn("h", F.md5(F.concat(F.lit("x:"), F.col("key").cast("string")))).orderBy("h")
    for g in range(3):
        assert {r.key for r in drawn.where(F.col("g") == g).collect()} == {r.key for r in want.where(F.col("g") == g).limit(5).collect()}
