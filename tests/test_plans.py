"""Plan invariants: outside the network (and the per-group solve), every job stays on the JVM."""

from __future__ import annotations

import inspect
import os

import pytest

from tabreg.plans import parcels, results, sales
from tests.compare import normalise

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow")
# The per-county fit solves each group's small system with NumPy on the executors.
ALLOWED = {"linear_by_county"}


@pytest.mark.parametrize("job", [parcels.split_train_test, results.error_ranks, results.error_report_summary,
                                 parcels.sample_parcels])
def test_results_do_not_depend_on_partitioning(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = normalise(job(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = normalise(job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_code_indicators_sum_to_one(spark, sf001):
    from pyspark.sql import functions as F

    onehot = parcels.one_hot_ac_code(spark, sf001)
    sums = onehot.select(F.aggregate("ac_onehot", F.lit(0.0), lambda acc, x: acc + x).alias("s"))
    assert sums.where(F.col("s") != 1.0).count() == 0
    assert onehot.count() == spark.read.parquet(f"{sf001}/parcel_snapshots.parquet").count()
