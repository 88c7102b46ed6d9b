"""Cases that only show at size or on a second call: long fields, hot values, reruns, merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabreg.functions.csvtext import split_fields
from tabreg.operators import snapshots
from tabreg.operators.ranking import rank_within
from tabreg.plans import parcels
from tabreg.sources.snapshot_text import linear_values, snapshot_records
from tests.compare import normalise


def test_quoted_fields_of_any_length(spark):
    # Made-up notes: one field of a million characters, one of many doubled quotes.
    text = F.concat(F.lit('a,"'), F.expr("repeat('x,', 500000)"), F.lit('","'), F.expr("repeat('\"\"', 200000)"), F.lit('",b'))
    row = spark.range(1).select(F.transform(split_fields(text), F.length).alias("n")).first()
    assert row.n == [1, 1_000_000, 200_000, 1]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_are_complete_with_hot_values(spark, reuse):
    n = 1_000_000
    # A third of the rows share one value, and many rows are equal in every column.
    rows = spark.range(n).select(
        (F.col("id") % 5 == 0).cast("int").alias("g"),
        F.when(F.col("id") % 3 == 0, 0.0).otherwise(F.col("id") % 1000).alias("v"),
        (F.col("id") % 7).alias("extra"),
    )
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        ranked = rank_within(rows, ["g"], "v", keep=["extra"])
        per_group = ranked.groupBy("g").agg(
            F.count("*").alias("n"), F.min("position").alias("low"), F.max("position").alias("high"),
            F.count_distinct("position").alias("places"), F.sum("extra").alias("extra"),
        ).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert sum(r.n for r in per_group) == n
    assert all((r.low, r.high, r.places) == (0, r.n - 1, r.n) for r in per_group)
    assert sum(r.extra for r in per_group) == sum(i % 7 for i in range(n))


def test_merging_years_in_one_call_or_two(spark, scratch):
    rows = spark.createDataFrame(
        [(1, 2016, 1.0), (2, 2016, 2.0), (2, 2017, 3.0), (3, 2017, 4.0), (4, 2018, 5.0)],
        "parcelid long, snapshot_year int, value double",
    )

    def merge(folder: str, df) -> list:
        return normalise(snapshots.upsert_years(spark, df, f"{scratch}/{folder}", ["value"]).collect())

    once = merge("once", rows)
    for year in (2016, 2017, 2018):
        apart = merge("apart", rows.where(F.col("snapshot_year") == year))
    assert once == apart and len(once) == 4
    assert merge("apart", rows.where("snapshot_year = 2016")) == once


def test_strict_casting_passes_clean_records(spark):
    line = ",".join(str(i) for i in range(58))
    lines = spark.createDataFrame([("properties_2016.csv", 2, line)], "file_name string, line_no long, line string")
    assert linear_values(snapshot_records(lines), strict=True).count() == 1


def test_current_parcels_can_be_merged_again(spark, sf001):
    first = normalise(parcels.parcel_current_upsert(spark, sf001).collect())
    assert normalise(parcels.parcel_current_upsert(spark, sf001).collect()) == first


def test_prepared_shards_are_replaced(spark, sf001):
    first = normalise(parcels.prepared_shards_roundtrip(spark, sf001).collect())
    assert normalise(parcels.prepared_shards_roundtrip(spark, sf001).collect()) == first
