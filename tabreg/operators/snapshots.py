"""Maintaining the snapshot table: repeated rows, the current-parcels merge, year-to-year changes.

All grouping is keyed by ``parcelid`` (a fine-grained key) and uses partial aggregation before
the shuffle, so exact repeats collapse on the map side; rows are compared through fingerprints,
so whole rows never cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.hashing import row_fingerprint
from tabreg.functions.values import is_present, present_in
from tabreg.sources.published import publish, read_published

KEY = ["parcelid", "snapshot_year"]


def row_versions(df: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Per key: ``rows`` and ``distinct_rows`` (different rows comparing every column).

    Rows are told apart by a 96-bit fingerprint of all their values (NULL equal to NULL, NaN to
    NaN, strings exactly), so the shuffles carry the key and two hashes instead of whole rows.
    The first aggregation collapses exact repeats (partially, on every task); the second counts
    the versions per key.
    """
    key = list(key)
    versions = df.groupBy(*key, *row_fingerprint(df)).agg(F.count(F.lit(1)).alias("_c"))
    return versions.groupBy(*key).agg(
        F.sum("_c").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )


def repeated_keys(df: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Keys listed more than once, with their row and distinct-row counts."""
    return row_versions(df, key).where(F.col("rows") > 1)


def collapse_year(batch: DataFrame, values: Sequence[str]) -> DataFrame:
    """One row per parcel of a yearly batch: ``values`` from one of its rows, and ``conflict``.

    ``conflict`` is true when the parcel's rows in the batch differ in any column (told apart by
    a 96-bit fingerprint of the row). The values come together from one deterministic row (the
    smallest by value), so merging the same batch twice gives the same result.
    """
    pick = F.min(F.struct(*[F.col(c) for c in values]))
    versions = batch.groupBy("parcelid", "snapshot_year", *row_fingerprint(batch)).agg(
        pick.alias("_v")
    )
    per_parcel = versions.groupBy("parcelid", "snapshot_year").agg(
        F.min("_v").alias("_v"), (F.count(F.lit(1)) > 1).alias("conflict")
    )
    return per_parcel.select(
        "parcelid", "snapshot_year", *[F.col(f"_v.{c}").alias(c) for c in values], "conflict"
    )


def merge_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a collapsed yearly batch into the current table, keyed by ``parcelid``.

    New parcels are inserted, parcels seen again are replaced unless the table has them from a
    later year, the others are kept.
    """
    if current is None:
        return batch
    held = current.select("parcelid", F.col("snapshot_year").alias("held_year"))
    news = batch.join(held, on="parcelid", how="left").where(
        F.col("held_year").isNull() | (F.col("held_year") <= F.col("snapshot_year"))
    ).drop("held_year")
    kept = current.join(news.select("parcelid"), on="parcelid", how="left_anti")
    return kept.unionByName(news)


def upsert_years(
    spark: SparkSession, snapshots: DataFrame, root: str, values: Sequence[str]
) -> DataFrame:
    """Merge all years of ``snapshots`` in order into the published current-parcels table at ``root``.

    Goes on from the latest version there, so years can be merged in one call or several. Each
    merge reads the previous version and publishes the next: lineage stays one merge long, a lost
    executor only repeats the last merge, and a merge that breaks off leaves the table as it was.
    """
    years = sorted(row[0] for row in snapshots.select("snapshot_year").distinct().collect())
    for year in years:
        batch = collapse_year(snapshots.where(F.col("snapshot_year") == year), values)
        publish(merge_current(read_published(spark, root), batch), root)
    current = read_published(spark, root)
    return current if current is not None else spark.createDataFrame([], snapshots.schema)


def value_change(
    df: DataFrame, value: str, year_from: int, year_to: int
) -> DataFrame:
    """Per parcel present with a value in both years: the largest value of each year, and change.

    ``change = value_to / value_from − 1``, NULL when ``value_from`` is 0.
    """
    v = F.col(value)
    ok = is_present(v)
    year = F.col("snapshot_year")
    per_parcel = df.groupBy("parcelid").agg(
        F.max(F.when(ok & (year == year_from), v)).alias("v_from"),
        F.max(F.when(ok & (year == year_to), v)).alias("v_to"),
    )
    both = per_parcel.where(F.col("v_from").isNotNull() & F.col("v_to").isNotNull())
    change = F.when(F.col("v_from") != 0, F.col("v_to") / F.col("v_from") - 1)
    return both.select(
        "parcelid",
        F.col("v_from").alias(f"value_{year_from}"),
        F.col("v_to").alias(f"value_{year_to}"),
        change.alias("change"),
    )


def year_overlap(prepared: DataFrame, year_a: int, year_b: int) -> DataFrame:
    """Parcels with prepared rows in ``year_a`` only, ``year_b`` only, or both, and their rows.

    Always one row per category (zero counts included): one grouping by parcel, then one global
    aggregation.
    """
    year = F.col("snapshot_year")
    per_parcel = prepared.groupBy("parcelid").agg(
        F.count_if(year == year_a).alias("a"),
        F.count_if(year == year_b).alias("b"),
        F.count(F.lit(1)).alias("rows"),
    )
    cats = [
        (f"{year_a}_only", (F.col("a") > 0) & (F.col("b") == 0)),
        (f"{year_b}_only", (F.col("a") == 0) & (F.col("b") > 0)),
        ("both", (F.col("a") > 0) & (F.col("b") > 0)),
    ]
    aggs = []
    for k, (_, cond) in enumerate(cats):
        aggs += [
            F.count_if(cond).alias(f"p{k}"),
            F.coalesce(F.sum(F.when(cond, F.col("rows"))), F.lit(0)).alias(f"r{k}"),
        ]
    totals = per_parcel.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("category"),
            F.col(f"p{k}").cast("bigint").alias("parcels"),
            F.col(f"r{k}").cast("bigint").alias("rows"),
        )
        for k, (name, _) in enumerate(cats)
    ]
    return totals.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def attribute_values(df: DataFrame, attributes: Sequence[str], year_from: int, year_to: int) -> DataFrame:
    """Per parcel listed in both years: ``parcelid`` and ``values``, the distinct values of each attribute.

    ``values`` holds one ``struct<attribute, before, after>`` per attribute, with sorted arrays of the
    present values as text.
    """
    year = F.col("snapshot_year")

    def held(name: str, wanted: int):
        present = (year == wanted) & present_in(df, name)
        return F.array_sort(F.collect_set(F.when(present, F.col(name).cast("string"))))

    values = [F.struct(F.lit(c).alias("attribute"), held(c, year_from).alias("before"), held(c, year_to).alias("after")) for c in attributes]
    per_parcel = df.where(year.isin(year_from, year_to)).groupBy("parcelid").agg(
        F.array(*values).alias("values"), F.count_if(year == year_from).alias("_from"), F.count_if(year == year_to).alias("_to")
    )
    return per_parcel.where("_from > 0 AND _to > 0").select("parcelid", "values")


def kind_of_change(value: Column) -> Column:
    """``missing``, ``appeared``, ``vanished``, ``same`` or ``changed``, for a struct of ``attribute_values``."""
    before, after = F.size(value["before"]) > 0, F.size(value["after"]) > 0
    return (
        F.when(~before & ~after, "missing").when(~before, "appeared").when(~after, "vanished")
        .when(value["before"] == value["after"], "same").otherwise("changed")
    )
