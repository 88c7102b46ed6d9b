"""Jobs that publish, compare and sample the yearly parcel snapshots."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators.prepare import TEST_YEAR, TRAIN_YEAR, prepared_rows
from tabreg.operators.sampling import smallest_hashes
from tabreg.operators.snapshots import attribute_values, kind_of_change
from tabreg.schema import COUNTY_COLUMN, LABEL, SNAPSHOT_NAMES
from tabreg.session import ensure_checkpoint_dir, work_dir
from tabreg.sources.published import publish, read_published
from tabreg.sources.tables import parcel_snapshots

COUNTY_SAMPLE = 1000
COUNTY_SALT = "county:16:"
CHANGES = ["missing", "appeared", "vanished", "same", "changed"]


def publish_prepared_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the prepared rows four times and report what a reader finds after each run.

    The runs publish 2016, 2017 but break off midway, 2017, and no rows. The second leaves the first one's version in place.
    """
    root = out_dir or work_dir(spark, "published-rows", tables_dir)
    prepared = prepared_rows(parcel_snapshots(spark, tables_dir))
    rows = {year: prepared.where(F.col("snapshot_year") == year) for year in (TRAIN_YEAR, TEST_YEAR)}
    # A last row that can't be computed ends the write when other rows are written already.
    broken = spark.range(1).select(*[F.raise_error(F.lit("broken off")).cast(f.dataType).alias(f.name) for f in prepared.schema])
    found = []
    for run, version in enumerate([rows[TRAIN_YEAR], rows[TEST_YEAR].union(broken), rows[TEST_YEAR], prepared.limit(0)], 1):
        try:
            publish(version, root)
        except PySparkException:
            if run != 2:
                raise
        found.append(read_published(spark, root).agg(
            F.lit(run).alias("run"), F.count("*").alias("rows"), F.count_distinct("parcelid").alias("parcels"),
            F.coalesce(F.sum(LABEL), F.lit(0.0)).alias("value_total"),
        ))
    return found[0].union(found[1]).union(found[2]).union(found[3])


def attribute_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per attribute, how many parcels' values appeared, vanished, changed or stayed from 2016 to 2017.

    Publishes the change log under ``out_dir``: ``parcelid, attribute, before, after, change`` for every
    value that appeared, vanished or changed.
    """
    ensure_checkpoint_dir(spark)
    names = [name for name in SNAPSHOT_NAMES if name != "parcelid"]
    values = attribute_values(parcel_snapshots(spark, tables_dir), names, TRAIN_YEAR, TEST_YEAR).checkpoint()
    each = values.select("parcelid", F.explode("values").alias("value"))
    each = each.select("parcelid", "value.*", kind_of_change(F.col("value")).alias("change"))
    publish(each.where(F.col("change").isin("appeared", "vanished", "changed")), out_dir or work_dir(spark, "attribute-changes", tables_dir))
    # An attribute has its row even if no parcel is listed in both years.
    every = spark.createDataFrame([(name,) for name in names], "attribute string")
    counts = each.groupBy("attribute").agg(*[F.count_if(F.col("change") == c).alias(c) for c in CHANGES])
    return every.join(counts, "attribute", "left").select("attribute", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in CHANGES])


def sample_parcels_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible sample of exactly 1,000 parcels per county, over both years."""
    return smallest_hashes(parcel_snapshots(spark, tables_dir), COUNTY_COLUMN, "parcelid", COUNTY_SAMPLE, COUNTY_SALT)
