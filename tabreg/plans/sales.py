"""Jobs joining recorded sales (the labels) with the parcel snapshots.

Sales and snapshots are joined on ``parcelid`` (and the year), a fine-grained key, so the joins
shuffle evenly; per-zip summaries are aggregated partially before their shuffle, so the hot zip
code costs no more than others. Snapshot columns are pruned to what each job needs before the
join (the parquet scan reads only them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.functions.errors import value_band
from tabreg.operators.prepare import prepared_rows
from tabreg.schema import PREPARED_COLUMNS
from tabreg.session import work_dir
from tabreg.sources.tables import parcel_sales, parcel_snapshots

SNAPSHOT_ATTRIBUTES = ["taxvaluedollarcnt", "calculatedfinishedsquarefeet", "yearbuilt", "regionidzip"]
QUANTILES_TO_DATE = (0.05, 0.25, 0.5, 0.75, 0.95)
# Values that a sketch keeps at most on a level; ranks are then right within some thousandths.
SKETCH_SIZE = 2000


def sales_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold parcels that no snapshot lists, with their sale count and first and last sale dates.

    Sales are aggregated per parcel first (one row per parcel), then anti-joined with the
    distinct snapshot parcels; both sides are keyed by ``parcelid``.
    """
    per_parcel = parcel_sales(spark, tables_dir).groupBy("parcelid").agg(
        F.count(F.lit(1)).alias("sales"),
        F.min("transactiondate").alias("first_date"),
        F.max("transactiondate").alias("last_date"),
    )
    listed = parcel_snapshots(spark, tables_dir).select("parcelid").distinct()
    return per_parcel.join(listed, on="parcelid", how="left_anti")


def sales_with_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale joined with its parcel's snapshot row of the sale file's year (inner join)."""
    sales = parcel_sales(spark, tables_dir)
    snaps = parcel_snapshots(spark, tables_dir).select(
        "parcelid", F.col("snapshot_year").alias("file_year"), *SNAPSHOT_ATTRIBUTES
    )
    joined = sales.join(snaps, on=["parcelid", "file_year"], how="inner")
    return joined.select(
        "parcelid", "file_year", "transactiondate", "logerror", "loaded_at", *SNAPSHOT_ATTRIBUTES
    )


def latest_sale_per_parcel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sold parcel: its latest sale (latest arrival, then largest error, on that date),
    and the number of distinct (date, error) sales.

    Two partial aggregations: the first collapses exact repeats of a sale on the map side, the
    second keeps per parcel the maximum of ``(date, loaded_at, logerror)`` and counts the sales.
    """
    sales = parcel_sales(spark, tables_dir)
    per_sale = sales.groupBy("parcelid", "transactiondate", "logerror").agg(
        F.max("loaded_at").alias("loaded_at")
    )
    latest = F.max(F.struct("transactiondate", "loaded_at", "logerror"))
    per_parcel = per_sale.groupBy("parcelid").agg(
        latest.alias("_l"), F.count(F.lit(1)).alias("sales")
    )
    return per_parcel.select(
        "parcelid",
        F.col("_l.transactiondate").alias("transactiondate"),
        F.col("_l.logerror").alias("logerror"),
        F.col("_l.loaded_at").alias("loaded_at"),
        F.col("sales").cast("bigint").alias("sales"),
    )


def logerror_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zip code (NULL one group): sales matched to a snapshot of their year, mean log error
    and mean absolute log error.

    A sale counts once per distinct zip among its matching snapshot rows (deduplicated on the
    snapshot side first), every repeated sale row counting.
    """
    sales = parcel_sales(spark, tables_dir).select("parcelid", "file_year", "logerror")
    zips = (
        parcel_snapshots(spark, tables_dir)
        .select("parcelid", F.col("snapshot_year").alias("file_year"), "regionidzip")
        .distinct()
    )
    matched = sales.join(zips, on=["parcelid", "file_year"], how="inner")
    return matched.groupBy("regionidzip").agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg("logerror").alias("mean_logerror"),
        F.avg(F.abs("logerror")).alias("mean_abs_logerror"),
    )


def sale_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows for a log-error model: each sale with its parcel's prepared row of the sale
    file's year (13 columns, the assessed value among them) and the sale's log error as label.

    Both sides are keyed by ``(parcelid, year)``; sales without a prepared row of that year are
    left out, and a sale matching several prepared rows (repeats or corrections) pairs with each.
    """
    sales = parcel_sales(spark, tables_dir).select(
        "parcelid", F.col("file_year").alias("snapshot_year"), "transactiondate", "logerror"
    )
    prepared = prepared_rows(parcel_snapshots(spark, tables_dir))
    joined = sales.join(prepared, on=["parcelid", "snapshot_year"], how="inner")
    return joined.select("parcelid", "snapshot_year", "transactiondate", *PREPARED_COLUMNS, "logerror")


# Days after a sale's day during which its label is on time (it must arrive before day 31).
ON_TIME_DAYS = 31


def logerror_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of sale: sales, late labels, mean and mean absolute log error of all labels.

    A label is late when it arrived (``loaded_at``) on or after the start of day 31 after its
    sale day. Repeated rows count each. One partial aggregation keyed by month.
    """
    sales = parcel_sales(spark, tables_dir)
    arrival_type = sales.schema["loaded_at"].dataType
    deadline = F.date_add(F.col("transactiondate"), ON_TIME_DAYS).cast(arrival_type)
    month = F.trunc(F.col("transactiondate"), "month").alias("month")
    return sales.groupBy(month).agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(F.col("loaded_at") >= deadline).cast("bigint").alias("late"),
        F.avg("logerror").alias("mean_logerror"),
        F.avg(F.abs("logerror")).alias("mean_abs_logerror"),
    )


def logerror_by_value_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band of assessed value: sales, mean and mean absolute log error of the estimate.

    A sale takes its parcel's assessed value in the snapshot of the sale file's year (the
    largest present value when the year lists the parcel more than once); sales without such a
    value are left out, and repeated sale rows count each. The values are aggregated per
    ``(parcelid, year)`` first, so the join meets one row per parcel and year.
    """
    value = F.col("taxvaluedollarcnt")
    values = (
        parcel_snapshots(spark, tables_dir)
        .where(value.isNotNull() & ~F.isnan(value))
        .groupBy("parcelid", F.col("snapshot_year").alias("file_year"))
        .agg(F.max(value).alias("value"))
    )
    sales = parcel_sales(spark, tables_dir).select("parcelid", "file_year", "logerror")
    matched = sales.join(values, on=["parcelid", "file_year"], how="inner")
    return matched.groupBy(value_band(F.col("value")).alias("band")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg("logerror").alias("mean_logerror"),
        F.avg(F.abs("logerror")).alias("mean_abs_logerror"),
    )


def store_month_sketches(sales: DataFrame, path: str) -> None:
    """Summarise the log errors of each month of arrival among ``sales`` in a mergeable quantile sketch.

    Each month has its own folder under ``path``, replaced when the month is loaded again; others stay.
    """
    month = F.trunc("loaded_at", "month").alias("month")
    by_month = sales.where(~F.isnan("logerror")).groupBy(month).agg(
        F.count("logerror").alias("new_sales"), F.kll_sketch_agg_double("logerror", SKETCH_SIZE).alias("sketch")
    )
    by_month.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def quantiles_to_date(sketches: DataFrame) -> DataFrame:
    """Per month of ``sketches`` the quantiles of all rows up to its end, within some thousandths of their rank."""
    # One small row per month, so a single task can put them in order.
    to_date = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = sketches.select(
        "month", "new_sales", F.sum("new_sales").over(to_date).alias("sales"), F.kll_merge_agg_double("sketch").over(to_date).alias("sketch")
    )
    values = [F.struct(F.lit(q).alias("q"), F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias("value")) for q in QUANTILES_TO_DATE]
    each = merged.select("month", "new_sales", "sales", F.explode(F.array(*values)).alias("at"))
    return each.select("month", "at.q", "new_sales", "sales", "at.value")


def logerror_quantiles_to_date(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How the estimate's log error is distributed over all sales that had arrived by the end of each month."""
    path = out_dir or work_dir(spark, "logerror-sketches", tables_dir)
    store_month_sketches(parcel_sales(spark, tables_dir), path)
    return quantiles_to_date(spark.read.schema("new_sales long, sketch binary, month date").parquet(path))
