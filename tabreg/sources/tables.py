"""Readers for the parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabreg.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<tables_dir>/<name>.parquet``); pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def parcel_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per parcel per yearly snapshot: ``parcelid``, 57 attributes, ``snapshot_year``."""
    return read_table(spark, tables_dir, "parcel_snapshots")


def snapshot_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly snapshot files as text: ``file_name``, ``line_no``, ``line``.

    Parsing this text costs far more than reading it. Where its files give fewer splits than there are
    cores, the setting ``spark.tabreg.textPartitions`` deals the lines out to that many tasks
    first; it is unset by default, and then nothing is shuffled.
    """
    lines = read_table(spark, tables_dir, "snapshot_lines")
    partitions = spark.conf.get("spark.tabreg.textPartitions", None)
    return lines.repartition(int(partitions)) if partitions else lines


def parcel_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded sales with the estimate's log error, as the yearly label files deliver them."""
    return read_table(spark, tables_dir, "parcel_sales")


def prediction_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of prediction result files: ``file_name``, ``predict``, ``fact``."""
    return read_table(spark, tables_dir, "prediction_runs")


def feature_presets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature presets: ``preset``, ``position``, ``column_name``, ``kind``, ``depth``."""
    return read_table(spark, tables_dir, "feature_presets")
