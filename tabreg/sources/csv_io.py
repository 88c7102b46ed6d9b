"""Headerless CSV shards: prepared training rows and prediction result runs.

Writers use Spark's CSV sink (one part file per task, written in parallel); readers scan whole
folders, keeping only files whose names end in ``csv`` so markers such as ``_SUCCESS`` are
ignored. Result runs are stored partitioned by run, so a rerun replaces only its own run.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.functions.errors import run_name


def numeric_schema(columns: Sequence[str]) -> T.StructType:
    """All-double schema for headerless numeric shards."""
    return T.StructType([T.StructField(c, T.DoubleType(), True) for c in columns])


def write_csv_shards(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless CSV part files, replacing the folder's earlier content."""
    df.write.mode("overwrite").option("header", "false").csv(path)


def read_numeric_shards(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read every file under ``path`` whose name ends in ``csv`` as rows of doubles.

    Unreadable cells become NULL; numpy-style ``nan``/``inf`` texts are read as NaN/±inf.
    """
    return (
        spark.read.schema(numeric_schema(columns))
        .option("header", "false")
        .option("pathGlobFilter", "*csv")
        .option("mode", "PERMISSIVE")
        .option("nanValue", "nan")
        .option("positiveInf", "inf")
        .option("negativeInf", "-inf")
        .csv(path)
    )


def write_prediction_run(df: DataFrame, root: str, run: str) -> str:
    """Store a run's ``predict, fact`` rows under ``root/run=<run>``, replacing only that run.

    A run without rows replaces an earlier one all the same.
    """
    path = f"{root}/run={quote(run, safe=' ')}"
    out = df.select(F.col("predict").cast("double"), F.col("fact").cast("double"))
    out.write.mode("overwrite").option("header", "false").csv(path)
    return path


def read_result_runs(spark: SparkSession, root: str) -> DataFrame:
    """Read a folder of result files as ``(file_name, run, predict, fact)``.

    Works for a plain folder of result files (the run is the file name less its extension) and
    for the ``run=<name>`` layout of ``write_prediction_run`` (the run is the partition value).
    NaN is read as NaN and an empty cell as NULL.
    """
    raw = (
        spark.read.schema("predict double, fact double")
        .option("header", "false")
        .option("nanValue", "NaN")
        .csv(root)
        .withColumn("file_name", F.col("_metadata.file_name"))
    )
    if "run" in raw.columns:
        return raw.select("file_name", F.col("run").cast("string").alias("run"), "predict", "fact")
    return raw.select("file_name", run_name(F.col("file_name")).alias("run"), "predict", "fact")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, line_no, line)``, the shape the snapshot parsers take.

    Files may be split across tasks; each split's lines are numbered in read order from
    ``monotonically_increasing_id`` (which restarts per partition), and the counts of a file's
    earlier splits (a table with one row per split) give the offset. A carriage return before
    the line break is removed by the reader.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_id"),
    )
    splits = raw.groupBy("_path", "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    numbered = raw.join(offsets, on=["_path", "_block"], how="inner")
    line_no = (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("bigint")
    return numbered.select("file_name", line_no.alias("line_no"), "line")


def read_csv_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header: every column as text under its header name, empty as NULL."""
    return (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("inferSchema", "false")
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header and types inferred from the values (one extra pass)."""
    return (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("inferSchema", "true")
        .option("nanValue", "nan")
        .csv(path)
    )
