"""Keeping expensive computed columns evaluated once per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` with its computed columns evaluated once per row, whatever filters follow.

    Catalyst pushes a filter below the projection that computes the columns it reads, by
    substituting each column with its expression; for an expensive expression (a regular
    expression split, a parse of many fields) read by several conditions this repeats the work
    per condition. A projection holding a nondeterministic column (``spark_partition_id()``)
    is never rewritten that way, so the columns are computed once and later filters read them.
    """
    marked = df.select("*", F.spark_partition_id().alias("_task")).where(F.col("_task") >= 0)
    return marked.drop("_task")
