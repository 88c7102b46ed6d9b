"""Preparing snapshot rows for training: code imputation, completeness and the yearly split.

All of it is narrow (no shuffle): one scan, projections and filters that Catalyst pushes into the
parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.functions.encoding import impute_and_rebase
from tabreg.functions.values import all_present, present_in
from tabreg.schema import AC_COLUMN, LABEL, PREPARED_COLUMNS

TRAIN_YEAR = 2016
TEST_YEAR = 2017


def with_ac_code(df: DataFrame, column: str = AC_COLUMN, out: str = "ac_code") -> DataFrame:
    """Add the rebased air-conditioning code: code - 1, a missing code taken as 5."""
    return df.withColumn(out, impute_and_rebase(F.col(column)))


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows where every listed column is present (not NULL, not NaN); zero is a value."""
    return df.where(all_present(df, columns))


def prepared_rows(
    snapshots: DataFrame, keep_key: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """The 13-column prepared rows of the neural job, label last.

    The air-conditioning code is rebased (a missing code becomes 4), so it never counts as
    missing; a row is kept when the other twelve are present. Repeated rows each stay. With
    ``keep_key`` the rows lead with ``parcelid`` and ``snapshot_year``, after the columns of ``keep``.
    """
    others = [c for c in PREPARED_COLUMNS if c != AC_COLUMN]
    complete = drop_incomplete(snapshots, others)
    cols = [impute_and_rebase(F.col(AC_COLUMN)).alias(AC_COLUMN)] + [F.col(c) for c in others]
    key = [F.col("parcelid"), F.col("snapshot_year")] if keep_key else []
    return complete.select(*keep, *key, *cols)


def unlabelled_rows(snapshots: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rows that lack only the label to be prepared rows, prepared likewise: ``keep``, then the features."""
    features = [c for c in PREPARED_COLUMNS if c not in (AC_COLUMN, LABEL)]
    rows = drop_incomplete(snapshots, features).where(~present_in(snapshots, LABEL))
    return rows.select(*keep, impute_and_rebase(F.col(AC_COLUMN)).alias(AC_COLUMN), *features)


def split_by_snapshot(
    prepared: DataFrame, train_year: int = TRAIN_YEAR, test_year: int = TEST_YEAR
) -> tuple[DataFrame, DataFrame]:
    """Out-of-time holdout: rows of ``train_year`` train, rows of ``test_year`` test."""
    year = F.col("snapshot_year")
    return prepared.where(year == train_year), prepared.where(year == test_year)


__all__ = ["LABEL", "drop_incomplete", "prepared_rows", "split_by_snapshot", "unlabelled_rows", "with_ac_code"]
