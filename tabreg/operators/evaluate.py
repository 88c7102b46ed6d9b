"""Evaluating predictions: error columns, regression metrics, error summaries, curves and trims.

Metrics are single grouped aggregations with map-side partial aggregation. Quartiles and curves
need exact ranks; those come from ``ranking.rank_within``, which stays balanced when one run holds
most of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.functions.errors import abs_error, rel_error
from tabreg.functions.values import is_present
from tabreg.operators.ranking import join_on_keys, quantiles_at_ranks, rank_within

TRIM_KEEP_PERCENT = 99
QUARTILES = (0.25, 0.5, 0.75)


def with_errors(df: DataFrame, predict: str = "predict", fact: str = "fact") -> DataFrame:
    """Add ``abs_error`` and ``rel_error`` (see ``functions.errors``)."""
    p, f = F.col(predict), F.col(fact)
    return df.withColumn("abs_error", abs_error(p, f)).withColumn("rel_error", rel_error(p, f))


def kept_rows(n: Column, keep_percent: int = TRIM_KEEP_PERCENT) -> Column:
    """``floor(n · keep_percent / 100)`` in exact integer arithmetic."""
    return F.floor(n * F.lit(keep_percent) / F.lit(100)).cast("bigint")


def regression_metrics(
    df: DataFrame, by: Sequence[str], predict: str = "predict", fact: str = "fact"
) -> DataFrame:
    """Per group, over rows with both values present: n, mse, rmse, explained variance both ways.

    ``explained_variance = mean((predict − mean(fact))²)`` and the swapped form
    ``mean((fact − mean(predict))²)``, both in squared units; with n = 0 all four are NULL.
    """
    ok = is_present(F.col(predict)) & is_present(F.col(fact))
    p = F.when(ok, F.col(predict))
    y = F.when(ok, F.col(fact))
    return df.groupBy(*by).agg(
        F.count_if(ok).alias("n"),
        F.avg(F.pow(p - y, 2)).alias("mse"),
        F.sqrt(F.avg(F.pow(p - y, 2))).alias("rmse"),
        (F.var_pop(p) + F.pow(F.avg(p) - F.avg(y), 2)).alias("explained_variance"),
        (F.var_pop(y) + F.pow(F.avg(y) - F.avg(p), 2)).alias("explained_variance_swapped"),
    )


def ranked_errors(errors: DataFrame, by: Sequence[str], value: str = "rel_error",
                  tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Exact ascending ranks of ``value`` within each group (NaN last): adds ``position``."""
    return rank_within(errors, by, value, tiebreak=tiebreak)


def value_summary(
    values: DataFrame,
    by: Sequence[str],
    value: str,
    ranked: DataFrame | None = None,
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75, max of the non-NaN values of each group.

    Quartiles are interpolated at ``(count − 1)·q`` from exact ranks. ``ranked`` may pass ranks
    already computed over the same rows (NaN rows sort last, so positions ``0 .. count − 1`` are
    the counted values).
    """
    by = list(by)
    v = F.col(value)
    counted = F.when(~F.isnan(v), v)
    basic = values.groupBy(*by).agg(
        F.count(counted).alias("count"),
        F.avg(counted).alias("mean"),
        F.stddev_samp(counted).alias("std"),
        F.min(counted).alias("min"),
        F.max(counted).alias("max"),
    )
    if ranked is None:
        ranked = rank_within(values.where(v.isNotNull()), by, value, tiebreak=tiebreak)
    qs = quantiles_at_ranks(ranked, basic, by, value, QUARTILES)
    out = join_on_keys(basic, qs, by, "left")
    return out.select(
        *by,
        F.col("count").cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        F.col("q0").alias("q25"),
        F.col("q1").alias("q50"),
        F.col("q2").alias("q75"),
        "max",
    )


def trim_curve(
    ranked: DataFrame, values: DataFrame, by: Sequence[str], keep_percent: int = TRIM_KEEP_PERCENT
) -> DataFrame:
    """Rows of the quantile curve that the trim keeps: positions below ``floor(n·keep/100)``.

    ``values`` are the unranked rows (counted for ``n`` without re-running the ranking). NaN rows
    count in ``n`` and sort last, so they can be kept and equal errors can be cut.
    """
    by = list(by)
    sizes = values.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    joined = join_on_keys(ranked, sizes, by)
    return joined.where(F.col("position") < kept_rows(F.col("_n"), keep_percent)).drop("_n")


def trim_stats(
    ranked: DataFrame, values: DataFrame, by: Sequence[str], value: str = "rel_error",
    keep_percent: int = TRIM_KEEP_PERCENT,
) -> DataFrame:
    """Per group: n, kept, nan_rows and cut_value, the value at position ``kept − 1``.

    ``values`` are the unranked rows, counted for ``n`` and ``nan_rows``.
    """
    by = list(by)
    v = F.col(value)
    sizes = values.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.isnan(v)).alias("nan_rows")
    ).withColumn("kept", kept_rows(F.col("n"), keep_percent))
    cut = join_on_keys(ranked, sizes.select(*by, "kept"), by).where(
        F.col("position") == F.col("kept") - 1
    ).select(*by, v.alias("cut_value"))
    out = join_on_keys(sizes, cut, by, "left")
    return out.select(
        *by,
        F.col("n").cast("bigint").alias("n"),
        F.col("kept").cast("bigint").alias("kept"),
        F.col("nan_rows").cast("bigint").alias("nan_rows"),
        "cut_value",
    )


def approx_quantiles(
    values: DataFrame, by: Sequence[str], value: str, qs: Sequence[float], accuracy: int
) -> DataFrame:
    """One-pass approximate quantiles of the present values of each group.

    Uses Spark's mergeable quantile sketch (rank error at most count/accuracy), aggregated
    partially on every task, so hot groups cost no extra memory or time.
    Output: group columns, ``count`` and ``qv`` (an array, one value per ``q``).
    """
    v = F.col(value)
    ok = values.where(is_present(v))
    return ok.groupBy(*by).agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx(v, list(qs), accuracy).alias("qv"),
    )
