"""Jobs over prediction result files: errors, ranks, trims, metrics, summaries and curves.

Each ``file_name`` of ``prediction_runs`` is one run (one result file of a model). One run can
hold most of the rows, so nothing here sorts or collects a run inside one task: aggregates are
partial, and ranks come from the range-partitioned ranking operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.errors import run_name, value_band
from tabreg.operators import evaluate
from tabreg.operators.ranking import join_on_keys, quantiles_at_ranks, rank_within
from tabreg.sources.tables import prediction_runs

RUN = ["file_name"]
# Rows that only differ in their values get different tie-break hashes.
ROW_TIEBREAK = ["file_name", "predict", "fact"]
APPROX_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
APPROX_ACCURACY = 10_000


def _errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate.with_errors(prediction_runs(spark, tables_dir))


def _ranked(errors: DataFrame) -> DataFrame:
    return rank_within(
        errors.select("file_name", "predict", "fact", "rel_error"),
        RUN,
        "rel_error",
        tiebreak=ROW_TIEBREAK,
    )


def prediction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute and relative error of every result line (nothing trimmed or clipped)."""
    return _errors(spark, tables_dir).select("file_name", "predict", "fact", "abs_error", "rel_error")


def scan_result_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All result lines as one table, each file's run named from its file name."""
    runs = prediction_runs(spark, tables_dir)
    return runs.select("file_name", run_name(F.col("file_name")).alias("run"), "predict", "fact")


def run_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per result file: its run name and row count."""
    runs = prediction_runs(spark, tables_dir)
    return runs.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows")).select(
        "file_name", run_name(F.col("file_name")).alias("run"), "rows"
    )


def error_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's 0-based rank of relative error within its file, ascending, NaN last."""
    return _ranked(_errors(spark, tables_dir)).select("file_name", "position", "rel_error")


def error_trim_99(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: rows, rows the 99% trim keeps, NaN rows, and the largest kept error."""
    errors = _errors(spark, tables_dir)
    return evaluate.trim_stats(_ranked(errors), errors, RUN)


def regression_metrics_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: n, MSE, RMSE and explained variance in both argument orders."""
    runs = prediction_runs(spark, tables_dir)
    return evaluate.regression_metrics(runs, RUN)


def error_report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, the untrimmed relative error: count, mean, std, min, quartiles, max."""
    errors = _errors(spark, tables_dir)
    summary = evaluate.value_summary(errors, RUN, "rel_error", ranked=_ranked(errors))
    return summary.select(
        "file_name", run_name(F.col("file_name")).alias("run"), "count", "mean", "std", "min",
        "q25", "q50", "q75", "max",
    )


def error_report_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, sorted relative errors with their rank, keeping the smallest 99% of rows."""
    errors = _errors(spark, tables_dir)
    kept = evaluate.trim_curve(_ranked(errors), errors, RUN)
    return kept.select(
        "file_name", run_name(F.col("file_name")).alias("run"), "position", "rel_error"
    )


def error_by_value_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and band of true value: rows, median relative error, mean absolute error."""
    runs = prediction_runs(spark, tables_dir)
    ok = runs.where((F.col("fact") > 0) & ~F.isnan("predict"))
    rows = ok.select(
        "file_name",
        value_band(F.col("fact")).alias("band"),
        "predict",
        "fact",
        (F.abs(F.col("predict") - F.col("fact")) / F.col("fact")).alias("rel_error"),
        F.abs(F.col("predict") - F.col("fact")).alias("abs_error"),
    )
    by = ["file_name", "band"]
    basic = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg("abs_error").alias("mean_abs_error")
    )
    ranked = rank_within(rows.select(*by, "predict", "fact", "rel_error"), by, "rel_error",
                         tiebreak=["file_name", "band", "predict", "fact"])
    median = quantiles_at_ranks(ranked, basic, by, "rel_error", [0.5], count_col="n")
    out = join_on_keys(basic, median, by, "left")
    return out.select(
        "file_name", "band", F.col("n").cast("bigint").alias("n"), F.col("q0").alias("q50"),
        "mean_abs_error",
    )


def approx_error_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, relative-error percentiles from a one-pass sketch (rank error ≤ 0.0001·count)."""
    errors = _errors(spark, tables_dir)
    sketch = evaluate.approx_quantiles(
        errors, RUN, "rel_error", APPROX_QUANTILES, APPROX_ACCURACY
    )
    qs = F.array(*[F.lit(q) for q in APPROX_QUANTILES])
    return sketch.select(
        "file_name",
        F.col("count").cast("bigint").alias("count"),
        F.posexplode(qs).alias("i", "q"),
        "qv",
    ).select("file_name", "q", "count", F.col("qv")[F.col("i")].alias("value"))
