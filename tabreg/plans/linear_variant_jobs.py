"""Variants of the linear price model: one that absurd values can't bend, and one with squares and products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators import linear
from tabreg.operators.linear_variants import fit_factorised, fit_huber
from tabreg.plans.linear_jobs import TEST_FILES, TRAIN_FILES, complete_points
from tabreg.schema import LINEAR_FEATURES
from tabreg.session import ensure_checkpoint_dir

# Dollars beyond which an error counts linearly.
HUBER_LIMIT = 100_000.0
# Errors below this, in dollars, are rounding errors of an exact fit.
EXACT = 0.01


def yearly_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``year, label, features`` of the complete 2016 and 2017 records, checkpointed."""
    ensure_checkpoint_dir(spark)
    year = F.when(F.col("file_name").contains(TRAIN_FILES), 2016).when(F.col("file_name").contains(TEST_FILES), 2017)
    points = complete_points(spark, tables_dir).select(year.alias("year"), "label", "features")
    return points.where("year IS NOT NULL").checkpoint()


def errors_by_year(points: DataFrame, predictions: dict[str, Column], trained: bool) -> DataFrame:
    """``model, year, n, rmse, mae`` for each model and both years; without training rows the errors are null."""
    off = [F.struct(F.lit(name).alias("model"), F.abs(p - F.col("label")).alias("r")) for name, p in predictions.items()]
    each = points.select("year", F.explode(F.array(*off)).alias("e")).groupBy("e.model", "year").agg(
        F.count("*").alias("n"), F.sqrt(F.avg(F.pow("e.r", 2))).alias("rmse"), F.avg("e.r").alias("mae")
    )
    every = points.sparkSession.createDataFrame([(name, year) for name in predictions for year in (2016, 2017)], "model string, year int")
    known = [F.when(F.lit(trained), F.col(c)).alias(c) for c in ("rmse", "mae")]
    return every.join(each, ["model", "year"], "left").select("model", "year", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), *known)


def robust_price_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The linear price model fitted on 2016 by squared errors and by Huber's, with its errors in both years."""
    points = yearly_points(spark, tables_dir)
    train = points.where("year = 2016")
    squared = linear.fit_least_squares(train, LINEAR_FEATURES)
    huber = fit_huber(train, LINEAR_FEATURES, HUBER_LIMIT)
    return errors_by_year(points, {"squared": squared.predict(), "huber": huber.predict()}, squared.n > 0)


def quadratic_price_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The linear price model with and without all squares and products of its attributes, fitted on 2016.

    Terms are divided by their root mean square over the 2016 records, so units don't matter.
    """
    points = yearly_points(spark, tables_dir)
    d = len(LINEAR_FEATURES)
    x = [F.get("features", i) for i in range(d)]
    terms = F.array(*x, *[x[i] * x[j] for i in range(d) for j in range(i, d)])
    rows = points.select("year", "label", terms.alias("terms"))
    scales = rows.where("year = 2016").select(F.posexplode("terms").alias("place", "term")).groupBy("place").agg(F.sqrt(F.avg(F.pow("term", 2))).alias("scale"))
    scales = {r.place: r.scale for r in scales.collect() if r.scale > 0}
    predictions = {}
    for name, size in (("linear", d), ("quadratic", d + d * (d + 1) // 2)):
        used = [k for k in range(size) if k in scales]
        scaled = F.array(*[F.get("terms", k) / scales[k] for k in used]).cast("array<double>")
        model = fit_factorised(rows.where("year = 2016").select(scaled.alias("features"), "label"), [str(k) for k in used])
        predictions[name] = model.predict(scaled)
    errors = errors_by_year(rows, predictions, bool(scales))
    return errors.select("model", "year", "n", F.when(F.col("rmse") < EXACT, 0.0).otherwise(F.col("rmse")).alias("rmse"))
