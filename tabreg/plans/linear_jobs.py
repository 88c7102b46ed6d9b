"""The linear jobs over raw snapshot records: exact, ridge and descent fits, and their reports.

Records come straight from the text lines (``snapshot_lines``): non-blank lines of exactly 58
CSV fields that are not headers. Features are the linear preset's 13 attributes and the label is
the assessed value; a record missing any of them is dropped. Sampling and splitting use keyed
hashes of the record's parcel id, so results never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.hashing import in_sample, split_label
from tabreg.functions.values import parse_decimal, trim_ws
from tabreg.operators import linear
from tabreg.schema import LINEAR_FEATURES, SNAPSHOT_NAMES
from tabreg.sources.snapshot_text import field, labeled_points, snapshot_records
from tabreg.sources.tables import snapshot_lines

TRAIN_FILES = "properties_2016"
TEST_FILES = "properties_2017"
COUNTY_POSITION = SNAPSHOT_NAMES.index("fips")
ZIP_POSITION = SNAPSHOT_NAMES.index("regionidzip")


def complete_points(spark: SparkSession, tables_dir: str, *extra) -> DataFrame:
    """Complete records as labelled points, with the trimmed parcel id ``k``."""
    records = snapshot_records(snapshot_lines(spark, tables_dir))
    return labeled_points(records, [trim_ws(field(0)).alias("k"), *extra])


def sampled_split_points(spark: SparkSession, tables_dir: str, fraction: float = 0.1) -> DataFrame:
    """The linear job's input: a keyed 10% sample of records, split 80/20 by a keyed hash."""
    points = complete_points(spark, tables_dir)
    return points.where(in_sample(F.col("k"), fraction)).withColumn(
        "split", split_label(F.col("k"))
    )


def _weights_rows(spark: SparkSession, model: linear.LinearModel, with_n: bool) -> DataFrame:
    rows = [
        (name, i, float(w), model.n) for i, (name, w) in enumerate(zip(LINEAR_FEATURES, model.weights))
    ]
    df = spark.createDataFrame(rows, "feature string, position int, weight double, n bigint")
    return df if with_n else df.drop("n")


def linear_exact_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares weights (no intercept) of the 13 features over every complete record."""
    model = linear.fit_least_squares(complete_points(spark, tables_dir), LINEAR_FEATURES)
    return _weights_rows(spark, model, with_n=True)


def ridge_exact_weights(spark: SparkSession, tables_dir: str, l2: float = linear.RIDGE_L2) -> DataFrame:
    """Ridge weights solving ``(XᵀX/n + l2·I) w = Xᵀy/n`` over every complete record."""
    model = linear.fit_ridge(complete_points(spark, tables_dir), LINEAR_FEATURES, l2)
    return _weights_rows(spark, model, with_n=False)


def linear_sgd_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The descent's weights after every iteration (up to 200) over every complete record."""
    _, trace = linear.fit_descent(complete_points(spark, tables_dir), LINEAR_FEATURES)
    rows = [
        (name, i, float(w[i]), t)
        for t, w in enumerate(trace, start=1)
        for i, name in enumerate(LINEAR_FEATURES)
    ]
    return spark.createDataFrame(
        rows, "feature string, position int, weight double, iteration int"
    )


def ridge_sgd_weights(spark: SparkSession, tables_dir: str, l2: float = linear.RIDGE_L2) -> DataFrame:
    """Final weights of the ridge descent (step 1, L2 0.01, up to 200 iterations)."""
    model, trace = linear.fit_descent(complete_points(spark, tables_dir), LINEAR_FEATURES, l2=l2)
    rows = [
        (name, i, float(model.weights[i]), len(trace)) for i, name in enumerate(LINEAR_FEATURES)
    ]
    return spark.createDataFrame(rows, "feature string, position int, weight double, iterations int")


def _scored(points: DataFrame, model: linear.LinearModel) -> DataFrame:
    return points.withColumn("predict", model.predict("features")).withColumnRenamed(
        "label", "fact"
    )


def linear_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sampled record's prediction and true value, fitted on the train side."""
    points = sampled_split_points(spark, tables_dir)
    model = linear.fit_least_squares(points.where(F.col("split") == "train"), LINEAR_FEATURES)
    return _scored(points, model).select("file_name", "line_no", "split", "predict", "fact")


def linear_price_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The linear job: keyed sample, 80/20 split, exact fit on train, RMSE and explained variance."""
    points = sampled_split_points(spark, tables_dir)
    model = linear.fit_least_squares(points.where(F.col("split") == "train"), LINEAR_FEATURES)
    return linear.regression_report(_scored(points, model))


def linear_price_regression_sgd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The linear job with the 200-step descent in place of the exact fit."""
    points = sampled_split_points(spark, tables_dir)
    model, trace = linear.fit_descent(points.where(F.col("split") == "train"), LINEAR_FEATURES)
    report = linear.regression_report(_scored(points, model))
    return report.withColumn("iterations", F.lit(len(trace)).cast("int"))


def out_of_time_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on every 2016 record, measure on every 2017 record: an out-of-time holdout."""
    points = complete_points(spark, tables_dir)
    split = (
        F.when(F.col("file_name").contains(TRAIN_FILES), F.lit("train"))
        .when(F.col("file_name").contains(TEST_FILES), F.lit("test"))
    )
    points = points.withColumn("split", split).where(F.col("split").isNotNull())
    model = linear.fit_least_squares(points.where(F.col("split") == "train"), LINEAR_FEATURES)
    return linear.regression_report(_scored(points, model))


def linear_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One least-squares fit per county (``fips``), solved per group on the executors."""
    fips = parse_decimal(field(COUNTY_POSITION)).try_cast("int").alias("fips")
    points = complete_points(spark, tables_dir, fips).where(F.col("fips").isNotNull())
    fits = linear.fit_by_group(points, LINEAR_FEATURES, ["fips"])
    return fits.select("feature", "position", "weight", "fips", "n")


def rmse_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on 2016 records; the 2017 error per zip code (missing zips form one group)."""
    zip_code = parse_decimal(field(ZIP_POSITION)).try_cast("int").alias("regionidzip")
    points = complete_points(spark, tables_dir, zip_code)
    model = linear.fit_least_squares(
        points.where(F.col("file_name").contains(TRAIN_FILES)), LINEAR_FEATURES
    )
    test = points.where(F.col("file_name").contains(TEST_FILES))
    err = model.predict("features") - F.col("label")
    return test.groupBy("regionidzip").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("mean_error"),
    )


def linear_attribute_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each attribute is worth: the error of the 2016 model fitted without it, per year.

    A year without complete records has a null error.
    """
    points = complete_points(spark, tables_dir)
    is_train, is_test = (F.col("file_name").contains(name) for name in (TRAIN_FILES, TEST_FILES))
    models = linear.fit_without_each(points.where(is_train), LINEAR_FEATURES)
    squares = F.array(*[F.pow(m.predict("features") - F.col("label"), 2) for m in models.values()])
    errors = points.select(is_train.alias("train"), is_test.alias("test"), F.posexplode(squares).alias("model", "square"))
    by_model = errors.groupBy("model").agg(
        F.sqrt(F.avg(F.when(F.col("train"), F.col("square")))).alias("rmse_2016"),
        F.sqrt(F.avg(F.when(F.col("test"), F.col("square")))).alias("rmse_2017"),
    )
    names = spark.createDataFrame(list(enumerate(models)), "model int, left_out string")
    return names.join(by_model, "model", "left").select("left_out", "rmse_2016", "rmse_2017")
