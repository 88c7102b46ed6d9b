"""The jobs on the yearly snapshot files: prepare them, and compare the price models trained on them.

The files come as text lines ``(file_name, line_no, line)``: from a folder of files
(``sources.csv_io.read_text_lines``) or from the table that holds their lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.evaluation import computed_once
from tabreg.functions.values import is_unreadable
from tabreg.operators import linear, mlp
from tabreg.operators.estimators import linear_price_pipeline, neural_price_pipeline
from tabreg.operators.features import fit_vocabulary, neural_features
from tabreg.operators.prepare import TEST_YEAR, TRAIN_YEAR, drop_incomplete, prepared_rows
from tabreg.plans.neural import median_rel_error
from tabreg.schema import (
    AC_COLUMN,
    AC_DEPTH,
    COUNTY_COLUMN,
    LABEL,
    LINEAR_FEATURES,
    N_SNAPSHOT_FIELDS,
    NEURAL_CONTINUOUS,
    PREPARED_COLUMNS,
    SNAPSHOT_NAMES,
)
from tabreg.session import ensure_checkpoint_dir, work_dir
from tabreg.sources.csv_io import read_numeric_shards, read_result_runs, read_text_lines, write_prediction_run
from tabreg.sources.snapshot_text import field, file_year, is_record, parse_lines, typed_records
from tabreg.sources.tables import snapshot_lines


def unusable_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, reason, snapshot_year`` of lines that preparation cannot read in full.

    These are lines with a wrong number of fields, and records with an unreadable number in a prepared
    column. Header lines and blank lines are neither.
    """
    parsed = parse_lines(lines)
    # One small test for all columns instead of thirteen copies of it, which would be too much generated code.
    texts = F.array(*[field(SNAPSHOT_NAMES.index(name)) for name in PREPARED_COLUMNS])
    first = F.array_position(F.transform(texts, is_unreadable), F.lit(True)).cast("int")
    names = F.array(*map(F.lit, PREPARED_COLUMNS))
    unreadable = F.when(first > 0, F.concat(F.lit("unreadable "), F.get(names, first - 1)))
    count = F.concat(F.col("n_fields").cast("string"), F.lit(" fields"))
    reason = F.when(F.col("n_fields") != N_SNAPSHOT_FIELDS, count).when(is_record(), unreadable)
    found = computed_once(parsed.where(~F.col("blank")).select("file_name", "line_no", reason.alias("reason")))
    return found.where(F.col("reason").isNotNull()).withColumn("snapshot_year", file_year())


def write_years(rows: DataFrame, path: str, years: Iterable[int | None]) -> None:
    """Write headerless CSV shards to one folder per year, replacing those of ``years`` and no others.

    A year without rows gets an empty folder. ``rows`` should be checkpointed, as they are read twice.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", "false")
    writer.partitionBy("snapshot_year").csv(path)
    held = {row.snapshot_year for row in rows.select("snapshot_year").distinct().collect()}
    for year in set(years) - held:
        folder = "__HIVE_DEFAULT_PARTITION__" if year is None else year  # Spark's name for a missing value
        rows.drop("snapshot_year").limit(0).write.mode("overwrite").csv(f"{path}/snapshot_year={folder}")


def prepare_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Prepare snapshot lines: complete rows to ``prepared/``, unusable lines to ``quarantine/``.

    Each year has its own folder in both, replaced when a file of the year is prepared again. Returns the
    prepared rows with the file and line that they come from.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    years = [row.year for row in lines.select(file_year().alias("year")).distinct().collect()]
    rows = prepared_rows(typed_records(lines), keep=["file_name", "line_no"])
    rows = rows.withColumn(AC_COLUMN, F.col(AC_COLUMN).cast("double")).checkpoint()
    write_years(rows.select("snapshot_year", *PREPARED_COLUMNS), f"{out_dir}/prepared", years)
    write_years(unusable_lines(lines).checkpoint(), f"{out_dir}/quarantine", years)
    return rows


def _lines(spark: SparkSession, tables_dir: str, files: str | None) -> DataFrame:
    return read_text_lines(spark, files) if files else snapshot_lines(spark, tables_dir)


def prepare_snapshot_files(
    spark: SparkSession, tables_dir: str, files: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Prepare the yearly files: those at the path ``files``, or the lines in the tables folder."""
    out_dir = out_dir or work_dir(spark, "prepared-files", files or tables_dir)
    return prepare_lines(_lines(spark, tables_dir, files), out_dir)


def compare_runs(runs: DataFrame, mean_label: float | None) -> DataFrame:
    """One row on the runs ``linear`` and ``neural``: rows, errors, and the error of predicting ``mean_label``."""
    fact = F.col("fact")
    errors = runs.groupBy("run").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.pow(F.col("predict") - fact, 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.lit(mean_label).cast("double") - fact, 2))).alias("baseline"),
    )
    errors = errors.join(median_rel_error(runs, ["run"]), "run", "left")

    def of(run: str, name: str) -> Column:
        return F.max(F.when(F.col("run") == run, F.col(name)))

    return errors.agg(
        F.coalesce(of("neural", "rows"), F.lit(0)).cast("bigint").alias("test_rows"),
        of("linear", "rmse").alias("linear_rmse"), of("linear", "q50_rel_error").alias("linear_q50"),
        of("neural", "rmse").alias("neural_rmse"), of("neural", "q50_rel_error").alias("neural_q50"),
        of("neural", "baseline").alias("baseline_rmse"),
    )


def price_models_from_files(
    spark: SparkSession, tables_dir: str, files: str | None = None, out_dir: str | None = None,
    config: mlp.MLPConfig = mlp.MLPConfig(),
) -> DataFrame:
    """Train the linear and the neural price model on 2016 and compare them on the same 2017 records.

    The network trains from the prepared shards. Both models' results are stored as result runs under
    ``results/``, and the report is computed from these. Input and output as in ``prepare_snapshot_files``.
    """
    out_dir = out_dir or work_dir(spark, "price-models", files or tables_dir)
    lines = _lines(spark, tables_dir, files)
    prepare_lines(lines, out_dir)

    typed = typed_records(lines)
    linear_rows = drop_incomplete(typed, [*LINEAR_FEATURES, LABEL])
    linear_rows = linear_rows.withColumn("features", F.array(*LINEAR_FEATURES)).withColumn("label", F.col(LABEL))
    linear_model = linear.fit_least_squares(linear_rows.where(F.col("snapshot_year") == TRAIN_YEAR), LINEAR_FEATURES)

    shards = read_numeric_shards(spark, f"{out_dir}/prepared", [*PREPARED_COLUMNS, "snapshot_year"])
    shards = shards.where(F.col("snapshot_year") == TRAIN_YEAR)
    vocab = fit_vocabulary(shards, COUNTY_COLUMN)
    features = neural_features(vocab, strict=False)
    train = shards.select(F.xxhash64(*PREPARED_COLUMNS).alias("row"), features.alias("features"), F.col(LABEL).alias("label"))
    width = AC_DEPTH + len(vocab.values) + len(NEURAL_CONTINUOUS)
    network = mlp.fit_mlp(train, width, config, key="row").model

    test = prepared_rows(linear_rows.where(F.col("snapshot_year") == TEST_YEAR), keep_key=False, keep=["features"])
    results = f"{out_dir}/results"
    fact = F.col(LABEL).alias("fact")
    write_prediction_run(test.select(linear_model.predict("features").alias("predict"), fact), results, "linear")
    write_prediction_run(test.select(network.predict(features).alias("predict"), fact), results, "neural")
    trained = shards.agg(F.count(LABEL).alias("rows"), F.avg(LABEL).alias("mean")).first()
    report = compare_runs(read_result_runs(spark, results), trained.mean)
    counts = F.lit(linear_model.n).cast("bigint"), F.lit(trained.rows).cast("bigint")
    return report.select(counts[0].alias("linear_train_rows"), counts[1].alias("neural_train_rows"), "*")


def value_files_with_saved_models(
    spark: SparkSession, tables_dir: str, files: str | None = None, out_dir: str | None = None, **settings
) -> DataFrame:
    """Value every 2017 record with price models of 2016 that were saved and loaded again.

    Each model is saved under ``out_dir`` as one pipeline together with the preparation of its data, and is applied to
    the text lines of the files. Input as in ``prepare_snapshot_files``; ``settings`` are the network's.
    """
    ensure_checkpoint_dir(spark)
    out_dir = out_dir or work_dir(spark, "saved-price-models", files or tables_dir)
    lines = _lines(spark, tables_dir, files)
    train, valued = (lines.where(file_year() == year) for year in (TRAIN_YEAR, TEST_YEAR))
    for name, pipeline in (("linear", linear_price_pipeline()), ("neural", neural_price_pipeline(**settings))):
        pipeline.fit(train).write().overwrite().save(f"{out_dir}/{name}")
        valued = PipelineModel.read().session(spark.newSession()).load(f"{out_dir}/{name}").transform(valued)
    return valued.select("file_name", "line_no", "linear_predict", "neural_predict")
