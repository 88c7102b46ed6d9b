"""The neural jobs: train the 100-200-100-20 ReLU regressor on prepared 2016 parcels, score 2017.

Inputs are the prepared rows (13 columns) encoded as the neural preset's feature vector:
13 indicators of the rebased air-conditioning code, one indicator per county seen in the 2016
prepared rows (unseen counties give zeros), then the ten continuous attributes. The label is the
assessed value. Training is data-parallel (``operators.mlp``); scoring is a pandas UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators import evaluate, mlp, schedule
from tabreg.operators.features import Vocabulary, fit_vocabulary, neural_features
from tabreg.operators.prepare import TEST_YEAR, prepared_rows, split_by_snapshot, unlabelled_rows
from tabreg.operators.ranking import join_on_keys
from tabreg.operators.sharded_training import fit_on_shards
from tabreg.schema import COUNTY_COLUMN, LABEL
from tabreg.session import ensure_checkpoint_dir, work_dir
from tabreg.sources.csv_io import write_prediction_run
from tabreg.sources.tables import parcel_snapshots

FULL = mlp.MLPConfig()
TRIAL = mlp.MLPConfig(epochs=1, learning_rate=0.0001, batch_size=100)
CONFIGS = {"full": FULL, "trial": TRIAL}


def run_name(config: mlp.MLPConfig) -> str:
    """Result-run name of a configuration, e.g. ``mlp_e10_lr0.0001_b200``."""
    return f"mlp_e{config.epochs}_lr{config.learning_rate:g}_b{config.batch_size}"


def neural_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, int, tuple]:
    """Encoded 2016 (train) and 2017 (test) rows ``(parcelid, fips, features, label)``, d, vocabulary."""
    prepared = prepared_rows(parcel_snapshots(spark, tables_dir))
    train, test = split_by_snapshot(prepared)
    vocab = fit_vocabulary(train, COUNTY_COLUMN)
    feats = neural_features(vocab)

    def encode(df: DataFrame) -> DataFrame:
        return df.select("parcelid", COUNTY_COLUMN, feats.alias("features"), F.col(LABEL).alias("label"))

    d = 13 + len(vocab.values) + 10
    return encode(train), encode(test), d, vocab.values


def train_network(
    spark: SparkSession, tables_dir: str, config: mlp.MLPConfig = FULL
) -> tuple[mlp.TrainingResult, DataFrame]:
    """Train on the 2016 rows; returns the training result and the encoded 2017 rows."""
    train, test, d, vocab = neural_inputs(spark, tables_dir)
    result = mlp.fit_mlp(train, d, config, metadata={"county_vocabulary": list(vocab)})
    return result, test


def _results_root(spark: SparkSession, results_dir: str | None) -> str:
    """The folder of result runs: the given one, or one per Spark application by default."""
    return results_dir or work_dir(spark, "result-runs", spark.sparkContext.applicationId)


def _score_and_store(
    spark: SparkSession, model: mlp.MLPModel, test: DataFrame, name: str, results_dir: str | None,
    keep: str = "parcelid",
) -> DataFrame:
    """Score the test rows, store them as result run ``name`` and return them with column ``keep``.

    The scored rows (three small columns) are checkpointed, so the network scores each row once,
    and what is computed from them stays readable when a later run replaces the stored one.
    """
    ensure_checkpoint_dir(spark)
    scored = test.select(
        keep, model.predict("features").alias("predict"), F.col("label").alias("fact")
    ).checkpoint(eager=True)
    root = _results_root(spark, results_dir)
    write_prediction_run(scored, root, name)
    return scored


def neural_price_regression(
    spark: SparkSession, tables_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Train the full configuration, predict every prepared 2017 parcel, store the result run."""
    result, test = train_network(spark, tables_dir, FULL)
    return _score_and_store(spark, result.model, test, run_name(FULL), results_dir)


def neural_trial_run(spark: SparkSession, tables_dir: str, results_dir: str | None = None) -> DataFrame:
    """The one-epoch trial (batch 100): same network and data, scoring 2017, result stored."""
    result, test = train_network(spark, tables_dir, TRIAL)
    return _score_and_store(spark, result.model, test, run_name(TRIAL), results_dir)


def mlp_fit_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trained network's layers (raw features in, raw prediction out)."""
    result, _ = train_network(spark, tables_dir, FULL)
    return result.model.layers_frame(spark)


def training_loss_by_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per epoch: rows trained on and the row-weighted mean batch loss (label units squared)."""
    result, _ = train_network(spark, tables_dir, FULL)
    return mlp.losses_frame(spark, result.losses)


def model_save_reload(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save the trained model, load it in a new session, and score 2017 with both copies."""
    result, test = train_network(spark, tables_dir, FULL)
    path = model_dir or work_dir(spark, "mlp-model")
    result.model.save(spark, path)
    reloaded = mlp.MLPModel.load(spark.newSession(), path)
    return test.select(
        "parcelid",
        result.model.predict("features").alias("predict_before"),
        reloaded.predict("features").alias("predict_after"),
    )


def mlp_predictions_fixed_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score prepared 2017 rows with the formula-weighted network (a forward-pass check)."""
    _, test, d, _ = neural_inputs(spark, tables_dir)
    model = mlp.formula_network(d)
    return test.select("parcelid", model.predict("features").alias("predict"))


def median_rel_error(scored: DataFrame, by: list[str]) -> DataFrame:
    ok = scored.where(F.col("fact") != 0).select(
        *by, (F.abs(F.col("predict") - F.col("fact")) / F.col("fact")).alias("rel_error")
    )
    return evaluate.value_summary(ok, by, "rel_error").select(*by, F.col("q50").alias("q50_rel_error"))


def neural_config_comparison(
    spark: SparkSession, tables_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Train the full and trial configurations and compare their 2017 RMSE and median error."""
    frames = []
    for name, config in CONFIGS.items():
        result, test = train_network(spark, tables_dir, config)
        scored = _score_and_store(spark, result.model, test, run_name(config), results_dir)
        rows = scored.select(F.lit(name).alias("config"), "predict", "fact")
        frames.append(rows)
    scored_all = frames[0].unionByName(frames[1])
    metrics = scored_all.groupBy("config").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("predict") - F.col("fact"), 2))).alias("rmse"),
    )
    medians = median_rel_error(scored_all, ["config"])
    settings = spark.createDataFrame(
        [(k, c.epochs, c.learning_rate, c.batch_size) for k, c in CONFIGS.items()],
        "config string, epochs int, learning_rate double, batch_size int",
    )
    out = join_on_keys(join_on_keys(settings, metrics, ["config"], "left"), medians, ["config"], "left")
    return out.select(
        "config", "epochs", "learning_rate", "batch_size", F.col("n").cast("bigint").alias("n"),
        "rmse", "q50_rel_error",
    )


def neural_holdout_error_report(
    spark: SparkSession, tables_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Train and score the full job, store its result run, then summarise the run's relative
    errors (as the project does after each run).
    """
    result, test = train_network(spark, tables_dir, FULL)
    scored = _score_and_store(spark, result.model, test, run_name(FULL), results_dir)
    errors = evaluate.with_errors(scored.select(F.lit("holdout").alias("run"), "predict", "fact"))
    summary = evaluate.value_summary(errors, ["run"], "rel_error")
    sizes = errors.groupBy("run").agg(evaluate.kept_rows(F.count(F.lit(1))).alias("kept"))
    out = join_on_keys(summary, sizes, ["run"], "left")
    return out.select("count", "mean", "std", "min", "q25", "q50", "q75", "max", "kept")


def neural_error_by_county(
    spark: SparkSession, tables_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Train the full job on 2016 and summarise its relative error on 2017 per county.

    ``baseline_rmse`` is the error of always predicting the mean value of the 2016 rows.
    """
    result, test = train_network(spark, tables_dir, FULL)
    scored = _score_and_store(spark, result.model, test, run_name(FULL), results_dir, keep=COUNTY_COLUMN)
    train, _ = split_by_snapshot(prepared_rows(parcel_snapshots(spark, tables_dir)))
    by = [COUNTY_COLUMN]
    train_rows = train.groupBy(*by).agg(F.count(F.lit(1)).alias("train_rows"))
    mean_label = F.lit(train.agg(F.avg(LABEL)).first()[0]).cast("double")
    errors = evaluate.with_errors(scored)
    rmse = errors.groupBy(*by).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col("predict") - F.col("fact"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(mean_label - F.col("fact"), 2))).alias("baseline_rmse"),
    )
    summary = evaluate.value_summary(errors, by, "rel_error")
    out = join_on_keys(join_on_keys(rmse, summary, by, "left"), train_rows, by, "left")
    return out.select(
        COUNTY_COLUMN, F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"), "test_rows",
        "mean", "std", "min", "q25", "q50", "q75", "max", "rmse", "baseline_rmse",
    )


def value_unassessed_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the value of every 2017 row that has all features but no assessed value.

    ``parts`` is the sum of the row's structure and land values, where both are known.
    """
    result, _ = train_network(spark, tables_dir, FULL)
    vocab = Vocabulary(COUNTY_COLUMN, tuple(result.model.metadata["county_vocabulary"]))
    parts = F.col("structuretaxvaluedollarcnt") + F.col("landtaxvaluedollarcnt")
    snapshots = parcel_snapshots(spark, tables_dir).where(F.col("snapshot_year") == TEST_YEAR)
    rows = unlabelled_rows(snapshots.withColumn("parts", F.when(~F.isnan(parts), parts)), ["parcelid", "parts"])
    return rows.select("parcelid", result.model.predict(neural_features(vocab)).alias("predict"), "parts")


def minibatch_schedule(spark: SparkSession, tables_dir: str, config: mlp.MLPConfig = FULL) -> DataFrame:
    """Fixed mini-batches of prepared 2016 rows and each epoch's batch order (10 epochs)."""
    prepared = prepared_rows(parcel_snapshots(spark, tables_dir))
    train, _ = split_by_snapshot(prepared)
    # The row identity is the same hash training uses (key, feature vector, label), so this
    # table describes the batches the neural job trains on.
    vocab = fit_vocabulary(train, COUNTY_COLUMN)
    encoded = train.select("parcelid", neural_features(vocab).alias("features"), F.col(LABEL).alias("label"))
    keyed = schedule.with_occurrence(
        schedule.with_row_id(encoded, ["parcelid", "features", "label"]), "parcelid"
    )
    n_shards = schedule.shard_count(train.count(), config.shard_rows)
    batched = schedule.assign_batches(keyed, n_shards, config.batch_size, config.seed)
    table = schedule.schedule_table(batched, config.epochs, config.seed)
    return table.select("parcelid", "occ", "epoch", "shard", "batch", "position")


def neural_training_by_shards(
    spark: SparkSession, tables_dir: str, shards: Sequence[int] = (1, 20), config: mlp.MLPConfig = FULL
) -> DataFrame:
    """Train the neural job with its rows in one shard and in 20, and compare the errors on 2017.

    ``baseline_rmse`` is the error of always predicting the mean value of the 2016 rows.
    """
    train, test, d, _ = neural_inputs(spark, tables_dir)
    totals = train.agg(F.count("*").alias("rows"), F.avg("label").alias("mean")).first()
    ensure_checkpoint_dir(spark)
    # Written once: each training reads them several times.
    train = train.select("features", "label").checkpoint()

    # At the same time: a single shard keeps one core busy, the others are free for the many.
    with ThreadPoolExecutor(max(1, len(shards))) as pool:
        fits = [pool.submit(inheritable_thread_target(spark)(fit_on_shards), train, d, count, config) for count in shards]
    squares = [
        F.struct(F.lit(count).alias("shards"), F.pow(fit.result().predict("features") - F.col("label"), 2).alias("square"))
        for count, fit in zip(shards, fits)
    ]
    errors = test.select(F.pow(F.lit(totals.mean).cast("double") - F.col("label"), 2).alias("baseline"), F.explode(F.array(*squares)).alias("error"))
    by_shards = errors.groupBy("error.shards").agg(
        F.count("*").alias("test_rows"), F.sqrt(F.avg("error.square")).alias("rmse"), F.sqrt(F.avg("baseline")).alias("baseline_rmse")
    )
    every = spark.createDataFrame([(count,) for count in shards], "shards int")
    return every.join(by_shards, "shards", "left").select(
        "shards", F.lit(totals.rows).cast("bigint").alias("train_rows"), F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"),
        "rmse", "baseline_rmse",
    )
