"""Structured Streaming jobs over arriving sale labels, snapshots and prediction lines.

Each job reads a folder of parquet files as a stream (new files are new arrivals), keeps its
progress in a checkpoint folder and writes to an exactly-once sink, so a stopped job resumes
without losing or repeating rows. The job functions drain what is available (``availableNow``)
and return the sink table as a DataFrame; calling them again with the same ``out_dir`` resumes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.values import all_present, is_present
from tabreg.operators import linear
from tabreg.session import table_path, work_dir
from tabreg.streaming.common import drain, latest_per_key, read_parquet_stream, upsert_log_writer

SALES_COLUMNS = ["parcelid", "logerror", "transactiondate", "file_year", "loaded_at"]
# Days after a sale's day during which its label is on time (it must arrive before day 31).
ON_TIME_DAYS = 31
SCORE_FEATURES = ["calculatedfinishedsquarefeet", "lotsizesquarefeet", "bathroomcnt", "bedroomcnt", "taxamount"]
SCORE_LABEL = "taxvaluedollarcnt"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep large streaming state (the dedup keys) in RocksDB on local disk, not on the heap.

    Only set when the session has no state-store choice yet.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE)


def dedup_sales_stream(
    spark: SparkSession, source: str, out_dir: str, max_files: int | None = None
) -> DataFrame:
    """Append every distinct sale row (all five columns compared) to ``out_dir/table``.

    A row equal to one already seen is dropped however late it comes (the seen rows are the
    streaming state, kept in RocksDB). The file sink and checkpoint make the output exactly once
    across restarts.
    """
    use_disk_state_store(spark)
    sales = read_parquet_stream(spark, source, max_files).select(*SALES_COLUMNS)
    writer = (
        sales.dropDuplicates(SALES_COLUMNS)
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/table")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .outputMode("append")
    )
    drain(writer)
    return spark.read.parquet(f"{out_dir}/table")


def stream_sales_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest parcel_sales as a stream in arrival order, keeping each distinct row once."""
    out_dir = out_dir or work_dir(spark, "stream-sales-dedup", tables_dir)
    return dedup_sales_stream(spark, table_path(tables_dir, "parcel_sales"), out_dir)


def _closed_days_writer(spark: SparkSession, log: str, closed_root: str, arrival_type):
    """``foreachBatch`` function: upsert the batch's day counts, then emit the days that closed.

    A day closes once arrivals pass its deadline; from then on its on-time count cannot change.
    Each closed day is written once, under the batch that closed it; a replayed batch rewrites
    only its own folders, so nothing is emitted twice.
    """
    write_log = upsert_log_writer(log)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_log(batch, batch_id)
        days = latest_per_key(spark, log, ["transactiondate"])
        latest = days.agg(F.max("last_arrival")).first()[0]
        deadline = F.date_add(F.col("transactiondate"), ON_TIME_DAYS).cast(arrival_type)
        closed = days.where(deadline <= F.lit(latest).cast(arrival_type))
        earlier = _earlier_batches(spark, closed_root, batch_id)
        if earlier is not None:
            closed = closed.join(earlier.select("transactiondate"), "transactiondate", "left_anti")
        closed.write.mode("overwrite").parquet(f"{closed_root}/batch_id={batch_id:012d}")

    return write


def _earlier_batches(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """Rows written under ``root`` by batches before ``batch_id`` (None before the first)."""
    if batch_id == 0:
        return None
    try:
        written = spark.read.parquet(root)
    except AnalysisException:
        return None
    return written.where(F.col("batch_id") < batch_id)


def daily_counts_stream(
    spark: SparkSession, source: str, out_dir: str, max_files: int | None = None
) -> DataFrame:
    """Count sales per transaction day as labels arrive, on-time and late apart.

    A label is on time when it arrives (``loaded_at``) before the start of day 31 after its sale
    day; later labels are counted in ``late`` rather than dropped. Each micro-batch upserts the
    changed days into a log and appends the days that have just closed (their count can no
    longer change) to ``out_dir/closed_days``, each day once. Returns the newest version of
    every day, with ``closed`` true once arrivals have passed the day's deadline.
    """
    sales = read_parquet_stream(spark, source, max_files)
    # The deadline takes the arrival column's own timestamp type, so the comparison does not
    # depend on the session time zone.
    arrival_type = sales.schema["loaded_at"].dataType
    deadline = F.date_add(F.col("transactiondate"), ON_TIME_DAYS).cast(arrival_type)
    on_time = F.col("loaded_at") < deadline
    per_day = sales.groupBy("transactiondate").agg(
        F.count_if(on_time).alias("sales"),
        F.count_if(~on_time).alias("late"),
        F.sum(F.when(on_time, F.col("logerror"))).alias("sum_logerror"),
        F.max("loaded_at").alias("last_arrival"),
    )
    log = f"{out_dir}/daily_log"
    writer = (
        per_day.writeStream.outputMode("update")
        .foreachBatch(_closed_days_writer(spark, log, f"{out_dir}/closed_days", arrival_type))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )
    drain(writer)
    days = latest_per_key(spark, log, ["transactiondate"])
    latest = days.agg(F.max("last_arrival")).first()[0]
    closed_at = F.date_add(F.col("transactiondate"), ON_TIME_DAYS).cast(arrival_type)
    closed = closed_at <= F.lit(latest).cast(arrival_type)
    return days.select(
        "transactiondate",
        F.col("sales").cast("bigint").alias("sales"),
        F.col("late").cast("bigint").alias("late"),
        F.when(F.col("sales") > 0, F.col("sum_logerror") / F.col("sales")).alias("mean_logerror"),
        closed.alias("closed"),
    )


def stream_sales_daily_counts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sales per transaction day from the label stream (30 days' grace), late ones counted apart."""
    out_dir = out_dir or work_dir(spark, "stream-sales-daily", tables_dir)
    days = daily_counts_stream(spark, table_path(tables_dir, "parcel_sales"), out_dir)
    return days.select("transactiondate", "sales", "late", "mean_logerror")


def score_snapshots_stream(
    spark: SparkSession, model: linear.LinearModel, source: str, out_dir: str, year: int,
    max_files: int | None = None,
) -> DataFrame:
    """Score arriving snapshot rows of ``year`` with a fixed linear model; exactly-once sink."""
    rows = read_parquet_stream(spark, source, max_files)
    usable = rows.where((F.col("snapshot_year") == year) & _usable(rows))
    scored = usable.select(
        "parcelid",
        model.predict(F.array(*[F.col(c).cast("double") for c in SCORE_FEATURES])).alias("predict"),
        F.col(SCORE_LABEL).alias("fact"),
    )
    writer = (
        scored.writeStream.format("parquet")
        .option("path", f"{out_dir}/table")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .outputMode("append")
    )
    drain(writer)
    return spark.read.parquet(f"{out_dir}/table")


def _usable(df: DataFrame):
    return all_present(df, [*SCORE_FEATURES, SCORE_LABEL])


def stream_score_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit once on the 2016 snapshot (batch), then score 2017 snapshot rows as they stream in."""
    out_dir = out_dir or work_dir(spark, "stream-score", tables_dir)
    path = table_path(tables_dir, "parcel_snapshots")
    batch = spark.read.parquet(path)
    train = batch.where((F.col("snapshot_year") == 2016) & _usable(batch)).select(
        F.array(*[F.col(c).cast("double") for c in SCORE_FEATURES]).alias("features"),
        F.col(SCORE_LABEL).alias("label"),
    )
    model = linear.fit_least_squares(train, SCORE_FEATURES)
    return score_snapshots_stream(spark, model, path, out_dir, 2017)


def run_metrics_stream(
    spark: SparkSession, source: str, out_dir: str, max_files: int | None = None
) -> DataFrame:
    """Running n, MSE and RMSE per result file as prediction lines arrive (upsert log)."""
    lines = read_parquet_stream(spark, source, max_files)
    ok = is_present(F.col("predict")) & is_present(F.col("fact"))
    err2 = F.pow(F.col("predict") - F.col("fact"), 2)
    per_file = lines.groupBy("file_name").agg(
        F.count_if(ok).alias("n"), F.sum(F.when(ok, err2)).alias("sse")
    )
    log = f"{out_dir}/metrics_log"
    writer = (
        per_file.writeStream.outputMode("update")
        .foreachBatch(upsert_log_writer(log))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )
    drain(writer)
    latest = latest_per_key(spark, log, ["file_name"])
    mse = F.when(F.col("n") > 0, F.col("sse") / F.col("n"))
    return latest.select(
        "file_name", F.col("n").cast("bigint").alias("n"), mse.alias("mse"), F.sqrt(mse).alias("rmse")
    )


def stream_run_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep running error metrics per result file while prediction lines stream in."""
    out_dir = out_dir or work_dir(spark, "stream-run-metrics", tables_dir)
    return run_metrics_stream(spark, table_path(tables_dir, "prediction_runs"), out_dir)
