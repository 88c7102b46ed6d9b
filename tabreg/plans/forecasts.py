"""Jobs that estimate something for every parcel of the 2017 snapshot from what 2016 tells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.encoding import impute_and_rebase, one_hot_vocabulary
from tabreg.functions.values import present_in
from tabreg.operators.linear import fit_ridge
from tabreg.operators.neighbours import nearest_points
from tabreg.operators.prepare import TEST_YEAR, TRAIN_YEAR, drop_incomplete
from tabreg.schema import AC_COLUMN, AC_DEPTH, COUNTY_COLUMN, LABEL, NEURAL_CONTINUOUS
from tabreg.session import ensure_checkpoint_dir, work_dir
from tabreg.sources.tables import parcel_sales, parcel_snapshots

# Attributes the log-error model uses besides the air-conditioning code: the neural preset's, less
# the lot size, which many sold flats lack.
FORECAST_ATTRIBUTES = [COUNTY_COLUMN, *[c for c in NEURAL_CONTINUOUS if c != "lotsizesquarefeet"]]
NEIGHBOURS = 10


def _standardised(pairs: DataFrame, size: int) -> tuple[Column, float | None]:
    """``features`` less their means, in standard deviations (0 for a constant one), and the mean label."""
    x = [F.get("features", i) for i in range(size)]
    stats = pairs.agg(
        F.avg("label"), *[f(c) for c in x for f in (F.avg, F.stddev_pop, F.min, F.max)]
    ).first()
    scaled = []
    for i, c in enumerate(x):
        mean, deviation, least, most = stats[1 + 4 * i:5 + 4 * i]
        scaled.append(F.lit(0.0) if least == most else (c - F.lit(mean)) / F.lit(deviation))
    return F.array(*scaled), stats[0]


def logerror_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast the automated estimate's log error for every complete parcel row of 2017.

    A ridge regression on standardised attributes, fitted on the 2016 sale labels joined with their
    parcels' 2016 rows. Its mean absolute error on the 2017 labels is written to ``out_dir`` (``errors``),
    beside that of always forecasting the mean label of 2016. Without labels the forecast is null.
    """
    out_dir = out_dir or work_dir(spark, "logerror-forecast", tables_dir)
    ensure_checkpoint_dir(spark)
    code = one_hot_vocabulary(impute_and_rebase(F.col(AC_COLUMN)), range(AC_DEPTH))
    others = F.array(*[F.col(c).cast("double") for c in FORECAST_ATTRIBUTES])
    rows = drop_incomplete(parcel_snapshots(spark, tables_dir), FORECAST_ATTRIBUTES).select(
        "parcelid", "snapshot_year", F.concat(code, others).alias("features")
    )
    sales = parcel_sales(spark, tables_dir).select("parcelid", "file_year", F.col("logerror").alias("label"))

    names = [*[f"{AC_COLUMN}_{i}" for i in range(AC_DEPTH)], *FORECAST_ATTRIBUTES]
    pairs = sales.where(F.col("file_year") == TRAIN_YEAR).join(
        rows.where(F.col("snapshot_year") == TRAIN_YEAR), "parcelid"
    ).select("features", "label").checkpoint()
    scaled, mean = _standardised(pairs, len(names))
    forecast = F.lit(None).cast("double")
    if mean is not None:
        model = fit_ridge(pairs.select(scaled.alias("features"), (F.col("label") - mean).alias("label")), names)
        forecast = F.lit(mean) + model.predict(scaled)
    forecasts = rows.where(F.col("snapshot_year") == TEST_YEAR).select("parcelid", forecast.alias("forecast"))

    sales.where(F.col("file_year") == TEST_YEAR).join(forecasts, "parcelid").agg(
        F.count("*").alias("labels"),
        F.avg(F.abs(F.col("label") - F.col("forecast"))).alias("mean_abs_error"),
        F.avg(F.abs(F.col("label") - F.lit(mean).cast("double"))).alias("mean_abs_error_of_mean"),
    ).write.mode("overwrite").parquet(f"{out_dir}/errors")
    return forecasts


def neighbour_price_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate every 2017 parcel's assessed value as the mean 2016 value of its ten nearest other parcels.

    The yardstick for price models. A parcel's place and value in a year are the largest present values
    among its rows; parcels lacking any are left out of that year. ``reach`` is the distance to the
    farthest neighbour used.
    """
    snapshots = parcel_snapshots(spark, tables_dir)
    wanted = {"longitude": "x", "latitude": "y", LABEL: "value"}
    parcels = (
        snapshots.where(F.col("snapshot_year").isin(TRAIN_YEAR, TEST_YEAR))
        .groupBy(F.col("parcelid").alias("id"), "snapshot_year")
        .agg(*[F.max(F.when(present_in(snapshots, c), F.col(c))).alias(name) for c, name in wanted.items()])
        .dropna(subset=list(wanted.values()))
    )
    known = parcels.where(F.col("snapshot_year") == TRAIN_YEAR).select("id", "x", "y", "value")
    asked = parcels.where(F.col("snapshot_year") == TEST_YEAR).select("id", "x", "y", "value")
    # One more than needed, since a parcel may find itself.
    near = nearest_points(asked, known, NEIGHBOURS + 1)
    own = F.slice(F.filter("near", lambda p: p["id"] != F.col("id")), 1, NEIGHBOURS)
    total = F.aggregate("own", F.lit(0.0), lambda s, p: s + p["value"])
    some = F.size("own") > 0
    return asked.join(near, ["x", "y"], "left").withColumn("own", own).select(
        F.col("id").alias("parcelid"),
        F.when(some, total / F.size("own")).alias("predict"),
        F.col("value").alias("fact"),
        F.when(some, F.sqrt(F.element_at("own", -1)["distance2"])).alias("reach"),
    )


NEIGHBOUR_PRICE_SQL = """
WITH present AS (
    SELECT parcelid, snapshot_year, max(latitude) FILTER (WHERE latitude::VARCHAR <> 'nan') AS y,
           max(longitude) FILTER (WHERE longitude::VARCHAR <> 'nan') AS x,
           max(taxvaluedollarcnt) FILTER (WHERE taxvaluedollarcnt::VARCHAR <> 'nan') AS value
    FROM parcel_snapshots GROUP BY ALL
), parcels AS (
    SELECT * FROM present WHERE x IS NOT NULL AND y IS NOT NULL AND value IS NOT NULL
), ranked AS (
    SELECT q.parcelid, p.value, sqrt((p.x - q.x) ** 2 + (p.y - q.y) ** 2) AS distance,
           row_number() OVER (PARTITION BY q.parcelid ORDER BY (p.x - q.x) ** 2 + (p.y - q.y) ** 2, p.parcelid) AS nth
    FROM parcels q JOIN parcels p ON p.parcelid <> q.parcelid
    WHERE q.snapshot_year = 2017 AND p.snapshot_year = 2016
)
SELECT q.parcelid, avg(r.value) AS predict, any_value(q.value) AS fact, max(r.distance) AS reach
FROM parcels q LEFT JOIN ranked r ON r.parcelid = q.parcelid AND r.nth <= 10
WHERE q.snapshot_year = 2017 GROUP BY q.parcelid
"""
