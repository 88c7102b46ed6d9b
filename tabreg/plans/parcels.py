"""Jobs over the typed parcel snapshots: preparation, encodings, samples, profiles, maintenance.

Every job reads ``parcel_snapshots`` (and, for presets, ``feature_presets``) from a tables folder
and returns a DataFrame; jobs that also write (prepared shards, the current-parcels table) take
an output folder, by default a fresh folder in the session's shared checkpoint area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.encoding import impute_and_rebase, one_hot_fixed
from tabreg.functions.hashing import SAMPLE_SALT, SPLIT_SALT, in_sample, split_label
from tabreg.operators import features as feat
from tabreg.operators import profile, snapshots
from tabreg.operators.prepare import TEST_YEAR, TRAIN_YEAR, prepared_rows, split_by_snapshot
from tabreg.schema import (
    AC_COLUMN,
    AC_DEPTH,
    COUNTY_COLUMN,
    LABEL,
    PREPARED_COLUMNS,
    PROFILED_COLUMNS,
)
from tabreg.session import work_dir
from tabreg.sources.csv_io import read_numeric_shards, write_csv_shards
from tabreg.sources.tables import feature_presets, parcel_snapshots

YEAR = ["snapshot_year"]
# Columns of the current-parcels table besides the key and year.
CURRENT_VALUES = ["taxvaluedollarcnt", "regionidzip"]
PREVIEW_ROWS = 20
DISTINCT_RSD = 0.01
QUARTILE_ACCURACY = 10_000


def impute_ac_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot row with its rebased air-conditioning code (missing → 4)."""
    snaps = parcel_snapshots(spark, tables_dir)
    return snaps.select(
        "parcelid", "snapshot_year", AC_COLUMN, impute_and_rebase(F.col(AC_COLUMN)).alias("ac_code")
    )


def one_hot_ac_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot row's rebased code as 13 indicators; a code outside 0..12 fails the job."""
    snaps = parcel_snapshots(spark, tables_dir)
    code = impute_and_rebase(F.col(AC_COLUMN))
    return snaps.select("parcelid", "snapshot_year", one_hot_fixed(code, AC_DEPTH).alias("ac_onehot"))


def ac_code_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per rebased code and year, and how many of them had their code filled."""
    snaps = parcel_snapshots(spark, tables_dir)
    return (
        snaps.select("snapshot_year", AC_COLUMN, impute_and_rebase(F.col(AC_COLUMN)).alias("ac_code"))
        .groupBy("snapshot_year", "ac_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(AC_COLUMN).isNull()).cast("bigint").alias("filled"),
        )
    )


def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_rows(parcel_snapshots(spark, tables_dir))


def _with_county_slot(rows: DataFrame, prepared: DataFrame) -> tuple[DataFrame, Column]:
    """``rows`` with ``county_slot``, and the county indicators, by the vocabulary of the 2016 rows."""
    train, _ = split_by_snapshot(prepared)
    vocabulary = feat.vocabulary_counts(train, COUNTY_COLUMN)
    return feat.with_observed_slot(rows, vocabulary, COUNTY_COLUMN, "county_slot")


def prepare_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepared rows of both years; 2016 written to ``train/``, 2017 to ``test/`` as CSV shards.

    Each write replaces that folder's earlier content; written rows hold the 13 columns, label
    last, without the key. Returns the prepared rows with ``parcelid`` and ``snapshot_year``.
    """
    prepared = _prepared(spark, tables_dir)
    out_dir = out_dir or work_dir(spark, "prepared", tables_dir)
    train, test = split_by_snapshot(prepared)
    write_csv_shards(train.select(*PREPARED_COLUMNS), f"{out_dir}/train")
    write_csv_shards(test.select(*PREPARED_COLUMNS), f"{out_dir}/test")
    return prepared


def prepared_shards_roundtrip(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write prepared rows as headerless shards and read back every ``*csv`` file of both folders."""
    out_dir = out_dir or work_dir(spark, "prepared-roundtrip", tables_dir)
    prepared = _prepared(spark, tables_dir)
    train, test = split_by_snapshot(prepared)
    write_csv_shards(train.select(*PREPARED_COLUMNS), f"{out_dir}/train")
    write_csv_shards(test.select(*PREPARED_COLUMNS), f"{out_dir}/test")
    back_train = read_numeric_shards(spark, f"{out_dir}/train", PREPARED_COLUMNS)
    back_test = read_numeric_shards(spark, f"{out_dir}/test", PREPARED_COLUMNS)
    return back_train.select(F.lit("train").alias("split"), "*").unionByName(
        back_test.select(F.lit("test").alias("split"), "*")
    )


def fips_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The county vocabulary learned on prepared 2016 rows: slot, fips, rows."""
    train, _ = split_by_snapshot(_prepared(spark, tables_dir))
    return feat.vocabulary_counts(train, COUNTY_COLUMN).select(
        "slot", F.col(COUNTY_COLUMN).cast("int").alias("fips"), F.col("rows").cast("bigint")
    )


def one_hot_fips_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counties of prepared 2017 rows encoded with the 2016 vocabulary (unseen → zeros)."""
    prepared = _prepared(spark, tables_dir)
    test, indicators = _with_county_slot(split_by_snapshot(prepared)[1], prepared)
    return test.select(
        "parcelid",
        F.col(COUNTY_COLUMN).alias("fips"),
        F.col("county_slot").isNotNull().alias("seen"),
        indicators.alias("fips_onehot"),
    )


def expand_code_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The neural preset's feature vectors (codes and counties spliced in place), label apart."""
    prepared = _prepared(spark, tables_dir)
    rows, indicators = _with_county_slot(prepared, prepared)
    encoders = {AC_COLUMN: one_hot_fixed(F.col(AC_COLUMN), AC_DEPTH), COUNTY_COLUMN: indicators}
    # The join moves its key to the front.
    rows = rows.select(*prepared.columns, "county_slot").withColumnRenamed(LABEL, "label")
    expanded = feat.expand_columns(
        rows, encoders, keep=["parcelid", "snapshot_year", "label", "county_slot"]
    )
    return expanded.select("parcelid", "snapshot_year", "features", "label")


def completeness_by_preset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per preset and year: rows, complete rows (every listed column present), their fraction."""
    snaps = parcel_snapshots(spark, tables_dir)
    specs = feat.read_specs(feature_presets(spark, tables_dir))
    names = sorted(specs)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(names):
        aggs.append(F.count_if(feat.spec_complete(snaps, specs[name])).alias(f"c_{i}"))
    totals = snaps.groupBy(*YEAR).agg(*aggs)
    rows = profile.unpivot_aggregates(totals, [*YEAR, "rows"], names, {"complete": "c_{i}"})
    return rows.select(
        F.col("column_name").alias("preset"),
        "snapshot_year",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("complete").cast("bigint").alias("complete"),
        (F.col("complete") / F.col("rows")).alias("complete_fraction"),
    )


def feature_spec_matrix(spark: SparkSession, tables_dir: str, preset: str = "S") -> DataFrame:
    """A preset's feature matrix (single precision): codes one-hot, incomplete rows dropped."""
    snaps = parcel_snapshots(spark, tables_dir)
    spec = feat.read_specs(feature_presets(spark, tables_dir))[preset]
    return feat.assemble_features(
        snaps, spec, element_type="float", keep=["parcelid", "snapshot_year"]
    ).select("parcelid", "snapshot_year", "features")


def missing_rate_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and attribute: how many rows lack a value (NULL, or NaN for doubles)."""
    snaps = parcel_snapshots(spark, tables_dir)
    columns = [c for c in snaps.columns if c not in ("parcelid", "snapshot_year")]
    return profile.missing_rates(snaps, columns, YEAR)


def feature_label_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and numeric attribute: pairs present, Pearson correlation with the label, fill rate."""
    snaps = parcel_snapshots(spark, tables_dir)
    columns = profile.numeric_columns(snaps, exclude=("parcelid", "snapshot_year", LABEL))
    return profile.label_correlations(snaps, columns, LABEL, YEAR)


def feature_summary_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and neural-preset column: count, mean, std, min, exact quartiles, max."""
    snaps = parcel_snapshots(spark, tables_dir)
    return profile.distribution_summary(snaps, PROFILED_COLUMNS, YEAR)


def approx_feature_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and neural-preset column: one-pass sketch quartiles (rank error ≤ 0.0001·count)."""
    snaps = parcel_snapshots(spark, tables_dir)
    return profile.approx_quartiles(snaps, PROFILED_COLUMNS, YEAR, QUARTILE_ACCURACY)


def approx_distinct_parcels_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zip code (NULL is one group), a HyperLogLog++ estimate of its distinct parcels."""
    snaps = parcel_snapshots(spark, tables_dir)
    return snaps.groupBy("regionidzip").agg(
        F.approx_count_distinct("parcelid", rsd=DISTINCT_RSD).cast("double").alias("parcels")
    )


def parcel_year_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels (and their prepared rows) in 2016 only, 2017 only, or both years."""
    return snapshots.year_overlap(_prepared(spark, tables_dir), TRAIN_YEAR, TEST_YEAR)


def duplicate_parcel_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels listed more than once in a year: rows, and how many of them differ."""
    return snapshots.repeated_keys(parcel_snapshots(spark, tables_dir))


def parcel_current_upsert(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all snapshot years into a current-parcels table keyed by parcel (newer year wins)."""
    snaps = parcel_snapshots(spark, tables_dir)
    root = out_dir or work_dir(spark, "current-parcels", tables_dir)
    current = snapshots.upsert_years(spark, snaps, root, CURRENT_VALUES)
    return current.select("parcelid", "snapshot_year", *CURRENT_VALUES, "conflict")


def tax_value_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parcel valued in both years: its 2016 and 2017 assessed values and their change."""
    snaps = parcel_snapshots(spark, tables_dir)
    return snapshots.value_change(snaps, LABEL, TRAIN_YEAR, TEST_YEAR)


def preview_snapshot_rows(spark: SparkSession, tables_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows in key order (a top-k, repeatable from run to run)."""
    snaps = parcel_snapshots(spark, tables_dir)
    return (
        snaps.select("parcelid", "snapshot_year", "regionidzip", "calculatedfinishedsquarefeet", LABEL)
        .orderBy("parcelid", "snapshot_year")
        .limit(n)
    )


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parcel on one side of a keyed 80/20 split, with its row count."""
    snaps = parcel_snapshots(spark, tables_dir)
    per_parcel = snaps.groupBy("parcelid").agg(F.count(F.lit(1)).alias("rows"))
    return per_parcel.select(
        "parcelid", split_label(F.col("parcelid"), 0.8, SPLIT_SALT).alias("split"), "rows"
    )


def sample_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible keyed 10% sample of parcels, each with its row count.

    The sample test is a plain filter on the key, applied before the grouping so that only
    sampled rows are shuffled.
    """
    snaps = parcel_snapshots(spark, tables_dir)
    sampled = snaps.where(in_sample(F.col("parcelid"), 0.1, SAMPLE_SALT))
    return sampled.groupBy("parcelid").agg(F.count(F.lit(1)).alias("rows"))
