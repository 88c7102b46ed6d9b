"""Each job with a SQL statement of its result is compared with DuckDB on the same tables.

Runs on the sf0.01 tables and on the small odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from tabreg.plans import parcels, parcels_sql, results, results_sql, sales, sales_sql
from tabreg.streaming import jobs as streaming
from tabreg.streaming import jobs_sql as streaming_sql
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck

CASES = [
    (parcels.prepare_snapshots, parcels_sql.PREPARED_ROWS_SQL),
    (parcels.impute_ac_code, parcels_sql.IMPUTED_AC_CODE_SQL),
    (parcels.one_hot_ac_code, parcels_sql.AC_ONE_HOT_SQL),
    (parcels.ac_code_distribution, parcels_sql.AC_CODE_DISTRIBUTION_SQL),
    (parcels.prepared_shards_roundtrip, parcels_sql.PREPARED_SHARDS_SQL),
    (parcels.fips_vocabulary, parcels_sql.COUNTY_VOCABULARY_SQL),
    (parcels.one_hot_fips_observed, parcels_sql.COUNTY_ONE_HOT_SQL),
    (parcels.expand_code_columns, parcels_sql.NEURAL_FEATURES_SQL),
    (parcels.completeness_by_preset, parcels_sql.PRESET_COMPLETENESS_SQL),
    (parcels.feature_spec_matrix, parcels_sql.SPEC_MATRIX_SQL),
    (parcels.missing_rate_by_column, parcels_sql.MISSING_RATE_SQL),
    (parcels.feature_label_correlation, parcels_sql.LABEL_CORRELATION_SQL),
    (parcels.feature_summary_by_year, parcels_sql.FEATURE_SUMMARY_SQL),
    (parcels.parcel_year_overlap, parcels_sql.YEAR_OVERLAP_SQL),
    (parcels.duplicate_parcel_rows, parcels_sql.DUPLICATE_ROWS_SQL),
    (parcels.tax_value_change, parcels_sql.TAX_VALUE_CHANGE_SQL),
    (parcels.split_train_test, parcels_sql.SPLIT_SQL),
    (parcels.sample_parcels, parcels_sql.SAMPLE_SQL),
    (results.prediction_errors, results_sql.PREDICTION_ERRORS_SQL),
    (results.scan_result_runs, results_sql.SCAN_RESULT_RUNS_SQL),
    (results.run_names, results_sql.RUN_NAMES_SQL),
    (results.error_ranks, results_sql.ERROR_RANKS_SQL),
    (results.error_trim_99, results_sql.ERROR_TRIM_SQL),
    (results.regression_metrics_by_run, results_sql.REGRESSION_METRICS_SQL),
    (results.error_report_summary, results_sql.ERROR_REPORT_SUMMARY_SQL),
    (results.error_report_curve, results_sql.ERROR_REPORT_CURVE_SQL),
    (results.error_by_value_band, results_sql.ERROR_BY_VALUE_BAND_SQL),
    (sales.sales_orphans, sales_sql.SALES_ORPHANS_SQL),
    (sales.sales_with_parcels, sales_sql.SALES_WITH_PARCELS_SQL),
    (sales.latest_sale_per_parcel, sales_sql.LATEST_SALE_SQL),
    (sales.logerror_by_zip, sales_sql.LOGERROR_BY_ZIP_SQL),
    (sales.sale_training_rows, sales_sql.SALE_TRAINING_ROWS_SQL),
    (sales.logerror_by_month, sales_sql.LOGERROR_BY_MONTH_SQL),
    (sales.logerror_by_value_band, sales_sql.LOGERROR_BY_VALUE_BAND_SQL),
    (streaming.stream_sales_dedup, streaming_sql.DISTINCT_SALES_SQL),
    (streaming.stream_sales_daily_counts, streaming_sql.DAILY_SALES_SQL),
    (streaming.stream_run_metrics, streaming_sql.RUN_METRICS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    expected = duck_rows(duck(tables_dir), sql)
    actual = spark_rows(job(spark, tables_dir))
    assert_same(actual, expected)
