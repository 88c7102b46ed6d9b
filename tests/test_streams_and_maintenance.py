"""Streaming restarts, approximate profiles, the current-parcels merge and the preview."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest

from tabreg.operators import snapshots
from tabreg.plans import parcels, results
from tabreg.streaming import jobs as streaming

SALES_SCHEMA = "parcelid long, logerror double, transactiondate date, file_year int, loaded_at timestamp"


def _sale(pid, err, day, arrived_days_later, year=2016):
    """A made-up sale label for the tests."""
    d = dt.date(2016, 1, 1) + dt.timedelta(days=day)
    return (pid, err, d, year, dt.datetime.combine(d, dt.time(12)) + dt.timedelta(days=arrived_days_later))


def _write_batch(spark, folder, name, rows):
    spark.createDataFrame(rows, SALES_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_dedup_stream_resumes_without_loss_or_repeats(spark, scratch):
    source = os.path.join(scratch, "in")
    out = os.path.join(scratch, "out")
    first = [_sale(1, 0.1, 0, 2), _sale(2, 0.2, 1, 3), _sale(2, 0.2, 1, 3)]
    _write_batch(spark, source, "a", first)
    got1 = streaming.dedup_sales_stream(spark, source, out).count()
    assert got1 == 2
    # After a stop: a late repeat of an earlier row, a new row, and a same-parcel different row.
    second = [_sale(1, 0.1, 0, 2), _sale(3, 0.3, 5, 1), _sale(2, 0.25, 1, 40)]
    _write_batch(spark, source, "b", second)
    table = streaming.dedup_sales_stream(spark, source, out).toPandas()
    assert len(table) == 4
    assert not table.duplicated().any()
    # A rerun with nothing new changes nothing.
    assert streaming.dedup_sales_stream(spark, source, out).count() == 4


def test_daily_counts_stream_counts_late_rows_apart(spark, scratch):
    source = os.path.join(scratch, "in")
    out = os.path.join(scratch, "out")
    _write_batch(spark, source, "a", [_sale(1, 0.1, 0, 2), _sale(2, 0.3, 0, 10)])
    streaming.daily_counts_stream(spark, source, out)
    # Day 0's deadline is the start of day 31; 30.5 days later is still on time, 31 days is late.
    _write_batch(spark, source, "b", [_sale(3, 0.5, 0, 30), _sale(4, 9.0, 0, 31), _sale(5, 1.0, 40, 0)])
    days = {r.transactiondate: r for r in streaming.daily_counts_stream(spark, source, out).collect()}
    d0 = days[dt.date(2016, 1, 1)]
    assert (d0.sales, d0.late) == (3, 1)
    assert d0.mean_logerror == pytest.approx(0.3)
    assert d0.closed is True
    d40 = days[dt.date(2016, 2, 10)]
    assert (d40.sales, d40.late, d40.closed) == (1, 0, False)
    closed = spark.read.parquet(os.path.join(out, "closed_days")).collect()
    assert [(r.transactiondate, r.sales) for r in closed] == [(dt.date(2016, 1, 1), 3)]


def test_scoring_stream_resumes(spark, scratch):
    from tabreg.operators.linear import LinearModel

    cols = ", ".join(f"{c} double" for c in streaming.SCORE_FEATURES)
    schema = f"parcelid long, snapshot_year int, {cols}, taxvaluedollarcnt double"
    source = os.path.join(scratch, "in")
    out = os.path.join(scratch, "out")

    def row(pid, year, v):
        return (pid, year, 1.0, 2.0, 3.0, 4.0, 5.0, v)

    spark.createDataFrame([row(1, 2017, 10.0), row(2, 2016, 11.0)], schema).write.parquet(f"{source}/a")
    model = LinearModel(tuple(streaming.SCORE_FEATURES), (1.0, 0.0, 0.0, 0.0, 1.0))
    assert streaming.score_snapshots_stream(spark, model, source, out, 2017).count() == 1
    spark.createDataFrame([row(3, 2017, float("nan")), row(4, 2017, 12.0)], schema).write.parquet(f"{source}/b")
    got = streaming.score_snapshots_stream(spark, model, source, out, 2017).toPandas()
    assert sorted(got.parcelid) == [1, 4]
    assert (got.predict == 6.0).all()


def test_run_metrics_stream_counts_files_without_valid_rows(spark, scratch):
    source = os.path.join(scratch, "in")
    out = os.path.join(scratch, "out")
    schema = "file_name string, predict double, fact double"
    # Made-up prediction lines for the test.
    spark.createDataFrame([("a.csv", 1.0, 2.0), ("b.csv", float("nan"), 1.0)], schema).write.parquet(f"{source}/1")
    streaming.run_metrics_stream(spark, source, out)
    spark.createDataFrame([("a.csv", 4.0, 2.0), ("b.csv", 1.0, None)], schema).write.parquet(f"{source}/2")
    got = {r.file_name: r for r in streaming.run_metrics_stream(spark, source, out).collect()}
    assert got["a.csv"].n == 2 and got["a.csv"].mse == pytest.approx(2.5)
    assert got["b.csv"].n == 0 and got["b.csv"].mse is None and got["b.csv"].rmse is None


def _rank_ok(values, value, q, slack):
    values = np.sort(np.asarray(values))
    n = len(values)
    target = math.ceil(q * n)
    lo = np.searchsorted(values, value, side="left") + 1
    hi = np.searchsorted(values, value, side="right")
    return lo <= hi and (abs(lo - target) <= slack * n + 1 or abs(hi - target) <= slack * n + 1
                         or lo <= target <= hi)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_error_quantiles_within_rank_error(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    runs = pd.read_parquet(f"{tables_dir}/prediction_runs.parquet")
    rel = np.where(
        runs.fact.isna() | runs.predict.isna(), np.nan,
        np.where(runs.fact == 0, np.where(runs.predict == 0, np.nan, np.inf),
                 (runs.predict - runs.fact).abs() / runs.fact.where(runs.fact != 0, 1.0)),
    )
    runs = runs.assign(rel=rel)
    got = results.approx_error_quantiles(spark, tables_dir).collect()
    assert got
    for r in got:
        vals = runs.rel[(runs.file_name == r.file_name) & ~np.isnan(runs.rel)].to_numpy()
        assert r["count"] == len(vals)
        assert _rank_ok(vals, r.value, r.q, 0.001)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_quartiles_and_distinct(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    snaps = pd.read_parquet(f"{tables_dir}/parcel_snapshots.parquet")
    for r in parcels.approx_feature_quartiles(spark, tables_dir).collect():
        col = snaps.loc[snaps.snapshot_year == r.snapshot_year, r.column_name].astype(float)
        vals = col[~col.isna()].to_numpy()
        assert r["count"] == len(vals)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals, v, q, 0.01)
    exact = snaps.groupby(snaps.regionidzip.astype("float"), dropna=False).parcelid.nunique()
    got = {r.regionidzip: r.parcels for r in parcels.approx_distinct_parcels_by_zip(spark, tables_dir).collect()}
    assert len(got) == len(exact)
    for z, n in exact.items():
        key = None if pd.isna(z) else int(z)
        assert abs(got[key] - n) <= 0.05 * n


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_current_parcels_merge(spark, request, tables, scratch):
    tables_dir = request.getfixturevalue(tables)
    snaps = pd.read_parquet(f"{tables_dir}/parcel_snapshots.parquet")
    got = {r.parcelid: r for r in parcels.parcel_current_upsert(spark, tables_dir, scratch).collect()}
    latest = snaps.groupby("parcelid").snapshot_year.max()
    assert set(got) == set(latest.index)
    for pid, year in latest.items():
        rows = snaps[(snaps.parcelid == pid) & (snaps.snapshot_year == year)]
        distinct = rows.astype(str).drop_duplicates()
        r = got[pid]
        assert r.snapshot_year == year
        assert r.conflict == (len(distinct) > 1)
        if len(distinct) == 1:
            want = rows.iloc[0]
            expected = None if pd.isna(want.regionidzip) else int(want.regionidzip)
            assert r.regionidzip == expected


def test_merging_the_same_year_again_changes_nothing(spark, sf001, scratch):
    snaps = spark.read.parquet(f"{sf001}/parcel_snapshots.parquet")
    once = snapshots.upsert_years(spark, snaps, f"{scratch}/a", ["taxvaluedollarcnt"])
    snapshots.upsert_years(spark, snaps, f"{scratch}/b", ["taxvaluedollarcnt"])
    last_year = snaps.where("snapshot_year = 2017")
    twice = snapshots.upsert_years(spark, last_year, f"{scratch}/b", ["taxvaluedollarcnt"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_preview_is_first_rows_in_key_order(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    snaps = pd.read_parquet(f"{tables_dir}/parcel_snapshots.parquet")
    keys = sorted(zip(snaps.parcelid, snaps.snapshot_year))[:20]
    got = parcels.preview_snapshot_rows(spark, tables_dir).collect()
    assert [(r.parcelid, r.snapshot_year) for r in got] == keys
