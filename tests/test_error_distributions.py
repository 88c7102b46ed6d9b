"""Log errors to date from stored sketches, and the comparison of prediction runs, against NumPy."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.plans import run_comparison, sales
from tabreg.sources.tables import parcel_sales, prediction_runs


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_quantiles_to_date_are_near_their_ranks(spark, request, tables, scratch):
    folder = request.getfixturevalue(tables)
    rows = parcel_sales(spark, folder).where("NOT isnan(logerror)").toPandas()
    month = rows["loaded_at"].to_numpy().astype("datetime64[M]")
    out = sales.logerror_quantiles_to_date(spark, folder, scratch).collect()
    assert {np.datetime64(r.month, "M") for r in out} == set(month) and len(out) == 5 * len(set(month))
    for r in out:
        until = np.sort(rows["logerror"][month <= np.datetime64(r.month, "M")])
        assert (r.new_sales, r.sales) == ((month == np.datetime64(r.month, "M")).sum(), len(until))
        first, last = np.searchsorted(until, r.value) + 1, np.searchsorted(until, r.value, side="right")
        assert first <= last
        wanted = math.ceil(r.q * len(until))
        assert max(first - wanted, wanted - last, 0) <= 0.01 * len(until) + 1


def test_a_month_loaded_again_replaces_its_sketch(spark, scratch):
    # Invented sales.
    rows = spark.createDataFrame([("2016-01-05", 1.0), ("2016-02-05", 2.0), ("2016-02-06", 3.0)], "day string, logerror double")
    rows = rows.withColumn("loaded_at", F.to_timestamp("day"))
    sales.store_month_sketches(rows, scratch)
    sales.store_month_sketches(rows.where("logerror = 2"), scratch)
    out = sales.quantiles_to_date(spark.read.parquet(scratch)).where("q = 0.95").orderBy("month").collect()
    assert [(r.new_sales, r.sales, r.value) for r in out] == [(1, 1, 1.0), (1, 2, 2.0)]


def test_medians_of_runs(spark, sf001):
    rows = prediction_runs(spark, sf001).toPandas()
    rows = rows[np.isfinite(rows["predict"]) & np.isfinite(rows["fact"]) & (rows["fact"] != 0)]
    errors = {name: (abs(own["predict"] - own["fact"]) / own["fact"]).to_numpy() for name, own in rows.groupby("file_name")}
    errors = {name: own for name, own in errors.items() if len(own) >= run_comparison.LEAST_ERRORS}
    rng = np.random.default_rng(1)
    medians = {name: np.array([np.median(rng.choice(own, len(own))) for _ in range(4000)]) for name, own in errors.items()}
    out = {(r.file_a, r.file_b): r for r in run_comparison.compare_runs(spark, sf001).collect()}
    assert set(out) == set(combinations(sorted(errors), 2))
    for (a, b), r in out.items():
        assert (r.n_a, r.n_b) == (len(errors[a]), len(errors[b]))
        assert np.isclose(r.difference, np.median(errors[a]) - np.median(errors[b]))
        low, high = np.quantile(medians[a] - medians[b], [0.025, 0.975])
        assert max(abs(r.low - low), abs(r.high - high)) <= 0.2 * (high - low)


def test_medians_from_thinned_ranks():
    values = np.sort(np.random.default_rng(2).standard_normal(1_000_000))
    ranks = np.arange(490_000, 510_000, 10)
    found = run_comparison.resampled_medians(len(values), ranks, values[ranks], 20_000, 7)
    assert abs(found.std() / (np.sqrt(np.pi / 2) / 1000) - 1) < 0.05 and abs(found.mean() - np.median(values)) < 1e-4
