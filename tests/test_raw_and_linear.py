"""Raw-text and linear jobs against plain-Python and NumPy versions on whole tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tabreg.operators import linear as lin
from tabreg.plans import linear_jobs
from tests import bruteforce as bf
from tests.compare import norm

TABLES = ["sf001", "odd"]


@pytest.fixture(params=TABLES)
def tables(request):
    return request.getfixturevalue(request.param)


def _xy(points):
    x = np.array([p[3] for p in points], dtype=float)
    y = np.array([p[4] for p in points], dtype=float)
    return x, y


def test_exact_and_ridge_weights_match_numpy(spark, tables):
    x, y = _xy(bf.points(tables))
    exact = {r.position: r.weight for r in linear_jobs.linear_exact_weights(spark, tables).collect()}
    w = bf.lstsq(x, y)
    assert [exact[i] for i in range(13)] == pytest.approx(list(w), rel=1e-6, abs=1e-6)
    n = len(y)
    ridge = {r.position: r.weight for r in linear_jobs.ridge_exact_weights(spark, tables).collect()}
    wr = np.linalg.solve(x.T @ x / n + 0.01 * np.eye(13), x.T @ y / n)
    assert [ridge[i] for i in range(13)] == pytest.approx(list(wr), rel=1e-6)


def test_descent_trace_matches_row_by_row_loop(spark, tables):
    x, y = _xy(bf.points(tables))
    n = len(y)
    w = np.zeros(13)
    want = []
    with np.errstate(all="ignore"):
        for t in range(1, 201):
            g = np.zeros(13)
            for xi, yi in zip(x, y):
                g += (xi @ w - yi) * xi
            new = w - (g / n) / math.sqrt(t)
            want.append(new)
            stop = t >= 2 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1.0)
            w = new
            if stop:
                break
    rows = linear_jobs.linear_sgd_weights(spark, tables).collect()
    got = {(r.iteration, r.position): r.weight for r in rows}
    assert max(r.iteration for r in rows) == len(want)
    for t, wt in enumerate(want, start=1):
        for i in range(13):
            a, b = got[(t, i)], wt[i]
            if math.isfinite(b):
                assert a == pytest.approx(b, rel=1e-6)
            else:
                assert not math.isfinite(a)


def test_linear_job_report_matches_numpy(spark, tables):
    pts = [p for p in bf.points(tables) if bf.unit_hash("sample:16:", p[2]) < 0.1]
    train = [p for p in pts if bf.unit_hash("split:16:", p[2]) < 0.8]
    test = [p for p in pts if bf.unit_hash("split:16:", p[2]) >= 0.8]
    w = bf.lstsq(*_xy(train))
    got = {r.split: r for r in linear_jobs.linear_price_regression(spark, tables).collect()}
    for name, part in (("train", train), ("test", test)):
        assert got[name].n == len(part)
        if part:
            x, y = _xy(part)
            p = x @ w
            assert got[name].rmse == pytest.approx(math.sqrt(np.mean((p - y) ** 2)), rel=1e-6)
            assert got[name].explained_variance == pytest.approx(np.mean((p - y.mean()) ** 2), rel=1e-6)
    preds = linear_jobs.linear_predictions(spark, tables).collect()
    assert len(preds) == len(pts)


def test_out_of_time_and_by_zip(spark, tables):
    pts = bf.points(tables)
    train = [p for p in pts if "properties_2016" in p[0]]
    test = [p for p in pts if "properties_2017" in p[0]]
    w = bf.lstsq(*_xy(train))
    got = {r.split: r for r in linear_jobs.out_of_time_linear(spark, tables).collect()}
    x, y = _xy(test)
    assert got["test"].n == len(test)
    assert got["test"].rmse == pytest.approx(math.sqrt(np.mean((x @ w - y) ** 2)), rel=1e-6)
    zips = {}
    for p in test:
        z = bf.number(p[5][39])
        zips.setdefault(None if z is None else int(z), []).append(p)
    rows = {r.regionidzip: r for r in linear_jobs.rmse_by_zip(spark, tables).collect()}
    assert set(rows) == set(zips)
    for z, part in zips.items():
        xz, yz = _xy(part)
        assert rows[z].n == len(part)
        assert rows[z].mean_error == pytest.approx(float(np.mean(xz @ w - yz)), rel=1e-6, abs=1e-6)


def test_by_county_matches_numpy(spark, tables):
    groups = {}
    for p in bf.points(tables):
        f = bf.number(p[5][17])
        if f is not None:
            groups.setdefault(int(f), []).append(p)
    rows = linear_jobs.linear_by_county(spark, tables).collect()
    for fips, part in groups.items():
        w = bf.lstsq(*_xy(part))
        got = sorted((r.position, r.weight, r.n) for r in rows if r.fips == fips)
        assert [g[2] for g in got] == [len(part)] * 13
        x, y = _xy(part)
        # Predictions agree even where the least-norm weights are not unique to the last digit.
        pred_got = x @ np.array([g[1] for g in got])
        assert pred_got == pytest.approx(x @ w, rel=1e-6, abs=1e-3)


def test_linear_model_helpers(spark):
    model = lin.LinearModel(("a", "b"), (2.0, -1.0))
    df = spark.createDataFrame([([1.0, 3.0],)], "features array<double>")
    assert df.select(model.predict("features")).first()[0] == pytest.approx(-1.0)
