"""Forecasts for every parcel of 2017 against plain calculations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tabreg.operators import neighbours
from tabreg.plans import forecasts
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_neighbour_prices_match_sql(spark, request, tables, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE", 50)
    monkeypatch.setattr(neighbours, "PART", 20)
    tables_dir = request.getfixturevalue(tables)
    expected = duck_rows(duck(tables_dir), forecasts.NEIGHBOUR_PRICE_SQL)
    assert_same(spark_rows(forecasts.neighbour_price_estimate(spark, tables_dir)), expected)


def test_neighbours_of_crowded_and_lonely_places(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE", 8)
    rng = np.random.default_rng(3)
    # A crowded place, a dense cluster, a grid full of ties and a far point.
    xy = [(5, 5)] * 60 + rng.integers(0, 4, (80, 2)).tolist() + [(10 * i, 10 * j) for i in range(8) for j in range(8)] + [(900, 900)]
    points = [(float(x), float(y), i, float(i)) for i, (x, y) in enumerate(xy)]
    asked = [(float(x), float(y)) for x, y in [*set(map(tuple, xy)), (-500, 3), (35, 35), (2000, -7)]]
    found = neighbours.nearest_points(
        spark.createDataFrame(asked, "x double, y double"),
        spark.createDataFrame(points, "x double, y double, id long, value double"), 5,
    )
    got = {(r.x, r.y): [(p.distance2, p.id) for p in r.near] for r in found.collect()}
    assert got == {(x, y): sorted(((px - x) ** 2 + (py - y) ** 2, i) for px, py, i, _ in points)[:5] for x, y in asked}
    none = spark.createDataFrame([], "x double, y double, id long, value double")
    assert neighbours.nearest_points(none, none, 5).count() == 0


def test_a_tile_returns_one_row_per_place_and_only_points_within_reach():
    places = pd.DataFrame({"x": [0.0, 10.0, 50.0], "y": 0.0, "reach2": [np.inf, 4.0, 1.0]})
    points = pd.DataFrame({"px": [3.0, 1.0, 9.0, 12.0], "py": 0.0, "id": [1, 2, 3, 4], "value": [10.0, 20.0, 30.0, 40.0]})
    found = neighbours._search(places, points, 3)
    assert [list(ids) for ids in found["id"]] == [[2, 1, 3], [3, 4], []] and list(found["x"]) == [0, 10, 50]


def test_logerror_forecast_matches_normal_equations(spark, sf001, scratch):
    names = forecasts.FORECAST_ATTRIBUTES
    con = duck(sf001)
    code = ", ".join(f"(coalesce(airconditioningtypeid, 5) - 1 = {i})::DOUBLE" for i in range(13))
    complete = " AND ".join(f"coalesce({c}::VARCHAR, 'nan') <> 'nan'" for c in names)
    con.execute(f"CREATE VIEW complete AS SELECT parcelid, snapshot_year, [{code}, {', '.join(names)}] AS x FROM parcel_snapshots WHERE {complete}")
    labels = "SELECT x, logerror FROM complete JOIN parcel_sales USING (parcelid) WHERE file_year = {0} AND snapshot_year = {0}"
    pairs = con.execute(labels.format(2016)).fetchall()
    x, y = np.array([p[0] for p in pairs], dtype=float), np.array([p[1] for p in pairs])
    scale = np.where(x.max(axis=0) > x.min(axis=0), x.std(axis=0), np.inf)
    z = (x - x.mean(axis=0)) / scale
    w = np.linalg.solve(z.T @ z / len(z) + 0.01 * np.eye(23), z.T @ (y - y.mean()) / len(z))

    def forecast(rows):
        return (np.array(rows, dtype=float) - x.mean(axis=0)) / scale @ w + y.mean()

    rows = con.execute("SELECT parcelid, x FROM complete WHERE snapshot_year = 2017").fetchall()
    want = sorted(zip([r[0] for r in rows], forecast([r[1] for r in rows])))
    got = sorted(map(tuple, forecasts.logerror_forecast(spark, sf001, scratch).collect()))
    assert [g[0] for g in got] == [v[0] for v in want]
    assert np.allclose([g[1] for g in got], [v[1] for v in want], rtol=1e-7, atol=1e-10)
    test = con.execute(labels.format(2017)).fetchall()
    errors = spark.read.parquet(f"{scratch}/errors").first()
    facts = np.array([p[1] for p in test])
    assert errors.labels == len(test)
    assert errors.mean_abs_error == pytest.approx(np.abs(forecast([p[0] for p in test]) - facts).mean())
    assert errors.mean_abs_error_of_mean == pytest.approx(np.abs(y.mean() - facts).mean())
