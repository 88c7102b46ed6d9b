"""Linear fits for nearly dependent features and absurd labels, against NumPy, and training by shards."""

from __future__ import annotations

import numpy as np

from tabreg.operators import sharded_training
from tabreg.operators.linear import fit_least_squares
from tabreg.operators.linear_variants import fit_factorised, fit_huber
from tabreg.operators.mlp import MLPConfig
from tabreg.plans import linear_variant_jobs as jobs
from tabreg.plans.neural import neural_training_by_shards


def frame(spark, x, y):
    return spark.createDataFrame([(row, label) for row, label in zip(x.tolist(), y.tolist())], "features array<double>, label double").repartition(5)


def test_factorised_fit_keeps_nearly_dependent_features(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((400, 4))
    x[:, 3] = x[:, 0] + 1e-7 * x[:, 3]
    y = x @ [1.0, -2.0, 0.5, 3.0]
    names = list("abcd")
    df = frame(spark, x, y)
    assert np.allclose(fit_factorised(df, names).weights, [1.0, -2.0, 0.5, 3.0], atol=1e-6)
    assert not np.allclose(fit_least_squares(df, names).weights, [1.0, -2.0, 0.5, 3.0], atol=1e-6)
    # Exactly dependent features: the solution of least norm.
    x[:, 3] = x[:, 0]
    assert np.allclose(fit_factorised(frame(spark, x, y), names).weights, np.linalg.lstsq(x, y)[0], atol=1e-8)
    assert fit_factorised(df.limit(0), names).weights == (0.0,) * 4


def plain_huber(x, y, limit):
    """Iteratively reweighted least squares, run until it stands still."""
    w = np.linalg.lstsq(x, y)[0]
    for _ in range(3000):
        pull = np.sqrt(np.minimum(1, limit / np.maximum(np.abs(y - x @ w), 1e-12)))
        new = np.linalg.lstsq(x * pull[:, None], y * pull)[0]
        if np.allclose(new, w, rtol=1e-13, atol=1e-13):
            break
        w = new
    return w


def test_huber_fit_matches_reweighting_and_ignores_how_absurd_a_label_is(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([np.ones(300), rng.uniform(0, 50, (300, 2))])
    y = x @ [10.0, 3.0, -1.0] + rng.standard_normal(300)
    y[:12] += 500  # absurd labels
    first = fit_huber(frame(spark, x, y), list("abc"), 2.0).weights
    assert np.allclose(first, plain_huber(x, y, 2.0), rtol=1e-7)
    y[:6] *= 1000
    assert np.allclose(first, fit_huber(frame(spark, x, y), list("abc"), 2.0).weights, rtol=1e-9)
    assert fit_huber(frame(spark, x, y).limit(0), list("abc"), 2.0).weights == (0.0,) * 3


def test_price_model_variants(spark, sf001):
    points = jobs.yearly_points(spark, sf001).toPandas()
    by_year = {year: (np.stack(own["features"]), own["label"].to_numpy()) for year, own in points.groupby("year")}
    robust = {(r.model, r.year): r for r in jobs.robust_price_regression(spark, sf001).collect()}
    quadratic = {(r.model, r.year): r for r in jobs.quadratic_price_regression(spark, sf001).collect()}
    x, y = by_year[2016]
    w, scale = plain_huber(x / np.abs(x).max(axis=0).clip(1), y, jobs.HUBER_LIMIT), np.abs(x).max(axis=0).clip(1)
    pairs = [(i, j) for i in range(13) for j in range(i, 13)]

    def terms(x):
        return np.column_stack([x, *[x[:, i] * x[:, j] for i, j in pairs]])

    rms = np.sqrt(np.mean(terms(x) ** 2, axis=0))
    used = rms > 0
    q = np.linalg.lstsq(terms(x)[:, used] / rms[used], y)[0]
    for year, (x, y) in by_year.items():
        assert len(y) == robust["huber", year].n == quadratic["linear", year].n
        assert np.isclose(robust["huber", year].mae, np.abs(x / scale @ w - y).mean(), rtol=1e-6)
        rmse = np.sqrt(np.mean((terms(x)[:, used] / rms[used] @ q - y) ** 2))
        assert np.isclose(quadratic["quadratic", year].rmse, rmse if rmse >= 0.01 else 0, rtol=1e-4)
        assert np.isclose(quadratic["linear", year].rmse, robust["squared", year].rmse, rtol=1e-5)


def test_training_by_shards_beats_the_mean(spark, sf001):
    rows = neural_training_by_shards(spark, sf001, (1, 4), MLPConfig(epochs=3, learning_rate=0.003, batch_size=40)).collect()
    assert [r.shards for r in sorted(rows)] == [1, 4] and all(0 < r.rmse < r.baseline_rmse for r in rows)


def test_a_task_trains_on_bounded_pieces_of_a_shard(spark, monkeypatch):
    monkeypatch.setattr(sharded_training, "PIECE_ROWS", 150)
    sizes, packed = [], sharded_training._packed

    def watched(*args):
        pieces = packed(*args)
        sizes.append([r.rows for r in pieces.select("rows").collect()])
        return pieces

    monkeypatch.setattr(sharded_training, "_packed", watched)
    x = np.random.default_rng(5).normal(size=(1000, 3))
    y = x @ [3.0, -2.0, 1.0] + 7
    rows = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "features array<double>, label double")
    for shards in (1, 4):
        model = sharded_training.fit_on_shards(rows, 3, shards, MLPConfig(epochs=6, learning_rate=0.003, batch_size=40))
        assert np.sqrt(np.mean((model.forward(x) - y) ** 2)) < 0.2 * y.std()
    assert [sum(s) for s in sizes] == [1000, 1000] and max(map(max, sizes)) <= 150
