"""The network: gradients, forward pass, training, schedules, saving and loading."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabreg.operators import mlp
from tabreg.plans import neural
from tabreg.plans.parcels_sql import NEURAL_FEATURES_SQL
from tests.conftest import duck


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    shapes = mlp._shapes(4, (5, 3))
    theta = rng.normal(size=mlp._n_params(shapes))
    x = rng.normal(size=(7, 4))
    y = rng.normal(size=7)
    _, g = mlp.loss_and_gradient(theta, x, y, shapes)
    eps = 1e-6
    for k in rng.choice(len(theta), size=12, replace=False):
        up, down = theta.copy(), theta.copy()
        up[k] += eps
        down[k] -= eps
        numeric = (mlp.loss_and_gradient(up, x, y, shapes)[0] - mlp.loss_and_gradient(down, x, y, shapes)[0]) / (2 * eps)
        assert g[k] == pytest.approx(numeric, rel=1e-4, abs=1e-7)


def test_formula_network_forward_matches_explicit_loops():
    model = mlp.formula_network(6, hidden=(4, 3))
    x = np.arange(12, dtype=float).reshape(2, 6) * 1000.0
    sizes = [6, 4, 3, 1]
    for row in range(2):
        a = list(x[row])
        for layer in range(1, 4):
            z = []
            for j in range(sizes[layer]):
                s = 0.01 * layer
                for i in range(sizes[layer - 1]):
                    s += a[i] * (((i + 2 * j + layer) % 7) - 3) / 1_000_000.0
                z.append(s)
            a = [max(0.0, v) for v in z] if layer < 3 else z
        assert model.forward(x[row:row + 1])[0] == pytest.approx(a[0], rel=1e-12)


def test_fixed_weight_predictions_at_scale(spark, sf001):
    got = neural.mlp_predictions_fixed_weights(spark, sf001).toPandas()
    con = duck(sf001)
    feats = con.execute(NEURAL_FEATURES_SQL + " ").fetchall()
    test = [(r[0], np.array(r[2])) for r in feats if r[1] == 2017]
    model = mlp.formula_network(len(test[0][1]))
    want = sorted((pid, float(model.forward(f[None, :])[0])) for pid, f in test)
    assert len(got) == len(want)
    have = sorted(zip(got.parcelid, got.predict))
    for (p1, v1), (p2, v2) in zip(have, want):
        assert p1 == p2 and v1 == pytest.approx(v2, rel=1e-12)


def _tiny_training_set(spark, n=400, seed=5):
    """A made-up regression set (three features, a known nonlinear label) for the tests."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = 2.0 * x[:, 0] - x[:, 1] + 0.5 * x[:, 2] ** 2 + 10.0
    rows = [(int(i), [float(v) for v in x[i]], float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "parcelid long, features array<double>, label double"), x, y


def test_one_shard_training_equals_sequential_adam(spark):
    df, x, y = _tiny_training_set(spark, n=120)
    config = mlp.MLPConfig(hidden=(8, 4), learning_rate=0.01, batch_size=16, epochs=2, shard_rows=10_000)
    result = mlp.fit_mlp(df, 3, config)
    # Reproduce the same schedule and updates with a plain loop.
    keyed = mlp.schedule.with_row_id(df, ["parcelid", "features", "label"])
    batched = mlp.schedule.assign_batches(keyed, 1, config.batch_size, config.seed).toPandas()
    xm, xs = x.mean(axis=0), x.std(axis=0)
    ym, ys = y.mean(), y.std()
    shapes = mlp._shapes(3, config.hidden)
    p = mlp._n_params(shapes)
    theta, m, v, t = mlp.initial_parameters(3, config), np.zeros(p), np.zeros(p), 0
    losses = []
    for epoch in (1, 2):
        total = 0.0
        for b in mlp.schedule.epoch_order(config.seed, epoch, 0, sorted(batched.local_batch.unique())):
            part = batched[batched.local_batch == b]
            xb = (np.stack(part.features.to_numpy()) - xm) / xs
            yb = (part.label.to_numpy() - ym) / ys
            theta, m, v, t, mse = mlp._batch_step(theta, m, v, t, xb, yb, shapes, config)
            total += mse * len(part) * ys * ys
        losses.append(total / len(batched))
    assert [r[2] for r in result.losses] == pytest.approx(losses, rel=1e-9)
    ws, bs = mlp._fold_scaling(theta, shapes, xm, xs, ym, ys)
    assert result.model.forward(x[:5]) == pytest.approx(mlp.forward(ws, bs, x[:5]), rel=1e-9)


def test_multi_shard_training_beats_the_mean(spark):
    df, x, y = _tiny_training_set(spark, n=600)
    config = mlp.MLPConfig(hidden=(16, 8), learning_rate=0.01, batch_size=20, epochs=5, shard_rows=150)
    result = mlp.fit_mlp(df, 3, config)
    assert result.model.metadata["shards"] >= 4
    rmse = math.sqrt(np.mean((result.model.forward(x) - y) ** 2))
    assert rmse < y.std()
    assert all(math.isfinite(r[2]) and r[2] > 0 for r in result.losses)
    assert result.losses[-1][2] < result.losses[0][2]


def test_save_and_load_in_a_new_session(spark, scratch):
    df, x, _ = _tiny_training_set(spark, n=100)
    config = mlp.MLPConfig(hidden=(6,), learning_rate=0.01, batch_size=10, epochs=1)
    model = mlp.fit_mlp(df, 3, config).model
    model.save(spark, f"{scratch}/model")
    loaded = mlp.MLPModel.load(spark.newSession(), f"{scratch}/model")
    scored = df.select(model.predict("features").alias("a"), loaded.predict("features").alias("b")).toPandas()
    assert (scored.a == scored.b).all()
    assert loaded.metadata["config"]["batch_size"] == 10


def test_minibatch_schedule_laws(spark, sf001):
    table = neural.minibatch_schedule(spark, sf001).toPandas()
    prepared = duck(sf001).execute(
        "SELECT count(*) FROM (" + NEURAL_FEATURES_SQL + ") WHERE snapshot_year = 2016"
    ).fetchone()[0]
    assert len(table) == prepared * 10
    assert not table.duplicated(["parcelid", "occ", "epoch"]).any()
    membership = table.groupby(["parcelid", "occ"]).batch.nunique()
    assert (membership == 1).all()
    assert (table.groupby("batch").shard.nunique() == 1).all()
    e1 = table[table.epoch == 1]
    sizes = e1.groupby(["shard", "batch"]).size()
    assert (sizes.groupby(level=0).apply(lambda s: (s < 200).sum()) <= 1).all()
    assert (sizes <= 200).all()
    for (_, _), g in table.groupby(["shard", "epoch"]):
        pos = sorted(g.drop_duplicates("batch").position)
        assert pos == list(range(len(pos)))
    again = neural.minibatch_schedule(spark, sf001).toPandas()
    key = ["parcelid", "occ", "epoch"]
    pd.testing.assert_frame_equal(
        table.sort_values(key).reset_index(drop=True), again.sort_values(key).reset_index(drop=True)
    )


def test_neural_job_is_finite_and_beats_the_mean(spark, sf001, scratch):
    scored = neural.neural_price_regression(spark, sf001, results_dir=scratch).toPandas()
    assert np.isfinite(scored.predict).all()
    prepared = duck(sf001).execute("SELECT label FROM (" + NEURAL_FEATURES_SQL + ") WHERE snapshot_year = 2016").fetchall()
    mean_2016 = float(np.mean([r[0] for r in prepared]))
    rmse = math.sqrt(np.mean((scored.predict - scored.fact) ** 2))
    assert rmse < math.sqrt(np.mean((mean_2016 - scored.fact) ** 2))
    stored = spark.read.csv(f"{scratch}/run=mlp_e10_lr0.0001_b200", schema="predict double, fact double")
    assert stored.count() == len(scored)


def test_result_runs_are_replaced_one_at_a_time(spark, scratch):
    from tabreg.sources.csv_io import read_result_runs, write_prediction_run

    a = spark.createDataFrame([(1.0, 2.0)], "predict double, fact double")
    b = spark.createDataFrame([(3.0, 4.0), (5.0, 6.0)], "predict double, fact double")
    write_prediction_run(a, scratch, "run_a")
    write_prediction_run(b, scratch, "run_b")
    write_prediction_run(b, scratch, "run_a")
    runs = read_result_runs(spark, scratch).groupBy("run").agg(F.count("*").alias("n")).collect()
    assert {r.run: r.n for r in runs} == {"run_a": 2, "run_b": 2}


def test_returned_layers_beat_the_mean_on_training_rows(spark, sf001):
    layers = sorted(neural.mlp_fit_weights(spark, sf001).collect(), key=lambda r: r.layer)
    assert [(r.inputs, r.outputs) for r in layers][1:] == [(100, 200), (200, 100), (100, 20), (20, 1)]
    weights = [np.array(r.weights).reshape(r.inputs, r.outputs) for r in layers]
    biases = [np.array(r.bias) for r in layers]
    assert all(np.isfinite(w).all() for w in weights + biases)
    rows = duck(sf001).execute(
        "SELECT features, label FROM (" + NEURAL_FEATURES_SQL + ") WHERE snapshot_year = 2016"
    ).fetchall()
    x = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows])
    predict = mlp.forward(weights, biases, x)
    assert math.sqrt(np.mean((predict - y) ** 2)) < y.std()


def test_training_loss_falls_and_configs_compare(spark, sf001, scratch):
    losses = sorted(neural.training_loss_by_epoch(spark, sf001).collect(), key=lambda r: r.epoch)
    assert [r.epoch for r in losses] == list(range(1, 11))
    assert all(math.isfinite(r.loss) and r.loss > 0 for r in losses)
    assert losses[-1].loss < losses[0].loss
    assert len({r.rows for r in losses}) == 1
    configs = {r.config: r for r in neural.neural_config_comparison(spark, sf001, scratch).collect()}
    assert set(configs) == {"full", "trial"}
    assert (configs["trial"].epochs, configs["trial"].batch_size) == (1, 100)
    for r in configs.values():
        assert math.isfinite(r.rmse) and math.isfinite(r.q50_rel_error)
