"""Linear regression without intercept: exact least squares, ridge, and the 200-step descent.

Every fit needs only the moments ``XᵀX``, ``Xᵀy`` and ``n`` of the training rows. Spark computes
them in one aggregation with map-side partial sums, so the shuffle carries one small row per task
(per group), whatever the data size or skew; the d×d solve (d = 13) or the descent recurrence then
runs on those few numbers. For grouped fits the solve itself runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Descent settings of the linear job: step 1, up to 200 iterations, tolerance 0.001.
GD_ITERATIONS = 200
GD_STEP = 1.0
GD_TOLERANCE = 0.001
RIDGE_L2 = 0.01


def _pairs(d: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(d) for j in range(i, d)]


def moment_aggregates(d: int, features: str = "features", label: str = "label") -> list[Column]:
    """Aggregates giving ``n``, the upper triangle of ``XᵀX`` and ``Xᵀy`` as arrays."""
    x = [F.get(F.col(features), i) for i in range(d)]
    y = F.col(label)
    return [
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in _pairs(d)]).alias("xtx"),
        F.array(*[F.sum(x[i] * y) for i in range(d)]).alias("xty"),
    ]


def moments(
    df: DataFrame, d: int, group_cols: Sequence[str] = (), features: str = "features",
    label: str = "label",
) -> DataFrame:
    """One row per group: ``n``, ``xtx`` (upper triangle, row-major) and ``xty``."""
    aggs = moment_aggregates(d, features, label)
    if group_cols:
        return df.groupBy(*group_cols).agg(*aggs)
    return df.agg(*aggs)


def gram_from_row(xtx: Sequence[float], xty: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
    """Rebuild the symmetric d×d ``XᵀX`` and the vector ``Xᵀy`` from a moments row."""
    d = len(xty)
    g = np.zeros((d, d))
    for k, (i, j) in enumerate(_pairs(d)):
        v = 0.0 if xtx[k] is None else float(xtx[k])
        g[i, j] = v
        g[j, i] = v
    b = np.array([0.0 if v is None else float(v) for v in xty])
    return g, b


def solve_least_squares(g: np.ndarray, b: np.ndarray, rank_tol: float = 1e-11) -> np.ndarray:
    """Least-norm ``w`` minimising ``‖Xw − y‖²`` from ``G = XᵀX`` and ``b = Xᵀy``.

    Columns are scaled to unit norm for conditioning and solved by a symmetric eigen-decomposition.
    Directions with relative eigenvalue below ``rank_tol`` are the null space of X; the solution is
    then projected off that null space in the original coordinates, so it is the least-norm one.
    """
    d = len(b)
    if d == 0:
        return np.zeros(0)
    s = np.sqrt(np.clip(np.diag(g), 0.0, None))
    s[s == 0] = 1.0
    gs = g / np.outer(s, s)
    bs = b / s
    evals, evecs = np.linalg.eigh(gs)
    top = max(float(evals.max()), 0.0)
    keep = evals > rank_tol * max(top, 1e-300)
    if not keep.any():
        return np.zeros(d)
    v = evecs[:, keep]
    u = v @ ((v.T @ bs) / evals[keep])
    w = u / s
    if (~keep).any():
        null = evecs[:, ~keep] / s[:, None]
        q, _ = np.linalg.qr(null)
        w = w - q @ (q.T @ w)
    return w


def solve_ridge(g: np.ndarray, b: np.ndarray, n: int, l2: float = RIDGE_L2) -> np.ndarray:
    """``w`` solving ``(XᵀX/n + l2·I) w = Xᵀy/n``: halved mean squared error plus ``l2/2·‖w‖²``."""
    d = len(b)
    if n == 0:
        return np.zeros(d)
    return np.linalg.solve(g / n + l2 * np.eye(d), b / n)


def descent_trace(
    g: np.ndarray,
    b: np.ndarray,
    n: int,
    iterations: int = GD_ITERATIONS,
    step: float = GD_STEP,
    l2: float = 0.0,
    tolerance: float = GD_TOLERANCE,
) -> list[np.ndarray]:
    """Weights after each full-batch gradient step, from ``w = 0``.

    ``w_t = (1 − η·l2)·w_(t−1) − η·g_t`` with ``η = step/√t`` and ``g_t = (XᵀX·w − Xᵀy)/n``,
    the mean of ``(w·x − y)·x``. From ``t = 2`` it stops after the first step with
    ``‖w_t − w_(t−1)‖ < tolerance·max(‖w_t‖, 1)``. Features are not rescaled: overflow to infinity
    or NaN follows IEEE doubles and is kept.
    """
    d = len(b)
    w = np.zeros(d)
    trace: list[np.ndarray] = []
    if n == 0:
        return trace
    with np.errstate(all="ignore"):
        for t in range(1, iterations + 1):
            eta = step / np.sqrt(t)
            grad = (g @ w - b) / n
            new = (1.0 - eta * l2) * w - eta * grad
            trace.append(new)
            done = t >= 2 and np.linalg.norm(new - w) < tolerance * max(np.linalg.norm(new), 1.0)
            w = new
            if done:
                break
    return trace


@dataclass(frozen=True)
class LinearModel:
    """A fitted no-intercept linear model over a feature array."""

    feature_names: tuple[str, ...]
    weights: tuple[float, ...]
    n: int = 0
    iterations: int = 0

    def predict(self, features: Column | str = "features") -> Column:
        """``w·x`` as a JVM expression (no Python in the scoring path)."""
        col = F.col(features) if isinstance(features, str) else features
        terms = [F.get(col, i) * F.lit(float(w)) for i, w in enumerate(self.weights)]
        out = terms[0] if terms else F.lit(0.0)
        for t in terms[1:]:
            out = out + t
        return out

    def weights_frame(self, spark) -> DataFrame:
        """``(feature, position, weight)`` rows."""
        rows = [(name, i, float(w)) for i, (name, w) in enumerate(zip(self.feature_names, self.weights))]
        return spark.createDataFrame(rows, "feature string, position int, weight double")


def _collect_moments(df: DataFrame, d: int) -> tuple[np.ndarray, np.ndarray, int]:
    row = moments(df, d).first()
    n = int(row["n"])
    if n == 0:
        return np.zeros((d, d)), np.zeros(d), 0
    g, b = gram_from_row(row["xtx"], row["xty"])
    return g, b, n


def fit_least_squares(df: DataFrame, feature_names: Sequence[str]) -> LinearModel:
    """Exact least squares without intercept over ``(features, label)`` rows."""
    d = len(feature_names)
    g, b, n = _collect_moments(df, d)
    w = solve_least_squares(g, b) if n else np.zeros(d)
    return LinearModel(tuple(feature_names), tuple(float(v) for v in w), n)


def fit_without_each(df: DataFrame, feature_names: Sequence[str]) -> dict[str, LinearModel]:
    """Least-squares models by what they leave out: ``none``, then each feature in turn.

    One pass over the rows gives the moments of all of them. A feature left out has weight 0.
    """
    d = len(feature_names)
    g, b, n = _collect_moments(df, d)
    models = {}
    for left_out, name in [(None, "none"), *enumerate(feature_names)]:
        used = [i for i in range(d) if i != left_out]
        w = np.zeros(d)
        w[used] = solve_least_squares(g[np.ix_(used, used)], b[used]) if n else 0.0
        models[name] = LinearModel(tuple(feature_names), tuple(float(v) for v in w), n)
    return models


def fit_ridge(df: DataFrame, feature_names: Sequence[str], l2: float = RIDGE_L2) -> LinearModel:
    """Exact ridge without intercept: ``(XᵀX/n + l2·I) w = Xᵀy/n``."""
    d = len(feature_names)
    g, b, n = _collect_moments(df, d)
    w = solve_ridge(g, b, n, l2)
    return LinearModel(tuple(feature_names), tuple(float(v) for v in w), n)


def fit_descent(
    df: DataFrame,
    feature_names: Sequence[str],
    iterations: int = GD_ITERATIONS,
    step: float = GD_STEP,
    l2: float = 0.0,
    tolerance: float = GD_TOLERANCE,
) -> tuple[LinearModel, list[np.ndarray]]:
    """The 200-step full-batch descent on ``(features, label)`` rows; returns the model and trace."""
    d = len(feature_names)
    g, b, n = _collect_moments(df, d)
    trace = descent_trace(g, b, n, iterations, step, l2, tolerance)
    w = trace[-1] if trace else np.zeros(d)
    model = LinearModel(tuple(feature_names), tuple(float(v) for v in w), n, len(trace))
    return model, trace


def fit_by_group(
    df: DataFrame, feature_names: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """One exact least-squares fit per group, solved on the executors.

    The moments are aggregated per group (partial sums before the shuffle, so a hot group costs
    no more than a cold one); each group's small system is then solved by ``mapInPandas``.
    Output: group columns, ``feature``, ``position``, ``weight``, ``n``.
    """
    d = len(feature_names)
    names = list(feature_names)
    stats = moments(df, d, group_cols)
    group_schema = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in group_cols)
    schema = f"{group_schema}, feature string, position int, weight double, n bigint"

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                rd = row._asdict()
                g, b = gram_from_row(rd["xtx"], rd["xty"])
                w = solve_least_squares(g, b)
                for i, name in enumerate(names):
                    out.append({**{c: rd[c] for c in group_cols}, "feature": name,
                                "position": i, "weight": float(w[i]), "n": int(rd["n"])})
            if out:
                yield pd.DataFrame(out)

    return stats.mapInPandas(solve, schema)


def regression_report(
    scored: DataFrame,
    splits: Sequence[str] = ("train", "test"),
    split_col: str = "split",
    predict: str = "predict",
    fact: str = "fact",
) -> DataFrame:
    """Per split: ``n``, ``rmse`` and ``explained_variance = mean((predict − mean(fact))²)``.

    One global aggregation with a conditional aggregate per split, unpivoted afterwards, so every
    split gets a row (an empty one has ``n = 0`` and NULLs) and no grouping shuffle is needed.
    The explained variance uses ``var_pop(p) + (mean(p) − mean(y))²``, the same quantity.
    """
    aggs = []
    for k, s in enumerate(splits):
        on = F.col(split_col) == s
        p = F.when(on, F.col(predict))
        y = F.when(on, F.col(fact))
        aggs += [
            F.count_if(on).alias(f"n{k}"),
            F.sqrt(F.avg(F.pow(p - y, 2))).alias(f"rmse{k}"),
            (F.var_pop(p) + F.pow(F.avg(p) - F.avg(y), 2)).alias(f"ev{k}"),
        ]
    totals = scored.agg(*aggs)
    rows = [
        F.struct(
            F.lit(s).alias("split"),
            F.col(f"n{k}").cast("bigint").alias("n"),
            F.col(f"rmse{k}").alias("rmse"),
            F.col(f"ev{k}").alias("explained_variance"),
        )
        for k, s in enumerate(splits)
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
