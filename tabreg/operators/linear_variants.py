"""Linear fits for data that plain least squares handles badly: nearly dependent features, and absurd labels."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.operators.linear import LinearModel, gram_from_row, solve_least_squares

HUBER_STEPS = 100


def _triangle(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r")


def fit_factorised(df: DataFrame, feature_names: Sequence[str]) -> LinearModel:
    """Least squares without intercept over ``(features, label)`` rows, by a tree of QR factorisations.

    ``XᵀX`` squares the condition number of the features and so loses nearly dependent ones. Here each task reduces
    its rows to a small triangle, and triangles are joined in a tree, with the accuracy of factorising
    all rows at once. Of several solutions this is the one of least norm, features taken as they are scaled.
    """
    d = len(feature_names)

    def reduce_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        triangle, n = np.zeros((0, d + 1)), 0
        for batch in batches:
            if len(batch):
                rows = np.column_stack([np.stack(batch["features"].to_list()), batch["label"]])
                triangle, n = _triangle(np.vstack([triangle, rows])), n + len(rows)
        yield pd.DataFrame({"n": [n], "triangle": [triangle.tobytes()]})

    def joined(a: tuple[int, np.ndarray], b: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
        return a[0] + b[0], _triangle(np.vstack([a[1], b[1]]))

    parts = df.select("features", F.col("label").cast("double").alias("label")).mapInPandas(reduce_rows, "n long, triangle binary").rdd
    empty = (0, np.zeros((0, d + 1)))
    n, triangle = parts.map(lambda r: (r.n, np.frombuffer(r.triangle).reshape(-1, d + 1))).treeAggregate(empty, joined, joined)
    weights = np.zeros(d)
    if n:
        # Singular values that rounding errors over n rows can make are taken as 0.
        weights = np.linalg.lstsq(triangle[:, :d], triangle[:, d], rcond=np.finfo(float).eps * max(n, d))[0]
    return LinearModel(tuple(feature_names), tuple(float(w) for w in weights), n)


def fit_huber(df: DataFrame, feature_names: Sequence[str], limit: float) -> LinearModel:
    """Like least squares, but a residual counts linearly beyond ``limit``, so absurd labels can't bend the fit.

    Newton's method: with the rows beyond the limit and their signs given, the best weights solve a linear
    system, whose sums take one pass. A step that would make the loss larger is halved. As absurd labels may have
    bent the first weights so far that no row is within the limit, a larger one comes first and
    shrinks tenfold at a time. ``df`` should be checkpointed, as each of some ten to thirty steps reads it.
    """
    d = len(feature_names)
    x = [F.get("features", i) for i in range(d)]
    y = F.col("label")

    def sums(weights: np.ndarray, limit: float) -> tuple[float, np.ndarray, np.ndarray]:
        """The loss at ``weights``, and the system that gives the next ones."""
        rest = y - LinearModel(tuple(feature_names), tuple(weights)).predict("features")
        rows = df.select("features", "label", rest.alias("rest"))
        near = F.abs("rest") <= limit
        pull = F.when(near, y).otherwise(F.signum("rest") * limit)
        loss = F.when(near, F.pow("rest", 2) / 2).otherwise(limit * F.abs("rest") - limit ** 2 / 2)
        row = rows.agg(
            F.sum(loss).alias("loss"),
            F.array(*[F.sum(F.when(near, x[i] * x[j])) for i in range(d) for j in range(i, d)]).alias("xtx"),
            F.array(*[F.sum(x[i] * pull) for i in range(d)]).alias("xty"),
        ).first()
        return row["loss"], *gram_from_row(row["xtx"], row["xty"])

    start = df.agg(
        F.array(*[F.sum(x[i] * x[j]) for i in range(d) for j in range(i, d)]).alias("xtx"), F.array(*[F.sum(x[i] * y) for i in range(d)]).alias("xty"),
        F.sqrt(F.avg(y * y)).alias("size"), F.count("*").alias("n"),
    ).first()
    weights = solve_least_squares(*gram_from_row(start["xtx"], start["xty"])) if start["n"] else np.zeros(d)
    wider = max(0, int(np.ceil(np.log10((start["size"] or 0.0) / limit + 1e-300))))
    for power in range(wider, -1, -1) if start["n"] else ():
        weights = _newton(lambda w, own=limit * 10.0 ** power: sums(w, own), weights, 1e-11 if power == 0 else 0.01)
    return LinearModel(tuple(feature_names), tuple(float(w) for w in weights), start["n"])


def _newton(sums: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]], weights: np.ndarray, close: float) -> np.ndarray:
    """Steps from ``weights`` until one changes them by less than the share ``close``, or none lowers the loss."""
    loss, gram, pulls = sums(weights)
    for _ in range(HUBER_STEPS):
        # Only the difference is solved for, so that directions without near rows stay as they are.
        step = solve_least_squares(gram, pulls - gram @ weights)
        for size in 0.5 ** np.arange(20):
            found = sums(weights + size * step)
            if found[0] <= loss * (1 + 1e-14):
                break
        else:
            return weights
        weights, (loss, gram, pulls) = weights + size * step, found
        if size == 1 and np.linalg.norm(step) <= close * np.linalg.norm(weights):
            break
    return weights
