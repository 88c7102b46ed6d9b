"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Whitened vectors have uncorrelated entries of variance 1. Their directions are the leading right singular
vectors of the centred rows ``X``. These come from alternating products ``Xv`` and ``Xᵀu``, with every new
vector orthogonalised against all earlier ones; the singular value decomposition of the small bidiagonal
matrix then yields components and deviations.

A left vector has an entry per row, so none is ever gathered or stored: each is ``Xw`` for a short ``w``
that the recurrence keeps, and the tasks compute their part of it from their rows. A step costs one pass
over blocks of rows, and returns a few numbers for each dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.text import checkpointed, column, unused
from tabreg.sources.tables import read_table

COMPONENTS = 16
# Values in a block of rows, and in the blocks that one task works through at least.
BLOCK = 1 << 18
TASK = 1 << 20
# Singular values below this share of the largest are rounding errors.
RANK = 1e-10
# A component is finished when what is left of its equation is below this share of the largest value.
FINISHED = 1e-14
# Whole numbers above this are refused, so that sums over all rows stay exact.
LARGEST = 1 << 40

Step = Callable[[np.ndarray], tuple[float, np.ndarray]]


def bidiagonalise(step: Step, d: int, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` leading right singular vectors of ``X`` (as columns) and their singular values.

    ``step(z)`` returns, for ``p = Xz``, the squared length of ``p`` and ``Xᵀp``. Components of no length
    are left out.
    """
    rng = np.random.default_rng(0)
    right = np.zeros((d, 0))

    def new_direction(q: np.ndarray) -> np.ndarray:
        for _ in range(2):
            q = q - right @ (right.T @ q)
        return q

    v = rng.standard_normal(d)
    v /= np.linalg.norm(v)
    left, images = np.zeros((d, 0)), np.zeros((d, 0))  # w of each left vector u = Xw, and its Xᵀu
    alphas, betas, largest = [], [], 0.0
    vectors, values = right, np.zeros(0)
    while len(alphas) < d:
        right = np.column_stack([right, v])
        z = v - betas[-1] * left[:, -1] if betas else v
        square, image = step(z)
        overlaps = image @ left  # of p with the earlier left vectors, as pᵀ(Xw) = (Xᵀp)ᵀw
        z, image = z - left @ overlaps, image - images @ overlaps
        alpha = np.sqrt(max(square - overlaps @ overlaps, 0.0))
        largest = max(largest, alpha)
        alpha = alpha if alpha > RANK * largest else 0.0
        w, image = (z / alpha, image / alpha) if alpha else (np.zeros(d), np.zeros(d))
        left, images = np.column_stack([left, w]), np.column_stack([images, image])
        q = new_direction(image - alpha * v)
        beta = float(np.linalg.norm(q))
        if beta <= RANK * largest:  # nothing new can be reached from here: go on from another direction
            beta, q = 0.0, new_direction(rng.standard_normal(d))
        alphas.append(alpha)
        u, values, vt = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        vectors = right @ vt.T
        betas.append(beta)
        if beta and len(alphas) > wanted and np.all(beta * np.abs(u[-1, :wanted]) <= FINISHED * values[0]):
            break
        v = q / max(np.linalg.norm(q), 1e-300)
    real = values[:wanted] > RANK * max(largest, 1e-300)
    return vectors[:, :wanted][:, real], values[:wanted][real]


@dataclass
class Whitening:
    """What whitening needs: row count and column sums of the fitted rows, components and their deviations.

    ``explained`` is each component's share of the total variance, ``identity_error`` the largest absolute
    entry by which the covariance of the whitened fitted rows differs from the identity.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (rows * self.n - self.sums) / max(self.n, 1)

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components / self.deviations


def _blocks(vectors: DataFrame, d: int) -> DataFrame:
    """``rows, sums, data``: the vectors in binary blocks, with their column sums."""
    size = max(1, BLOCK // d)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), size):
                rows = np.stack(batch["x"].iloc[start:start + size].to_list()).astype(np.int64)
                yield pd.DataFrame({"rows": [len(rows)], "sums": [rows.sum(axis=0)], "data": [rows.tobytes()]})

    return vectors.mapInPandas(pack, "rows long, sums array<long>, data binary")


def _total(blocks: RDD, of: Callable[[np.ndarray], np.ndarray], d: int) -> np.ndarray:
    """The sum of ``of(rows)`` over all blocks, added up in a tree.

    An RDD, as there are some dozens of such passes: planning a DataFrame query for each doubles their time.
    """
    return blocks.map(lambda block: of(np.frombuffer(block.data, dtype=np.int64).reshape(-1, d))).treeReduce(np.add)


def fit_whitening(docs: DataFrame, vector_col: str, components: int = COMPONENTS) -> Whitening:
    """Learn the whitening of a column of whole-number vectors (``array<bigint>``) from its distinct vectors.

    Null vectors are ignored; all others must have the same length. No rows, or rows that are all equal,
    give no components.
    """
    vectors = docs.select(column(vector_col).alias("x")).where("x IS NOT NULL").distinct()
    first = docs.select(F.size(column(vector_col)).alias("d")).where("d > 0").first()
    none = np.zeros(0)
    if first is None:
        return Whitening(0, none, np.zeros((0, 0)), none, none, 0.0)
    d = first["d"]
    blocks = checkpointed(_blocks(vectors, d))
    n = blocks.agg(F.sum("rows")).first()[0]
    by_place = blocks.select(F.posexplode("sums").alias("place", "x")).groupBy("place").agg(F.sum("x").alias("x"))
    sums = by_place.toPandas().sort_values("place")["x"].to_numpy()
    data = blocks.select("data").coalesce(max(1, n * d // TASK)).rdd
    fit = Whitening(n, sums, np.zeros((d, 0)), none, none, 0.0)

    def step(z: np.ndarray) -> tuple[float, np.ndarray]:
        def products(rows: np.ndarray) -> np.ndarray:
            x = fit.centred(rows)
            p = x @ z
            return np.concatenate([[p @ p], p @ x])

        total = _total(data, products, d)
        return total[0], total[1:]

    vectors, values = bidiagonalise(step, d, components)
    if not len(values):
        return fit
    done = Whitening(n, sums, vectors, values / np.sqrt(n), none, 0.0)

    def moments(rows: np.ndarray) -> np.ndarray:
        white = done.whiten(rows)
        return np.concatenate([[np.square(done.centred(rows)).sum()], (white.T @ white).ravel()])

    total = _total(data, moments, d) / n
    done.explained = done.deviations ** 2 / total[0]
    done.identity_error = float(np.abs(total[1:].reshape(len(values), -1) - np.eye(len(values))).max())
    return done


def with_whitened(docs: DataFrame, fit: Whitening, vector_col: str, name: str = "whitened") -> DataFrame:
    """Add ``name``: ``struct<deviation, whitened>`` of each row's vector, null for a null vector.

    ``whitened`` has one entry for each component. ``deviation`` is the exact squared distance from the
    mean, times the square of the number of fitted rows; it is null where no ``bigint`` can hold it.
    """

    @F.pandas_udf("deviation long, whitened array<double>")
    def apply(vectors: pd.Series) -> pd.DataFrame:
        some = np.flatnonzero(vectors.notna())
        deviation, whitened = np.full((2, len(vectors)), None, dtype=object)
        if len(some):
            rows = np.stack(vectors.iloc[some].to_list()).astype(np.int64)
            off = rows * fit.n - fit.sums
            fits = np.square(off.astype(float)).sum(axis=1) < 2.0 ** 63
            deviation[some[fits]] = np.square(off[fits]).sum(axis=1)
            whitened[some] = list(fit.whiten(rows))
        return pd.DataFrame({"deviation": pd.array(deviation, dtype="Int64"), "whitened": whitened})

    found = apply(column(vector_col))
    return docs.withColumn(name, F.when(column(vector_col).isNotNull(), found))


def whole_numbers(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """``floor(scale * c) + offset`` for each entry; null if an entry is null, not finite or out of range."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all embeddings: one row for each usable embedding and component."""
    table = read_table(spark, tables_dir, "embeddings")
    rows = table.select("vec_id", whole_numbers(F.col("embedding")).alias("x")).where("x IS NOT NULL")
    fit = fit_whitening(rows, "x")
    explained = F.array(*[F.lit(float(e)) for e in fit.explained]).cast("array<double>")
    white = with_whitened(rows, fit, "x").select("vec_id", "whitened.deviation", F.posexplode("whitened.whitened"))
    return white.select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(fit.n).cast("bigint").alias("n"), "deviation",
        F.col("col").alias("whitened"), F.get(explained, F.col("pos")).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )
