"""A dense ReLU regression network trained data-parallel on Spark.

Training follows local SGD with parameter averaging (Zinkevich et al. 2010; McMahan et al. 2017):

1. Training rows are hashed into shards of bounded size and cut into fixed mini-batches
   (``operators.schedule``); the table is checkpointed once to the shared checkpoint folder.
2. Each epoch the parameters and Adam moments are broadcast; ``mapInPandas`` runs Adam over the
   batches of each shard in that epoch's order. The written partitions hold whole shards, so no
   epoch shuffles.
3. The shards' parameters and moments are averaged on Spark, weighted by rows
   (``Summarizer.mean``); the driver receives one vector per epoch.

With one shard this is exactly sequential Adam. Inputs and the label are standardised for
training; the scaling is folded into the first and last layers afterwards, so the stored layers
map raw features to a raw prediction. Scoring is an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.operators import schedule
from tabreg.session import ensure_checkpoint_dir

# Network shape and optimiser settings of the neural job: four ReLU layers, Adam, batches of 200.
HIDDEN = (100, 200, 100, 20)
LEARNING_RATE = 0.0001
BATCH_SIZE = 200
EPOCHS = 10
BETA1 = 0.9
BETA2 = 0.999
EPSILON = 1e-8


@dataclass(frozen=True)
class MLPConfig:
    """Training settings. ``shard_rows`` bounds the rows one task trains on per epoch."""

    hidden: tuple[int, ...] = HIDDEN
    learning_rate: float = LEARNING_RATE
    batch_size: int = BATCH_SIZE
    epochs: int = EPOCHS
    seed: int = 16
    beta1: float = BETA1
    beta2: float = BETA2
    epsilon: float = EPSILON
    shard_rows: int = schedule.DEFAULT_SHARD_ROWS


@dataclass
class MLPModel:
    """Layers ``(W, b)`` mapping raw features to a raw prediction; ReLU between, linear output."""

    weights: list[np.ndarray]
    biases: list[np.ndarray]
    metadata: dict = field(default_factory=dict)

    @property
    def sizes(self) -> list[tuple[int, int]]:
        return [w.shape for w in self.weights]

    def forward(self, x: np.ndarray) -> np.ndarray:
        """Predictions for a 2-D array of raw features (double precision)."""
        return forward(self.weights, self.biases, x)

    def predict(self, features: Column | str = "features") -> Column:
        """Scoring expression: an Arrow-batched pandas UDF with the layers in its closure.

        The layers are bounded by the architecture (45k doubles here), so shipping them with the
        task is cheap and independent of the data size.
        """
        weights, biases = self.weights, self.biases

        @F.pandas_udf(T.DoubleType())
        def score(feats: pd.Series) -> pd.Series:
            if len(feats) == 0:
                return pd.Series([], dtype="float64")
            x = np.stack(feats.to_numpy()).astype(np.float64)
            return pd.Series(forward(weights, biases, x))

        col = F.col(features) if isinstance(features, str) else features
        return score(col)

    def layers_frame(self, spark: SparkSession) -> DataFrame:
        """One row per layer: layer (1-based), inputs, outputs, weights (row-major by input), bias."""
        rows = [
            (k + 1, int(w.shape[0]), int(w.shape[1]), [float(v) for v in w.ravel()],
             [float(v) for v in b])
            for k, (w, b) in enumerate(zip(self.weights, self.biases))
        ]
        schema = "layer int, inputs int, outputs int, weights array<double>, bias array<double>"
        return spark.createDataFrame(rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the layers as Parquet and the metadata as JSON under ``path``."""
        self.layers_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/layers")
        meta = spark.createDataFrame([(json.dumps(self.metadata),)], "metadata string")
        meta.coalesce(1).write.mode("overwrite").json(f"{path}/metadata")

    @staticmethod
    def load(spark: SparkSession, path: str) -> MLPModel:
        """Read a model written by ``save`` (any session of the same cluster can read it)."""
        rows = sorted(spark.read.parquet(f"{path}/layers").collect(), key=lambda r: r["layer"])
        weights = [
            np.array(r["weights"], dtype=np.float64).reshape(r["inputs"], r["outputs"]) for r in rows
        ]
        biases = [np.array(r["bias"], dtype=np.float64) for r in rows]
        meta_row = spark.read.json(f"{path}/metadata").first()
        metadata = json.loads(meta_row["metadata"]) if meta_row else {}
        return MLPModel(weights, biases, metadata)


def forward(weights: Sequence[np.ndarray], biases: Sequence[np.ndarray], x: np.ndarray) -> np.ndarray:
    """``a ← max(0, a·W + b)`` for hidden layers, ``a·W + b`` for the output layer."""
    a = x
    last = len(weights) - 1
    for k, (w, b) in enumerate(zip(weights, biases)):
        a = a @ w + b
        if k < last:
            a = np.maximum(a, 0.0)
    return a[:, 0]


def formula_network(d: int, hidden: Sequence[int] = HIDDEN) -> MLPModel:
    """A network with fixed weights: ``W[i, j] = ((i + 2j + l) mod 7 − 3) / 1e6``, ``b[j] = 0.01·l``.

    Used to check the forward pass at scale against an independent computation.
    """
    sizes = [d, *hidden, 1]
    weights, biases = [], []
    for layer in range(1, len(sizes)):
        n_in, n_out = sizes[layer - 1], sizes[layer]
        i = np.arange(n_in)[:, None]
        j = np.arange(n_out)[None, :]
        weights.append((((i + 2 * j + layer) % 7) - 3) / 1_000_000.0)
        biases.append(np.full(n_out, 0.01 * layer))
    return MLPModel(weights, biases, {"kind": "formula"})


# ---------------------------------------------------------------------------------------------
# Training state: flat vectors of parameters and Adam moments.


def _shapes(d: int, hidden: Sequence[int]) -> list[tuple[int, int]]:
    sizes = [d, *hidden, 1]
    return [(sizes[k], sizes[k + 1]) for k in range(len(sizes) - 1)]


def _n_params(shapes: Sequence[tuple[int, int]]) -> int:
    return sum(a * b + b for a, b in shapes)


def _unflatten(theta: np.ndarray, shapes: Sequence[tuple[int, int]]):
    ws, bs, k = [], [], 0
    for a, b in shapes:
        ws.append(theta[k:k + a * b].reshape(a, b))
        k += a * b
        bs.append(theta[k:k + b])
        k += b
    return ws, bs


def _flatten(ws: Sequence[np.ndarray], bs: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.concatenate([w.ravel(), b]) for w, b in zip(ws, bs)])


def initial_parameters(d: int, config: MLPConfig) -> np.ndarray:
    """Glorot-uniform hidden layers and zero biases; the output layer starts at zero.

    A zero output layer makes the untrained network predict the (standardised) mean label, so
    training starts from the mean baseline and every descent step improves on it.
    """
    rng = np.random.default_rng(config.seed)
    ws, bs = [], []
    shapes = _shapes(d, config.hidden)
    for k, (a, b) in enumerate(shapes):
        if k == len(shapes) - 1:
            ws.append(np.zeros((a, b)))
        else:
            limit = np.sqrt(6.0 / (a + b))
            ws.append(rng.uniform(-limit, limit, size=(a, b)))
        bs.append(np.zeros(b))
    return _flatten(ws, bs)


def loss_and_gradient(
    theta: np.ndarray, x: np.ndarray, y: np.ndarray, shapes, out: np.ndarray | None = None
) -> tuple[float, np.ndarray]:
    """Batch mean squared error and its gradient with respect to the flat parameters.

    The gradient is written to ``out``, if given. Everything is computed in the precision of the arguments.
    """
    out = np.empty_like(theta) if out is None else out
    ws, bs = _unflatten(theta, shapes)
    gws, gbs = _unflatten(out, shapes)
    acts = [x]
    a = x
    last = len(ws) - 1
    for k, (w, b) in enumerate(zip(ws, bs)):
        a = a @ w
        a += b
        if k < last:
            np.maximum(a, 0.0, out=a)
        acts.append(a)
    err = acts[-1][:, 0] - y
    mse = float(np.mean(err * err))
    delta = (2.0 / len(y)) * err[:, None]
    for k in range(last, -1, -1):
        np.matmul(acts[k].T, delta, out=gws[k])
        np.sum(delta, axis=0, out=gbs[k])
        if k > 0:
            delta = delta @ ws[k].T
            delta *= acts[k] > 0
    return mse, out


def adam_step(theta, m, v, t, g, config: MLPConfig):
    """One Adam update (bias correction folded into the step size)."""
    t = t + 1
    m = config.beta1 * m + (1 - config.beta1) * g
    v = config.beta2 * v + (1 - config.beta2) * g * g
    lr_t = config.learning_rate * np.sqrt(1 - config.beta2 ** t) / (1 - config.beta1 ** t)
    theta = theta - lr_t * m / (np.sqrt(v) + config.epsilon)
    return theta, m, v, t


def _batch_step(theta, m, v, t, x, y, shapes, config):
    """One Adam step on a batch (standardised units); returns the new state and the batch MSE."""
    mse, g = loss_and_gradient(theta, x, y, shapes)
    theta, m, v, t = adam_step(theta, m, v, t, g, config)
    return theta, m, v, t, mse


def train_shard(
    pdf: pd.DataFrame, state: np.ndarray, t0: int, epochs: Sequence[int], shapes, config: MLPConfig,
    x_mean: np.ndarray, x_scale: np.ndarray, y_mean: float, y_scale: float,
) -> dict:
    """Run Adam over one shard's batches for the given epochs, from the broadcast state.

    Returns the shard's state after the last of them and, per epoch, the sum of batch losses
    weighted by batch rows (in the label's units).
    """
    p = _n_params(shapes)
    theta, m, v = state[:p].copy(), state[p:2 * p].copy(), state[2 * p:].copy()
    x = (np.stack(pdf["features"].to_numpy()).astype(np.float64) - x_mean) / x_scale
    y = (pdf["label"].to_numpy(dtype=np.float64) - y_mean) / y_scale
    batches = pdf["local_batch"].to_numpy()
    shard = int(pdf["shard"].iloc[0])
    index = {}
    for i, b in enumerate(batches):
        index.setdefault(int(b), []).append(i)
    t = t0
    loss_sums = []
    for epoch in epochs:
        loss_sum = 0.0
        for b in schedule.epoch_order(config.seed, epoch, shard, list(index)):
            rows = np.array(index[b])
            theta, m, v, t, mse = _batch_step(theta, m, v, t, x[rows], y[rows], shapes, config)
            loss_sum += mse * len(rows) * y_scale * y_scale
        loss_sums.append(loss_sum)
    return {
        "shard": shard,
        "rows": len(pdf),
        "loss_sums": loss_sums,
        "steps": t - t0,
        "state": np.concatenate([theta, m, v]).tolist(),
    }


def _shard_trainer(bc, epochs: Sequence[int], shapes, config: MLPConfig, scaling):
    """The per-shard function of a block of epochs; the state arrives through broadcast ``bc``."""
    x_mean, x_scale, y_mean, y_scale = scaling

    def train(parts: list[pd.DataFrame]) -> pd.DataFrame:
        st, t0 = bc.value
        pdf = pd.concat(parts, ignore_index=True)
        res = train_shard(pdf, st, t0, epochs, shapes, config, x_mean, x_scale, y_mean, y_scale)
        return pd.DataFrame([res])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Shards follow each other within a partition: one is held at a time.
        shard, parts = None, []
        for batch in batches:
            for number, rows in batch.groupby("shard", sort=False):
                if parts and number != shard:
                    yield train(parts)
                    parts = []
                shard = number
                parts.append(rows)
        if parts:
            yield train(parts)

    return run


@dataclass
class TrainingResult:
    model: MLPModel
    losses: list[tuple[int, int, float]]  # (epoch, rows, row-weighted mean batch loss)


def _scaling(train: DataFrame, d: int):
    aggs = []
    for i in range(d):
        xi = F.get(F.col("features"), i)
        aggs += [F.avg(xi).alias(f"m{i}"), F.stddev_pop(xi).alias(f"s{i}")]
    aggs += [F.avg("label").alias("ym"), F.stddev_pop("label").alias("ys"), F.count(F.lit(1)).alias("n")]
    row = train.agg(*aggs).first()
    x_mean = np.array([row[f"m{i}"] or 0.0 for i in range(d)])
    x_scale = np.array([row[f"s{i}"] or 0.0 for i in range(d)])
    x_scale[~(x_scale > 0)] = 1.0
    y_scale = row["ys"] if row["ys"] and row["ys"] > 0 else 1.0
    return x_mean, x_scale, float(row["ym"] or 0.0), float(y_scale), int(row["n"])


def _fold_scaling(theta, shapes, x_mean, x_scale, y_mean, y_scale) -> tuple[list, list]:
    """Fold input standardisation into layer 1 and the label scaling into the last layer."""
    ws, bs = _unflatten(theta, shapes)
    ws = [w.copy() for w in ws]
    bs = [b.copy() for b in bs]
    w1 = ws[0] / x_scale[:, None]
    bs[0] = bs[0] - (x_mean / x_scale) @ ws[0]
    ws[0] = w1
    ws[-1] = ws[-1] * y_scale
    bs[-1] = bs[-1] * y_scale + y_mean
    return ws, bs


def fit_mlp(
    train: DataFrame,
    d: int,
    config: MLPConfig = MLPConfig(),
    key: str = "parcelid",
    metadata: dict | None = None,
) -> TrainingResult:
    """Train on ``(key, features, label)`` rows; returns the model and the per-epoch loss table."""
    spark = train.sparkSession
    sc = spark.sparkContext
    x_mean, x_scale, y_mean, y_scale, n = _scaling(train, d)
    shapes = _shapes(d, config.hidden)
    p = _n_params(shapes)
    content = [key, "features", "label"]
    keyed = schedule.with_row_id(train.select(*content), content)
    n_shards = schedule.shard_count(n, config.shard_rows)
    batched = schedule.assign_batches(keyed, n_shards, config.batch_size, config.seed, key=key)
    # The sharded rows are written once to the shared checkpoint folder: every epoch reads them
    # back instead of recomputing the ranking and sharding, and a lost executor only re-reads.
    ensure_checkpoint_dir(spark)
    shards = batched.select("shard", "local_batch", "features", "label").checkpoint(eager=True)
    theta = initial_parameters(d, config)
    state = np.concatenate([theta, np.zeros(p), np.zeros(p)])
    t = 0
    losses = []
    out_schema = "shard int, rows long, loss_sums array<double>, steps long, state array<double>"
    for epoch in range(1, config.epochs + 1):
        epochs = [epoch]
        bc = sc.broadcast((state, t))
        run = _shard_trainer(bc, epochs, shapes, config, (x_mean, x_scale, y_mean, y_scale))
        per_shard = shards.mapInPandas(run, out_schema)
        summary = per_shard.select(
            "rows", "loss_sums", "steps", array_to_vector("state").alias("state"),
            array_to_vector("loss_sums").alias("loss_sums_v"),
        ).agg(
            Summarizer.mean(F.col("state"), F.col("rows").cast("double")).alias("state"),
            Summarizer.sum(F.col("loss_sums_v")).alias("loss_sums"),
            F.sum("rows").alias("rows"),
            F.max("steps").alias("steps"),
        ).select(
            vector_to_array("state").alias("state"), vector_to_array("loss_sums").alias("loss_sums"),
            "rows", "steps",
        ).first()
        bc.unpersist()
        state = np.array(summary["state"], dtype=np.float64)
        t += int(summary["steps"])
        rows = int(summary["rows"])
        for epoch, loss_sum in zip(epochs, summary["loss_sums"]):
            losses.append((epoch, rows, float(loss_sum) / rows if rows else float("nan")))
    ws, bs = _fold_scaling(state[:p], shapes, x_mean, x_scale, y_mean, y_scale)
    meta = {"config": asdict(config), "d": d, "shards": n_shards, **(metadata or {})}
    return TrainingResult(MLPModel(ws, bs, meta), losses)


def losses_frame(spark: SparkSession, losses: Sequence[tuple[int, int, float]]) -> DataFrame:
    """The training loss table: ``(epoch, rows, loss)``."""
    return spark.createDataFrame(list(losses), "epoch int, rows bigint, loss double")
