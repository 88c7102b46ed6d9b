"""Training the network on shards whose rows are never pooled.

Every shard runs Adam on small batches of its own, and several times an epoch all of them go on from their
average. A shard's batch is the given batch size divided by the number of shards, so an epoch has as
many steps as if the rows were together. The gradients of such small batches vary more, and Adam would answer with smaller
steps. Averaging takes that variation out again, so the second moment is scaled to the full batch. The common model
is the mean of the last epoch's averages, which vary about the optimum the more steps lie between them.

A shard's rows are cut into pieces, written once. A short job trains every shard on one piece and averages
them, so an epoch reads each row once and a task never holds more than a piece, even if there is only
one shard. A barrier stage would need a free core for every shard at the same time, and would start all over
if it lost one executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.operators import mlp
from tabreg.session import ensure_checkpoint_dir

AVERAGES = 10
SMALLEST_BATCH = 5
# Rows of a shard that a task holds at once; larger shards are cut into more pieces.
PIECE_ROWS = 250_000
# Added to both moments: those of idle units would otherwise fade to subnormal numbers, which are slow to compute with.
LEAST = 1e-30


def _packed(
    train: DataFrame, shards: int, pieces: int, x_mean: np.ndarray, x_scale: np.ndarray, y_mean: float, y_scale: float
) -> DataFrame:
    """``shard, rows, x, y``: standardised rows as arrays of 32-bit floats. Rows are dealt in turn.

    Partition ``piece * shards + shard`` holds that piece of that shard, in one row if it has any.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, xs, ys = 0, [], []
        for rows in batches:
            if len(rows):
                shard = int(rows["cell"].iloc[0]) % shards
                xs.append(((np.stack(rows["features"].to_list()) - x_mean) / x_scale).astype(np.float32))
                ys.append(((rows["label"].to_numpy(dtype=float) - y_mean) / y_scale).astype(np.float32))
        if xs:
            x, y = np.concatenate(xs), np.concatenate(ys)
            yield pd.DataFrame({"shard": [shard], "rows": [len(y)], "x": [x.tobytes()], "y": [y.tobytes()]})

    cells = shards * pieces
    dealt = train.select((F.monotonically_increasing_id() % cells).cast("int").alias("cell"), "features", "label")
    ensure_checkpoint_dir(train.sparkSession)
    return dealt.repartitionById(cells, F.col("cell")).mapInPandas(pack, "shard long, rows long, x binary, y binary").checkpoint()


def fit_on_shards(
    train: DataFrame, d: int, shards: int, config: mlp.MLPConfig = mlp.MLPConfig(), averages: int = AVERAGES,
    metadata: dict | None = None,
) -> mlp.MLPModel:
    """Train on ``(features, label)`` rows in ``shards`` shards, which average ``averages`` times an epoch or more.

    They average more often if a shard has more than ``averages * PIECE_ROWS`` rows.
    """
    x_mean, x_scale, y_mean, y_scale, n = mlp._scaling(train, d)
    shapes = mlp._shapes(d, config.hidden)
    theta = mlp.initial_parameters(d, config).astype(np.float32)
    state, steps = np.stack([theta, np.zeros_like(theta), np.zeros_like(theta)]), 0
    batch = min(config.batch_size, max(SMALLEST_BATCH, config.batch_size // shards))
    share = batch / config.batch_size
    pieces = max(averages if shards > 1 else 1, -(-n // (shards * PIECE_ROWS)))
    data = _packed(train, shards, pieces, x_mean, x_scale, y_mean, y_scale).rdd if n else None

    def train_piece(piece, state: np.ndarray, steps: int, epoch: int, number: int) -> tuple[int, int, np.ndarray]:
        """The piece's rows, and the steps and the shard's state after all its batches."""
        y = np.frombuffer(piece.y, dtype=np.float32)
        x = np.frombuffer(piece.x, dtype=np.float32).reshape(len(y), d)
        order = np.random.default_rng([config.seed, epoch, number, piece.shard]).permutation(len(y))
        theta, m, v = state = state.copy()
        # The vectors are updated in place: for small batches, new ones would cost more than the gradient.
        gradient, change = np.empty_like(theta), np.empty_like(theta)
        for rows in np.array_split(order, -(-len(y) // batch)):
            mlp.loss_and_gradient(theta, x[rows], y[rows], shapes, out=gradient)
            steps += 1
            np.multiply(gradient, 1 - config.beta1, out=change)
            change += LEAST
            m *= config.beta1
            m += change
            gradient *= gradient
            gradient *= 1 - config.beta2
            gradient += LEAST
            v *= config.beta2
            v += gradient
            np.sqrt(np.multiply(v, share / (1 - config.beta2 ** steps), out=change), out=change)
            change += config.epsilon
            np.divide(m, change, out=change)
            change *= config.learning_rate / (1 - config.beta1 ** steps)
            theta -= change
        return len(y), steps, state

    common = []
    for epoch in range(config.epochs if n else 0):
        for number in np.random.default_rng([config.seed, epoch]).permutation(pieces).tolist():
            def own(rows, state=state, steps=steps, epoch=epoch, number=number):
                return [train_piece(piece, state, steps, epoch, number) for piece in rows]

            trained = data.context.runJob(data, own, range(number * shards, (number + 1) * shards))
            total = sum(rows for rows, _, _ in trained)
            if total:
                state = sum(after * np.float32(rows / total) for rows, _, after in trained)
                steps = round(sum(after * rows for rows, after, _ in trained) / total)
            if shards > 1 and epoch == config.epochs - 1:
                common.append(state[0])
    theta = np.mean(common or [state[0]], axis=0, dtype=float)
    weights, biases = mlp._fold_scaling(theta, shapes, x_mean, x_scale, y_mean, y_scale)
    return mlp.MLPModel(weights, biases, {"config": asdict(config), "d": d, "shards": shards, **(metadata or {})})
