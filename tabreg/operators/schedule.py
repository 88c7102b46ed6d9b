"""Mini-batch schedules for data-parallel training.

Rows are hashed into shards of bounded size; inside a shard, rows are ordered by a keyed digest
and cut into consecutive batches (the last one may be short). Batch membership is fixed for all
epochs; each epoch visits a shard's batches in an order given by the digest of
``seed:epoch:shard:batch``. The same rule is evaluated by Spark (for the schedule table) and by
the per-shard trainer (``epoch_order``), so both agree without shipping the schedule around.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.operators.ranking import rank_within

DEFAULT_SHARD_ROWS = 50_000
# Global batch ids are ``shard * BATCH_STRIDE + batch within shard``.
BATCH_STRIDE = 1_000_000_000


def with_row_id(df: DataFrame, content: Sequence[str]) -> DataFrame:
    """Add ``row_id``: a 64-bit hash of the row's content (equal rows share it)."""
    return df.withColumn("row_id", F.xxhash64(*[F.col(c) for c in content]))


def with_occurrence(df: DataFrame, key: str) -> DataFrame:
    """Add ``occ``: rows of one key numbered 1, 2, … in ``row_id`` order (equal rows are
    interchangeable).

    Uses the range-partitioned ranking, so a key with very many rows is still spread over tasks.
    """
    others = [c for c in df.columns if c not in (key, "row_id")]
    ranked = rank_within(df, [key], "row_id", tiebreak=[key, "row_id"], keep=others)
    return ranked.withColumn("occ", (F.col("position") + 1).cast("int")).drop("position")


def shard_count(n_rows: int, shard_rows: int = DEFAULT_SHARD_ROWS) -> int:
    """Number of shards so that each holds about ``shard_rows`` rows or fewer."""
    return max(1, math.ceil(n_rows / shard_rows))


def row_digest(seed: int, key: str = "parcelid", row_id: str = "row_id") -> Column:
    """Digest ordering rows inside a shard: ``md5('seed:key:row_id')``."""
    return F.md5(
        F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string"), F.col(row_id).cast("string"))
    )


def assign_batches(
    df: DataFrame,
    n_shards: int,
    batch_size: int,
    seed: int,
    key: str = "parcelid",
    row_id: str = "row_id",
) -> DataFrame:
    """Add ``shard`` (int), ``local_batch`` and global ``batch`` (bigint) to keyed rows.

    A row's shard and place depend only on its key and content, never on partitioning. One
    shuffle by shard; each shard is one bounded window partition.
    """
    shard = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(row_id)), F.lit(n_shards)).cast("int")
    digest = row_digest(seed, key, row_id)
    # Equal rows share a digest; their occurrence number, if there is one, fixes their order.
    order = ["_d", "occ"] if "occ" in df.columns else ["_d"]
    rn = F.row_number().over(Window.partitionBy("shard").orderBy(*order))
    out = (
        df.withColumn("shard", shard)
        .withColumn("_d", digest)
        .withColumn("local_batch", ((rn - 1) / F.lit(batch_size)).cast("bigint"))
        .drop("_d")
    )
    return out.withColumn(
        "batch", F.col("shard").cast("bigint") * F.lit(BATCH_STRIDE) + F.col("local_batch")
    )


def batch_digest(seed: int, epoch: Column, shard: Column, local_batch: Column) -> Column:
    """Digest giving a batch's place in an epoch: ``md5('seed:epoch:shard:batch')``."""
    return F.md5(
        F.concat_ws(
            ":", F.lit(str(seed)), epoch.cast("string"), shard.cast("string"), local_batch.cast("string")
        )
    )


def epoch_order(seed: int, epoch: int, shard: int, local_batches: Sequence[int]) -> list[int]:
    """The shard's batches in the order the epoch visits them (same rule as ``batch_digest``)."""

    def digest(b: int) -> tuple[str, int]:
        return hashlib.md5(f"{seed}:{epoch}:{shard}:{b}".encode()).hexdigest(), b

    return [b for _, b in sorted(digest(b) for b in local_batches)]


def schedule_table(batched: DataFrame, epochs: int, seed: int) -> DataFrame:
    """One row per row and epoch with ``position``: the batch's place in the shard's epoch order.

    The window is partitioned by ``(shard, epoch)``, which the shard partitioning already
    satisfies, so no extra shuffle is needed.
    """
    per_epoch = batched.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    digest = batch_digest(seed, F.col("epoch"), F.col("shard"), F.col("local_batch"))
    order = Window.partitionBy("shard", "epoch").orderBy("_bd", "local_batch")
    return (
        per_epoch.withColumn("_bd", digest)
        .withColumn("position", (F.dense_rank().over(order) - 1).cast("bigint"))
        .drop("_bd")
    )
