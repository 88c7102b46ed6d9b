"""Reproducible samples and splits of any table.

With a key column, membership is a keyed MD5 hash of the key (``functions.hashing``): a key is
in or out with all its rows, and the result depends neither on row order nor on partitioning,
so reruns and other engines agree. Without a key, Spark's seeded Bernoulli sampler is used,
which is reproducible only for the same input partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabreg.functions.hashing import unit_hash


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 16, key: str | None = None) -> DataFrame:
    """A sample without replacement of about ``fraction`` of the rows (or of the keys)."""
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.where(unit_hash(f"sample:{seed}:", F.col(key)) < F.lit(fraction))


def split_rows(
    df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 16, key: str | None = None
) -> list[DataFrame]:
    """Disjoint parts that together hold every row, sized by ``weights``.

    With a key, a key's hash falls in one cumulative range of the normalised weights, so all
    rows of a key land in the same part.
    """
    if key is None:
        return df.randomSplit(list(weights), seed)
    total = float(sum(weights))
    u = unit_hash(f"split:{seed}:", F.col(key))
    parts, low = [], 0.0
    for i, w in enumerate(weights):
        high = 1.0 if i == len(weights) - 1 else low + w / total
        cond = u >= F.lit(low) if i == len(weights) - 1 else (u >= F.lit(low)) & (u < F.lit(high))
        parts.append(df.where(cond))
        low = high
    return parts


def smallest_hashes(df: DataFrame, by: str, key: str, k: int, salt: str) -> DataFrame:
    """Exactly ``k`` distinct keys per group (all of them if there are fewer): those with the smallest hashes.

    The hash is the MD5 of ``salt`` and the key's decimal text. Counts per group, exact to a few hundredths,
    tell below which hash about ``2 * k`` keys of a group lie; only those are shuffled and ranked. That fewer
    than ``k`` lie there is less likely than 1 in 10^50 for ``k`` from 1,000 on; below that the margin is wider.
    """
    rows = df.select(by, key).where(F.col(by).isNotNull() & F.col(key).isNotNull())
    sizes = rows.groupBy(by).agg(F.approx_count_distinct(key, 0.02).alias("keys"))
    share = F.lit(2.0 * k + 1000) / F.greatest("keys", F.lit(1))
    near = rows.join(sizes, by).where(unit_hash(salt, F.col(key)) < share).select(by, key).distinct()
    order = F.md5(F.concat(F.lit(salt), F.col(key).cast("string")))
    ranked = near.withColumn("_rank", F.row_number().over(Window.partitionBy(by).orderBy(order)))
    return ranked.where(F.col("_rank") <= k).select(by, key)
