"""Whether one prediction run is better than another, or only luckier: intervals for the difference of medians."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators import evaluate
from tabreg.operators.ranking import rank_within
from tabreg.sources.tables import prediction_runs

LEAST_ERRORS = 50
DRAWS = 10_000
# Kept ranks reach this many times the square root of a run's size from its middle: ten standard deviations.
REACH = 5
# Kept ranks per square root of the size; between them the nearest one stands in.
DENSITY = 100


def resampled_medians(n: int, ranks: np.ndarray, values: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """Medians of samples drawn anew from ``n`` values with replacement, as many as they are.

    No sample is drawn in full. Its k-th smallest value is the one at the share ``U`` of the ranks, where ``U`` is the
    k-th smallest of ``n`` uniform numbers, which follows a beta distribution. ``ranks`` are the 0-based
    ranks at which ``values`` are known.
    """
    rng = np.random.default_rng(seed)
    low = (n + 1) // 2
    share = rng.beta(low, n - low + 1, draws)
    shares = [share]
    if n % 2 == 0:  # the other middle value is the smallest of those above
        shares.append(1 - (1 - share) * rng.random(draws) ** (1 / (n - low)))
    found = []
    for u in shares:
        rank = np.ceil(u * n) - 1
        right = np.clip(np.searchsorted(ranks, rank), 1, len(ranks) - 1)
        found.append(values[right - (rank - ranks[right - 1] < ranks[right] - rank)])
    return np.mean(found, axis=0)


def compare_medians(errors: DataFrame, by: str, value: str) -> DataFrame:
    """For each pair of groups with at least ``LEAST_ERRORS`` rows, the difference of their medians with a 95% interval.

    Returns ``a, b, n_a, n_b, q50_a, q50_b, difference, low, high``, ``a`` before ``b``. Groups are ranked over many tasks, and
    only the ranks around the middle go on, so a group may hold most of the rows. ``value`` must be finite.
    """
    sizes = errors.groupBy(by).agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_ERRORS)
    ranked = rank_within(errors.select(by, value), [by], value).join(sizes, by)
    middle, root = F.col("n") / 2, F.sqrt("n")
    step = F.greatest(F.lit(1), F.floor(root / DENSITY))
    exact = F.col("position").isin(F.floor(middle), F.floor((F.col("n") - 1) / 2))
    near = ranked.where((F.abs(F.col("position") - middle) <= REACH * root) & ((F.col("position") % step == 0) | exact))
    known = near.groupBy(by, "n").agg(F.array_sort(F.collect_list(F.struct("position", F.col(value).alias("value")))).alias("known"))

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, n, ranks, values in zip(batch["name"], batch["n"], batch["ranks"], batch["values"]):
                q50 = float(np.mean(values[np.searchsorted(ranks, [(n - 1) // 2, n // 2])]))
                medians = resampled_medians(n, ranks, values, DRAWS, zlib.crc32(name.encode()))
                yield pd.DataFrame({"name": [name], "n": [n], "q50": [q50], "medians": [medians]})

    groups = known.select(F.col(by).cast("string").alias("name"), "n", F.col("known.position").alias("ranks"), F.col("known.value").alias("values"))
    groups = groups.mapInPandas(resample, "name string, n long, q50 double, medians array<double>")
    first, second = (groups.select(*[F.col(c).alias(f"{c}_{side}") for c in groups.columns]) for side in "ab")
    pairs = first.join(second, F.col("name_a") < F.col("name_b"))
    differences = F.array_sort(F.zip_with("medians_a", "medians_b", lambda a, b: a - b))
    return pairs.withColumn("differences", differences).select(
        F.col("name_a").alias("a"), F.col("name_b").alias("b"), "n_a", "n_b", "q50_a", "q50_b", (F.col("q50_a") - F.col("q50_b")).alias("difference"),
        F.get("differences", round(0.025 * DRAWS)).alias("low"), F.get("differences", round(0.975 * DRAWS)).alias("high"),
    )


def compare_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of result files, the difference of their median relative errors with a 95% interval."""
    finite = F.abs("predict") < float("inf")
    errors = evaluate.with_errors(prediction_runs(spark, tables_dir).where(finite & (F.abs("fact") < float("inf")) & (F.col("fact") != 0)))
    found = compare_medians(errors, "file_name", "rel_error")
    return found.withColumnsRenamed({"a": "file_a", "b": "file_b"})
