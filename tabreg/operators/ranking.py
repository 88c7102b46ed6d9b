"""Exact ranks and quantiles within groups that stay correct and balanced when one group is huge.

A window partitioned by the group would sort each group inside one task, so a run holding 40% of
the rows would become one 40% task. Instead:

1. Range-partition on ``(group, value, tiebreak, row number)``; the tiebreak is a hash of the
   row, and the row number tells equal rows apart, so a hot group, a hot value and even one
   repeated row are cut across many partitions. Sort within partitions.
2. Number the rows in sorted order with ``monotonically_increasing_id`` (partition index in the
   high bits, row index in the low bits): within one partition a group's rows are contiguous.
   The numbered rows are written to the checkpoint folder, so every later step sees the same cut.
3. Count rows per ``(partition, group)`` -- a table no larger than partitions + groups -- and turn
   the counts into per-partition offsets with a small window.
4. ``position = offset + (id − first id of the group in the partition)``.

Everything is JVM-side. No side of a join is broadcast by hint: Spark decides by its size.
Ascending order puts +inf after every number and NaN after +inf (Spark's float ordering); NULLs
come last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.session import ensure_checkpoint_dir

# Partition index bits used by monotonically_increasing_id.
_ID_SHIFT = 33


def _num_partitions(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tiebreak: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``position``: the 0-based place of ``value_col`` within its group, ascending.

    Equal values are interchangeable; ``tiebreak`` columns (default: the value and group) feed
    the hash that spreads them. Output: group columns, ``keep`` columns, the value, ``position``.
    """
    group_cols = list(group_cols)
    tb_cols = list(tiebreak) if tiebreak else [*group_cols, value_col, *keep]
    ensure_checkpoint_dir(df.sparkSession)
    value = F.col(value_col)
    order = [*[F.col(c).asc_nulls_last() for c in group_cols], value.asc_nulls_last(),
             F.col("_tb").asc(), F.col("_row").asc()]
    n = _num_partitions(df, num_partitions)
    numbered = (
        df.select(*group_cols, *keep, value_col, F.xxhash64(*tb_cols).alias("_tb"),
                  F.monotonically_increasing_id().alias("_row"))
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_id"), _ID_SHIFT))
        .drop("_tb", "_row")
        .checkpoint()
    )
    parts = numbered.groupBy("_part", *group_cols).agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_c")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = parts.select(
        "_part", *group_cols, "_first",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"),
    )
    joined = join_on_keys(numbered, offsets, ["_part", *group_cols])
    position = (F.col("_offset") + F.col("_id") - F.col("_first")).cast("bigint")
    return joined.select(*group_cols, *keep, value_col, position.alias("position"))


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns appear once (left's)."""
    keys = list(keys)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_rk_{k}")
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(renamed[f"_rk_{k}"])
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def quantiles_at_ranks(
    ranked: DataFrame,
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    qs: Sequence[float],
    count_col: str = "count",
) -> DataFrame:
    """Linearly interpolated quantiles from exact ranks.

    ``counts`` holds each group's number of values (``count_col``); the values occupy positions
    ``0 .. count − 1`` of ``ranked``. For each ``q`` the value is taken at position ``(count−1)·q``,
    interpolating between the neighbours; an upper neighbour of +inf with a non-zero fraction
    gives +inf. Groups with no values get NULL. Output: group columns and ``q<k>`` columns.
    """
    group_cols = list(group_cols)
    c = F.col(count_col)
    spec = counts.select(*group_cols, c.alias("_n"))
    picks = []
    for k, q in enumerate(qs):
        pos = (F.col("_n") - 1) * F.lit(float(q))
        lo = F.floor(pos).cast("bigint")
        spec = spec.withColumn(f"_lo{k}", lo).withColumn(f"_fr{k}", pos - lo)
        spec = spec.withColumn(f"_hi{k}", F.least(F.col(f"_lo{k}") + 1, F.col("_n") - 1))
        picks += [f"_lo{k}", f"_hi{k}"]
    r = ranked.alias("r")
    s = spec.alias("s")
    cond = _null_safe_keys(r, s, group_cols)
    wanted = F.lit(False)
    for p in picks:
        wanted = wanted | (F.col("r.position") == F.col(f"s.{p}"))
    hits = r.join(s, cond, "inner").where(wanted).select(
        *[F.col(f"s.{g}").alias(g) for g in group_cols],
        *[F.col(f"s.{p}").alias(p) for p in picks],
        F.col("r.position").alias("_pos"),
        F.col(f"r.{value_col}").alias("_v"),
    )
    aggs = []
    for p in picks:
        aggs.append(F.max(F.when(F.col("_pos") == F.col(p), F.col("_v"))).alias(p))
    picked = hits.groupBy(*group_cols).agg(*aggs)
    out = join_on_keys(
        spec.select(*group_cols, "_n", *[f"_fr{k}" for k in range(len(qs))]),
        picked,
        group_cols,
        "left",
    )
    cols = []
    for k, _ in enumerate(qs):
        lo_v, hi_v, fr = F.col(f"_lo{k}"), F.col(f"_hi{k}"), F.col(f"_fr{k}")
        inf = F.lit(float("inf"))
        val = (
            F.when(F.col("_n") <= 0, F.lit(None).cast("double"))
            .when(fr == 0, lo_v)
            .when(hi_v == inf, inf)
            .otherwise(lo_v + fr * (hi_v - lo_v))
        )
        cols.append(val.alias(f"q{k}"))
    return out.select(*group_cols, *cols)
