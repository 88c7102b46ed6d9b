"""Keyed uniform numbers for reproducible sampling and splitting.

``unit_hash(salt, key)`` maps a key to [0, 1): the first 8 hex digits of MD5 of the UTF-8 text
``salt + key``, read as an integer and divided by 2^32. It depends only on the key, never on row
order or partitioning, and the same formula is easy to state in SQL, so samples and splits are
portable across engines and reruns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TWO_POW_32 = 4294967296.0

SAMPLE_SALT = "sample:16:"
SPLIT_SALT = "split:16:"


def unit_hash(salt: str, key: Column) -> Column:
    """Uniform number in [0, 1) from ``md5(salt + key)``; ``key`` is cast to its decimal text."""
    text = F.concat(F.lit(salt), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def in_sample(key: Column, fraction: float = 0.1, salt: str = SAMPLE_SALT) -> Column:
    """True for keys drawn into a ``fraction`` sample."""
    return unit_hash(salt, key) < F.lit(fraction)


def split_label(
    key: Column, train_fraction: float = 0.8, salt: str = SPLIT_SALT
) -> Column:
    """'train' for keys whose hash falls below ``train_fraction``, else 'test'."""
    return F.when(unit_hash(salt, key) < F.lit(train_fraction), F.lit("train")).otherwise(
        F.lit("test")
    )


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Two independent hashes of a row's values (96 bits together), for telling rows apart.

    Grouping by the fingerprint instead of every column keeps shuffles to a few bytes per row;
    two different rows of one key share a fingerprint with probability about n²/2⁹⁷ for n rows.
    Spark's row hashes skip NULLs, so the positions of the NULLs enter as a bitmask (one bit per
    column, so up to 63 columns per bitmask word). Negative zero is folded into zero first, as
    Spark's grouping does; NaN values all hash alike.
    """
    values = []
    for f in df.schema.fields:
        c = F.col(f.name)
        values.append(c + F.lit(0.0) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c)
    names = [f.name for f in df.schema.fields]
    masks = []
    for start in range(0, len(names), 63):
        bits = [
            F.when(F.col(n).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
            for i, n in enumerate(names[start:start + 63])
        ]
        mask = bits[0]
        for b in bits[1:]:
            mask = mask + b
        masks.append(mask)
    hashed = [*values, *masks]
    return [F.xxhash64(*hashed).alias("_fp1"), F.hash(*hashed).alias("_fp2")]
