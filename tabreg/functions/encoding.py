"""One-hot encodings as array expressions, evaluated inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabreg.schema import AC_MISSING_CODE


def impute_and_rebase(code: Column, default: int = AC_MISSING_CODE, base: int = 1) -> Column:
    """Fill a missing code with ``default`` and subtract ``base``: 1..13 becomes 0..12, NULL 4.

    Only missing codes are filled; a present code is never replaced.
    """
    return (F.coalesce(code, F.lit(default)) - F.lit(base)).cast("int")


def one_hot_fixed(code: Column, depth: int, element_type: str = "double") -> Column:
    """``depth`` indicators with 1 at the 0-based ``code``; a code outside [0, depth) fails the job."""
    indicators = F.transform(
        F.sequence(F.lit(0), F.lit(depth - 1)), lambda i: (i == code).cast(element_type)
    )
    out_of_range = code.isNull() | (code < 0) | (code >= depth)
    message = F.concat(
        F.lit(f"code outside 0..{depth - 1}: "), F.coalesce(code.cast("string"), F.lit("NULL"))
    )
    return F.when(out_of_range, F.raise_error(message)).otherwise(indicators)


def one_hot_vocabulary(
    value: Column, vocabulary: Sequence[int | float | str], strict: bool = False,
    element_type: str = "double",
) -> Column:
    """One indicator per vocabulary entry, in vocabulary order.

    A value not in the vocabulary gives all zeros, or fails the job when ``strict``.
    """
    vocab = F.array(*[F.lit(v) for v in vocabulary]) if vocabulary else F.array().cast(
        "array<int>"
    )
    indicators = F.transform(vocab, lambda v: (v == value).cast(element_type))
    if not strict:
        return F.coalesce(indicators, F.array_repeat(F.lit(0.0).cast(element_type), len(vocabulary)))
    seen = F.array_contains(vocab, value)
    return F.when(
        ~F.coalesce(seen, F.lit(False)),
        F.raise_error(F.concat(F.lit("value not in vocabulary: "), value.cast("string"))),
    ).otherwise(indicators)


def in_vocabulary(value: Column, vocabulary: Sequence[int | float | str]) -> Column:
    """True when the value is one of the vocabulary entries."""
    if not vocabulary:
        return F.lit(False)
    return F.coalesce(value.isin(list(vocabulary)), F.lit(False))
