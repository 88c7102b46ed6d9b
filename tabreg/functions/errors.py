"""Prediction-error expressions and result-run naming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAN = float("nan")
INF = float("inf")


def abs_error(predict: Column, fact: Column) -> Column:
    """|predict - fact|; NaN when predict is NaN or fact is NULL."""
    return F.when(fact.isNull() | F.isnan(predict), F.lit(NAN)).otherwise(F.abs(predict - fact))


def rel_error(predict: Column, fact: Column) -> Column:
    """|predict - fact| / fact, signed by fact, never trimmed or clipped.

    A zero fact gives +inf, or NaN when predict is also 0; a NULL fact or NaN predict gives NaN.
    Written with ``when`` so that no division by zero is ever evaluated.
    """
    return (
        F.when(fact.isNull() | F.isnan(predict), F.lit(NAN))
        .when(fact == 0, F.when(predict == 0, F.lit(NAN)).otherwise(F.lit(INF)))
        .otherwise(F.abs(predict - fact) / fact)
    )


def run_name(file_name: Column) -> Column:
    """A result file's run: its name without the last dot and what follows ('' without a dot)."""
    return F.regexp_extract(file_name, r"^(.*)\.[^.]*$", 1)


# Bands of the true assessed value: label and upper bound (dollars); the last band is open.
VALUE_BANDS = [
    ("<100k", 100_000),
    ("100k-250k", 250_000),
    ("250k-500k", 500_000),
    ("500k-1m", 1_000_000),
    (">=1m", None),
]


def value_band(value: Column) -> Column:
    """The band of an assessed value: '<100k', '100k-250k', '250k-500k', '500k-1m' or '>=1m'."""
    out = None
    for label, upper in VALUE_BANDS:
        if upper is None:
            out = out.otherwise(F.lit(label))
        elif out is None:
            out = F.when(value < upper, F.lit(label))
        else:
            out = out.when(value < upper, F.lit(label))
    return out
