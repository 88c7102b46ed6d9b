"""Column expressions for reading values: presence tests, trimming and decimal parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# White space trimmed from values: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"
# Characters a decimal number is written with.
DECIMAL_CHARS = "0123456789.eE+-"
INTEGER_CHARS = "0123456789+-"


def is_present(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """True when a value is neither NULL nor (for floating types) NaN; zero counts as present."""
    c = F.col(c) if isinstance(c, str) else c
    if dtype is not None and not isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNotNull()
    return c.isNotNull() & ~F.isnan(c)


def present_in(df: DataFrame, name: str) -> Column:
    """``is_present`` for a column of ``df``, using its declared type."""
    return is_present(F.col(name), df.schema[name].dataType)


def all_present(df: DataFrame, names: list[str]) -> Column:
    """True when every listed column of ``df`` is present."""
    cond = F.lit(True)
    for name in names:
        cond = cond & present_in(df, name)
    return cond


def trim_ws(c: Column) -> Column:
    """Trim white space from both ends of a string (no regular expression involved)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def _only(chars: str, trimmed: Column) -> Column:
    return F.length(F.translate(trimmed, chars, "")) == 0


def is_decimal_text(trimmed: Column) -> Column:
    """True when trimmed text is a decimal number, with an optional exponent.

    Equivalent to ``DECIMAL_PATTERN``: only sign, digit, point and exponent characters, in an
    order the double parser accepts (which rules out 'inf', 'NaN' and hexadecimal forms).
    """
    return (F.length(trimmed) > 0) & _only(DECIMAL_CHARS, trimmed) & trimmed.try_cast("double").isNotNull()


def is_integer_text(trimmed: Column, sql_type: str = "int") -> Column:
    """True when trimmed text is an integer (``INTEGER_PATTERN``) that fits ``sql_type``."""
    return (F.length(trimmed) > 0) & _only(INTEGER_CHARS, trimmed) & trimmed.try_cast(sql_type).isNotNull()


def is_missing_text(trimmed: Column) -> Column:
    """Text that means 'no value' in a numeric field: empty, or 'nan' in any case."""
    return trimmed.isNull() | (trimmed == "") | (F.lower(trimmed) == "nan")


def parse_decimal(text: Column) -> Column:
    """Lenient number: trimmed decimal text as double; empty, 'nan' or unreadable text gives NULL."""
    t = trim_ws(text)
    return F.when(_only(DECIMAL_CHARS, t), t.try_cast("double"))


def is_unreadable(text: Column) -> Column:
    """True for numeric text that is neither missing nor a decimal number (e.g. 'N/A', '1,200')."""
    t = trim_ws(text)
    return ~is_missing_text(t) & ~is_decimal_text(t)


def parse_decimal_strict(text: Column, where: Column) -> Column:
    """Strict number: like ``parse_decimal`` but unreadable text fails the job.

    ``where`` is a string column naming the record, put into the error message.
    """
    t = trim_ws(text)
    return (
        F.when(is_missing_text(t), F.lit(None).cast("double"))
        .when(is_decimal_text(t), t.try_cast("double"))
        .otherwise(
            F.raise_error(F.concat(F.lit("unreadable number '"), t, F.lit("' in "), where)).cast(
                "double"
            )
        )
    )
