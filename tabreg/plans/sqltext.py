"""Helpers for writing the reference SQL (DuckDB) of the jobs."""

from __future__ import annotations

import re

_ISNAN = re.compile(r"isnan\(([^()]+)\)")


def nan_safe(sql: str) -> str:
    """Spell every ``isnan(x)`` as a test on the value's text.

    DuckDB can fold ``isnan`` on a column read from Parquet to false when the file statistics
    do not record NaN values, which silently keeps NaN rows; the text of a NaN double is always
    ``nan`` (or ``-nan``), which no statistic can rule out.
    """
    return _ISNAN.sub(r"(lower(CAST(\1 AS VARCHAR)) LIKE '%nan%')", sql)
