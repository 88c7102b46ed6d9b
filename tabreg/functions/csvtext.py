"""Quote-aware CSV field splitting of single text lines, as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after a separating comma: either a double-quoted field (a doubled quote inside stands
# for one quote) that ends at a comma or the end of the line, or any text without a comma. The
# quantifiers are possessive: the match never backtracks, so a field may be of any length.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def is_blank(text: Column) -> Column:
    """True for an empty line or one of white space only."""
    return F.length(F.btrim(text, F.lit(" \t\n\r\f\u000b"))) == 0


def raw_fields(text: Column) -> Column:
    """The fields of a line as written, quotes still on (array<string>)."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """A double-quoted field loses its enclosing quotes and a doubled quote inside becomes one."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(text: Column) -> Column:
    """Split a line at commas outside double quotes; quoted fields lose their quotes.

    Fields keep their spaces; an empty field is the empty string; a line without commas has one
    field.
    """
    return F.transform(raw_fields(text), unquote)
