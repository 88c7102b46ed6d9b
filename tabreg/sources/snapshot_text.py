"""Reading the yearly snapshot files from their raw text lines.

The raw files are dirty: headers repeat inside files, lines are blank, short or long, quoted fields
hold commas, numbers are written as text such as ``1948.0``, ``nan``, ``N/A`` or ``1,200``, and
some files end every line with a carriage return. Everything here is a built-in expression over
``(file_name, line_no, line)`` rows, so parsing runs inside whole-stage code generation and scales
with the number of lines; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.functions.csvtext import is_blank, raw_fields, strip_cr, unquote
from tabreg.functions.evaluation import computed_once
from tabreg.functions.values import (
    is_decimal_text,
    is_integer_text,
    is_unreadable,
    parse_decimal,
    trim_ws,
)
from tabreg.schema import (
    LABEL_POSITION,
    LINEAR_FEATURE_POSITIONS,
    LINEAR_FEATURES,
    N_SNAPSHOT_FIELDS,
    NUMERIC_POSITIONS,
    PREPARED_COLUMNS,
    SNAPSHOT_HEADER,
    SNAPSHOT_NAMES,
)

HEADER_TOKEN = "parcelid"
# Texts that mean "no value" when inferring a column's type.
NO_VALUE_TEXTS = ["", "nan", "NaN", "N/A"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (line less one trailing CR), ``blank``, ``raw`` (fields with their quotes)
    and ``n_fields``.

    Fields stay quoted in ``raw`` and are unquoted one by one where a job reads them
    (``field``). The split is the expensive step, so it is kept to one evaluation per line
    (``computed_once``) however many later conditions read fields.
    """
    text = strip_cr(F.col("line"))
    parsed = computed_once(
        lines.select(*lines.columns, text.alias("text"), raw_fields(text).alias("raw"))
    )
    return parsed.withColumn("blank", is_blank(F.col("text"))).withColumn(
        "n_fields", F.size("raw").cast("int")
    )


def field(i: int) -> Column:
    """The i-th (0-based) field without its quotes, NULL when the line is shorter."""
    return unquote(F.get(F.col("raw"), i))


def all_fields() -> Column:
    """Every field of the line, unquoted (array<string>)."""
    return F.transform(F.col("raw"), unquote)


def is_record(header_token: str = HEADER_TOKEN, arity: int = N_SNAPSHOT_FIELDS) -> Column:
    """A record: not blank, exactly ``arity`` fields, first field not the header token."""
    return (
        ~F.col("blank")
        & (F.col("n_fields") == arity)
        & ~F.coalesce(field(0) == header_token, F.lit(False))
    )


def snapshot_records(lines: DataFrame) -> DataFrame:
    """Well-formed records of the raw lines, with ``fields`` split; repeated lines each kept."""
    return parse_lines(lines).where(is_record())


def file_year() -> Column:
    """The year in a snapshot file's name, NULL if there is none."""
    year = F.regexp_extract("file_name", r"properties_([0-9]{4})", 1)
    return F.nullif(year, F.lit("")).cast("int")


def whole_number(text: Column) -> Column:
    """Text such as ``1948`` or ``1948.0`` as a bigint; NULL if it is no whole number."""
    value = trim_ws(text).try_cast("decimal(38,10)")
    return F.when(value == F.floor(value), value.try_cast("bigint"))


def typed_records(lines: DataFrame, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Records with their key, year and the numeric columns of both price models as doubles, after ``keep``."""
    names = dict.fromkeys([*PREPARED_COLUMNS, *LINEAR_FEATURES])
    values = [parse_decimal(field(SNAPSHOT_NAMES.index(name))).alias(name) for name in names]
    key = [whole_number(field(0)).alias("parcelid"), file_year().alias("snapshot_year")]
    return computed_once(snapshot_records(lines).select(*keep, *key, *values))


def linear_values(records: DataFrame, strict: bool = False) -> DataFrame:
    """The linear preset's 13 features and the label of each record, as doubles.

    Lenient: empty, 'nan' or unreadable text is NULL. Strict: unreadable text fails the job and
    the error names the file and line.
    """
    positions = [*LINEAR_FEATURE_POSITIONS, LABEL_POSITION]
    cols = [parse_decimal(field(pos)).alias(SNAPSHOT_NAMES[pos]) for pos in positions]
    if strict:
        # A filter, so that the check runs even if none of the values is read.
        bad = F.coalesce(*[F.when(is_unreadable(field(pos)), trim_ws(field(pos))) for pos in positions])
        message = F.concat(
            F.lit("unreadable number '"), bad, F.lit("' in "), F.col("file_name"),
            F.lit(" line "), F.col("line_no").cast("string"),
        )
        records = records.where(F.assert_true(bad.isNull(), message).isNull())
    return records.select("file_name", "line_no", *cols)


def labeled_points(records: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Complete records as ``(file_name, line_no, label, features)``; features in preset order.

    ``extra`` columns (expressions over the record's fields) are carried along.
    """
    names = [f"_x{i}" for i in range(len(LINEAR_FEATURE_POSITIONS))]
    values = computed_once(
        records.select(
            "file_name",
            "line_no",
            parse_decimal(field(LABEL_POSITION)).alias("label"),
            *[parse_decimal(field(p)).alias(n) for p, n in zip(LINEAR_FEATURE_POSITIONS, names)],
            *(extra or []),
        )
    )
    complete = F.col("label").isNotNull()
    for n in names:
        complete = complete & F.col(n).isNotNull()
    others = [c for c in values.columns if c not in ("file_name", "line_no", "label", *names)]
    return values.where(complete).select(
        "file_name", "line_no", "label", F.array(*[F.col(n) for n in names]).alias("features"), *others
    )


def header_scan(lines: DataFrame) -> DataFrame:
    """Read by header: every field as text under its column name, empty as NULL.

    Header lines and blank lines are not data; short rows get NULL in their missing last columns
    and fields after the 58th are dropped.
    """
    parsed = parse_lines(lines)
    data = parsed.where(~F.col("blank") & (F.col("text") != F.lit(SNAPSHOT_HEADER)))
    unquoted = computed_once(data.select("file_name", "line_no", all_fields().alias("_f")))
    cols = [F.nullif(F.get(F.col("_f"), i), F.lit("")).alias(name) for i, name in enumerate(SNAPSHOT_NAMES)]
    return unquoted.select("file_name", "line_no", *cols)


# Type codes of one value when inferring a column's type; a column takes the largest code of
# its values (no value at all reads as double).
_NO_VALUE, _INT, _BIGINT, _DOUBLE, _STRING = 0, 1, 2, 3, 4
_TYPE_NAMES = {_NO_VALUE: "double", _INT: "int", _BIGINT: "bigint", _DOUBLE: "double", _STRING: "string"}


def _type_code(v: Column) -> Column:
    return (
        F.when(v.isNull() | v.isin(NO_VALUE_TEXTS), F.lit(_NO_VALUE))
        .when(is_integer_text(v, "int"), F.lit(_INT))
        .when(is_integer_text(v, "bigint"), F.lit(_BIGINT))
        .when(is_decimal_text(v), F.lit(_DOUBLE))
        .otherwise(F.lit(_STRING))
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer each column's type from all its data values, in one aggregation pass.

    Values are trimmed; '', 'nan', 'NaN' and 'N/A' are no value. int when every value is an
    integer within 32 bits, bigint within 64 bits, double when every value is a decimal number
    (or there is none), string otherwise. Each value gets a type code and each column keeps the
    largest, so the aggregation holds one small integer per column.
    """
    parsed = parse_lines(lines)
    data = parsed.where(~F.col("blank") & (F.col("text") != F.lit(SNAPSHOT_HEADER)))
    # One row per (line, field) keeps every expression small and inside generated code; the
    # grouping by position is partial on every task, so only 58 small rows per task shuffle.
    fields = data.select(F.posexplode(F.slice(F.col("raw"), 1, N_SNAPSHOT_FIELDS)).alias("pos", "f"))
    codes = fields.select("pos", _type_code(trim_ws(unquote(F.col("f")))).alias("code"))
    per_position = codes.groupBy("pos").agg(F.max("code").alias("code"))
    spark = lines.sparkSession
    names = F.array(*[F.lit(n) for n in SNAPSHOT_NAMES])
    positions = spark.range(N_SNAPSHOT_FIELDS).select(
        F.col("id").cast("int").alias("pos"), F.element_at(names, F.col("id").cast("int") + 1).alias("column_name")
    )
    kinds = F.create_map(*[x for k, v in _TYPE_NAMES.items() for x in (F.lit(k), F.lit(v))])
    out = positions.join(F.broadcast(per_position), on="pos", how="left")
    return out.select(
        F.col("pos").alias("position"),
        "column_name",
        kinds[F.coalesce(F.col("code"), F.lit(_NO_VALUE))].alias("inferred_type"),
    )


def validation_report(lines: DataFrame) -> DataFrame:
    """Count, per file, each kind of defect a loader meets.

    lines, headers (equal to the header), blank, short and long (fewer or more than 58 fields),
    records (the rest), repeated (extra copies of a record's text within the file) and
    unreadable (numeric fields of records that are neither missing nor a decimal number).
    Repeats are found by a 128-bit digest of the text, so the shuffle moves digests, not lines.
    """
    parsed = parse_lines(lines)
    kind = (
        F.when(F.col("text") == F.lit(SNAPSHOT_HEADER), F.lit("header"))
        .when(F.col("blank"), F.lit("blank"))
        .when(F.col("n_fields") < N_SNAPSHOT_FIELDS, F.lit("short"))
        .when(F.col("n_fields") > N_SNAPSHOT_FIELDS, F.lit("long"))
        .otherwise(F.lit("record"))
    )
    classified = computed_once(
        parsed.select(
            "file_name",
            "raw",
            kind.alias("kind"),
            F.when(kind == "record", F.unhex(F.md5(F.col("text")))).alias("digest"),
        )
    )
    per_text = classified.groupBy("file_name", "kind", "digest").agg(F.count(F.lit(1)).alias("c"))

    def count_of(k: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("c"))), F.lit(0)).cast("bigint")

    kinds = per_text.groupBy("file_name").agg(
        F.sum("c").cast("bigint").alias("lines"),
        count_of("header").alias("headers"),
        count_of("blank").alias("blank"),
        count_of("short").alias("short"),
        count_of("long").alias("long"),
        count_of("record").alias("records"),
        F.coalesce(F.sum(F.when(F.col("kind") == "record", F.col("c") - 1)), F.lit(0))
        .cast("bigint")
        .alias("repeated"),
    )
    # Unreadable numbers: one row per record field, filtered to numeric positions, counted per
    # file (partial counts on every task).
    cells = classified.where(F.col("kind") == "record").select(
        "file_name", F.posexplode("raw").alias("pos", "f")
    )
    numeric = cells.where(F.col("pos").isin(NUMERIC_POSITIONS))
    unreadable = numeric.groupBy("file_name").agg(
        F.count_if(is_unreadable(unquote(F.col("f")))).cast("bigint").alias("unreadable")
    )
    out = kinds.join(unreadable, on="file_name", how="left")
    return out.select(
        "file_name", "lines", "headers", "blank", "short", "long", "records", "repeated",
        F.coalesce(F.col("unreadable"), F.lit(0)).cast("bigint").alias("unreadable"),
    )
