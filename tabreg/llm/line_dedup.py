"""Removal of lines that several documents share (menus, notices, boilerplate).

Lines are exploded, normalised and hashed; per hash the documents holding it are counted; repeated
lines are dropped by position, and the rest of each text is put together again. Only hashes, ids
and positions are shuffled by line; each text moves once, to meet its list of dropped positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.text import SPACE, ascii_lower, checkpointed, column, let, unused
from tabreg.sources.tables import read_table


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 10,
    min_docs: int = 2,
) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the smallest id holding them.

    Lines are compared without surrounding white space and with A-Z lower-cased; those shorter
    than ``min_chars`` code points always stay. Returns all columns of ``docs``, the text replaced,
    plus ``n_lines`` (before dropping) and ``n_dropped`` (both replace columns of that name).

    A null text counts as one empty line and stays null. Rows that share an id are one document:
    none of their lines is dropped on the other's account. A row without an id cannot be ordered
    against others: it stays as it is and does not count as a holder.
    """
    doc, mark, drop = (unused(docs, n) for n in ("line_doc", "line_mark", "line_drop"))
    text = column(text_col)
    docs = docs.withColumn(mark, F.xxhash64(text))

    keys = F.transform(F.split(ascii_lower(text), "\n"), lambda line: F.btrim(line, F.lit(SPACE)))
    lines = (
        docs.where(column(id_col).isNotNull())
        .select(column(id_col).alias(doc), mark, F.posexplode(keys).alias("pos", "key"))
        .where(F.char_length("key") >= min_chars)
        # Two hashes with different beginnings: 128 bits tell any number of lines apart.
        .select(doc, mark, "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    # Two different ids exist exactly when the smallest and the largest differ.
    many = F.min(doc) < F.max(doc) if min_docs == 2 else F.count_distinct(doc) >= min_docs
    # Written first, so that the join below can split the rows of a very common line.
    shared = checkpointed(
        lines.groupBy("h1", "h2").agg(F.min(doc).alias("first"), many.alias("many"))
        .where("many").drop("many")
    )
    dropped = (
        lines.join(shared, ["h1", "h2"]).where(F.col(doc) != F.col("first"))
        .groupBy(F.col(doc), F.col(mark)).agg(F.collect_set("pos").alias(drop))
        .withColumnRenamed(mark, mark + "2")
    )

    kept = let(
        F.struct(F.split(text, "\n").alias("lines"), F.col(drop).alias("drop")),
        lambda x: F.array_join(
            let(x["lines"], lambda lines: F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), x["drop"]),
                lambda i: lines[i],
            )),
            "\n",
        ),
    )
    joined = docs.join(
        dropped, (column(id_col) == F.col(doc)) & (F.col(mark) == F.col(mark + "2")), "left"
    )
    n_lines = F.coalesce(F.size(F.split(text, "\n")), F.lit(1)).cast("long")
    return joined.withColumns({
        "n_lines": F.when(text.isNull(), F.lit(1)).otherwise(n_lines).cast("long"),
        "n_dropped": F.when(F.col(drop).isNull(), 0).otherwise(F.size(drop)).cast("long"),
        text_col: F.when(F.col(drop).isNull(), text).otherwise(kept),
    }).drop(doc, mark, mark + "2", drop)


def shared_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its lines, how many were dropped as shared, and the SHA-256 of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit("")), 256)
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


SHARED_LINE_REPORT_SQL = r"""
WITH lines AS (
    SELECT doc_id, pos, line,
           translate(trim(line, e' \t\n\x0b\f\r'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(string_split(coalesce(text, ''), e'\n')) AS line,
                 generate_subscripts(string_split(coalesce(text, ''), e'\n'), 1) AS pos
          FROM documents)
), shared AS (
    SELECT key, min(doc_id) AS first FROM lines WHERE length(key) >= 10
    GROUP BY key HAVING count(DISTINCT doc_id) >= 2
), judged AS (
    SELECT l.*, coalesce(s.first <> l.doc_id, false) AS dropped
    FROM lines l LEFT JOIN shared s USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, e'\n' ORDER BY pos) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
