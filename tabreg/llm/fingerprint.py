"""Document fingerprints: a Merkle tree over the passages and sections of a text.

The leaves are digests of passages (a paragraph, a sentence within a longer one, or a piece of a long
sentence, cut where its last characters have a certain hash). A section is
a run of passages that ends after a passage whose digest ends in 0 or 8, so an edit changes the
bounds of its own section only. A section's digest covers its leaves, the root covers the
sections: equal roots mean equal texts, and following the branches that differ leads to the edits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.llm.text import let
from tabreg.sources.tables import read_table

# A passage ends at a line break or after the punctuation that ends a sentence.
PASSAGE_END = r"(?<=[\n.!?])"
# Passages of more characters are cut further: after one in ``PIECE`` runs of four characters, chosen by
# hash, and where none is chosen for a while, after ``LONGEST`` characters.
LONG = 128
PIECE = 32
LONGEST = 512


def _runs(items: Column, is_last: Callable[[Column, Column], Column]) -> Column:
    """An array cut into runs, each up to an item (1-based number ``i``) for which ``is_last(items, i)`` holds."""
    size = F.size(items)
    ends = F.filter(F.sequence(F.lit(1), size), lambda i: (i == size) | is_last(items, i))
    return let(ends, lambda end: F.transform(end, lambda e, k: let(
        F.when(k == 0, F.lit(0)).otherwise(end[F.greatest(k - 1, F.lit(0))]),
        lambda start: F.slice(items, start + 1, e - start),
    )))


def _pieces(passage: Column) -> Column:
    """A long passage cut by its characters, so that an edit changes the pieces around it only."""
    def is_last(chars: Column, i: Column) -> Column:
        return F.pmod(F.xxhash64(*[F.get(chars, i - back) for back in (4, 3, 2, 1)]), F.lit(PIECE)) == 0

    runs = let(F.split(passage, ""), lambda chars: _runs(chars, is_last))
    return F.flatten(F.transform(runs, lambda run: F.split(F.array_join(run, ""), rf"(?s)(?<=\G.{{{LONGEST}}})")))


def merkle_tree(text: Column) -> Column:
    """``struct<root string, sections array<array<string>>>`` of a text.

    ``sections`` holds the leaf digests (32 hex digits each) by section. A null text has the tree
    of the empty one.
    """
    passages = F.flatten(F.transform(
        F.split(F.coalesce(text, F.lit("")), PASSAGE_END),
        lambda p: F.when(F.char_length(p) > LONG, _pieces(p)).otherwise(F.array(p)),
    ))
    leaves = F.transform(passages, lambda p: F.substring(F.sha2(p, 256), 1, 32))

    def sections(leaf: Column) -> Column:
        return _runs(leaf, lambda leaves, i: leaves[i - 1].rlike("[08]$"))

    def root(found: Column) -> Column:
        digests = F.transform(found, lambda s: F.sha2(F.array_join(s, ""), 256))
        return F.sha2(F.array_join(digests, ""), 256)

    return let(let(leaves, sections), lambda s: F.struct(root(s).alias("root"), s.alias("sections")))


def likeness(a: Column, b: Column) -> Column:
    """Share of passages that two trees have in common, 0 to 1; 1 for equal texts.

    Twice the number of common distinct leaves over the sum of both numbers.
    """
    def distinct(tree: Column) -> Column:
        return F.array_distinct(F.flatten(tree["sections"]))

    dice = let(F.struct(distinct(a).alias("a"), distinct(b).alias("b")), lambda x: (
        2.0 * F.size(F.array_intersect(x["a"], x["b"])) / (F.size(x["a"]) + F.size(x["b"]))
    ))
    return F.when(a["root"] == b["root"], F.lit(1.0)).otherwise(dice)


def edited_sections(new: Column, old: Column) -> Column:
    """Where ``new`` differs from ``old``: ``array<struct<section int, passages array<string>>>``.

    Lists the 0-based number of each section of ``new`` that ``old`` lacks, with the digests of
    those of its passages that ``old`` lacks (none if passages only moved or went away).
    """
    return let(
        F.struct(new["sections"].alias("new"), old["sections"].alias("old")),
        lambda x: let(
            F.struct(F.array_except(x["new"], x["old"]).alias("changed"), F.flatten(x["old"]).alias("leaves")),
            lambda y: F.transform(y["changed"], lambda s: F.struct(
                (F.array_position(x["new"], s) - 1).cast("int").alias("section"),
                F.array_except(s, y["leaves"]).alias("passages"),
            )),
        ),
    )


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``: the text of the next document in descending ``doc_id`` (null last), cyclically.

    Ids are cut into ranges of equal numbers of rows, one window partition each, so each text is
    shuffled once. The first row of a range is also needed by the last row of the range before;
    those rows, one per range, are sent to both.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    ids = docs.select("doc_id", place.alias("place"))
    cuts = ids.approxQuantile("place", [k / ranges for k in range(1, ranges)], 0.2 / ranges)
    cutter = Bucketizer(
        splits=sorted({float("-inf"), 0.0, *cuts, float("inf")}), inputCol="place", outputCol="range"
    )
    if not cuts:
        return docs.withColumn("next_text", F.lit(None).cast("string"))
    heads = sorted(
        cutter.transform(ids).groupBy("range").agg(F.max("doc_id").alias("head")).collect(), reverse=True
    )
    # In descending order each range is followed by the next lower one, and the last by the first.
    also = [(nxt["head"], own["range"]) for own, nxt in zip(heads, heads[1:] + heads[:1])]
    also = spark.createDataFrame(also, "head long, also double")

    placed = cutter.transform(docs.withColumn("place", place)).join(
        F.broadcast(also), F.col("doc_id").eqNullSafe(F.col("head")), "left"
    )
    copies = F.array(
        F.struct(F.col("range"), F.lit(False).alias("extra")),
        F.struct(F.col("also").alias("range"), F.lit(True).alias("extra")),
    )
    copies = F.filter(copies, lambda c: c["range"].isNotNull())
    order = Window.partitionBy("copy.range").orderBy("copy.extra", F.desc_nulls_last("doc_id"))
    return (
        placed.select(*docs.columns, F.explode(copies).alias("copy"))
        .withColumn("next_text", F.lead("text").over(order))
        .where(~F.col("copy.extra"))
        .drop("copy")
    )


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, and tell how alike they are.

    The edited form replaces the last third of the text by the beginning of the next document
    (descending id). ``near_edited`` and ``near_next`` are the likeness of the document's tree to
    that of the edited text and that of the next document.
    """
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    n = F.char_length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))
    texts = with_next_text(docs).select(
        "doc_id", n.cast("long").alias("n_chars"), "text", "next_text", edited.alias("edited")
    )
    trees = F.struct(*[merkle_tree(F.col(c)).alias(c) for c in ("text", "edited", "next_text")])
    return texts.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        let(trees, lambda t: F.struct(
            t["text"]["root"].alias("fingerprint"),
            t["edited"]["root"].alias("edited_fingerprint"),
            likeness(t["text"], t["edited"]).alias("near_edited"),
            likeness(t["text"], t["next_text"]).alias("near_next"),
        )).alias("tree"),
    ).select("doc_id", "n_chars", "edited_sha256", "tree.*")
