"""Mixing sources to target weights by repeating and leaving out whole documents.

A source that should supply ``r`` times its words takes each of its documents ``floor(r)`` times,
and once more for a fraction of them. Which documents are in that fraction is decided by pivotal
rounding: two documents with fractional copies exchange mass, by chance in one direction or the
other, until one of them is whole; the other goes on to the next exchange. Mass is counted in words, so
every exchange keeps the source's total. Documents are settled in groups of bounded size; what
each group leaves over is settled in the next, smaller level, until one document per source
remains. Chances are hashes of ids, so a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.text import SPACE, SPACE_RUN, checkpointed, column, let, unused
from tabreg.operators.ranking import join_on_keys, rank_within
from tabreg.sources.tables import read_table

# Documents settled together; what a group leaves over goes to the next level.
GROUP = 128


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); 0 for a null text."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, SPACE_RUN))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, n, target`` per source of ``sizes`` (``source``, ``size``).

    Sources in order of their names (by code point, null last) get the weights in turn, repeating,
    and divide ``share`` times all words by weight. A target stops at ``most`` times its source's
    size, and the excess is divided among the others in the same way until none is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    ranked = rank_within(
        sources.withColumn("all", F.lit(0)), ["all"], "source", keep=["source_size", "n"]
    )
    turns = F.array(*[F.lit(float(w)) for w in weights])
    sources = checkpointed(ranked.select(
        "source", "source_size", "n", turns[(F.col("position") % len(weights)).cast("int")].alias("weight"),
        (most * F.col("source_size")).alias("limit"),
    ))
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    # The level rises as sources reach their limits; each pass caps at least one more, or ends.
    level = 0.0
    while True:
        full = F.col("limit") <= level * F.col("weight")
        capped, weight = sources.agg(
            F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not weight:
            break
        raised = (total - (capped or 0.0)) / weight
        if raised <= level:
            break
        level = raised
    return sources.select(
        "source", "source_size", "n", F.least(F.col("limit"), level * F.col("weight")).alias("target")
    )


def _settle(group: Column, level: int) -> Column:
    """Exchange mass along ``group`` until one document is left: ``struct<rest, done>``."""

    def exchange(state: Column, doc: Column) -> Column:
        def outcome(x: Column) -> Column:
            a, b = x["a"], x["b"]
            # Words that can pass from b to a, and from a to b, before one of them is whole.
            up = F.least((1 - a["part"]) * a["size"], b["part"] * b["size"])
            down = F.least(a["part"] * a["size"], (1 - b["part"]) * b["size"])
            chance = F.pmod(F.xxhash64(F.lit(level), a["id"], b["id"]), F.lit(1 << 52)) / float(1 << 52)
            moved = F.when(chance * (up + down) < down, up).otherwise(-down)
            return let(moved, lambda m: F.struct(
                _with_part(a, a["part"] + m / a["size"]).alias("a"),
                _with_part(b, b["part"] - m / b["size"]).alias("b"),
            ))

        def off(doc: Column) -> Column:
            return F.least(doc["part"], 1 - doc["part"]) * doc["size"]

        return let(
            let(F.struct(state["rest"].alias("a"), doc.alias("b")), outcome),
            lambda x: F.when(
                off(x["a"]) <= off(x["b"]),
                F.struct(x["b"].alias("rest"), F.array_append(state["done"], x["a"]).alias("done")),
            ).otherwise(
                F.struct(x["a"].alias("rest"), F.array_append(state["done"], x["b"]).alias("done"))
            ),
        )

    start = F.struct(group[0].alias("rest"), F.slice(group, 1, 0).alias("done"))
    return F.aggregate(F.slice(group, 2, GROUP * GROUP), start, exchange)


def _with_part(doc: Column, part: Column) -> Column:
    return F.struct(doc["size"].alias("size"), doc["id"].alias("id"), part.alias("part"))


def draw_copies(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns ``source, id, size, source_size, target, copies``, one row per source and id (rows
    sharing both are one document; null is a source, and an id, of its own). Sizes are in words.
    Targets are those of ``source_targets``; the words taken from a source differ from its target
    by at most half the words of one document. Documents without words are taken once.
    """
    sizes = docs.select(
        column(source_col).alias("source"), column(id_col).alias("id"),
        word_count(column(text_col)).alias("size"),
    )
    sizes = checkpointed(sizes.groupBy("source", "id").agg(F.sum("size").alias("size")))
    targets = checkpointed(source_targets(sizes, weights, share, most))
    # A source without words supplies none.
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    drawn = join_on_keys(sizes.where("size > 0"), targets, ["source"]).withColumn("whole", F.floor(ratio))
    part = ratio - F.col("whole")
    groups = F.ceil(F.col("n") / GROUP)
    open_docs = drawn.where(part > 0).select(
        "source", groups.alias("groups"), F.pmod(F.xxhash64("id"), groups).alias("group"),
        F.struct(F.col("size").cast("double").alias("size"), "id", part.alias("part")).alias("doc"),
    )
    largest = targets.agg(F.max("n")).first()[0] or 0
    settled, level = [], 0
    while True:
        # The largest first: small documents then even out what the large ones leave over.
        group = F.sort_array(F.collect_list("doc"), asc=False)
        state = checkpointed(
            open_docs.groupBy("source", "groups", "group").agg(group.alias("docs"))
            .select("source", "groups", "group", _settle(F.col("docs"), level).alias("state"))
        )
        settled.append(state.select("source", F.explode("state.done").alias("doc")))
        rest = state.select("source", "groups", "group", F.col("state.rest").alias("doc"))
        if largest <= GROUP:
            settled.append(rest.select("source", "doc"))
            break
        largest, level = -(-largest // GROUP), level + 1
        fewer = F.ceil(F.col("groups") / GROUP)
        open_docs = rest.select(
            "source", fewer.alias("groups"), F.pmod(F.col("group"), fewer).alias("group"), "doc"
        )
    extra = reduce(DataFrame.union, settled).where("doc.part > 0.5").select(
        "source", "doc.id", F.lit(1).alias("extra")
    )
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("whole") + F.coalesce("extra", F.lit(0)))
    return join_on_keys(
        join_on_keys(sizes, targets, ["source"]).withColumn("whole", F.floor(ratio)),
        extra, ["source", "id"], "left",
    ).select("source", "id", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``draw_copies`` takes it, same columns."""
    drawn = draw_copies(docs, weights, share, most, id_col, text_col, source_col)
    source, doc, copies = (unused(docs, n) for n in ("mix_source", "mix_id", "mix_copies"))
    drawn = drawn.select(
        F.col("source").alias(source), F.col("id").alias(doc),
        F.array_repeat(F.lit(0), F.col("copies")).alias(copies),
    ).where(F.size(copies) > 0)
    same = column(source_col).eqNullSafe(F.col(source)) & column(id_col).eqNullSafe(F.col(doc))
    names = [column(c) for c in docs.columns]
    return docs.join(drawn, same).select(*names, F.explode(copies).alias(copies)).drop(copies)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to the weights 5, 2, 1 and tell how many words each contributes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return draw_copies(docs).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies",
    )
