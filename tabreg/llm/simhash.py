"""Near-duplicate detection with SimHash fingerprints and a binary-trie self-join.

Each text becomes a 64-bit fingerprint; texts whose fingerprints differ in few bits are linked.
Equal fingerprints are one node from the start. Fingerprints within ``max_bits`` of each other
agree on at least ``blocks - max_bits`` of ``blocks`` blocks of bits, so the self-join is dealt out by the
values of such block combinations: each task joins the tries of its groups with themselves. Pairs of trie nodes
are followed down together; a pair is given up once the bits in which it differs exceed the
budget, or once everything below it is linked already. Groups too large for one task are cut into
parts, and every pair of parts is joined. Tasks return at most one link per fingerprint
they hold, and connected components are found by repeated joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.text import checkpointed, column, unused
from tabreg.operators.ranking import join_on_keys
from tabreg.sources.tables import read_table

SEED = 42
# Fingerprints of one group that are joined in one task; larger groups are cut into parts.
PART = 20_000
# Node pairs followed at once.
FRONT = 1 << 20


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text's ``shingle``-word runs, as an unsigned 64-bit number.

    Words are separated by ASCII white space, A-Z is lower-cased. A bit is set if more than half of
    the runs' hashes (XXH64 with seed 42, repeats included) have it. Fewer words count as one run; a text
    without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(first, last.tolist())], dtype=">u8")
    bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text_col: str, shingle: int, name: str) -> DataFrame:
    """Add the SimHash as a (signed) long column ``name``."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return docs.withColumn(name, simhash(column(text_col)))


def trie_links(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Join each group's fingerprints with themselves; links that connect all pairs in reach.

    Rows are sorted by group and fingerprint and distinct. A trie node is a range of rows that share their first bits;
    node pairs are followed from the top bit down, many at a time. Returns the two
    ends (row numbers) of at most one link per row.
    """
    n = len(prints)
    label = np.arange(n)
    links: list[tuple[np.ndarray, np.ndarray]] = []
    # Per bit from the top, how many of the first i rows have it set: where a node splits in two.
    ones = [np.r_[0, np.cumsum((prints >> np.uint64(63 - d)) & np.uint64(1))].astype(np.int32) for d in range(64)]
    bounds = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True]).astype(np.int32)
    pairs = np.stack([bounds[:-1], bounds[1:], bounds[:-1], bounds[1:], np.zeros(len(bounds) - 1, np.int32)])
    stack = [(0, pairs)]
    # Per row, in how many places before it the component changes: equal at both ends of a node
    # that is linked already.
    changes = np.arange(n)
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > FRONT:
            # Pairs that differ least go first: they link most of what the others would.
            pairs = pairs[:, np.argsort(pairs[4], kind="stable")]
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, half:]), (depth, pairs[:, :half])]
            continue
        a0, a1, b0, b1, cost = pairs
        linked = (changes[a1 - 1] == changes[a0]) & (changes[b1 - 1] == changes[b0]) & (label[a0] == label[b0])
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[single & ~linked], b0[single & ~linked]
        near = np.bitwise_count(prints[x] ^ prints[y]) <= max_bits
        if near.any():
            _connect(label, x[near], y[near], links)
            changes[1:] = np.cumsum(label[1:] != label[:-1])
        a0, a1, b0, b1, cost = pairs[:, ~linked & ~single]
        if not len(a0):
            continue
        am, bm = a1 - (ones[depth][a1] - ones[depth][a0]), b1 - (ones[depth][b1] - ones[depth][b0])
        more, same = cost < max_bits, a0 == b0
        children = np.concatenate([
            np.stack([a0, am, b0, bm, cost]),
            np.stack([am, a1, bm, b1, cost]),
            np.stack([a0, am, bm, b1, cost + 1])[:, more],
            np.stack([am, a1, b0, bm, cost + 1])[:, more & ~same],
        ], axis=1)
        filled = (children[1] > children[0]) & (children[3] > children[2])
        stack.append((depth + 1, children[:, filled]))
    if not links:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    return np.concatenate([x for x, _ in links]), np.concatenate([y for _, y in links])


def _connect(label: np.ndarray, x: np.ndarray, y: np.ndarray, links: list) -> None:
    """Merge the components of ``x`` and ``y`` in ``label`` and note the links that did it."""
    while True:
        lx, ly = label[x], label[y]
        apart = lx != ly
        if not apart.any():
            return
        x, y, lx, ly = x[apart], y[apart], lx[apart], ly[apart]
        high, low = np.maximum(lx, ly), np.minimum(lx, ly)
        # One link per component that is taken over, to the smallest label in reach.
        order = np.lexsort((low, high))
        high, low, x, y = high[order], low[order], x[order], y[order]
        first = np.r_[True, high[1:] != high[:-1]]
        links.append((x[first], y[first]))
        parent = np.arange(len(label))
        parent[high[first]] = low[first]
        while True:
            up = parent[parent]
            if (up == parent).all():
                break
            parent = up
        label[:] = parent[label]


def near_links(prints: DataFrame, max_bits: int = 4, part: int = PART) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has distinct fingerprints in column ``print``. Fingerprints linked through others may have no
    link of their own; the connected components are those of all pairs.
    """
    n = prints.count()
    # More blocks as the table grows, so that a group of equal blocks stays small.
    blocks = max_bits + 1
    while n >> (64 * (blocks - max_bits) // blocks) > part // 8 and blocks < 2 * max_bits:
        blocks += 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << (edges[k + 1] - edges[k])) - 1) << edges[k] for k in chosen)
             for chosen in combinations(range(blocks), blocks - max_bits)]
    masks = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    keyed = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(k).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("same"))
        for k, m in enumerate(masks)
    ])).alias("key")).select("print", "key.*")

    large = keyed.groupBy("mask", "same").agg(F.count("*").alias("n")).where(F.col("n") > part)
    parts = F.coalesce(F.ceil(F.col("n") / part), F.lit(1)).cast("int")
    dealt = keyed.join(large, ["mask", "same"], "left").select(
        "mask", "same", "print", parts.alias("parts"), F.pmod(F.hash("print"), parts).alias("own")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = dealt.select("mask", "same", "print", "own", other.alias("other")).select(
        "mask", "same", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print"
    )
    keys = ["mask", "same", "low", "high"]

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            group = (rows[keys] != rows[keys].shift()).any(axis=1).to_numpy().cumsum()
            values = rows["print"].to_numpy().view(np.uint64)
            order = np.lexsort((values, group))
            x, y = trie_links(group[order], values[order], max_bits)
            values = values[order].view(np.int64)
            return pd.DataFrame({"a": values[x], "b": values[y]})

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < 8 * part:
                continue
            rows = pd.concat(held, ignore_index=True)
            # The last group may go on in the next batch.
            last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1).to_numpy()
            held = [rows[last]]
            if not last.all():
                yield links(rows[~last])
        if held:
            yield links(pd.concat(held, ignore_index=True))

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(join, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component``: every node of ``links`` (``a``, ``b``) with the smallest node it is connected to.

    Alternates two steps until nothing changes: each node's larger neighbours are linked to its smallest
    neighbour, then its smaller ones. Both keep the components, and the links end up as stars.
    """
    stars = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())

    before, now = None, summary(stars)
    while now != before:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        stars = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("least"))
        small = stars.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = checkpointed(small.union(least.select("a", F.col("least").alias("b"))).distinct())
        before, now = now, summary(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, print, component_id``: the group of near-duplicates of every row of ``docs``.

    ``component_id`` is the smallest id among all documents reachable over links of at most
    ``max_bits`` differing bits. Null texts and texts without words share fingerprint 0. Rows that
    repeat an id are separate members; a null id never names a group unless no member has an id.
    """
    prints = checkpointed(
        with_fingerprint(docs.select(column(id_col).alias("id"), column(text_col).alias("text")), "text", shingle, "print")
        .select("id", "print")
    )
    nodes = checkpointed(prints.groupBy("print").agg(F.min("id").alias("least")))
    found = components(near_links(nodes.select("print"), max_bits))
    # Both sides are written first, so that the join can split a component that holds most of the fingerprints.
    members = checkpointed(nodes.join(found, F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("component", "print").alias("component")
    ))
    names = checkpointed(members.groupBy("component").agg(F.min("least").alias("component_id")))
    named = members.join(names, "component").select("print", "component_id")
    return prints.join(named, "print").select(F.col("id").alias(id_col), "print", "component_id")


def keep_one_of_each(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of ``docs`` of each group of near-duplicates, all columns: the one with the smallest id.

    Of several rows with that id one stays. A row without an id stays only if no row of its group has one.
    """
    row, key = unused(docs, "row"), unused(docs, "row_key")
    rows = checkpointed(docs.withColumn(row, F.monotonically_increasing_id()))
    order = F.struct(column(id_col).isNull().alias("missing"), column(id_col).alias("id"), F.col(row).alias("row"))
    groups = near_duplicates(rows.withColumn(key, order), shingle, max_bits, key, text_col)
    copies = groups.where(F.col(key) != F.col("component_id")).select(F.col(f"{key}.row").alias(row))
    return rows.join(copies, row, "left_anti").select(*map(column, docs.columns))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint (hexadecimal) and group of near-duplicates."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    groups = near_duplicates(docs)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
