"""Ranked lexical search: for each query text, the documents that score highest on its terms.

A first pass over the documents counts the queries' terms, in blocks of documents sorted by term, and
writes them down. A second pass ranks. For a query, the bitmaps of its terms give every document of a block
a mask of the terms that it has. Documents with equal masks form a group, whose best possible score follows
from the mask. Groups are scored in descending order of that, until no later one can reach the best
documents found so far. So every document is considered, though most are never scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.llm.text import checkpointed, column
from tabreg.sources.tables import read_table

TOP = 20
# Documents in a block, and bytes of text that are cut into terms at a time.
DOCUMENTS = 4096
PIECE = 1 << 20
# Queries are searched for in sets of about this many, or of about as many characters.
QUERIES = 1024
CHARACTERS = 1 << 22
# Groups that are scored before the best scores are looked at again.
GROUPS = 64
# Stands for a missing document id, so that it ranks behind all others of its score.
NO_ID = (1 << 63) - 1

# Letters A-Z become lower case; all ASCII characters but letters and digits become spaces.
TERM_BYTES = bytes(
    b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()
)


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded size: runs of letters, digits and non-ASCII characters."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _count_terms(texts: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Blocks of documents ``(id, text)``, with how often each has the terms of ``vocabulary``.

    ``ids`` and ``sizes`` (number of terms) are by document; ``term, doc, tf`` by pair of a term and a document that
    has it, sorted by term; ``df`` by term.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS):
                own = batch.iloc[start:start + DOCUMENTS]
                sizes, pairs, counts = [], [], []
                for doc, text in enumerate(own["text"]):
                    size, known = 0, []
                    for piece in terms(text):
                        size += len(piece)
                        known.append(np.array([number[t] for t in piece if t in number], dtype=np.int64))
                    found, tf = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *known]), return_counts=True)
                    sizes.append(size)
                    pairs.append(found * DOCUMENTS + doc)
                    counts.append(tf)
                pair, tf = np.concatenate(pairs), np.concatenate(counts)
                order = np.argsort(pair)
                term, doc = np.divmod(pair[order], DOCUMENTS)
                yield pd.DataFrame({
                    "ids": [own["id"].to_numpy()], "sizes": [np.array(sizes, dtype=np.int64)],
                    "term": [term.astype(np.int32)], "doc": [doc.astype(np.int32)], "tf": [tf[order]],
                    "df": [np.bincount(term, minlength=len(number))],
                })

    schema = "ids array<long>, sizes array<long>, term array<int>, doc array<int>, tf array<long>, df array<long>"
    return texts.mapInPandas(count, schema)


def groups_by_mask(present: np.ndarray) -> np.ndarray:
    """The group of each document (column) by which terms (rows) it has."""
    group = np.zeros(present.shape[1], dtype=np.int64)
    for start in range(0, len(present), 32):
        bits = present[start:start + 32]
        mask = (bits * (1 << np.arange(len(bits), dtype=np.int64))[:, None]).sum(axis=0)
        group = np.unique(group << 32 | mask, return_inverse=True)[1]
    return group


def best_of_block(
    present: np.ndarray, scores: np.ndarray, ids: np.ndarray, top: int, floor: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` documents of a block by descending score, then id: their positions and scores.

    ``scores`` has what each term (row) adds to each document's (column's) score. Documents below the score
    ``floor`` may be missing, those with a score of 0 are.
    """
    group = groups_by_mask(present)
    order = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.r_[True, group[order][1:] != group[order][:-1]])
    ends = np.r_[starts[1:], len(order)]
    most = present[:, order[starts]].T.astype(np.int64) @ scores.max(axis=1)
    by_most = np.argsort(-most, kind="stable")
    found, found_scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for first in range(0, len(by_most), GROUPS):
        chosen = by_most[first:first + GROUPS]
        if most[chosen[0]] < max(floor, 1):
            break
        docs = np.concatenate([order[starts[g]:ends[g]] for g in chosen])
        score = scores[:, docs].sum(axis=0)
        docs, score = np.r_[found, docs[score > 0]], np.r_[found_scores, score[score > 0]]
        best = np.lexsort((ids[docs], -score))[:top]
        found, found_scores = docs[best], score[best]
        if len(found) == top:
            floor = max(floor, int(found_scores[-1]))
    return found, found_scores


def _search(texts: DataFrame, queries: list[str | None], top: int) -> DataFrame:
    """``query, id, score`` of the best documents for each query, by its position in ``queries``."""
    wanted = [[t for piece in terms(q) for t in piece] for q in queries]
    vocabulary = {t: k for k, t in enumerate(sorted({t for own in wanted for t in own}))}
    blocks = checkpointed(_count_terms(texts, vocabulary))
    totals = blocks.select(
        F.size(F.filter("sizes", lambda n: n > 0)).cast("long").alias("docs"),
        F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n).alias("terms"),
    ).agg(F.sum("docs").alias("docs"), F.sum("terms").alias("terms")).first()
    n_docs, n_terms = totals.docs or 0, totals.terms or 1
    by_term = blocks.select(F.posexplode("df").alias("term", "n")).groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    df = np.zeros(len(vocabulary))
    df[by_term["term"].to_numpy(dtype=int)] = by_term["n"]
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
    plans = []
    for own in wanted:
        used, repeats = np.unique(np.array([vocabulary[t] for t in own], dtype=np.int64), return_counts=True)
        plans.append((used, weight[used] * repeats))
    shared = texts.sparkSession.sparkContext.broadcast(plans)

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in shared.value]
        for batch in batches:
            for block in batch.itertuples():
                lengths = 100 - 25 + 25 * block.sizes * n_docs // n_terms
                impact = 1_000_000_000 * block.tf // (1000 * block.tf + 12 * lengths[block.doc])
                for q, (used, weights) in enumerate(shared.value):
                    ids, scores = best[q]
                    starts, ends = np.searchsorted(block.term, used), np.searchsorted(block.term, used, side="right")
                    present = np.zeros((len(used), len(block.ids)), dtype=bool)
                    added = np.zeros(present.shape, dtype=np.int64)
                    for row, (start, end) in enumerate(zip(starts, ends)):
                        docs = block.doc[start:end]
                        present[row, docs] = True
                        added[row, docs] = impact[start:end] * weights[row]
                    if not present.any():
                        continue
                    docs, new = best_of_block(present, added, block.ids, top, int(scores[-1]) if len(scores) == top else 0)
                    ids, scores = np.r_[ids, block.ids[docs]], np.r_[scores, new]
                    order = np.lexsort((ids, -scores))[:top]
                    best[q] = ids[order], scores[order]
        for q, (ids, scores) in enumerate(best):
            if len(ids):
                yield pd.DataFrame({"query": q, "id": ids, "score": scores})

    return blocks.select("ids", "sizes", "term", "doc", "tf").mapInPandas(rank, "query long, id long, score long")


def search(
    docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each query: ``query, rank, id, score``.

    ``query`` is the query's id. Documents have whole numbers as ids; of equal scores the smaller id comes first, a
    missing one last. Repeated rows rank one by one, among documents and queries alike. Null texts and texts
    without terms find nothing and are not found.

    A term scores by its rarity among the documents with terms, and by its frequency in the document, damped
    for long documents. All is computed in whole numbers, so results don't depend on the order of sums.
    """
    ids = F.coalesce(column(id_col).cast("long"), F.lit(NO_ID))
    texts = docs.select(ids.alias("id"), column(text_col).alias("text"))
    asked = queries.select(column(query_id_col).alias("query"), column(query_text_col).alias("text"))
    size = asked.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("characters")).first()
    sets = 1 + max(size.n // QUERIES, size.characters // CHARACTERS)
    results = []
    for k in range(sets):
        own = asked.where(F.pmod(F.xxhash64("query", "text"), F.lit(sets)) == k).toArrow()
        names = docs.sparkSession.createDataFrame(
            [(i, q) for i, q in enumerate(own["query"].to_pylist())], f"number long, query {asked.schema['query'].dataType.simpleString()}"
        )
        by_score = Window.partitionBy("number").orderBy(F.desc("score"), "id")
        found = _search(texts, own["text"].to_pylist(), top).withColumnRenamed("query", "number")
        found = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)
        results.append(names.join(found, "number").select("query", "rank", F.nullif("id", F.lit(NO_ID)).alias("id"), "score"))
    whole = results[0]
    for more in results[1:]:
        whole = whole.union(more)
    return whole


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents closest to each benchmark item, to see where benchmark texts have leaked."""
    found = search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


BENCHMARK_MATCHES_SQL = r"""
WITH doc_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), item_terms AS (
    SELECT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), sizes AS (
    SELECT doc_id, count(*) AS n FROM doc_terms GROUP BY doc_id
), totals AS (
    SELECT count(*) AS n_docs, sum(n)::BIGINT AS n_terms FROM sizes
), frequencies AS (
    SELECT doc_id, term, count(*) AS tf FROM doc_terms GROUP BY doc_id, term
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM frequencies, totals GROUP BY term, n_docs
), scores AS (
    SELECT item_id, doc_id,
        sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (100 - 25 + (25 * n * n_docs) // n_terms))))::BIGINT AS score
    FROM item_terms JOIN weights USING (term) JOIN frequencies USING (term) JOIN sizes USING (doc_id), totals
    GROUP BY item_id, doc_id
), ranked AS (
    SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
    FROM scores WHERE score > 0
)
SELECT item_id, rank, doc_id, score FROM ranked WHERE rank <= 20
"""
