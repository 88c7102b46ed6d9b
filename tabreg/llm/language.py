"""Language identification with character language models.

One interpolated Kneser-Ney model of four-letter sequences is learned per language, from counts
that Spark gathers over all labelled documents. The models are sorted arrays of n-gram keys with
one column of log-probabilities per language; a text gets the language whose model has the lowest
cross-entropy per letter. A limit rejects texts that no model describes; it is learned from every
labelled document, each measured by models of documents that it is not among.

All that an n-gram's probability depends on, apart from the single letters, shares its last letter but
one. Models too large to broadcast are therefore cut into parts by that letter, and the n-grams of
the texts are joined with them part by part.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.text import checkpointed, column, unused
from tabreg.sources.tables import read_table

ORDER = 4
BITS = 16
UNKNOWN = "und"
DISCOUNT = 0.75
# N-gram counts of all languages that one part of the models is built from. A single part is broadcast.
PART = 1 << 21
# Tasks that share the texts' n-grams of one part.
COPIES = 4


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """Per code point its 16-bit code: 0 for anything but a letter, lower case for capitals."""
    codes = np.zeros(0x110000, dtype=np.uint64)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            lower = ord(char.lower()[0])
            codes[point] = (lower ^ (lower >> BITS) * 40503) & 0xFFFF or 1
    return codes


def _blocks(texts: list[str | None], most: int = 1 << 17) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``most`` characters (a longer text is alone)."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text or "") > most:
            yield block
            block, size = [], 0
        block.append(text or "")
        size += len(block[-1])
    if block:
        yield block


def letter_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the four-letter sequences of all texts, and the number of the text each is from.

    A key holds four 16-bit letter codes, the last in the lowest bits. A run of anything but letters is
    one gap (code 0); a text begins after a gap and ends with one, and has no keys without letters.
    """
    joined = "\0".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = _letter_codes()[points]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 1 for t in texts])
    keep = codes != 0
    keep[1:] |= keep[:-1]
    codes, owner = codes[keep], owner[keep]
    keys = codes.copy()
    for back in range(1, ORDER):
        same = owner[back:] == owner[:-back]
        keys[back:] |= (codes[:-back] * same) << np.uint64(BITS * back)
    return keys, owner


def count_ngrams(rows: DataFrame) -> DataFrame:
    """``lang, ngram, n0, n1`` from ``lang, half, text``: how often each half of the texts has an n-gram.

    Each task sums up its own rows first.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (lang, half), own in batch.groupby(["lang", "half"]):
                for texts in _blocks(own["text"].tolist(), 1 << 19):
                    keys, n = np.unique(letter_ngrams(texts)[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "ngram": keys.view(np.int64), "n0": n * (half == 0), "n1": n * (half == 1)})

    counts = rows.mapInPandas(count, "lang string, ngram long, n0 long, n1 long")
    return counts.groupBy("lang", "ngram").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


@dataclass
class NgramTables:
    """Kneser-Ney models of several languages, or the part of them for some last letters but one.

    ``keys[k]`` are the sorted keys of the (k+1)-grams any language has, ``logs[k]`` their
    log-probabilities with one column per language, ``gaps[k]`` (by sorted context) the log weight a
    language leaves to the lower order after that context.
    """

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    gaps: list[np.ndarray]

    def log_probability(self, ngrams: np.ndarray) -> np.ndarray:
        """Log-probability of each n-gram's last letter after the others, by language."""
        out = np.zeros((len(ngrams), len(self.languages)), dtype=np.float32)
        left = np.arange(len(ngrams))
        for order in range(len(self.keys), 0, -1):
            wanted = ngrams[left] & np.uint64((1 << (BITS * order)) - 1)
            at, found = _find(self.keys[order - 1], wanted)
            out[left[found]] += self.logs[order - 1][at[found]]
            left, wanted = left[~found], wanted[~found]
            if not len(left):
                return out
            at, found = _find(self.contexts[order - 1], wanted >> np.uint64(BITS))
            out[left[found]] += self.gaps[order - 1][at[found]]
        # A letter that no language has: as likely as one of 65,536.
        out[left] -= BITS * np.log(2)
        return out

    def costs(self, keys: np.ndarray, owner: np.ndarray, size: int, squares: bool) -> np.ndarray:
        """Per text the sum of its letters' costs (negative log-probabilities) by language.

        With ``squares``, as many columns follow with the sums of the squared costs.
        """
        logs = self.log_probability(keys)
        columns = [-logs[:, k] for k in range(len(self.languages))]
        columns += [c.astype(float) ** 2 for c in columns] if squares else []
        return np.stack([np.bincount(owner, c, minlength=size) for c in columns], axis=1)


@dataclass
class LanguageModel:
    """The models of all languages, and what their texts cost.

    ``tables`` are the models if one part holds them, else a DataFrame ``part, row, data`` with the
    pickled tables of ``parts`` parts. ``mean`` and ``spread`` are, per language, the mean and standard
    deviation of a letter's cost in texts that the measuring model was not learned from.
    """

    languages: list[str]
    tables: NgramTables | DataFrame
    parts: int
    mean: np.ndarray
    spread: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), dtype=bool)


def kneser_ney(counts: pd.DataFrame, languages: list[str], letters: pd.DataFrame | None = None) -> NgramTables:
    """Interpolated Kneser-Ney models from ``lang, ngram, n``.

    The highest order uses the counts, each lower order the number of different letters that
    precede an n-gram. Each seen n-gram gives up ``DISCOUNT`` of its count, which its context
    hands to the lower order; below single letters all 65,536 codes are equally likely. If ``counts``
    are only a part, ``letters`` has the counts of single letters (``lang, ngram, n``) over all parts.
    """
    tables: list[list[pd.DataFrame]] = [[] for _ in range(ORDER)]
    shift = np.uint64(BITS)
    for lang in languages:
        own = counts[counts["lang"] == lang]
        grams, n = own["ngram"].to_numpy().view(np.uint64), own["n"].to_numpy().astype(float)
        levels = {ORDER: (grams, n)}
        for order in range(ORDER - 1, 0, -1):
            lower, n_before = np.unique(levels[order + 1][0] & np.uint64((1 << (BITS * order)) - 1), return_counts=True)
            levels[order] = (lower, n_before.astype(float))
        if letters is not None:
            single = letters[letters["lang"] == lang].sort_values("ngram")
            levels[1] = single["ngram"].to_numpy().view(np.uint64), single["n"].to_numpy().astype(float)
        below_keys, below = np.empty(0, dtype=np.uint64), np.empty(0)
        for order in range(1, ORDER + 1):
            grams, n = levels[order]
            contexts, inverse = np.unique(grams >> shift, return_inverse=True)
            total = np.bincount(inverse, n)
            gap = np.bincount(inverse) * DISCOUNT / total
            if order == 1:
                lower = np.full(len(grams), 2.0 ** -BITS)
            else:
                at, _ = _find(below_keys, grams & np.uint64((1 << (BITS * (order - 1))) - 1))
                lower = below[at]
            share = (n - DISCOUNT) / total[inverse] + gap[inverse] * lower
            by = np.argsort(grams)
            below_keys, below = grams[by], share[by]
            tables[order - 1].append((below_keys, np.log(below), contexts, np.log(gap)))

    model = NgramTables(languages, [], [], [], [])
    for order in range(1, ORDER + 1):
        own = tables[order - 1]
        keys = np.unique(np.concatenate([t[0] for t in own]))
        contexts = np.unique(np.concatenate([t[2] for t in own]))
        gaps = np.zeros((len(contexts), len(languages)), dtype=np.float32)
        for k, table in enumerate(own):
            at, found = _find(table[2], contexts)
            gaps[found, k] = table[3][at[found]]
        # Where a language lacks an n-gram that another has, it falls back to its lower orders.
        logs = model.log_probability(keys)
        at, found = _find(contexts, keys >> shift)
        logs[found] += gaps[at[found]]
        for k, table in enumerate(own):
            at, found = _find(table[0], keys)
            logs[found, k] = table[1][at[found]]
        model.keys.append(keys)
        model.logs.append(logs.astype(np.float32))
        model.contexts.append(contexts)
        model.gaps.append(gaps)
    return model


def _tables(counts: DataFrame, n: Column, languages: list[str], parts: int) -> DataFrame:
    """``part, row, data``: the pickled models of ``n`` for each part of ``counts``."""
    own = checkpointed(counts.select("lang", "ngram", n.alias("n")).where("n > 0"))
    pairs = own.select("lang", F.col("ngram").bitwiseAND(F.lit((1 << (2 * BITS)) - 1)).alias("pair")).distinct()
    letters = pairs.groupBy("lang", F.col("pair").bitwiseAND(F.lit((1 << BITS) - 1)).alias("ngram")).agg(F.count("*").alias("n"))
    letters = letters.toPandas()

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        tables = kneser_ney(rows[rows["n"] > 0], languages, letters)
        return pd.DataFrame({"part": rows["part"].iloc[:1], "row": -1, "data": [pickle.dumps(tables)]})

    part = F.shiftrightunsigned("ngram", BITS).bitwiseAND(F.lit((1 << BITS) - 1)) % parts
    # One row without a count for each part, as texts may have letters that no count has.
    every = counts.sparkSession.range(parts).selectExpr("id AS part", "'' AS lang", "0L AS ngram", "0L AS n")
    rows = own.select(part.alias("part"), "lang", "ngram", "n").union(every)
    return checkpointed(rows.groupBy("part").applyInPandas(build, "part long, row long, data binary"))


def learn_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", part: int = PART
) -> LanguageModel:
    """Learn one model per value of ``lang_col`` from all rows that have a text and a language.

    The texts are dealt into halves, equal texts into the same one. What a letter costs is measured on each half
    with models of the other; the models returned are those of both.
    """
    rows = docs.where(column(lang_col).isNotNull() & column(text_col).isNotNull()).select(
        column(lang_col).cast("string").alias("lang"), column(text_col).alias("text"),
        F.pmod(F.xxhash64(column(text_col)), F.lit(2)).cast("int").alias("half"),
    )
    counts = checkpointed(count_ngrams(rows))
    sizes = {r.lang: r.n for r in counts.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages, parts = sorted(sizes), max(1, -(-sum(sizes.values()) // part))
    if not languages:
        return LanguageModel([], NgramTables([], [], [], [], []), 1, np.zeros(0), np.zeros(0))
    columns = [F.col("n0"), F.col("n1"), F.col("n0") + F.col("n1")]
    if parts == 1:
        held = counts.toArrow().to_pandas()
        found = [held["n0"], held["n1"], held["n0"] + held["n1"]]
        tables = [kneser_ney(held[["lang", "ngram"]].assign(n=n)[n > 0], languages) for n in found]
    else:
        tables = [_tables(counts, n, languages, parts) for n in columns]
    none = np.zeros(len(languages))
    first, second, both = (LanguageModel(languages, t, parts, none, none) for t in tables)

    place = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int")

    def measure(half: int, model: LanguageModel) -> pd.DataFrame:
        found = with_costs(rows.where(F.col("half") == half), model, "text", "cost", squares=True).groupBy("lang").agg(
            F.sum("cost.n").alias("n"), F.sum(F.element_at("cost.sums", place)).alias("cost"),
            F.sum(F.element_at("cost.sums", place + len(languages))).alias("square"),
        )
        return found.toPandas().set_index("lang").reindex(languages).fillna(0)

    # One after the other, so that no worker holds two models.
    sums = measure(1, first) + measure(0, second)
    n = np.maximum(sums["n"].to_numpy(), 1)
    both.mean = sums["cost"].to_numpy() / n
    both.spread = np.sqrt(np.maximum(sums["square"].to_numpy() / n - both.mean ** 2, 0))
    return both


def with_costs(docs: DataFrame, model: LanguageModel, text_col: str, name: str, squares: bool = False) -> DataFrame:
    """Add ``name``: ``struct<n, letters, sums>`` with the number of a text's n-grams, that of its letters, and ``NgramTables.costs``."""
    if model.parts > 1:
        return _with_joined_costs(docs, model, text_col, name, squares)
    shared = docs.sparkSession.sparkContext.broadcast(model.tables)

    @F.pandas_udf("n long, letters long, sums array<double>")
    def costs(texts: pd.Series) -> pd.DataFrame:
        parts = [pd.DataFrame(columns=["n", "letters", "sums"])] if texts.empty else []
        for block in _blocks(texts.tolist()):
            keys, owner = letter_ngrams(block)
            parts.append(_sums(shared.value, keys, owner, len(block), squares))
        return pd.concat(parts)

    return docs.withColumn(name, costs(column(text_col)))


def _sums(tables: NgramTables, keys: np.ndarray, owner: np.ndarray, size: int, squares: bool) -> pd.DataFrame:
    return pd.DataFrame({
        "n": np.bincount(owner, minlength=size),
        "letters": np.bincount(owner, (keys & np.uint64(0xFFFF)) != 0, minlength=size).astype(int),
        "sums": list(tables.costs(keys, owner, size, squares)),
    })


def _with_joined_costs(docs: DataFrame, model: LanguageModel, text_col: str, name: str, squares: bool) -> DataFrame:
    """``with_costs`` for models in several parts: each part's tables are followed by the n-grams to look up in them."""
    row, parts = unused(docs, "row"), model.parts
    rows = checkpointed(docs.withColumn(row, F.monotonically_increasing_id()))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["row"].to_numpy()
            for block in _blocks(batch["text"].tolist()):
                keys, owner = letter_ngrams(block)
                own, ids = ids[:len(block)], ids[len(block):]
                if not len(keys):
                    continue
                part = (keys >> np.uint64(BITS) & np.uint64(0xFFFF)).astype(np.int64) % parts
                order = np.lexsort((owner, part))
                keys, owner, part = keys[order], owner[order], part[order]
                starts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])])
                data = [k.tobytes() for k in np.split(keys, starts[1:])]
                yield pd.DataFrame({"part": part[starts], "row": own[owner[starts]], "data": data})

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = None
        for batch in batches:
            for _, own in batch.groupby((batch["row"] < 0).cumsum()):
                if own["row"].iloc[0] < 0:
                    tables, own = pickle.loads(own["data"].iloc[0]), own.iloc[1:]
                if own.empty:
                    continue
                grams = [np.frombuffer(d, dtype=np.uint64) for d in own["data"]]
                owner = np.repeat(np.arange(len(own)), [len(g) for g in grams])
                yield _sums(tables, np.concatenate(grams), owner, len(own), squares).assign(row=own["row"].to_numpy())

    texts = rows.select(F.col(row).alias("row"), column(text_col).alias("text"))
    dealt = texts.mapInPandas(deal, "part long, row long, data binary").withColumn("copy", F.pmod("row", F.lit(COPIES)))
    tables = model.tables.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(COPIES - 1).cast("long"))))
    sorted_rows = tables.unionByName(dealt).repartition("part", "copy").sortWithinPartitions("part", "copy", "row")
    found = sorted_rows.mapInPandas(look_up, "row long, n long, letters long, sums array<double>")
    size = len(model.languages) * (1 + squares)
    sums = [F.coalesce(F.sum(F.col("sums")[k]), F.lit(0.0)) for k in range(size)]
    found = found.groupBy(F.col("row").alias(row)).agg(
        F.struct(F.sum("n").alias("n"), F.sum("letters").alias("letters"), F.array(*sums).alias("sums")).alias(name)
    )
    return rows.join(found, row, "left").drop(row)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row of ``docs`` (replacing such columns).

    ``lang_pred`` is the language with the lowest cross-entropy per letter (the first by name of
    equals), ``und`` for a null text, one without letters, or a model without languages; ``score``
    is its probability against the other languages, 0 for ``und``. A text is rejected if it is
    ``und`` or its cross-entropy lies so far above that of the language's other texts that no chance
    variation of its length explains it.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "rejected": F.lit(True)})
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    mean, spread = model.mean, model.spread

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def identify(n: pd.Series, letters: pd.Series, sums: pd.Series) -> pd.DataFrame:
        if n.empty:
            return pd.DataFrame(columns=["lang_pred", "score", "rejected"])
        letters = letters.to_numpy()
        cost = np.stack(sums.to_list()) / np.maximum(n.to_numpy(), 1)[:, None]
        best = cost.argmin(axis=1)
        least = cost[np.arange(len(cost)), best]
        # Neighbouring letters depend on each other, so long texts count as 100 letters.
        odds = np.exp(-(cost - least[:, None]) * np.minimum(letters, 100)[:, None])
        allowed = mean[best] + spread[best] * (2 + 5 / np.sqrt(np.maximum(letters, 1)))
        some = letters > 0
        return pd.DataFrame({
            "lang_pred": names[np.where(some, best, -1)],
            "score": np.where(some, 1 / odds.sum(axis=1), 0.0),
            "rejected": ~some | (least > allowed),
        })

    costs, found = unused(docs, "costs"), unused(docs, "found")
    zeros = F.array(*[F.lit(0.0)] * len(model.languages))
    parts = [F.coalesce(F.col(costs)[c], other) for c, other in (("n", F.lit(0)), ("letters", F.lit(0)), ("sums", zeros))]
    fields = {c: F.col(found)[c] for c in ("lang_pred", "score", "rejected")}
    return with_costs(docs, model, text_col, costs).withColumn(found, identify(*parts)).withColumns(fields).drop(found, costs)


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the language of every document with models learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_languages(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
