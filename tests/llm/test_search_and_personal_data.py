"""Ranked search, embedding whitening and personal data against plain versions, odd rows among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tabreg.llm import personal_data, search, whitening
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck

# Invented texts: missing, empty, without terms, repeated, in other scripts, and a long one.
TEXTS = [
    None, "", " -- ! ", "red fox", "red fox", "Red FOX fox", "the red fox jumps over the lazy dog", "naïve Éclair 日本語",
    "fox\x00dog", "the lazy dog " * 100_000, "É é", "dog " + "x" * 2_000_000,
]
QUERIES = ["red fox fox", "the lazy dog", None, "!", "éclair Éclair 日本語", "unheard", "red fox fox"]


def plain_search(texts: list[str | None], queries: list[str | None], top: int) -> set[tuple]:
    def split(text):
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    counts = [Counter(split(t)) for t in texts]
    sizes = [c.total() for c in counts]
    n_docs, n_terms = sum(map(bool, sizes)), sum(sizes)
    found = set()
    for q, query in enumerate(queries):
        scores = []
        for doc, count in enumerate(counts):
            m, score = 75 + 25 * sizes[doc] * n_docs // n_terms, 0
            for term in split(query):
                df, tf = sum(term in c for c in counts), count[term]
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10 ** 9 * tf // (1000 * tf + 12 * m))
            if score:
                scores.append((-score, doc))
        found |= {(q, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return found


@pytest.mark.parametrize("top", [1, 3, 20])
def test_search_matches_a_plain_search(spark, monkeypatch, top):
    monkeypatch.setattr(search, "GROUPS", 1)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, query string, rank int")
    queries = spark.createDataFrame(list(enumerate(QUERIES)), "item_id int, text string")
    out = search.search(docs, queries, top)
    assert out.columns == ["query", "rank", "id", "score"]
    assert set(map(tuple, out.collect())) == plain_search(TEXTS, QUERIES, top)


def test_search_in_several_sets_of_queries(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(5)
    queries = spark.createDataFrame(list(enumerate(QUERIES)), "item_id int, text string")
    monkeypatch.setattr(search, "QUERIES", 2)
    assert set(map(tuple, search.search(docs, queries).collect())) == plain_search(TEXTS, QUERIES, 20)


def test_search_without_documents_or_ids(spark):
    docs = spark.createDataFrame([(None, "red fox"), (7, "red fox"), (7, "red fox"), (9, "dog")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "fox")], "item_id int, text string")
    assert [r.id for r in search.search(docs, queries).orderBy("rank").collect()] == [7, 7, None]
    assert search.search(docs.limit(0), queries).count() == 0
    assert search.search(docs, queries.limit(0)).count() == 0


def test_benchmark_matches_agree_with_sql(spark, sf001):
    con = duck(sf001)
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf001}/{name}.parquet'")
    assert_same(spark_rows(search.benchmark_matches(spark, sf001)), duck_rows(con, search.BENCHMARK_MATCHES_SQL))


def plain_whitening(rows: np.ndarray, fitted: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Whitened rows and the share of variance of each component, from the covariance's eigenvectors."""
    values, vectors = np.linalg.eigh(np.cov(fitted.T.astype(float), bias=True))
    values, vectors = values[::-1][:size], vectors[:, ::-1][:, :size]
    return (rows - fitted.mean(axis=0)) @ vectors / np.sqrt(values), values / np.trace(np.cov(fitted.T.astype(float), bias=True))


def test_whitening_matches_eigenvectors(spark):
    rng = np.random.default_rng(3)
    rows = np.floor(rng.standard_normal((300, 12)) * np.linspace(2, 40, 12)).astype(int) + 1_000_000
    rows[:50] = rows[0]
    # Column names that the operator uses itself, and a row without a vector.
    table = spark.createDataFrame([(i, r, 1) for i, r in enumerate(rows.tolist())] + [(-1, None, 1)], "x long, data array<long>, n int")
    fit = whitening.fit_whitening(table, "data", components=5)
    got = whitening.with_whitened(table, fit, "data").orderBy("x").collect()
    assert got[0].whitened is None and fit.n == 251
    fitted = np.unique(rows, axis=0)
    want, explained = plain_whitening(rows, fitted, 5)
    white = np.array([r.whitened.whitened for r in got[1:]])
    assert np.abs(white * np.sign((white * want).sum(axis=0)) - want).max() < 1e-9
    assert np.allclose(fit.explained, explained, rtol=1e-10) and fit.identity_error < 1e-9
    assert [r.whitened.deviation for r in got[1:]] == ((rows * 251 - fitted.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_bidiagonalisation_finds_repeated_and_missing_values():
    rng = np.random.default_rng(5)
    left, right = (np.linalg.qr(rng.standard_normal((n, 8)))[0] for n in (30, 8))
    x = left * [9, 9, 9, 4, 4, 1, 0, 0] @ right.T
    vectors, values = whitening.bidiagonalise(lambda z: ((x @ z) @ (x @ z), x.T @ (x @ z)), 8, 8)
    assert np.allclose(values, [9, 9, 9, 4, 4, 1])
    assert np.allclose(x.T @ x @ vectors, vectors * values ** 2) and np.allclose(vectors.T @ vectors, np.eye(6))


def test_whitening_of_few_or_equal_rows(spark):
    same = spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "id long, v array<long>")
    for table in (same, same.limit(0), same.where("id = 1")):
        fit = whitening.fit_whitening(table, "v")
        rows = whitening.with_whitened(table, fit, "v").collect()
        assert all(r.whitened.whitened == [] and r.whitened.deviation == 0 for r in rows)
    odd = spark.createDataFrame([([0.5, -0.1],), ([None, 1.0],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), (None,)], "v array<double>")
    assert [r[0] for r in odd.select(whitening.whole_numbers(odd["v"])).collect()] == [[1_000_032, 999_993], None, None, None, None]


# The patterns as usually written. Their searches take quadratic time on long runs.
PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_patterns(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            doubled = sum(int(c) for c in "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(digits[::-1])))
            fits = [
                True, kind != 1 or all(int(part) <= 255 for part in match[0].split(".")),
                14 <= len(digits) <= 19 and doubled % 10 == 0, 10 <= len(digits) <= 15,
            ]
            if fits[kind]:
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def test_patterns_match_plain_searches():
    rng = random.Random(1)
    parts = [*"1209..- @a+()", "b.c", "4111111111111111", "+1 555", "é"]  # invented
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        assert personal_data.pattern_spans(text) == plain_patterns(text), text
    for run in ("1", "a", "@", "+1 ", "1.", "a@b.", " "):
        personal_data.pattern_spans(run * 1_000_000)


@pytest.fixture(scope="module")
def field(spark, sf001):
    return personal_data.learn_mentions(spark.read.parquet(f"{sf001}/documents.parquet"))


def test_mentions_in_other_notations_are_found(field, spark, odd):
    """Held-out accuracy, on texts of other documents with made-up mentions and strangers put in."""
    texts = spark.read.parquet(f"{odd}/documents.parquet").where("length(text) < 9000 AND doc_id % 2 = 0").limit(300)
    words, labels = personal_data.training_words([r.text for r in texts.collect()], seed=5)
    chances, _ = field.marginals(words)
    free = np.array(words.given) < 0
    found = np.where(chances.max(axis=0) >= personal_data.CERTAIN, chances.argmax(axis=0), personal_data.NONE)
    is_mention, named = labels != personal_data.NONE, found != personal_data.NONE
    assert (found == labels)[free & is_mention].mean() > 0.8
    assert (found == labels)[free & named].mean() > 0.85


def test_personal_data_of_odd_rows(field, spark):
    # Made-up numbers and addresses.
    texts = [
        None, "", "no numbers", "Call +1 (017) 555-7713, later 017 555 7713. Not 555-7714, version 2.0.",
        "ann.smith@mail.example.com; ann.smith is away, é 10.20.30.40", "7 " * 200_000 + "a@b.example",
    ]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] * 2, "id long, text string, spans int")
    out = personal_data.with_personal_data(table, field).collect()
    assert len(out) == 12 and out[0].spans == 0
    found = {r.id: [(s.kind, r.text[s.start:s.end], s.matched) for s in r.personal_data] for r in out}
    assert found[0] == found[1] == found[2] == []
    assert found[3] == [("phone", "+1 (017) 555-7713", True), ("phone", "017 555 7713", False)]
    assert found[4] == [("email", "ann.smith@mail.example.com", True), ("email", "ann.smith", False), ("ip", "10.20.30.40", True)]
    assert ("email", "a@b.example", True) in found[5]
    assert personal_data.with_personal_data(table.limit(0), field).count() == 0
    assert (personal_data.learn_mentions(table.limit(0)).words == 0).all()
