"""Document operators against plain Python versions, on small rows with odd cases among them."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tabreg.llm import chat, fingerprint, language, licences, line_dedup, mixing, packing, quality, simhash
from tabreg.llm.token_counts import PieceCounter, count_tokens, piece_counter
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_lines string, pos int, line_doc int"

# Invented texts: null, empty, blank, one word, repeats, other scripts, a long one, and a text that spells a
# special token. The last three columns clash with names the operators use or return.
TEXTS = [
    None, "", " \n\t ", "word", "Word", "same line here\nother line one", "SAME line here \nother line two",
    "same line here\nsame line here", "a  b\n\nc", "naïve Straße ÉCOLE\nsame line here", "日本語 текст", "x <|endoftext|> y",
    "the quick brown fox jumps over the lazy dog. " * 400, "the quick brown fox jumps over the lazy dog. " * 400,
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a", "b.c"][i % 3], "kept?", 7, 8) for i, t in enumerate(TEXTS)]
    rows += [rows[5], (None, "same line here\nwithout an id", "en", "a", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shared_lines_match_sql(spark, sf001):
    con = duck(sf001)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf001}/documents.parquet'")
    assert_same(spark_rows(line_dedup.shared_line_report(spark, sf001)), duck_rows(con, line_dedup.SHARED_LINE_REPORT_SQL))


def test_shared_lines_of_odd_rows(odd_docs, no_docs):
    out = line_dedup.drop_shared_lines(odd_docs)
    assert sorted(out.columns) == sorted({*odd_docs.columns, "n_dropped"})
    rows = out.collect()
    assert len(rows) == len(TEXTS) + 2
    text = {r.doc_id: r.text for r in rows}
    assert text[5] == "same line here\nother line one" and text[6] == "other line two"
    assert text[7] == "" and text[9] == "naïve Straße ÉCOLE" and text[0] is None
    assert text[None] == "same line here\nwithout an id"
    assert line_dedup.drop_shared_lines(no_docs).count() == 0
    assert line_dedup.drop_shared_lines(odd_docs, min_docs=9).where("n_dropped > 0").count() == 0


def test_fingerprints(spark, odd_docs):
    tree = fingerprint.merkle_tree(F.col("text"))
    roots = defaultdict(set)
    for r in odd_docs.select("text", tree["root"].alias("root")).collect():
        roots[r.root].add(r.text or "")
    assert all(len(texts) == 1 for texts in roots.values()) and len(roots) == len({t or "" for t in TEXTS}) + 1
    old = "".join(f"Sentence {i} stays.\n" for i in range(60))
    new = old.replace("Sentence 30 stays", "Sentence 30 changed")
    pair = spark.createDataFrame([(old, new)], "old string, new string")
    a, b = fingerprint.merkle_tree(F.col("new")), fingerprint.merkle_tree(F.col("old"))
    got = pair.select(fingerprint.likeness(a, b).alias("near"), fingerprint.edited_sections(a, b).alias("edits")).first()
    changed = hashlib.sha256(b"Sentence 30 changed.").hexdigest()[:32]
    assert 0.95 < got.near < 1 and [p for e in got.edits for p in e.passages] == [changed]


def test_fingerprints_of_texts_without_sentences(spark):
    # Made-up texts without any sign that ends a passage: words, and characters without spaces.
    rng = np.random.default_rng(3)
    words = " ".join(str(w) for w in rng.integers(0, 10**6, 300))
    signs = "".join(chr(0x4E00 + c) for c in rng.integers(0, 3000, 1500))
    rows = [(t, t[:700] + "changed" + t[710:]) for t in (words, signs)] + [("a" * 5000, "a" * 4000 + "b" * 1000)]
    a, b = fingerprint.merkle_tree(F.col("new")), fingerprint.merkle_tree(F.col("old"))
    pairs = spark.createDataFrame(rows, "old string, new string")
    got = pairs.select(fingerprint.likeness(a, b).alias("near"), F.size(F.flatten(b["sections"])).alias("leaves")).collect()
    assert all(0.85 < r.near < 1 and r.leaves > 20 for r in got[:2]) and 0 < got[2].near < 1 and got[2].leaves > 4


def test_edited_texts(spark, sf001):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    ids = sorted(docs, reverse=True)
    after = dict(zip(ids, ids[1:] + ids[:1]))
    rows = fingerprint.edited_fingerprints(spark, sf001).collect()
    assert len(rows) == len(docs)
    for r in rows:
        text = docs[r.doc_id]
        third = len(text) // 3
        edited = text[: len(text) - third] + docs[after[r.doc_id]][:third]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and r.n_chars == len(text)
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1


def test_next_texts_with_missing_and_repeated_ids(spark):
    rows = [(3, "c"), (2, "b"), (2, "b"), (None, "none"), (-1, None)]
    for own in (rows, [(None, "x"), (None, "x")], [(7, "only")]):
        docs = spark.createDataFrame(own, "doc_id long, text string")
        got = {(r.doc_id, r.text): set() for r in docs.collect()}
        for r in fingerprint.with_next_text(docs).collect():
            got[r.doc_id, r.text].add(r.next_text)
        ring = sorted(own, key=lambda r: -np.inf if r[0] is None else r[0], reverse=True)
        want = defaultdict(set)
        for a, b in zip(ring, ring[1:] + ring[:1]):
            want[a].add(b[1])
        assert got == want


def test_mix_with_a_source_without_words(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, "d", "x"), (3, None, None), (4, " ", None)], "doc_id long, text string, source string")
    drawn = {r.id: (r.copies, r.target) for r in mixing.draw_copies(docs).collect()}
    assert drawn[3] == drawn[4] == (1, 0.0) and drawn[1][0] in (1, 2) and drawn[1][1] == 6.0


def test_source_mix(spark, sf001, odd_docs, no_docs):
    rows = mixing.source_mix(spark, sf001).collect()
    assert rows and sorted(map(tuple, rows)) == sorted(map(tuple, mixing.source_mix(spark, sf001).collect()))
    by = defaultdict(list)
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size) and r.target <= 2 * r.source_size + 1e-6
        by[r.source].append(r)
    assert sum(own[0].target for own in by.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for own in by.values():
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 1
    mixed = mixing.mix_sources(odd_docs)
    assert mixed.columns == odd_docs.columns and {r.doc_id for r in mixed.collect()} >= {0, 1, 2}
    assert mixing.mix_sources(no_docs).count() == 0


def test_quality_counts(spark, odd_docs, no_docs):
    trusted = spark.createDataFrame([(12,), (None,), (13,)], "doc_id long")
    for r in quality.judge_quality(odd_docs, trusted).collect():
        text = r.text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and not (r.base_failed and r.kept)
    assert quality.judge_quality(no_docs, trusted).count() == 0


def test_quality_counts_every_trusted_document(spark):
    docs = spark.range(24_000).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"))
    model, _ = quality.fit_quality_model(docs, docs.select("doc_id"), buckets=8)
    good = docs.where(F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(4)) > 0).count()
    want = np.log((good + 1) / (good + 8)) - np.log(24_001 / 24_008)
    assert min(model.first().ratios) == pytest.approx(want, rel=1e-3)


def shuffled_bytes(df):
    """Bytes that the plan of ``df``, once run, gave to its shuffles."""
    df._jdf.collectToPython()
    total, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            total += node.metrics().apply("dataSize").value() if name == "ShuffleExchangeExec" else 0
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


@pytest.mark.parametrize("mark_words", [quality.MARK_WORDS, 1])
def test_quality_moves_only_texts_that_may_be_trusted(spark, mark_words):
    texts = spark.range(2000).selectExpr("nullif(id, 7) AS id", "repeat('word ', 200) AS text")
    texts = texts.union(texts.where("id < 4"))
    ids = spark.createDataFrame([(1,), (1,), (3,), (7,), (None,), (1500,), (9999,)], "id long")
    found = quality.listed_texts(texts, ids, mark_words)
    assert sorted(r.id for r in found.collect()) == [1, 1, 3, 3, 1500]
    # Five texts of 1,000 characters; with a single word of marks, about one in ten of all.
    assert 5_000 < shuffled_bytes(found) < (10_000 if mark_words > 1 else 500_000)


def test_quality_takes_trusted_ids_of_another_type(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"))
    models = [quality.fit_quality_model(docs, docs.select(F.col("doc_id").cast(t)), buckets=8) for t in ("long", "int")]
    assert models[0][0].first() == models[1][0].first() and models[0][1] == models[1][1]


def test_quality_tells_junk_from_prose(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = quality.quality_report(spark, sf001).join(labels, "doc_id").where("NOT base_failed").collect()
    good = [r.kept for r in judged if r.quality == 1]
    junk = [r.kept for r in judged if r.quality == 0]
    assert np.mean(good) > 0.99 and np.mean(junk) < 0.3


def test_near_duplicates_match_brute_force(spark, sf001, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").limit(400).union(
        odd_docs.where("doc_id IS NOT NULL").select(F.col("doc_id") + 10**6, "text").distinct()
    )
    rows = docs.collect()
    prints, parent = {}, {r.doc_id: r.doc_id for r in rows}
    for r in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        runs = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
        prints[r.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(prints)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                x, y = top(a), top(b)
                parent[max(x, y)] = min(x, y)
    got = {r.doc_id: (r.print % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], top(i)) for i in ids}
    assert simhash.keep_one_of_each(odd_docs).columns == odd_docs.columns
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("part", [20_000, 7])
def test_trie_join_connects_all_near_pairs(spark, part):
    rng = np.random.default_rng(part)
    values = set()
    for centre in rng.integers(-(2**63), 2**63, 12):
        for _ in range(30):
            value = int(centre) % 2**64
            for bit in rng.integers(0, 64, rng.integers(0, 6)):
                value ^= 1 << int(bit)
            values.add(value)
    nodes = sorted(v - (v >> 63 << 64) for v in values)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in nodes], "print long"), 4, part)
    found = {r.node: r.component for r in simhash.components(links).collect()}
    near = {v: v for v in nodes}
    for _ in range(len(nodes)):
        before = dict(near)
        for a in nodes:
            near[a] = min(near[b] for b in nodes if ((a ^ b) % 2**64).bit_count() <= 4)
        if near == before:
            break
    assert {v: found.get(v, v) for v in nodes} == near


def test_packing_round_trip(odd_docs, no_docs):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    docs = odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    pieces = packing.pack_documents(docs, folder, size=64, most_open=3).collect()
    ids, filled = defaultdict(dict), defaultdict(list)
    for p in pieces:
        ids[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        filled[p.sequence_id].append((p.offset, p.length))
        assert p.length == len(p.ids) // 4
    for i, text in enumerate(TEXTS):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for start in sorted(ids[i]) for x in ids[i][start]] == want
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64 and at & (at - 1) == 0
    assert packing.pack_documents(no_docs, folder).count() == 0


def test_token_counts_match_a_unigram_tokenizer(odd_docs):
    # A made-up vocabulary with many ties, and characters it lacks.
    scores = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -4.0, "ba": -3.0, "▁a": -5.0, "▁ab": -6.0, "aba": -6.0, "bb": -4.0, "▁▁": -5.0}
    counter = PieceCounter(scores)
    vocab = [("<unk>", 0.0), *[(f"<0x{i:02X}>", -50.0) for i in range(256)], *scores.items()]
    model = Tokenizer(models.Unigram(vocab, unk_id=0, byte_fallback=True))
    counter.unknown = -50.0 - 10.0
    rng = np.random.default_rng(5)
    for _ in range(500):
        text = "".join(rng.choice(list("aabb é"), rng.integers(1, 14)))
        assert counter.count(text) == len(model.encode("▁" + text.replace(" ", "▁")).ids), text
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    whole = piece_counter(model_file)
    for r in count_tokens(odd_docs, model_file).collect():
        assert r.n_tokens == (whole.count_pieces("▁" + r.text.replace(" ", "▁")) if r.text else 0)


def test_language_of_held_out_documents(spark, sf001, odd_docs, no_docs):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = language.language_report(spark, sf001).collect()
    held_out = [r for r in rows if r.held_out]
    assert {r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows} == {True}
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held_out]) > 0.98
    assert sum(r.rejected for r in rows) <= 0.002 * len(rows)
    model = language.learn_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    found = {r.doc_id: r for r in language.identify_language(odd_docs, model).collect()}
    assert [found[i].lang_pred for i in range(3)] == ["und"] * 3 and found[10].rejected and found[0].score == 0
    untaught = language.learn_languages(no_docs)
    assert language.identify_language(odd_docs, untaught).where("lang_pred <> 'und'").count() == 0


def test_language_with_thousands_of_characters(spark):
    # Made-up words of two characters out of 3,500, the common ones far more often, and noise of the same characters.
    rng = np.random.default_rng(1)
    chars = np.array([chr(0x4E00 + i) for i in range(3500)])
    vocabulary = np.array(["".join(w) for w in rng.choice(chars, (8000, 2))])
    weights = 1 / np.arange(1, 8001)
    texts = ["".join(rng.choice(vocabulary, 150, p=weights / weights.sum())) for _ in range(1500)]
    noise = ["".join(rng.choice(chars, 300)) for _ in range(20)]
    rows = [(i, t, "zh") for i, t in enumerate(texts[:1200])] + [(i, f"plain words number {i} here", "en") for i in range(2000, 2100)]
    taught = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    others = [*texts[1200:], *noise, "plain words", None, "..."]
    others = spark.createDataFrame(list(enumerate(others)), "doc_id long, text string")
    whole = language.learn_languages(taught)
    found = sorted(language.identify_language(others, whole).collect(), key=lambda r: r.doc_id)
    assert sum(r.rejected for r in found[:300]) <= 3 and all(r.lang_pred == "zh" for r in found[:300])
    assert [r.lang_pred for r in found[320:]] == ["en", "und", "und"]
    # Models in several parts give the same result.
    parted = language.learn_languages(taught, part=60_000)
    assert parted.parts > 2 and np.allclose(parted.mean, whole.mean) and np.allclose(parted.spread, whole.spread)
    again = sorted(language.identify_language(others, parted).collect(), key=lambda r: r.doc_id)
    assert [(r.lang_pred, r.rejected) for r in again] == [(r.lang_pred, r.rejected) for r in found]
    assert np.allclose([r.score for r in again], [r.score for r in found])


def test_licence_notices(spark, sf001, no_docs):
    found = licences.licence_report(spark, sf001).collect()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", F.posexplode(F.split("text", "\n")).alias("p", "line"))
    want = docs.where("lower(line) RLIKE 'licen[sc]e'").collect()
    assert {(r.doc_id, r.paragraph) for r in found} == {(r.doc_id, r.p) for r in want}
    family = {"MIT": "mit", "Apache": "apache", "GNU": "gpl", "BY-NC": "cc-by-nc"}
    assert all(r.family == next(f for name, f in family.items() if name in r.text) for r in found)
    assert licences.find_licences(no_docs).count() == 0


def test_licence_notices_among_odd_rows(spark, odd_docs):
    # Made-up rows: a notice after an empty line, the same row again, and one without an id.
    text = "word\n\nReleased under the MIT License."
    rows = [(100, text, None, None, None, None, None)] * 2 + [(None, text, None, None, None, None, None)]
    found = licences.find_licences(odd_docs.union(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted((r.doc_id or 0, r.paragraph, r.family) for r in found) == [(0, 2, "mit"), (100, 2, "mit"), (100, 2, "mit")]


def test_licence_notices_in_other_wordings(spark, sf001):
    # Made-up documents: one notice each, between two ordinary lines; the last ones are wrapped.
    wordings = [
        ("mit", "Licensed under the MIT License."), ("bsd", "Licensed under the BSD License."), ("gpl", "Licensed under the GPL."),
        ("gpl", "Licensed under the GNU General Public License, version 2."), ("mit", "The MIT License (MIT)"),
        ("apache", "SPDX-License-Identifier: Apache-2.0"), ("mit", "SPDX-License-Identifier: MIT"), ("lgpl", "Distributed under the terms of the LGPLv3."),
        ("bsd", "Redistribution and use in source and binary forms, with or\nwithout modification, are permitted provided that"),
        ("gpl", "# it under the terms of the GNU General\n# Public License as published by"),
        ("mit", "Permission is hereby granted, free of charge, to any\nperson obtaining a copy of this software and associated"),
    ]
    rows = [(-i, f"The weather was fine.\n{text}\nWe went home early.") for i, (_, text) in enumerate(wordings, 1)]
    rows.append((-99, "She holds a driving license.\nThe students at MIT had permission to leave."))
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    found = licences.find_licences(docs.union(spark.createDataFrame(rows, docs.schema))).where("doc_id < 0").collect()
    got = sorted(((r.doc_id, r.paragraph, r.family, r.text) for r in found), reverse=True)
    assert got == [(-i, 1, *wording) for i, wording in enumerate(wordings, 1)]


def test_licences_told_from_mentions(spark, sf001):
    # Made-up sentences in wordings that the classifier is not trained on.
    want = {
        "This project is not licensed under the GPL.": None,
        "The committee rejected the GPL after a long debate in March.": None,
        "The MIT License fascinates scholars.": None,
        "Some firms ban AGPL code entirely.": None,
        "I wrote my thesis on the Mozilla Public License.": None,
        "They never cared for the\nMIT License.": None,
        "ISC License": "unknown",
        "Distributed under the Eclipse Public License 2.0.": "unknown",
        "Everything in this folder may be copied under the BSD license.": "bsd",
        "This\nsoftware\nis\nreleased\nunder\nthe\nMozilla\nPublic\nLicense,\nversion\n2.0.": "mpl",
        "word " * 5000 + "\n\nMade available under CC BY-SA 4.0.": "cc-by-sa",
    }
    model = licences.fit_licence_model(spark.read.parquet(f"{sf001}/documents.parquet"))
    found = {text: model.notices(f"The weather was fine.\n\n{text}\n\nWe went home early.") for text in want}
    assert {text: [n["family"] for n in own] for text, own in found.items()} == {text: [f] if f else [] for text, f in want.items()}
    for text in licences.UNSEEN_NOTICES[:1] + licences.UNSEEN_MENTIONS[:1]:
        odds = model.odds(text.replace("{}", "GPL"))
        assert np.isclose(odds.sum(), 1) and (model.can_be_notice(text) or 1 - odds[0] < model.least)


def test_chat_repair(spark):
    # Made-up conversations, most of them with broken turn orders.
    talks = {
        1: ["user", "assistant", "user"], 2: ["system", "user", "assistant"], 3: ["user", "user", "assistant"],
        4: ["assistant", "user"], 5: [None], 6: ["user", "assistant", "assistant", "tool", "user"],
        7: ["system", "assistant"], None: ["user", "system"],
    }
    rows = [(c, i, role, None if i == 2 else f"t{i}", 0) for c, roles in talks.items() for i, role in enumerate(roles)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position int")
    for block in (4096, 2):
        out = defaultdict(list)
        for r in chat.repair_conversations(turns, block).collect():
            out[r.conv_id].append(r)
        assert {c: len(own) for c, own in out.items()} == {c: len(roles) for c, roles in talks.items()}
        for conv, own in out.items():
            text = "".join(r.rendered for r in sorted(own, key=lambda r: r.position))
            heads = re.findall(r"<\|(\w+)\|>", text)
            assert re.fullmatch("(system )?(user assistant )*(user )?", " ".join(heads) + " "), (conv, heads)
            price = {"keep": 0, "merge": 1, "relabel": 2, "insert": 3}
            cost = sum(price[step] for r in own for step in r.action.split("+"))
            assert cost == min(_costs([role if role in chat.STATES else "other" for role in talks[conv]]))
    assert chat.repair_conversations(turns.limit(0)).count() == 0


def _costs(roles: list, state: str = "start") -> list[int]:
    """Costs of all ways to repair the turns, tried one by one."""
    if not roles:
        return [0]
    after = {"start": ["system", "user"], "system": ["user"], "user": ["assistant"], "assistant": ["user"]}
    ways = [(0, to) for to in after[state]] + [(3, to) for empty in after[state] for to in after[empty]]
    ways += [(1, state)] if state != "start" else []
    return [cost + 2 * (to != roles[0]) + rest for cost, to in ways for rest in _costs(roles[1:], to)]


@pytest.mark.parametrize("sign", [" ", "a", "\n", "é"])
def test_encoding_of_two_million_equal_signs(sign):
    encode = packing.byte_bpe_encoder(os.environ["TOKENIZER_DIR"])
    text = "word " + sign * 2_000_000
    ids = encode(text)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert tokenizer.decode(ids, skip_special_tokens=False) == text


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "t"), (1, "t"), (2, "t"), (2, "u"), (None, "t"), (None, "v"), (None, "v"), (3, "u")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, row int")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [("t", 1), ("u", 2), ("v", None)]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0
