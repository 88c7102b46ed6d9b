"""Personal data in documents: patterns, and a skip-chain conditional random field for what they miss.

Patterns find well-formed e-mail addresses, IP addresses, card numbers and phone numbers. People then go on
to name the same number in another notation, or only the name of an address. The field labels every word that
could be such a mention. Its potentials look at the word itself and its neighbours, at the label of the next
word, and, over any distance in the document, at the label of a mention of the same digits or name. Loopy
message passing then settles all labels of a document together, with the patterns' finds as given.

The field is trained here, on documents with pattern finds to which mentions in other notations and unrelated
numbers of the same look are added.
"""

from __future__ import annotations

import random
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.text import column
from tabreg.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
NONE = len(KINDS)
# Documents that the field is trained on, and the longest of them in characters.
TRAINING_DOCUMENTS = 500
TRAINING_LENGTH = 20_000
# Hashed features of a word, rounds of message passing, and the probability from which a mention counts.
FEATURES = 1 << 12
ROUNDS = 12
CERTAIN = 0.8
# Digits by which two mentions of a number are known to be the same, from the last.
SAME_DIGITS = 7

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Possessive quantifiers and the looks behind keep the search linear; they don't change what is found.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
DIGITS = re.compile(r"[0-9]+")
SIGN = re.compile("[0-9@]")
EDGES = ".,;:!?\"'()[]{}<>|*#$%&"


def passes_luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        name = NOT_LOCAL.split(text[end:at])[-1]
        domain = DOMAIN.match(text, at) if name else None
        if domain:
            found.append((at - len(name), domain.end()))
        end = domain.end() if domain else at + 1
        at = text.find("@", end)
    return found


def _ips(text: str) -> list[tuple[int, int]]:
    found = []
    for digits in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in digits[0].split(".")):
            found.append(digits.span())
    return found


def _numbers(pattern: re.Pattern, text: str, least: int, most: int, luhn: bool) -> list[tuple[int, int]]:
    found = []
    for number in pattern.finditer(text):
        digits = "".join(DIGITS.findall(number[0]))
        if least <= len(digits) <= most and (not luhn or passes_luhn(digits)):
            found.append(number.span())
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of all finds of the patterns, in order; those of one kind don't overlap."""
    by_kind = [_emails(text), _ips(text), _numbers(CARD, text, 14, 19, True), _numbers(PHONE, text, 10, 15, False)]
    return sorted((start, kind, end) for kind, spans in enumerate(by_kind) for start, end in spans)


@dataclass
class Words:
    """The words of some documents that may be personal data, as nodes of the field.

    ``given`` is the label that the patterns give a word, or -1. ``next_to`` and ``same`` are pairs of nodes:
    neighbouring words, and mentions of the same digits or name.
    """

    doc: list[int]
    span: list[tuple[int, int]]
    given: list[int]
    features: list[list[int]]
    next_to: list[tuple[int, int]]
    same: list[tuple[int, int]]


def _shape(word: str) -> str:
    return re.sub(r"[^\W\d_]+", "a", DIGITS.sub(lambda d: "9" * min(len(d[0]), 20), word[:60]))


def _features(before: str, word: str, after: str) -> list[int]:
    digits = "".join(DIGITS.findall(word))
    shape, around = _shape(word), [re.sub("9+", "9", _shape(w)) for w in (before, after)]
    facts = [
        "any", f"shape {shape}", f"parts {re.sub('9+', '9', shape)}", f"digits {min(len(digits), 20)}",
        f"before {around[0]}", f"after {around[1]}", f"check {14 <= len(digits) <= 19 and passes_luhn(digits)}",
    ]
    return [zlib.crc32(f.encode("utf-8", "surrogatepass")) % FEATURES for f in facts]


def add_words(words: Words, doc: int, text: str, spans: list[tuple[int, int, int]]) -> None:
    """Add the nodes and edges of one document, whose patterns found ``spans``."""
    names = {text[start:end].split("@")[0].lower() for start, kind, end in spans if kind == 0}
    names = {n for n in names if re.search("[0-9._-]", n)}
    first, at = len(words.doc), 0
    texts, places, keys = [], [], []
    before, waiting = "", False
    for place, found in enumerate(WORD.finditer(text)):
        word = found[0]
        if waiting:
            words.features[-1] = _features(*words.features[-1], word)
        waiting = SIGN.search(word) is not None
        name = word.strip(EDGES).split("@")[0].lower() if names else None
        if waiting or name in names:
            waiting = True
            start, end = found.span()
            while at < len(spans) and spans[at][2] <= start:
                at += 1
            words.doc.append(doc)
            words.span.append((start, end))
            words.given.append(spans[at][1] if at < len(spans) and spans[at][0] < end else -1)
            words.features.append([before, word])
            texts.append(word)
            places.append(place)
            keys.append(name if name in names else None)
        before = word
    if waiting:
        words.features[-1] = _features(*words.features[-1], "")

    start = 0
    for k in range(1, len(texts) + 1):
        if k < len(texts) and places[k] == places[k - 1] + 1:
            words.next_to.append((first + k - 1, first + k))
            if not re.search(r"[^\W\d_]|@", texts[k] + texts[k - 1]) and words.given[first + k] == words.given[first + k - 1]:
                continue
        # Words from start on are one number, split by spaces.
        digits = "".join(DIGITS.findall("".join(texts[start:k])))
        if len(digits) >= SAME_DIGITS and not re.search(r"[^\W\d_]|@", texts[start]):
            keys[start:k] = [digits[-SAME_DIGITS:]] * (k - start)
        start = k
    hubs = {}
    for k in sorted(range(len(keys)), key=lambda k: (words.given[first + k] < 0, k)):
        if keys[k] is not None and (hub := hubs.setdefault(keys[k], k)) != k:
            words.same.append((first + hub, first + k))


@dataclass
class Field:
    """Potentials: by feature and label, and by the labels of neighbours and of mentions of the same."""

    words: np.ndarray
    next_to: np.ndarray
    same: np.ndarray

    def marginals(self, words: Words) -> tuple[np.ndarray, list[np.ndarray]]:
        """The probability of each label (row) for each word, and of each pair of labels for each kind of edge.

        They come from loopy message passing. The second part is summed up over all edges of the kind.
        """
        given, size, features = np.array(words.given), len(words.given), np.array(words.features).T
        scores = np.stack([sum(by_label[f] for f in features) for by_label in self.words.T])
        scores[:, given >= 0] = -50.0
        scores[given[given >= 0], np.flatnonzero(given >= 0)] = 0.0
        # Each edge passes messages both ways; those from its second word to its first come last.
        kinds = [(np.array(e, dtype=np.int64).reshape(-1, 2), np.exp(w)) for e, w in ((words.next_to, self.next_to), (words.same, self.same))]
        first, second = np.concatenate([e for e, _ in kinds]).T
        source, target = np.r_[first, second], np.r_[second, first]
        messages, back = np.zeros((NONE + 1, len(source))), np.roll(np.arange(len(source)), len(first))
        split = [len(words.next_to), len(first), len(first) + len(words.next_to)]
        ties = [kinds[0][1].T, kinds[1][1].T, kinds[0][1], kinds[1][1]]

        def passed() -> tuple[np.ndarray, np.ndarray]:
            belief = scores + np.stack([np.bincount(target, m, minlength=size) for m in messages])
            return belief, _chances(belief[:, source] - messages[:, back])

        for _ in range(ROUNDS if len(first) else 0):
            sent = np.split(passed()[1], split, axis=1)
            new = np.log(np.concatenate([tie @ own for tie, own in zip(ties, sent)], axis=1))
            messages = (messages + new) / 2
        belief, sent = passed()
        sent, pairs = np.split(sent, split, axis=1), []
        for k, (_, tie) in enumerate(kinds):
            total = (sent[k] * (tie @ sent[k + 2])).sum(axis=0)
            pairs.append(tie * ((sent[k] / total) @ sent[k + 2].T))
        return _chances(belief), pairs


def _chances(scores: np.ndarray) -> np.ndarray:
    shares = np.exp(scores - scores.max(axis=0))
    return shares / shares.sum(axis=0)


def train_field(words: Words, labels: np.ndarray, rounds: int = 120, rate: float = 0.1, l2: float = 1e-4) -> Field:
    """Fit the potentials to the labels by maximum likelihood, with expectations from message passing."""
    features, one_hot = np.array(words.features).T, np.eye(NONE + 1)[:, labels]
    edges = [np.array(e, dtype=np.int64).reshape(-1, 2) for e in (words.next_to, words.same)]
    seen = [one_hot[:, e[:, 0]] @ one_hot[:, e[:, 1]].T for e in edges]
    free = np.array(words.given) < 0
    field = Field(np.zeros((FEATURES, NONE + 1)), np.zeros((NONE + 1, NONE + 1)), np.zeros((NONE + 1, NONE + 1)))
    means = squares = [0.0, 0.0, 0.0]
    for t in range(1, rounds + 1):
        alone, pairs = field.marginals(words)
        off = (alone - one_hot) * free
        by_feature = np.stack([sum(np.bincount(f, o, minlength=FEATURES) for f in features) for o in off], axis=1)
        next_to, same = (p - s for p, s in zip(pairs, seen))
        weights = [field.words, field.next_to, field.same]
        slopes = [s / max(free.sum(), 1) + l2 * w for s, w in zip([by_feature, next_to, (same + same.T) / 2], weights)]
        means = [0.9 * m + 0.1 * s for m, s in zip(means, slopes)]
        squares = [0.999 * q + 0.001 * s ** 2 for q, s in zip(squares, slopes)]
        scale = np.sqrt(1 - 0.999 ** t) / (1 - 0.9 ** t)
        field = Field(*[w - rate * scale * m / (np.sqrt(q) + 1e-9) for w, m, q in zip(weights, means, squares)])
    return field


def _other_notation(kind: int, found: str, rng: random.Random) -> str:
    """The same mention as people repeat it: the name of an address, or the digits with other signs between."""
    if kind == 0:
        return found.split("@")[0]
    parts = DIGITS.findall(found)
    if kind == 3 and len(parts) > 2:
        parts = parts[1:]
    return rng.choice(["-", " ", "/", ""]).join(parts)


def _invented(kind: int, rng: random.Random) -> str:
    """A made-up find of a pattern."""
    if kind == 0:
        return f"{''.join(rng.choices('aeinrst', k=5))}.{rng.randrange(100)}@mail.example.com"
    if kind == 1:
        return ".".join(str(rng.randrange(256)) for _ in range(4))
    if kind == 2:
        digits = str(rng.randrange(10 ** 14, 10 ** 15))
        digits += next(c for c in "0123456789" if passes_luhn(digits + c))
        return rng.choice(["", " "]).join(digits[k:k + 4] for k in range(0, 16, 4))
    return f"+{rng.randrange(1, 100)} ({rng.randrange(1000):03}) {rng.randrange(1000):03}-{rng.randrange(10_000):04}"


def training_words(texts: list[str], seed: int = 16) -> tuple[Words, np.ndarray]:
    """Labelled words of ``texts``, with mentions and strangers put between their words.

    For each find of a pattern, and for two made-up finds in each text, these are a mention in another notation and
    a number or name of the same look that nothing in the text is tied to.
    """
    rng = random.Random(seed)
    words, labels = Words([], [], [], [], [], []), []
    for doc, text in enumerate(texts):
        made_up = [(kind, _invented(kind, rng)) for kind in rng.sample(range(NONE), 2)]
        finds = [(kind, text[start:end]) for start, kind, end in pattern_spans(text)] + made_up
        inserts = [(NONE, found) for _, found in made_up]
        for kind, found in finds:
            mention = _other_notation(kind, found, rng)
            stranger = "".join(rng.choice("0123456789") if c.isdigit() else rng.choice("aeinrst") if c.isalpha() else c for c in mention)
            inserts += [(kind, mention), (NONE, stranger)]
        gaps = [w.end() for w in WORD.finditer(text)] or [0]
        pieces, mentions, length, last = [], [], 0, 0
        for gap, (kind, mention) in sorted(zip(rng.choices(gaps, k=len(inserts)), inserts)):
            pieces += [text[last:gap], " ", mention]
            length += gap - last + 1 + len(mention)
            mentions.append((length - len(mention), length, kind))
            last = gap
        text = "".join([*pieces, text[last:]])
        first = len(words.doc)
        add_words(words, doc, text, pattern_spans(text))
        for (start, end), given in zip(words.span[first:], words.given[first:]):
            inside = [kind for a, b, kind in mentions if a < end and start < b]
            labels.append(given if given >= 0 else inside[0] if inside else NONE)
    return words, np.array(labels, dtype=np.int64)


def learn_mentions(docs: DataFrame, text_col: str = "text", limit: int = TRAINING_DOCUMENTS) -> Field:
    """Train the field on up to ``limit`` different documents with digits or an at sign, drawn by the hash of their text.

    Texts of more than ``TRAINING_LENGTH`` characters are left out. Without any document, all potentials are 0.
    """
    texts = docs.select(column(text_col).alias("text")).where(F.length("text") <= TRAINING_LENGTH)
    texts = texts.where(F.col("text").rlike("[0-9@]"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    # The hashes are drawn first, so that no task sends texts that are not used; copies count once.
    last = texts.select("hash").distinct().orderBy("hash").limit(limit).agg(F.max("hash")).first()[0]
    rows = texts.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]).toPandas()
    drawn = rows.sort_values("hash")["text"].tolist()
    words, labels = training_words(drawn)
    if not len(labels):
        none = np.zeros((NONE + 1, NONE + 1))
        return Field(np.zeros((FEATURES, NONE + 1)), none, none)
    return train_field(words, labels)


def find_personal_data(texts: list[str | None], field: Field) -> list[list[dict]]:
    """For each text its spans ``kind, start, end, matched`` in order; ``matched`` tells the patterns' finds."""
    words, found = Words([], [], [], [], [], []), []
    for doc, text in enumerate(texts):
        spans = pattern_spans(text) if text and SIGN.search(text) else []
        found.append([(start, kind, end, True) for start, kind, end in spans])
        if spans:  # without a find, no mention can be tied to one
            add_words(words, doc, text, spans)
    if words.doc:
        chance, _ = field.marginals(words)
        label = np.where(chance.max(axis=0) >= CERTAIN, chance.argmax(axis=0), NONE)
        neighbours = {b for _, b in words.next_to}
        last = None
        for k, (doc, (start, end)) in enumerate(zip(words.doc, words.span)):
            if words.given[k] >= 0 or label[k] == NONE:
                last = None
                continue
            word = texts[doc][start:end]
            start, end = end - len(word.lstrip(EDGES)), start + len(word.rstrip(EDGES))
            if last == label[k] and k in neighbours:
                start = found[doc].pop()[0]
            found[doc].append((start, int(label[k]), end, False))
            last = label[k]
    return [[{"kind": KINDS[k], "start": s, "end": e, "matched": m} for s, k, e, m in sorted(spans)] for spans in found]


def with_personal_data(docs: DataFrame, field: Field, text_col: str = "text", name: str = "personal_data") -> DataFrame:
    """Add ``name``: the personal data in each text, as an array of ``struct<kind, start, end, matched>``.

    Positions count code points, ``end`` is exclusive. Spans are in order of their start, then their kind (email,
    ip, card, phone). Null texts and texts without any have an empty array; repeated rows are alike.
    """

    @F.pandas_udf("array<struct<kind:string,start:long,end:long,matched:boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series(find_personal_data(texts.tolist(), field), dtype=object)

    return docs.withColumn(name, find(column(text_col)))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: the patterns' finds by kind and as a digest, and all spans as text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_personal_data(docs, learn_mentions(docs)).drop("text")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(matched, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    matched = F.filter("personal_data", lambda s: s["matched"])
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(matched), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))
