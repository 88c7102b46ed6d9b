"""Finding licence notices in documents.

A logistic regression over runs of one to three words assigns every passage of a text to a licence family,
to ``unknown`` (a notice of some other licence) or to none. A passage is a sentence, over however many lines
it is wrapped. The classifier is trained here, on notices, on sentences that only mention a licence, and on
ordinary passages of the documents. Notices of licences that it never saw set how sure it has to be of a family;
below that the licence is unknown. So it is if the passage holds none of the family's own phrases.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.text import checkpointed, column
from tabreg.sources.tables import read_table

# What each licence family is called in notices.
NAMES = {
    "apache": ["Apache License", "Apache License, Version 2.0", "Apache 2.0 license", "Apache-2.0", "Apache Software License"],
    "bsd": ["BSD License", "BSD-style license", "3-Clause BSD License", "BSD-2-Clause", "new BSD license", "BSD"],
    "cc-by": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0", "CC BY", "CC-BY-3.0"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0", "CC BY-NC", "CC-BY-NC-3.0"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0", "CC BY-SA", "CC-BY-SA-3.0"],
    "gpl": ["GNU General Public License", "GNU General Public License, version 3", "GNU GPL", "GPL", "GPLv3", "GPLv2", "GPL-3.0-or-later", "GPL-2.0"],
    "lgpl": ["GNU Lesser General Public License", "GNU Lesser General Public License, version 2.1", "GNU LGPL", "LGPL", "LGPLv3", "LGPL-2.1"],
    "mit": ["MIT License", "MIT license", "MIT", "MIT-style license", "MIT/X11 license"],
    "mpl": ["Mozilla Public License", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0", "MPL-2.0", "MPL"],
}
# Other licences: their notices teach the classifier what an unknown licence looks like.
OTHER_NAMES = [
    "Artistic License 2.0", "zlib License", "Boost Software License", "SIL Open Font License", "GNU Affero General Public License",
    "AGPLv3", "CC BY-NC-ND 4.0", "CC BY-ND", "CC BY-NC-SA 4.0", "Creative Commons Attribution-NoDerivatives License", "Microsoft Public License",
    "Python Software Foundation License", "PostgreSQL License", "GNU Free Documentation License", "Open Software License", "X License",
]
# Others again, kept out of training: they set how sure the classifier has to be of a family.
UNSEEN_NAMES = ["European Union Public Licence", "Unlicense", "WTFPL", "Common Development and Distribution License", "Sleepycat License", "NCSA"]

# Ways to put something under a licence.
NOTICES = [
    "Licensed under {}.", "Licensed under the {}.", "This work is licensed under {}.", "This work is licensed under a {}.",
    "This project is licensed under the {} - see the LICENSE file for details.", "This software is licensed under the terms of the {}.",
    "Released under the {}.", "This library is released under {}.", "The code is available under the {}.", "Distributed under the {}.",
    "This program is distributed under the terms of the {}.", "Use of this source code is governed by a {}.", "License: {}", "{}", "The {}",
    "The {} ({})", "SPDX-License-Identifier: {}", "This Source Code Form is subject to the terms of the {}.",
    "This file may be used under the terms of the {}.", "You may redistribute this package under the {}.", "Published under {}.",
    "Permission to use this software is granted under the {}.", "Copyright 2020 the authors, {}.", "All files are covered by the {}.",
]
# Sentences of the licences' own texts.
OWN_TEXTS = {
    "apache": [
        "you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "it under the terms of the GNU General Public License as published by",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
}
# Sentences that put nothing under the licence they mention.
MENTIONS = [
    "This project is not licensed under the {}.", "It was never released under {}.", "The authors do not use the {}.", "We no longer distribute it under the {}.",
    "The board discussed the {} last year.", "Many companies avoid the {} because of its terms.", "She gave a talk about the {} in Berlin.",
    "The {} was written many years ago.", "He prefers the {} to all others.", "What does the {} mean for users?", "Is this code licensed under the {}?",
    "A lawyer explained the {} to them.", "Lawyers argued about the {} for hours.", "The {} is popular among developers.", "The {} is longer than most licenses.",
    "Critics of the {} called it unfair.", "In 1999 they dropped the {} and chose another one.", "Read more about the {} on the next page.",
    "Our history of the {} begins with a printer.", "If it were under the {}, we could use it.", "The court had to interpret the {}.",
    "They considered {} but decided against it.", "Nobody at the meeting had read the {}.", "Students compared the {} with older ones.",
]
# Sentences with words of notices and no licence.
OTHER_SENTENCES = [
    "She holds a driving license.", "He lost his driving licence in May.", "The students at MIT had permission to leave.", "A fishing license costs ten dollars.",
    "The film was released under a new title.", "The letters were distributed under the door.", "He studied physics at MIT.", "The restaurant has a license to sell wine.",
    "They were granted permission to build a house.", "Terms and conditions of the sale were agreed.", "The software is available in the shop.", "The cat slept under the table.",
    "The Apache people lived in the south.", "A copy of the letter was sent to the mayor.", "The house of commons met on Monday.", "The file is open.", "The work is hard.",
    "This book is about free software.", "The project was published in a journal.", "All rights belong to the people.",
]
# Everyday sentences that may follow or precede a notice without a full stop between them.
NEIGHBOURS = [
    "We drove to the sea.", "They came back late.", "It rained all day.", "Our team meets on Fridays.", "We went to the market", "He was tired.", "Copyright (c) the authors",
    "In the evening they played cards.", "You will find the keys on the table.", "This is the first chapter", "We thank our readers.", "There was nobody at home.",
]
# Wordings kept out of training, which set the least certainty of a notice.
UNSEEN_NOTICES = ["This package is made available under the {}.", "You can use and share these files under {}.", "Source code license: {}", "Offered under the {}."]
UNSEEN_MENTIONS = ["An article on the {} appeared in March.", "The company sued over the {}.", "Our software is not under the {}.", "Few people understand the {} well."]

UNKNOWN = "unknown"
CLASSES = ["none", UNKNOWN, *NAMES]
# Ordinary passages of the documents that are used for training, about.
SAMPLE = 10_000
# Passages longer than this many characters are read in windows of this length, each starting halfway in the last one.
LONGEST = 600
# Share of a phrase's terms that a passage has to hold.
CONFIRMED = 0.8
# Fall in the log-odds of being a notice up to which a line at a notice's edge is left out.
IDLE = 0.5

WORD = re.compile(r"[^\W_]+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+(?![\s\d])|\n\s*\n")
# A new line with a capital, unless the last one ends in a word that needs another.
NEW_LINE = re.compile(r"(?<! the)(?<! a)(?<! an)(?<! of)(?<! by)(?<! under)(?<! and)(?<! or)(?<! to)(?<! in)(?<! with)(?<! for)\n(?=[A-Z])")


def passages(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every sentence of a text, in order; long ones in overlapping windows."""
    at = 0
    while at < len(text):
        end = SENTENCE_END.search(text, at)
        stop, following = end.span() if end else (len(text), len(text))
        while stop - at > LONGEST:
            yield at, at + LONGEST
            at += LONGEST // 2
        yield at, stop
        at = following


def parts(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Start and end of the parts of a passage that begin with a capital on a new line; nothing if it is all one part."""
    starts = [start, *(new.end() for new in NEW_LINE.finditer(text, start, end))]
    if len(starts) > 1:
        yield from zip(starts, [new - 1 for new in starts[1:]] + [end])


def plain_terms(words: list[str]) -> list[str]:
    """Words and their neighbouring pairs."""
    return [*words, *map(" ".join, zip(words, words[1:]))]


def words_of(text: str) -> list[str]:
    """The words of a text in lower case."""
    return WORD.findall(text.lower())


def terms(text: str) -> set[str]:
    """The runs of one to three words of a text, wherever its lines end, its first and last word, and how short it is."""
    words = words_of(text)
    if not words:
        return set()
    ends = (f"^ {words[0]}", f"{words[-1]} $", f"{min(len(words), 6)} in all")
    return {*ends, *plain_terms(words), *map(" ".join, zip(words, words[1:], words[2:]))}


PHRASES = {family: [set(plain_terms(words_of(own))) for own in [*names, *OWN_TEXTS.get(family, [])]] for family, names in NAMES.items()}


def holds_phrase(found: set[str], family: str) -> bool:
    """Whether the terms ``found`` hold nearly all of one of the family's names or own sentences."""
    return any(len(own & found) >= CONFIRMED * len(own) for own in PHRASES[family])


@dataclass(frozen=True)
class LicenceModel:
    """A multinomial logistic regression: a row of weights per term, a column per class.

    ``least`` is the certainty that a notice needs; ``least_known`` the share of it that a family needs.
    """

    rows: dict[str, int]
    weights: np.ndarray
    intercept: np.ndarray
    least: float = 0.5
    least_known: float = 0.5

    @cached_property
    def most(self) -> dict[str, float]:
        """How far each term can raise the log-odds of any licence against none."""
        return dict(zip(self.rows, (self.weights[:, 1:].max(axis=1) - self.weights[:, 0]).tolist()))

    @cached_property
    def needed(self) -> float:
        """The sum of ``most`` below which no passage can be as certain as a notice has to be."""
        start = (self.intercept[1:] - self.intercept[0]).max() + np.log(len(CLASSES) - 1)
        return float(np.log(self.least / (1 - self.least)) - start)

    def can_be_notice(self, text: str) -> bool:
        """Whether the terms of a text could add up to a notice; cheaper than ``odds`` and never false for a notice."""
        most = self.most
        return sum([most[term] for term in terms(text) if term in most]) >= self.needed

    def odds(self, text: str) -> np.ndarray:
        """The probability of each of ``CLASSES``."""
        known = [self.rows[term] for term in terms(text) if term in self.rows]
        scores = self.weights[known].sum(axis=0) + self.intercept
        odds = np.exp(scores - scores.max())
        return odds / odds.sum()

    def is_notice(self, text: str) -> bool:
        """Whether a passage is certain enough to be a licence notice."""
        return self.can_be_notice(text) and 1 - self.odds(text)[0] >= self.least

    def family(self, text: str, odds: np.ndarray) -> str:
        """The family of a notice, or ``unknown``."""
        best = int(odds[2:].argmax()) + 2
        sure = odds[best] >= self.least_known * (1 - odds[0])
        return CLASSES[best] if sure and holds_phrase(terms(text), CLASSES[best]) else UNKNOWN

    def without_idle_lines(self, text: str, start: int, end: int) -> tuple[int, int]:
        """The span without the lines at its edges that don't help to make it a notice."""
        def evidence(start: int, end: int) -> float:
            none = self.odds(text[start:end])[0]
            return float(np.log(max(1 - none, 1e-12)) - np.log(max(none, 1e-12)))

        best = evidence(start, end)
        for at_end in (False, True):
            while (cut := text.rfind("\n", start, end) if at_end else text.find("\n", start, end)) >= 0:
                shorter = (start, cut) if at_end else (cut + 1, end)
                left = evidence(*shorter)
                if left < best - IDLE:
                    break
                (start, end), best = shorter, max(best, left)
        return start, end

    def notices(self, text: str | None) -> list[dict]:
        """All notices of a text, in order."""
        found, line, counted, taken = [], 0, 0, 0
        for passage in passages(text or ""):
            # A sentence without a full stop runs on into the next lines, so try its parts too.
            for start, end in (passage, *parts(text, *passage)):
                if start < taken or not self.is_notice(text[start:end]):
                    continue
                start, end = self.without_idle_lines(text, start, end)
                own = text[start:end]
                odds = self.odds(own)
                line += text.count("\n", counted, start)
                counted, taken = start, end
                found.append({"paragraph": line, "family": self.family(own, odds), "certainty": float(1 - odds[0]), "text": own})
        return found


def ordinary_passages(docs: DataFrame, text_col: str) -> list[str]:
    """About ``SAMPLE`` passages of the documents, drawn by hash, that neither name a licence nor speak of one."""
    def drawn(texts: pd.Series, share: float) -> pd.Series:
        out = []
        for text in texts:
            draw = random.Random(len(text))
            own = [text[start:end] for start, end in passages(text) if draw.random() < share]
            out.append([p for p in own if "licen" not in p.lower() and not any(holds_phrase(terms(p), f) for f in NAMES)])
        return pd.Series(out, dtype=object)

    texts = docs.where(F.length(column(text_col)) > 0).select(column(text_col).alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    # A sentence has about 80 characters.
    share = min(1.0, SAMPLE * 80 / max(1, size))
    # Draw texts first, then passages of those, so that few texts reach Python.
    of_texts, of_passages = share ** 0.5, share ** 0.5
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 32)) < of_texts * (1 << 32))
    own = F.pandas_udf(lambda texts: drawn(texts, of_passages), "array<string>")
    sample = checkpointed(chosen.select(F.explode(own("text")).alias("text")))
    return [row.text for row in sample.orderBy(F.xxhash64("text"), "text").limit(2 * SAMPLE).collect()]


def licence_texts(words: list[str]) -> list[tuple[int, str]]:
    """Labelled notices and mentions of licences: class number and text. ``words`` serve to invent more licences."""
    draw = random.Random(1)
    names = [(CLASSES.index(family), name) for family, own in NAMES.items() for name in own] + [(1, name) for name in OTHER_NAMES]
    for _ in range(20 if words else 0):
        initials = "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=3))
        invented = draw.choice([initials, " ".join(draw.choices(words, k=draw.randint(1, 2))).title()])
        names.append((1, f"{invented} {draw.choice(['License', 'Public License', 'Licence'])}"))
    texts = []
    for label, name in names:
        texts += [(label, wording.replace("{}", name)) for wording in [*NOTICES, *["{}"] * 5, "The {}"]]
        texts += [(0, wording.replace("{}", name)) for wording in MENTIONS]
        # A name among any other words is no notice.
        for _ in range(24 if words else 0):
            before, after = " ".join(draw.choices(words, k=draw.randint(1, 5))), " ".join(draw.choices(words, k=draw.choice([0, 0, 1, 3, 5])))
            texts.append((0, f"{before} {draw.choice(['the ', 'the ', 'a ', ''])}{name} {after}."))
    texts += [(CLASSES.index(family), own) for family, owns in OWN_TEXTS.items() for own in owns for _ in range(40)]
    return texts + [(0, text) for text in [*OTHER_SENTENCES, *NEIGHBOURS] for _ in range(5)]


def training_texts(ordinary: list[str]) -> list[tuple[int, str]]:
    """``licence_texts``, each once as it is and once wrapped or beside an ordinary passage, and the ordinary ones."""
    draw = random.Random(2)
    texts = licence_texts(sorted({word for text in [*ordinary, *NEIGHBOURS] for word in WORD.findall(text) if word.isalpha() and len(word) > 2}))
    for label, text in list(texts):
        words = text.split(" ")
        cut = draw.randint(1, len(words))
        wrapped = " ".join(words[:cut]) + "\n" + " ".join(words[cut:])
        other = draw.choice(draw.choice([ordinary or OTHER_SENTENCES, OTHER_SENTENCES, NEIGHBOURS]))
        texts.append((label, draw.choice([wrapped, f"{other[-200:]}\n{text}", f"{text}\n{other[:200]}"]).strip()))
    return texts + [(0, text) for text in ordinary]


def fit_licence_model(docs: DataFrame, text_col: str = "text") -> LicenceModel:
    """The classifier, from notices and mentions of licences and from ordinary passages of the documents."""
    spark = docs.sparkSession
    texts = training_texts(ordinary_passages(docs, text_col))
    # Terms that no notice or mention of a licence has say nothing that the lack of the others doesn't.
    known = {term for _, text in licence_texts([]) for term in terms(text)}
    rows = {term: row for row, term in enumerate(sorted(known))}
    vector = F.udf(lambda text: Vectors.sparse(len(rows), sorted((rows[t], 1.0) for t in terms(text) if t in rows)), VectorUDT())
    training = spark.createDataFrame([(float(label), text) for label, text in texts], "label double, text string")
    # Few rows, read in every iteration: one partition costs least.
    training = checkpointed(training.select("label", vector("text").alias("features"))).coalesce(1)
    fitted = LogisticRegression(family="multinomial", regParam=0.0005, maxIter=40, standardization=False).fit(training)
    return calibrated(LicenceModel(rows, fitted.coefficientMatrix.toArray().T.copy(), fitted.interceptVector.toArray()))


def calibrated(model: LicenceModel) -> LicenceModel:
    """The model with its limits set on wordings and licences that it was not trained on.

    ``least`` separates notices from mentions with the fewest errors; of the unseen licences' notices 99% stay
    below ``least_known``.
    """
    names = [name for names in NAMES.values() for name in names] + UNSEEN_NAMES
    notices = np.array([1 - model.odds(wording.replace("{}", name))[0] for wording in UNSEEN_NOTICES for name in names])
    mentions = np.array([1 - model.odds(wording.replace("{}", name))[0] for wording in UNSEEN_MENTIONS for name in names])
    limits = np.arange(0.3, 0.96, 0.05)
    # The middle one of the limits that do equally well.
    errors = np.array([(notices < limit).sum() + (mentions >= limit).sum() for limit in limits])
    unseen = [model.odds(wording.replace("{}", name)) for wording in NOTICES + UNSEEN_NOTICES for name in UNSEEN_NAMES]
    known = np.quantile([odds[2:].max() / (1 - odds[0]) for odds in unseen], 0.99)
    return replace(model, least=float(np.median(limits[errors == errors.min()])), least_known=float(np.clip(known, 0.3, 0.9)))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, paragraph, family, certainty, text``: one row per licence notice.

    ``paragraph`` is the number of the notice's first line, from 0; ``family`` one of ``NAMES`` or ``unknown``. Null
    and empty texts have none; rows that repeat an id are searched one by one.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_licence_model(docs, text_col))

    @F.pandas_udf("array<struct<paragraph int, family string, certainty double, text string>>")
    def notices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.value.notices(text) for text in texts], dtype=object)

    found = docs.select(column(id_col).alias("id"), F.explode(notices(column(text_col))).alias("notice"))
    return found.select(F.col("id").alias(id_col), "notice.*")


def licence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All licence notices in the documents."""
    return find_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
