"""Token counts without tokenising: the length of the best segmentation of every text.

An Aho-Corasick automaton finds all vocabulary pieces in a word; dynamic programming carries, for
every position, the best score of a segmentation up to there and its number of pieces.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.text import column
from tabreg.sources.tables import read_table

MARK = "▁"  # stands for a space in the vocabulary
# A character without a piece of its own scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
# Distinct words whose counts a worker process remembers.
REMEMBERED = 1 << 18


class PieceCounter:
    """Counts the pieces of texts under a unigram vocabulary ``{piece: score}``.

    The segmentation with the highest total score counts; of equals the one whose last piece is
    longest, position by position, as unigram tokenizers decide. A character that no piece covers
    alone counts as its UTF-8 bytes.
    """

    def __init__(self, scores: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        # No piece goes on after a space that follows something else, so words can be counted apart.
        self.by_word = not any(re.search(f"[^{MARK}]{MARK}", piece) for piece in scores)
        self.count_word = lru_cache(maxsize=REMEMBERED)(self.count_pieces)

    def count_pieces(self, text: str) -> int:
        """Number of pieces of ``text``, in which marks stand for spaces."""
        n = len(text)
        matches: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, match in self.automaton.iter(text):
            matches[end].append(match)
        best, pieces = [0.0] * (n + 1), [0] * (n + 1)
        for end, found in enumerate(matches, start=1):
            top, length, count = None, 0, 0
            single = False
            for size, score in found:
                single |= size == 1
                score += best[end - size]
                if top is None or score > top or (score == top and size > length):
                    top, length, count = score, size, pieces[end - size] + 1
            if not single:
                score = best[end - 1] + self.unknown
                if top is None or score > top:
                    top, count = score, pieces[end - 1] + len(text[end - 1].encode("utf-8", "surrogatepass"))
            best[end], pieces[end] = top, count
        return pieces[n]

    def count(self, text: str | None) -> int:
        """Number of tokens of a text; 0 for a null or empty one."""
        if not text:
            return 0
        if not self.by_word:
            return self.count_pieces(MARK + text.replace(" ", MARK))
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = re.findall(f"{MARK}*[^{MARK}]+|{MARK}+$", MARK + text.replace(" ", MARK))
            return sum(map(self.count_word, words))
        return sum(map(self.count_word, [MARK + word for word in text.replace(MARK, " ").split(" ")]))


@lru_cache(maxsize=2)
def piece_counter(model_file: str) -> PieceCounter:
    """The counter of a sentencepiece model's ordinary pieces and scores, one per worker process."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return PieceCounter({
        model.id_to_piece(i): model.get_score(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    })


def count_tokens(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` (long) to every row of ``docs``, replacing a column of that name."""

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        count = piece_counter(model_file).count
        return pd.Series([count(text) for text in texts], dtype="int64")

    return docs.withColumn("n_tokens", tokens(column(text_col)))


def token_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(docs, model_file).select("doc_id", "n_tokens")
