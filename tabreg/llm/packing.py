"""Packing tokenised documents into training sequences of a fixed length.

Each partition keeps a fixed number of open windows. A document's full windows are cut off first;
its rest goes into the fullest window that still has room for it. If none has, the fullest window
is topped up with the beginning of the rest and emitted. When the partition ends, the open windows
are merged: the pieces of the emptiest fill up the fullest.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tabreg.llm.text import column
from tabreg.sources.tables import read_table

# The vocabulary's own split pattern, and one without look-ahead that splits alike wherever white
# space characters stand alone.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT_SINGLE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
TWO_SPACES = re.compile(r"\s\s")
# The fast encoder breaks off on much longer runs of white space.
LONG_SPACE = re.compile(r"\s{50000}")

PIECE_FIELDS = [
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ids", T.BinaryType()),
]


@lru_cache(maxsize=4)
def byte_bpe_encoder(tokenizer_dir: str, name: str = "byte_bpe_50k") -> Callable[[str], list[int]]:
    """The ids of a text by ``<name>.json``, without added special tokens.

    The same vocabulary, as ranks, encodes several times faster; texts that spell out a special
    token or hold a very long run of white space go to the tokenizer itself. One encoder is kept per worker process.
    """
    slow = Tokenizer.from_file(os.path.join(tokenizer_dir, f"{name}.json"))
    special = re.compile("|".join(re.escape(t.content) for t in slow.get_added_tokens_decoder().values()))
    with open(os.path.join(tokenizer_dir, f"{name}.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    full, single = (
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        for pattern in (SPLIT, SPLIT_SINGLE)
    )

    def encode(text: str) -> list[int]:
        if special.pattern and special.search(text):
            return slow.encode(text, add_special_tokens=False).ids
        if not TWO_SPACES.search(text):
            return single.encode_ordinary(text)
        return slow.encode(text, add_special_tokens=False).ids if LONG_SPACE.search(text) else full.encode_ordinary(text)

    return encode


class Packer:
    """Packs pieces ``(document, start, ids)`` into windows of ``size`` ids, ``most_open`` at a time."""

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open = size, most_open
        self.open: list[tuple[int, int]] = []  # (ids held, key of the window), ascending
        self.pieces: dict[int, list] = {}
        self.opened = 0

    def add(self, doc, start: int, ids: array) -> Iterator[list]:
        """Place one document; yields the windows that this completes, as lists of pieces."""
        size = self.size
        whole = len(ids) - len(ids) % size
        for at in range(0, whole, size):
            yield [(doc, start + at, ids[at:at + size])]
        if whole == len(ids):
            return
        start, ids = start + whole, ids[whole:]
        # The fullest window with room: the last one holding at most size - len(ids).
        best = bisect_left(self.open, (size - len(ids) + 1, -1)) - 1
        if best < 0 and len(self.open) < self.most_open:
            self.opened += 1
            self.pieces[self.opened] = [(doc, start, ids)]
            insort(self.open, (len(ids), self.opened))
            return
        held, key = self.open.pop(best)
        window, room = self.pieces[key], size - held
        window.append((doc, start, ids[:room]))
        if len(ids) < room:
            insort(self.open, (held + len(ids), key))
            return
        yield self.pieces.pop(key)
        if len(ids) > room:
            yield from self.add(doc, start + room, ids[room:])

    def close(self) -> Iterator[list]:
        """Merge the open windows and yield them; all but the last are full."""
        rest = [piece for _, key in self.open for piece in self.pieces[key]]
        window, held = [], 0
        for doc, start, ids in rest:
            while len(ids):
                part = ids[: self.size - held]
                window.append((doc, start, part))
                start, ids, held = start + len(part), ids[len(part):], held + len(part)
                if held == self.size:
                    yield window
                    window, held = [], 0
        if window:
            yield window


def powers_of_two(window: list) -> Iterator[list]:
    """Cut a partly filled window into sequences whose lengths are powers of two."""
    left = sum(len(ids) for _, _, ids in window)
    while left:
        want = 1 << (left.bit_length() - 1)
        left -= want
        part = []
        while want:
            doc, start, ids = window.pop(0)
            part.append((doc, start, ids[:want]))
            if len(ids) > want:
                window.insert(0, (doc, start + want, ids[want:]))
            want -= len(part[-1][2])
        yield part


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str,
    size: int = 1024,
    most_open: int = 64,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack every row of ``docs`` into sequences; one row per piece.

    A document is the ids of its text (null: none) followed by ``end_id``. Returns ``id_col`` as it
    is (nulls and repeated ids included), ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence) and ``ids``
    (unsigned 32-bit, little-endian). Each id lies in exactly one piece. Sequences hold ``size``
    ids; what a partition has left at its end, less than one sequence, is cut into sequences whose
    lengths are powers of two, which need no padding.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, id_type), *PIECE_FIELDS])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, packer = byte_bpe_encoder(tokenizer_dir), Packer(size, most_open)
        rows, sequence = [], None

        def emit(window: list) -> None:
            nonlocal sequence
            offset = 0
            for (doc, tokens), start, ids in window:
                rows.append((doc, start, len(ids), tokens, sequence, offset, ids.tobytes()))
                offset += len(ids)
            sequence += 1

        def table() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=schema.names, dtype=object)
            rows.clear()
            return out

        for batch in batches:
            for doc, text, part in zip(batch["id"], batch["text"], batch["part"]):
                # Numbers of one partition's sequences follow its number in the high bits.
                sequence = part << 33 if sequence is None else sequence
                ids = array("I", encode(text) if text else ())
                ids.append(end_id)
                for window in packer.add((doc, len(ids)), 0, ids):
                    emit(window)
                if len(rows) >= 5000:
                    yield table()
        last = []
        for window in packer.close():
            last = window
            if sum(len(ids) for _, _, ids in window) == size:
                emit(window)
                last = []
        for window in powers_of_two(last):
            emit(window)
        if rows:
            yield table()

    texts = docs.select(
        column(id_col).alias("id"), column(text_col).alias("text"), F.spark_partition_id().alias("part")
    )
    return texts.mapInPandas(pack, schema)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 ids, with a checksum of each piece's ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = pack_documents(docs, os.environ["TOKENIZER_DIR"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
