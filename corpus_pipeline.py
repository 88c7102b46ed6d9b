"""Prepares ``documents`` for training: from raw texts to packed sequences of token ids.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and returns what the next
one gets as ``docs``; ``run`` writes every step's result to the shared checkpoint folder, so a lost
executor repeats at most one step.

Null texts and texts without letters have no language, so the first step drops them; it keeps everything
if no document has a language label. Repeated rows are near copies of each other, so one of them stays.
An empty table gives an empty result. Other columns are kept up to the last step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabreg.llm.language import identify_language, learn_languages
from tabreg.llm.line_dedup import drop_shared_lines
from tabreg.llm.mixing import mix_sources
from tabreg.llm.packing import pack_documents
from tabreg.llm.simhash import keep_one_of_each
from tabreg.session import work_dir
from tabreg.sources.tables import read_table


# Documents that a Python worker gets at a time. Spark's default of 10,000 rows takes hundreds of MB of whole texts.
TEXTS_AT_A_TIME = 1000


def in_small_batches(spark: SparkSession) -> None:
    """Let Python workers get few documents at a time; a smaller setting stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    held = int(spark.conf.get(setting, "0"))
    spark.conf.set(setting, min(held, TEXTS_AT_A_TIME) if held > 0 else TEXTS_AT_A_TIME)


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in none of the corpus's languages; without language labels there are none to tell."""
    in_small_batches(spark)
    model = learn_languages(docs)
    if not model.languages:
        return docs
    found = identify_language(docs, model)
    return found.where("NOT rejected").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document has too."""
    return drop_shared_lines(docs).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    in_small_batches(spark)
    return keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their target weights."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 1024."""
    in_small_batches(spark)
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language identification", keep_identified),
    ("shared lines", drop_boilerplate),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
