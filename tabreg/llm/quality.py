"""Quality rules: counts that betray junk, and a language-model verdict for every document.

The verdict compares two bags of n-grams, hashed into a fixed number of buckets: one of trusted
documents, one of the whole corpus. A text's score is the mean log-likelihood ratio of its n-grams
between the two multinomials; a document is kept if it scores no worse than nearly all trusted
documents that had no part in the trusted counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.text import SPACE, checkpointed, column, let, unused, words
from tabreg.sources.tables import read_table

BUCKETS = 1 << 14
# 64-bit words of the marks that tell which documents cannot be in a list of ids (2 MB).
MARK_WORDS = 1 << 18
# Share of the held-out trusted documents that may fall below the threshold.
LOST = 0.002
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"


def repeated_window_words(word: Column, size: int = 3) -> Column:
    """Number of words inside ``size``-word windows that occur twice or more in ``word``."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda s: F.size(F.array_distinct(F.flatten(F.transform(
            F.filter(s, lambda x, k: (
                (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])
            )),
            lambda x: F.sequence(x["i"], x["i"] + (size - 1)),
        )))))

    hashes = let(word, lambda w: F.transform(
        F.slice(w, F.lit(size), F.size(w)),
        lambda last, i: F.xxhash64(*[w[i + k] for k in range(size - 1)], last),
    ))
    return let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0
    ).otherwise(covered(h))).cast("long")


def text_counts(text: Column, word: Column) -> dict[str, Column]:
    """The counts the fixed rules use, of a text and its ``words``; all 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0)
    return {
        "n_words": F.size(word).cast("long"),
        "word_chars": F.char_length(F.array_join(word, "")).cast("long"),
        "n_symbols": F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_window_words(word),
    }


def ngram_hashes(text: Column) -> Column:
    """Hashes of a text's single tokens and pairs; tokens are runs of letters and digits, or of signs."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), 0)
    return let(F.transform(tokens, lambda t: F.xxhash64(t)), lambda h: F.concat(
        h, F.transform(F.slice(h, F.lit(2), F.size(h)), lambda b, i: F.xxhash64(h[i], b))
    ))


def bucket_of(ngram: Column, buckets: int) -> Column:
    """The bucket of an n-gram's hash."""
    return F.pmod(ngram, F.lit(buckets)).cast("int")


def listed_texts(texts: DataFrame, ids: DataFrame, mark_words: int = MARK_WORDS) -> DataFrame:
    """The rows of ``texts`` whose ``id`` is in ``ids``; both columns have the same type.

    The ids grow with the corpus, so they are not sent to every task; texts are moved to them. As texts are
    large, those that cannot be listed stay behind: every listed id sets one bit, told by its hash, in marks of
    a fixed size, and a text whose bit is not set is not moved.
    """
    hashed = F.xxhash64("id")
    word, bit = F.pmod(hashed, F.lit(mark_words)), F.shiftrightunsigned(hashed, 58).cast("int")
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    marks = ids.select(word.alias("word"), F.call_function("shiftleft", one, bit).alias("bits")).union(
        ids.sparkSession.range(mark_words).select("id", none)
    ).groupBy("word").agg(F.bit_or("bits").alias("bits")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"])
    )
    may_be_listed = F.getbit(F.get(marks.scalar(), word.cast("int")), bit) == 1
    return texts.where(may_be_listed).join(ids.hint("shuffle_hash"), "id", "left_semi")


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, text_col: str = "text", id_col: str = "doc_id",
    buckets: int = BUCKETS, lost: float = LOST,
) -> tuple[DataFrame, float]:
    """Learn the log ratios of all buckets and the threshold.

    ``trusted`` lists ids of trusted documents (column ``id_col``). All of them are used, and the corpus
    counts cover all of ``docs``. Three quarters of the trusted documents, told by a hash of the id, give the
    trusted counts, the rest the threshold: take the score that a share ``lost`` of them does not reach,
    and go below it by its distance from the median, so that clean texts of a kind the trusted ones lack
    pass too. Without trusted documents everything passes.
    """
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    # Of the same type, as the hashes of equal ids of two types differ.
    ids = trusted.select(column(id_col).try_cast(texts.schema["id"].dataType).alias("id"))
    fits = F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(4)) > 0

    def trusted_texts(part: Column) -> DataFrame:
        # Both sides are cut first, so no text is moved for both parts.
        return listed_texts(texts.where(part), ids.where(part))

    def bucket_counts(of: DataFrame, name: str) -> DataFrame:
        ngrams = of.select(F.explode(ngram_hashes(F.col("text"))).alias("ngram"))
        return ngrams.groupBy(bucket_of(F.col("ngram"), buckets).alias("bucket")).agg(F.count("*").alias(name))

    counts = bucket_counts(texts, "raw").join(bucket_counts(trusted_texts(fits), "good"), "bucket", "left").fillna(0)
    counts = checkpointed(counts)
    raw, good = counts.agg(F.sum("raw"), F.sum("good")).first()
    # One is added to every bucket's counts, so no ratio is infinite.
    ratio = F.log((F.col("good") + 1) / F.lit(float((good or 0) + buckets))) - F.log(
        (F.col("raw") + 1) / F.lit(float((raw or 0) + buckets))
    )
    dense = docs.sparkSession.range(buckets).withColumnRenamed("id", "bucket").join(counts, "bucket", "left")
    ratios = dense.select("bucket", F.coalesce(ratio, F.lit(0.0)).cast("float").alias("ratio"))
    model = checkpointed(ratios.agg(
        F.transform(F.sort_array(F.collect_list(F.struct("bucket", "ratio"))), lambda x: x["ratio"]).alias("ratios")
    ))
    # Rounded, so that the number of different scores does not grow with the corpus.
    scores = with_score(trusted_texts(~fits), model, "text", buckets).groupBy(F.round("score", 5).alias("score")).count()
    low, middle = scores.agg(
        F.percentile("score", F.lit(lost), F.col("count")), F.percentile("score", F.lit(0.5), F.col("count"))
    ).first()
    return model, float("-inf") if low is None else low - (middle - low)


def with_score(docs: DataFrame, model: DataFrame, text_col: str, buckets: int = BUCKETS) -> DataFrame:
    """Add ``score``: the mean log ratio of a text's n-grams, null for a text without any."""
    ratios = unused(docs, "ratios")
    score = let(ngram_hashes(column(text_col)), lambda h: F.when(F.size(h) > 0, F.aggregate(
        h, F.lit(0.0), lambda total, x: total + F.get(F.col(ratios), bucket_of(x, buckets))
    ) / F.size(h)))
    return docs.withColumn(ratios, model.scalar()).withColumn("score", score).drop(ratios)


def judge_quality(
    docs: DataFrame, trusted: DataFrame, text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """Add the rule counts, ``base_failed``, ``score`` and ``kept`` to every row of ``docs``.

    ``base_failed``: fewer than 50 words, or more than half of the words inside repeated
    three-word windows. ``kept``: not ``base_failed``, and the score reaches the threshold. Columns
    of these names are replaced. A null text has no words and fails.
    """
    model, threshold = fit_quality_model(docs, trusted, text_col, id_col)
    text = column(text_col)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    word = unused(docs, "words")
    # A column of its own, so that each text is split once for all counts.
    counted = docs.withColumn(word, words(text)).withColumns(text_counts(text, F.col(word))).drop(word)
    return (
        with_score(counted, model, text_col)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("score") >= F.lit(threshold)))
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document; those labelled as good are the trusted ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")
    return judge_quality(docs, trusted).drop("text")
