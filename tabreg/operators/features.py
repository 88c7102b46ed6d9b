"""Feature encoding: fitted vocabularies, one-hot expansion and spec-driven assembly.

Encoders are fitted by an aggregation whose result is a short, size-checked vocabulary; applying
them is a pure array expression, so encoding never shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.functions.encoding import (
    impute_and_rebase,
    in_vocabulary,
    one_hot_fixed,
    one_hot_vocabulary,
)
from tabreg.functions.values import all_present
from tabreg.operators.ranking import rank_within
from tabreg.schema import AC_COLUMN, AC_DEPTH, COUNTY_COLUMN, NEURAL_CONTINUOUS

# A vocabulary larger than this is refused as input of a network, which needs weights for every value.
MAX_VOCABULARY = 100_000
# Vocabularies up to this size are sent to every task; larger ones are joined by a shuffle.
SENT_VALUES = 100_000


class VocabularyTooLarge(ValueError):
    """A column has too many distinct values to one-hot encode."""


def vocabulary_counts(train: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` in ascending order: ``slot``, value, ``rows``.

    The values are numbered by the range-partitioned ranking, however many there are.
    """
    counts = (
        train.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    ranked = rank_within(counts.withColumn("_all", F.lit(0)), ["_all"], column, keep=["rows"])
    return ranked.select(F.col("position").cast("int").alias("slot"), F.col(column), F.col("rows"))


def with_observed_slot(df: DataFrame, vocabulary: DataFrame, column: str, out: str) -> tuple[DataFrame, Column]:
    """Encode ``column`` by a table of ``vocabulary_counts``, whatever its size.

    Adds ``out``, the value's slot (NULL for a value the vocabulary lacks), by a join, and returns the
    indicators too: one per slot, all zeros for a NULL one.
    """
    slots = vocabulary.select(column, F.col("slot").alias(out))
    size = vocabulary.count()
    every = F.sequence(F.lit(0), F.lit(size - 1)) if size else F.array().cast("array<int>")
    indicators = F.transform(every, lambda i: F.coalesce(i == F.col(out), F.lit(False)).cast("double"))
    return df.join(F.broadcast(slots) if size <= SENT_VALUES else slots, column, "left"), indicators


@dataclass(frozen=True)
class Vocabulary:
    """An ordered vocabulary of one column, learned on training rows only."""

    column: str
    values: tuple = ()

    def indicators(self, value: Column | None = None, strict: bool = False) -> Column:
        """One indicator per value in order; unseen values give zeros (or fail when strict)."""
        value = F.col(self.column) if value is None else value
        return one_hot_vocabulary(value, list(self.values), strict=strict)

    def seen(self, value: Column | None = None) -> Column:
        value = F.col(self.column) if value is None else value
        return in_vocabulary(value, list(self.values))


def fit_vocabulary(train: DataFrame, column: str, max_size: int = MAX_VOCABULARY) -> Vocabulary:
    """The ascending distinct values of ``column`` as part of a model; ``with_observed_slot`` has no limit."""
    distinct = train.where(F.col(column).isNotNull()).select(column).distinct()
    rows = distinct.limit(max_size + 1).collect()
    if len(rows) > max_size:
        raise VocabularyTooLarge(f"{column} has more than {max_size} distinct values")
    values = sorted(r[0] for r in rows)
    return Vocabulary(column, tuple(values))


def neural_features(vocab: Vocabulary, strict: bool = True, code: Column | None = None) -> Column:
    """The neural preset's vector: 13 code indicators, county indicators, ten attributes.

    Expects prepared rows (rebased code in ``airconditioningtypeid``), unless given the rebased ``code``. A code outside the 13 fails the
    job; if not ``strict``, it gives zeros.
    """
    code = F.col(AC_COLUMN) if code is None else code
    return F.concat(
        one_hot_fixed(code, AC_DEPTH) if strict else one_hot_vocabulary(code, range(AC_DEPTH)),
        vocab.indicators(F.col(COUNTY_COLUMN)),
        F.array(*[F.col(c).cast("double") for c in NEURAL_CONTINUOUS]),
    )


def expand_columns(
    df: DataFrame, encoders: dict[str, Column], keep: list[str] | None = None
) -> DataFrame:
    """Replace code columns by their indicator arrays in place, other columns keeping their order.

    ``encoders`` maps a column to its indicator expression. The result has one ``features`` array
    with every column spliced at its own position (not only leading ones).
    """
    keep = keep or []
    parts = []
    for name in df.columns:
        if name in keep:
            continue
        if name in encoders:
            parts.append(encoders[name])
        else:
            parts.append(F.array(F.col(name).cast("double")))
    return df.select(*[F.col(k) for k in keep], F.concat(*parts).alias("features"))


@dataclass(frozen=True)
class FeatureSlot:
    """One declared feature: a continuous value, a code to one-hot encode, or the label."""

    column: str
    kind: str  # CONT, DISC or LABEL
    depth: int | None = None


@dataclass(frozen=True)
class FeatureSpec:
    """An ordered feature declaration, as held by the feature_presets table."""

    name: str
    slots: tuple[FeatureSlot, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [s.column for s in self.slots]

    @property
    def features(self) -> list[FeatureSlot]:
        return [s for s in self.slots if s.kind != "LABEL"]

    @property
    def label(self) -> str | None:
        labels = [s.column for s in self.slots if s.kind == "LABEL"]
        return labels[0] if labels else None


def read_specs(presets: DataFrame) -> dict[str, FeatureSpec]:
    """All presets of a feature_presets table (a small, fixed configuration table)."""
    rows = presets.dropDuplicates(["preset", "position"]).orderBy("preset", "position").collect()
    specs: dict[str, list[FeatureSlot]] = {}
    for r in rows:
        depth = None if r["depth"] is None else int(r["depth"])
        specs.setdefault(r["preset"], []).append(FeatureSlot(r["column_name"], r["kind"], depth))
    return {name: FeatureSpec(name, tuple(slots)) for name, slots in specs.items()}


def spec_complete(df: DataFrame, spec: FeatureSpec) -> Column:
    """True when a row has every column of the spec, the label included.

    The air-conditioning code is filled when missing, so it never counts as missing.
    """
    needed = [c for c in spec.columns if c != AC_COLUMN]
    return all_present(df, needed)


def assemble_features(
    df: DataFrame,
    spec: FeatureSpec,
    vocabularies: dict[str, Vocabulary] | None = None,
    element_type: str = "double",
    keep: list[str] | None = None,
) -> DataFrame:
    """Build the spec's feature matrix: drop incomplete rows, encode codes, concatenate in order.

    CONT columns pass through; DISC columns with a depth become that many indicators (a code out
    of range fails the job); DISC columns with depth -1 use a vocabulary from ``vocabularies``.
    The air-conditioning code is filled and rebased first.
    """
    vocabularies = vocabularies or {}
    keep = keep or []
    if AC_COLUMN in spec.columns:
        df = df.withColumn(AC_COLUMN, impute_and_rebase(F.col(AC_COLUMN)))
    kept = df.where(spec_complete(df, spec))
    parts = []
    for slot in spec.features:
        col = F.col(slot.column)
        if slot.kind == "DISC" and slot.depth is not None and slot.depth > 0:
            parts.append(one_hot_fixed(col, slot.depth, element_type))
        elif slot.kind == "DISC":
            vocab = vocabularies[slot.column]
            parts.append(one_hot_vocabulary(col, list(vocab.values), element_type=element_type))
        else:
            parts.append(F.array(col.cast(element_type)))
    out = [F.col(k) for k in keep] + [F.concat(*parts).alias("features")]
    if spec.label is not None:
        out.append(F.col(spec.label).cast("double").alias("label"))
    return kept.select(*out)


def labeled_vectors(df: DataFrame, features: str = "features", label: str = "label") -> DataFrame:
    """``(label, features)`` with the features as an MLlib dense vector, for ``pyspark.ml``."""
    from pyspark.ml.functions import array_to_vector

    return df.select(F.col(label).alias("label"), array_to_vector(F.col(features)).alias("features"))


__all__ = [
    "FeatureSlot",
    "FeatureSpec",
    "Vocabulary",
    "assemble_features",
    "expand_columns",
    "fit_vocabulary",
    "labeled_vectors",
    "neural_features",
    "read_specs",
    "spec_complete",
    "vocabulary_counts",
    "with_observed_slot",
]
