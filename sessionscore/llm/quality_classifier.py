"""Document quality classifier using a factorisation machine over words, text stats and metadata."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sessionscore.llm.buffers import (
    WordHashes,
    count_terms,
    flatten,
    hash_words,
    reduce_between,
    mix64,
)
from sessionscore.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from sessionscore.llm.rows import select_exact, hash_slot, select_texts
from sessionscore.llm.storage import materialize
from sessionscore.llm.tasks import Batches, map_batches, rebatch

SAMPLE_ROWS = 10_000
RANK = 7
STEPS = 600
DECAY = 0.1

_WORD_BITS, _METADATA_BITS = 16, 12

# The fraction of a text's bytes in each of these classes is used as a statistic.
_BYTE_CLASSES = (
    ascii_uppercase,
    digits,
    ".,",
    punctuation.replace(".", "").replace(",", ""),
    "\n",
)

# Each text statistic is discretised into this many bins and one-hot encoded.
_BINS = 16
_NUM_STATISTICS = len(_BYTE_CLASSES) + 5

_METADATA_OFFSET = 2**_WORD_BITS
_STATISTICS_OFFSET = _METADATA_OFFSET + 2**_METADATA_BITS
_N_FEATURES = _STATISTICS_OFFSET + _NUM_STATISTICS * _BINS


@dataclass(frozen=True)
class QualityModel:
    """A fitted, fixed-size factorisation machine and the metadata columns it uses as features."""

    machine: FactorisationMachine
    metadata: Sequence[str]


def _prepare_inputs(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Select texts with one hashed feature per metadata column, binning numbers by magnitude."""
    aliases = [f"m{i}" for i in range(len(metadata))]
    df = select_texts(docs, *metadata).toDF("doc_id", "text", *aliases)
    features = []
    for field in df.schema.fields[2:]:
        value = F.col(field.name)
        if isinstance(field.dataType, NumericType):
            value = F.rint(F.asinh(value))
        features.append(hash_slot(F.xxhash64(F.lit(field.name), value), _METADATA_BITS))
    return df.select(
        "doc_id", "text", F.array(*features).cast("array<int>").alias("metadata")
    )


def _hash_trigrams(words: WordHashes) -> WordHashes:
    """Hash the trigram starting at each word, without crossing document boundaries."""
    remaining = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(
        len(words.hashes)
    )
    hashes = words.hashes
    for shift in (1, 2):
        hashes = mix64(hashes) + np.roll(words.hashes, -shift) * (remaining > shift)
    return WordHashes(mix64(hashes), words.offsets)


def _extract_features(batch: pa.RecordBatch) -> SparseRows:
    """Build sparse feature rows. Word features are L2-normalised; all others have the value 1."""
    data, offsets = flatten(batch["text"])
    words = hash_words(batch["text"])
    terms = count_terms(words, _WORD_BITS)
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.maximum(np.diff(words.offsets), 1)

    def byte_fraction(byte_class: str) -> np.ndarray:
        is_member = np.isin(np.arange(256), list(byte_class.encode()))
        return (
            np.diff(np.searchsorted(np.flatnonzero(is_member.take(data)), offsets))
            / n_bytes
        )

    ratios = [
        *map(byte_fraction, _BYTE_CLASSES),
        np.diff(terms.offsets) / n_words,
        reduce_between(np.maximum, terms.counts, terms.offsets) / n_words,
        1 - np.diff(count_terms(_hash_trigrams(words)).offsets) / n_words,
    ]
    stats = [
        *(np.sqrt(ratio) * _BINS for ratio in ratios),
        np.log2(n_words),
        n_bytes / n_words,
    ]
    bins = np.minimum(np.column_stack(stats), _BINS - 1).astype(np.int64)
    metadata = batch["metadata"].flatten().to_numpy().reshape(len(batch), -1)
    stat_indices = _STATISTICS_OFFSET + _BINS * np.arange(_NUM_STATISTICS) + bins
    one_hot_indices = np.hstack([stat_indices, _METADATA_OFFSET + metadata])

    insert_positions = np.repeat(terms.offsets[1:], one_hot_indices.shape[1])
    values = np.sqrt(terms.counts / n_words[terms.owners]).astype(np.float32)
    return SparseRows(
        np.insert(terms.terms, insert_positions, one_hot_indices.ravel()),
        np.insert(values, insert_positions, 1),
        terms.offsets + one_hot_indices.shape[1] * np.arange(len(terms.offsets)),
    )


def _build_examples(batches: Batches) -> Iterator[dict]:
    for batch in rebatch(batches):
        features, values, offsets = _extract_features(batch)
        yield {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "features": pa.ListArray.from_arrays(offsets.astype(np.int32), features),
            "values": pa.ListArray.from_arrays(offsets.astype(np.int32), values),
        }


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
    rank: int = RANK,
    steps: int = STEPS,
    decay: float = DECAY,
) -> QualityModel:
    """Train on the full text of at most ``sample_rows`` labelled documents, sampled by hash.

    ``labels`` has the columns ``doc_id`` and ``quality`` (0 or 1). Rows with a null in either are
    ignored, and multiple labels for the same id are averaged. Documents are deduplicated by id,
    keeping the text that sorts first. Only the sample's features, a bounded number per document,
    are collected to the driver. Without labels, the model scores every document 0.5.
    """
    inputs = _prepare_inputs(docs, metadata)
    valid_labels = select_exact(labels, "doc_id", "quality").dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    matched_labels = mean_labels.join(
        inputs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = materialize(
        matched_labels.orderBy(F.xxhash64("doc_id")).limit(sample_rows), "labels"
    )
    train_df = (
        inputs.join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(F.struct("text", "metadata")).alias("first"))
        .select("doc_id", "label", "first.*")
    )
    schema = "doc_id long, label double, features array<int>, values array<float>"
    examples = (
        map_batches(train_df, _build_examples, schema).toArrow().sort_by("doc_id")
    )
    features, values = (
        examples[name].combine_chunks() for name in ("features", "values")
    )
    rows = SparseRows(
        features.values.to_numpy(),
        values.values.to_numpy(),
        features.offsets.to_numpy(),
    )
    machine = fit_factorisation_machine(
        rows, examples["label"].to_numpy(), _N_FEATURES, rank, steps, decay
    )
    return QualityModel(machine, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (probability of label 1) for every row, without a shuffle.

    The score depends only on the text and the model's metadata columns, where null is its own
    category. Null text is treated as empty and scored on its statistics and metadata. Duplicate
    rows and rows with a null id are scored like any others.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model.machine)

    def score_batches(batches: Batches) -> Iterator[dict]:
        for batch in rebatch(batches):
            yield {
                "doc_id": batch["doc_id"],
                "score": broadcast_model.value.predict(_extract_features(batch)),
            }

    return map_batches(
        _prepare_inputs(docs, model.metadata),
        score_batches,
        "doc_id long, score double",
    )
