"""Test quality rules against a pure-Python reference. The low-quality texts are synthetic."""

import math
import re
import struct
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sessionscore.llm.quality_rules import (
    drop_low_quality,
    fit_ngram_ratios,
    evaluate_quality,
)
from tests.compare import assert_same_rows, rows
from tests.llm import made_up
from tests.llm.helpers import collect_ids_and_texts, has_python_operator, split_words

CLEAN_DOCS = made_up.assign_doc_ids(
    made_up.generate_text(seed, 200) for seed in range(100, 220)
)
NOISY_DOCS = made_up.assign_doc_ids(
    (
        made_up.generate_text(seed, 200).replace(" ", noise)
        for seed, noise in enumerate(["### ", " | "] * 5)
    ),
    first=500,
)
REPETITIVE_DOCS = made_up.assign_doc_ids(
    [
        "a " * 8,
        "a " * 9,
        "a b c d e f g h x a b c d e f g h i",
        "one line\n\n \none line\none line \n \none line",
        " ".join(map(str, [*range(15), *range(100, 170), *range(15)])),
        " ".join(map(str, [*range(15), *range(100, 169), *range(15)])),
        " ".join(map(str, range(19))),
        " ".join(map(str, range(20))),
    ],
    first=600,
)


def reference_quality_metrics(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def ngram_hash_buckets(text, bits):
    tokens = re.findall(r"\w+|[^\w\s]+", text)
    unigram_hashes = [xxh64_intdigest(token.encode(), 42) for token in tokens]
    packed_hashes = [struct.pack("<Q", h) for h in unigram_hashes]
    bigram_hashes = [
        xxh64_intdigest(b, xxh64_intdigest(a, 42)) for a, b in pairwise(packed_hashes)
    ]
    return [h >> (64 - bits) for h in unigram_hashes + bigram_hashes]


def create_labeled_corpus(spark, trusted_docs, unlabeled_docs):
    """Create a corpus where ``good`` is true for trusted documents and null for the rest."""
    trusted_df = made_up.table(spark, trusted_docs).withColumn("good", F.lit(True))
    return trusted_df.union(
        made_up.table(spark, unlabeled_docs).withColumn("good", F.lit(None))
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_ngram_ratios(
        create_labeled_corpus(spark, CLEAN_DOCS[:40], CLEAN_DOCS[40:] + NOISY_DOCS),
        "good",
    )


@pytest.fixture(scope="module")
def neutral(spark):
    return fit_ngram_ratios(
        create_labeled_corpus(spark, [], made_up.edge_case_docs()), "good", bits=4
    )


def test_quality_metrics_match_reference(spark, neutral):
    docs = made_up.edge_case_docs() + REPETITIVE_DOCS + NOISY_DOCS
    metrics_df = evaluate_quality(made_up.table(spark, docs), neutral)
    expected = [
        (
            doc_id,
            *reference_quality_metrics(text),
            not reference_quality_metrics(text)[-1],
            0.0,
        )
        for doc_id, text in docs
    ]
    assert_same_rows(rows(metrics_df), expected)
    assert not has_python_operator(metrics_df)


def test_log_ratio_is_mean_over_hashed_ngrams(spark, model):
    corpus_counts = Counter(
        bucket
        for _, text in CLEAN_DOCS + NOISY_DOCS
        for bucket in ngram_hash_buckets(text, model.bits)
    )
    trusted_counts = Counter(
        bucket
        for _, text in CLEAN_DOCS[:40]
        for bucket in ngram_hash_buckets(text, model.bits)
    )
    scale = trusted_counts.total() / corpus_counts.total()
    actual = dict(
        rows(
            evaluate_quality(made_up.table(spark, CLEAN_DOCS + NOISY_DOCS), model),
            "doc_id",
            "log_ratio",
        )
    )
    for doc_id, text in CLEAN_DOCS + NOISY_DOCS:
        ratios = [
            (trusted_counts[bucket] + 8) / (corpus_counts[bucket] * scale + 8)
            for bucket in ngram_hash_buckets(text, model.bits)
        ]
        assert actual[doc_id] == pytest.approx(
            sum(map(math.log, ratios)) / len(ratios), abs=1e-4
        )


def test_drops_noisy_docs_and_keeps_clean_docs_even_if_unlabeled(spark, model):
    duplicates = CLEAN_DOCS[-1:] + [(None, CLEAN_DOCS[0][1])]
    filtered_df = drop_low_quality(
        made_up.table(spark, CLEAN_DOCS + NOISY_DOCS + duplicates + [(7, None)]), model
    )
    assert collect_ids_and_texts(filtered_df) == Counter(CLEAN_DOCS + duplicates)


def test_log_ratio_threshold_is_inclusive(spark, neutral):
    docs_df = made_up.table(spark, CLEAN_DOCS[:1])
    assert rows(evaluate_quality(docs_df, neutral, 0.0), "kept") == [(True,)]
    assert rows(evaluate_quality(docs_df, neutral, 1e-9), "kept") == [(False,)]


def test_empty_input_produces_no_rows(spark):
    empty_df = create_labeled_corpus(spark, [], [])
    assert not rows(
        evaluate_quality(empty_df, fit_ngram_ratios(empty_df, "good", bits=4))
    )
