"""Test the factorisation machine and quality scoring. The low-quality texts are synthetic."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessionscore.llm.buffers import count_terms, hash_words
from sessionscore.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from sessionscore.llm.quality_classifier import score_quality, train_quality_model
from tests.compare import assert_same_rows, rows
from tests.llm import made_up
from tests.llm.helpers import lower_ascii, split_words

TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "%%% "),
    lambda text: " ".join(sorted(text.split()[:6] * 20)),
]
DOCS = [
    (
        n,
        (
            TEXT_CORRUPTIONS[n % 3](made_up.generate_text(n, 120))
            if n % 4 == 0
            else made_up.generate_text(n, 120)
        ),
    )
    for n in range(300)
]


def create_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, quality int")


@given(
    st.lists(
        st.text("aAé \n\x00", max_size=40).map(
            lambda text: text.replace("\x00", "x" * 9)
        )
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [split_words(lower_ascii(text)) for text in texts]
    hashed_words = hash_words(pa.array(texts, pa.string()))
    assert np.diff(hashed_words.offsets).tolist() == list(map(len, expected))
    all_words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(all_words, hashed_words.hashes)))
        == len(set(all_words))
        == len(set(hashed_words.hashes))
    )
    terms = count_terms(hashed_words)
    for doc_index, doc_words in enumerate(expected):
        assert sorted(terms.counts[terms.owners == doc_index]) == sorted(
            Counter(doc_words).values()
        )


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=(9, 4)))
    features = np.array([0, 2, 3, 7, 8])
    values = rng.normal(size=5)
    weights = model.parameters[features, 0]
    factors = model.parameters[features, 1:]
    interaction_sum = sum(
        factors[i] @ factors[j] * values[i] * values[j]
        for i, j in combinations(range(5), 2)
    )
    logits = np.array([0.3, 0.3 + weights @ values + interaction_sum])
    predictions = model.predict(SparseRows(features, values, np.array([0, 0, 5])))
    assert predictions == pytest.approx(1 / (1 + np.exp(-logits)))


def test_feature_interactions_learn_xor():
    xor_features = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    labels = np.array([0.0, 1.0, 1.0, 0.0])
    model = fit_factorisation_machine(
        xor_features, labels, n_features=4, rank=2, steps=500, decay=0.0
    )
    assert model.predict(xor_features) == pytest.approx(labels, abs=0.1)


def test_classifies_held_out_documents_and_scores_edge_cases(spark):
    labels = [(n, int(n % 4 != 0)) for n in range(200)]
    labels += [
        (1, 1),
        (None, 0),
        (2, None),
        (1000, 0),
        (1003, 1),
        (1004, 1),
        (77_777, 0),
    ]
    docs_df = made_up.table(spark, DOCS + made_up.edge_case_docs())
    scored_rows = rows(
        score_quality(
            docs_df, train_quality_model(docs_df, create_labels_df(spark, labels))
        )
    )
    assert Counter(i for i, _ in scored_rows) == Counter(
        i for i, _ in DOCS + made_up.edge_case_docs()
    )
    assert all(0 <= score <= 1 for _, score in scored_rows)
    scores = dict(scored_rows)
    assert all((scores[n] >= 0.5) == (n % 4 != 0) for n in range(200, 300))
    assert scores[1000] == scores[1001]


def test_sampling_and_scores_are_independent_of_partitioning(spark):
    labels_df = create_labels_df(spark, [(n, int(n % 4 != 0)) for n in range(300)])
    input_dfs = made_up.table(spark, DOCS, 1), made_up.table(spark, DOCS[::-1], 5)
    models = [
        train_quality_model(df, labels_df, sample_rows=50, steps=50) for df in input_dfs
    ]
    assert_same_rows(*(rows(score_quality(*args)) for args in zip(input_dfs, models)))


def test_uses_metadata_columns_only_when_specified(spark):
    docs_df = spark.range(100).select(
        F.col("id").alias("doc_id"),
        F.lit("the same text").alias("text"),
        F.when(F.col("id") % 2 == 1, "wiki").alias("site"),
    )
    labels_df = create_labels_df(spark, [(n, n % 2) for n in range(60)])
    metadata_scores, text_only_scores = (
        dict(
            rows(
                score_quality(
                    docs_df, train_quality_model(docs_df, labels_df, metadata_columns)
                )
            )
        )
        for metadata_columns in (["site"], [])
    )
    assert (
        metadata_scores[98] < 0.1
        and metadata_scores[99] > 0.9
        and text_only_scores[98] == text_only_scores[99]
    )


def test_handles_empty_training_and_scoring_input(spark):
    empty_df = made_up.table(spark, [])
    model = train_quality_model(empty_df, create_labels_df(spark, []))
    assert not rows(score_quality(empty_df, model))
    assert rows(score_quality(made_up.table(spark, DOCS[:1]), model)) == [(0, 0.5)]
