"""Test language model scores against a recursive context tree weighting (CTW) reference."""

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionscore.llm.context_tree import log_probabilities
from sessionscore.llm.language_model import score_documents, train_language_model
from tests.compare import assert_same_rows, rows
from tests.llm import made_up
from tests.llm.helpers import tokenize

# Logs of 1/2 * 3/2 * ... and 1 * 2 * ..., in extended precision so large values subtract accurately.
LOG_HALVES, LOG_WHOLES = (
    np.append(0, np.log(np.arange(20_000, dtype=np.longdouble) + first_factor).cumsum())
    for first_factor in (0.5, 1)
)


def decisions(text, depth):
    """Yield (context bytes, preceding bits of the current byte, bit) for each bit of a text."""
    data = b"\n" * depth + "".join(tokenize(text)).encode()
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (data[offset - depth : offset], bits[:n], int(bits[n])) for n in range(8)
        )


def reference_context_tree(texts, depth):
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    decision_counts = Counter(
        decision for text in texts for decision in decisions(text, depth)
    )
    for (context, prefix, bit), count in decision_counts.items():
        for start in range(depth + 1):
            counts[context[start:], prefix][bit] += count
            if start:
                children[context[start:], prefix].add(context[start - 1 :])

    def weighted_log_prob(context, prefix, path=None, bit=None):
        """Return a node's weighted log probability, with one extra ``bit`` at leaf ``path`` if given."""
        zeros, ones = (
            n + (bit == value) for value, n in enumerate(counts[context, prefix])
        )
        kt_log_prob = LOG_HALVES[zeros] + LOG_HALVES[ones] - LOG_WHOLES[zeros + ones]
        if len(context) == depth:
            return kt_log_prob
        children_log_prob = sum_child_log_probs(context, prefix)
        if path:
            child = path[-len(context) - 1 :]
            children_log_prob += weighted_log_prob(
                child, prefix, path, bit
            ) - weighted_log_prob(child, prefix)
        return np.logaddexp(kt_log_prob, children_log_prob) - np.log(np.longdouble(2))

    @cache
    def sum_child_log_probs(context, prefix):
        return sum(
            weighted_log_prob(child, prefix) for child in children[context, prefix]
        )

    @cache
    def next_bit_log10_prob(context, prefix, bit):
        return (
            weighted_log_prob(b"", prefix, context, bit)
            - weighted_log_prob(b"", prefix)
        ) / math.log(10)

    return lambda text: math.fsum(
        next_bit_log10_prob(*decision) for decision in decisions(text, depth)
    )


def expected_rows(docs, training_texts, depth):
    counts = Counter(token for text in training_texts for token in tokenize(text))
    score_text = reference_context_tree(training_texts, depth)
    for doc_id, text in docs:
        frequencies = [counts[token] for token in tokenize(text)]
        unigram_log_prob = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in frequencies
        )
        bits_per_byte = (
            -score_text(text) / math.log10(2) / len("".join(tokenize(text)).encode())
        )
        yield doc_id, len(frequencies), sum(
            map(bool, frequencies)
        ), unigram_log_prob, score_text(text), bits_per_byte


@pytest.mark.parametrize(("depth", "block_bytes"), [(2, 2**20), (3, 2**20), (4, 3_000)])
def test_scores_match_recursive_reference(spark, request, depth, block_bytes):
    if depth == 4:
        request.getfixturevalue("as_if_huge")
    docs = made_up.edge_case_docs() + made_up.assign_doc_ids(
        made_up.generate_text(seed, 40) for seed in range(12)
    )
    training_docs = [row for row in docs[:-4] if row[0] not in (1005, 1006)]
    model = train_language_model(made_up.table(spark, training_docs), depth)
    scored_df = score_documents(made_up.table(spark, docs), model, block_bytes)
    assert_same_rows(
        rows(scored_df), list(expected_rows(docs, [t for _, t in training_docs], depth))
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        made_up.table(spark, [(1, made_up.generate_text(1, 5_000))])
    )


def test_next_byte_probabilities_sum_to_one_in_any_context(spark, model):
    for context in (b" ber", b"????"):
        first_gram = int.from_bytes(context, "little") << 8
        grams_df = spark.range(first_gram, first_gram + 256).toDF("gram")
        log_probs_df = log_probabilities(
            grams_df, model.grams, model.top, model.depth
        ).join(grams_df, "gram")
        assert log_probs_df.agg(F.sum(F.pow(10, "value"))).first()[0] == pytest.approx(
            1
        )


def test_held_out_text_has_lower_bits_per_byte_than_reversed_text(spark, model):
    text = made_up.generate_text(2, 300)
    scored_df = score_documents(
        made_up.table(spark, [(0, text), (1, text[::-1])]), model
    )
    bits_per_byte = dict(rows(scored_df, "doc_id", "bits_per_byte"))
    assert bits_per_byte[0] < 2.5 and bits_per_byte[1] > 6


def test_handles_empty_training_and_scoring_input(spark):
    empty_df = made_up.table(spark, [])
    untrained_model = train_language_model(empty_df)
    assert not rows(score_documents(empty_df, untrained_model))
    scored_df = score_documents(made_up.table(spark, [(1, "ab")]), untrained_model)
    assert_same_rows(rows(scored_df), [(1, 2, 0, 0.0, -4 * math.log10(256), 8.0)])
