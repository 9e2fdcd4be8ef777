"""Test the predefined corpus queries on the sample tables against reference implementations."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from sessionscore.llm import queries
from sessionscore.llm.byte_bpe import tokenizer_path
from sessionscore.sources.recorded import table_path
from tests.compare import assert_same_rows, collect_records, rows
from tests.llm.helpers import (
    min_ids_by_component,
    reference_simhash,
    tokenize,
    reference_substring_dedup,
)

# Known secret formats as (regex, minimum secret length). The last capture group is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


def read_columns(data_dir, table_name, *columns):
    arrow_table = pq.read_table(table_path(data_dir, table_name)).select(columns)
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def assign_fold(doc_id, n_folds):
    return crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def docs(sample_dir):
    return read_columns(sample_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def quality(sample_dir):
    return dict(read_columns(sample_dir, "labels", "doc_id", "quality"))


def test_secret_spans(spark, sample_dir, docs):
    actual = {
        doc_id: rest for doc_id, *rest in rows(queries.secret_spans(spark, sample_dir))
    }
    for doc_id, text in docs:
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if len(match[match.lastindex]) >= min_length
        ]
        formatted_spans = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        *counts, digest, all_spans = actual[doc_id]
        assert counts == [
            [span[0] for span in spans].count(kind) for kind in SECRET_PATTERNS
        ]
        assert digest == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(all_spans.split(",")) and bool(
            formatted_spans
        ) == bool(all_spans)


def test_assignment_span_starts_at_key_name(spark, folder):
    # These credentials are fake.
    text = f"🙂é Token = '{'a' * 16}' secret=too.short AKIA{'Q' * 14}"
    docs_df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    docs_df.write.parquet(table_path(folder, "documents"))
    spans = "assign:3:28,hex:12:28,access:47:65"
    digest = sha256(spans.encode()).hexdigest()
    assert rows(queries.secret_spans(spark, folder)) == [(1, 1, 1, 1, digest, spans)]


def test_quality_verdicts(spark, sample_dir, quality):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.execute(queries.TEXT_MEASURES_SQL).fetchall()
    actual = rows(verdicts_df.drop("log_ratio"))
    assert_same_rows([row[:-1] for row in actual], expected)
    confusion_matrix = Counter(
        (quality.get(row[0]), row[-1]) for row in actual if not row[-2]
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )


def test_token_counts(spark, sample_dir, docs, library_ids):
    counts_df = queries.token_counts(spark, sample_dir)
    sizes = [
        (doc_id, len(text.encode()), len(library_ids(text))) for doc_id, text in docs
    ]
    assert_same_rows(
        rows(counts_df.drop("n_chunks")), [(*row, row[-1] > 512) for row in sizes]
    )


def test_language_scores(spark, sample_dir, docs):
    counts = Counter(
        t for i, text in docs if assign_fold(i, 7) != 2 for t in tokenize(text)
    )
    total, expected = counts.total(), []
    for doc_id, text in docs:
        frequencies = [counts[token] for token in tokenize(text)]
        unigram_log_prob = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        expected.append(
            (
                doc_id,
                assign_fold(doc_id, 7) == 2,
                len(frequencies),
                sum(map(bool, frequencies)),
                total,
                unigram_log_prob,
            )
        )
    actual = rows(queries.language_scores(spark, sample_dir))
    assert_same_rows([row[:6] for row in actual], expected)
    assert 1.5 < np.median([row[-1] for row in actual if row[1]]) < 3


def test_sentence_pieces(spark, sample_dir, docs):
    encode = SentencePieceProcessor(
        model_file=tokenizer_path(queries.SENTENCE_PIECE_FILE)
    ).encode
    expected = [
        (i, len(encode(text)), encode(text), sha256(text.encode()).hexdigest())
        for i, text in docs
    ]
    assert_same_rows(rows(queries.sentence_pieces(spark, sample_dir)), expected)


def test_quality_scores(spark, sample_dir, docs, quality):
    actual = rows(queries.quality_scores(spark, sample_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (i, assign_fold(i, 5) == 0) for i, _ in docs
    )
    assert all(predicted == (score >= 0.3) for _, _, score, predicted in actual)
    is_correct = [
        predicted == quality[i]
        for i, held_out, _, predicted in actual
        if held_out and i in quality
    ]
    assert np.mean(is_correct) >= 0.95


def test_near_duplicates(spark, sample_dir, docs):
    doc_fingerprints = [(doc_id, reference_simhash(text, 3)) for doc_id, text in docs]
    min_ids = min_ids_by_component(doc_fingerprints, 2)
    expected = [
        (doc_id, f"{fp % 2**64:016x}", min_ids[fp]) for doc_id, fp in doc_fingerprints
    ]
    assert_same_rows(rows(queries.near_duplicates(spark, sample_dir)), expected)


def test_repeated_substrings(spark, sample_dir, docs):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in reference_substring_dedup(docs, 200)
    ]
    assert_same_rows(rows(queries.repeated_substrings(spark, sample_dir)), expected)


def test_packed_sequences(spark, sample_dir, docs, library_ids):
    token_ids_by_doc = {
        doc_id: np.array([*library_ids(text), 1], "<u4") for doc_id, text in docs
    }
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in collect_records(queries.packed_sequences(spark, sample_dir)):
        token_ids = token_ids_by_doc[piece["doc_id"]]
        assert piece["doc_tokens"] == len(token_ids)
        assert piece["ids_crc32"] == crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
        doc_lengths[piece["doc_id"]] += piece["length"]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.995 * 2048 * len(sequence_lengths)
