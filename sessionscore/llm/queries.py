"""Predefined queries over a directory containing the ``documents`` and ``labels`` tables.

Every query takes ``(spark, data_dir)``. Where part of the result can be expressed in SQL, a DuckDB
reference query is defined alongside it, and the tests compare the two.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionscore.llm.byte_bpe import tokenizer_path
from sessionscore.llm.language_model import score_documents, train_language_model
from sessionscore.llm.near_dedup import near_duplicate_groups
from sessionscore.llm.packing import pack_documents
from sessionscore.llm.quality_classifier import score_quality, train_quality_model
from sessionscore.llm.quality_rules import (
    NgramRatios,
    fit_ngram_ratios,
    evaluate_quality,
)
from sessionscore.llm.rows import as_hex, in_fold, select_exact, select_texts
from sessionscore.llm.secret_scan import FORMATS, SecretScanner, find_secrets
from sessionscore.llm.sentence_pieces import encode_documents
from sessionscore.llm.substring_dedup import find_repeats
from sessionscore.llm.token_counts import count_tokens
from sessionscore.operators.skew import estimate_size_bytes, lookup_join
from sessionscore.sources.recorded import table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"

TOKEN_LIMIT = 512
DOCUMENT_END_ID = 1
MIN_QUALITY_SCORE = 0.3

# Spark's minimum file split size.
_SPLIT_BYTES = 4 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small for one split per core."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(cores)
        if estimate_size_bytes(docs) < cores * _SPLIT_BYTES
        else docs
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_exact(
        spark.read.parquet(table_path(data_dir, "labels")), "doc_id", "quality"
    )


def fit_ngram_ratios_from_labels(docs: DataFrame, labels: DataFrame) -> NgramRatios:
    """Fit n-gram ratios, using the documents whose labels are all 1 as the trusted set."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_and(F.col("quality") == 1).alias("good")
    )
    return fit_ngram_ratios(
        lookup_join(select_texts(docs), doc_labels, ["doc_id"], "left"), "good"
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack the documents and return each piece with its ``ids`` and their CRC-32 checksum."""
    pieces = pack_documents(docs, tokenizer_path(BYTE_BPE_FILE), DOCUMENT_END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the known-format matches.

    Spans are formatted as ``kind:start:end``. The span of an assignment runs from the start of its
    name to the end of its value.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    kinds = [fmt.kind for fmt in FORMATS]
    scanner = SecretScanner([replace(fmt, whole_match=True) for fmt in FORMATS])
    return find_secrets(read_documents(spark, data_dir), scanner).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


TEXT_MEASURES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents
), places AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row, place, list(word) OVER (
        PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM places
), repeated AS (
    SELECT row, place FROM windows WHERE len(eight) = 8
    QUALIFY count(*) OVER (PARTITION BY row, eight) > 1
), covered AS (
    SELECT row, count(DISTINCT word) AS n
    FROM (SELECT row, unnest(range(place, place + 8)) AS word FROM repeated) GROUP BY row
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics, n-gram log ratio and pass/fail flags."""
    docs = read_documents(spark, data_dir)
    return evaluate_quality(
        docs, fit_ngram_ratios_from_labels(docs, read_labels(spark, data_dir))
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_path(BYTE_BPE_FILE)
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on six of seven folds."""
    docs = select_texts(read_documents(spark, data_dir))
    held_out = in_fold(7, 2)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and a digest of the decoded text."""
    docs = read_documents(spark, data_dir)
    model_file = tokenizer_path(SENTENCE_PIECE_FILE)
    return encode_documents(docs, model_file, decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality, training on four of five folds."""
    docs = select_texts(read_documents(spark, data_dir), "n_chars")
    held_out = in_fold(5, 0)
    docs = docs.withColumn("n_chars", F.coalesce("n_chars", F.length("text")))
    model = train_quality_model(
        docs, read_labels(spark, data_dir).filter(~held_out), ["n_chars"]
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", as_hex("fingerprint"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication stats per document, with a digest of the remaining text."""
    return find_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with its checksum."""
    return pack_with_checksums(read_documents(spark, data_dir)).drop("ids")
