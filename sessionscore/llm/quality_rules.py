"""Quality rules in plain Spark SQL: repetition limits and an n-gram likelihood ratio.

The ratio compares two multinomials over hashed unigrams and bigrams, one estimated from trusted
texts and one from the whole corpus (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). Text similar to the trusted set scores near or above zero, and low-quality text
scores far below.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionscore.llm.rows import (
    with_columns_evaluated_once,
    lookup_table,
    hash_slot,
    select_texts,
    split_words,
    wrap_rows,
)

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# Minimum mean log ratio per n-gram for a document to be kept.
MIN_LOG_RATIO = -0.25

SLOT_BITS = 16
SMOOTHING = 8.0

# A token is a run of ASCII punctuation or a run of other non-whitespace characters.
_TOKEN = r"[^\s\p{Punct}]+|\p{Punct}+"

# Log ratios are stored as fixed-point integers in this unit, so per-document sums are exact.
_LOG_RATIO_UNIT = 1e-4


@dataclass(frozen=True)
class NgramRatios:
    """``log(p_trusted / p_corpus)`` for ``2 ** bits`` hash slots, in units of `_LOG_RATIO_UNIT`."""

    bits: int
    log_ratios: list[int]


def _with_ngrams(df: DataFrame) -> DataFrame:
    """Add ``ngrams``, the hashes of all unigrams and bigrams."""
    tokens = F.regexp_extract_all("text", F.lit(_TOKEN), 0)
    df = with_columns_evaluated_once(
        df, unigrams=F.transform(tokens, lambda token: F.xxhash64(token))
    )
    unigrams = F.col("unigrams")
    shifted = F.slice(unigrams, 2, F.size(unigrams))
    bigrams = F.transform(shifted, lambda second, i: F.xxhash64(unigrams[i], second))
    return df.withColumn("ngrams", F.concat(unigrams, bigrams))


def fit_ngram_ratios(
    corpus: DataFrame,
    trusted_col: str,
    bits: int = SLOT_BITS,
    smoothing: float = SMOOTHING,
) -> NgramRatios:
    """Fit n-gram log ratios between the rows where ``trusted_col`` is true and the whole corpus.

    Each hash slot's trusted count is divided by the count expected from its corpus frequency,
    with ``smoothing`` added to both. Low-count slots therefore stay near zero at any corpus size,
    and without trusted text all log ratios are zero. Only the ``2 ** bits`` slot totals are
    collected to the driver.
    """
    counts = (
        _with_ngrams(
            select_texts(corpus, trusted_col).toDF("doc_id", "text", "trusted")
        )
        .select("trusted", F.explode_outer("ngrams").alias("ngram"))
        .filter(F.isnotnull("ngram"))
        .groupBy(hash_slot("ngram", bits).alias("slot"))
        .agg(F.count_if("trusted").alias("trusted"), F.count("*").alias("corpus"))
        .collect()
    )
    scale = sum(row.trusted for row in counts) / max(
        sum(row.corpus for row in counts), 1
    )
    log_ratios = [0] * 2**bits
    for slot, trusted_count, corpus_count in counts:
        ratio = (trusted_count + smoothing) / (corpus_count * scale + smoothing)
        log_ratios[slot] = round(math.log(ratio) / _LOG_RATIO_UNIT)
    return NgramRatios(bits, log_ratios)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return F.size(lines) - F.size(F.array_distinct(lines))


def _with_repeat_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of ``words`` covered by windows that repeat in the text.

    A hash prefilter rules out most texts. For the rest, the windows are sorted so that duplicates
    are adjacent. The count is exact and takes O(n log n) time for a text of any length.
    """
    words, windows, starts = map(F.col, ("words", "windows", "starts"))
    n_windows = F.size(words) - (REPEAT_WINDOW - 1)

    def combine_hashes(hashes: Column, width: Column) -> Column:
        shifted = F.slice(hashes, width + 1, F.size(hashes))
        return F.zip_with(
            hashes,
            shifted,
            lambda a, b: F.call_function("shiftleft", a, width).bitwiseXOR(b),
        )

    def build_window(start: Column) -> Column:
        window = F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return F.struct(window.alias("words"), start.alias("place"))

    def is_duplicate(window: Column, i: Column) -> Column:
        return window["words"].isin(
            *(F.get(windows, i + offset)["words"] for offset in (-1, 1))
        )

    # Combine single-word hashes into hashes of two-, four- and then eight-word windows.
    window_hashes = F.aggregate(
        F.lit([1, 2, 4]), F.transform(words, lambda w: F.xxhash64(w)), combine_hashes
    )
    has_duplicate_hash = F.when(
        n_windows > 1,
        F.size(F.array_distinct(F.slice(window_hashes, 1, n_windows))) < n_windows,
    )
    sorted_windows = F.sort_array(
        F.transform(F.sequence(F.lit(1), n_windows), build_window)
    )
    df = with_columns_evaluated_once(
        df, windows=F.when(has_duplicate_hash, sorted_windows)
    )
    df = with_columns_evaluated_once(
        df, starts=F.sort_array(F.filter(windows, is_duplicate)["place"])
    )
    # Clip each window at the next one's start to avoid double counting; the last counts in full.
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    n_repeat_words = F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)
    return df.withColumn(
        "n_repeat_words", F.coalesce(n_repeat_words, F.lit(0)).cast("long")
    )


def _with_quality_metrics(
    df: DataFrame, model: NgramRatios, min_log_ratio: float
) -> DataFrame:
    text = F.col("text")
    log_ratios = lookup_table(model.log_ratios)
    df = _with_ngrams(
        _with_repeat_word_count(
            with_columns_evaluated_once(df, words=split_words(text))
        )
    )
    total = F.aggregate(
        "ngrams",
        F.lit(0).cast("long"),
        lambda acc, ngram: acc + log_ratios[hash_slot(ngram, model.bits)],
    )
    n_ngrams = F.greatest(2 * F.size("unigrams") - 1, F.lit(1))
    df = with_columns_evaluated_once(df, log_ratio=total * _LOG_RATIO_UNIT / n_ngrams)
    n_words = F.size("words").cast("long")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return df.withColumns(
        {
            "n_words": n_words,
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
            "n_dup_lines": _count_duplicate_lines(text).cast("long"),
            "base_failed": failed,
            "kept": ~failed & (F.col("log_ratio") >= min_log_ratio),
        }
    )


def evaluate_quality(
    docs: DataFrame, model: NgramRatios, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return quality metrics and pass/fail flags for every row, without a shuffle.

    ``base_failed`` flags texts with fewer than 20 words, or with over 30% of their words in
    repeated eight-word windows. ``log_ratio`` is the mean over the text's n-grams. ``kept``
    requires passing the base rules and ``log_ratio >= min_log_ratio``. Null or empty text gets
    all-zero metrics and fails. Duplicate rows and rows with a null id are evaluated like any
    others.
    """
    return _with_quality_metrics(select_texts(docs), model, min_log_ratio).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def drop_low_quality(
    docs: DataFrame, model: NgramRatios, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    return (
        _with_quality_metrics(wrap_rows(docs), model, min_log_ratio)
        .filter("kept")
        .select("row.*")
    )
