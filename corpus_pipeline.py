"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` table schema; extra input columns are dropped. Null text is
treated as empty, other nulls pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionscore.llm import queries
from sessionscore.llm.near_dedup import drop_near_duplicates
from sessionscore.llm.quality_rules import drop_low_quality
from sessionscore.llm.rows import select_exact
from sessionscore.llm.secret_scan import redact_secrets
from sessionscore.llm.storage import working_tables
from sessionscore.llm.substring_dedup import remove_repeats

COLUMNS = "doc_id", "text", "lang", "source", "n_chars"


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or unlike the good examples in ``labels``."""
    model = queries.fit_ngram_ratios_from_labels(
        docs, queries.read_labels(spark, sf_dir)
    )
    return drop_low_quality(select_exact(docs, *COLUMNS), model)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per group."""
    return drop_near_duplicates(select_exact(docs, *COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte substring. Rows are kept even if left empty."""
    return _recompute_n_chars(remove_repeats(select_exact(docs, *COLUMNS)))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and high-entropy strings with a placeholder. No rows are dropped."""
    return _recompute_n_chars(redact_secrets(select_exact(docs, *COLUMNS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack related ones together. Return one row per chunk with its IDs."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with working_tables(spark, name) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
