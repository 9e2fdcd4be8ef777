"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Docs = list[tuple[int | None, str | None]]

_SYLLABLES = "ka lo mi ne ru sa te vo wi zu ber chen dal fin gor hé jü".split()

# Internal and output column names of the operators, plus names that differ from theirs only in case.
CLASHING_NAMES = (
    "key row words spans kept score shard part data ids start count fingerprint root ranges "
    "n_tokens label metadata _salt 0 a.b TEXT Doc_Id"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3, 4])))
        + rng.choices(["", ",", ".", ".\n"], [40, 3, 3, 1])[0]
        for _ in range(n_words)
    )


def assign_doc_ids(texts: Iterable[str | None], first: int = 0) -> Docs:
    return list(enumerate(texts, first))


def edge_case_docs() -> Docs:
    """Return documents with nulls, empty or very long texts, duplicate rows and ids, and unusual characters."""
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\n\x0b\x0c\r "),
        (None, generate_text(1, 60)),
        (None, generate_text(2, 60)),
        (None, None),
        (1003, generate_text(3, 70)),
        (1003, generate_text(3, 70)),
        (1004, generate_text(4, 50)),
        (1004, generate_text(5, 50)),
        (-(2**63), "One"),
        (2**63 - 1, "two Words"),
        (
            1005,
            "Ünï ÇÖDÉ no break 漢字、かな。 🙂🙂 é \x00\x1f İKK it's  'll\r\n\n x ",
        ),
        (1006, generate_text(6, 12_000)),
        (1007, "x" * 3_000),
    ]


def table(spark: SparkSession, docs: Docs, n_partitions: int = 3) -> DataFrame:
    """Create a repartitioned documents DataFrame with extra columns to expose name collisions."""
    ids, texts = ([row[index] for row in docs] for index in range(2))
    arrow_table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = [F.lit(name).alias(name) for name in CLASHING_NAMES]
    return (
        spark.createDataFrame(arrow_table)
        .repartition(n_partitions)
        .select("*", *extra_columns)
    )
