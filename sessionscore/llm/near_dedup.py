"""Near-duplicate removal using SimHash over word shingles and covering LSH tables."""

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sessionscore.llm.components import distinct_fingerprints, fingerprint_classes
from sessionscore.llm.hamming import BITS, BUCKET_ROWS, find_close_pairs, covering_masks
from sessionscore.llm.rows import row_key, select_texts, wrap_rows
from sessionscore.llm.storage import materialize, working_tables
from sessionscore.llm.tasks import make_arrow_udf
from sessionscore.operators.skew import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42

# Number of shingles per batch when accumulating bit counts.
_VOTE_BATCH_SIZE = 2**15


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed long: the bits set in over half the XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while hashes := [
        xxh64_intdigest(b" ".join(shingle), _SEED)
        for shingle in islice(shingles, _VOTE_BATCH_SIZE)
    ]:
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), "big", signed=True)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``fingerprint``, ``root`` and ``class_id`` for every row.

    ``root`` is null for rows with no near-duplicates.
    """

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [
            simhash(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
        ]

    fingerprint = make_arrow_udf(docs.sparkSession, compute_fingerprints, "long")(
        "text"
    ).alias("fingerprint")
    hashed_df = materialize(
        select_texts(docs).select("doc_id", row_key().alias("key"), fingerprint),
        "simhashes",
    )
    fingerprints_df = distinct_fingerprints(hashed_df)
    edges_df = materialize(
        find_close_pairs(fingerprints_df, max_distance, covering_masks, bucket_rows),
        "links",
    )
    components_df = materialize(
        fingerprint_classes(fingerprints_df, edges_df), "classes"
    )
    return lookup_join(hashed_df, components_df, ["fingerprint"], "left")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives.
    ``component_id`` is the minimum id in the connected component, or null if all its ids are null.
    Letters A-Z are lower-cased. A text shorter than a shingle is treated as one shingle. Null
    texts and texts without words have fingerprint 0, so they share a group. Duplicate rows are
    preserved.
    """
    with working_tables(docs.sparkSession, "near-duplicates") as materialize_result:
        groups_df = _assign_duplicate_groups(
            docs, shingle_words, max_distance, bucket_rows
        )
        component_id = F.coalesce("class_id", "doc_id").alias("component_id")
        return materialize_result(
            groups_df.select("doc_id", "fingerprint", component_id)
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the `near_duplicate_groups`.

    The row with the lowest id is kept, with nulls ordered last. Ties on id are broken by a digest
    of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    with working_tables(docs.sparkSession, "near-duplicates") as materialize_result:
        groups_df = _assign_duplicate_groups(
            docs, shingle_words, max_distance, bucket_rows
        ).filter(F.isnotnull("root"))
        members_df = materialize(
            groups_df.groupBy("root", "class_id", "doc_id", "key").count(), "members"
        )
        min_id_df = members_df.filter(F.col("doc_id").eqNullSafe(F.col("class_id")))
        canonical_df = min_id_df.groupBy("root").agg(
            F.min("key").alias("key"), F.lit(True).alias("stays")
        )
        flagged_df = members_df.join(canonical_df, ["root", "key"], "left").fillna(
            {"stays": False}
        )
        # Select the keys to drop, plus the retained keys that must be deduplicated to one row.
        dedup_keys_df = materialize_result(
            flagged_df.filter(~F.col("stays") | (F.col("count") > 1)).select(
                "key", "stays"
            )
        )

    keyed_df = wrap_rows(docs).select(row_key().alias("key"), "row")
    deduped_df = lookup_join(
        keyed_df, dedup_keys_df.select("key"), ["key"], "left_anti"
    )
    repeated_keys_df = dedup_keys_df.filter("stays").select("key")
    if not repeated_keys_df.isEmpty():
        duplicates_df = lookup_join(keyed_df, repeated_keys_df, ["key"], "left_semi")
        deduped_df = deduped_df.unionByName(
            duplicates_df.groupBy("key").agg(F.any_value("row").alias("row"))
        )
    return deduped_df.select("row.*")
