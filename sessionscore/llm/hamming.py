"""Exact Hamming-distance search over 64-bit fingerprints.

A *mask family* is a set of bit masks such that any ``radius`` positions are excluded by at least
one mask. Each mask defines a hash table that buckets fingerprints by their masked value, so every
pair within the radius shares a bucket. Fingerprints in an oversized bucket can differ only in the
unmasked bits, so the bucket is split recursively with a family over those bits. This always
terminates: a bucket with ``f`` unmasked bits holds at most ``2 ** f`` distinct fingerprints.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations, cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionscore.llm.storage import materialize
from sessionscore.operators.skew import lookup_join

MaskFamily = Callable[[Sequence[int], int], list[int]]

BITS = 64

# Maximum bucket size for pairwise comparison; larger buckets are split.
BUCKET_ROWS = 512

# With a radius of 3, three-block keys are 32 bits long and produce 20 tables.
_KEY_BLOCKS = 3


def covering_masks(bits: Sequence[int], radius: int) -> list[int]:
    """Build covering masks (Pagh, "Locality-sensitive Hashing without False Negatives", 2016).

    Each bit is assigned a non-zero vector over GF(2) with ``radius + 1`` components. The mask for
    a vector ``v`` contains the bits whose dot product with ``v`` is 1. For any ``radius`` vectors,
    some non-zero ``v`` is orthogonal to all of them, so its mask excludes all their bits.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    return [
        sum(
            1 << bit
            for bit, bit_vector in zip(bits, cycle(vectors))
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def block_masks(bits: Sequence[int], radius: int) -> list[int]:
    """Build block masks (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007).

    The bits are split into ``radius + 3`` blocks, so a pair within the radius matches on at least
    three. The paper builds one permuted table per choice of three leading blocks; here a mask
    selects those blocks in place.
    """
    n_blocks = radius + _KEY_BLOCKS
    blocks = [
        sum(1 << bit for bit in bits[block::n_blocks]) for block in range(n_blocks)
    ]
    return [sum(key_blocks) for key_blocks in combinations(blocks, _KEY_BLOCKS)]


class _Table(NamedTuple):
    """A hash table's mask, plus the masks of earlier tables, used to deduplicate pairs."""

    mask: int
    earlier: list[int]

    def split(self, mask_family: MaskFamily, radius: int) -> list["_Table"]:
        masks = mask_family(
            [bit for bit in range(BITS) if not self.mask >> bit & 1], radius
        )
        return [
            _Table(self.mask | mask, self.earlier + masks[:i])
            for i, mask in enumerate(masks)
        ]


def hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def _masks_literal(masks: list[list[int]]) -> Column:
    """Convert lists of unsigned masks to an ``array<array<long>>`` literal."""
    signed = [[mask - (mask >> (BITS - 1) << BITS) for mask in row] for row in masks]
    return F.from_json(F.lit(str(signed)), "array<array<long>>")


def _assign_buckets(
    members_df: DataFrame, tables: list[_Table], fan_out: int
) -> DataFrame:
    """Assign each fingerprint a ``bucket`` in every child table of its ``parent``."""
    first_table = F.col("parent") * fan_out
    entries_df = members_df.select(
        "fingerprint",
        F.explode(F.sequence(first_table, first_table + fan_out - 1)).alias("table"),
    )
    mask = _masks_literal([[table.mask for table in tables]])[0][F.col("table")]
    return entries_df.withColumn("bucket", F.col("fingerprint").bitwiseAND(mask))


def _find_pairs_in_buckets(
    entries_df: DataFrame, tables: list[_Table], radius: int
) -> DataFrame:
    """Return each bucket's pairs within the radius, excluding those found in an earlier table."""
    members = F.col("members")
    earlier_masks = _masks_literal([table.earlier for table in tables])[F.col("table")]

    def is_new_match(diff_bits: Column) -> Column:
        is_new = F.forall(earlier_masks, lambda mask: diff_bits.bitwiseAND(mask) != 0)
        return (F.bit_count(diff_bits) <= radius) & is_new

    def find_matches(left: Column, index: Column) -> Column:
        candidates = F.slice(members, index + 2, F.size(members))
        matches = F.filter(
            candidates, lambda right: is_new_match(left.bitwiseXOR(right))
        )
        return F.struct(left.alias("left"), matches.alias("partners"))

    return (
        entries_df.groupBy("table", "bucket")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .filter(F.size(members) > 1)
        .select(F.inline(F.transform(members, find_matches)))
        .select("left", F.explode("partners").alias("right"))
    )


def find_close_pairs(
    fingerprints_df: DataFrame,
    radius: int,
    mask_family: MaskFamily,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return each pair ``left < right`` of distinct ``fingerprint`` values within the radius once.

    Bucket sizes are checked before aggregation, so no task collects more than ``bucket_rows``
    fingerprints from a single bucket.
    """
    # A larger bucket has over ``radius`` unmasked bits, so every mask in the family narrows it.
    bucket_rows = max(bucket_rows, 2**radius)
    members_df = fingerprints_df.select("fingerprint", F.lit(0).alias("parent"))
    parents, pair_dfs, bucket_keys = [_Table(0, [])], [], ["table", "bucket"]
    while True:
        tables = [
            table for parent in parents for table in parent.split(mask_family, radius)
        ]
        entries_df = _assign_buckets(members_df, tables, len(tables) // len(parents))
        sizes_df = entries_df.groupBy(*bucket_keys).count()
        oversized_df = materialize(
            sizes_df.filter(F.col("count") > bucket_rows).drop("count"), "crowded"
        )
        tables_to_split = sorted(oversized_df.agg(F.collect_set("table")).first()[0])
        small_df = (
            lookup_join(entries_df, oversized_df, bucket_keys, "left_anti")
            if tables_to_split
            else entries_df
        )
        pair_dfs.append(_find_pairs_in_buckets(small_df, tables, radius))
        if not tables_to_split:
            return reduce(DataFrame.unionByName, pair_dfs)
        parents = [tables[table_id] for table_id in tables_to_split]
        parent = (F.array_position(F.lit(tables_to_split), F.col("table")) - 1).cast(
            "int"
        )
        members_df = lookup_join(entries_df, oversized_df, bucket_keys, "left_semi")
        members_df = materialize(
            members_df.select("fingerprint", parent.alias("parent")), "members"
        )
