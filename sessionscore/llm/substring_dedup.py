"""Exact substring deduplication of a corpus using sharded suffix arrays.

1. Split texts into segments by their `anchors`. Identical windows have identical anchors, so a
   segment with a unique anchor contains no duplicates, and its bytes are never shuffled.
2. Deduplicate and count the segments, then partition them into shards by anchor.
3. Sort each shard's suffixes (`induced_sort`). A window is a duplicate if its suffix shares a
   window-length prefix with a neighbour, or if its segment has multiple copies.
4. Merge each segment's duplicate ranges, map them back to all its occurrences, and remove them.

A passage shared by many different texts causes skew: its anchor gets too many segments for one
shard. These segments are processed recursively with longer anchors, which leave only the passage's
boundaries skewed, and finally with whole windows as anchors, which eliminates the skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionscore.functions.statistics import total
from sessionscore.llm.anchors import find_segments
from sessionscore.llm.buffers import flatten, lengths_to_offsets
from sessionscore.llm.external_memory import Workspace
from sessionscore.llm.induced_sort import MAX_DEPTH, sort_suffixes
from sessionscore.llm.rows import (
    digest,
    row_key,
    select_texts,
    unwrap_with_text,
    wrap_rows,
)
from sessionscore.llm.storage import materialize, working_tables
from sessionscore.llm.tasks import (
    Batches,
    make_arrow_udf,
    repartition_by_shard,
    groups,
    map_batches,
    rebatch,
)
from sessionscore.operators.skew import lookup_join
from sessionscore.sources import files
from sessionscore.sources.scratch import create_scratch_dir

MIN_BYTES = 200
SHARD_BYTES = 2 * 2**20

# Long enough to make chance matches rare, and short enough to be shared by many windows.
_ANCHOR_BYTES = 48

# Each recursive pass over skewed segments reduces the windows per anchor by this factor.
_NARROWING = 16

# State of a shard position: not a window start, a window start, or a duplicate window's start.
_NO_WINDOW, _WINDOW, _REPEATED = range(3)


@dataclass(frozen=True)
class _SearchConfig:
    window: int
    anchor_bytes: int
    shard_bytes: int
    space: Workspace


def _segment_batches(batches: Batches, search: _SearchConfig) -> Iterator[dict]:
    for batch in rebatch(batches, "data"):
        segments = find_segments(
            *flatten(batch["data"]), search.window, search.anchor_bytes
        )
        yield {
            "key": batch["key"].take(segments.owners),
            "start": segments.starts,
            "length": segments.windows + search.window - 1,
            "anchor": segments.anchors,
            "recurs": segments.recurs,
        }


def _find_candidate_segments(texts: DataFrame, search: _SearchConfig) -> DataFrame:
    """Return each occurrence of a segment with a non-unique anchor, with its bytes as ``data``."""
    texts = texts.filter(F.octet_length("data") >= search.window)
    with working_tables(texts.sparkSession, "candidates") as materialize_result:
        schema = "key binary, start int, length int, anchor long, recurs boolean"
        metadata = materialize(
            map_batches(texts, partial(_segment_batches, search=search), schema),
            "outlines",
        )
        anchor_counts = metadata.groupBy("anchor").agg(
            F.sum(1 + F.col("recurs").cast("int")).alias("uses")
        )
        shared_anchors = materialize(
            anchor_counts.filter("uses > 1").select("anchor"), "shared-anchors"
        )
        candidates = (
            lookup_join(metadata, shared_anchors, ["anchor"], "left_semi")
            .groupBy("key")
            .agg(F.collect_set(F.struct("start", "length", "anchor")).alias("segments"))
        )
        occurrences = texts.join(materialize(candidates, "wanted"), "key").select(
            "*", F.inline("segments")
        )
        data = F.col("data").substr(F.col("start") + 1, F.col("length"))
        return materialize_result(
            occurrences.select("key", "start", "anchor", data.alias("data"))
        )


def _mark_repeats(data: np.ndarray, states: np.ndarray, search: _SearchConfig) -> None:
    """Mark duplicate windows in ``states`` by grouping suffixes on a window-length prefix."""
    last_group_id = 0
    windows = window_groups = np.empty(0, np.int64)
    for positions, lcp in sort_suffixes(data, 256, search.window, search.space):
        group_ids = last_group_id + np.cumsum(lcp < search.window)
        window_indices = np.flatnonzero(states[positions] != _NO_WINDOW)
        windows = np.append(windows[-1:], positions[window_indices])
        window_groups = np.append(window_groups[-1:], group_ids[window_indices])
        matches = np.flatnonzero(window_groups[1:] == window_groups[:-1])
        states[windows[matches]] = states[windows[matches + 1]] = _REPEATED
        last_group_id = group_ids[-1]


def _search_shard(batches: Batches, search: _SearchConfig) -> Iterator[dict]:
    """Yield the byte ranges covered by duplicate windows in each segment of a shard."""
    metadata_batches = []

    def iter_segment_bytes() -> Iterator[np.ndarray]:
        for batch in batches:
            lengths = pc.binary_length(batch["data"])
            metadata_batches.append(
                batch.select(["key", "copies"]).append_column("length", lengths)
            )
            yield flatten(batch["data"])[0]

    data = search.space.concatenate(iter_segment_bytes())
    segments = pa.concat_batches(metadata_batches)
    offsets = lengths_to_offsets(segments["length"].to_numpy())
    copies = segments["copies"].to_numpy()
    states = search.space.empty(len(data), np.uint8)
    states[:] = _NO_WINDOW
    for start, end, count in zip(offsets, offsets[1:] - search.window + 1, copies):
        states[start:end] = _REPEATED if count > 1 else _WINDOW
    _mark_repeats(data, states, search)

    for block in search.space.blocks(len(data)):
        boundaries = np.flatnonzero(
            np.diff(states[block] == _REPEATED, prepend=False, append=False)
        )
        starts = boundaries[::2] + block.start
        ends = boundaries[1::2] + block.start + search.window - 1
        segment_indices = np.searchsorted(offsets, starts, "right") - 1
        key = segments["key"].take(segment_indices)
        yield {
            "key": key,
            "start": starts - offsets[segment_indices],
            "end": ends - offsets[segment_indices],
        }


def _search_shards(segments: DataFrame, search: _SearchConfig) -> DataFrame:
    def search_partition(batches: Batches) -> Iterator[dict]:
        for _, shard in groups(batches, "shard"):
            yield from _search_shard(shard, search)

    num_shards = segments.agg(total("length")).first()[0] // search.shard_bytes + 1
    shard = F.pmod(F.xxhash64("anchor"), F.lit(num_shards)).alias("shard")
    partitioned = repartition_by_shard(
        segments.select(shard, "key", "data", "copies"), num_shards
    )
    return map_batches(
        partitioned, search_partition, "key binary, start long, end long"
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges per segment. Segments are short, so each has few."""
    segment_window = Window.partitionBy("key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        segment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("after_gap", F.col("start") > previous_max_end)
        .withColumn("run", F.count_if("after_gap").over(segment_window))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _find_repeated_ranges(texts: DataFrame, search: _SearchConfig) -> DataFrame:
    """Return ranges (``key``, ``start``, ``end``) covering the duplicate substrings in ``data``."""
    with working_tables(texts.sparkSession, "repeats") as materialize_result:
        occurrences = _find_candidate_segments(texts, search)
        segments = materialize(
            occurrences.groupBy("anchor", "data")
            .agg(F.count("*").alias("copies"))
            .withColumns({"key": digest("data"), "length": F.octet_length("data")}),
            "segments",
        )
        bytes_per_anchor = segments.groupBy("anchor").agg(F.sum("length").alias("load"))
        is_skewed = F.col("load") > search.shard_bytes // 4
        skewed_anchors = materialize(
            bytes_per_anchor.filter(is_skewed).drop("load"), "crowded"
        )
        if search.anchor_bytes == search.window or skewed_anchors.isEmpty():
            matches = _search_shards(segments, search)
        else:
            # Two copies are enough to detect a duplicate segment, so cap the count at two.
            copies = F.explode(
                F.array_repeat("data", F.least("copies", F.lit(2)).cast("int"))
            )
            skewed_segments = lookup_join(
                segments, skewed_anchors, ["anchor"], "left_semi"
            )
            unskewed_segments = lookup_join(
                segments, skewed_anchors, ["anchor"], "left_anti"
            )
            max_anchor_offset = (search.window - search.anchor_bytes) // _NARROWING
            refined_search = replace(
                search, anchor_bytes=search.window - max_anchor_offset
            )
            matches = _find_repeated_ranges(
                skewed_segments.select("key", copies.alias("data")), refined_search
            )
            matches = matches.union(_search_shards(unskewed_segments, search))

        ranges = materialize(
            _merge_ranges(matches).withColumnRenamed("key", "segment"), "segment-ranges"
        )
        segment_offsets = occurrences.select("key", "start", digest("data")).toDF(
            "key", "at", "segment"
        )
        text_bounds = (
            (F.col(bound) + F.col("at")).alias(bound) for bound in ("start", "end")
        )
        return materialize_result(
            lookup_join(segment_offsets, ranges, ["segment"]).select(
                "key", *text_bounds
            )
        )


def _mounted_workspace(spark: SparkSession) -> Workspace:
    """Spill to the shared directory only if it is mounted; remote files cannot be memory-mapped."""
    spill_dir = create_scratch_dir(spark, "suffix-queues")
    return Workspace(
        urlparse(spill_dir).path if files.scheme(spark, spill_dir) == "file" else None
    )


def _remove_ranges(
    texts: pa.Array, ranges: pa.Array
) -> Iterator[tuple[list[bytes], list[tuple]]]:
    """Yield the remaining parts of each text and the merged spans removed from it."""
    for data, text_ranges in zip(
        texts.cast(pa.binary()).to_pylist(), ranges.to_pylist()
    ):
        spans = []
        for start, end in map(dict.values, text_ranges or ()):
            if spans and start <= spans[-1][1]:
                spans[-1] = spans[-1][0], max(spans[-1][1], end)
            else:
                spans.append((start, end))
        boundaries = [0, *(bound for span in spans for bound in span), len(data)]
        yield [
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ], spans


def _with_repeated_ranges(
    df: DataFrame, min_bytes: int, shard_bytes: int, workspace: Workspace | None
) -> DataFrame:
    """Add sorted, possibly overlapping duplicate ``ranges``, or null if a text has none."""
    if not 1 <= min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_DEPTH}")
    df = df.withColumn("key", row_key())
    with working_tables(df.sparkSession, "repeated-ranges") as materialize_result:
        sort_workspace = workspace or _mounted_workspace(df.sparkSession)
        search = _SearchConfig(
            min_bytes,
            min(_ANCHOR_BYTES, -(-min_bytes // 2)),
            shard_bytes,
            sort_workspace,
        )
        texts = df.select("key", F.col("text").cast("binary").alias("data"))
        matches = _find_repeated_ranges(texts, search)
        ranges = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges")
        return df.join(
            materialize_result(matches.groupBy("key").agg(ranges)), "key", "left"
        )


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` byte spans and ``kept`` bytes for each row.

    A UTF-8 byte is removed if it is part of a substring of length ``min_bytes`` that also occurs
    at another position in the same or any other text. All occurrences are removed. Spans are
    maximal and ``end`` is exclusive. Nothing is removed from null, empty or short texts. Each row
    is a separate text regardless of its id, so duplicate rows match each other. Pass ``workspace``
    to spill the sort queues somewhere other than the shared directory.
    """

    def remove_spans(texts: pa.Array, ranges: pa.Array) -> list[tuple]:
        return [
            (spans, b"".join(parts)) for parts, spans in _remove_ranges(texts, ranges)
        ]

    return_type = "struct<removed: array<struct<start: long, end: long>>, kept: binary>"
    result = make_arrow_udf(docs.sparkSession, remove_spans, return_type)(
        "text", "ranges"
    ).alias("outcome")
    with_ranges = _with_repeated_ranges(
        select_texts(docs), min_bytes, shard_bytes, workspace
    )
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    return with_ranges.select("doc_id", n_bytes, result).select(
        "doc_id", "n_bytes", "outcome.*"
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Remove the spans reported by `find_repeats` from each text, keeping all rows and columns.

    A character split by a span boundary is dropped entirely, so texts remain valid UTF-8.
    Null texts stay null.
    """

    def remove_spans(texts: pa.Array, ranges: pa.Array) -> list[str]:
        remaining_parts = (parts for parts, _ in _remove_ranges(texts, ranges))
        return [
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in remaining_parts
        ]

    with_ranges = _with_repeated_ranges(
        wrap_rows(docs), min_bytes, shard_bytes, workspace
    )
    remove_spans_udf = make_arrow_udf(docs.sparkSession, remove_spans, "string")
    return unwrap_with_text(with_ranges, remove_spans_udf("text", "ranges"))
