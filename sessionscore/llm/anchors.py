"""Content-defined chunking that co-locates identical byte windows in the same shard.

The *anchor* of a window is the minimum hash of its fixed-length substrings (a minimizer: Roberts et
al., "Reducing Storage Requirements for Biological Sequence Comparison", 2004). It depends only on
the window's bytes and rarely changes between consecutive windows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from sessionscore.llm.buffers import sliding_uint64, ragged_arange, mix64

# Windows are hashed in tiles that fit in the CPU cache.
_TILE_WINDOWS = 2**15
_POSITION_MASK = np.uint64(2**16 - 1)

# The anchor never changes in periodic text; this cap splits it into only a few distinct segments.
_SEGMENT_WINDOWS = 256


class Segments(NamedTuple):
    """Runs of windows sharing an anchor. ``recurs`` marks runs whose anchor substring repeats."""

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by repeatedly doubling the hashed span."""
    span = min(length, 8)
    hashes = sliding_uint64(data)[: len(data) - span + 1] & np.uint64(
        2 ** (8 * span) - 1
    )
    while span < length:
        step = min(span, length - span)
        hashes = mix64(hashes[:-step] + np.uint64(span)) + hashes[step:]
        span += step
    return mix64(hashes)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the first argmin of each window of ``width`` hashes, comparing high bits only."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & _POSITION_MASK).view(np.int64)


def _find_anchor_changes(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Iterator[tuple]:
    """Yield the offsets and anchors of the windows at which the anchor position changes."""
    prev_position = -1
    for start in range(0, len(data) - window_bytes + 1, _TILE_WINDOWS):
        hashes = _rolling_hashes(
            data[start : start + _TILE_WINDOWS + window_bytes - 1], anchor_bytes
        )
        positions = _sliding_argmin(hashes, window_bytes - anchor_bytes + 1)
        changes = np.flatnonzero(np.diff(positions, prepend=prev_position - start) != 0)
        yield start + changes, hashes[positions[changes]].view(np.int64)
        prev_position = start + positions[-1]


def find_segments(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Segments:
    """Segment all windows of the texts delimited by ``offsets``. Each text needs a full window."""
    position_changes, anchors = map(
        np.concatenate, zip(*_find_anchor_changes(data, window_bytes, anchor_bytes))
    )
    hash_changes = position_changes[np.append(True, anchors[1:] != anchors[:-1])]
    limits = offsets[1:] - window_bytes + 1
    bounds = np.unique(np.concatenate([hash_changes, offsets[:-1], limits]))
    text_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    # Runs of windows that cross a text boundary produce no segments.
    segment_counts = -(-np.diff(bounds) // _SEGMENT_WINDOWS) * (
        bounds[:-1] < limits[text_indices]
    )
    starts = (
        np.repeat(bounds[:-1], segment_counts)
        + ragged_arange(segment_counts) * _SEGMENT_WINDOWS
    )
    ends = np.minimum(np.repeat(bounds[1:], segment_counts), starts + _SEGMENT_WINDOWS)
    first, last = (
        np.searchsorted(position_changes, pos, "right") - 1
        for pos in (starts, ends - 1)
    )
    text_indices = np.repeat(text_indices, segment_counts)
    return Segments(
        text_indices,
        starts - offsets[text_indices],
        ends - starts,
        anchors[first],
        last > first,
    )
