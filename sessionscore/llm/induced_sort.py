"""External-memory induced sorting of one shard's suffix and longest common prefix (LCP) arrays.

Follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).
A suffix is S-type if it is smaller than the next one and L-type otherwise; an S-type suffix after
an L-type one is *leftmost S-type* (LMS). Given the sorted LMS suffixes, an ascending sweep induces
every L-type suffix from its successor, and a descending sweep induces every S-type suffix. To sort
the LMS suffixes, the LMS substrings are ranked with a merge sort and the algorithm recurses on the
reduced string of ranks, which is at most half as long.

Sweeps pass whole blocks of tuples through a `SuffixQueue`. Symbols are read from the memory-mapped
text instead of being stored in the tuples. Heap usage is a few blocks, regardless of shard size.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from sessionscore.llm.external_memory import (
    Suffixes,
    SuffixQueue,
    Workspace,
    stable_argsort,
)

MAX_DEPTH = np.iinfo(np.int16).max - 1

# Sentinel for an LCP that cannot be induced because the preceding tuple is not known yet.
_UNKNOWN = -1

# Approximate number of symbols read per pair in each step of a batched comparison.
_STRETCH = 8

# Blocks of positions in suffix order, each with its LCP with the preceding suffix.
SortedSuffixes = Iterable[tuple[np.ndarray, np.ndarray]]


def sort_suffixes(
    symbols: np.ndarray, alphabet_size: int, depth: int, space: Workspace
) -> SortedSuffixes:
    """Yield suffixes in descending order, with LCP values capped at ``depth``.

    All symbols must be less than ``alphabet_size``.
    """
    if not len(symbols):
        return
    codes = _encode_suffix_types(symbols, alphabet_size, space)
    lms_positions = _find_lms_positions(codes, space)
    ranks, n_ranks = _rank_lms_substrings(
        codes, lms_positions, (2 * alphabet_size + 1).bit_length(), space
    )
    # Each rank represents at least two symbols.
    reduced = sort_suffixes(ranks, n_ranks, depth // 2 + 1, space)
    seeds = _materialize_reversed(
        _expand_reduced_suffixes(reduced, codes, lms_positions, depth),
        len(ranks),
        space,
    )
    yield from _induce_sort(codes, seeds, depth, space)


def _encode_suffix_types(
    symbols: np.ndarray, alphabet_size: int, space: Workspace
) -> np.ndarray:
    """Encode symbols as ``2 * (symbol + 1)``, plus 1 if S-type, and append a minimal sentinel."""
    codes = space.empty(len(symbols) + 1, np.min_scalar_type(2 * alphabet_size + 1))
    codes[-1] = 1
    for block in reversed(space.blocks(len(symbols))):
        current = (symbols[block].astype(codes.dtype) + 1) << 1
        following = np.append(current[1:], codes[block.stop])
        run_ends = np.append(
            np.flatnonzero(current[:-1] != current[1:]), len(current) - 1
        )
        codes[block] = current | np.repeat(
            (current < following)[run_ends], np.diff(run_ends, prepend=-1)
        )
    return codes


def _find_lms_positions(codes: np.ndarray, space: Workspace) -> np.ndarray:
    """Return the LMS positions in ascending order. The last one is the sentinel."""
    lms_positions = space.empty(len(codes) // 2, np.int64)
    count = 0
    for block in space.blocks(len(codes) - 1):
        positions = (
            np.flatnonzero(codes[1:][block] & 1 > codes[block] & 1) + block.start + 1
        )
        lms_positions[count : count + len(positions)] = positions
        count += len(positions)
    return lms_positions[:count]


def _rank_lms_substrings(
    codes: np.ndarray, lms_positions: np.ndarray, bits: int, space: Workspace
) -> tuple[np.ndarray, int]:
    """Return the dense rank of each LMS substring and the number of distinct ranks."""
    ranks = _count_lesser_substrings(codes, lms_positions, bits, space)
    dense_ranks = space.empty(len(ranks), np.int64)
    blocks = space.blocks(len(ranks))
    n_ranks = 0
    dense_ranks[:] = 0
    for block in blocks:
        dense_ranks[ranks[block]] = 1
    for block in blocks:
        dense_ranks[block] = n_ranks + np.cumsum(dense_ranks[block])
        n_ranks = int(dense_ranks[block][-1])
    for block in blocks:
        ranks[block] = dense_ranks[ranks[block]] - 1
    return ranks, n_ranks


def _count_lesser_substrings(
    codes: np.ndarray, lms_positions: np.ndarray, bits: int, space: Workspace
) -> np.ndarray:
    """For each LMS substring, count the smaller ones. Each code is ``bits`` bits wide.

    Each pass sorts by an integer key that packs the current count and as many further codes as
    fit. Most substrings end in the first pass. No substring is a proper prefix of another, so tied
    substrings either all continue or are equal.
    """
    ranks, pending = (space.empty(len(lms_positions) - 1, np.int64) for _ in range(2))
    for block in space.blocks(len(ranks)):
        ranks[block], pending[block] = 0, np.arange(block.start, block.stop)
    offsets = range(63 // bits)
    codes_per_key = (63 - len(ranks).bit_length()) // bits
    if not codes_per_key:
        raise ValueError("A count and a symbol of this shard do not fit into 63 bits")
    while len(pending):
        queue = SuffixQueue(space, len(pending), np.int64)
        n_unfinished = 0
        for block in space.blocks(len(pending)):
            indices = pending[block]
            keys = ranks[indices]
            starts = lms_positions[indices]
            ends = lms_positions[indices + 1]
            for offset in offsets:
                keys = keys << bits | codes.take(
                    np.minimum(starts + offset, ends)
                ).astype(np.int64)
            run = Suffixes(keys, indices, np.zeros(len(keys), np.int16))
            queue.push(run.take(np.argsort(keys)))
            unfinished = indices[starts + offsets.stop <= ends]
            pending[n_unfinished : n_unfinished + len(unfinished)] = unfinished
            n_unfinished += len(unfinished)
        _break_ties(ranks, queue, bits * len(offsets), space)
        pending = pending[:n_unfinished]
        offsets = range(offsets.stop, offsets.stop + codes_per_key)
    return ranks


def _break_ties(
    ranks: np.ndarray, queue: SuffixQueue, low_bits: int, space: Workspace
) -> None:
    """Increase each rank by the number of smaller keys that differ only in their ``low_bits``."""
    n_seen = 0
    last_key = -1
    last_key_start = 0
    last_group_start = 0
    while queue:
        front = queue.front(space.block)
        keys, indices, _ = queue.read(front)
        queue.remove(front)
        positions = n_seen + np.arange(len(keys))
        diff_bits = keys ^ np.append(last_key, keys[:-1])
        key_starts = np.maximum.accumulate(
            np.where(diff_bits, positions, last_key_start)
        )
        group_starts = np.maximum.accumulate(
            np.where(diff_bits >> low_bits, positions, last_group_start)
        )
        ranks[indices] = (keys >> low_bits) + key_starts - group_starts
        n_seen = n_seen + len(keys)
        last_key = keys[-1]
        last_key_start = key_starts[-1]
        last_group_start = group_starts[-1]


def _expand_reduced_suffixes(
    reduced: SortedSuffixes, codes: np.ndarray, lms_positions: np.ndarray, depth: int
) -> SortedSuffixes:
    """Map the reduced string's sorted suffixes and LCP values back to the original text."""
    last_position = len(codes) - 1
    for indices, reduced_lcp in reduced:
        positions = lms_positions[indices]
        known_lcp = np.minimum(lms_positions[indices + reduced_lcp] - positions, depth)
        prev_positions = np.append(last_position, positions[:-1])
        extra_lcp = _common_prefix_length(
            codes, positions + known_lcp, prev_positions + known_lcp, depth - known_lcp
        )
        yield positions, known_lcp + extra_lcp
        last_position = positions[-1]


def _materialize_reversed(
    suffixes: SortedSuffixes, capacity: int, space: Workspace
) -> SortedSuffixes:
    """Eagerly materialize the sorted suffixes and return them in reverse order."""
    positions, lcp = space.empty(capacity, np.int64), space.empty(
        capacity + 1, np.int16
    )
    count = 0
    for block, block_lcp in suffixes:
        dest = slice(count, count + len(block))
        positions[dest], lcp[dest], count = block, block_lcp, dest.stop
    lcp[count] = 0
    positions, lcp = positions[:count][::-1], lcp[1 : count + 1][::-1]
    return ((positions[block], lcp[block]) for block in space.blocks(count))


def _induce_sort(
    codes: np.ndarray, lms_suffixes: SortedSuffixes, depth: int, space: Workspace
) -> SortedSuffixes:
    """Induce all suffixes in descending order from the LMS suffixes in ascending order."""

    def prepend_sentinel() -> SortedSuffixes:
        yield np.array([len(codes) - 1]), np.zeros(1, np.int16)
        yield from lms_suffixes

    def induce_l_type() -> SortedSuffixes:
        # LMS suffixes sort last within their symbol's bucket, so dropping them changes no LCP.
        for block in _sweep(codes, prepend_sentinel(), 0, depth, space):
            induced = np.flatnonzero(block.keys & 1 == 0)
            yield block.positions[induced], block.common[induced]

    seeds = _materialize_reversed(induce_l_type(), len(codes), space)
    for block in _sweep(codes, seeds, np.iinfo(codes.dtype).max, depth, space):
        yield block.positions, block.common


def _sweep(
    codes: np.ndarray, seeds: SortedSuffixes, flip: int, depth: int, space: Workspace
) -> Iterator[Suffixes]:
    """Yield the seeds and all suffixes they induce, in ascending order of ``code ^ flip``.

    Flipping all bits reverses the order and swaps the suffix types, so both sweeps use one rule:
    when a suffix is dequeued, its predecessor in the text is enqueued if its key is even.
    """
    queue = SuffixQueue(space, len(codes), codes.dtype)
    for positions, lcp in seeds:
        queue.push(_make_sorted_run(codes.take(positions) ^ flip, positions, lcp))
    limit, last_position = space.block, len(codes) - 1
    while queue:
        front = queue.front(limit)
        block = _induce_within_block(queue.read(front), codes, flip, 4 * space.block)
        if block is None:
            limit = max(limit // 4, 1)
            continue
        queue.remove(front)
        limit = min(2 * limit, space.block)
        if depth:
            _fill_missing_lcp(block, last_position, codes, depth)
        queue.push(_induce_beyond_block(block, codes, flip, depth))
        last_position = block.positions[-1]
        yield block


def _make_sorted_run(
    keys: np.ndarray, positions: np.ndarray, lcp: np.ndarray
) -> Suffixes:
    """Build a sorted run for the queue, marking the LCP as unknown at each key boundary.

    Only tuples with the same key are guaranteed to stay adjacent.
    """
    lcp = lcp.copy()
    lcp[:1] = _UNKNOWN
    lcp[1:][keys[1:] != keys[:-1]] = _UNKNOWN
    return Suffixes(keys, positions, lcp)


def _induce_within_block(
    block: Suffixes, codes: np.ndarray, flip: int, max_induced: int
) -> Suffixes | None:
    """Merge in the suffixes that a block induces within its own key range.

    Return None if there are more than ``max_induced`` of them.
    """
    size, max_key = len(block.keys), block.keys[-1]
    frontiers = []
    source_parts = []
    frontier = block.positions
    offset = 0
    while len(frontier):
        prev_keys = codes.take(frontier - 1) ^ flip
        eligible = np.flatnonzero(
            (prev_keys < max_key) & (prev_keys & 1 == 0) & (frontier > 0)
        )
        source_parts.append(offset + eligible)
        offset = offset + len(frontier)
        frontier = frontier[eligible] - 1
        frontiers.append(frontier)
        if offset - size > max_induced:
            return None
    positions = np.concatenate(frontiers)
    sources = np.concatenate(source_parts)
    n_induced = len(positions)
    if not n_induced:
        return block

    # Ties are ordered by source suffix, which may also be new, so refine ranks by prefix doubling.
    keys = codes.take(positions) ^ flip
    base_ranks = np.searchsorted(block.keys, keys, "right") * (n_induced + 1)
    ranks = np.arange(size + n_induced) * (n_induced + 1) + n_induced
    pointers = np.append(np.arange(size), sources)
    induced_ranks = _dense_ranks(keys)
    while induced_ranks.max() < n_induced - 1:
        ranks[size:] = base_ranks + induced_ranks
        induced_ranks = _dense_ranks(
            induced_ranks * ((size + 1) * (n_induced + 1)) + ranks[pointers[size:]]
        )
        pointers[size:] = pointers[pointers[size:]]
    order = np.empty(n_induced, np.int64)
    order[induced_ranks] = np.arange(n_induced)
    induced = Suffixes(
        keys[order], positions[order], np.full(n_induced, _UNKNOWN, np.int16)
    )
    merged = Suffixes.concatenate([block, induced])
    return merged.take(stable_argsort(merged.keys))


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _fill_missing_lcp(
    block: Suffixes, last_position: int, codes: np.ndarray, depth: int
) -> None:
    """Compute the LCP by direct comparison where tuples from different runs became adjacent."""
    missing = np.flatnonzero(block.common == _UNKNOWN)
    positions = block.positions[missing]
    prev_positions = np.where(missing > 0, block.positions[missing - 1], last_position)
    block.common[missing] = _common_prefix_length(
        codes, positions, prev_positions, depth * (positions != prev_positions)
    )


def _induce_beyond_block(
    block: Suffixes, codes: np.ndarray, flip: int, depth: int
) -> Suffixes:
    """Return the tuples that a block induces beyond its key range.

    The LCP of two tuples with the same key is one more than the LCP of their source suffixes,
    which is the range minimum of the block's LCP values between those sources.
    """
    keys = codes.take(block.positions - 1) ^ flip
    eligible = np.flatnonzero(
        (keys >= block.keys[-1]) & (keys & 1 == 0) & (block.positions > 0)
    )
    eligible = eligible[stable_argsort(keys[eligible])]
    keys = keys[eligible]
    lcp = np.zeros(len(eligible), np.int16)
    if depth:
        pairs = np.flatnonzero(keys[1:] == keys[:-1])
        source_lcp = _range_minima(
            block.common, eligible[pairs] + 1, eligible[pairs + 1] + 1
        )
        lcp[pairs + 1] = np.minimum(source_lcp + 1, depth)
    return _make_sorted_run(keys, block.positions[eligible] - 1, lcp)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries using a sparse table."""
    size = len(values)
    table = np.empty((size.bit_length(), size), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 2 ** (level - 1)
        count = size - 2**level + 1
        prev_row = table[level - 1]
        np.minimum(
            prev_row[:count], prev_row[half : half + count], out=table[level, :count]
        )
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    flat, row_offsets = table.ravel(), levels * size
    return np.minimum(
        flat[row_offsets + starts], flat[row_offsets + ends - (1 << levels)]
    )


def _common_prefix_length(
    codes: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP of each pair of positions, capped at its limit.

    Symbols are compared in windows that grow as fewer pairs remain.
    """
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(limits > 0)
    offset = 0
    while len(active):
        sides, remaining = (left[active] + offset, right[active] + offset), limits[
            active
        ] - offset
        available = len(codes) - max(side.max() for side in sides)
        width = min(_STRETCH * len(left) // len(active), remaining.max(), available)
        window_dtype = f"V{width * codes.itemsize}"
        windows = np.ndarray(
            len(codes) - width + 1, window_dtype, codes, strides=codes.strides
        )
        left_codes, right_codes = (windows[side].view(codes.dtype) for side in sides)
        mismatches = (
            np.bitwise_xor(left_codes, right_codes, out=left_codes) > 1
        ).reshape(-1, width)
        match_lengths = mismatches.argmax(axis=1)
        full_matches = np.flatnonzero((match_lengths == 0) & ~mismatches[:, 0])
        match_lengths[full_matches] = width
        lengths[active] = offset + np.minimum(match_lengths, remaining)
        active = active[full_matches[remaining[full_matches] > width]]
        offset = offset + width
    return lengths
