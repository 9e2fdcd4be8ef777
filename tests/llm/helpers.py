"""Shared helpers and reference implementations for the corpus tests."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations, groupby

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from tests.compare import physical_plan
from tests.llm.made_up import CLASHING_NAMES


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def collect_ids_and_texts(docs_df: DataFrame) -> Counter:
    """Count the (doc_id, text) pairs in an operator's output, asserting extra columns are intact."""
    assert docs_df.columns == ["doc_id", "text", *CLASHING_NAMES]
    collected_rows = [tuple(row) for row in docs_df.collect()]
    assert all(list(row[2:]) == CLASHING_NAMES for row in collected_rows)
    return Counter(row[:2] for row in collected_rows)


def has_python_operator(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|MapInArrow", physical_plan(df)))


def find_pairs_within_radius(
    fingerprints: Iterable[int], radius: int
) -> list[tuple[int, int]]:
    """Find all pairs of distinct signed fingerprints within a Hamming radius, by brute force."""
    pairs = combinations(sorted(set(fingerprints)), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]


def find_connected_components(
    edges: Iterable[tuple[int, int]], nodes: Iterable[int]
) -> dict[int, frozenset]:
    """Map each node to the set of nodes in its connected component, including itself."""
    neighbours, components = defaultdict(set), {}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    for node in nodes:
        if node not in components:
            visited, frontier = set(), {node}
            while frontier:
                visited |= frontier
                frontier = (
                    set().union(*(neighbours[current] for current in frontier))
                    - visited
                )
            components |= dict.fromkeys(visited, frozenset(visited))
    return components


def min_ids_by_component(
    rows: list[tuple[int | None, int]], radius: int
) -> dict[int, int | None]:
    """Map each fingerprint in (id, fingerprint) rows to the minimum id in its component."""
    fingerprints = [fp for _, fp in rows]
    components = find_connected_components(
        find_pairs_within_radius(fingerprints, radius), fingerprints
    )
    return {
        fp: min(
            (i for i, other in rows if other in members and i is not None), default=None
        )
        for fp, members in components.items()
    }


def tokenize(text):
    return [*(word + " " for word in split_words(lower_ascii(text))), "\n"]


def reference_simhash(text, shingle_size):
    words = split_words(lower_ascii(text))
    shingles = [
        words[n : n + shingle_size]
        for n in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    set_bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return sum(1 << bit for bit in set_bits) - (2**64 if 63 in set_bits else 0)


def reference_substring_dedup(docs, window):
    """Yield (id, byte size, removed spans, remaining bytes) after removing all repeated windows."""
    encoded_texts = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        data[n : n + window]
        for data in encoded_texts
        for n in range(len(data) - window + 1)
    )
    for (doc_id, _), data in zip(docs, encoded_texts):
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            duplicate_mask[start : start + window] |= (
                window_counts[data[start : start + window]] > 1
            )
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        remaining_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(data), [
            (run[0], run[-1] + 1) for run in runs
        ], remaining_bytes
