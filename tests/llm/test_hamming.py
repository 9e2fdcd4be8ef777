"""Test Hamming distance search and connected components against brute-force references."""

import random
from itertools import combinations, pairwise

import pytest

from sessionscore.llm.components import connected_components
from sessionscore.llm.hamming import block_masks, find_close_pairs, covering_masks
from sessionscore.sources.scratch import create_small_df
from tests.compare import rows
from tests.llm.helpers import (
    find_pairs_within_radius,
    find_connected_components,
    has_python_operator,
)


def generate_clustered_fingerprints(
    n_clusters: int, samples_per_cluster: int
) -> list[int]:
    """Generate distinct signed fingerprints, each within Hamming distance 5 of a cluster centre."""
    rng = random.Random(0)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(n_clusters - 2))]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randrange(6)))
        for centre in centres
        for _ in range(samples_per_cluster)
    }
    return [fp - (fp >> 63 << 64) for fp in fingerprints]


@pytest.mark.parametrize("family", [covering_masks, block_masks])
@pytest.mark.parametrize(
    ("width", "radius"), [(64, 0), (64, 1), (64, 2), (64, 3), (3, 2), (4, 3)]
)
def test_bit_flips_within_radius_leave_at_least_one_mask_unaffected(
    family, width, radius
):
    masks = family(range(width), radius)
    assert all(masks)
    for bits in combinations(range(width), radius):
        flipped = sum(1 << bit for bit in bits)
        assert any(mask & flipped == 0 for mask in masks)


@pytest.mark.parametrize(("family", "radius"), [(covering_masks, 2), (block_masks, 3)])
@pytest.mark.parametrize("bucket_rows", [512, 8])
def test_finds_each_close_pair_exactly_once(spark, family, radius, bucket_rows):
    fingerprints = generate_clustered_fingerprints(4, 150)
    fingerprints_df = create_small_df(
        spark, [{"fingerprint": fp} for fp in fingerprints], "fingerprint long"
    )
    pairs_df = find_close_pairs(fingerprints_df, radius, family, bucket_rows)
    assert sorted(rows(pairs_df)) == find_pairs_within_radius(fingerprints, radius)
    assert not has_python_operator(pairs_df)


@pytest.mark.parametrize("huge", [False, True])
def test_connected_components_of_chain_star_and_random_graphs(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(1)
    edges = [
        *pairwise(range(200)),
        *((-1, n) for n in range(1000, 1300)),
        (5000, 5000),
        (1, 0),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    edges_df = create_small_df(
        spark, [{"left": a, "right": b} for a, b in edges], "left long, right long"
    )
    actual = rows(connected_components(edges_df))
    expected = find_connected_components(
        edges, {node for edge in edges for node in edge}
    )
    assert len(actual) == len(expected)
    for node, root in actual:
        assert (
            root
            in expected[node]
            == {other for other, other_root in actual if other_root == root}
        )
