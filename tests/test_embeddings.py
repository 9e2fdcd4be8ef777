"""Tests for embedding training, alignment and search. The six-aisle catalogue is synthetic."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pytest import approx

from sessionscore.learning import (
    alignment,
    clusters,
    embeddings,
    kernels,
    neighbours,
    prediction,
)
from sessionscore.plans import sql
from sessionscore.plans.catalogue import QUERIES, equivalent_sql
from sessionscore.settings import SHUFFLE_PARTITIONS, TILE_LINKS, TILE_VECTORS
from sessionscore.sources.recorded import VECTOR_TABLES, read_tables
from tests import made_up
from tests.brute_force import fetch, l2_normalize, load_vectors
from tests.compare import assert_same_rows, collect_records, rows
from tests.effort import measure_shuffle_bytes

AISLES = [[f"{aisle}-{index}" for index in range(10)] for aisle in "abcdef"]


@pytest.fixture
def aisle_traffic(spark):
    """Return synthetic events in which each session browses a single aisle."""
    rng = random.Random(2)
    events = [
        made_up.event(f"10:00:{second:02}", f"s{session}", product=product)
        for session in range(900)
        for second, product in enumerate(rng.choices(rng.choice(AISLES), k=8))
    ]
    return made_up.table(
        spark, [*events, made_up.event("10:00:00", "s0", product="seen once")]
    )


def same_aisle_neighbour_rate(vectors: dict, words: list[str]) -> float:
    def find_nearest_neighbour(word: str) -> str:
        candidates = (other for other in vectors if other != word)
        return max(
            candidates, key=lambda other: l2_normalize(vectors[other]) @ vectors[word]
        )

    return np.mean([find_nearest_neighbour(word)[0] == word[0] for word in words])


def vectors_of(table) -> dict[str, np.ndarray]:
    return {word: np.array(vector) for word, vector in rows(table, "word", "vector")}


def test_trained_embeddings_group_products_by_aisle(aisle_traffic):
    trained = vectors_of(embeddings.train_embeddings(aisle_traffic))
    assert sorted(trained) == sum(AISLES, [])
    assert same_aisle_neighbour_rate(trained, list(trained)) >= 0.9


def test_vectors_do_not_depend_on_partitions_or_size_limits(
    aisle_traffic, configure, request
):
    baseline = vectors_of(embeddings.train_embeddings(aisle_traffic, passes=4))
    request.getfixturevalue("as_if_huge")
    configure(TILE_LINKS.key, 300)
    configure(TILE_VECTORS.key, 18)
    configure(SHUFFLE_PARTITIONS.key, 3)
    repartitioned = vectors_of(
        embeddings.train_embeddings(aisle_traffic.repartition(5), passes=4)
    )
    assert repartitioned == {
        word: approx(vector, abs=1e-9) for word, vector in baseline.items()
    }


def test_high_link_count_does_not_inflate_vector_shuffle(
    spark, aisle_traffic, configure
):
    dim, trained_dfs = 1_024, []

    def train():
        trained_dfs.append(embeddings.train_embeddings(aisle_traffic, dim, passes=1))

    train()
    configure(TILE_LINKS.key, 20)
    assert 0 < measure_shuffle_bytes(spark, train) < 10 * len(sum(AISLES, [])) * dim * 8
    baseline, paged = map(vectors_of, trained_dfs)
    assert all(
        np.allclose(paged[word], vector, 0, 1e-9) for word, vector in baseline.items()
    )


def test_trained_vectors_are_closer_for_adjacent_products(spark, sample_dir):
    embeddings_df = QUERIES["train_product_embeddings"](spark, sample_dir)
    vocabulary = fetch(sample_dir, equivalent_sql("product_vocabulary"))
    assert_same_rows(rows(embeddings_df, "word", "events"), vocabulary)
    trained = vectors_of(embeddings_df)
    matrix = np.array(list(trained.values()))
    assert (
        matrix.shape[1] == 32 and np.isfinite(matrix).all() and matrix.any(axis=1).all()
    )

    energies = np.abs(matrix).sum(axis=1)
    popularity = np.log([dict(vocabulary)[word] for word in trained])
    assert (
        energies.max() > 3 * energies.min()
        and np.corrcoef(energies, popularity)[0, 1] > 0.3
    )

    centred = l2_normalize(matrix - matrix.mean(axis=0))
    cosines = centred @ centred.T
    word_index = {word: i for i, word in enumerate(trained)}
    adjacent_cosines = [
        cosines[word_index[source], word_index[target]]
        for _, sequence, _ in fetch(sample_dir, equivalent_sql("session_sequences"))
        for source, target in pairwise(sequence)
        if source != target and source in word_index and target in word_index
    ]
    assert (
        np.mean(adjacent_cosines)
        > cosines[~np.eye(len(word_index), dtype=bool)].mean() + 0.05
    )


def test_refresh_embeds_new_products_and_preserves_existing_energies(
    spark, aisle_traffic
):
    rng = np.random.default_rng(3)
    added = [aisle[0] for aisle in AISLES]
    deployed = {"z-idle": rng.normal(size=32)}
    for aisle in AISLES:
        centroid = rng.normal(size=32)
        for word in aisle[1:]:
            deployed[word] = rng.uniform(0.1, 1) * rng.normal(centroid, 0.5)

    result_df = embeddings.refresh_embeddings(
        aisle_traffic, made_up.vector_table(spark, deployed)
    )
    statuses = dict.fromkeys(deployed, "updated") | dict.fromkeys(added, "added")
    assert dict(rows(result_df, "word", "status")) == statuses | {"z-idle": "unchanged"}
    refreshed = vectors_of(result_df)
    assert refreshed["z-idle"] == approx(deployed["z-idle"])
    assert (
        same_aisle_neighbour_rate(deployed | {w: refreshed[w] for w in added}, added)
        == 1
    )
    for word, old_vector in deployed.items():
        assert np.abs(refreshed[word]).sum() == approx(np.abs(old_vector).sum())
        assert l2_normalize(refreshed[word]) @ l2_normalize(old_vector) > 0.8


def test_refresh_shuffles_each_inactive_product_to_one_tile(spark, aisle_traffic):
    inactive_vectors = np.random.default_rng(5).normal(size=(1_000, 256))
    deployed_df = made_up.vector_table(spark, to_product_vectors(inactive_vectors))

    def refresh():
        embeddings.refresh_embeddings(aisle_traffic, deployed_df, passes=1)

    assert 0 < measure_shuffle_bytes(spark, refresh) < 6 * inactive_vectors.nbytes


def test_cold_start_vectors_match_breadth_first_propagation(spark, data_dir):
    sessions_sql = f"""SELECT list(product_id ORDER BY event_ts, product_id)
                   FROM {sql.complete_events(sql.typed("stream_events"))} GROUP BY user_session"""
    known, graph, pending = load_vectors(data_dir), defaultdict(list), set()
    for (sequence,) in fetch(data_dir, sessions_sql):
        pending |= set(sequence) - set(known)
        for source, target in pairwise(sequence):
            graph[source].append(target)
            graph[target].append(source)

    expected, hop = [], 0
    while frontier := {word for word in pending if known.keys() & graph[word]}:
        hop, pending = hop + 1, pending - frontier
        known |= {
            w: np.mean([known[n] for n in graph[w] if n in known], axis=0)
            for w in frontier
        }
        expected += [
            (w, hop, known[w].tolist(), float(np.abs(known[w]).sum())) for w in frontier
        ]
    expected += [(word, None, None, None) for word in pending]
    assert_same_rows(rows(QUERIES["cold_start_vectors"](spark, data_dir)), expected)


def test_cold_start_resolves_chain_one_hop_per_round(spark, vectors):
    chain = [
        made_up.event(f"10:00:0{n}", product=p)
        for n, p in enumerate(["101", "a", "b", "c"])
    ]
    raw_df = made_up.table(
        spark, [*chain, made_up.event("10:00:00", "apart", product="d")]
    )
    df = embeddings.cold_start_vectors(raw_df, vectors)
    assert dict(rows(df, "product_id", "found_in_round")) == {
        "a": 1,
        "b": 2,
        "c": 3,
        "d": None,
    }


def test_cold_start_resolves_cycle_from_both_ends_without_duplicates(spark, vectors):
    cycle = ["101", *"abcdefghijklmn", "101"]
    events = [
        made_up.event(f"10:00:{n:02}", product=product)
        for n, product in enumerate(cycle)
    ]
    df = embeddings.cold_start_vectors(made_up.table(spark, events), vectors)
    hops = [hop for _, hop in sorted(rows(df, "product_id", "found_in_round"))]
    assert hops == [*range(1, 8), *range(7, 0, -1)]


def test_version_drift_matches_numpy_procrustes(spark, data_dir):
    old = load_vectors(data_dir)
    new = load_vectors(data_dir, "candidate_vectors")
    u, _, vt = np.linalg.svd(
        sum(np.outer(old[w], new[w]) for w in old.keys() & new.keys())
    )

    def build_expected_row(word: str) -> tuple:
        energies = [
            float(sum(abs(model[word]))) if word in model else None
            for model in (old, new)
        ]
        status = "added" if word not in old else "kept" if word in new else "dropped"
        cosine = (
            float(l2_normalize(u @ vt @ new[word]) @ l2_normalize(old[word]))
            if all(energies)
            else None
        )
        return (word, status, *energies, cosine)

    drift_df = QUERIES["embedding_version_drift"](spark, data_dir)
    assert_same_rows(rows(drift_df), [build_expected_row(word) for word in old | new])


def test_version_drift_is_rotation_invariant(spark):
    rng = np.random.default_rng(4)
    old, (rotation, _) = rng.normal(size=(50, 8)), np.linalg.qr(rng.normal(size=(8, 8)))
    dfs = (
        made_up.vector_table(spark, to_product_vectors(matrix))
        for matrix in (old, old @ rotation)
    )
    assert (
        rows(alignment.compute_version_drift(*dfs), "aligned_cosine")
        == [(approx(1),)] * 50
    )


def to_product_vectors(matrix) -> dict[str, np.ndarray]:
    return {
        f"p{index}": np.array(vector, dtype=float)
        for index, vector in enumerate(matrix)
    }


def normalize_vectors(vectors: dict) -> dict[str, np.ndarray]:
    return {
        word: l2_normalize(vector) for word, vector in vectors.items() if vector.any()
    }


def assert_near_neighbours(table, vectors: dict) -> None:
    unit_vectors = normalize_vectors(vectors)
    matches = defaultdict(list)
    hits = []
    matrix = np.array(list(unit_vectors.values()))
    k = min(10, len(unit_vectors) - 1)
    for word, *match in sorted(rows(table)):
        matches[word].append(match)
    assert matches.keys() == unit_vectors.keys()
    for index, (word, vector) in enumerate(unit_vectors.items()):
        ranks, neighbour_ids, cosines = zip(*matches[word])
        assert ranks == tuple(range(1, k + 1)) and len({word, *neighbour_ids}) == k + 1
        assert cosines == approx(
            [unit_vectors[n] @ vector for n in neighbour_ids], abs=1e-12
        )
        assert matches[word] == sorted(
            matches[word], key=lambda match: (-match[2], match[1])
        )
        kth_cosine = np.sort(np.delete(matrix @ vector, index))[-k]
        hits += [cosine >= kth_cosine - 1e-12 for cosine in cosines]
    assert np.mean(hits) >= 0.9


def test_similar_products_returns_nearest_neighbours(spark, data_dir):
    assert_near_neighbours(
        QUERIES["similar_products"](spark, data_dir), load_vectors(data_dir)
    )


def test_search_handles_unclustered_vectors_and_skewed_cells(spark):
    matrix = np.random.default_rng(6).normal(size=(1500, 32))
    matrix[:500] = matrix[0]
    df = made_up.vector_table(spark, to_product_vectors(matrix))
    assert_near_neighbours(
        neighbours.similar_products(df, block_rows=100), to_product_vectors(matrix)
    )


def test_top_k_returns_exactly_k_matches_on_ties():
    duplicates = l2_normalize(np.outer(np.arange(1, 300), [0.3, -0.7, 0.2]))
    assert (
        sum(
            len(query)
            for query, _, _ in kernels.top_k_matches(duplicates, duplicates, 11)
        )
        == 299 * 11
    )


def test_search_returns_all_other_products_for_small_catalogue(spark):
    vectors = to_product_vectors([[1, 0], [1, 1], [-1, 0], [0, 0]])
    assert_near_neighbours(
        neighbours.similar_products(made_up.vector_table(spark, vectors)), vectors
    )


def reference_accuracy(data_dir: str, version: str) -> tuple:
    sessions_sql = f"""SELECT list(product_id ORDER BY event_ts, product_id)
                   FROM {sql.complete_events(sql.typed("stream_events"))} GROUP BY user_session"""
    transitions = [
        (a, b)
        for (seq,) in fetch(data_dir, sessions_sql)
        for a, b in pairwise(seq)
        if a != b
    ]
    top_products_sql = """SELECT product_id FROM event_history WHERE product_id IS NOT NULL
                  GROUP BY ALL ORDER BY count(*) DESC, product_id LIMIT 10"""
    top_products = {word for (word,) in fetch(data_dir, top_products_sql)}
    vectors = normalize_vectors(load_vectors(data_dir, VECTOR_TABLES[version]))
    matrix = np.array(list(vectors.values()))
    index = {word: i for i, word in enumerate(vectors)}
    cosines = matrix @ matrix.T - 9 * np.eye(len(vectors))
    covered = [
        (index[a], index[b]) for a, b in transitions if a in vectors and b in vectors
    ]
    hits = sum(int((cosines[a] > cosines[a, b] + 1e-12).sum()) < 10 for a, b in covered)
    baseline_hits = sum(target in top_products for _, target in transitions)
    return (
        version,
        len(transitions),
        len(covered),
        hits / len(transitions),
        baseline_hits / len(transitions),
    )


def test_next_product_accuracy_matches_brute_force_ranking(spark, data_dir):
    expected = [reference_accuracy(data_dir, version) for version in VECTOR_TABLES]
    assert_same_rows(rows(QUERIES["next_product_accuracy"](spark, data_dir)), expected)


def test_sampled_transitions_approximate_exact_hit_rate(spark, sample_dir):
    *event_dfs, vectors = read_tables(
        spark, sample_dir, "stream_events", "event_history", "product_vectors"
    )
    (estimate,) = rows(
        prediction.next_product_accuracy(*event_dfs, {"v1": vectors}, judged=3_000)
    )
    assert estimate == approx(reference_accuracy(sample_dir, "v1"), abs=0.02)


def test_clusters_are_a_converged_k_means_solution(spark, data_dir):
    vectors = normalize_vectors(load_vectors(data_dir))
    members = defaultdict(list)
    result = collect_records(QUERIES["product_clusters"](spark, data_dir))
    assert Counter(row["word"] for row in result) == Counter(vectors.keys())
    for row in result:
        members[row["cluster_id"]].append(row["word"])
    assert len(members) == 20 and all(
        cluster == min(words) for cluster, words in members.items()
    )

    centroids = {
        cluster: np.mean([vectors[w] for w in words], axis=0)
        for cluster, words in members.items()
    }
    inertia = 0.0
    for row in result:
        distances = {
            cluster: np.sum((vectors[row["word"]] - c) ** 2)
            for cluster, c in centroids.items()
        }
        assert row["distance"] == approx(distances[row["cluster_id"]])
        inertia += min(distances.values())
    assert inertia >= 0.99 * sum(row["distance"] for row in result)


def test_clusters_do_not_depend_on_row_order(spark):
    vectors_df = made_up.vector_table(
        spark, to_product_vectors(np.random.default_rng(7).normal(size=(200, 4)))
    )
    reordered_df = vectors_df.orderBy(vectors_df.word.desc()).repartition(5)
    assert_same_rows(
        *(rows(clusters.product_clusters(df, k=6)) for df in (vectors_df, reordered_df))
    )


def test_fewer_directions_than_k_yields_one_cluster_per_direction(spark):
    vectors_df = made_up.vector_table(
        spark, to_product_vectors([[1, 0], [2, 0], [0, 3], [0, 0]])
    )
    assignments = rows(clusters.product_clusters(vectors_df))
    assert sorted(assignments) == [
        ("p0", "p0", 0.0),
        ("p1", "p0", 0.0),
        ("p2", "p2", 0.0),
    ]
