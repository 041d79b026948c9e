import math

import numpy as np
import pytest

from paperloom.llm import queries
from paperloom.llm.embedding_dedup import HyperplaneTables, find_embedding_duplicates
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpora import compute_component_ids, table, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(ids, matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    return [
        {
            "vec_id": vec_id,
            "n_links": int(links.sum()),
            "component_id": min_id,
            "kept": vec_id == min_id,
        }
        for vec_id, links, min_id in zip(
            ids, adjacency, compute_component_ids(ids, np.argwhere(adjacency).tolist())
        )
    ]


def make_vectors_with_cosine(rng, vectors, cosine):
    """For each input vector, generate a random unit vector with exactly the given cosine similarity to it."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings")
    expected = brute_force_dedup(
        [row["vec_id"] for row in rows], np.array([row["embedding"] for row in rows])
    )
    assert_same_rows(
        collect_rows(queries.embedding_duplicates(spark, sample_dir)), expected
    )


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    above, below = rng.standard_normal((2, 1000, 64))
    matrix = np.vstack(
        [
            above,
            make_vectors_with_cosine(rng, above, 0.9001),
            below,
            make_vectors_with_cosine(rng, below, 0.8999),
        ]
    )
    actual = collect_rows(
        find_embedding_duplicates(
            table(spark, enumerate(matrix.tolist()), SCHEMA), bucket_rows=64
        )
    )
    link_counts = np.array(
        [row["n_links"] for row in sorted(actual, key=lambda row: row["vec_id"])]
    )
    assert (
        link_counts.max() == 1
        and link_counts[:2000].mean() >= 0.98
        and not link_counts[2000:].any()
    )


def test_dense_clusters_exact_duplicates_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(2)
    cluster = make_vectors_with_cosine(
        rng, np.tile(rng.standard_normal(32), (200, 1)), 0.99
    )
    chain = [rng.standard_normal((1, 32))]
    for _ in range(30):
        chain.append(make_vectors_with_cosine(rng, chain[-1], 0.93))
    matrix = np.vstack(
        [cluster, np.tile(cluster[0], (200, 1)), *chain, rng.standard_normal((100, 32))]
    )
    ids = rng.permutation(len(matrix)).tolist()
    actual_df = find_embedding_duplicates(
        table(spark, zip(ids, matrix.tolist()), SCHEMA), recall=0.99999, bucket_rows=32
    )
    assert_same_rows(collect_rows(actual_df), brute_force_dedup(ids, matrix))


def test_handles_edge_case_vectors_and_ids(spark):
    unmatched_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = list(enumerate([*unmatched_vectors, [1.0, 0.0, 0.0]]))
    rows += [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [2.0, 0.1]),
        (None, [-1.0, 0.0]),
    ]
    actual = collect_rows(
        find_embedding_duplicates(with_clashing_columns(table(spark, rows, SCHEMA)))
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(9)] + [
        (20, 3, 20, True),
        (None, 0, None, True),
    ]
    expected += [(21, 3, 20, False), (21, 3, 20, False), (None, 3, 20, False)]
    assert sorted((tuple(row.values()) for row in actual), key=str) == sorted(
        expected, key=str
    )


def test_lsh_table_count_grows_sublinearly_with_corpus_size():
    small, large = (
        HyperplaneTables.sized_for(n_vectors, 0.9, 0.99, 4096)
        for n_vectors in (10**6, 10**10)
    )
    assert (small.bits, small.tables, large.bits, large.tables) == (8, 14, 22, 137)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert collect_rows(find_embedding_duplicates(table(spark, [], SCHEMA))) == []
    with pytest.raises(ValueError):
        find_embedding_duplicates(table(spark, [], SCHEMA), threshold=0)
