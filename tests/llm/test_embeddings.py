"""Tests for near-duplicate embedding detection against a double-precision all-pairs comparison."""

import math

import numpy as np

from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.inputs import table
from tillhouse.llm.embeddings import cluster_embeddings, quantise

COLUMNS = "vec_id long, embedding array<double>"


def cosine_similarity_matrix(vectors):
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms)


def test_quantisation_error_bound_holds_for_heavy_tailed_vectors():
    vectors = np.random.default_rng(1).standard_cauchy((300, 24))
    codes, scales, errors = quantise(vectors)
    dequantised = codes * scales[:, None]
    bound = np.add.outer(errors, errors) + np.outer(errors, errors)
    assert (
        np.abs(dequantised @ dequantised.T - cosine_similarity_matrix(vectors))
        <= bound + 1e-12
    ).all()


def test_clusters_are_exact_for_pairs_within_quantisation_error_of_threshold(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6, 16))[rng.integers(6, size=400)] + rng.normal(
        0, 0.27, (400, 16)
    )
    vectors = np.concatenate(
        [vectors, vectors[:30], vectors[:5] * 3, vectors[[7] * 100]]
    )
    assert (np.abs(cosine_similarity_matrix(vectors) - 0.95) < 0.001).sum() > 100
    adjacency = (cosine_similarity_matrix(vectors) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = brute_force.min_id_by_component(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(row.sum()), component_ids[n], component_ids[n] == n)
        for n, row in enumerate(adjacency)
    ]
    embeddings_df = table(spark, COLUMNS, enumerate(vectors.tolist()))
    assert_rows_equal(
        cluster_embeddings(embeddings_df, tile_vectors=20).collect(), expected
    )


def test_invalid_vectors_never_match_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0, 0, 0, 0]),
        (21, [19.0, 5, 3, 2, 1]),
        (None, [1.0, 0, 0, 0, 0]),
    ]
    rows += [(22, [1e300, 0]), (23, [1e-300, 0]), (24, [0, -1.0]), (24, [0, -1.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), None)] + [
        (24, 1, 24, True)
    ] * 2
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
    ]
    assert_rows_equal(
        cluster_embeddings(table(spark, COLUMNS, rows)).collect(), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(table(spark, COLUMNS, [])).collect() == []
