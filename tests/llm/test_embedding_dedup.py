"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from courtlab.frames import create_small_dataframe
from courtlab.llm.embedding_dedup import find_embedding_components
from tests.helpers import assert_rows
from tests.llm.corpus import reference_component_ids

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(2000, 64)))
    neighbors = make_vectors_at_cosine(
        base[:1000], 0.9001, rng
    ), make_vectors_at_cosine(base[1000:], 0.8999, rng)
    vectors = np.concatenate([base, *neighbors])
    exact_link_counts = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1

    embeddings_df = create_small_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    result = (
        find_embedding_components(embeddings_df, sample_size=600)
        .toArrow()
        .sort_by("vec_id")
    )

    link_counts = result["n_links"].to_numpy()
    assert (link_counts <= exact_link_counts).all()
    assert link_counts.sum() >= 0.97 * exact_link_counts.sum()


@pytest.mark.parametrize("pass_size", [None, 1500])
def test_handles_dense_cluster_and_edge_case_vectors(spark, pass_size):
    rng = np.random.default_rng(1)
    dense_cluster = make_vectors_at_cosine(
        np.tile(l2_normalize(rng.normal(size=16)), (120, 1)), 0.99, rng
    )
    vectors = np.concatenate([dense_cluster, rng.normal(size=(100, 16))]).tolist()
    valid_rows = [
        *enumerate(vectors),
        (150, vectors[150]),
        (None, vectors[151]),
        (300, [2.0, 0.1]),
    ]
    valid_rows += [(301, [1e300, 0.0]), (302, [1.0] * 5000), (303, [2.0] * 5000)]
    invalid_vectors = [
        None,
        None,
        [],
        [0.0] * 16,
        [0.0] * 16,
        [1.0, None],
        [1.0, math.nan],
        [math.inf],
    ]
    unit_vectors = [
        l2_normalize(np.array(vector) / np.abs(vector).max())
        for _, vector in valid_rows
    ]

    def is_linked(i, j):
        return (
            len(unit_vectors[i]) == len(unit_vectors[j])
            and unit_vectors[i] @ unit_vectors[j] >= 0.9
        )

    ids = [vec_id for vec_id, _ in valid_rows]
    indices = range(len(ids))
    expected = [
        (
            ids[i],
            sum(is_linked(i, j) for j in indices) - 1,
            component_id,
            ids[i] == component_id,
        )
        for i, component_id in enumerate(reference_component_ids(ids, is_linked))
    ]
    expected += [
        (vec_id, 0, vec_id, True) for vec_id, _ in enumerate(invalid_vectors, 400)
    ]
    embeddings_df = create_small_dataframe(
        spark, [*valid_rows, *enumerate(invalid_vectors, 400)], SCHEMA
    )
    name_collision_df = embeddings_df.selectExpr("*", "1 AS node", "1 AS n_links")
    result = find_embedding_components(
        name_collision_df, recall=1.0, tile_shape=(8, 40), pass_size=pass_size
    )
    assert_rows(result, expected)
