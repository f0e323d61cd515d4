import numpy as np
import pytest

from scoreloom.llm.embeddings import (
    IndexSettings,
    MultiIndex,
    assign_tiles,
    index_vectors,
    measure_recall,
    find_near_duplicate_vectors,
)
from scoreloom.runtime.workspace import materialize
from tests.llm.corpus import create_documents_df, smallest_connected
from tests.support import collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_neighbours(vectors, cosines, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = unit(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


@pytest.mark.parametrize("margin", [0.0, 3.0, 1e9])
def test_traverse_returns_cells_within_margin_sorted_by_distance(margin):
    rng = np.random.default_rng(0)
    first_codebook = rng.normal(size=(6, 2))
    second_codebook = rng.normal(size=(6, 3))
    vectors = rng.normal(size=(40, 5))
    centroids = np.array([[*a, *b] for a in first_codebook for b in second_codebook])
    rows, cells = np.hstack(
        list(MultiIndex((first_codebook, second_codebook), margin).traverse(vectors))
    )
    for row, distances in enumerate(
        np.square(vectors[:, None] - centroids).sum(axis=2)
    ):
        expected = np.argsort(distances)[
            : np.count_nonzero(distances <= distances.min() + margin)
        ]
        np.testing.assert_array_equal(cells[rows == row], expected)


@pytest.mark.parametrize("block_rows", [512, 40])
def test_search_has_high_recall_without_false_positives_or_double_counting(
    spark, block_rows
):
    rng = np.random.default_rng(1)
    base = unit(rng.normal(size=(1200, 64)))
    dense_cluster = make_neighbours(
        np.tile(base[0], (150, 1)), np.full(150, 0.999), rng
    )
    vectors = np.vstack(
        [
            base,
            3 * make_neighbours(base, rng.uniform(0.94, 0.96, 1200), rng),
            dense_cluster,
            base[[1] * 90],
        ]
    )
    vectors = vectors.astype(np.float32)
    embeddings_df = create_documents_df(
        spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df, IndexSettings(cell_rows=16, block_rows=block_rows)
    )
    result_pdf = result_df.toPandas().sort_values("vec_id")

    adjacency = unit(vectors.astype(float)) @ unit(vectors.astype(float)).T >= 0.95
    true_degrees = adjacency.sum(axis=1) - 1
    roots = smallest_connected(range(len(vectors)), np.argwhere(adjacency).tolist())
    assert (
        result_pdf.n_links <= true_degrees
    ).all() and result_pdf.n_links.sum() % 2 == 0
    assert (
        result_pdf.n_links[true_degrees == 1].mean() > 0.95
        and (result_pdf.n_links[2400:] >= true_degrees[2400:] - 1).all()
    )
    assert all(
        roots[vec_id] == roots[root]
        for vec_id, root in zip(result_pdf.vec_id, result_pdf.component_id)
    )
    assert (result_pdf.component_id[2400:] == [0] * 150 + [1] * 90).all()
    assert (result_pdf.kept == (result_pdf.vec_id == result_pdf.component_id)).all()
    assert measure_recall(embeddings_df, result_df, 0.95, 5000) == pytest.approx(
        result_pdf.n_links.sum() / true_degrees.sum()
    )


def test_edges_within_between_and_around_cores_match_brute_force(spark):
    rng = np.random.default_rng(3)
    first_centroid = unit(rng.normal(size=(1, 16)))
    centroids = np.vstack(
        [first_centroid, make_neighbours(first_centroid, np.array([0.94]), rng)]
    )
    cosines = np.where(
        np.arange(900) % 3 > 0, rng.uniform(0.985, 1, 900), rng.uniform(0.9, 0.99, 900)
    )
    vectors = (
        make_neighbours(np.tile(centroids, (450, 1)), cosines, rng)
        .astype(np.float32)
        .astype(float)
    )
    vectors = np.vstack([vectors, vectors[:50]])
    settings = IndexSettings(cell_rows=1000, block_rows=30)
    assert len(MultiIndex.fit(unit(vectors), len(vectors), settings).cores.centres) >= 2

    result_df = find_near_duplicate_vectors(
        create_documents_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA),
        settings,
    )
    adjacency = unit(vectors) @ unit(vectors).T >= 0.95
    roots = smallest_connected(range(len(vectors)), np.argwhere(adjacency).tolist())
    assert collect_sorted_rows(result_df) == [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in sorted(roots.items())
    ]


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark):
    rng = np.random.default_rng(4)
    settings = IndexSettings()
    base = unit(rng.normal(size=(6000, 32)))
    vectors = np.vstack(
        [make_neighbours(np.tile(base[0], (3000, 1)), np.full(3000, 0.995), rng), base]
    )
    index = MultiIndex.fit(rng.permutation(vectors), len(vectors), settings)
    vectors_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "key BIGINT, vector ARRAY<DOUBLE>"
    )
    tiled_df = assign_tiles(
        materialize(index_vectors(vectors_df, {32: index})), settings, materialize
    ).where("key < 3000")
    tile_counts = (
        tiled_df.drop("vector", "cells")
        .toPandas()
        .groupby(["cell", "row", "col"])[["resides", "visits"]]
        .sum()
    )
    assert len(tile_counts) and tile_counts.resides @ tile_counts.visits == 0


@pytest.mark.parametrize("target_recall", [0.99, 0.1])
def test_reaches_recall_on_low_rank_data_despite_narrow_initial_search(
    spark, target_recall
):
    rng = np.random.default_rng(2)
    base = unit(rng.normal(size=(1000, 12)))
    vectors = np.vstack([base, make_neighbours(base, np.full(1000, 0.951), rng)])
    embeddings_df = create_documents_df(
        spark,
        enumerate((vectors @ np.linalg.qr(rng.normal(size=(64, 12))).Q.T).tolist()),
        EMBEDDINGS_SCHEMA,
    )
    result_pdf = find_near_duplicate_vectors(
        embeddings_df, IndexSettings(target_recall=target_recall, cell_rows=8)
    ).toPandas()
    assert result_pdf.n_links.sum() >= max(target_recall - 0.02, 0.88) * (
        (vectors @ vectors.T >= 0.95).sum() - 2000
    )


def test_invalid_vectors_and_null_ids_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [2e30, 4e30]),
        (21, [2e30, 4e30]),
    ]
    rows += [(22, [1.0, 2.0, 0.0]), (23, [5.0]), (24, [1e-40]), (25, [-1.0, -2.0])]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(create_documents_df(spark, rows, EMBEDDINGS_SCHEMA))
    ) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (21, 2, 20, False),
        (22, 0, 22, True),
        (23, 1, 23, True),
        (24, 1, 23, False),
        (25, 0, 25, True),
    ]
    assert (
        find_near_duplicate_vectors(
            create_documents_df(spark, [], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )
