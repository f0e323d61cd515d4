import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreloom.llm.components import connected_components
from scoreloom.llm.linking import find_spanning_edges
from scoreloom.llm.texts import Words, not_blank, hash_shingles, slice_bounds
from scoreloom.runtime.workspace import staging
from tests.llm.corpus import smallest_connected

TEXTS_STRATEGY = st.lists(st.text("ab\0é😀 \t\n\xa0", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_word_and_shingle_hashes_match_iff_values_match(texts):
    words_per_text = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    words = Words.of(pa.array(["padding", *texts])[1:], not_blank)
    assert np.diff(words.offsets).tolist() == [
        len(text_words) for text_words in words_per_text
    ]
    shingles = [
        tuple(text_words[start : start + 3])
        for text_words in words_per_text
        if text_words
        for start in range(max(len(text_words) - 2, 1))
    ]
    for values, hashes in [
        (sum(words_per_text, []), words.hashes()),
        (shingles, hash_shingles(words.hashes(), words.offsets, 3)[0]),
    ]:
        assert (
            len(set(values))
            == len(set(hashes))
            == len(set(zip(values, hashes, strict=True)))
        )


def test_slices_cover_all_rows_and_end_after_oversized_rows():
    assert list(slice_bounds(np.array([10, 0, 50 << 20, 5, 2 << 20, 1]))) == [
        (0, 3),
        (3, 5),
        (5, 6),
    ]
    assert list(slice_bounds(np.array([], int))) == []


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_finds_connected_components_of_chain_and_star_graphs(spark, links_per_task):
    ids = np.random.default_rng(1).permutation(np.arange(-100, 100)).tolist()
    edges = [
        *zip(ids[:40], ids[1:41]),
        *((ids[50], leaf_id) for leaf_id in ids[51:190]),
        (ids[195], ids[196]),
    ]
    with staging(spark) as stage:
        edges_df = spark.createDataFrame(edges, "id LONG, root LONG")
        actual = connected_components(edges_df, stage, links_per_task).collect()
    assert sorted(map(tuple, actual)) == sorted(
        p for p in smallest_connected(ids, edges).items() if p[0] != p[1]
    )


def test_splitting_group_into_blocks_preserves_connectivity(spark):
    points = np.random.default_rng(2).uniform(0, 60, 300).tolist()

    def make_edge_predicate(rows):
        values = rows["point"].to_numpy()
        return lambda row, candidates: abs(values[candidates] - values[row]) < 0.5

    members_df = spark.range(300).selectExpr("id % 2 AS group", "id", "1L AS bytes")
    payloads_df = spark.createDataFrame(
        list(enumerate(points)), "id LONG, point DOUBLE"
    )
    with staging(spark) as stage:
        spanning_edges = find_spanning_edges(
            members_df, payloads_df, make_edge_predicate, 20, stage
        ).collect()
    all_edges = [
        (a, b)
        for a in range(300)
        for b in range(a % 2, a, 2)
        if abs(points[a] - points[b]) < 0.5
    ]
    assert smallest_connected(range(300), spanning_edges) == smallest_connected(
        range(300), all_edges
    )
