from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from scoreloom.llm.minhash import (
    BITS_PER_VALUE,
    VALUES_PER_CHUNK,
    MinHash,
    drop_near_duplicates,
    cluster_by_hamming_distance,
    find_near_duplicates,
)
from scoreloom.runtime.workspace import staging
from tests.llm.corpus import (
    create_documents_df,
    random_words,
    shingle_set,
    smallest_connected,
    random_text,
    apply_random_edits,
)
from tests.support import collect_sorted_rows


def deduplicate_brute_force(rows):
    shingles_by_id = {doc_id: shingle_set(text) for doc_id, text in rows}
    pairs = combinations(shingles_by_id.items(), 2)
    roots = smallest_connected(
        shingles_by_id,
        [
            (a, b)
            for (a, x), (b, y) in pairs
            if x and 100 * len(x & y) >= 75 * len(x | y)
        ],
    )
    return sorted(
        (doc_id, len(shingles_by_id[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def test_signature_hamming_distances_have_binomial_mean_and_variance():
    words = random_words(1, 144 * 400)
    texts = [
        " ".join(words[start + shift : start + shift + 144])
        for start in range(0, 50_000, 170)
        for shift in (0, 20)
    ]
    signatures = MinHash().signatures(*MinHash().shingle_sets(pa.array(texts)))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(
        150 / 4, abs=1
    ) and distances.var() == pytest.approx(28, rel=0.25)


def test_hamming_join_finds_worst_case_pairs_at_radius_and_none_beyond(spark):
    minhash = MinHash()
    rng = np.random.default_rng(0)
    rows = []
    for pair_index in range(60):
        values = rng.integers(
            1 << BITS_PER_VALUE, size=(minhash.chunks, VALUES_PER_CHUNK)
        )
        flip_mask = np.array([rng.permutation(VALUES_PER_CHUNK) < 2 for _ in values])
        flip_mask[pair_index // 2] = (
            np.arange(VALUES_PER_CHUNK) == pair_index % VALUES_PER_CHUNK
        )
        if pair_index % 2:
            flip_mask[pair_index // 2 - 1] = np.arange(VALUES_PER_CHUNK) < 3
        for side, signature in enumerate([values, values ^ flip_mask]):
            rows.append(
                (
                    2 * pair_index + side,
                    (signature << BITS_PER_VALUE * np.arange(VALUES_PER_CHUNK))
                    .sum(axis=1)
                    .tolist(),
                )
            )
    with staging(spark) as stage:
        clusters_df = cluster_by_hamming_distance(
            stage(spark.createDataFrame(rows, "id LONG, signature ARRAY<LONG>")),
            minhash,
            stage,
        )
        assert collect_sorted_rows(clusters_df) == [
            (root + 1, root) for root in range(0, 120, 4)
        ]


@pytest.mark.parametrize("block_bytes", [MinHash.block_bytes, 6000])
def test_components_match_brute_force(spark, block_bytes):
    base_words = random_words(1, 150)
    chain_words = random_words(2, 400)
    boundary_words = random_words(3, 44)
    texts = [apply_random_edits(base_words, 1 + seed % 7, seed) for seed in range(250)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [random_text(4, 80)] * 100 + [
        random_text(seed, 50) for seed in range(5, 30)
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:34]),
        " ".join(boundary_words[11:]),
    ]
    texts += [
        "One two",
        "one\tTWO\n",
        "one",
        "É x",
        "é x",
        "a\xa0b",
        "a b",
        None,
        "",
        " \n",
    ]
    rows = list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    assert collect_sorted_rows(
        find_near_duplicates(
            create_documents_df(spark, rows), MinHash(block_bytes=block_bytes)
        )
    ) == deduplicate_brute_force(rows)


def test_compares_long_texts_in_full_and_handles_null_and_duplicate_rows(spark):
    long_doc_words = random_words(1, 120_000)
    same_prefix_text = " ".join(long_doc_words[:60_000] + random_words(2, 60_000))
    rows = [
        (1, " ".join(long_doc_words)),
        (2, apply_random_edits(long_doc_words, 500, 1)),
        (3, same_prefix_text),
        (5, "twice"),
        (5, "twice"),
    ]
    docs_df = create_documents_df(
        spark, [*rows, (6, "twice"), (None, "twice"), (7, None), (8, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_sorted_rows(
        deduplicated_df, "doc_id"
    ) == [(None,), (1,), (3,), (5,), (7,), (8,)]


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
