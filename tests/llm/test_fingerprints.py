import re
from collections import Counter

import numpy as np
import pytest

from scoreloom.llm import fingerprints
from scoreloom.llm.fingerprints import fingerprint, likeness
from tests.llm.corpus import create_documents_df, random_words, random_text
from tests.support import collect_sorted_rows


def compute_similarities(spark, pairs):
    rows = [
        (2 * pair_index + side, text)
        for pair_index, pair in enumerate(pairs)
        for side, text in enumerate(pair)
    ]
    doc_fingerprints = [
        value
        for _, value in collect_sorted_rows(
            fingerprint(create_documents_df(spark, rows))
        )
    ]
    pairs_df = spark.createDataFrame(
        zip(range(len(pairs)), doc_fingerprints[::2], doc_fingerprints[1::2]),
        "n INT, a STRING, b STRING",
    )
    return np.array(
        [
            value
            for _, value in collect_sorted_rows(
                pairs_df.select("n", likeness("a", "b").alias("likeness"))
            )
        ]
    )


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    """Both texts of a pair have the same words, so sampling that ignored the weights would always collide."""
    rng = np.random.default_rng(0)
    pairs = []
    expected = []
    for seed in range(240):
        words = random_words(seed, 40)
        a, b = (
            Counter(dict(zip(words, rng.integers(1, upper_bound, 40).tolist())))
            for upper_bound in (4, [4, 9, 30][seed % 3])
        )
        pairs.append((" ".join(a.elements()), " ".join(b.elements())))
        expected.append((a & b).total() / (a | b).total())
    expected = np.array(expected)
    z_scores = (compute_similarities(spark, pairs) - expected) / np.sqrt(
        expected * (1 - expected) / 64
    )
    assert np.abs(
        z_scores.reshape(-1, 3).mean(axis=0)
    ).max() < 0.4 and z_scores.std() == pytest.approx(1, abs=0.2)


def test_pruning_draws_does_not_change_fingerprints(spark, monkeypatch):
    docs_df = create_documents_df(
        spark, [(seed, random_text(seed, 50 * seed, "abc")) for seed in range(40)]
    )
    pruned = collect_sorted_rows(fingerprint(docs_df))
    monkeypatch.setattr(fingerprints, "_DRAW_LIMIT", 1e300)
    assert collect_sorted_rows(fingerprint(docs_df)) == pruned


def test_long_text_is_not_truncated(spark):
    prefix = random_text(1, 50_000, "abcdefghijklm")
    (similarity,) = compute_similarities(
        spark, [(prefix, f"{prefix} {random_text(2, 150_000, 'nopqrstuvwxyz')}")]
    )
    assert similarity == pytest.approx(0.25, abs=0.17)


def test_fingerprints_null_empty_and_duplicate_rows_without_python_udfs(spark):
    rows = [
        (None, "b A"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "a b"),
        (4, "other"),
    ]
    result_df = fingerprint(
        create_documents_df(spark, rows), ["doc_id", "text", "version", "fingerprint"]
    )
    assert result_df.columns == ["doc_id", "text", "version", "fingerprint"]
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
    actual = collect_sorted_rows(result_df)
    doc_fingerprints = [row[-1] for row in actual]
    assert [row[:2] for row in actual] == rows and [
        doc_fingerprints.index(value) for value in doc_fingerprints
    ] == [0, 1, 1, 1, 0, 0, 6]
    assert all(re.fullmatch("[0-9a-f]{256}", value) for value in doc_fingerprints)
    assert fingerprint(create_documents_df(spark, [])).collect() == []
