import math

import numpy as np
import pyarrow as pa
import pytest

from scoreloom.llm.language import (
    Lattice,
    SubwordTrie,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import create_documents_df, random_text
from tests.support import collect_sorted_rows

TOKENS = [b"ab", b"ba", b"aba", b"abab", b" a", b"ko", "ñu".encode()]
# Three synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcde", "kk": "dekop", "nn": "ñuópa"}
LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


def iter_segmentations(word: bytes, tokens):
    if not word:
        yield []
    for token in tokens:
        if word.startswith(token):
            yield from (
                [tokens.index(token), *rest]
                for rest in iter_segmentations(word[len(token) :], tokens)
            )


def test_lattice_likelihoods_and_expected_counts_match_brute_force():
    trie = SubwordTrie(TOKENS)
    words = [b" ababab", b"a", b"baba", b"xyz"]
    frequencies = np.array([3, 1, 2, 1])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(trie.tokens)))
    likelihoods = []
    counts = np.zeros(len(probabilities))
    for word, frequency in zip(words, frequencies):
        segmentations = [
            (token_ids, probabilities[token_ids].prod())
            for token_ids in iter_segmentations(word, trie.tokens)
        ]
        likelihoods.append(sum(weight for _, weight in segmentations))
        for token_ids, weight in segmentations:
            np.add.at(counts, token_ids, frequency * weight / likelihoods[-1])
    lattice = Lattice(trie, pa.array(words))
    weights = probabilities * trie.scale
    np.testing.assert_allclose(lattice.log_likelihoods(weights), np.log(likelihoods))
    np.testing.assert_allclose(
        lattice.expected_counts(weights, frequencies), counts, atol=1e-12
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, random_text(seed, 60, alphabet), lang)
        for seed in range(20)
        for lang, alphabet in ALPHABETS.items()
    ]
    edge_case_rows = [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, "zzz", None),
        rows[0],
    ]
    return fit_language_model(
        create_documents_df(spark, rows + edge_case_rows, LABELLED_SCHEMA),
        TOKENS,
        sample_bytes=4000,
    )


def test_identifies_held_out_texts_case_insensitively(spark, model):
    expected_langs = list(ALPHABETS) * 10
    rows = [
        (doc_id, random_text(100 + doc_id, 8, ALPHABETS[lang]).upper())
        for doc_id, lang in enumerate(expected_langs)
    ]
    assert model.languages == list(ALPHABETS)
    assert collect_sorted_rows(
        identify_languages(create_documents_df(spark, rows), model),
        "doc_id",
        "lang_pred",
    ) == list(enumerate(expected_langs))


def test_long_text_is_not_truncated_and_mixed_text_has_low_language_share(spark, model):
    mixed_text = f"{random_text(1, 100_000, ALPHABETS['aa'])} {random_text(2, 150_000, ALPHABETS['kk'])}"
    rows = [(1, mixed_text), (2, "ñu" * 500_000), (3, "字" * 1000)]
    mixed_row, long_word_row, unseen_script_row = collect_sorted_rows(
        identify_languages(create_documents_df(spark, rows), model)
    )
    assert mixed_row[1:3] == ("kk", 1.0) and mixed_row[3] == pytest.approx(
        0.6, abs=0.05
    )
    assert long_word_row[1:3] == ("nn", 1.0) and math.isfinite(unseen_script_row[2])


def test_returns_und_for_text_without_letters_or_untrained_model(spark, model):
    rows = [(None, "?"), (1, None), (2, ""), (3, "12 ²!"), (3, "12 ²!")]
    assert collect_sorted_rows(
        identify_languages(create_documents_df(spark, rows), model)
    ) == [(doc_id, "und", 0.0, 0.0) for doc_id, _ in rows]
    empty_df = create_documents_df(spark, [], LABELLED_SCHEMA)
    assert identify_languages(empty_df, model).collect() == []
    untrained_model = fit_language_model(empty_df, TOKENS)
    assert collect_sorted_rows(
        identify_languages(create_documents_df(spark, [(1, "abc")]), untrained_model)
    ) == [(1, "und", 0.0, 0.0)]


def test_breaks_language_ties_alphabetically(spark):
    same_text_df = create_documents_df(
        spark, [(1, "abab ko", "y"), (2, "abab ko", "x")], LABELLED_SCHEMA
    )
    assert (
        collect_sorted_rows(
            identify_languages(same_text_df, fit_language_model(same_text_df, TOKENS)),
            "lang_pred",
            "score",
        )
        == [("x", 0.5)] * 2
    )
