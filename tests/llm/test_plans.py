"""Test the built-in corpus jobs against the standard tables."""

import hashlib
import zlib

import pytest

from scoreloom.llm import plans, plans_sql
from tests.support import assert_dataframes_equal, pair_plans_with_sql, rank_auc


def parametrize_plan(plan):
    return pytest.mark.parametrize("plan", [plan], ids=[plan.__name__])


@pytest.fixture
def beside_documents(plan_table, duck):
    joined_pdf = (
        duck.sql("FROM documents LEFT JOIN labels USING (doc_id)")
        .df()
        .merge(plan_table.to_pandas(), on="doc_id")
    )
    assert (
        len(joined_pdf) == len(plan_table)
        and joined_pdf.doc_id.nunique() == duck.table("documents").shape[0]
    )
    return joined_pdf


@pytest.mark.parametrize(("plan", "statement"), pair_plans_with_sql(plans, plans_sql))
def test_exact_plans_match_reference_sql(plan_table, statement, duck):
    assert_dataframes_equal(plan_table, duck.sql(statement).to_arrow_table())


@parametrize_plan(plans.quality_scores)
def test_predicts_quality_for_held_out_documents(beside_documents):
    scored_pdf = beside_documents
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored_pdf.doc_id
    ]
    eval_pdf = scored_pdf[scored_pdf.held_out & scored_pdf.quality.notna()]
    assert (
        rank_auc(eval_pdf.quality == 1, eval_pdf.score) > 0.99
        and (eval_pdf.predicted == eval_pdf.quality).mean() > 0.98
    )


@parametrize_plan(plans.language_ids)
def test_predicts_language_for_held_out_documents(beside_documents):
    eval_pdf = beside_documents[beside_documents.held_out].dropna(
        subset=["lang", "text"]
    )
    assert (
        eval_pdf.lang_pred == eval_pdf.lang
    ).mean() > 0.98 and beside_documents.score.between(0, 1).all()


@parametrize_plan(plans.bpe_round_trip)
def test_bpe_round_trip_is_lossless(beside_documents):
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in beside_documents.text.fillna("")
    ]
    assert list(beside_documents.decoded_sha256) == digests


@parametrize_plan(plans.packed_sequences)
def test_sequences_are_packed_near_capacity(beside_documents):
    sequence_lengths = beside_documents.groupby("sequence_id")["length"].sum()
    assert (
        sequence_lengths.max() == plans.SEQUENCE_TOKENS
        and sequence_lengths.mean() > 0.99 * plans.SEQUENCE_TOKENS
    )


@parametrize_plan(plans.license_scan)
def test_detects_license_iff_document_has_notice(beside_documents):
    has_notice = beside_documents.text.fillna("").str.contains(
        "icensed under|MIT License|All rights reserved"
    )
    assert has_notice.any() and (beside_documents.license.notna() == has_notice).all()


@parametrize_plan(plans.substring_dedup)
def test_removes_cross_document_duplicate_passages_over_fifty_words(beside_documents):
    doc_id_by_shingle_hash = {}
    for doc_id, text in zip(
        beside_documents.doc_id, beside_documents.text_y.fillna("")
    ):
        words = text.split()
        for start in range(len(words) - 50):
            assert (
                doc_id_by_shingle_hash.setdefault(
                    hash(tuple(words[start : start + 51])), doc_id
                )
                == doc_id
            )
    assert (beside_documents.removed_chars == 0).mean() > 0.75
