import numpy as np
import pytest
from tokenizers import Tokenizer

from scoreloom.llm.packing import (
    BinPacker,
    SearchSettings,
    assemble_sequences,
    tokenize_and_chunk,
    pack_sequences,
)
from scoreloom.llm.plans import TRAINING_TOKENIZER
from scoreloom.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.llm.corpus import create_documents_df, random_text
from tests.support import collect_sorted_rows


def make_triplet_sizes(num_bins: int) -> np.ndarray:
    """Return item sizes that exactly fill `num_bins` bins of 1,000, three per bin: a hard case for best-fit decreasing."""
    rng = np.random.default_rng(5)
    large = rng.integers(380, 490, num_bins)
    small = rng.integers(250, (1000 - large) // 2)
    return np.sort(np.concatenate([large, small, 1000 - large - small]))[::-1]


def assert_gapless(packed_pdf, capacity):
    sorted_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        sorted_pdf["offset"] + sorted_pdf["length"] == end_offsets
    ).all() and end_offsets.max() <= capacity


def test_crossover_injects_donor_bins_and_unassigns_remaining_items_of_conflicting_bins():
    packer = BinPacker(make_triplet_sizes(30), 1000, np.random.default_rng(1))
    unassigned = np.full(90, -1)
    recipient = packer.best_fit(unassigned)
    donor = packer.best_fit(unassigned, jitter=2.0)

    def get_bins(packing):
        return {
            frozenset(np.flatnonzero(packing == bin_id))
            for bin_id in set(packing) - {-1}
        }

    child = packer.crossover(recipient, donor)
    assert (
        get_bins(child) <= get_bins(recipient) | get_bins(donor)
        and get_bins(child) - get_bins(recipient)
        and (child < 0).any()
    )
    repaired = packer.best_fit(child)
    assert (
        repaired.min() == 0
        and 0 < packer.fills(repaired).min()
        and packer.fills(repaired).max() <= 1000
    )


def test_island_model_outperforms_best_fit_decreasing_regardless_of_partitioning(spark):
    sizes = make_triplet_sizes(40)
    greedy_bin_count = (
        BinPacker(sizes, 1000, np.random.default_rng(0))
        .best_fit(np.full(len(sizes), -1))
        .max()
        + 1
    )
    items_df = create_documents_df(
        spark, enumerate(sizes.tolist()), "item INT, length INT"
    )
    packed_df = pack_sequences(items_df, 1000)
    packed_pdf = packed_df.toPandas()
    assert_gapless(packed_pdf, 1000)
    assert (
        sorted(packed_pdf.item) == list(range(120))
        and 40 <= packed_pdf.sequence_id.nunique() < greedy_bin_count - 1
    )
    assert collect_sorted_rows(
        pack_sequences(items_df.repartition(1), 1000)
    ) == collect_sorted_rows(packed_df)


def test_packs_each_document_once_with_partial_chunk_first(spark):
    path = get_tokenizer_path(TRAINING_TOKENIZER)
    texts = {
        **{doc_id: random_text(doc_id, doc_id) for doc_id in range(60)},
        60: None,
        61: random_text(0, 20_000),
        62: " a" * 31,
    }
    chunks_df = tokenize_and_chunk(
        create_documents_df(spark, texts.items()),
        Vocabulary.from_json(path),
        32,
        end_id=2,
    )
    packed_df = pack_sequences(
        chunks_df, 32, SearchSettings(shard_pieces=500, epochs=2)
    ).cache()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    packed_pdf = packed_df.toPandas()
    reference_tokenizer = Tokenizer.from_file(str(path))
    assert_gapless(packed_pdf, 32)
    for doc_id, text in texts.items():
        doc_chunks = packed_pdf[packed_pdf.doc_id == doc_id].sort_values("piece")
        token_slices = [
            sequences[row.sequence_id][row.offset : row.offset + row.length]
            for row in doc_chunks.itertuples()
        ]
        assert np.concatenate(token_slices).tolist() == [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
        assert (doc_chunks.length[1:] == 32).all() and (
            doc_chunks.start == doc_chunks.length.cumsum() - doc_chunks.length
        ).all()


@pytest.mark.parametrize("lengths", [[], [8, 8], [4, 4, 4, 4, None, 0, 9]])
def test_packs_duplicate_rows_and_returns_null_offsets_for_invalid_lengths(
    spark, lengths
):
    rows = [(None, length, 7) for length in lengths]
    packed_rows = collect_sorted_rows(
        pack_sequences(
            create_documents_df(spark, rows, "doc_id INT, length INT, offset INT"), 8
        ),
        "length",
        "offset",
    )
    assert packed_rows == {0: [], 2: [(8, 0)] * 2}.get(
        len(lengths),
        [(None, None), (0, None), (4, 0), (4, 0), (4, 4), (4, 4), (9, None)],
    )
