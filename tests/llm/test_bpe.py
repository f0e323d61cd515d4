import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scoreloom.llm import bpe
from scoreloom.llm.arrays import flatten_bytes
from scoreloom.llm.plans import MULTILINGUAL_RANKS, TRAINING_TOKENIZER
from scoreloom.llm.vocabulary import (
    SPLIT_PATTERN,
    Vocabulary,
    find_pretoken_offsets,
    read_tokens,
    get_tokenizer_path,
)
from tests.llm.corpus import create_documents_df, random_text
from tests.support import collect_sorted_rows

# Text fragments that exercise edge cases of the pre-tokenization regex.
FRAGMENTS = [
    *"'''  \n\t\r\xa0 \x1c\x85stmdS1²٣.é字😀́\0",
    "re",
    "ve",
    "ll",
    "the",
    "<|endoftext|>",
    "aaaa",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_ranks(get_tokenizer_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def library():
    ranks = {
        token: rank
        for rank, token in enumerate(
            read_tokens(get_tokenizer_path(MULTILINGUAL_RANKS))
        )
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_edge_case_texts(count: int) -> list[str]:
    rng = np.random.default_rng(3)
    random_texts = [
        "".join(FRAGMENTS[i] for i in rng.integers(len(FRAGMENTS), size=size))
        for size in range(count)
    ]
    return [
        *random_texts,
        "a" * 700,
        " " * 300 + "x",
        "'s" * 90,
        "-" * 64,
        "=" * 65,
        random_text(1, 200).replace(" ", ""),
    ]


def encode_texts(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None, database=None, max_examples=500)
@given(TEXTS)
def test_pretokenization_matches_split_regex(texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    starts = find_pretoken_offsets(data, offsets)
    pretokens = [
        data[start:end].tobytes().decode() for start, end in zip(starts, starts[1:])
    ]
    pattern = SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(
        r"\S", r"\P{White_Space}"
    )
    assert pretokens == [
        pretoken for text in texts for pretoken in regex.findall(pattern, text)
    ]


def test_rank_based_encoding_matches_tiktoken(vocabulary, library):
    texts = make_edge_case_texts(400)
    assert encode_texts(vocabulary, texts) == library.encode_ordinary_batch(texts)


def test_merge_based_encoding_matches_huggingface_tokenizers():
    path = get_tokenizer_path(TRAINING_TOKENIZER)
    texts = make_edge_case_texts(400)
    reference_tokenizer = Tokenizer.from_file(str(path))
    reference_tokenizer.encode_special_tokens = True
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert encode_texts(Vocabulary.from_json(path), texts) == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json(get_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("chunk_chars", [1, 7, 50])
def test_chunked_encoding_matches_full_text_encoding(
    spark, vocabulary, library, chunk_chars
):
    texts = make_edge_case_texts(120)
    encoded_df = bpe.encode(
        create_documents_df(spark, enumerate(texts)), vocabulary, chunk_chars, overlap=4
    )
    assert collect_sorted_rows(encoded_df) == list(
        enumerate(library.encode_ordinary_batch(texts))
    )


def test_round_trip_handles_null_empty_long_and_duplicate_rows(
    spark, vocabulary, library
):
    long_text = random_text(2, 200_000) + "é" * 70_000
    rows = [
        (None, "no id"),
        (None, long_text),
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (3, long_text[1:]),
        (4, "a"),
        (4, "a"),
    ]
    actual = (
        bpe.encode(create_documents_df(spark, rows), vocabulary)
        .withColumn("bytes", bpe.decode("ids", vocabulary))
        .collect()
    )
    expected = [
        (str(doc_id), library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sorted(
        (str(doc_id), ids, bytes(raw)) for doc_id, ids, raw in actual
    ) == sorted(expected)
    assert bpe.encode(create_documents_df(spark, []), vocabulary).count() == 0


def test_decode_preserves_partial_utf8_and_returns_null_for_invalid_ids(
    spark, vocabulary
):
    lead_byte_id = int(vocabulary.byte_ids[0xC3])
    ids_df = spark.createDataFrame(
        enumerate([[lead_byte_id], None, [], [lead_byte_id, 10**6], [None], [-1]]),
        "n INT, ids ARRAY<INT>",
    )
    decoded = [
        raw
        for _, raw in collect_sorted_rows(
            ids_df.select("n", bpe.decode("ids", vocabulary).alias("raw"))
        )
    ]
    assert decoded == [b"\xc3", b"", b"", None, None, None]
