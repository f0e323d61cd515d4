"""Byte-level BPE encoding in overlapping chunks, and decoding.

Long texts are split into overlapping chunks, which are repartitioned across the cluster. Pre-tokenisation that starts
mid-text may be wrong at first, but it resynchronises with that of the full text within the overlap. Each chunk
therefore encodes the pre-tokens between the first and last boundary of its core range (the chunk without its overlap)
and returns the bytes before and after them as ``head`` and ``tail``. Merging concatenates the tail and head of
adjacent chunks to reconstruct the pre-token that spans them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    counts_to_offsets,
    concat_ranges,
    struct_array,
)
from scoreloom.llm.texts import select_id_and_text, map_texts, slice_bounds
from scoreloom.llm.vocabulary import SPLIT_CONTEXT, Vocabulary, find_pretoken_offsets
from scoreloom.runtime.workspace import get_target_partition_count

_CHUNKS_SCHEMA = "array<struct<text: string, own_start: int, own_end: int>>"
_ENCODED_CHUNK_SCHEMA = "struct<head: binary, ids: array<int>, tail: binary>"


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 16,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row. The ids are identical to those of unchunked encoding.

    Null or empty text yields an empty list. Every row gets its own result, including duplicate rows and rows with a
    null or duplicate id. Other columns are ignored, and empty input yields empty output. Only texts longer than one
    chunk are shuffled.
    """
    if overlap < SPLIT_CONTEXT or chunk_chars < 1:
        raise ValueError(
            f"chunks need a positive length and an overlap of at least {SPLIT_CONTEXT} characters"
        )
    docs_df = select_id_and_text(docs_df)
    is_single_chunk = F.octet_length("text") <= chunk_chars
    num_partitions = get_target_partition_count(docs_df.sparkSession)
    unchunked_ids = map_texts(
        lambda texts: list_array(*vocabulary.encode(texts)), "array<int>", "text"
    )

    chunks_col = map_texts(
        lambda texts: _split_into_chunks(texts, chunk_chars, overlap),
        _CHUNKS_SCHEMA,
        "text",
    )
    chunks_df = docs_df.where(~is_single_chunk).select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode_outer(chunks_col)
    )
    encoded_col = map_texts(
        lambda *chunk: _encode_chunks(vocabulary, *chunk),
        _ENCODED_CHUNK_SCHEMA,
        "col.text",
        "col.own_start",
        "col.own_end",
    )
    grouped_df = (
        chunks_df.repartition(num_partitions, "doc_id", "version", "pos")
        .select(
            "doc_id",
            "version",
            F.struct("pos", encoded_col.alias("encoded")).alias("chunk"),
        )
        .repartition(num_partitions, "doc_id", "version")
        .groupBy("doc_id", "version")
        .agg(
            F.collect_list("chunk").alias("chunks"),
            F.count_if(F.col("chunk.pos") == 0).alias("copies"),
        )
    )

    @F.arrow_udf("array<int>")
    def merge_chunks(documents: pa.Array) -> pa.Array:
        ids_per_doc = [
            _merge_encoded_chunks(vocabulary, document.values) for document in documents
        ]
        return list_array(
            np.concatenate(ids_per_doc),
            counts_to_offsets([len(ids) for ids in ids_per_doc]),
        )

    merged_df = grouped_df.select(
        "doc_id", "copies", merge_chunks("chunks").alias("ids")
    )
    merged_df = merged_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("doc_id", "ids")
    return (
        docs_df.where(is_single_chunk)
        .select("doc_id", unchunked_ids.alias("ids"))
        .union(merged_df)
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to their concatenated bytes. The result is binary, as a token sequence may end mid-character.

    A null list decodes to empty bytes, and a list containing a null or unknown id decodes to null.
    """

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        bounds = slice_bounds(4 * id_lists.value_lengths().fill_null(0).to_numpy())
        return pa.concat_arrays(
            [
                vocabulary.decode(*flatten_lists(id_lists[start:end]))
                for start, end in bounds
            ]
        )

    return decode_batch(ids)


def _split_into_chunks(texts: pa.Array, chunk_chars: int, overlap: int) -> pa.Array:
    """Split each text into overlapping chunks, recording the byte offsets of each chunk's core range."""

    def iter_chunks(text: str) -> Iterator[dict]:
        for start in range(0, len(text), chunk_chars):
            prefix = text[max(0, start - overlap) : start]
            core = text[start : start + chunk_chars]
            core_start = len(prefix.encode())
            suffix = text[start + chunk_chars : start + chunk_chars + overlap]
            yield {
                "text": prefix + core + suffix,
                "own_start": core_start,
                "own_end": core_start + len(core.encode()),
            }

    return pa.array([list(iter_chunks(text)) for text in texts.to_pylist()])


def _encode_chunks(
    vocabulary: Vocabulary, texts: pa.Array, core_start: pa.Array, core_end: pa.Array
) -> pa.StructArray:
    """Encode each chunk between the first and last pre-token boundary of its core range.

    The remaining core bytes are returned as ``head`` and ``tail``. If there is no boundary, they all go in ``head``.
    """
    data, offsets = flatten_bytes(texts)
    boundaries = find_pretoken_offsets(data, offsets)
    begin = offsets[:-1] + core_start.to_numpy()
    end = offsets[:-1] + core_end.to_numpy()
    first = np.searchsorted(boundaries, begin)
    last = np.searchsorted(boundaries, end, side="right") - 1
    counts = np.maximum(last - first, 0)
    ids, piece_offsets = vocabulary.encode_pieces(
        binary_array(data, boundaries).take(concat_ranges(first, counts))
    )
    heads = [
        data[low:high].tobytes()
        for low, high in zip(begin, np.minimum(boundaries[first], end))
    ]
    tails = [
        data[low:high].tobytes() if has_boundary else None
        for low, high, has_boundary in zip(boundaries[last], end, first <= last)
    ]
    ids = list_array(ids, piece_offsets[counts_to_offsets(counts)])
    return struct_array(
        head=pa.array(heads, pa.binary()), ids=ids, tail=pa.array(tails, pa.binary())
    )


def _merge_encoded_chunks(vocabulary: Vocabulary, chunks: pa.StructArray) -> np.ndarray:
    """Merge one text's chunks into a single token id array, encoding the pre-tokens that span chunk boundaries."""
    _, sorted_indices = np.unique(chunks.field("pos"), return_index=True)
    boundary_fragments, chunk_token_ids = [[]], []
    for chunk in chunks.field("encoded").take(sorted_indices):
        boundary_fragments[-1].append(chunk["head"].as_py())
        if chunk["tail"].is_valid:
            chunk_token_ids.append(chunk["ids"].values.to_numpy())
            boundary_fragments.append([chunk["tail"].as_py()])
    ids, offsets = vocabulary.encode_pieces(
        pa.array([b"".join(parts) for parts in boundary_fragments], pa.binary())
    )
    parts = [None] * (2 * len(chunk_token_ids) + 1)
    parts[::2], parts[1::2] = np.split(ids, offsets[1:-1]), chunk_token_ids
    return np.concatenate(parts)
