"""Executor-side text utilities: size-bounded Arrow batch slices, character classes and vectorized word splitting."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm.arrays import (
    flatten_bytes,
    mix64,
    counts_to_offsets,
    concat_ranges,
    reduce_lists,
    run_offsets,
)

SLICE_BYTES = 3 << 20
OTHER, LETTER, NUMBER, SPACE = range(4)

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHAR_CLASS_PATTERN = regex.compile(r"(\p{L})|(\p{N})|(\p{White_Space})")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text``, to avoid name collisions with an operator's own columns."""
    return docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES`` unless the session already sets a limit.

    Spark's default lets a batch of texts grow to 64 MB, and the JVM and the Python worker each hold several off-heap
    copies of it. The setting is not restored, because Spark reads it only when the query executes.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES)


def slice_bounds(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return consecutive row ranges of about ``SLICE_BYTES`` each, to bound task memory. Rows are never split."""
    bounds = run_offsets(counts_to_offsets(sizes)[:-1] // SLICE_BYTES).tolist()
    return zip(bounds[:-1], bounds[1:])


def map_slices(
    docs: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition, passing its rows in slices bounded by the byte size of ``text``."""
    _limit_arrow_batch_size(docs.sparkSession)

    def iter_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slice_bounds(pc.binary_length(batch["text"]).to_numpy()):
                yield batch[start:end]

    return docs.mapInArrow(lambda batches: kernel(iter_slices(batches)), schema)


def map_texts(
    kernel: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column | str
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to size-bounded slices of the sanitized text and any extra columns."""
    _limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(return_type)
    def evaluate(*batch: pa.Array) -> pa.Array:
        bounds = slice_bounds(pc.binary_length(batch[0]).to_numpy())
        return pa.concat_arrays(
            [kernel(*(values[start:end] for values in batch)) for start, end in bounds]
        )

    # Mark as nondeterministic, or Spark inlines the UDF into filters on its result and runs it in two Python workers.
    return evaluate.asNondeterministic()(sanitize_text(text), *extra_cols)


def _classify_char(character: str) -> int:
    match = _CHAR_CLASS_PATTERN.match(character)
    return match.lastindex if match else OTHER


_ASCII_CHAR_CLASSES = bytes(_classify_char(chr(code)) for code in range(128)).ljust(
    256, b"\0"
)


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-padded view whose element ``i`` holds the eight bytes starting at position ``i``."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with its character's Unicode class: letter, number, whitespace or other."""
    char_classes = np.frombuffer(
        bytearray(data).translate(_ASCII_CHAR_CLASSES), np.uint8
    )
    lead_positions = np.flatnonzero(data >= 0xC0)
    if len(lead_positions):
        widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
        characters = pc.dictionary_encode(
            _sliding_uint64_view(data)[lead_positions] & _LOW_BYTE_MASKS[widths]
        )
        class_lookup = [
            _classify_char(code.to_bytes(4, "little").decode()[0])
            for code in characters.dictionary.to_pylist()
        ]
        char_classes[concat_ranges(lead_positions, widths)] = np.repeat(
            np.array(class_lookup, np.uint8)[characters.indices], widths
        )
    return char_classes


class Words(NamedTuple):
    """Words in a batch of texts, as byte ranges of ``data``. ``offsets`` holds the index of each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]
    ) -> "Words":
        """Split each text into words, defined as maximal runs of bytes that satisfy ``is_word_byte``."""
        data, text_offsets = flatten_bytes(texts)
        in_word = np.concatenate([[False], is_word_byte(data), [False]])
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        return cls(
            data,
            starts,
            np.flatnonzero(is_boundary & in_word[:-1]),
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = _sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        tail_blocks = (
            blocks[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += reduce_lists(
            mix64(mix64(tail_blocks) + byte_offsets.view(np.uint64)),
            counts_to_offsets(counts),
        )
        return mix64(hashes)

    def line_offsets(self, min_newlines: int = 1) -> np.ndarray:
        """Return the word offsets of each line. ``min_newlines=2`` splits only on blank lines, giving paragraphs."""
        next_words = np.searchsorted(
            self.starts, np.flatnonzero(self.data == ord("\n"))
        )
        next_words, counts = np.unique(next_words, return_counts=True)
        return np.union1d(next_words[counts >= min_newlines], self.offsets)


def not_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def make_phrase_hasher(
    word_hashes: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes the rolling hash of each word range ``[start, end)`` in constant time."""
    powers = np.cumprod(np.full(len(word_hashes), _ROLLING_HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(word_hashes) + 1, pow(_ROLLING_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
    )
    return lambda start, end: mix64(
        (prefix_sums[end] - prefix_sums[start]) * inverse_powers[start]
    )


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles, with per-text offsets.

    A text with fewer than ``width`` words produces one shingle, and a text without words produces none.
    """
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    starts = concat_ranges(offsets[:-1], counts)
    return make_phrase_hasher(word_hashes)(
        starts, starts + np.repeat(np.minimum(n_words, width), counts)
    ), counts_to_offsets(counts)


def byte_to_char_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to character offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
    )
