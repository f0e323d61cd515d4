"""Deduplicate passages by hashing lines or paragraphs.

Units are normalised to lowercase and single spaces, then hashed. Digests are grouped across the corpus, the first
occurrence by ``doc_id`` and position is kept, and the others are removed from the original text.

A passage pasted into the middle of a line shares no whole line with its source, so word n-grams are also used as
units. They are selected by winnowing (Schleimer et al. 2003), which makes their positions content-defined.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    mix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    struct_array,
)
from scoreloom.llm.texts import (
    Words,
    byte_to_char_offsets,
    select_id_and_text,
    map_slices,
    map_texts,
    not_blank,
    make_phrase_hasher,
    sanitize_text,
)
from scoreloom.operators.lookup import broadcast_if_small
from scoreloom.runtime.workspace import materialize

_LINE_BREAKS_BY_UNIT = {"line": 1, "paragraph": 2}
_UNIT_DTYPE = np.dtype(
    [
        ("digest", "i8"),
        ("doc_id", "i8"),
        ("version", "i8"),
        ("first", "i4"),
        ("words", "i4"),
        ("known", "bool"),
    ]
)
_UNIT_SCHEMA = (
    "digest BIGINT, doc_id BIGINT, version BIGINT, first INT, words INT, known BOOLEAN"
)
_REMOVAL_RESULT_SCHEMA = (
    "struct<text: string, removed: array<struct<start: bigint, end: bigint>>>"
)
_UNIT_CACHE_SIZE = 10_000


@dataclass(frozen=True)
class PassageDedupSettings:
    """Settings for which units are hashed and the minimum length of a duplicate span to remove.

    ``unit`` is ``line`` or ``paragraph``. At least one of any ``spacing`` consecutive n-grams of ``run_words`` words is
    also a unit. With the defaults, every shared passage of over 50 words is removed, leaving at most 11 words at an end
    that falls mid-line, while short notices and greetings are kept. ``PassageDedupSettings(min_words=1, run_words=0)``
    gives plain line deduplication.
    """

    unit: str = "line"
    min_words: int = 40
    run_words: int = 40
    spacing: int = 12

    def __post_init__(self) -> None:
        if self.unit not in _LINE_BREAKS_BY_UNIT or 0 < self.run_words < self.spacing:
            raise ValueError(
                "a unit is a line or a paragraph, and runs are at least as long as their spacing"
            )

    def units(self, batch: pa.RecordBatch) -> np.ndarray:
        """Extract hashed units from a batch of documents. ``version`` distinguishes different texts with the same id."""
        words = Words.of(pc.utf8_lower(batch["text"]), not_blank)
        hash_phrase = make_phrase_hasher(words.hashes())
        line_offsets = words.line_offsets(_LINE_BREAKS_BY_UNIT[self.unit])
        first, end = line_offsets[:-1], line_offsets[1:]
        if self.run_words:
            starts = concat_ranges(
                words.offsets[:-1],
                np.maximum(np.diff(words.offsets) - self.run_words + 1, 0),
            )
            hashes = np.full(
                len(words.starts) + 2 * self.spacing, np.iinfo(np.uint64).max, np.uint64
            )
            hashes[starts + self.spacing] = hash_phrase(starts, starts + self.run_words)
            window_minima = _reduce_sliding_window(
                np.maximum,
                _reduce_sliding_window(np.minimum, hashes, self.spacing),
                self.spacing,
            )
            starts = starts[hashes[starts + self.spacing] == window_minima[starts + 1]]
            first = np.concatenate([first, starts])
            end = np.concatenate([end, starts + self.run_words])
        row = np.searchsorted(words.offsets, first, side="right") - 1
        units = np.zeros(len(first), _UNIT_DTYPE)
        units["doc_id"], units["version"] = (
            batch["doc_id"].to_numpy()[row],
            batch["version"].to_numpy()[row],
        )
        units["digest"], units["first"], units["words"] = (
            hash_phrase(first, end),
            first - words.offsets[row],
            end - first,
        )
        return units

    def reduced_units(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield units after a map-side combine, so even the most frequent digest is shuffled about once per task.

        Later occurrences within a task are flagged as ``known`` duplicates. They are merged into spans, which are
        shuffled under new digests.
        """
        cached_units = np.zeros(0, _UNIT_DTYPE)
        for batch in batches:
            units = np.concatenate([cached_units, self.units(batch)])
            order = np.lexsort(
                [units[name] for name in ("first", "version", "doc_id", "digest")]
            )
            distinct = order[run_offsets(units[order])[:-1]]
            units, is_new = units[distinct], distinct >= len(cached_units)
            group_offsets = run_offsets(units["digest"])
            earliest = units[group_offsets[parent_indices(group_offsets)]]
            same_text = (units["doc_id"] == earliest["doc_id"]) & (
                units["version"] == earliest["version"]
            )
            is_duplicate = ~same_text | (
                units["first"] >= earliest["first"] + units["words"]
            )
            top_groups = np.argsort(-np.diff(group_offsets), kind="stable")[
                :_UNIT_CACHE_SIZE
            ]
            cached_units = units[
                group_offsets[top_groups[np.diff(group_offsets)[top_groups] > 1]]
            ]
            output = np.concatenate(
                [
                    units[is_new & ~is_duplicate],
                    _merge_overlapping_spans(units[is_new & is_duplicate]),
                ]
            )
            yield pa.record_batch(
                {name: np.ascontiguousarray(output[name]) for name in _UNIT_DTYPE.names}
            )


def _reduce_sliding_window(
    operation: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    return reduce(
        operation,
        (values[shift : len(values) - width + 1 + shift] for shift in range(width)),
    )


def _merge_overlapping_spans(duplicates: np.ndarray) -> np.ndarray:
    """Merge adjacent or overlapping duplicate spans and flag them as ``known``."""
    duplicates = duplicates[
        np.lexsort([duplicates[name] for name in ("first", "version", "doc_id")])
    ]
    starts = (
        parent_indices(run_offsets(duplicates["doc_id"], duplicates["version"])) << 32
    ) + duplicates["first"]
    max_end = np.maximum.accumulate(starts + duplicates["words"])
    span_offsets = run_offsets(np.cumsum(starts > np.roll(max_end, 1)))
    merged = duplicates[span_offsets[:-1]]
    merged["words"], merged["known"] = (
        max_end[span_offsets[1:] - 1] - starts[span_offsets[:-1]],
        True,
    )
    merged["digest"] = mix64(
        mix64(merged["doc_id"].astype(np.uint64)) + merged["first"].astype(np.uint64)
    )
    return merged


def find_duplicate_spans(docs: DataFrame, settings: PassageDedupSettings) -> DataFrame:
    """Return ``stretches``, the sorted word-index spans to remove, for each ``doc_id`` and ``version`` that has any."""
    texts = (
        select_id_and_text(docs)
        .where("doc_id IS NOT NULL")
        .withColumn("version", F.crc32("text"))
    )
    # A task's shuffle output depends on its row order, so sort to keep task retries deterministic.
    texts = texts.sortWithinPartitions("doc_id", "version")
    digest_window = "OVER (PARTITION BY digest ORDER BY doc_id, version, first ROWS UNBOUNDED PRECEDING)"
    doc_window = "PARTITION BY doc_id, version ORDER BY first, words"
    return (
        map_slices(texts, settings.reduced_units, _UNIT_SCHEMA)
        .selectExpr(
            "*",
            *(
                f"first({name}) {digest_window} AS kept_{name}"
                for name in ("doc_id", "version", "first")
            ),
        )
        .where(
            "known OR doc_id != kept_doc_id OR version != kept_version OR first >= kept_first + words"
        )
        .selectExpr(
            "*",
            f"max(first + words) OVER ({doc_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) reach",
        )
        .selectExpr("*", f"count_if(first > reach) OVER ({doc_window}) AS stretch")
        .groupBy("doc_id", "version", "stretch")
        .agg(F.expr("min(first) AS first"), F.expr("max(first + words) AS end"))
        .where(F.col("end") - F.col("first") >= settings.min_words)
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("stretches"))
    )


def _remove_spans(texts: pa.Array, stretches: pa.ListArray) -> pa.StructArray:
    """Remove each span and the whitespace on one side of it, keeping the side with more line breaks."""
    words, (data, bounds) = Words.of(texts, not_blank), flatten_bytes(texts)
    offsets = counts_to_offsets(stretches.value_lengths().fill_null(0).to_numpy())
    row = parent_indices(offsets)
    first, end = (
        words.offsets[row] + stretches.flatten().field(name).to_numpy()
        for name in ("first", "end")
    )
    is_leading = first == words.offsets[row]
    is_trailing = end == words.offsets[row + 1]
    byte_start = words.starts[first]
    byte_end = words.ends[end - 1]
    prev_end = np.where(is_leading, bounds[row], words.ends[first - 1])
    next_start = np.where(is_trailing, bounds[row + 1], np.append(words.starts, 0)[end])
    line_numbers = np.searchsorted(
        np.flatnonzero(data == ord("\n")), [prev_end, byte_start, byte_end, next_start]
    )
    trim_left = ~is_leading & (
        is_trailing
        | (line_numbers[3] - line_numbers[2] > line_numbers[1] - line_numbers[0])
    )
    byte_start = np.where(trim_left, prev_end, byte_start)
    byte_end = np.where(trim_left, byte_end, next_start)

    keep_mask = np.ones(len(data), bool)
    for start, stop in zip(byte_start.tolist(), byte_end.tolist()):
        keep_mask[start:stop] = False
    remaining = binary_array(
        data[keep_mask], bounds - counts_to_offsets(byte_end - byte_start)[offsets]
    ).cast(pa.string())
    start, stop, text_start = byte_to_char_offsets(
        data, np.array([byte_start, byte_end, bounds[row]])
    )
    removed = list_array(
        struct_array(start=start - text_start, end=stop - text_start), offsets
    )
    return struct_array(text=remaining, removed=removed)


def remove_duplicate_passages(
    docs: DataFrame, settings: PassageDedupSettings = PassageDedupSettings()
) -> DataFrame:
    """Remove duplicate passages from ``text``, preserving every row of ``docs`` and its other columns.

    Adds or replaces the ``removed`` column, which lists removed spans as ``start`` and ``end`` code point offsets into
    the original text. Duplicates within one text are also removed, unless they overlap their first occurrence. Null and
    empty texts and rows with a null id are unchanged. Duplicate rows count as one document and get the same result;
    different texts sharing an id are ordered by checksum. Texts are hashed in full, and empty input gives empty output.
    """
    spans = broadcast_if_small(materialize(find_duplicate_spans(docs, settings)))
    rows = docs.select(
        "doc_id",
        F.crc32(sanitize_text("text")).alias("version"),
        F.struct("*").alias("row"),
    )
    has_duplicates = F.col("stretches").isNotNull()
    removal_result = map_texts(
        _remove_spans,
        _REMOVAL_RESULT_SCHEMA,
        F.when(has_duplicates, F.col("row.text")),
        "stretches",
    )
    rows = rows.join(spans, ["doc_id", "version"], "left").withColumn(
        "cut", removal_result
    )
    text = F.when(has_duplicates, F.col("cut.text")).otherwise(F.col("row.text"))
    column_names = [name for name in docs.columns if name.lower() != "removed"]
    output_columns = [
        (text if name.lower() == "text" else F.col("row")[name]).alias(name)
        for name in column_names
    ]
    return rows.select(*output_columns, "cut.removed")
