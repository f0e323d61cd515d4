"""Detect licence texts and notices using the Dice coefficient of word bigrams.

Texts and templates are tokenised into lowercase alphanumeric words with normalised spelling. A passage A matches
a template T if 2 |A & T| / (|A| + |T|) over their bigram sets is at least the threshold t. This requires both |A & T|
and |A| to lie between |T| t / (2 - t) and |T| (2 - t) / t. These size bounds prune nearly every template for a text
before any passage is scored, and limit the length of a passage.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from scoreloom.llm.arrays import value_counts_per_list, parent_indices, reduce_lists
from scoreloom.llm.license_templates import TEMPLATES
from scoreloom.llm.texts import (
    LETTER,
    NUMBER,
    Words,
    classify_bytes,
    byte_to_char_offsets,
    map_texts,
    hash_shingles,
)

# Maps spelling variants to their canonical form.
SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "https": "http",
}

_MATCHES_SCHEMA = (
    "array<struct<license: string, similarity: double, start: bigint, end: bigint>>"
)
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class _Match(NamedTuple):
    """A template match. Sorts best first by ``evidence``, the number of unshared bigrams minus shared bigrams."""

    evidence: int
    first: int
    last: int
    template: int
    similarity: float


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(
        pc.utf8_lower(texts),
        lambda data: ((classes := classify_bytes(data)) == LETTER)
        | (classes == NUMBER),
    )


def _hash_bigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    hashes = words.hashes()
    for variant, canonical in (
        _tokenize(pa.array([" ".join(pair) for pair in SPELLING_VARIANTS.items()]))
        .hashes()
        .reshape(-1, 2)
    ):
        hashes[hashes == variant] = canonical
    return hash_shingles(hashes, words.offsets, 2)


class LicenseScanner:
    """Matches texts against a bigram index built from ``(licence name, template text)`` pairs."""

    def __init__(
        self, templates: Sequence[tuple[str, str]] = TEMPLATES, threshold: float = 0.85
    ) -> None:
        if not templates or not 0 < threshold <= 1:
            raise ValueError(
                "a scan needs templates and a threshold above 0 and up to 1"
            )
        self.names, texts = zip(*templates)
        bigrams, offsets = _hash_bigrams(_tokenize(pa.array(texts)))
        distinct, _, distinct_offsets = value_counts_per_list(bigrams, offsets)
        self.threshold = threshold
        self.sizes = np.diff(distinct_offsets)
        self.least = np.maximum(
            np.ceil(self.sizes * threshold / (2 - threshold) - 1e-9), 1
        )
        self.longest = np.ceil(np.diff(offsets) * (2 - threshold) / threshold).astype(
            int
        )
        vocabulary, vocab_indices = np.unique(distinct, return_inverse=True)
        self.known = pa.array(vocabulary)
        # Bigram-by-template membership matrix. The last row represents all out-of-vocabulary bigrams.
        self.holds = np.zeros((len(vocabulary) + 1, len(texts)), bool)
        self.holds[vocab_indices, parent_indices(distinct_offsets)] = True

    def scan(self, texts: pa.Array) -> pa.ListArray:
        """Return the licence matches in each text, best first."""
        words = _tokenize(texts)
        bigrams, offsets = _hash_bigrams(words)
        vocab_indices = pc.index_in(bigrams, self.known).fill_null(-1).to_numpy()
        results = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(
            reduce_lists(vocab_indices >= 0, offsets) >= self.least.min()
        ):
            row_slice = slice(offsets[row], offsets[row + 1])
            if matches := self._best_matches(
                bigrams[row_slice], vocab_indices[row_slice]
            ):
                # Lowercasing may change a character's bytes, but never the number of characters.
                row_words = _tokenize(texts[row : row + 1])
                byte_spans = np.array(
                    [
                        (row_words.starts[match.first], row_words.ends[match.last])
                        for match in matches
                    ]
                )
                for match, span in zip(
                    matches, byte_to_char_offsets(row_words.data, byte_spans).tolist()
                ):
                    results[row].append(
                        (self.names[match.template], match.similarity, *span)
                    )
        return pa.array(results, pa.list_(_MATCH_TYPE))

    def _best_matches(
        self, bigrams: np.ndarray, vocab_indices: np.ndarray
    ) -> list[_Match]:
        """Greedily select the best non-overlapping matches in one text."""
        present = np.unique(vocab_indices[vocab_indices >= 0])
        candidates = np.flatnonzero(self.least <= len(present))
        candidates = candidates[
            self.holds[present][:, candidates].sum(axis=0) >= self.least[candidates]
        ]
        selected = []
        covered = np.zeros(len(bigrams) + 1, bool)
        for match in sorted(
            match
            for template in candidates
            for match in self._passages(bigrams, vocab_indices, template)
        ):
            if not covered[match.first : match.last + 1].any():
                covered[match.first : match.last + 1] = True
                selected.append(match)
        return selected

    def _passages(
        self, bigrams: np.ndarray, vocab_indices: np.ndarray, template: int
    ) -> Iterator[_Match]:
        """Yield the most similar passage starting at each template bigram in the text, if it meets the threshold."""
        hits = self.holds[vocab_indices, template]
        starts = np.flatnonzero(hits)
        hits_in_window = np.searchsorted(
            starts, starts + self.longest[template]
        ) - np.arange(len(starts))
        for start in starts[hits_in_window >= self.least[template]].tolist():
            first_seen = np.sort(
                np.unique(
                    bigrams[start : start + self.longest[template]], return_index=True
                )[1]
            )
            overlap = np.cumsum(hits[start + first_seen])
            sizes = np.arange(1, len(first_seen) + 1) + self.sizes[template]
            best = np.argmax(overlap / sizes)
            if (similarity := 2 * overlap[best] / sizes[best]) >= self.threshold:
                yield _Match(
                    sizes[best] - 3 * overlap[best],
                    start,
                    start + first_seen[best] + 1,
                    template,
                    similarity,
                )


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Return each row's ``doc_id``, the ``license`` and ``similarity`` of its best match, and all its ``matches``.

    Each match has ``start`` and ``end`` offsets in code points. When matches overlap the best is kept, with ties broken
    by passage position, then template order. Null, empty and unmatched texts get no matches and a null best match.
    Duplicate rows and rows with a null id each get a result. Texts are never truncated, other columns are ignored,
    and empty input gives empty output. No shuffle is required.
    """
    matches = map_texts(
        (scanner or LicenseScanner()).scan, _MATCHES_SCHEMA, "text"
    ).alias("matches")
    best_match_exprs = (
        f"get(matches, 0).{field} AS {field}" for field in ("license", "similarity")
    )
    return docs.select("doc_id", matches).selectExpr(
        "doc_id", *best_match_exprs, "matches"
    )
