"""Language identification using unigram models marginalised over subword segmentations.

All languages share one public subword vocabulary, and each has its own token probabilities. The likelihood of a word
is the sum over all its segmentations, computed with the forward algorithm. The probabilities are fitted by
expectation maximisation over the same lattice (Kudo 2018); the vocabulary itself stays fixed.

Words are lowercased runs of letters, prefixed with a space. Words longer than ``MAX_WORD_BYTES``, as in scripts
without spaces, are scored in consecutive chunks of that size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    counts_to_offsets,
    concat_ranges,
    reduce_lists,
    struct_array,
)
from scoreloom.llm.texts import LETTER, Words, classify_bytes, map_texts, sanitize_text
from scoreloom.operators.lookup import broadcast_if_small
from scoreloom.runtime.workspace import staging, get_target_partition_count

UNDETERMINED = "und"
MAX_WORD_BYTES = 64
MAX_LANGUAGES = 256
# Scale probabilities by e^10 per byte so that sums for words of up to MAX_WORD_BYTES stay within the range of a double.
_LOG_PROBABILITY_SCALE = 10.0
_SMOOTHING = 1e-3
_FITTED_LANGUAGE_SCHEMA = "lang STRING, probabilities ARRAY<FLOAT>"
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, word_share: double>"


class SubwordTrie:
    """A subword vocabulary stored as a trie, for vectorised matching at many text positions at once."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self.tokens = sorted({*tokens, *(bytes([byte]) for byte in range(256))})
        prefixes = sorted(
            {token[:end] for token in self.tokens for end in range(1, len(token) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)} | {
            b"": -1
        }
        self.edges = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self.piece_at = np.full(len(prefixes), -1, np.int32)
        self.piece_at[[node_ids[token] for token in self.tokens]] = np.arange(
            len(self.tokens)
        )
        self.scale = np.exp(
            _LOG_PROBABILITY_SCALE
            * np.minimum([len(token) for token in self.tokens], MAX_WORD_BYTES)
        )


class Lattice:
    """Segmentation lattice for a batch of words, with an arc between byte boundaries for each token occurrence."""

    def __init__(self, trie: SubwordTrie, words: pa.Array) -> None:
        data, offsets = flatten_bytes(words)
        self.lengths = np.diff(offsets)
        self.firsts = offsets[:-1] + np.arange(len(words))
        self.lasts = self.firsts + self.lengths
        # Arcs are grouped as (sources, length, token ids), in topological order: a position's incoming arcs all
        # precede its outgoing arcs.
        self.arcs = []
        for start in range(self.lengths.max(initial=0)):
            word_ids = np.flatnonzero(self.lengths > start)
            node_ids, length = np.full(len(word_ids), -1), 0
            while len(word_ids):
                node_ids = trie.edges.get_indexer(
                    node_ids * 256 + data[offsets[word_ids] + (start + length)]
                )
                length += 1
                word_ids = word_ids[node_ids >= 0]
                node_ids = node_ids[node_ids >= 0]
                token_ids = trie.piece_at[node_ids]
                self.arcs.append(
                    (
                        (self.firsts[word_ids[token_ids >= 0]] + start).astype(
                            np.int32
                        ),
                        length,
                        token_ids[token_ids >= 0],
                    )
                )
                has_more_bytes = self.lengths[word_ids] > start + length
                word_ids = word_ids[has_more_bytes]
                node_ids = node_ids[has_more_bytes]

    def _start(self, positions: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.lengths) + self.lengths.sum())
        sums[positions] = 1
        return sums

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Return, for each position, the total weight of all segmentations of the preceding bytes."""
        alpha = self._start(self.firsts)
        for sources, length, token_ids in self.arcs:
            alpha[sources + length] += alpha[sources] * weights[token_ids]
        return alpha

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        return (
            np.log(self.forward(weights)[self.lasts])
            - _LOG_PROBABILITY_SCALE * self.lengths
        )

    def expected_counts(
        self, weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each token's expected count over all segmentations using the forward-backward algorithm."""
        alpha = self.forward(weights)
        beta = self._start(self.lasts)
        counts = np.zeros(len(weights))
        beta[self.lasts] = word_counts / alpha[self.lasts]
        for sources, length, token_ids in reversed(self.arcs):
            arc_beta = weights[token_ids] * beta[sources + length]
            beta[sources] += arc_beta
            np.add.at(counts, token_ids, alpha[sources] * arc_beta)
        return counts


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of the texts, and each text's offsets into that array."""
    words = Words.of(pc.utf8_lower(texts), lambda data: classify_bytes(data) == LETTER)
    lengths = words.ends - words.starts + 1
    byte_offsets = counts_to_offsets(lengths)
    word_bytes = words.data[concat_ranges(words.starts - 1, lengths)]
    word_bytes[byte_offsets[:-1]] = ord(" ")
    n_chunks = -(-lengths // MAX_WORD_BYTES)
    starts = np.repeat(byte_offsets[:-1], n_chunks) + MAX_WORD_BYTES * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    return (
        binary_array(
            word_bytes, np.append(starts, byte_offsets[-1])
        ).dictionary_encode(),
        counts_to_offsets(n_chunks)[words.offsets],
    )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram probabilities over a shared subword vocabulary."""

    pieces: SubwordTrie
    languages: list[str]
    probabilities: np.ndarray

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang_pred``, its posterior ``score``, and its mean per-word posterior ``word_share``.

        ``word_share`` is low for mixed-language text, even when ``score`` is high. Ties resolve to the first language
        in sorted order. Returns ``und`` and zeros if the text is null or has no letters, or the model has no languages.
        """
        return map_texts(self._predict, _PREDICTION_SCHEMA, text)

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        words, offsets = _dictionary_encode_words(texts)
        word_counts = np.diff(offsets)
        row_indices = np.arange(len(texts))
        lang_ids = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        word_share = np.zeros(len(texts))
        if self.languages and len(words):
            lattice = Lattice(self.pieces, words.dictionary)
            word_ids = words.indices.to_numpy().astype(np.intp)
            word_loglik = np.array(
                [
                    lattice.log_likelihoods(probs * self.pieces.scale)
                    for probs in self.probabilities
                ]
            )
            text_loglik = np.array(
                [reduce_lists(loglik[word_ids], offsets) for loglik in word_loglik]
            )
            lang_ids = text_loglik.argmax(axis=0)
            score = np.where(
                word_counts > 0, _posterior(text_loglik)[lang_ids, row_indices], 0
            )
            word_share = reduce_lists(
                _posterior(word_loglik)[np.repeat(lang_ids, word_counts), word_ids],
                offsets,
            ) / np.maximum(word_counts, 1)
            lang_ids[word_counts == 0] = -1
        labels = np.array([*self.languages, UNDETERMINED], object)[lang_ids]
        return struct_array(
            lang_pred=pa.array(labels, pa.string()), score=score, word_share=word_share
        )


def _posterior(log_likelihoods: np.ndarray) -> np.ndarray:
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    return odds / odds.sum(axis=0)


def fit_language_model(
    labelled_docs: DataFrame,
    tokens: Sequence[bytes],
    sample_bytes: int = 2 << 20,
    iterations: int = 8,
) -> LanguageModel:
    """Fit token probabilities for each ``lang`` on a hash-based sample of whole texts totalling about ``sample_bytes``.

    Rows with a null language or no letters in their text are ignored, and texts are deduplicated within each language.
    """
    spark = labelled_docs.sparkSession
    trie = SubwordTrie(tokens)
    docs = labelled_docs.select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    docs = docs.withColumn(
        "draw", F.pmod(F.xxhash64("text"), F.lit(1 << 53)) / (1 << 53)
    )
    with staging(spark) as stage:
        sampling_rate = F.greatest(
            sample_bytes / F.sum(F.octet_length("text")), F.min("draw")
        )
        rates = stage(docs.groupBy("lang").agg(sampling_rate.alias("rate")))
        if rates.count() > MAX_LANGUAGES:
            raise ValueError(f"there are over {MAX_LANGUAGES} values of lang")
        sample = (
            docs.join(broadcast_if_small(rates), "lang")
            .where("draw <= rate")
            .select("lang", "text")
            .distinct()
        )
        by_language = sample.repartition(
            get_target_partition_count(spark), "lang"
        ).groupBy("lang")
        fitted = by_language.applyInArrow(
            lambda texts: _fit_language(trie, iterations, texts),
            _FITTED_LANGUAGE_SCHEMA,
        )
        fitted = fitted.toArrow().sort_by("lang")
    probabilities, _ = flatten_lists(fitted["probabilities"].combine_chunks())
    return LanguageModel(
        trie, fitted["lang"].to_pylist(), probabilities.reshape(-1, len(trie.tokens))
    )


def _fit_language(trie: SubwordTrie, iterations: int, sample: pa.Table) -> pa.Table:
    words, _ = _dictionary_encode_words(sample["text"].combine_chunks().sort())
    lattice = Lattice(trie, words.dictionary)
    word_counts = np.bincount(words.indices)
    uniform = probabilities = np.full(len(trie.tokens), 1 / len(trie.tokens))
    for _ in range(iterations):
        counts = (
            lattice.expected_counts(probabilities * trie.scale, word_counts) + uniform
        )
        probabilities = (1 - _SMOOTHING) * counts / counts.sum() + _SMOOTHING * uniform
    return pa.table(
        {
            "lang": sample["lang"][:1],
            "probabilities": [probabilities.astype(np.float32)],
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and prediction fields. See :meth:`LanguageModel.predict` for null texts and ties.

    Duplicate rows and rows with a null id are preserved. Texts are never truncated, other columns are ignored, and
    empty input produces empty output. No shuffle is required.
    """
    return docs.select("doc_id", model.predict().alias("predicted")).select(
        "doc_id", "predicted.*"
    )
