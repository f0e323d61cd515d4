"""Document quality classifier: a factorization machine (Rendle 2010) on hashed words, text statistics and metadata.

Every feature has a linear weight and a short vector of latent factors. Each pairwise interaction is the dot product of
two factor vectors. The sum over all pairs is half of ``|sum(v x)|^2 - sum(|v x|^2)``, so scoring takes linear time.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from scoreloom.functions.sql import column
from scoreloom.llm.arrays import (
    value_counts_per_list,
    flatten_bytes,
    flatten_lists,
    list_array,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    struct_array,
)
from scoreloom.llm.texts import (
    LETTER,
    NUMBER,
    OTHER,
    Words,
    classify_bytes,
    map_texts,
    not_blank,
    make_phrase_hasher,
    hash_shingles,
)
from scoreloom.runtime.workspace import staging

TEXT_STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "distinct_words",
    "commonest_word",
    "distinct_word_pairs",
    "distinct_phrases",
    "distinct_lines",
    "letters",
    "capitals",
    "digits",
    "symbols",
    "sentence_marks",
)
_FEATURES_SCHEMA = "struct<slots: array<int>, values: array<float>>"
_BATCH_ROWS = 128
_MAX_DEVIATIONS = 2.0
# Early stopping: stop after _PATIENCE consecutive epochs that improve the mean log loss by less than _MIN_GAIN.
_PATIENCE, _MIN_GAIN = 2, 1e-3


@dataclass(frozen=True)
class QualitySettings:
    """Model size and training hyperparameters. Training uses at most ``max_rows`` labeled documents.

    For the latent factors, ``factor_caution`` divides the learning rate and multiplies the L2 penalty. Interactions
    then capture only what linear terms can't, and a text with unseen metadata is still scored on its other features.
    """

    buckets: int = 1 << 14
    rank: int = 8
    max_rows: int = 10_000
    max_epochs: int = 50
    learning_rate: float = 0.3
    penalty: float = 2e-4
    factor_caution: float = 10.0
    seed: int = 0


class Features(NamedTuple):
    """CSR feature matrix. ``slots`` holds feature indices: statistics first, then word and metadata hash buckets."""

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "Features":
        counts = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], counts)
        return Features(
            self.slots[entry_indices],
            self.values[entry_indices],
            counts_to_offsets(counts),
        )


def extract_features(
    texts: pa.Array, metadata: Sequence[pa.Array], num_buckets: int
) -> Features:
    """Extract features from sanitized texts and their metadata hashes. Word features are L2-normalized per text."""
    words = Words.of(pc.utf8_lower(texts), not_blank)
    hashes = words.hashes()
    word_buckets, counts, word_offsets = value_counts_per_list(
        (hashes % num_buckets).astype(np.int32), words.offsets
    )
    n_fixed = len(TEXT_STATISTIC_NAMES) + len(metadata)
    offsets = counts_to_offsets(np.diff(word_offsets) + n_fixed)
    slots = np.empty(offsets[-1], np.int32)
    values = np.ones(offsets[-1], np.float32)
    for i, statistic in enumerate(_compute_text_statistics(texts, words, hashes)):
        slots[offsets[:-1] + i], values[offsets[:-1] + i] = i, statistic
    for i, field_hashes in enumerate(metadata, len(TEXT_STATISTIC_NAMES)):
        slots[offsets[:-1] + i] = (
            len(TEXT_STATISTIC_NAMES) + field_hashes.to_numpy() % num_buckets
        )
    word_positions = concat_ranges(offsets[:-1] + n_fixed, np.diff(word_offsets))
    slots[word_positions] = len(TEXT_STATISTIC_NAMES) + word_buckets
    values[word_positions] = np.sqrt(
        counts / np.diff(words.offsets)[parent_indices(word_offsets)]
    )
    return Features(slots, values, offsets)


def _compute_text_statistics(
    texts: pa.Array, words: Words, hashes: np.ndarray
) -> list[np.ndarray]:
    """Compute the statistics listed in ``TEXT_STATISTIC_NAMES``. All are zero for a text without words."""
    data, offsets = flatten_bytes(texts)
    char_classes = classify_bytes(data)
    n_words = np.maximum(np.diff(words.offsets), 1)
    n_word_bytes = np.maximum(reduce_lists(words.ends - words.starts, words.offsets), 1)
    _, word_counts, distinct_offsets = value_counts_per_list(hashes, words.offsets)
    line_starts = words.line_offsets()
    line_offsets = np.searchsorted(line_starts, words.offsets)

    def distinct_ratio(values: np.ndarray, list_offsets: np.ndarray) -> np.ndarray:
        return np.diff(value_counts_per_list(values, list_offsets)[2]) / np.maximum(
            np.diff(list_offsets), 1
        )

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return reduce_lists(mask, offsets, dtype=np.int32)

    return [
        np.log(n_words),
        np.log(n_word_bytes / n_words),
        np.log(n_words / np.maximum(np.diff(line_offsets), 1)),
        np.diff(distinct_offsets) / n_words,
        reduce_lists(word_counts, distinct_offsets, np.maximum) / n_words,
        distinct_ratio(*hash_shingles(hashes, words.offsets, 2)),
        distinct_ratio(*hash_shingles(hashes, words.offsets, 5)),
        distinct_ratio(
            make_phrase_hasher(hashes)(line_starts[:-1], line_starts[1:]), line_offsets
        ),
        count_bytes(char_classes == LETTER) / n_word_bytes,
        count_bytes((data >= ord("A")) & (data <= ord("Z"))) / n_word_bytes,
        count_bytes(char_classes == NUMBER) / n_word_bytes,
        count_bytes(char_classes == OTHER) / n_word_bytes,
        np.log1p(count_bytes((data == ord(".")) | (data == ord(","))) / n_words),
    ]


class FactorizationMachine(NamedTuple):
    """Fitted parameters. Column 0 of ``table`` holds the linear weights and the other columns the latent factors."""

    bias: np.ndarray
    table: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray

    def standardise(self, features: Features) -> Features:
        positions = features.offsets[:-1, None] + np.arange(len(TEXT_STATISTIC_NAMES))
        values = features.values.astype(float)
        z_scores = _MAX_DEVIATIONS * np.tanh(
            (values[positions] - self.centres) / (self.spreads * _MAX_DEVIATIONS)
        )
        values[positions] = z_scores / np.sqrt(len(TEXT_STATISTIC_NAMES))
        return features._replace(values=values)

    def margins(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds and value-weighted sum of factors. Expects standardized features."""
        terms = self.table[features.slots]
        terms *= features.values[:, None]
        sums = reduce_lists(terms, features.offsets)
        squares = reduce_lists(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), features.offsets
        )
        return (
            self.bias
            + sums[:, 0]
            + 0.5 * (np.square(sums[:, 1:]).sum(axis=1) - squares),
            sums[:, 1:],
        )

    def gradient(
        self, features: Features, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the gradients of the mean log loss for ``bias`` and ``table``. Expects standardized features."""
        margins, factor_sums = self.margins(features)
        errors = (_sigmoid(margins) - labels) / len(labels)
        row_indices = parent_indices(features.offsets)
        weighted_errors = errors[row_indices] * features.values
        slot_sums = [
            np.bincount(features.slots, weighted_errors * term, len(self.table))
            for term in (features.values, 1, *factor_sums.T[:, row_indices])
        ]
        table_grad = np.column_stack(slot_sums[1:])
        table_grad[:, 1:] -= slot_sums[0][:, None] * self.table[:, 1:]
        return errors.sum(), table_grad


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def train_factorization_machine(
    features: Features, labels: np.ndarray, settings: QualitySettings
) -> FactorizationMachine:
    """Minimize the log loss with AdaGrad and return the model from the epoch with the lowest validation loss.

    Every eighth row is held out for validation. With fewer than 80 rows, all are used for both training and validation.
    """
    rng = np.random.default_rng(settings.seed)
    indices = np.arange(len(labels))
    statistics = features.values[
        features.offsets[:-1, None] + np.arange(len(TEXT_STATISTIC_NAMES))
    ].astype(float)
    table = rng.normal(
        0, 0.01, (len(TEXT_STATISTIC_NAMES) + settings.buckets, 1 + settings.rank)
    )
    prior = np.log([(labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)])
    model = FactorizationMachine(
        prior, table, statistics.mean(axis=0), np.maximum(statistics.std(axis=0), 0.01)
    )
    val_indices, train_indices = (
        (indices[::8], indices[indices % 8 > 0])
        if len(labels) >= 80
        else (indices,) * 2
    )

    def iter_batches(row_indices: np.ndarray) -> Iterator[tuple[Features, np.ndarray]]:
        for batch in np.array_split(
            row_indices, min(len(row_indices), max(16, len(row_indices) // _BATCH_ROWS))
        ):
            yield model.standardise(features.take(batch)), labels[batch]

    accumulators = [np.full(1, 1e-4), np.full(table.shape, 1e-4)]
    column_scales = np.array([1.0, *[settings.factor_caution] * settings.rank])
    best_model = model
    best_loss = np.inf
    stalled_epochs = 0
    for _ in range(settings.max_epochs):
        for batch in iter_batches(rng.permutation(train_indices)):
            bias_grad, table_grad = model.gradient(*batch)
            gradients = (
                bias_grad,
                table_grad + settings.penalty * column_scales * table,
            )
            for param, gradient, accumulator, lr_divisor in zip(
                model, gradients, accumulators, (1.0, column_scales)
            ):
                accumulator += np.square(gradient)
                param -= (
                    settings.learning_rate
                    / lr_divisor
                    * gradient
                    / np.sqrt(accumulator)
                )
        loss = sum(
            np.logaddexp(0, (1 - 2 * y) * model.margins(batch)[0]).sum()
            for batch, y in iter_batches(val_indices)
        )
        stalled_epochs = (
            0 if loss < best_loss - _MIN_GAIN * len(val_indices) else stalled_epochs + 1
        )
        if loss < best_loss:
            best_model = FactorizationMachine(*(param.copy() for param in model))
            best_loss = loss
        if stalled_epochs >= _PATIENCE:
            break
    return best_model


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorization machine and the metadata columns it uses in addition to the text."""

    machine: FactorizationMachine
    metadata: Sequence[str]

    def score(self, docs: DataFrame) -> Column:
        """Return the probability of label 1 for each row of ``docs``, including rows with null or empty text."""
        model = self.machine

        def predict_proba(texts: pa.Array, *metadata: pa.Array) -> pa.Array:
            features = extract_features(
                texts, metadata, len(model.table) - len(TEXT_STATISTIC_NAMES)
            )
            return pa.array(_sigmoid(model.margins(model.standardise(features))[0]))

        return map_texts(
            predict_proba, "double", "text", *_metadata_hashes(docs, self.metadata)
        )


def _metadata_hashes(docs: DataFrame, column_names: Sequence[str]) -> list[Column]:
    """Hash each column as a categorical feature. Numbers are binned on a log scale, and null is its own category."""

    def to_category(name: str) -> Column:
        if not isinstance(docs.schema[name].dataType, NumericType):
            return column(name)
        value = column(name).cast("double")
        return F.rint(F.signum(value) * F.log1p(F.abs(value)))

    return [F.xxhash64(F.lit(name), to_category(name)) for name in column_names]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a quality model on documents whose ``quality`` in ``labels`` is 0 or 1, sampled by ``doc_id`` hash.

    Other labels, null labels and null ids are ignored. Ids are deduplicated, keeping the lowest label. If there are
    no labeled documents, the model scores every row as 0.5.
    """
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
    )
    sort_keys = [F.xxhash64("doc_id", F.lit(settings.seed)), F.col("doc_id")]
    sample = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(settings.max_rows)
    )
    hash_cols = [f"field_{i}" for i in range(len(metadata))]
    inputs = docs.select("doc_id", "text", *_metadata_hashes(docs, metadata)).toDF(
        "doc_id", "text", *hash_cols
    )

    def featurize(texts: pa.Array, *hashes: pa.Array) -> pa.Array:
        slots, values, offsets = extract_features(texts, hashes, settings.buckets)
        return struct_array(
            slots=list_array(slots, offsets), values=list_array(values, offsets)
        )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            examples = pa.concat_batches(batches)
            (slots, offsets), (values, _) = flatten_lists(
                examples["slots"]
            ), flatten_lists(examples["values"])
            model = train_factorization_machine(
                Features(slots, values, offsets), examples["label"].to_numpy(), settings
            )
            yield pa.record_batch({"parameters": [param.tobytes() for param in model]})

    with staging(docs.sparkSession) as stage:
        # The sample has at most `max_rows` ids, which bounds the size of the broadcast and of the training task.
        features = map_texts(featurize, _FEATURES_SCHEMA, "text", *hash_cols).alias(
            "features"
        )
        examples = inputs.join(F.broadcast(stage(sample)), "doc_id").select(
            "doc_id", "label", features
        )
        examples = examples.groupBy("doc_id", "label").agg(
            F.min("features").alias("features")
        )
        ordered = (
            examples.repartition(1)
            .sortWithinPartitions(*sort_keys)
            .select("label", "features.*")
        )
        params = [
            np.frombuffer(row.parameters)
            for row in ordered.mapInArrow(train, "parameters BINARY").collect()
        ]
    shape = (len(TEXT_STATISTIC_NAMES) + settings.buckets, 1 + settings.rank)
    bias, table, means, stds = params or [
        np.zeros(1),
        np.zeros(shape),
        np.zeros(1),
        np.ones(1),
    ]
    return QualityModel(
        FactorizationMachine(bias, table.reshape(shape), means, stds), tuple(metadata)
    )


def classify_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= 0.5``, otherwise 0) for each row.

    Null text is scored as an empty string, and null metadata is its own category. Duplicate rows and rows with a null
    id are preserved. Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    scored = docs.select("doc_id", model.score(docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
