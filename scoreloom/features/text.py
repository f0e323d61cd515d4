"""Free-text features. A token is a lowercased, maximal sequence of Unicode letters and decimal digits.

A document is a row with at least one token. No stop-word removal, stemming or other token filtering is applied.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.features.folds import DEFAULT_FOLDS, FOLD, fold_index, training_rows
from scoreloom.features.steps import Step
from scoreloom.functions import sql
from scoreloom.operators.batches import to_list_array
from scoreloom.operators.lookup import (
    MAX_BROADCAST_BYTES,
    is_within_size_limit,
    join_lookup_table,
)
from scoreloom.operators.sparse_logistic import fit_out_of_fold
from scoreloom.runtime.workspace import materialize, staging


def _tokenize_sql(column: str) -> str:
    pattern = sql.text(r"[\p{L}\p{Nd}]+")
    return f"regexp_extract_all(lower({sql.quote(column)}), {pattern}, 0)"


def _space_joined_tokens(column: str) -> Column:
    """Join a column's tokens with spaces. A string converts to Arrow much faster than an array of strings."""
    return F.array_join(F.expr(_tokenize_sql(column)), " ")


def _extract_batch_terms(
    joined_tokens: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's sorted vocabulary and its document-term matrix in coordinate (COO) format.

    The matrix is returned as row indices, token indices and L2-normalised term frequencies. Each document's terms are
    sorted by token, so their sum doesn't depend on the rest of the batch.
    """
    token_lists = pc.split_pattern(
        pc.if_else(pc.equal(joined_tokens, ""), None, joined_tokens), " "
    )
    all_tokens = token_lists.flatten()
    tokens = all_tokens.unique().sort()
    flat_idx = (
        token_lists.value_parent_indices().to_numpy() * len(tokens)
        + pc.index_in(all_tokens, tokens).to_numpy()
    )
    flat_idx, tf = np.unique(flat_idx, return_counts=True)
    row_idx, token_idx = np.divmod(flat_idx, len(tokens))
    return (
        tokens.to_numpy(zero_copy_only=False),
        row_idx,
        token_idx,
        tf / np.sqrt(np.bincount(row_idx, tf * tf))[row_idx],
    )


def _count_tokens(
    df: DataFrame,
    keep_columns: Sequence[str],
    column: str,
    mark_documents: bool = False,
) -> DataFrame:
    """Return one row per document and distinct ``token``, with its count ``tf`` and L2-normalised count ``share``.

    Tokens are counted within each row to avoid a shuffle. ``mark_documents`` adds one empty sentinel token to each
    document, so that grouping by token also yields the document count.
    """
    tokens = f"sort_array({_tokenize_sql(column)})"
    run_ends = "filter(transform(_tokens, (token, i) -> i + 1), n -> NOT _tokens[n - 1] <=> get(_tokens, n))"
    runs = """transform(_ends, (n, i) ->
        struct(_tokens[n - 1] AS token, bigint(n - zeroifnull(get(_ends, i - 1))) AS tf))"""
    runs_with_sentinel = (
        "if(size(_runs) > 0, array_append(_runs, struct('' AS token, 1L AS tf)), NULL)"
    )
    quoted_columns = [*map(sql.quote, keep_columns)]
    return (
        df.where(sql.column(column).isNotNull())
        .selectExpr(*quoted_columns, f"{tokens} AS _tokens")
        .selectExpr("*", f"{run_ends} AS _ends")
        .selectExpr(*quoted_columns, sql.pushdown_barrier({"_runs": runs}))
        .selectExpr(
            "*",
            "sqrt(aggregate(_runs, 0L, (total, run) -> total + run.tf * run.tf)) AS _norm",
        )
        .selectExpr(
            *quoted_columns,
            "_norm",
            f"inline({runs_with_sentinel if mark_documents else '_runs'})",
        )
        .selectExpr(*quoted_columns, "token", "tf", "tf / _norm AS share")
    )


def _idf_sql(num_documents: int, doc_freq: str) -> str:
    return f"ln({sql.double(num_documents + 1)} / ({doc_freq} + 1))"


def compute_tfidf(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the columns ``tf``, ``df`` and ``tfidf`` for each document and distinct token.

    ``tfidf`` is tf * ln((N + 1) / (df + 1)), where N is the document count and df is the document frequency.
    """
    tokens_df = _count_tokens(df, [], column, mark_documents=True)
    doc_freq_df = materialize(tokens_df.groupBy("token").agg(F.count("*").alias("df")))
    num_documents = sum(row.df for row in doc_freq_df.where("token = ''").collect())
    counts_df = join_lookup_table(
        _count_tokens(df, keys, column).drop("share"), doc_freq_df, ["token"]
    )
    return counts_df.selectExpr("*", f"tf * {_idf_sql(num_documents, 'df')} AS tfidf")


def _compute_document_frequencies(documents_df: DataFrame) -> DataFrame:
    """Return each ``token`` with its document frequency ``df``. The empty token holds the total document count."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (tokens, row_idx, token_idx, _), counts = (
                _extract_batch_terms(batch["spaced"]),
                batch["count"].to_numpy(),
            )
            doc_freq = np.append(
                counts.sum(), np.bincount(token_idx, counts[row_idx])
            ).astype(np.int64)
            yield pa.record_batch({"token": ["", *tokens], "df": doc_freq})

    return (
        documents_df.mapInArrow(count_batches, "token STRING, df BIGINT")
        .groupBy("token")
        .agg(F.sum("df").alias("df"))
    )


def _vectorize_documents(
    documents_df: DataFrame, vocabulary: pd.Index, idf: np.ndarray
) -> DataFrame:
    """Convert documents to sparse TF-IDF vectors, with the intercept at index 0 followed by the vocabulary."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, row_idx, token_idx, norm_tf = _extract_batch_terms(batch["spaced"])
            vocab_idx, offsets = vocabulary.get_indexer(tokens)[
                token_idx
            ], np.searchsorted(row_idx, np.arange(len(batch) + 1))
            entries = np.insert(vocab_idx + 1, offsets[:-1], 0), np.insert(
                norm_tf * idf[vocab_idx], offsets[:-1], 1.0
            )
            indices, values = (
                pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), array)
                for array in entries
            )
            yield batch.drop_columns("spaced").append_column(
                "places", indices
            ).append_column("values", values)

    schema = f"{FOLD} INT, label DOUBLE, count BIGINT, places ARRAY<BIGINT>, values ARRAY<DOUBLE>"
    return documents_df.mapInArrow(vectorize_batches, schema)


@dataclass(frozen=True)
class TextScore(Step):
    """Adds the out-of-fold probability from a logistic regression on TF-IDF features, or null for text with no tokens.

    Each feature is a token's L2-normalised count times its inverse document frequency. ``table`` stores each token's
    ``weights`` and ``intercepts`` stores the bias terms. Both have one entry per held-out fold, followed by one for
    the model fitted on all folds.
    """

    column: str
    output: str
    table: DataFrame
    intercepts: Sequence[float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str,
        is_positive: Column,
        output: str,
        l2: float = 10.0,
        folds: int = DEFAULT_FOLDS,
    ) -> "TextScore":
        """Minimise total log loss plus ``l2`` times the squared weights, over the full vocabulary, until convergence.

        Documents stay distributed. Only the vocabulary and model weights are held on the driver.
        """
        spark = df.sparkSession
        label = is_positive.cast("double").alias("label")
        with staging(spark) as stage:
            texts_df = training_rows(df).select(
                F.col(FOLD).cast("int"), label, sql.column(column).alias("text")
            )
            texts_df = (
                texts_df.dropna()
                .groupBy(FOLD, "label", "text")
                .count()
                .sortWithinPartitions("text", FOLD, "label")
            )
            documents_df = stage(
                texts_df.select(
                    FOLD, "label", "count", _space_joined_tokens("text").alias("spaced")
                )
            )
            documents_df = documents_df.where("spaced != ''")
            tokens, doc_freq = (
                _compute_document_frequencies(documents_df)
                .toArrow()
                .sort_by("token")
                .columns
            )
            # The empty token, which holds the total document count, sorts first.
            tokens, idf = tokens[1:], np.log(
                (doc_freq.to_numpy()[:1] + 1) / (doc_freq.to_numpy()[1:] + 1)
            )
            vectors_df = _vectorize_documents(
                documents_df, pd.Index(tokens.to_numpy(), dtype=object), idf
            )
            weights = fit_out_of_fold(vectors_df, len(tokens) + 1, folds, l2)
        weights_table = pa.table(
            {"token": tokens, "weights": to_list_array((weights[:, 1:] * idf).T)}
        )
        return cls(
            column,
            output,
            materialize(spark.createDataFrame(weights_table)),
            weights[:, 0].tolist(),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Score the text column without a shuffle, unless the weights table is too large to broadcast.

        The fallback for large tables requires an aggregation, so apply it per micro-batch when streaming.
        """
        if not is_within_size_limit(self.table, MAX_BROADCAST_BYTES):
            return self._apply_by_joins(df)
        weights_table = self.table.toArrow()
        vocabulary = pd.Index(weights_table["token"].to_numpy(), dtype=object)
        # Out-of-vocabulary tokens get index -1, which selects the appended row of zeros.
        weights = np.append(
            pc.list_flatten(weights_table["weights"]), np.zeros(len(self.intercepts))
        )
        weights = weights.reshape(len(vocabulary) + 1, -1)

        @F.arrow_udf("double")
        def weighted_sum(joined_tokens: pa.Array, model_indices: pa.Array) -> pa.Array:
            tokens, row_idx, token_idx, norm_tf = _extract_batch_terms(joined_tokens)
            terms = (
                norm_tf
                * weights[
                    vocabulary.get_indexer(tokens)[token_idx],
                    model_indices.to_numpy()[row_idx],
                ]
            )
            is_empty = np.bincount(row_idx, minlength=len(joined_tokens)) == 0
            return pa.array(
                np.bincount(row_idx, terms, len(joined_tokens)),
                pa.float64(),
                mask=is_empty,
            )

        model_idx = fold_index(df, len(self.intercepts) - 1)
        intercept = F.expr(sql.array(map(sql.double, self.intercepts)))[model_idx]
        margin = intercept + weighted_sum(_space_joined_tokens(self.column), model_idx)
        return df.withColumn(self.output, 1 / (1 + F.exp(-margin)))

    def _apply_by_joins(self, df: DataFrame) -> DataFrame:
        """Score each distinct text once per fold and join the scores back to the input."""
        join_keys = {
            "_text": F.md5(sql.column(self.column)),
            "_slot": fold_index(df, len(self.intercepts) - 1),
        }
        keyed_df = df.withColumns(join_keys)
        texts_df = keyed_df.select(*join_keys, sql.column(self.column)).distinct()
        terms_df = join_lookup_table(
            _count_tokens(texts_df, list(join_keys), self.column), self.table, ["token"]
        )
        margin = f"{sql.array(map(sql.double, self.intercepts))}[_slot] + zeroifnull(sum(share * weights[_slot]))"
        scores_df = terms_df.groupBy(*join_keys).agg(
            F.expr(f"1 / (1 + exp(-({margin})))").alias(self.output)
        )
        return join_lookup_table(
            keyed_df, materialize(scores_df), list(join_keys)
        ).drop(*join_keys)
