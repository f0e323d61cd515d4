"""Bin numeric columns into categories for use with the categorical encoders."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.features.encoders import SMOOTHING
from scoreloom.features.folds import DEFAULT_FOLDS, FOLD, fold_index, training_rows
from scoreloom.features.steps import Step
from scoreloom.functions import sql, values
from scoreloom.operators.quantiles import compute_quantile_boundaries
from scoreloom.operators.stacking import unpivot_numeric_columns

MAX_MONOTONIC_BINS = 100_000


def fixed_width_bin(column: str, width: float) -> Column:
    """Return floor(value / width), or null if the value is missing."""
    return F.expr(values.floor(f"({values.reading(column)} / {sql.double(width)})"))


@dataclass(frozen=True)
class QuantileBins(Step):
    """Bins a value by the number of exact training quantiles strictly below it. Missing values map to -1."""

    column: str
    output: str
    cuts: Sequence[float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, column: str, output: str, num_bins: int = 10
    ) -> "QuantileBins":
        return cls(
            column,
            output,
            compute_quantile_boundaries(train_df, [column], num_bins)[column],
        )

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.output, F.expr(_bin_index(self.column, self.cuts)))


def _bin_index(column: str, cuts: Sequence[float]) -> str:
    index = sql.search_intervals(
        sql.quote(column), [*map(sql.double, cuts)], [*map(str, range(len(cuts) + 1))]
    )
    return f"if({values.reading(column)} IS NULL, -1, {index})"


@dataclass(frozen=True)
class EncodedBins(Step):
    """Encodes each quantile bin as its smoothed out-of-fold target mean. Missing values get a separate bin.

    There are few bins, so the encodings are inlined to avoid a join. ``codes`` holds the out-of-fold encodings for
    each fold, followed by those for the full training set.
    """

    column: str
    output: str
    cuts: Sequence[float]
    codes: Sequence[Sequence[float]]

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        outputs: Mapping[str, str],
        target: Column,
        num_bins: int = 10,
        num_folds: int = DEFAULT_FOLDS,
    ) -> list["EncodedBins"]:
        """Fit an encoder for each numeric column in ``outputs``, using two scans and approximate quantiles."""
        if not outputs:
            return []
        df = training_rows(df)
        quantiles = F.array_distinct(
            F.percentile_approx(
                "value", [i / num_bins for i in range(1, num_bins)], 1000
            )
        )
        quantiles_by_column = dict(
            unpivot_numeric_columns(df, list(outputs))
            .groupBy("column_name")
            .agg(quantiles)
            .collect()
        )
        cuts = {name: quantiles_by_column.get(name) or [] for name in outputs}
        bin_indices = F.expr(
            sql.split_codegen_methods(
                sql.array(
                    _bin_index(name, column_cuts) for name, column_cuts in cuts.items()
                )
            )
        )
        grouped = df.select(
            FOLD, target.alias("target"), F.posexplode(bin_indices)
        ).groupBy("pos", FOLD, "col")
        sums = np.zeros((len(outputs), num_folds + 1, num_bins + 1, 2))
        for column_index, fold, bin_index, *stats in grouped.agg(
            F.count("target"), F.zeroifnull(F.sum("target"))
        ).collect():
            sums[column_index, fold, bin_index + 1] = stats
        counts, totals = np.moveaxis(sums.sum(axis=1, keepdims=True) - sums, -1, 0)
        priors = totals.sum(axis=2, keepdims=True) / np.maximum(
            counts.sum(axis=2, keepdims=True), 1
        )
        codes = (totals + SMOOTHING * priors) / (counts + SMOOTHING)
        return [
            cls(name, output, cuts[name], column_codes)
            for (name, output), column_codes in zip(outputs.items(), codes.tolist())
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        codes = F.expr(
            sql.array(
                sql.array(map(sql.double, fold_codes)) for fold_codes in self.codes
            )
        )
        fold_codes = F.get(codes, fold_index(df, len(self.codes) - 1))
        return df.withColumn(
            self.output,
            F.get(fold_codes, F.expr(_bin_index(self.column, self.cuts)) + 1),
        )


class Bin(NamedTuple):
    start: float
    rows: int
    positives: int


def pool_adjacent_violators(bins: Iterable[tuple[float, int, int]]) -> list[Bin]:
    """Merge adjacent bins until the positive rate is strictly increasing (pool adjacent violators algorithm)."""
    pooled: list[Bin] = []
    for start, row_count, positives in bins:
        while (
            pooled and pooled[-1].positives * row_count >= positives * pooled[-1].rows
        ):
            previous = pooled.pop()
            start = previous.start
            row_count = previous.rows + row_count
            positives = previous.positives + positives
        pooled.append(Bin(start, row_count, positives))
    return pooled


def _pool_partition_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if pooled := pool_adjacent_violators(
        chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    ):
        yield pa.RecordBatch.from_pylist(
            [pooled_bin._asdict() for pooled_bin in pooled]
        )


@dataclass(frozen=True)
class MonotonicBins(Step):
    """Maps a value to its bin's lower bound, using bins with a strictly increasing positive rate.

    Lower bounds are inclusive, and values below the lowest bound fall in the first bin. Missing values map to null.
    """

    column: str
    output: str
    starts: Sequence[float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        column: str,
        is_positive: Column,
        output: str,
        width: float = 1.0,
    ) -> "MonotonicBins":
        """Fit by merging fixed-width bins. Merge order doesn't matter, so each partition pools its own range first."""
        counts_df = (
            train_df.where(is_positive.isNotNull())
            .groupBy((fixed_width_bin(column, width) * width).alias("start"))
            .agg(F.count("*").alias("rows"), F.count_if(is_positive).alias("positives"))
            .where("start IS NOT NULL")
        )
        partition_bins_df = counts_df.orderBy("start").mapInArrow(
            _pool_partition_bins, "start DOUBLE, rows BIGINT, positives BIGINT"
        )
        if (
            len(bins := partition_bins_df.take(MAX_MONOTONIC_BINS + 1))
            > MAX_MONOTONIC_BINS
        ):
            raise ValueError(
                f"over {MAX_MONOTONIC_BINS} bins of {column!r} remain; start from wider ones"
            )
        return cls(
            column,
            output,
            [pooled_bin.start for pooled_bin in pool_adjacent_violators(sorted(bins))],
        )

    def apply(self, df: DataFrame) -> DataFrame:
        starts = [*map(sql.double, self.starts or [float("-inf")])]
        start_expr = f"if(_value IS NULL, NULL, {sql.search_intervals('_value', starts[1:], starts, '<')})"
        values_df = df.withColumn("_value", F.expr(values.reading(self.column)))
        return values_df.withColumn(self.output, F.expr(start_expr)).drop("_value")
