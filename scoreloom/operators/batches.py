"""Helpers for applying NumPy functions to DataFrame columns, one Arrow batch at a time."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_numpy(columns: Sequence[pa.Array]) -> list[np.ndarray]:
    """Convert Arrow columns to NumPy arrays. Numeric nulls become NaN."""
    return [column.to_numpy(zero_copy_only=False) for column in columns]


def to_list_array(
    matrix: np.ndarray, valid_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array.

    If ``valid_mask`` is given, the rows fill its true positions and all other positions are null.
    """
    valid_mask = np.ones(len(matrix), bool) if valid_mask is None else valid_mask
    offsets = np.append(0, np.cumsum(valid_mask)) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~valid_mask))


def map_to_arrays(
    batch_fn: Callable[[list[np.ndarray]], np.ndarray], columns: Sequence[Column | str]
) -> Column:
    """Apply ``batch_fn`` to each batch of ``columns`` and return the resulting matrix rows as an array column."""

    @F.arrow_udf("array<double>")
    def evaluate(*batch: pa.Array) -> pa.Array:
        return to_list_array(batch_fn(to_numpy(batch)))

    return evaluate(*columns)


def sum_over_batches(
    df: DataFrame, statistic_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``statistic_fn`` computes for each batch of numeric rows.

    Each partition produces a partial sum that Spark then aggregates, so only the final vector is collected.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += statistic_fn(np.array(to_numpy(batch.columns), dtype=float).T)
        yield pa.record_batch({"slot": np.arange(size), "value": total})

    sums = dict(
        df.mapInArrow(sum_partition, "slot BIGINT, value DOUBLE")
        .groupBy("slot")
        .sum("value")
        .collect()
    )
    return np.array([sums.get(index, 0.0) for index in range(size)])
