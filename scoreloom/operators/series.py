"""Lookback windows over time series, where a single series may be too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scoreloom.functions import sql
from scoreloom.operators.ranges import RANGE, Ranges


@dataclass(frozen=True)
class Series:
    """The key columns that identify a series and the sort columns, time first, that order its rows without ties."""

    keys: Sequence[str]
    order: Sequence[str]


def with_lookback_columns(
    df: DataFrame,
    series: Series,
    max_lag: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that read at most ``max_lag`` preceding rows of the same series.

    ``build_columns`` receives a window in series order. Long series are range-partitioned, and the last rows of each
    range are copied into the next as overlap. Identical rows are treated as duplicate deliveries and deduplicated.
    Rows with a null time cannot be ordered and are dropped.
    """
    key_cols = [*map(sql.column, series.keys)]
    order_cols = [*map(sql.column, series.order)]
    timestamped_df = df.where(order_cols[0].isNotNull())
    ranges = Ranges.of(timestamped_df, [*series.keys, *series.order], min_keys=max_lag)
    partitioned_df = ranges.assign(timestamped_df.distinct())

    descending_window = Window.partitionBy(RANGE).orderBy(
        *(column.desc() for column in order_cols)
    )
    overlap_df = (
        partitioned_df.where(ranges.continues(len(key_cols)))
        .withColumn("_age", F.row_number().over(descending_window))
        .where(F.col("_age") <= max_lag)
        .withColumn(RANGE, F.col(RANGE) + 1)
    )
    series_window = Window.partitionBy(RANGE, *key_cols).orderBy(*order_cols)
    return (
        partitioned_df.unionByName(overlap_df, allowMissingColumns=True)
        .withColumns(dict(build_columns(series_window)))
        .where("_age IS NULL")
        .drop(RANGE, "_age")
    )
