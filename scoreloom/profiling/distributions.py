"""Histograms and correlations of numeric columns. Missing values are excluded."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions import sql
from scoreloom.operators.batches import to_numpy
from scoreloom.operators.stacking import unpivot_numeric_columns


def compute_histograms(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = 20,
    distinct_on: Sequence[str] = (),
) -> DataFrame:
    """Compute an equal-width histogram between each column's minimum and maximum.

    Returns ``bin``, ``bin_low``, ``bin_high`` and ``n`` for every bin, including empty ones. Rows are deduplicated
    on ``distinct_on``, if given, before counting. A column with no values produces no rows.
    """
    min_max_rows = (
        unpivot_numeric_columns(df, columns)
        .groupBy("column_index")
        .agg(F.min("value"), F.max("value"))
        .collect()
    )
    ranges = {
        index: (low, high - low) for index, low, high in min_max_rows if low is not None
    }
    low, width = (
        f"{sql.array(sql.double(ranges.get(index, (None, None))[part]) for index in range(len(columns)))}[column_index]"
        for part in (0, 1)
    )
    bin_expr = f"int(least(zeroifnull(floor(try_divide({bins} * (value - {low}), {width}))), {bins - 1}))"
    values_df = unpivot_numeric_columns(
        df.dropDuplicates(list(distinct_on)) if distinct_on else df, columns
    )
    counts_df = (
        values_df.where("value IS NOT NULL")
        .groupBy("column_index", F.expr(bin_expr).alias("own_bin"))
        .count()
    )
    count_maps_df = counts_df.groupBy("column_index").agg(
        F.expr("map_from_entries(collect_list((own_bin, count))) AS counts")
    )
    return count_maps_df.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin"
    ).selectExpr(
        f"{sql.array(map(sql.text, columns))}[column_index] AS column_name",
        "bin",
        f"{low} + bin * {width} / {bins} AS bin_low",
        f"{low} + (bin + 1) * {width} / {bins} AS bin_high",
        "zeroifnull(counts[bin]) AS n",
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count and Pearson correlation for each column pair, using rows where both values are present.

    The correlation is null if either column is constant over those rows. In a single pass, each task computes
    pairwise centred moments using matrix products, and the results are merged with the parallel variance formula.
    """
    schema = """a BIGINT, b BIGINT, n DOUBLE, cross DOUBLE,
                shift_a DOUBLE, offset_a DOUBLE, squares_a DOUBLE, min_a DOUBLE, max_a DOUBLE,
                shift_b DOUBLE, offset_b DOUBLE, squares_b DOUBLE, min_b DOUBLE, max_b DOUBLE"""
    moments_df = df.select(
        *(sql.column(name).cast("double") for name in columns)
    ).mapInArrow(
        lambda batches: _compute_pairwise_moments(batches, len(columns)), schema
    )
    # A task's mean is its shift plus its offset. Express it relative to a common shift to preserve precision.
    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")
    means = {
        f"mean_{side}": F.col(f"shift_{side}")
        - F.min(f"shift_{side}").over(pair_window)
        + F.col(f"offset_{side}")
        for side in "ab"
    }
    mean_deltas = {
        f"gap_{name[-1]}": F.col(name)
        - F.try_divide(
            F.sum(n * F.col(name)).over(pair_window), F.sum(n).over(pair_window)
        )
        for name in means
    }
    denominator = "sqrt(sum(squares_a + n * gap_a * gap_a)) * sqrt(sum(squares_b + n * gap_b * gap_b))"
    pearson = f"greatest(-1D, least(1D, try_divide(sum(cross + n * gap_a * gap_b), {denominator})))"
    has_variance = "min(min_a) < max(max_a) AND min(min_b) < max(max_b)"
    last_index = len(columns) - 1
    pairs_df = df.sparkSession.range(last_index, numPartitions=1).selectExpr(
        "id AS a", f"explode(sequence(id + 1, {last_index})) AS b"
    )
    column_names = F.lit(list(columns))
    return (
        moments_df.where("n > 0")
        .unionByName(pairs_df, allowMissingColumns=True)
        .withColumns(means)
        .withColumns(mean_deltas)
        .groupBy("a", "b")
        .agg(
            F.expr("bigint(zeroifnull(sum(n))) AS n"),
            F.expr(f"if({has_variance}, {pearson}, NULL) AS correlation"),
        )
        .select(
            column_names[F.col("a")].alias("column_a"),
            column_names[F.col("b")].alias("column_b"),
            "n",
            "correlation",
        )
    )


def _compute_pairwise_moments(
    batches: Iterator[pa.RecordBatch], num_columns: int
) -> Iterator[pa.RecordBatch]:
    """Compute the centred moments of each column pair within one partition.

    Entry (i, j) of each matrix describes column i over the rows where column j is also present.
    """
    n, sums, sum_squares, cross_products = np.zeros((4, num_columns, num_columns))
    min_values = np.full((num_columns, num_columns), np.inf)
    max_values = np.full((num_columns, num_columns), -np.inf)
    shift = np.full(num_columns, np.nan)
    for batch in batches:
        x = np.array(to_numpy(batch.columns))
        is_finite = np.isfinite(x)
        # Shift each column by the median of its first observed values to limit floating-point cancellation.
        for column in np.flatnonzero(np.isnan(shift) & is_finite.any(axis=1)):
            shift[column] = np.median(x[column, is_finite[column]])
        centred = np.where(is_finite, x - shift[:, None], 0.0)
        mask = is_finite.astype(float)
        n += mask @ mask.T
        sums += centred @ mask.T
        sum_squares += np.square(centred) @ mask.T
        cross_products += centred @ centred.T
        for column in range(num_columns):
            both_finite = is_finite & is_finite[column]
            min_values[:, column] = np.minimum(
                min_values[:, column], x.min(axis=1, where=both_finite, initial=np.inf)
            )
            max_values[:, column] = np.maximum(
                max_values[:, column], x.max(axis=1, where=both_finite, initial=-np.inf)
            )

    offsets = sums / np.maximum(n, 1)
    column_stats = {
        "shift": np.outer(shift, np.ones(num_columns)),
        "offset": offsets,
        "squares": sum_squares - sums * offsets,
        "min": min_values,
        "max": max_values,
    }
    a, b = np.triu_indices(num_columns, 1)
    yield pa.record_batch(
        {
            "a": a,
            "b": b,
            "n": n[a, b],
            "cross": (cross_products - sums * offsets.T)[a, b],
            **{f"{name}_a": matrix[a, b] for name, matrix in column_stats.items()},
            **{f"{name}_b": matrix[b, a] for name, matrix in column_stats.items()},
        }
    )
