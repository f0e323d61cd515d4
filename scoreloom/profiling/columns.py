"""Column-level profiling statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions import sql, values
from scoreloom.operators.quantiles import quantiles, value_counts
from scoreloom.operators.stacking import (
    unpivot_numeric_columns,
    unpivot_text_columns,
    summarise_numeric_columns,
    add_placeholder_rows,
)

_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
_PERCENTILES = {"q01": 0.01, "q50": 0.5, "q99": 0.99}
# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count missing, integer, fractional and other values in each string column and infer its narrowest type."""
    parsed_df = unpivot_text_columns(df, columns).selectExpr(
        "*", f"{values.parse_number('value')} AS number"
    )
    kind_expr = f"""CASE WHEN {values.cast_to_input_type("number", "Int64", "value")} IS NOT NULL THEN 'whole'
                    WHEN {values.finite_or_null("number")} IS NOT NULL THEN 'fraction'
                    WHEN {values.is_missing_text("value")} THEN 'missing'
                    ELSE 'text' END"""
    counts_df = parsed_df.groupBy(
        "column_name", F.expr(kind_expr).alias("kind")
    ).count()
    agg_exprs = (
        F.expr(f"sum(if(kind = '{name}', count, 0)) AS n_{name}")
        for name in ("missing", "whole", "fraction", "text")
    )
    type_expr = "if(n_text > 0 OR n_whole + n_fraction = 0, 'string', if(n_fraction > 0, 'double', 'bigint'))"
    summary_df = (
        add_placeholder_rows(counts_df, columns).groupBy("column_name").agg(*agg_exprs)
    )
    return summary_df.withColumn("inferred_type", F.expr(type_expr))


def profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact counts, range, mean, sample standard deviation and interpolated quartiles per numeric column."""
    counts_df = value_counts(
        unpivot_numeric_columns(df, columns), F.col("value"), ["column_name"]
    )
    non_null_count = "sum(if(value IS NULL, 0, count))"
    # Centre on the median to avoid catastrophic cancellation: it is always within one standard deviation of the mean.
    sum_dev = "sum(count * (value - q50))"
    sum_sq_dev = "sum(count * (value - q50) * (value - q50))"
    agg_exprs = [
        "zeroifnull(sum(count) FILTER (WHERE value IS NULL)) AS n_missing",
        f"{non_null_count} AS n",
        "count(value) AS n_distinct",
        "min(value) AS min_value",
        "max(value) AS max_value",
        f"max(q50) + try_divide({sum_dev}, {non_null_count}) AS mean",
        f"sqrt(try_divide({sum_sq_dev} - try_divide({sum_dev} * {sum_dev}, {non_null_count}), {non_null_count} - 1)) AS stddev",
        *(f"max({name}) AS {name}" for name in _QUARTILES),
    ]
    quartiles_df = quantiles(counts_df, _QUARTILES, ["column_name"])
    joined_df = add_placeholder_rows(
        counts_df.join(F.broadcast(quartiles_df), "column_name", "left"), columns
    )
    return joined_df.groupBy("column_name").agg(*map(F.expr, agg_exprs))


def approximate_profile(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Compute exact counts plus approximate distinct counts and percentiles per numeric column.

    Only the sketches are shuffled.
    """
    percentages = sql.array(map(sql.double, _PERCENTILES.values()))
    sketch_exprs = [
        "count_if(value IS NULL) AS n_missing",
        "count(value) AS n",
        f"hll_sketch_estimate(hll_sketch_agg(nvl2(value, xxhash64(value + 0D), NULL), {_SKETCH_BITS})) AS n_distinct",
        f"percentile_approx(value, {percentages}, {round(1 / rank_error)}) AS percentiles",
    ]
    summary_df = summarise_numeric_columns(df, columns, sketch_exprs)
    agg_exprs = [
        *(
            f"zeroifnull(max({name})) AS {name}"
            for name in ("n_missing", "n", "n_distinct")
        ),
        *(
            f"max(percentiles[{index}]) AS {name}"
            for index, name in enumerate(_PERCENTILES)
        ),
    ]
    return (
        add_placeholder_rows(summary_df, columns)
        .groupBy("column_name")
        .agg(*map(F.expr, agg_exprs))
    )


def compute_top_levels(
    df: DataFrame, columns: Sequence[str], top: int = 20
) -> DataFrame:
    """Return each column's most frequent non-null values, with their share and the column's distinct count.

    Ties are broken by string order.
    """
    counts_df = (
        unpivot_text_columns(df, columns)
        .where("value IS NOT NULL")
        .groupBy("column_name", "value")
        .count()
    )
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("count").alias("total"), F.count("*").alias("n_levels")
    )
    # Spark applies the rank limit in each task before the shuffle, so no task receives all of a column's levels.
    rank = F.row_number().over(
        Window.partitionBy("column_name").orderBy(F.desc("count"), "value")
    )
    top_levels_df = counts_df.withColumn("place", rank).where(F.col("place") <= top)
    return top_levels_df.join(F.broadcast(totals_df), "column_name").selectExpr(
        "column_name",
        "place",
        "value AS level_text",
        "count AS n",
        "count / total AS share",
        "n_levels",
    )
