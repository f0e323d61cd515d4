"""Exact quantiles for groups of any size. Spark's built-in exact percentile buffers a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import sql
from scoreloom.operators.ordering import with_running_totals
from scoreloom.operators.stacking import unpivot_numeric_columns
from scoreloom.runtime.workspace import materialize


def value_counts(df: DataFrame, value: Column, by: Sequence[str] = ()) -> DataFrame:
    """Return a materialized table of each group's distinct values, including null, with their ``count``."""
    return materialize(df.groupBy(*map(sql.column, by), value.alias("value")).count())


def _with_cumulative_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return with_running_totals(
        counts_df.where("value IS NOT NULL"), ["value"], {"rank": "count"}, by
    )


def _value_at_rank(rank: str) -> str:
    """Build a SQL aggregate over cumulative counts that returns the value at the given one-based rank."""
    return f"min(if(rank_so_far >= {rank}, value, NULL))"


def quantiles(
    counts_df: DataFrame, probabilities: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute one quantile column per named probability from the output of :func:`value_counts`.

    Quantile q is the linearly interpolated value at position q * (n - 1).
    """
    quantile_exprs = []
    for name, probability in probabilities.items():
        position = f"({sql.double(probability)} * (rank_total - 1))"
        low = _value_at_rank(f"floor({position}) + 1")
        high = _value_at_rank(f"ceil({position}) + 1")
        quantile_exprs.append(
            F.expr(f"{low} + max({position} % 1) * ({high} - {low})").alias(name)
        )
    return (
        _with_cumulative_counts(counts_df, by)
        .groupBy(*map(sql.column, by))
        .agg(*quantile_exprs)
    )


def compute_quantile_boundaries(
    df: DataFrame, columns: Sequence[str], parts: int
) -> dict[str, list[float]]:
    """Return each column's values at ranks ceil(k * n / parts), for k = 1 to parts - 1.

    A column with no values maps to an empty list.
    """
    counts_df = value_counts(
        unpivot_numeric_columns(df, columns), F.col("value"), ["column_name"]
    )
    boundaries_expr = sql.array(
        _value_at_rank(f"({k} * rank_total + {parts - 1}) DIV {parts}")
        for k in range(1, parts)
    )
    boundaries = dict(
        _with_cumulative_counts(counts_df, ["column_name"])
        .groupBy("column_name")
        .agg(F.expr(boundaries_expr))
        .collect()
    )
    return {name: boundaries.get(name, []) for name in columns}
