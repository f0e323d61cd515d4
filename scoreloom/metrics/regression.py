"""Regression metrics. Rows with a null actual or predicted value are ignored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import sql
from scoreloom.operators.quantiles import quantiles
from scoreloom.runtime.workspace import materialize

_ABSOLUTE_PERCENTAGE_ERROR = "100 * abs(try_divide(y - p, y))"


def _select_valid_pairs(
    rows: DataFrame, actual: Column, predicted: Column, by: Sequence[str]
) -> DataFrame:
    pairs = rows.select(
        *map(sql.column, by), actual.cast("double").alias("y"), predicted.alias("p")
    )
    return pairs.where("y IS NOT NULL AND p IS NOT NULL")


def errors(
    rows: DataFrame, actual: Column, predicted: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mse``, ``rmse``, ``r2``, ``mae`` and ``rmsle``.

    ``r2`` is null for a constant target, and ``rmsle`` is null if any actual or predicted value is negative.
    """
    mse = "avg((y - p) * (y - p))"
    metrics = [
        "count(*) AS n",
        f"{mse} AS mse",
        f"sqrt({mse}) AS rmse",
        f"if(min(y) < max(y), 1 - try_divide({mse}, var_pop(y)), NULL) AS r2",
        "avg(abs(y - p)) AS mae",
        "if(min(least(y, p)) >= 0, sqrt(avg(pow(log1p(y) - log1p(p), 2))), NULL) AS rmsle",
    ]
    return (
        _select_valid_pairs(rows, actual, predicted, by)
        .groupBy(*map(sql.column, by))
        .agg(*map(F.expr, metrics))
    )


def percent_errors(
    rows: DataFrame, actual: Column, predicted: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``n_nonzero`` and the percentage errors ``mape``, ``rmspe``, ``mer`` (exact median) and ``smape``.

    Each metric skips rows where its denominator is zero.
    """
    group_cols = [*map(sql.column, by)]
    sym_error = F.expr("try_divide(200 * abs(y - p), abs(y) + abs(p))")
    error_counts = materialize(
        _select_valid_pairs(rows, actual, predicted, by)
        .groupBy(*group_cols, F.expr(_ABSOLUTE_PERCENTAGE_ERROR).alias("value"))
        .agg(
            F.count("*").alias("count"),
            F.sum(sym_error).alias("symmetric"),
            F.count(sym_error).alias("n_symmetric"),
        )
    )
    nonzero_count = "sum(count) FILTER (WHERE value IS NOT NULL)"
    metrics = [
        "zeroifnull(sum(count)) AS n",
        f"zeroifnull({nonzero_count}) AS n_nonzero",
        f"sum(count * value) / {nonzero_count} AS mape",
        f"sqrt(sum(count * value * value) / {nonzero_count}) AS rmspe",
        "max(mer) AS mer",
        "try_divide(sum(symmetric), sum(n_symmetric)) AS smape",
    ]
    with_medians = error_counts.unionByName(
        quantiles(error_counts, {"mer": 0.5}, by), allowMissingColumns=True
    )
    return with_medians.groupBy(*group_cols).agg(*map(F.expr, metrics))


def approximate_median_error(
    rows: DataFrame,
    actual: Column,
    predicted: Column,
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute ``n`` and an approximate ``mer`` in one pass over the rows with a non-zero actual value.

    ``rank_error`` bounds the error in the median's rank, as a fraction of the row count.
    """
    median = F.percentile_approx(
        F.expr(_ABSOLUTE_PERCENTAGE_ERROR), 0.5, round(1 / rank_error)
    )
    nonzero_pairs = _select_valid_pairs(rows, actual, predicted, by).where("y != 0")
    return nonzero_pairs.groupBy(*map(sql.column, by)).agg(
        F.count("*").alias("n"), median.alias("mer")
    )
