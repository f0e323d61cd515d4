"""Fold assignment and out-of-fold aggregation to prevent target leakage.

Each training row has a fold number and is encoded using only the training rows *outside* its fold. All other rows,
including those of a DataFrame with no fold column, are encoded using the full training set.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import sql

FOLD = "fold"
DEFAULT_FOLDS = 5


def with_folds(
    df: DataFrame, key: Column, is_training: Column, num_folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Add a ``fold`` column: the integer key modulo ``num_folds`` for training rows, and null otherwise."""
    return df.withColumn(
        FOLD, F.when(is_training, F.pmod(key, F.lit(num_folds))).cast("int")
    )


def training_rows(df: DataFrame) -> DataFrame:
    return df.where(F.isnotnull(FOLD))


def out_of_fold_aggregates(aggregates: Mapping[str, str], num_folds: int) -> Column:
    """Build an array with one struct of out-of-fold aggregates per fold, followed by one for the full training set."""
    return F.expr(
        sql.array(
            sql.struct(
                {
                    name: f"{expr} FILTER (WHERE {FOLD} != {fold})"
                    for name, expr in aggregates.items()
                }
            )
            for fold in (*range(num_folds), -1)
        )
    )


def fold_index(df: DataFrame, num_folds: int) -> Column:
    """Return each row's index into an array built by :func:`out_of_fold_aggregates`."""
    if FOLD not in df.columns:
        return F.lit(num_folds)
    range_error = F.raise_error(
        F.lit(
            f"a row's fold is beyond the {num_folds} folds that the step was fitted with"
        )
    )
    return (
        F.when(F.isnull(FOLD), num_folds)
        .when(F.col(FOLD) < num_folds, F.col(FOLD))
        .otherwise(range_error)
    )
