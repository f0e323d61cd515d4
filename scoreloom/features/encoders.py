"""Categorical feature encoders.

A category is a combination of column values, matched exactly. Null is treated as a distinct value unless a step
documents otherwise. Lookup tables stay distributed, so there is no limit on cardinality.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.features.folds import (
    DEFAULT_FOLDS,
    FOLD,
    fold_index,
    out_of_fold_aggregates,
    training_rows,
)
from scoreloom.features.steps import LookupStep, Step
from scoreloom.functions import sql, values
from scoreloom.operators.lookup import join_lookup_table
from scoreloom.operators.ordering import with_position
from scoreloom.operators.stacking import unpivot_text_columns
from scoreloom.runtime.workspace import materialize

SMOOTHING = 20.0
_TARGET_AGGREGATES = {"count": "count(_value)", "total": "sum(_value)"}


def _build_fold_stats(
    df: DataFrame,
    columns: Sequence[str],
    value: Column,
    aggregates: Mapping[str, str],
    num_folds: int,
) -> DataFrame:
    """Aggregate ``_value`` per category into a ``_fit`` array, as laid out by :func:`out_of_fold_aggregates`."""
    grouped = (
        training_rows(df)
        .withColumn("_value", value.cast("double"))
        .groupBy(*map(sql.column, columns))
    )
    return materialize(
        grouped.agg(out_of_fold_aggregates(aggregates, num_folds).alias("_fit"))
    )


def _with_out_of_fold_stats(
    df: DataFrame, stats_df: DataFrame, columns: Sequence[str], num_folds: int
) -> DataFrame:
    return join_lookup_table(df, stats_df, columns).withColumn(
        "_fit", F.get("_fit", fold_index(df, num_folds))
    )


def _compute_target_sums(
    df: DataFrame, columns: Sequence[str], target: Column, num_folds: int
) -> tuple[DataFrame, list, list]:
    """Return the target's out-of-fold ``count`` and ``total`` per category, plus the global counts and totals."""
    stats_df = _build_fold_stats(df, columns, target, _TARGET_AGGREGATES, num_folds)
    return stats_df, *_compute_global_sums(stats_df, num_folds)


def _compute_global_sums(stats_df: DataFrame, num_folds: int) -> tuple[list, list]:
    sum_exprs = (
        sql.array(
            f"zeroifnull(sum(_fit[{fold}].{name}))" for fold in range(num_folds + 1)
        )
        for name in _TARGET_AGGREGATES
    )
    return stats_df.selectExpr(*sum_exprs).collect()[0]


def _select_fold_value(df: DataFrame, fold_values: Sequence[float]) -> Column:
    return F.get(
        F.expr(sql.array(map(sql.double, fold_values))),
        fold_index(df, len(fold_values) - 1),
    )


@dataclass(frozen=True)
class TargetEncoding(LookupStep):
    """Encodes a category as its out-of-fold target mean, smoothed towards the global out-of-fold mean (the prior).

    Unseen categories get the prior (Micci-Barreca, 2001). ``<output>_count`` is the number of rows used.
    """

    columns: Sequence[str]
    output: str
    smoothing: float
    table: DataFrame
    counts: Sequence[int]
    totals: Sequence[float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        target: Column,
        output: str,
        smoothing: float = SMOOTHING,
        num_folds: int = DEFAULT_FOLDS,
    ) -> "TargetEncoding":
        return cls(
            columns,
            output,
            smoothing,
            *_compute_target_sums(df, columns, target, num_folds),
        )

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        outputs: Mapping[str, str],
        target: Column,
        num_folds: int = DEFAULT_FOLDS,
    ) -> list["TargetEncoding"]:
        """Fit an encoder for each string column in ``outputs`` in one scan. Unlike :meth:`fit`, nulls get the prior."""
        if not outputs:
            return []
        unpivoted_df = unpivot_text_columns(
            df.withColumn("_target", target), list(outputs), ["_target", FOLD]
        )
        stats_df = _build_fold_stats(
            unpivoted_df,
            ["column_index", "value"],
            F.col("_target"),
            _TARGET_AGGREGATES,
            num_folds,
        )
        global_sums = _compute_global_sums(
            stats_df.where("column_index = 0"), num_folds
        )
        lookup_dfs = (
            stats_df.where(f"column_index = {index} AND value IS NOT NULL")
            for index in range(len(outputs))
        )
        return [
            cls(
                [name],
                output,
                SMOOTHING,
                lookup_df.select(F.col("value").alias(name), "_fit"),
                *global_sums,
            )
            for (name, output), lookup_df in zip(outputs.items(), lookup_dfs)
        ]

    def as_evidence(self, output: str) -> "WeightOfEvidence":
        """Return a weight-of-evidence encoder for the same categories. Assumes a binary (0/1) target."""
        return WeightOfEvidence(
            self.columns, output, self.table, self.counts, self.totals
        )

    def as_frequency(self, output: str) -> "Frequency":
        counts = F.element_at("_fit", -1)["count"].alias(output)
        return Frequency(
            self.columns,
            output,
            self.table.select(*map(sql.column, self.columns), counts),
        )

    def match(self, df: DataFrame) -> DataFrame:
        return _with_out_of_fold_stats(
            df, self.table, self.columns, len(self.counts) - 1
        )

    def outputs(self, df: DataFrame) -> dict[str, Column]:
        prior = F.try_divide(
            _select_fold_value(df, self.totals), _select_fold_value(df, self.counts)
        )
        count = F.zeroifnull("_fit.count")
        total = F.zeroifnull("_fit.total")
        encoded = F.try_divide(total + self.smoothing * prior, count + self.smoothing)
        return {f"{self.output}_count": count, self.output: encoded}


@dataclass(frozen=True)
class WeightOfEvidence(LookupStep):
    """Encodes a category as ln((negatives + 0.5) / (positives + 0.5)), using out-of-fold counts.

    Categories with no out-of-fold rows fall back to the counts across all categories.
    """

    columns: Sequence[str]
    output: str
    table: DataFrame
    counts: Sequence[int]
    positives: Sequence[float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        is_positive: Column,
        output: str,
        num_folds: int = DEFAULT_FOLDS,
    ) -> "WeightOfEvidence":
        return cls(
            columns, output, *_compute_target_sums(df, columns, is_positive, num_folds)
        )

    def match(self, df: DataFrame) -> DataFrame:
        return _with_out_of_fold_stats(
            df, self.table, self.columns, len(self.counts) - 1
        )

    def outputs(self, df: DataFrame) -> dict[str, Column]:
        is_seen = F.col("_fit.count") > 0
        count = F.when(is_seen, F.col("_fit.count")).otherwise(
            _select_fold_value(df, self.counts)
        )
        positives = F.when(is_seen, F.col("_fit.total")).otherwise(
            _select_fold_value(df, self.positives)
        )
        return {self.output: F.log((count - positives + 0.5) / (positives + 0.5))}


@dataclass(frozen=True)
class GroupStatistics(Step):
    """Adds the out-of-fold ``<prefix>_count``, ``_mean`` and ``_stddev`` of a numeric column, grouped by category."""

    columns: Sequence[str]
    prefix: str
    folds: int
    table: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        value_col: str,
        prefix: str,
        num_folds: int = DEFAULT_FOLDS,
    ) -> "GroupStatistics":
        aggregates = {
            "count": "count(_value)",
            "mean": "avg(_value)",
            "stddev": "stddev_samp(_value)",
        }
        return cls(
            columns,
            prefix,
            num_folds,
            _build_fold_stats(
                df, columns, F.expr(values.reading(value_col)), aggregates, num_folds
            ),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        statistics = {
            f"{self.prefix}_count": F.zeroifnull("_fit.count"),
            f"{self.prefix}_mean": F.col("_fit.mean"),
            f"{self.prefix}_stddev": F.col("_fit.stddev"),
        }
        return (
            _with_out_of_fold_stats(df, self.table, self.columns, self.folds)
            .withColumns(statistics)
            .drop("_fit")
        )


@dataclass(frozen=True)
class Frequency(Step):
    """Encodes a category as its row count in the training data. Unseen categories map to 0."""

    columns: Sequence[str]
    output: str
    table: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], output: str
    ) -> "Frequency":
        counts_df = train_df.groupBy(*map(sql.column, columns)).agg(
            F.count("*").alias(output)
        )
        return cls(columns, output, materialize(counts_df))

    def apply(self, df: DataFrame) -> DataFrame:
        return join_lookup_table(df, self.table, self.columns).withColumn(
            self.output, F.zeroifnull(sql.column(self.output))
        )


@dataclass(frozen=True)
class LabelIndex(Step):
    """Encodes a value as its zero-based index in the sorted non-null training levels, or null if null or unseen."""

    column: str
    output: str
    table: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, column: str, output: str) -> "LabelIndex":
        levels_df = materialize(
            train_df.select(sql.column(column))
            .where(sql.column(column).isNotNull())
            .distinct()
        )
        return cls(
            column, output, materialize(with_position(levels_df, [column], output))
        )

    def apply(self, df: DataFrame) -> DataFrame:
        return join_lookup_table(df, self.table, [self.column])


@dataclass(frozen=True)
class OneHot(Step):
    """One-hot encodes a column in long format, repeating each row once per training level.

    Adds ``level_index``, ``level_text`` and ``indicator``. Null and unseen values get all zeros. Long format keeps the
    schema independent of the data.
    """

    column: str
    levels: int
    table: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, column: str) -> "OneHot":
        levels_df = LabelIndex.fit(
            train_df, column, "level_index"
        ).table.withColumnRenamed(column, "level_text")
        return cls(column, levels_df.count(), levels_df)

    def apply(self, df: DataFrame) -> DataFrame:
        level_indices = F.slice(
            F.sequence(F.lit(0), F.lit(self.levels).cast("bigint")), 1, self.levels
        )
        exploded_df = join_lookup_table(
            df.withColumn("level_index", F.explode(level_indices)),
            self.table,
            ["level_index"],
        )
        indicator = sql.column(self.column).eqNullSafe(F.col("level_text"))
        return exploded_df.withColumns(
            {
                "level_index": F.col("level_index").cast("int"),
                "indicator": indicator.cast("int"),
            }
        )
