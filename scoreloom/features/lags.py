"""Lag features for time series. No feature uses the current row's value or a future value.

A missing value still occupies its position in the series. Each function returns the series' key and ordering columns,
``reading`` and the feature columns.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from scoreloom.features.steps import Step
from scoreloom.functions import sql, values
from scoreloom.operators.series import Series, with_lookback_columns


def _with_window_features(
    df: DataFrame,
    series: Series,
    column: str,
    depth: int,
    build_features: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    readings_df = df.selectExpr(
        *map(sql.quote, [*series.keys, *series.order]),
        f"{values.reading(column)} AS reading",
    )
    return with_lookback_columns(readings_df, series, depth, build_features)


def _lag_columns(window: WindowSpec, offsets: Sequence[int]) -> dict[str, Column]:
    return {
        f"lag_{offset}": F.lag("reading", offset).over(window) for offset in offsets
    }


def _lag_aggregate_columns(window: WindowSpec, depth: int) -> dict[str, Column]:
    lookback_window = window.rowsBetween(-depth, -1)
    return {
        "lag_count": F.count("reading").over(lookback_window).cast("int"),
        "lag_mean": F.avg("reading").over(lookback_window),
        "lag_min": F.min("reading").over(lookback_window),
        "lag_max": F.max("reading").over(lookback_window),
    }


def _ewma_column(depth: int, decay: float) -> Column:
    """Build the exponentially weighted moving average of the columns ``lag_1`` to ``lag_<depth>``."""
    weights = {
        f"lag_{offset}": sql.double(decay ** (offset - 1))
        for offset in range(1, depth + 1)
    }
    weighted_sum = sql.total(
        [f"zeroifnull({weight} * {lag})" for lag, weight in weights.items()]
    )
    total_weight = sql.total(
        [f"if({lag} IS NULL, 0D, {weight})" for lag, weight in weights.items()]
    )
    return F.expr(f"try_divide({weighted_sum}, {total_weight})")


def compute_lags(
    df: DataFrame, series: Series, column: str, offsets: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Compute ``lag_<k>``, the value k rows earlier, and ``diff_<j>_<k>``, the first lag minus each other lag."""
    first, *others = offsets
    differences = {
        f"diff_{first}_{offset}": F.col(f"lag_{first}") - F.col(f"lag_{offset}")
        for offset in others
    }
    lagged_df = _with_window_features(
        df, series, column, max(offsets), lambda window: _lag_columns(window, offsets)
    )
    return lagged_df.withColumns(differences)


def compute_lag_aggregates(
    df: DataFrame, series: Series, column: str, depth: int = 10
) -> DataFrame:
    """Compute ``lag_count``, ``lag_mean``, ``lag_min`` and ``lag_max`` over the preceding ``depth`` rows."""
    return _with_window_features(
        df, series, column, depth, lambda window: _lag_aggregate_columns(window, depth)
    )


def compute_lag_ewma(
    df: DataFrame, series: Series, column: str, depth: int = 10, decay: float = 0.7
) -> DataFrame:
    """Compute all lags up to ``depth`` and their weighted mean ``ewma``, where lag k has weight ``decay ** (k - 1)``.

    Missing values and their weights are excluded from the mean.
    """
    lagged_df = _with_window_features(
        df,
        series,
        column,
        depth,
        lambda window: _lag_columns(window, range(1, depth + 1)),
    )
    return lagged_df.withColumn("ewma", _ewma_column(depth, decay))


@dataclass(frozen=True)
class History(Step):
    """Adds the :func:`compute_lag_ewma` features to full rows, so a forecast model can store its feature definitions.

    Unlike other steps, this can change the row count: it deduplicates identical rows and drops rows with no timestamp.
    """

    keys: Sequence[str]
    order: Sequence[str]
    column: str
    depth: int = 10
    decay: float = 0.7

    @property
    def series(self) -> Series:
        return Series(self.keys, self.order)

    def apply(self, df: DataFrame) -> DataFrame:
        readings_df = df.withColumn("reading", F.expr(values.reading(self.column)))
        lagged_df = with_lookback_columns(
            readings_df,
            self.series,
            self.depth,
            lambda window: _lag_columns(window, range(1, self.depth + 1)),
        )
        return lagged_df.withColumn("ewma", _ewma_column(self.depth, self.decay))
