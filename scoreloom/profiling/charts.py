"""Select the most informative charts for a dataset and compute their data points.

Each candidate chart gets an ``interest`` score between 0 and 1, which is used to rank it:

- ``histogram``: a numeric column, scored by skewness.
- ``outliers``: the box plot of a numeric column, scored by how far its extremes lie beyond the outlier fences.
- ``heatmap``: the binned scatter plot of two numeric columns, scored by squared correlation.
- ``bar``: a categorical column, scored by the imbalance of its level frequencies.
- ``group_means`` and ``trend``: a numeric column's mean per level or period, scored by explained variance.
- ``missing``: the missing-value rate per numeric column, scored by the highest rate.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from scoreloom.functions import sql, values
from scoreloom.operators.stacking import (
    unpivot_numeric_columns,
    summarise_numeric_columns,
)
from scoreloom.profiling.columns import compute_top_levels
from scoreloom.profiling.distributions import compute_correlations
from scoreloom.runtime.threads import run_concurrently
from scoreloom.runtime.workspace import create_small_dataframe

_BINS = 20
_MAX_LEVELS = 20
_MIN_INTEREST = 0.01
_OUTLIER_FENCE_FACTOR = 3.0
_SCHEMA = """chart_no INT, chart_kind STRING, x_column STRING, y_column STRING, interest DOUBLE,
    point_no INT, label STRING, x DOUBLE, y DOUBLE, n BIGINT"""


class Point(NamedTuple):
    label: str | None = None
    x: float | None = None
    y: float | None = None
    n: int | None = None


@dataclass(frozen=True)
class Chart:
    kind: str
    x_column: str | None
    y_column: str | None
    interest: float
    points: Sequence[Point] = ()


def generate_charts(df: DataFrame, max_charts: int = 100) -> DataFrame:
    """Return one row per point of each selected chart, with charts numbered from 1 by descending interest.

    Scans ``df`` several times without sampling. Only summaries sized by the column count are collected to the driver.
    """
    dtypes = {field.name: field.dataType for field in df.schema}
    time_cols = [
        name
        for name, dtype in dtypes.items()
        if isinstance(dtype, (DateType, TimestampType, TimestampNTZType))
    ]
    numeric_cols = [
        name for name, dtype in dtypes.items() if isinstance(dtype, NumericType)
    ]
    df = df.withColumns(
        {name: F.unix_date(sql.column(name).cast("date")) for name in time_cols}
    )
    summaries = _summarise_columns(df, numeric_cols + time_cols)
    low_cardinality_cols = [
        name
        for name in numeric_cols
        if isinstance(dtypes[name], IntegralType)
        and _has_few_levels(summaries.get(name))
    ]
    categorical_cols = [
        name
        for name, dtype in dtypes.items()
        if isinstance(dtype, (StringType, BooleanType))
    ] + low_cardinality_cols
    numeric_cols = [
        name
        for name in numeric_cols
        if name not in low_cardinality_cols and name in summaries
    ]
    period_exprs = {
        name: _bin_index_sql(summaries[name]) for name in time_cols if name in summaries
    }

    chart_lists = run_concurrently(
        df.sparkSession,
        [
            lambda: list(
                _build_category_charts(df, categorical_cols, numeric_cols, summaries)
            ),
            lambda: list(
                _build_trend_charts(df, period_exprs, numeric_cols, summaries)
            ),
            lambda: list(_build_heatmaps(df, numeric_cols)),
        ],
    )
    candidates = [
        *_build_column_charts(numeric_cols, summaries),
        *(chart for charts in chart_lists for chart in charts),
    ]
    eligible = [chart for chart in candidates if chart.interest >= _MIN_INTEREST]
    selected = _with_binned_points(df, _select_charts(eligible, max_charts), summaries)
    points = [
        (
            chart_no,
            chart.kind,
            chart.x_column,
            chart.y_column,
            chart.interest,
            point_no,
            *point,
        )
        for chart_no, chart in enumerate(selected, 1)
        for point_no, point in enumerate(chart.points)
    ]
    return create_small_dataframe(df.sparkSession, points, _SCHEMA)


def _select_charts(charts: Sequence[Chart], max_charts: int) -> list[Chart]:
    """Select the top charts round-robin across chart kinds so that no single kind dominates."""
    ranked = sorted(
        charts,
        key=lambda chart: (
            chart.kind,
            -chart.interest,
            chart.x_column or "",
            chart.y_column or "",
        ),
    )
    ranked_within_kind = [
        pair
        for _, same_kind in groupby(ranked, lambda chart: chart.kind)
        for pair in enumerate(same_kind)
    ]
    selected = [
        chart
        for _, chart in sorted(
            ranked_within_kind, key=lambda pair: (pair[0], -pair[1].interest)
        )[:max_charts]
    ]
    return sorted(selected, key=lambda chart: -chart.interest)


def _summarise_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Summarise non-constant columns. Charts span percentiles 0.5 to 99.5 so outliers don't distort the scale."""
    if not columns:
        return {}
    moments = [
        "count(value) AS n",
        "count_if(value IS NULL) AS missing",
        "min(value) AS lowest",
        "max(value) AS highest",
        "avg(value) AS mean",
        "var_pop(value) AS variance",
        "skewness(value) AS skewness",
    ]
    # Aggregate sketches separately because they disable codegen for any aggregation that contains them.
    sketches = [
        "hll_sketch_estimate(hll_sketch_agg(xxhash64(value)) FILTER (WHERE value = rint(value))) AS levels",
        "percentile_approx(value, array(0.005D, 0.25D, 0.5D, 0.75D, 0.995D), 1000) AS quantiles",
    ]
    summaries_df = summarise_numeric_columns(df, columns, moments).join(
        summarise_numeric_columns(df, columns, sketches), "column_name"
    )
    return {
        row.column_name: row for row in summaries_df.where("lowest < highest").collect()
    }


def _has_few_levels(summary: Row | None) -> bool:
    return summary is not None and summary.levels <= _MAX_LEVELS


def _bin_start_and_width(summary: Row) -> tuple[float, float]:
    """Return the lower edge of a column's first bin and the bin width."""
    low, *_, high = summary.quantiles
    low, high = (low, high) if low < high else (summary.lowest, summary.highest)
    return low, (high - low) / _BINS


def _bin_index_sql(summary: Row) -> str:
    """Build SQL for a value's bin index, or null if missing. Out-of-range values are clamped to the outer bins."""
    start, width = _bin_start_and_width(summary)
    value = values.reading(summary.column_name)
    position = f"({value} - {sql.double(start)}) / {sql.double(width)}"
    return f"nvl2({value}, int(least(greatest({position}, 0), {_BINS - 1})), NULL)"


def _bin_centre(summary: Row, index: int) -> float:
    start, width = _bin_start_and_width(summary)
    return start + (index + 0.5) * width


def _build_column_charts(
    numeric_cols: Sequence[str], summaries: dict[str, Row]
) -> Iterator[Chart]:
    missing_points = []
    for name in numeric_cols:
        summary = summaries[name]
        _, q25, median, q75, _ = summary.quantiles
        yield Chart(
            "histogram",
            name,
            None,
            max(math.tanh(abs(summary.skewness or 0.0)), _MIN_INTEREST),
        )
        spread = (q75 - q25) or math.sqrt(summary.variance)
        tail_length = max(q25 - summary.lowest, summary.highest - q75)
        if tail_length > _OUTLIER_FENCE_FACTOR * spread:
            box_stats = {
                "min": summary.lowest,
                "q25": q25,
                "median": median,
                "q75": q75,
                "max": summary.highest,
            }
            yield Chart(
                "outliers",
                name,
                None,
                1 - _OUTLIER_FENCE_FACTOR * spread / tail_length,
                [Point(*item) for item in box_stats.items()],
            )
        missing_points.append(
            Point(
                name,
                y=summary.missing / (summary.missing + summary.n),
                n=summary.missing,
            )
        )
    yield Chart(
        "missing",
        None,
        None,
        math.sqrt(max((point.y for point in missing_points), default=0.0)),
        missing_points,
    )


def _build_heatmaps(df: DataFrame, numeric_cols: Sequence[str]) -> Iterator[Chart]:
    if len(numeric_cols) > 1:
        for pair in (
            compute_correlations(df, numeric_cols)
            .where("correlation IS NOT NULL")
            .collect()
        ):
            yield Chart("heatmap", pair.column_a, pair.column_b, pair.correlation**2)


def _build_category_charts(
    df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    summaries: dict[str, Row],
) -> Iterator[Chart]:
    group_exprs = {}
    top_levels = (
        sorted(compute_top_levels(df, categorical_cols, _MAX_LEVELS).collect())
        if categorical_cols
        else []
    )
    for name, group in groupby(top_levels, lambda level: level.column_name):
        levels = list(group)
        bars = [Point(level.level_text, y=level.share, n=level.n) for level in levels]
        yield Chart("bar", name, None, levels[0].share - 1 / levels[0].n_levels, bars)
        if 1 < levels[0].n_levels <= _MAX_LEVELS:
            group_exprs[name] = f"string({sql.quote(name)})"
    for name, numeric_col, interest, group_stats in _compute_group_means(
        df, group_exprs, numeric_cols, summaries
    ):
        points = [Point(row.level, y=row.mean, n=row.n) for row in group_stats]
        yield Chart("group_means", name, numeric_col, interest, points)


def _build_trend_charts(
    df: DataFrame,
    period_exprs: dict[str, str],
    numeric_cols: Sequence[str],
    summaries: dict[str, Row],
) -> Iterator[Chart]:
    """Yield trend charts whose x values are period midpoints, in days since the Unix epoch."""
    for name, numeric_col, interest, group_stats in _compute_group_means(
        df, period_exprs, numeric_cols, summaries
    ):
        points = [
            Point(None, _bin_centre(summaries[name], row.level), row.mean, row.n)
            for row in group_stats
        ]
        yield Chart("trend", name, numeric_col, interest, points)


def _compute_group_means(
    df: DataFrame,
    group_exprs: dict[str, str],
    numeric_cols: Sequence[str],
    summaries: dict[str, Row],
) -> Iterator[tuple[str, str, float, list[Row]]]:
    """Yield each grouping and numeric column pair with its explained variance ratio and per-group statistics."""
    if not group_exprs or not numeric_cols:
        return
    exploded_df = df.selectExpr(
        "*", f"posexplode({sql.array(group_exprs.values())}) AS (_grouping, _level)"
    )
    unpivoted_df = unpivot_numeric_columns(
        exploded_df, numeric_cols, ["_grouping", "_level"]
    ).dropna(subset=["_level", "value"])
    means_df = unpivoted_df.groupBy(
        "_grouping", "column_index", F.col("_level").alias("level")
    ).agg(F.avg("value").alias("mean"), F.count("*").alias("n"))
    for (grouping_index, column_index), group in groupby(
        sorted(means_df.collect()), lambda row: row[:2]
    ):
        group_stats, summary = list(group), summaries[numeric_cols[column_index]]
        explained_variance = (
            sum(row.n * (row.mean - summary.mean) ** 2 for row in group_stats)
            / summary.n
        )
        yield list(group_exprs)[grouping_index], numeric_cols[column_index], min(
            1.0, explained_variance / summary.variance
        ), group_stats


def _with_binned_points(
    df: DataFrame, charts: Sequence[Chart], summaries: dict[str, Row]
) -> list[Chart]:
    """Populate bin counts for all selected histograms and heatmaps in a single pass."""
    pending = {index: chart for index, chart in enumerate(charts) if not chart.points}
    if not pending:
        return list(charts)
    columns = {
        name
        for chart in pending.values()
        for name in (chart.x_column, chart.y_column)
        if name
    }
    binned_df = df.selectExpr(
        *(
            f"{sql.split_codegen_methods(_bin_index_sql(summaries[name]))} AS {sql.quote(name)}"
            for name in columns
        )
    )
    cells_expr = sql.array(
        f"({index * _BINS} + {sql.quote(chart.x_column)}) * {_BINS}"
        f" + {sql.quote(chart.y_column) if chart.y_column else 0}"
        for index, chart in pending.items()
    )
    cells_df = binned_df.selectExpr(
        f"{sql.split_codegen_methods(cells_expr)} AS cells"
    ).selectExpr("explode_outer(cells) AS cell")
    points: dict[int, list[Point]] = {index: [] for index in pending}
    for cell, count in sorted(
        cells_df.where("cell IS NOT NULL").groupBy("cell").count().collect()
    ):
        index, x, y = cell // _BINS**2, cell // _BINS % _BINS, cell % _BINS
        x_column = pending[index].x_column
        y_column = pending[index].y_column
        y_centre = _bin_centre(summaries[y_column], y) if y_column else None
        points[index].append(
            Point(None, _bin_centre(summaries[x_column], x), y_centre, count)
        )
    return [
        replace(chart, points=points.get(index, chart.points))
        for index, chart in enumerate(charts)
    ]
