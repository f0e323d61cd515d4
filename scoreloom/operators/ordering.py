"""Running totals, row numbers and positional joins that avoid moving a whole table or group to one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import sql
from scoreloom.operators.ranges import RANGE, Ranges

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FULL_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def with_running_totals(
    df: DataFrame,
    order: Sequence[str],
    measures: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group running total ``<name>_so_far`` and total ``<name>_total`` for each named SQL expression.

    Each range of the sort order is summed independently, then offset by the group's sum over earlier ranges. ``df``
    is scanned several times, so pass a stored or materialized table.
    """
    ranges = Ranges.of(df, [*by, *order])
    ranged_df = ranges.assign(df)
    window_spec = f"PARTITION BY {_format_column_list([RANGE, *by])} ORDER BY {_format_column_list(order)}"
    total_exprs = []
    for name, expr in measures.items():
        running_total = f"sum({expr}) OVER ({window_spec} {_CUMULATIVE_FRAME})"
        total = f"sum({expr}) OVER ({window_spec} {_FULL_PARTITION_FRAME})"
        if ranges.count > 1:
            running_total = f"{running_total} + zeroifnull(_{name}_before)"
            total = f"coalesce(_{name}_total, {total})"
        total_exprs += [f"{running_total} AS {name}_so_far", f"{total} AS {name}_total"]
    if ranges.count > 1:
        join_condition = F.expr(f"struct({_format_column_list([RANGE, *by])}) = _piece")
        ranged_df = ranged_df.join(
            F.broadcast(_compute_range_offsets(ranged_df, measures, by)),
            join_condition,
            "left",
        )
    return ranged_df.selectExpr(*map(sql.quote, df.columns), *total_exprs)


def _compute_range_offsets(
    ranged_df: DataFrame, measures: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """For groups that span multiple ranges, compute the sum preceding each range and the group total.

    Such groups cross a range boundary, so the result has at most two rows per range and is small enough to broadcast.
    """
    sum_exprs = (F.expr(f"sum({expr}) AS _{name}") for name, expr in measures.items())
    window_spec = (
        f"{f'PARTITION BY {_format_column_list(by)}' if by else ''} ORDER BY {RANGE}"
    )
    return (
        ranged_df.groupBy(RANGE, *map(sql.column, by))
        .agg(*sum_exprs)
        .selectExpr(
            f"struct({_format_column_list([RANGE, *by])}) AS _piece",
            f"count(*) OVER ({window_spec} {_FULL_PARTITION_FRAME}) AS _pieces",
            *(
                f"sum(_{name}) OVER ({window_spec} {_PRECEDING_ROWS_FRAME}) AS _{name}_before"
                for name in measures
            ),
            *(
                f"sum(_{name}) OVER ({window_spec} {_FULL_PARTITION_FRAME}) AS _{name}_total"
                for name in measures
            ),
        )
        .where("_pieces > 1")
    )


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(map(sql.quote, columns))


def with_position(
    df: DataFrame, order: Sequence[str], output_column: str = "pos"
) -> DataFrame:
    """Add consecutive zero-based row numbers. The sort key should be unique, as ties are broken arbitrarily."""
    numbered_df = with_running_totals(df, order, {"_rows": "1"})
    return numbered_df.select(
        *map(sql.column, df.columns), (F.col("_rows_so_far") - 1).alias(output_column)
    )


def join_by_position(
    left_df: DataFrame,
    left_order: Sequence[str],
    right_df: DataFrame,
    right_order: Sequence[str],
    how: str = "full",
) -> DataFrame:
    """Join two DataFrames on row number, added as ``pos``. A full join keeps the longer side's unmatched rows."""
    return with_position(left_df, left_order).join(
        with_position(right_df, right_order), "pos", how
    )
