"""Unpivot columns to long format (``column_name``, ``value``) so that one aggregation can summarise them all."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import sql, values


def _column_name(columns: Sequence[str]) -> str:
    return f"{sql.array(map(sql.text, columns))}[column_index] AS column_name"


def _unpivot(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str,
    value_sql: str,
    id_cols: Sequence[str],
) -> DataFrame:
    quoted_ids = [*map(sql.quote, id_cols)]
    array_sql = sql.array(f"CAST({sql.quote(name)} AS {data_type})" for name in columns)
    unpivoted_df = df.selectExpr(
        *quoted_ids, f"posexplode({array_sql}) AS (column_index, value)"
    )
    return unpivoted_df.selectExpr(
        *quoted_ids, "column_index", _column_name(columns), f"{value_sql} AS value"
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to doubles, null if missing or non-finite, alongside ``column_index`` and ``id_cols``."""
    return _unpivot(df, columns, "DOUBLE", values.finite_or_null("value"), id_cols)


def unpivot_text_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    return _unpivot(df, columns, "STRING", "value", id_cols)


def summarise_numeric_columns(
    df: DataFrame, columns: Sequence[str], aggregates: Sequence[str]
) -> DataFrame:
    """Return ``column_name`` and SQL aggregates of ``value`` for each numeric column, grouping by index for speed."""
    summary_df = (
        unpivot_numeric_columns(df, columns)
        .groupBy("column_index")
        .agg(*map(F.expr, aggregates))
    )
    return summary_df.selectExpr(_column_name(columns), "* EXCEPT (column_index)")


def add_placeholder_rows(unpivoted_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each column, so that a summary lists it even if the table has no rows."""
    single_row_df = unpivoted_df.sparkSession.range(1, numPartitions=1)
    placeholders_df = single_row_df.selectExpr(
        f"explode({sql.array(map(sql.text, columns))}) AS column_name"
    )
    return unpivoted_df.unionByName(placeholders_df, allowMissingColumns=True)
