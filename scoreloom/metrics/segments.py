"""Segment rows so that overall and per-group metrics can be computed in one pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import sql


def with_segments(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Emit each row twice, with ``segment`` set to ``all`` and to ``<name>:<value>`` (``no_<name>`` for nulls)."""
    segment = F.coalesce(
        F.concat(F.lit(f"{name}:"), sql.column(column).cast("string")),
        F.lit(f"no_{name}"),
    )
    return rows.withColumn("segment", F.explode(F.array(F.lit("all"), segment)))
