"""Compute means and standard deviations of many numeric columns in a single pass."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import sql


class Moments(NamedTuple):
    """Count, mean and sample standard deviation of the non-null values. All are 0 if there are no such values."""

    n: int = 0
    mean: float = 0.0
    stddev: float = 0.0

    @property
    def inverse_stddev(self) -> float:
        """The standardisation scale factor. It is 0 for a constant column, so that column has no effect."""
        return 1 / self.stddev if self.stddev else 0.0


def compute_column_moments(df: DataFrame, expressions: Sequence[str]) -> list[Moments]:
    """Compute the moments of each double expression.

    Unpivoting to long format keeps the generated code small for any number of columns.
    """
    array_df = df.selectExpr(
        f"{sql.split_codegen_methods(sql.array(expressions))} AS values"
    )
    long_df = array_df.selectExpr("posexplode_outer(values) AS (place, value)")
    grouped = long_df.where("value IS NOT NULL").groupBy("place")
    stats_df = grouped.agg(
        F.count("*"),
        F.avg("value"),
        F.expr("if(min(value) < max(value), stddev_samp(value), 0D)"),
    )
    moments_by_index = {
        index: Moments(*moments) for index, *moments in stats_df.collect()
    }
    return [moments_by_index.get(index, Moments()) for index in range(len(expressions))]
