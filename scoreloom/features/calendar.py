"""Date and time features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.features.steps import Step
from scoreloom.functions import sql, values
from scoreloom.operators.lookup import join_lookup_table

_DATE_PART_EXPRESSIONS = {
    "year": "year({})",
    "quarter": "quarter({})",
    "month": "month({})",
    "day": "day({})",
    "day_of_year": "dayofyear({})",
    "weekday": "weekday({}) + 1",
    "week": "weekofyear({})",
    "hour": "hour({})",
    "minute": "minute({})",
    "second": "second({})",
    "epoch_seconds": "86400L * unix_date(date({0})) + 3600 * hour({0}) + 60 * minute({0}) + second({0})",
}


def with_date_parts(df: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_<part>`` for each part of a date or timestamp, in UTC regardless of the session time zone.

    Weekdays start at 1 for Monday, weeks follow ISO 8601, and epoch seconds are rounded down.
    """
    utc_expr = values.to_utc_time(sql.quote(column), df.schema[column].dataType)
    return df.withColumns(
        {
            f"{column}_{part}": F.expr(template.format(utc_expr))
            for part, template in _DATE_PART_EXPRESSIONS.items()
        }
    )


@dataclass(frozen=True)
class DatePart(Step):
    """Extracts one of the date parts supported by :func:`with_date_parts`, such as ``month``."""

    column: str
    part: str
    output: str

    def apply(self, df: DataFrame) -> DataFrame:
        utc_expr = values.to_utc_time(
            sql.quote(self.column), df.schema[self.column].dataType
        )
        return df.withColumn(
            self.output, F.expr(_DATE_PART_EXPRESSIONS[self.part].format(utc_expr))
        )


def with_holiday_flag(
    df: DataFrame, date_col: str, region_col: str, calendar_df: DataFrame
) -> DataFrame:
    """Add an ``is_holiday`` flag, which is null when the date is null.

    ``calendar_df`` must contain ``holiday_date`` and the column named by ``region_col``, where null means all
    regions. Duplicate dates are allowed.
    """
    holidays_df = calendar_df.groupBy(F.col("holiday_date").alias("_day")).agg(
        F.bool_or(sql.column(region_col).isNull()).alias("_everywhere"),
        F.collect_set(sql.column(region_col)).alias("_regions"),
    )
    is_holiday = F.col("_everywhere") | F.array_contains(
        "_regions", sql.column(region_col)
    )
    joined_df = join_lookup_table(
        df.withColumn("_day", F.to_date(sql.column(date_col))), holidays_df, ["_day"]
    )
    flagged_df = joined_df.withColumn(
        "is_holiday", F.when(F.isnotnull("_day"), is_holiday.eqNullSafe(True))
    )
    return flagged_df.drop("_day", "_everywhere", "_regions")
