"""CSV readers that return either raw strings or inferred types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions import delimited, sql, values
from scoreloom.sources.file_order import scan_files
from scoreloom.sources.text_files import TextFiles


def parse_text_records(
    files: TextFiles,
    columns: Sequence[str],
    separator: str = ",",
    header: bool = True,
    max_length: int | None = None,
) -> DataFrame:
    """Parse CSV lines into string columns, along with ``file_id``, ``line_no`` and ``_malformed``.

    Fields map to ``columns`` by position. Empty fields become null; others are kept verbatim, up to ``max_length``
    characters. For a non-empty line with the wrong field count, the ``_malformed`` struct holds the raw ``line``
    and its number of ``fields``.
    """
    lines_df = files.lines().where(F.col("line_no") >= int(header))
    parsed_df = lines_df.selectExpr(
        "file_id",
        "line_no",
        "line",
        sql.pushdown_barrier({"fields": delimited.parse_csv_fields("line", separator)}),
    )
    field_exprs = [f"nullif(get(fields, {index}), '')" for index in range(len(columns))]
    if max_length is not None:
        field_exprs = [f"substr({expr}, 1, {max_length})" for expr in field_exprs]
    field_count_matches = F.size("fields") == len(columns)
    aliased_exprs = (
        f"{expr} AS {sql.quote(name)}" for expr, name in zip(field_exprs, columns)
    )
    malformed = F.when(
        ~field_count_matches, F.struct("line", F.size("fields").alias("fields"))
    ).alias("_malformed")
    return parsed_df.where(field_count_matches | (F.col("line") != "")).select(
        "file_id", "line_no", *map(F.expr, aliased_exprs), malformed
    )


def read_csv_with_inferred_schema(
    spark: SparkSession, location: str, header: bool | None = None
) -> DataFrame:
    """Read CSV files that share the same columns and infer their schema.

    By default, the first non-empty line is treated as a header if it has no numeric fields.
    """
    if header is None:
        lines_df = scan_files(spark, location, "text").where("value != ''")
        first_row = lines_df.selectExpr(
            values.has_no_numeric_fields(delimited.parse_csv_fields("value"))
        ).first()
        header = bool(first_row and first_row[0])
    return scan_files(
        spark, location, "csv", header=str(header), inferSchema="true", escape='"'
    )
