"""Score a folder of CSV files and write plain-text prediction lines in input order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions import delimited
from scoreloom.models.model import Model
from scoreloom.operators.lines import is_scored, format_prediction_line, score_csv_lines
from scoreloom.runtime.threads import run_concurrently
from scoreloom.runtime.workspace import staging
from scoreloom.sinks.folders import PARQUET, TEXT
from scoreloom.sources.file_order import read_numbered_lines
from scoreloom.sources.text_files import Folder


def score_csv_folder(
    spark: SparkSession,
    model: Model,
    folder: str,
    output: str,
    header: bool = True,
    prefix: str = "Batch Score: ",
    file_id: Column | None = None,
) -> DataFrame:
    """Score every line of the CSV files in a folder, ordering files by ``file_id`` (the path by default).

    Fields map to model inputs by position. If ``header`` is set, each file's first line is skipped without parsing.
    The text files in ``<output>/lines`` contain a header of output names followed by one line per scored input line.
    Unscored lines are written to ``<output>/quarantine``. Returns the output lines as ``pos`` and ``line``, with the
    header at position -1.
    """
    sort_columns = ["file_id", "line_no"]
    lines_df = (
        Folder(spark, folder, file_id=file_id)
        .lines()
        .where(F.col("line_no") >= int(header))
    )
    output_line = F.when(is_scored(), format_prediction_line(model, prefix)).otherwise(
        F.col("line")
    )
    header_df = spark.range(1, numPartitions=1).select(
        F.lit(prefix + delimited.format_header_line(model.output_names))
    )
    scored_df = score_csv_lines(lines_df, model, "line")
    with staging(spark) as stage:
        results_df = stage(
            scored_df.select(
                *sort_columns, "status", "bad_fields", output_line.alias("line")
            )
        )
        output_df = results_df.where(is_scored()).unionByName(
            header_df.toDF("line"), allowMissingColumns=True
        )
        write_tasks = [
            lambda: TEXT.write(
                output_df.orderBy(*sort_columns).select("line"), f"{output}/lines"
            ),
            lambda: PARQUET.write(
                results_df.where(~is_scored()), f"{output}/quarantine"
            ),
        ]
        run_concurrently(spark, write_tasks)
    return read_numbered_lines(spark, f"{output}/lines").withColumn(
        "pos", F.col("pos") - 1
    )
