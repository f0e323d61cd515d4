"""Score a folder of record files. A malformed record fails its entire file without affecting other files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions import sql
from scoreloom.models.model import Model
from scoreloom.operators.binding import BAD_FIELDS_COLUMN, bind_inputs
from scoreloom.operators.records import (
    validate_file_listing,
    compute_file_outcomes,
    parse_records,
    select_prediction_records,
    build_routing_manifest,
    score_records,
)
from scoreloom.operators.scoring import MARGINS, predict
from scoreloom.runtime.threads import run_concurrently
from scoreloom.runtime.workspace import cached
from scoreloom.sinks.folders import CSV, PARQUET, Format
from scoreloom.sources.file_order import list_files, scan_files
from scoreloom.sources.text_files import Folder
from scoreloom.sources.typed_files import read_typed_records


@dataclass(frozen=True)
class SelfDescribingFormat:
    """A format with an embedded schema: ``parquet``, ``orc``, ``xml``, or an expression over ``path`` selecting one."""

    file_format: Column | str
    row_tag: str = "record"


def score_record_folder(
    spark: SparkSession,
    model: Model,
    folder: str,
    output: str,
    reader: Column | str | Format | SelfDescribingFormat = "csv",
    writer: Format = CSV,
    file_id: Column | None = None,
) -> DataFrame:
    """Score the records in every file, binding inputs by name, and return the written predictions.

    ``reader`` is a text layout (``csv``, ``csv_bare`` or ``jsonl``), an expression over ``path`` that selects each
    file's layout, or one or more self-describing formats. ``file_id`` defaults to the path.

    ``<output>/success`` contains ``file_id``, ``record_no`` and the model outputs for files without errors.
    ``<output>/routes`` is a manifest that routes each file either to ``success`` and ``original`` or to ``failure``.
    Source files are not moved.
    """
    if isinstance(reader, Format):
        layout = {"csv": "csv", "json": "jsonl"}.get(reader.name)
        reader = layout or SelfDescribingFormat(
            reader.name, reader.options.get("rowTag", "record")
        )
    if isinstance(reader, SelfDescribingFormat):
        listing_df, scored_df = _score_self_describing_files(
            spark, model, folder, reader, F.col("path") if file_id is None else file_id
        )
    else:
        source = Folder(spark, folder, reader, skip_empty=True, file_id=file_id)
        listing_df = validate_file_listing(source)
        scored_df = score_records(parse_records(source, model.input_names), model)

    with cached(scored_df), cached(
        compute_file_outcomes(listing_df, scored_df, model.output_names)
    ) as outcomes_df:
        predictions_df = select_prediction_records(scored_df, outcomes_df, model)
        writes = [
            lambda: writer.write(predictions_df, f"{output}/success"),
            lambda: PARQUET.write(
                build_routing_manifest(outcomes_df, model, writer.mime_type),
                f"{output}/routes",
                ["route"],
            ),
        ]
        run_concurrently(spark, writes)
    return writer.read(spark, f"{output}/success", predictions_df.schema)


def _score_self_describing_files(
    spark: SparkSession,
    model: Model,
    folder: str,
    reader: SelfDescribingFormat,
    file_id: Column,
) -> tuple[DataFrame, DataFrame]:
    """Return the file listing and scored records for files with an embedded schema."""
    files_df = list_files(scan_files(spark, folder, "binaryFile")).withColumn(
        "format", F.lit(reader.file_format)
    )
    records_df = read_typed_records(files_df, model.inputs, reader.row_tag)
    scored_df = predict(
        bind_inputs(records_df, model.inputs, records_df.columns[-len(model.inputs) :]),
        model,
    )
    problem_col = F.coalesce(
        "problem", F.when(F.size(BAD_FIELDS_COLUMN) > 0, "bad_field")
    ).alias("problem")
    return (
        files_df.select(
            file_id.alias("file_id"), F.lit(None).cast("string").alias("problem")
        ),
        scored_df.select(
            file_id.alias("file_id"),
            "record_no",
            problem_col,
            MARGINS,
            *map(sql.column, model.output_names),
        ),
    )
