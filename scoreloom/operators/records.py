"""Score files of records with all-or-nothing semantics per file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import delimited, json_values, sql, values
from scoreloom.models.model import Model
from scoreloom.operators.binding import BAD_FIELDS_COLUMN, INPUTS_COLUMN, bind_fields
from scoreloom.operators.lookup import join_lookup_table
from scoreloom.operators.plugins import Plugin
from scoreloom.operators.scoring import MARGINS, predict, result_columns
from scoreloom.sources.text_files import TextFiles

LAYOUTS = ("csv", "csv_bare", "jsonl")


def _header_indices_sql(names: Sequence[str]) -> str:
    """Build SQL for the index of each name's last occurrence in ``header``, or null if it is absent."""
    names_sql = sql.array(map(sql.text, names))
    return f"transform({names_sql}, name -> size(header) - int(nullif(array_position(reverse(header), name), 0)))"


def _resolve_declared_layout(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Map fields to inputs using the declared layout: by header name for ``csv``, by position for ``csv_bare``."""
    has_header = "layout = 'csv'"
    return files.selectExpr(
        "*", f"{delimited.parse_csv_fields('first_line')} AS header"
    ).selectExpr(
        "* EXCEPT (header)",
        f"int({has_header}) AS header_lines",
        "if(layout = 'csv_bare', 'position', 'name') AS binding",
        f"if({has_header}, {_header_indices_sql(names)}, sequence(0, {len(names) - 1})) AS places",
        f"if({has_header}, size(header), {len(names)}) AS width",
    )


def _infer_csv_layout(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Treat a first line with no numeric fields as a header. Bind by name only if it lists exactly the inputs."""
    header_matches = f"sort_array(header) = {sql.array(map(sql.text, sorted(names)))}"
    return files.selectExpr(
        "*", f"{delimited.parse_csv_fields('first_line')} AS header"
    ).selectExpr(
        "* EXCEPT (header)",
        f"int({values.has_no_numeric_fields('header')}) AS header_lines",
        f"if({header_matches}, 'name', 'position') AS binding",
        f"if({header_matches}, {_header_indices_sql(names)}, sequence(0, {len(names) - 1})) AS places",
        f"{len(names)} AS width",
    )


def parse_records(
    files: TextFiles, names: Sequence[str], infer_header: bool = False
) -> DataFrame:
    """Return one row per record: ``file_id``, ``record_no``, ``binding``, ``has_header``, ``texts`` and ``problem``.

    ``texts`` holds the values of the named columns, and ``problem`` holds the error code of a malformed record. Empty
    lines are skipped. With ``infer_header``, CSV headers are detected from file contents, not the declared layout.
    """
    resolve_layout = _infer_csv_layout if infer_header else _resolve_declared_layout
    lines_df = files.lines(
        lambda first_lines_df: resolve_layout(first_lines_df, names)
    ).where("line_no >= header_lines")
    json_fields = f"transform({json_values.extract_document_fields('line', names)}, value -> {json_values.content('value')})"
    fields_df = lines_df.selectExpr(
        "*",
        f"if(layout = 'jsonl', {json_fields}, {delimited.parse_csv_fields('line')}) AS fields",
    )
    error_sql = """CASE WHEN layout = 'jsonl' THEN if(fields IS NULL, 'not_an_object', NULL)
                      WHEN size(fields) != width THEN 'wrong_arity'
                      WHEN exists(places, place -> place IS NULL) THEN 'absent_column' END"""
    return fields_df.selectExpr(
        "file_id",
        "line_no - header_lines AS record_no",
        "binding",
        "header_lines > 0 AS has_header",
        "if(layout = 'jsonl', fields, transform(places, place -> get(fields, place))) AS texts",
        f"{error_sql} AS problem",
    )


def score_records(records_df: DataFrame, scorer: Model | Plugin) -> DataFrame:
    """Score parsed records, replacing ``texts`` with the outputs. Invalid input values also set ``problem``."""
    bound_df = bind_fields(records_df, scorer.inputs, "texts").drop("texts")
    if isinstance(scorer, Plugin):
        scored_df = scorer.predict(
            bound_df.withColumn(
                INPUTS_COLUMN, F.when(F.isnull("problem"), F.col(INPUTS_COLUMN))
            )
        )
    else:
        scored_df = predict(bound_df, scorer)
    return scored_df.selectExpr(
        *(name for name in records_df.columns if name not in ("texts", "problem")),
        f"coalesce(problem, if(size({BAD_FIELDS_COLUMN}) > 0, 'bad_field', NULL)) AS problem",
        *map(sql.quote, scorer.output_names),
        *([MARGINS] if isinstance(scorer, Model) and scorer.outputs else []),
    )


def compute_file_outcomes(
    listing_df: DataFrame, scored_df: DataFrame, output_names: Sequence[str]
) -> DataFrame:
    """Return one row per listed file: ``file_id``, ``problem``, ``record_count`` and ``first_outputs``.

    ``listing_df`` has ``file_id`` and a file-level ``problem``. A file with no file-level or record-level errors
    succeeds, even if it has no records. A failed file has a count of 0 and no outputs.
    """
    summary_df = scored_df.groupBy("file_id").agg(
        F.count("*").alias("records"),
        *(
            F.expr(f"max(if(record_no = 0, {name}, NULL)) AS {name}")
            for name in map(sql.quote, output_names)
        ),
    )
    malformed_df = scored_df.where("problem IS NOT NULL")
    first_errors_df = malformed_df.groupBy("file_id").agg(
        F.min_by("problem", "record_no").alias("first")
    )
    joined_df = listing_df.join(summary_df, "file_id", "left").join(
        first_errors_df, "file_id", "left"
    )
    return joined_df.withColumn("problem", F.coalesce("problem", "first")).selectExpr(
        "file_id",
        "problem",
        "if(problem IS NULL, zeroifnull(records), 0L) AS record_count",
        f"if(problem IS NULL AND records > 0, {sql.array(map(sql.quote, output_names))}, NULL) AS first_outputs",
    )


def validate_file_listing(files: TextFiles) -> DataFrame:
    """Build the listing for :func:`compute_file_outcomes`, flagging unreadable files and unknown layouts."""
    error_code = F.when(~F.col("readable"), "unreadable").when(
        ~F.col("layout").isin(*LAYOUTS), "unknown_layout"
    )
    return files.listing().select("file_id", error_code.alias("problem"))


def with_file_failure(df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Add the file's error code to each row as ``failure``, null on success. Store or cache ``outcomes_df`` first."""
    failed_files_df = outcomes_df.where("problem IS NOT NULL").selectExpr(
        "file_id", "problem AS failure"
    )
    return join_lookup_table(df, failed_files_df, ["file_id"])


def filter_successful_records(
    scored_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    """Keep only the scored records from successful files."""
    return (
        with_file_failure(scored_df, outcomes_df)
        .where("failure IS NULL")
        .drop("failure", "problem")
    )


def select_prediction_records(
    scored_df: DataFrame, outcomes_df: DataFrame, model: Model
) -> DataFrame:
    """Select ``file_id``, ``record_no`` and the outputs, with the model's names and types, for successful files."""
    output_cols = (value.alias(name) for name, value in result_columns(model).items())
    return filter_successful_records(scored_df, outcomes_df).select(
        "file_id", "record_no", *output_cols
    )


def build_routing_manifest(
    outcomes_df: DataFrame, model: Model, mime_type: str
) -> DataFrame:
    """Return one row per file and ``route``: ``failure`` alone, or ``original`` plus ``success`` with attributes."""
    route = F.explode(
        F.when(F.isnull("problem"), F.lit(["success", "original"])).otherwise(
            F.lit(["failure"])
        )
    )
    attributes = {
        "record_count": F.col("record_count"),
        "mime_type": mime_type,
        "model_uuid": model.model_uuid,
    }
    return outcomes_df.withColumn("route", route).select(
        "file_id",
        "route",
        "problem",
        *(
            F.when(F.col("route") == "success", value).alias(name)
            for name, value in attributes.items()
        ),
    )
