"""Validate and score lines of delimited text. Rejected lines stay in the result with a rejection reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import delimited, sql
from scoreloom.models.model import Model
from scoreloom.operators.binding import BAD_FIELDS_COLUMN, bind_fields
from scoreloom.operators.scoring import MARGINS, predict

SCORED = "scored"
WRONG_ARITY = "wrong_arity"
BAD_FIELD = "bad_field"


def is_scored() -> Column:
    return F.col("status") == SCORED


def bind_keyed_lines(
    lines_df: DataFrame, model: Model, column: str = "raw_line", separator: str = ","
) -> DataFrame:
    """Parse and validate lines that contain a key followed by exactly the model's inputs, with no quoting.

    The bound DataFrame also has ``row_key``, ``status`` and ``errors``. ``errors`` is the size of ``bad_fields``, or 1
    if the field count is wrong, in which case ``bad_fields`` is null.
    """
    split_df = lines_df.selectExpr(
        "*", f"{delimited.split_fields(sql.quote(column), separator)} AS _all"
    )
    fields_expr = f"if(size(_all) = {len(model.inputs) + 1}, slice(_all, 2, {len(model.inputs)}), NULL)"
    return _bind_fields_with_status(
        split_df.selectExpr(
            "* EXCEPT (_all)", "_all[0] AS row_key", f"{fields_expr} AS _fields"
        ),
        model,
    )


def score_keyed_lines(
    lines_df: DataFrame, model: Model, column: str = "raw_line", separator: str = ","
) -> DataFrame:
    """Validate lines with :func:`bind_keyed_lines` and add the model outputs, which are null for rejected lines."""
    return predict(bind_keyed_lines(lines_df, model, column, separator), model).drop(
        MARGINS
    )


def score_csv_lines(
    lines_df: DataFrame,
    model: Model,
    column: str = "raw_line",
    allow_short: bool = True,
) -> DataFrame:
    """Score CSV lines, binding fields to inputs by position and adding columns as :func:`score_keyed_lines` does.

    With ``allow_short``, omitted trailing fields are treated as missing. Lines with too many fields are rejected.
    """
    split_df = lines_df.selectExpr(
        "*", f"{delimited.parse_csv_fields(sql.quote(column))} AS _all"
    )
    fields_expr = (
        f"if(size(_all) {'<=' if allow_short else '='} {len(model.inputs)}, _all, NULL)"
    )
    bound_df = _bind_fields_with_status(
        split_df.selectExpr("* EXCEPT (_all)", f"{fields_expr} AS _fields"), model
    )
    return predict(bound_df, model).drop(MARGINS)


def _bind_fields_with_status(split_df: DataFrame, model: Model) -> DataFrame:
    """Bind the ``_fields`` array and add ``status`` and ``errors``. A null array indicates a wrong field count."""
    return bind_fields(split_df, model.inputs, "_fields").selectExpr(
        f"* EXCEPT (_fields, {BAD_FIELDS_COLUMN})",
        f"if(_fields IS NULL, '{WRONG_ARITY}', if(size({BAD_FIELDS_COLUMN}) = 0, '{SCORED}', '{BAD_FIELD}')) AS status",
        f"if(_fields IS NULL, 1, size({BAD_FIELDS_COLUMN})) AS errors",
        f"if(_fields IS NULL, NULL, {BAD_FIELDS_COLUMN}) AS {BAD_FIELDS_COLUMN}",
    )


def get_rejected_lines(scored_df: DataFrame, model: Model) -> DataFrame:
    """Return the rejected lines to quarantine, with their raw text and rejection reason."""
    return scored_df.where(~is_scored()).drop(*model.output_names)


def build_run_counters() -> list[Column]:
    """Return aggregates over scored lines: ``rows_read``, ``rows_scored``, ``rows_rejected`` and ``errors``."""
    return [
        F.count("*").alias("rows_read"),
        F.count_if(is_scored()).alias("rows_scored"),
        F.count_if(~is_scored()).alias("rows_rejected"),
        F.zeroifnull(F.sum("errors")).alias("errors"),
    ]


def format_prediction_line(model: Model, prefix: str = "") -> Column:
    """Format a scored row's outputs as one line of text, to six decimal places."""
    return F.concat(
        F.lit(prefix), F.expr(delimited.format_numeric_line(model.output_names))
    )
