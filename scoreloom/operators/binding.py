"""Bind DataFrame columns, or the fields of a delimited line, to a model's inputs.

A *bound* DataFrame has two extra columns: a struct of typed inputs, and ``bad_fields``, which lists the inputs whose
value is present but invalid for the type. Missing values are not errors.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FloatType,
    IntegerType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from scoreloom.functions import sql, values
from scoreloom.models.model import Input, Model

_log = logging.getLogger(__name__)

INPUTS_COLUMN = "_inputs"
BAD_FIELDS_COLUMN = "bad_fields"

TIME_TYPES = (DateType, TimestampType, TimestampNTZType)
# Type of a column that mixes numbers and strings, which can happen when it is read from multiple files.
NUMBER_OR_TEXT = StructType().add("number", "double").add("text", "string")

# Maps each numeric input type to the Spark types whose values are always valid for it.
_COMPATIBLE_SPARK_TYPES = {
    "Float64": NumericType,
    "Float32": FloatType,
    "Int64": IntegralType,
    "Int32": IntegerType,
    "Bool": BooleanType,
}
# Maps Spark types to input types. Order matters: the first match is used.
_INPUT_TYPES = (
    (StringType, "Str"),
    (BooleanType, "Bool"),
    (TIME_TYPES, "Time"),
    (IntegerType, "Int32"),
    (IntegralType, "Int64"),
    (FloatType, "Float32"),
    (NumericType, "Float64"),
)


def infer_model_inputs(
    df: DataFrame, columns: Sequence[str] | None = None
) -> list[Input]:
    """Infer model inputs for ``columns``, defaulting to all string, numeric, boolean, date and timestamp columns."""
    types = {
        field.name: next(
            (
                name
                for spark_type, name in _INPUT_TYPES
                if isinstance(field.dataType, spark_type)
            ),
            None,
        )
        for field in df.schema
    }
    if invalid_columns := [name for name in columns or () if not types.get(name)]:
        raise ValueError(
            f"these columns are absent, or of a type that no model takes: {invalid_columns}"
        )
    return [
        Input(name, types[name])
        for name in (types if columns is None else columns)
        if types[name]
    ]


def bound_input_expressions(inputs: Sequence[Input]) -> list[str]:
    """Return SQL expressions for the typed inputs of a bound DataFrame.

    Values are strings, timestamps or doubles, and null if missing or invalid.
    """
    return [f"{INPUTS_COLUMN}.x{index}" for index in range(len(inputs))]


def bind_inputs(
    df: DataFrame,
    inputs: Sequence[Input],
    columns: Sequence[str] | None = None,
    allow_absent: bool = False,
) -> DataFrame:
    """Bind columns to inputs by exact name, or by position if ``columns`` is given. All columns pass through.

    An input with no matching column raises an error, or is null in every row if ``allow_absent`` is set.
    """
    columns = [spec.name for spec in inputs] if columns is None else columns
    if len(columns) != len(inputs):
        raise ValueError(
            f"the model takes {len(inputs)} inputs, got {len(columns)} columns"
        )
    types = {field.name: field.dataType for field in df.schema}
    missing_columns = [name for name in columns if name not in types]
    if missing_columns and not allow_absent:
        raise ValueError(
            f"the table lacks these inputs of the model: {missing_columns}"
        )
    sources = [
        (sql.quote(name), types[name]) if name in types else ("NULL", StringType())
        for name in columns
    ]
    return _bind_sources(df, inputs, sources)


def resolve_input_columns(df: DataFrame, model: Model) -> list[str]:
    """Return the columns to bind: by name if ``df`` has exactly the model's inputs, otherwise all by position."""
    if sorted(df.columns) == sorted(model.input_names):
        return model.input_names
    _log.warning(
        "columns %s are not the inputs of model %r; binding by position",
        df.columns,
        model.model_id,
    )
    return df.columns


def bind_fields(
    df: DataFrame, inputs: Sequence[Input], fields_column: str
) -> DataFrame:
    """Bind a string array column to inputs by position. Inputs beyond the end of the array are null."""
    sources = [
        (f"get({sql.quote(fields_column)}, {index})", StringType())
        for index in range(len(inputs))
    ]
    return _bind_sources(df, inputs, sources)


def _bind_sources(
    df: DataFrame, inputs: Sequence[Input], sources: Sequence[tuple[str, DataType]]
) -> DataFrame:
    """Cast and validate the source expressions, adding the typed inputs and ``bad_fields``.

    Values that need the same validation are grouped into one array, which keeps the query plan small for wide models.
    """
    validation_groups: dict[tuple[str, str], list[str]] = {}
    typed_exprs, bad_field_exprs = [], []
    for spec, (source, data_type) in zip(inputs, sources):
        if spec.type == "Str":
            typed_exprs.append(values.text_or_null(f"string({source})"))
        elif spec.type == "RawStr":
            typed_exprs.append(f"string({source})")
        elif spec.type == "Time":
            typed_exprs.append(values.to_utc_time(source, data_type))
            if not isinstance(data_type, TIME_TYPES):
                parse_failed = f"{typed_exprs[-1]} IS NULL AND NOT {values.is_missing_text(f'string({source})')}"
                bad_field_exprs.append(
                    f"if({parse_failed}, {sql.text(spec.name)}, NULL)"
                )
        elif isinstance(data_type, _COMPATIBLE_SPARK_TYPES[spec.type]):
            typed_exprs.append(values.finite_or_null(source))
        else:
            source_kind = "number" if isinstance(data_type, NumericType) else "text"
            group_key = (
                spec.type,
                "either" if data_type == NUMBER_OR_TEXT else source_kind,
            )
            group = validation_groups.setdefault(group_key, [])
            value = f"_checked_{list(validation_groups).index(group_key)}[{len(group)}]"
            group.append(source)
            typed_exprs.append(f"nanvl({value}, NULL)")
            bad_field_exprs.append(f"if(isnan({value}), {sql.text(spec.name)}, NULL)")

    inputs_struct = sql.struct(
        {f"x{index}": value for index, value in enumerate(typed_exprs)}
    )
    if not bad_field_exprs:
        return df.selectExpr(
            "*",
            f"{inputs_struct} AS {INPUTS_COLUMN}",
            f"array()::ARRAY<STRING> AS {BAD_FIELDS_COLUMN}",
        )
    array_exprs = (
        f"{_validate_sources_sql(group, *group_key)} AS _checked_{index}"
        for index, (group_key, group) in enumerate(validation_groups.items())
    )
    bound_expr = sql.pushdown_barrier(
        {
            INPUTS_COLUMN: inputs_struct,
            BAD_FIELDS_COLUMN: f"array_compact({sql.array(bad_field_exprs)})",
        }
    )
    return df.selectExpr("*", *array_exprs).selectExpr(
        *map(sql.quote, df.columns), bound_expr
    )


def _validate_sources_sql(
    sources: Sequence[str], input_type: str, source_kind: str
) -> str:
    """Build SQL that validates the sources against ``input_type``.

    It evaluates to an array of doubles, with null for missing values and NaN for invalid ones.
    """
    if source_kind == "either":
        array_exprs = (
            _validate_sources_sql(
                [f"{source}.{kind}" for source in sources], input_type, kind
            )
            for kind in NUMBER_OR_TEXT.names
        )
        return f"zip_with({', '.join(array_exprs)}, (number, text) -> coalesce(number, text))"
    cast_expr = values.cast_to_input_type("number", input_type, "raw")
    is_numeric = source_kind == "number"
    if is_numeric:
        number_expr = values.finite_or_null("raw")
        is_missing = "number IS NULL"
    else:
        parse = values.parse_truth if input_type == "Bool" else values.parse_number
        number_expr = parse("raw")
        is_missing = values.is_missing_text("raw")
    raw_array = sql.array(
        f"CAST({source} AS {'DOUBLE' if is_numeric else 'STRING'})"
        for source in sources
    )
    validated_expr = f"coalesce({cast_expr}, if({is_missing}, NULL, double('NaN')))"
    return f"zip_with({raw_array}, transform({raw_array}, raw -> {number_expr}), (raw, number) -> {validated_expr})"
