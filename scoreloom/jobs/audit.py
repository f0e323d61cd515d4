"""Validate a table against model input schemas before deployment."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoreloom.functions import sql
from scoreloom.models.model import Input, Model
from scoreloom.operators.binding import (
    BAD_FIELDS_COLUMN,
    bind_inputs,
    bound_input_expressions,
)

_log = logging.getLogger(__name__)


def describe_model(model: Model, table: str = "<table>", key: str = "<key>") -> str:
    """Return a summary of a model's metadata, inputs and outputs, with a suggested query to select its inputs."""
    select_list = ", ".join(
        '"' + name.replace('"', '""') + '"' for name in model.input_names
    )
    outputs = model.outputs or [(name, "Float64") for name in model.output_names]
    return "\n".join(
        [
            f"model {model.model_id}, uuid {model.model_uuid}, created {model.created_time}",
            *(
                f"input {index}: {name} ({data_type})"
                for index, (name, data_type) in enumerate(model.inputs)
            ),
            *(
                f"output {index}: {name} ({data_type})"
                for index, (name, data_type, *_) in enumerate(outputs)
            ),
            f"suggested selection: SELECT {key}, {select_list} FROM {table}",
        ]
    )


def audit_inputs(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Report, for each model input, whether the column exists and its counts of missing, invalid and valid values.

    All models are checked in a single scan, and their descriptions are logged.
    """
    if not models:
        raise ValueError("at least one model is required")
    for model in models:
        _log.info("%s", describe_model(model))
    unique_inputs = list(
        dict.fromkeys(model_input for model in models for model_input in model.inputs)
    )
    checks = [
        Input(str(index), model_input.type)
        for index, model_input in enumerate(unique_inputs)
    ]
    bound_df = bind_inputs(
        df,
        checks,
        [model_input.name for model_input in unique_inputs],
        allow_absent=True,
    )
    counts_df = bound_df.selectExpr(
        "count(*) AS n_rows",
        f"{sql.array(f'count({value})' for value in bound_input_expressions(checks))} AS ok",
        f"{sql.array(f'count_if(array_contains({BAD_FIELDS_COLUMN}, {sql.text(check.name)}))' for check in checks)} AS bad",
    )
    input_metadata = sql.array(
        f"""struct({sql.text(model.model_id)} AS model_id, {index} AS input_index,
                   {sql.text(model_input.name)} AS input_name, {sql.text(model_input.type)} AS input_type,
                   {model_input.name in df.columns} AS present, {unique_inputs.index(model_input)} AS place)"""
        for model in models
        for index, model_input in enumerate(model.inputs)
    )
    return counts_df.selectExpr(f"inline({input_metadata})", "*").selectExpr(
        "* EXCEPT (place, ok, bad)",
        "n_rows - bad[place] - ok[place] AS n_missing",
        "bad[place] AS n_bad",
        "ok[place] AS n_ok",
    )
