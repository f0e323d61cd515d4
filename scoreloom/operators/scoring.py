"""Batch and streaming scoring: one lookup per table in the model's steps, followed by a projection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.features.steps import apply_steps
from scoreloom.functions import sql, values
from scoreloom.models.expressions import features_sql, link_sql, margins_sql
from scoreloom.models.inlining import inline_steps
from scoreloom.models.leaves import LeafMasks
from scoreloom.models.model import OUTPUT_TYPES, Model
from scoreloom.operators.batches import map_to_arrays
from scoreloom.operators.binding import (
    BAD_FIELDS_COLUMN,
    INPUTS_COLUMN,
    bind_inputs,
    bound_input_expressions,
)

MARGINS = "model_margins"

# Larger ensembles take longer to plan as expressions than to score in Arrow batches.
MAX_EXPRESSION_NODES = 3000


def score(
    df: DataFrame,
    model: Model,
    columns: Sequence[str] | None = None,
    allow_absent: bool = False,
) -> DataFrame:
    """Append the model's outputs to each row, binding inputs with :func:`~scoreloom.operators.binding.bind_inputs`.

    Rows with an invalid field get null outputs. An output whose name collides with an existing column, such as a
    regression model's target, gets the suffix ``.predicted``.
    """
    temp_names = [f"_output_{index}" for index in range(len(model.output_names))]
    output_cols = (
        value.alias(f"{name}.predicted" if name in df.columns else name)
        for name, value in result_columns(model, temp_names).items()
    )
    scored_df = predict(
        bind_inputs(df, model.inputs, columns, allow_absent), model, temp_names
    )
    return scored_df.select(*map(sql.column, df.columns), *output_cols)


def result_columns(
    model: Model, names: Sequence[str] | None = None
) -> dict[str, Column]:
    """Return the declared, typed output columns for a :func:`predict` result, or the raw ones if none are declared."""
    raw_cols = [*map(sql.column, names or model.output_names)]
    if not model.outputs:
        return dict(zip(model.output_names, raw_cols))
    argmax = (
        F.array_position(F.array(*raw_cols), F.array_max(F.array(*raw_cols))) - 1
    ).cast("int")
    builders = {
        "probability": lambda output: raw_cols[model.classes.index(output.class_name)],
        "label": lambda output: F.get(F.lit(list(model.classes)), argmax),
        "place": lambda output: argmax,
        "flag": lambda output: argmax == model.classes.index(output.class_name),
        "points": lambda output: F.floor(F.col(MARGINS)[0] * output.factor),
    }
    return {
        output.name: builders[output.kind](output).cast(OUTPUT_TYPES[output.type])
        for output in model.outputs
    }


def feature_columns(model: Model) -> list[str]:
    return [f"_feature_{index}" for index in range(len(model.features))]


def with_features(bound_df: DataFrame, model: Model) -> DataFrame:
    """Replace the bound inputs with the model's features, named as in :func:`feature_columns`."""
    input_exprs, passthrough = (
        dict(zip(model.input_names, bound_input_expressions(model.inputs))),
        f"* EXCEPT ({INPUTS_COLUMN})",
    )
    if model.steps:
        # Steps see only the inputs, so other columns, such as a fold or label, cannot affect them or be overwritten.
        aliased_inputs = (
            f"{value} AS {sql.quote(name)}" for name, value in input_exprs.items()
        )
        bound_df = apply_steps(
            bound_df.selectExpr(f"struct({passthrough}) AS _row", *aliased_inputs),
            model.steps,
        )
        input_exprs, passthrough = {}, "_row.*"
    features = zip(features_sql(model.features, input_exprs), feature_columns(model))
    return bound_df.selectExpr(
        passthrough, *(f"{value} AS {name}" for value, name in features)
    )


def with_outputs(
    features_df: DataFrame, model: Model, names: Sequence[str] | None = None
) -> DataFrame:
    """Replace the feature columns with the ``model_margins`` array and the outputs, optionally renamed to ``names``."""
    features = feature_columns(model)
    if len(model.nodes) > MAX_EXPRESSION_NODES:
        margins = map_to_arrays(LeafMasks(model).margins, features)
    else:
        margins = F.expr(margins_sql(model, features))
    passthrough = [
        sql.quote(name) for name in features_df.columns if name not in features
    ]
    link_exprs = link_sql(model)
    scored_df = features_df.select(*passthrough, margins.alias("_margins"))
    for name, value in link_exprs.items():
        scored_df = scored_df.selectExpr("*", f"{value} AS {name}")
    sources = {MARGINS: "_margins", "_outputs": "_outputs"}
    masked_exprs = {
        name: f"if(size({BAD_FIELDS_COLUMN}) = 0, {source}, NULL)"
        for name, source in sources.items()
    }
    masked_df = scored_df.selectExpr(*passthrough, sql.pushdown_barrier(masked_exprs))
    outputs = (
        f"_outputs[{index}] AS {sql.quote(name)}"
        for index, name in enumerate(names or model.output_names)
    )
    return masked_df.selectExpr(*passthrough, MARGINS, *outputs)


def predict(
    bound_df: DataFrame, model: Model, names: Sequence[str] | None = None
) -> DataFrame:
    """Replace the bound inputs with ``model_margins`` and the outputs, all null for rows with an invalid field."""
    return with_outputs(with_features(bound_df, model), model, names)


def class_probabilities(model: Model) -> Column:
    """Return the outputs of a scored DataFrame as one array, in class order."""
    return F.array(*map(sql.column, model.output_names))


def predicted_class(model: Model) -> Column:
    """Return the most probable class for each scored row, breaking ties by class order."""
    probabilities = class_probabilities(model)
    position = F.array_position(probabilities, F.array_max(probabilities))
    return F.get(F.lit(list(model.classes)), (position - 1).cast("int"))


def class_index(classes: Sequence[str], label: str) -> Column:
    """Return the zero-based index in ``classes`` of the label cast to string, or null if it is not found."""
    position = F.array_position(F.lit(list(classes)), sql.column(label).cast("string"))
    return F.when(position > 0, position - 1).cast("int")


def lineage_columns(model: Model) -> dict[str, Column]:
    """Return columns identifying the model that produced a prediction."""
    return {
        "model_uuid": F.lit(model.model_uuid),
        "model_created_time": F.lit(model.created_time.isoformat()).cast(
            "timestamp_ntz"
        ),
    }


def register_function(
    spark: SparkSession, model: Model, name: str, output: str | None = None
) -> None:
    """Register a model as a temporary SQL function that takes the model's inputs in order.

    The function returns the named output, or a struct of all outputs. Spark inlines it, so queries run without Python.
    A null argument is treated as missing, and one that is invalid for its input type yields null, as in :func:`score`.
    The model's steps must be supported by :func:`~scoreloom.models.inlining.inline_steps`. Filtering on the result
    makes Spark copy each feature into every branch, which adds a few seconds of planning time for tree models.
    """
    if output is not None and output not in model.output_names:
        raise ValueError(
            f"model {model.model_id!r} has outputs {model.output_names}, not {output!r}"
        )
    model, parameters, inputs, invalid_conditions = (
        inline_steps(model),
        [],
        {},
        ["false"],
    )
    for index, field in enumerate(model.inputs):
        argument = f"x{index}"
        parameters.append(f"{argument} {'DOUBLE' if field.is_number else 'STRING'}")
        if field.is_number:
            inputs[field.name] = values.cast_to_input_type(
                argument, field.type, argument
            )
            invalid_conditions += [
                f"{inputs[field.name]} IS NULL AND {values.finite_or_null(argument)} IS NOT NULL"
            ] * (field.type != "Float64")
        else:
            inputs[field.name] = (
                values.text_or_null(argument) if field.type == "Str" else argument
            )
    outputs = {
        output_name: f"_outputs[{i}]"
        for i, output_name in enumerate(model.output_names)
    }
    result_sql = outputs.get(output) or sql.struct(outputs)
    for variable, value in reversed(link_sql(model).items()):
        result_sql = sql.let(variable, value, result_sql)
    features = feature_columns(model)
    # Spark evaluates each SQL function argument once, so nested calls act like the projections in ``predict``.
    margins_fn = sql.quote(f"{name}_margins")
    link_fn = sql.quote(f"{name}_link")
    call_sql = (
        f"{link_fn}({margins_fn}({', '.join(features_sql(model.features, inputs))}))"
    )
    definitions = {
        f"{margins_fn}({', '.join(f'{feature} DOUBLE' for feature in features)})": margins_sql(
            model, features
        ),
        f"{link_fn}(_margins ARRAY<DOUBLE>)": result_sql,
        f"{sql.quote(name)}({', '.join(parameters)})": f"if({' OR '.join(invalid_conditions)}, NULL, {call_sql})",
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
