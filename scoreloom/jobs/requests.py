"""Handle JSON-RPC scoring requests from a batch or streaming DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.explain.shapley import CONTRIBUTIONS, with_contributions
from scoreloom.functions import json_values, sql
from scoreloom.models.model import Model
from scoreloom.operators.binding import BAD_FIELDS_COLUMN, bind_fields
from scoreloom.operators.scoring import with_features, with_outputs
from scoreloom.sinks.folders import PARQUET

# Supported JSON-RPC methods.
SCORE_METHOD = "score"
COLUMN_NAMES_METHOD = "get_transformed_column_names"


def _parse_requests(requests_df: DataFrame, model: Model, body_col: str) -> DataFrame:
    request_expr = json_values.extract_document_fields(
        sql.quote(body_col), ["id", "method", "params"]
    )
    params_expr = json_values.extract_fields("_call[2]", ["row", "pred_contribs"])
    row_expr = json_values.extract_fields("_params[0]", model.input_names)
    parsed_exprs = {
        "_is_object": "_call IS NOT NULL",
        "_id": "_call[0]",
        "_method": json_values.content("_call[1]"),
        "_explain": json_values.is_true("_params[1]"),
        "_row": f"transform({row_expr}, value -> {json_values.content('value')})",
    }
    return (
        requests_df.selectExpr("*", f"{request_expr} AS _call")
        .selectExpr("*", f"{params_expr} AS _params")
        .selectExpr("* EXCEPT (_call, _params)", sql.pushdown_barrier(parsed_exprs))
    )


def _with_requested_contributions(
    requests_df: DataFrame, model: Model, body_col: str
) -> DataFrame:
    """Parse requests and add features and any requested contributions. Only rows that need the latter leave the JVM."""

    def parse_and_featurize(df: DataFrame) -> DataFrame:
        return with_features(
            bind_fields(_parse_requests(df, model, body_col), model.inputs, "_row"),
            model,
        )

    should_explain = f"(_explain AND _method = '{SCORE_METHOD}' AND _row IS NOT NULL AND size({BAD_FIELDS_COLUMN}) = 0) <=> true"
    # Requesting contributions requires the JSON literal true, which has only one spelling.
    # Prefilter on it so this branch skips parsing bodies that don't contain it.
    explain_df = parse_and_featurize(
        requests_df.where(sql.column(body_col).contains("true"))
    ).where(should_explain)
    remaining_df = parse_and_featurize(requests_df).where(f"NOT ({should_explain})")
    return remaining_df.unionByName(
        with_contributions(explain_df, model), allowMissingColumns=True
    )


def build_responses(
    requests_df: DataFrame, model: Model, body_col: str = "body"
) -> DataFrame:
    """Add ``rpc_id``, ``status``, ``result_numbers``, ``result_names``, the model's outputs and the JSON ``reply``.

    The status is ``bad_request`` (the body is not a JSON object), ``unknown_method``, ``bad_params`` (the row is not
    an object or has an invalid field) or ``ok``. ``score`` returns the model outputs, or the contributions and bias if
    ``pred_contribs`` is true. ``get_transformed_column_names`` returns the feature names. Failed requests have a null
    result and reply.
    """
    scored_df = with_outputs(
        _with_requested_contributions(requests_df, model, body_col), model
    )
    status = f"""CASE WHEN NOT _is_object THEN 'bad_request'
                      WHEN _method = '{COLUMN_NAMES_METHOD}' THEN 'ok'
                      WHEN NOT _method <=> '{SCORE_METHOD}' THEN 'unknown_method'
                      WHEN _row IS NULL OR size({BAD_FIELDS_COLUMN}) > 0 THEN 'bad_params'
                      ELSE 'ok' END"""
    is_scored = f"status = 'ok' AND _method = '{SCORE_METHOD}'"
    output_cols = [*map(sql.quote, model.output_names)]
    results_df = scored_df.selectExpr("*", f"{status} AS status").selectExpr(
        *map(sql.quote, requests_df.columns),
        "_id",
        f"{json_values.integer('_id')} AS rpc_id",
        "status",
        f"if({is_scored}, if(_explain, {CONTRIBUTIONS}, {sql.array(output_cols)}), NULL) AS result_numbers",
        f"if(_method = '{COLUMN_NAMES_METHOD}', {sql.array(map(sql.text, model.feature_names))}, NULL) AS result_names",
        *(f"if({is_scored}, {name}, NULL) AS {name}" for name in output_cols),
    )
    reply = F.concat(
        F.lit('{"jsonrpc":"2.0","id":'),
        F.expr(json_values.json_text("_id")),
        F.lit(',"result":'),
        F.coalesce(F.to_json("result_numbers"), F.to_json("result_names")),
        F.lit("}"),
    )
    return results_df.withColumn("reply", reply).drop("_id")


def route_responses(requests_df: DataFrame, model: Model) -> DataFrame:
    """Build responses with a ``route`` of ``replies`` or ``failed``. Failed requests keep their ``body`` and status."""
    is_ok = F.col("status") == "ok"
    routing_cols = {
        "route": F.when(is_ok, "replies").otherwise("failed"),
        "body": F.when(~is_ok, F.col("body")),
    }
    return build_responses(requests_df, model).withColumns(routing_cols)


def write_responses(requests_df: DataFrame, model: Model, output: str) -> DataFrame:
    """Write one response per request under ``route=replies`` or ``route=failed`` and return the written rows."""
    responses_df = route_responses(requests_df, model)
    PARQUET.write(responses_df, output, partition_by=["route"])
    return PARQUET.read(requests_df.sparkSession, output, responses_df.schema)
