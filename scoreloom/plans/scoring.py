"""Batch scoring plans that apply stored models to tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions import sql
from scoreloom.jobs.audit import audit_inputs
from scoreloom.jobs.keyed_lines import merge_revised_predictions, score_lines
from scoreloom.jobs.predictions import (
    append_predictions,
    join_predictions_by_position,
    write_ordered_predictions,
)
from scoreloom.jobs.requests import write_responses
from scoreloom.models.portable import batch_scorer, row_scorer
from scoreloom.models.store import load_models_for_target, read_store
from scoreloom.operators.binding import bind_inputs
from scoreloom.operators.lines import bind_keyed_lines, build_run_counters
from scoreloom.operators.plugins import BatchPlugin, RowPlugin, parse_labels
from scoreloom.operators.scoring import (
    MARGINS,
    class_probabilities,
    predict,
    predicted_class,
    register_function,
    score,
)
from scoreloom.plans.tables import CHURN_INPUTS, LOAN_INPUTS, Tables, class_columns
from scoreloom.runtime.workspace import new_workspace_path
from scoreloom.sinks.folders import PARQUET
from scoreloom.sinks.tables import VersionedTable

RISK_BY_STATE = f"""
    SELECT coalesce('state:' || addr_state, 'no_state') AS segment, count(*) AS n_loans,
           avg(risk) AS mean_risk, max(risk) AS max_risk, count_if(risk >= 0.5D) AS n_high
    FROM (SELECT addr_state, loan_risk({", ".join(LOAN_INPUTS)}) AS risk FROM {{loans}})
    GROUP BY addr_state
"""


def score_class_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the class probabilities, predicted cooler condition and its probability for each sensor row."""
    tables = Tables(spark, sf_dir)
    model = tables.model("cooler_glm")
    return score(tables.spread("sensor_cycles"), model).select(
        "cycle_id",
        *class_columns(model),
        predicted_class(model).alias("predicted_class"),
        F.array_max(class_probabilities(model)).alias("probability"),
    )


def score_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each loan's interest rate with a regression model."""
    tables = Tables(spark, sf_dir)
    scored = score(tables.spread("loans").drop("int_rate"), tables.model("rate_gbm"))
    return scored.selectExpr("id", "int_rate AS prediction")


def score_large_ensemble(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each loan's margin and class probabilities with an ensemble of hundreds of deep trees."""
    tables = Tables(spark, sf_dir)
    model = tables.model("loan_gbm_large")
    scored = predict(bind_inputs(tables.spread("loans"), model.inputs), model)
    return scored.select(
        "id", F.col(MARGINS)[0].alias("margin"), *class_columns(model, "bad_loan")
    )


def score_typed_outputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip each account's churn class, flag, probabilities and risk points through Parquet, preserving types."""
    tables = Tables(spark, sf_dir)
    output_dir = new_workspace_path(spark, "typed-outputs")
    model = tables.model("churn_typed", "typed_models")
    scored = score(tables.spread("churn_accounts"), model, CHURN_INPUTS)
    PARQUET.write(
        scored.select(
            "account_id", *(sql.column(output.name) for output in model.outputs)
        ),
        output_dir,
    )
    output_cols = [
        "account_id",
        "predicted_class",
        "class_no",
        "leaving",
        "p_false",
        "p_true",
        "risk_points",
    ]
    return PARQUET.read(spark, output_dir).toDF(*output_cols)


def score_plugin_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict churn probabilities with a row-at-a-time plugin, naming the columns from a configured label list."""
    tables = Tables(spark, sf_dir)
    model = tables.model("churn_gbm")
    plugin = RowPlugin(
        partial(row_scorer, model), model.inputs, parse_labels("p_stay,p_leave")
    )
    scored = plugin.predict(
        bind_inputs(tables.spread("churn_accounts"), plugin.inputs, CHURN_INPUTS)
    )
    return scored.select("account_id", *plugin.output_names)


def score_plugin_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each loan's class probabilities with a batch plugin that accepts and returns pandas DataFrames."""
    tables = Tables(spark, sf_dir)
    model = tables.model("loan_gbm")
    plugin = BatchPlugin(
        partial(batch_scorer, model), model.inputs, ["bad_loan_0", "bad_loan_1"]
    )
    return plugin.predict(bind_inputs(tables.spread("loans"), plugin.inputs)).select(
        "id", *plugin.output_names
    )


def sql_function_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register a stored model as the SQL function ``loan_risk`` and use it to report risk per state."""
    tables = Tables(spark, sf_dir)
    register_function(spark, tables.model("loan_gbm"), "loan_risk", "bad_loan.1")
    return spark.sql(RISK_BY_STATE, loans=tables.spread("loans"))


def keyed_lines_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each keyed loan line with its class probabilities or its rejection reason."""
    tables = Tables(spark, sf_dir)
    model = tables.model("loan_gbm")
    results = score_lines(
        tables.spread("loan_lines"), model, new_workspace_path(spark, "keyed-lines")
    )
    bad_fields = F.expr("nullif(array_join(bad_fields, ','), '') AS bad_fields")
    return results.select(
        "line_id",
        "row_key",
        "status",
        "errors",
        bad_fields,
        *class_columns(model, "bad_loan"),
    )


def keyed_lines_run_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the counters for one scoring run over the keyed loan lines."""
    tables = Tables(spark, sf_dir)
    return bind_keyed_lines(tables.spread("loan_lines"), tables.model("loan_gbm")).agg(
        *build_run_counters()
    )


def keyed_lines_merge_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all loan risk scores to a versioned table, then upsert the score of each loan's latest revision."""
    tables = Tables(spark, sf_dir)
    output_dir = new_workspace_path(spark, "loan-scores")
    model = tables.model("loan_glm")
    scores_table = VersionedTable(spark, f"{output_dir}/table")
    scores_table.commit(
        score(tables.spread("loans"), model).selectExpr(
            "id", "`bad_loan.1`", "bigint(NULL) AS line_id"
        )
    )
    merge_revised_predictions(
        scores_table,
        "id",
        tables.spread("loan_lines"),
        ["sent_at", "line_id"],
        model,
        f"{output_dir}/quarantine",
    )
    return scores_table.read().withColumnRenamed("bad_loan.1", "bad_loan_1")


def model_input_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the raw card accounts against the inputs of each credit card default model."""
    tables = Tables(spark, sf_dir)
    models = load_models_for_target(spark, tables.path("models"), "default_next_month")
    return audit_inputs(tables.spread("credit_accounts"), models)


def predict_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append predictions to the raw card accounts using the latest model listed in an upstream handle."""
    tables = Tables(spark, sf_dir)
    store_path = tables.path("models")
    model_handle = read_store(spark, store_path).where(
        "target_name = 'default_next_month'"
    )
    scored = append_predictions(
        tables.spread("credit_accounts"),
        store_path,
        "credit_glm",
        model_handle,
        ["created_time"],
    )
    return scored.withColumnsRenamed(
        {"default_next_month.0": "p_0", "default_next_month.1": "p_1"}
    )


def predictions_positional_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write ordered predictions without a join key, then join them back to the card accounts by row position."""
    tables = Tables(spark, sf_dir)
    output_dir = new_workspace_path(spark, "ordered-predictions")
    accounts = tables.read("credit_accounts")
    model = tables.model("credit_glm")
    write_ordered_predictions(accounts, ["row_no"], model, output_dir)
    return join_predictions_by_position(accounts, ["row_no"], output_dir).select(
        "pos", "row_no", "id", *class_columns(model)
    )


def requests_reply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return responses to the logged JSON requests: one row per result element, or one row for a failed request."""
    tables = Tables(spark, sf_dir)
    responses = write_responses(
        tables.spread("score_requests"),
        tables.model("churn_gbm"),
        new_workspace_path(spark, "answers"),
    )
    last_index = "coalesce(array_size(result_numbers), array_size(result_names), 1) - 1"
    return responses.selectExpr(
        "*", f"explode(sequence(0, {last_index})) AS pos"
    ).selectExpr(
        "request_id",
        "pos",
        "rpc_id",
        "status",
        "result_numbers[pos] AS result_number",
        "result_names[pos] AS result_name",
    )
