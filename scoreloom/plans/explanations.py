"""Explainability plans for the stored models and their predictions."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.explain.reports import (
    write_forecast_error_report,
    report_importance,
    write_partial_dependence_report,
)
from scoreloom.explain.shapley import (
    explain_classes,
    explain_rows,
    compute_reason_codes,
)
from scoreloom.plans.tables import CHURN_INPUTS, RIG_SERIES, Tables
from scoreloom.runtime.workspace import new_workspace_path, get_target_partition_count
from scoreloom.sinks.datasets import DatasetStore


def _create_report_store(spark: SparkSession) -> DatasetStore:
    return DatasetStore(spark, new_workspace_path(spark, "reports"))


def shapley_linear(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-loan Shapley values and bias, in log-odds, for the linear loan default model."""
    tables = Tables(spark, sf_dir)
    return explain_rows(tables.spread("loans"), tables.model("loan_glm"), ["id"])


def shapley_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-account Shapley values and bias, in log-odds, for the boosted churn model."""
    tables = Tables(spark, sf_dir)
    return explain_rows(
        tables.spread("churn_accounts"),
        tables.model("churn_gbm"),
        ["account_id"],
        CHURN_INPUTS,
    )


def shapley_trees_multiclass(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-cycle Shapley values and bias for each class margin of the boosted cooler model."""
    tables = Tables(spark, sf_dir)
    cycles = (
        tables.read("sensor_cycles")
        .repartition(get_target_partition_count(spark), "cycle_id")
        .dropDuplicates(["cycle_id"])
    )
    return explain_classes(cycles, tables.model("cooler_gbm"), ["cycle_id"])


def shapley_reason_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return up to three reason codes per loan: the features that increase its risk the most."""
    tables = Tables(spark, sf_dir)
    reason_codes = compute_reason_codes(
        tables.spread("loans"), tables.model("loan_glm"), ["id"], top=3
    )
    return reason_codes.selectExpr(
        "id", "place", "feature", "contribution", "`bad_loan.1` AS bad_loan_1"
    )


def interpret_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the boosted loan default model's features by mean absolute Shapley value over all loans."""
    tables = Tables(spark, sf_dir)
    store = _create_report_store(spark)
    return store.load(
        report_importance(
            store, tables.model("loan_gbm"), tables.spread("loans"), "bad_loan"
        )
    )


def interpret_multiclass_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the sensors by mean absolute contribution to the boosted cooler model's three class margins."""
    tables = Tables(spark, sf_dir)
    store = _create_report_store(spark)
    return store.load(
        report_importance(
            store, tables.model("cooler_gbm"), tables.distinct_cycles(), "cool_cond_y"
        )
    )


def interpret_partial_dependence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the partial dependence of predicted risk on interest rate, debt-to-income and credit utilisation."""
    tables = Tables(spark, sf_dir)
    store = _create_report_store(spark)
    model = tables.model("loan_gbm")
    input_cols = ["int_rate", "dti", "revol_util"]
    return store.load(
        write_partial_dependence_report(
            store, model, tables.spread("loans"), "bad_loan", input_cols
        )
    )


def interpret_timeseries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the RMSE and MAE of the stored cooling power forecast model per rig and week."""
    tables = Tables(spark, sf_dir)
    store = _create_report_store(spark)
    report_key = write_forecast_error_report(
        store,
        tables.model("power_forecast"),
        tables.read("sensor_cycles"),
        RIG_SERIES,
        "week",
    )
    return store.load(report_key).selectExpr(
        "rig_id", "period_start AS week_start", "n", "rmse", "mae"
    )
