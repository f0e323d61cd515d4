"""Evaluation plans for the stored models. Loan metrics are reported overall and per state."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions import sql, values
from scoreloom.metrics import classification, ranking, regression
from scoreloom.metrics.scorers import compare_models
from scoreloom.metrics.segments import with_segments
from scoreloom.models.model import Model
from scoreloom.models.store import load_models_for_target
from scoreloom.operators.scoring import class_index, class_probabilities, score
from scoreloom.plans.tables import Tables, is_defaulted, is_labelled_loan


def _score_labelled_loans(tables: Tables, model_id: str) -> DataFrame:
    return score(
        tables.spread("loans").where(is_labelled_loan()), tables.model(model_id)
    )


def _compute_loan_default_metric(
    metric_fn: Callable, tables: Tables, model_id: str = "loan_gbm"
) -> DataFrame:
    segmented = with_segments(
        _score_labelled_loans(tables, model_id), "addr_state", "state"
    )
    return metric_fn(segmented, is_defaulted(), sql.column("bad_loan.1"), ["segment"])


def _compute_interest_rate_metric(metric_fn: Callable, tables: Tables) -> DataFrame:
    actual_rate = F.expr(values.reading("int_rate"))
    scored = score(
        tables.spread("loans").where(actual_rate.isNotNull()), tables.model("rate_gbm")
    )
    return metric_fn(
        with_segments(scored, "addr_state", "state"),
        actual_rate,
        sql.column("int_rate.predicted"),
        ["segment"],
    )


def _score_labelled_cycles(tables: Tables, model: Model) -> DataFrame:
    cycles = tables.distinct_cycles().withColumn(
        "label", class_index(model.classes, "cool_cond_y")
    )
    return score(cycles.where("label IS NOT NULL"), model)


def metric_auc_gini(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact AUC and Gini coefficient of the loan default model."""
    return _compute_loan_default_metric(ranking.auc, Tables(spark, sf_dir))


def metric_auc_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate AUC to within 0.002 for the linear loan default model, whose scores are nearly all distinct."""
    return _compute_loan_default_metric(
        ranking.approximate_auc, Tables(spark, sf_dir), "loan_glm"
    )


def metric_aucpr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the area under the loan default model's precision-recall curve."""
    return _compute_loan_default_metric(ranking.aucpr, Tables(spark, sf_dir))


def metric_confusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the loan default model's confusion matrix and derived metrics at threshold 0.5."""
    return _compute_loan_default_metric(classification.confusion, Tables(spark, sf_dir))


def metric_threshold_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the loan default model's confusion counts and rates at every threshold over all labelled loans."""
    scored = _score_labelled_loans(Tables(spark, sf_dir), "loan_gbm")
    return ranking.threshold_curve(scored, is_defaulted(), sql.column("bad_loan.1"))


def metric_accuracy_logloss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the linear cooler model's accuracy and log loss per rig."""
    tables = Tables(spark, sf_dir)
    model = tables.model("cooler_glm")
    scored = _score_labelled_cycles(tables, model)
    return classification.accuracy_and_log_loss(
        scored, F.col("label"), class_probabilities(model), ["rig_id"]
    )


def metric_macro_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the boosted cooler model's one-vs-rest AUC per class and the macro average."""
    tables = Tables(spark, sf_dir)
    model = tables.model("cooler_gbm")
    scored = _score_labelled_cycles(tables, model)
    return ranking.macro_auc(
        scored, F.col("label"), class_probabilities(model), model.classes
    )


def metric_regression_gini(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the interest rate model's normalised Gini coefficient."""
    return _compute_interest_rate_metric(ranking.normalised_gini, Tables(spark, sf_dir))


def metric_regression_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the interest rate model's MSE, RMSE, MAE, RMSLE and R2."""
    return _compute_interest_rate_metric(regression.errors, Tables(spark, sf_dir))


def metric_percent_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the interest rate model's percentage error metrics, including the exact median."""
    return _compute_interest_rate_metric(
        regression.percent_errors, Tables(spark, sf_dir)
    )


def metric_mer_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the interest rate model's median error rate in a single pass."""
    return _compute_interest_rate_metric(
        regression.approximate_median_error, Tables(spark, sf_dir)
    )


def models_compare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all stored loan default models by AUC on the labelled loans."""
    tables = Tables(spark, sf_dir)
    return compare_models(
        tables.spread("loans"),
        load_models_for_target(spark, tables.path("models"), "bad_loan"),
    )
