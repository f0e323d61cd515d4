"""Scorers for comparing models, registered under the metric names used in experiments."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions import sql, values
from scoreloom.metrics import classification, ranking, regression
from scoreloom.models.model import Model
from scoreloom.operators.scoring import class_index, score
from scoreloom.runtime.workspace import materialize

MetricFunction = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


def outcomes(rows: DataFrame, model: Model) -> DataFrame:
    """Score the labelled rows and return ``actual`` (class index or number) and ``predicted`` (array of outputs)."""
    target = model.target_name
    actual = (
        class_index(model.classes, target)
        if model.classes
        else F.expr(values.reading(target))
    )
    scored = score(rows.where(actual.isNotNull()), replace(model, outputs=()))
    output_cols = map(sql.column, scored.columns[len(rows.columns) :])
    return scored.select(
        actual.alias("actual"), F.array(*output_cols).alias("predicted")
    )


def _wrap_binary_metric(metric: Callable) -> MetricFunction:
    return lambda rows, classes, by: metric(
        rows, F.col("actual") == 1, F.col("predicted")[1], by
    )


def _wrap_regression_metric(metric: Callable) -> MetricFunction:
    return lambda rows, classes, by: metric(
        rows, F.col("actual"), F.col("predicted")[0], by
    )


def _accuracy_and_log_loss(
    rows: DataFrame, classes: Sequence[str], by: Sequence[str]
) -> DataFrame:
    return classification.accuracy_and_log_loss(
        rows, F.col("actual"), F.col("predicted"), by
    )


def _macro_auc(rows: DataFrame, classes: Sequence[str], by: Sequence[str]) -> DataFrame:
    per_class = ranking.macro_auc(
        rows, F.col("actual"), F.col("predicted"), classes, by
    )
    return per_class.where(F.col("class_label") == classes[0])


@dataclass(frozen=True)
class Scorer:
    measure: MetricFunction
    column: str
    higher_is_better: bool

    def evaluate(
        self, rows: DataFrame, classes: Sequence[str], by: Sequence[str]
    ) -> DataFrame:
        """Compute the metric per group from the output of :func:`outcomes`, in a column named ``value``."""
        return self.measure(rows, classes, by).select(
            *by, F.col(self.column).alias("value")
        )


# Supported scorers for each problem type, keyed by name.
_MULTICLASS_SCORERS = {
    "ACCURACY": Scorer(_accuracy_and_log_loss, "accuracy", True),
    "LOGLOSS": Scorer(_accuracy_and_log_loss, "logloss", False),
    "MACROAUC": Scorer(_macro_auc, "macro_auc", True),
}
_BINARY_SCORERS = {
    **_MULTICLASS_SCORERS,
    "AUC": Scorer(_wrap_binary_metric(ranking.auc), "auc", True),
    "AUCPR": Scorer(_wrap_binary_metric(ranking.aucpr), "aucpr", True),
    "GINI": Scorer(_wrap_binary_metric(ranking.auc), "gini", True),
    "F05": Scorer(_wrap_binary_metric(classification.confusion), "f05", True),
    "F1": Scorer(_wrap_binary_metric(classification.confusion), "f1", True),
    "F2": Scorer(_wrap_binary_metric(classification.confusion), "f2", True),
    "MCC": Scorer(_wrap_binary_metric(classification.confusion), "mcc", True),
}
_REGRESSION_SCORERS = {
    "GINI": Scorer(_wrap_regression_metric(ranking.normalised_gini), "gini", True),
    "MAE": Scorer(_wrap_regression_metric(regression.errors), "mae", False),
    "MAPE": Scorer(_wrap_regression_metric(regression.percent_errors), "mape", False),
    "MER": Scorer(_wrap_regression_metric(regression.percent_errors), "mer", False),
    "MSE": Scorer(_wrap_regression_metric(regression.errors), "mse", False),
    "R2": Scorer(_wrap_regression_metric(regression.errors), "r2", True),
    "RMSE": Scorer(_wrap_regression_metric(regression.errors), "rmse", False),
    "RMSLE": Scorer(_wrap_regression_metric(regression.errors), "rmsle", False),
    "RMSPE": Scorer(_wrap_regression_metric(regression.percent_errors), "rmspe", False),
    "SMAPE": Scorer(_wrap_regression_metric(regression.percent_errors), "smape", False),
}


def get_scorer(name: str, classes: Sequence[str]) -> Scorer:
    """Look up a scorer by name for a target with the given ``classes`` (empty for regression)."""
    scorers = {0: _REGRESSION_SCORERS, 2: _BINARY_SCORERS}.get(
        len(classes), _MULTICLASS_SCORERS
    )
    if name.upper() not in scorers:
        raise ValueError(
            f"scorer {name!r} doesn't suit a target with {len(classes)} classes; use one of {sorted(scorers)}"
        )
    return scorers[name.upper()]


def compare_models(rows: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Evaluate binary classifiers on the same labelled rows.

    Returns ``n``, ``auc``, ``logloss`` and ``place`` (rank by descending AUC) for each model.
    """
    if not models or any(len(model.classes) != 2 for model in models):
        raise ValueError("at least one model is required, and each needs two classes")
    per_model = (
        outcomes(rows, model).withColumn("model_id", F.lit(model.model_id))
        for model in models
    )
    scored = materialize(reduce(DataFrame.union, per_model))
    models_sql = sql.array(
        sql.struct(
            {
                "model_id": sql.text(model.model_id),
                "model_uuid": sql.text(model.model_uuid),
            }
        )
        for model in models
    )
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("auc"), "model_id"))
    return (
        rows.sparkSession.range(1, numPartitions=1)
        .selectExpr(f"inline({models_sql})")
        .join(
            _wrap_binary_metric(ranking.auc)(scored, (), ["model_id"]),
            "model_id",
            "left",
        )
        .join(_accuracy_and_log_loss(scored, (), ["model_id"]), "model_id", "left")
        .select(
            "model_id",
            "model_uuid",
            F.zeroifnull("n").alias("n"),
            "auc",
            "logloss",
            rank.alias("place"),
        )
    )
