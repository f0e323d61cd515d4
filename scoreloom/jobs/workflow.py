"""End-to-end workflow that trains, validates and explains a classifier from raw CSV exports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.explain.reports import report_importance
from scoreloom.functions import sql, values
from scoreloom.jobs.datasets import SplitPercentages, import_csv, split_dataset
from scoreloom.jobs.predictions import append_predictions, join_predictions_by_position
from scoreloom.profiling.columns import infer_types
from scoreloom.runtime.threads import run_concurrently
from scoreloom.sinks.datasets import DatasetStore
from scoreloom.training.experiment import Experiment, run_experiment
from scoreloom.training.selection import ExperimentSettings

RECORD_KEY = ("file_id", "line_no")


@dataclass(frozen=True)
class WorkflowResult:
    """The experiment and the ``store`` keys of the three splits, holdout predictions and feature importance report."""

    store: DatasetStore
    samples: Mapping[str, str]
    experiment: Experiment
    holdout_predictions: str
    importance: str


def run_workflow(
    spark: SparkSession,
    input_path: str,
    columns: Sequence[str],
    target: str,
    output: str,
    *,
    classes: Sequence[str] = (),
    ignore: Sequence[str] = (),
    splits: SplitPercentages = SplitPercentages(),
    scorer: str = "AUC",
    settings: ExperimentSettings = ExperimentSettings(
        accuracy=1, time=1, interpretability=10
    ),
    file_id: Column | None = None,
) -> WorkflowResult:
    """Import and split the data, train on the estimation split, score the holdout and report feature importance.

    A column is inferred as numeric if most of its values in the estimation split are numbers. Its non-numeric values
    are then treated as missing. No holdout data leaks into the model.
    """
    store = DatasetStore(spark, f"{output}/datasets")
    raw_df = store.load(
        import_csv(store, input_path, columns, f"{output}/quarantine", file_id=file_id)
    )
    input_cols = [name for name in columns if name not in (target, *ignore)]
    types_df = infer_types(
        raw_df.where(splits.part(RECORD_KEY) == "estimation"), input_cols
    )
    numeric_cols = [
        name
        for (name,) in types_df.where("n_whole + n_fraction > n_text")
        .select("column_name")
        .collect()
    ]
    parse_expr = f"transform({sql.array(map(sql.quote, numeric_cols))}, text -> {values.parse_number('text')}) AS _numbers"
    parsed_cols = {name: F.col("_numbers")[i] for i, name in enumerate(numeric_cols)}
    typed_df = (
        raw_df.selectExpr("*", parse_expr).withColumns(parsed_cols).drop("_numbers")
    )
    split_keys = split_dataset(store, typed_df, RECORD_KEY, splits)
    train_df = store.load(split_keys["estimation"])
    holdout_df = store.load(split_keys["holdout"])

    experiment = run_experiment(
        train_df,
        target,
        RECORD_KEY,
        output,
        classification=True,
        scorer=scorer,
        dials=settings,
        columns=input_cols,
        classes=classes,
        test=holdout_df,
        keyless=True,
    )

    def predict_holdout() -> str:
        key = store.save(
            append_predictions(holdout_df, experiment.store, experiment.model_key),
            "holdout-predictions",
        )
        _validate_reloaded_predictions(store.load(key), experiment)
        return key

    explain_model = partial(
        report_importance, store, experiment.model, train_df, target
    )
    return WorkflowResult(
        store,
        split_keys,
        experiment,
        *run_concurrently(spark, [predict_holdout, explain_model]),
    )


def _validate_reloaded_predictions(
    predictions_df: DataFrame, experiment: Experiment
) -> None:
    """Raise if the reloaded model's predictions differ from the experiment's at any row position."""
    output_names = experiment.model.output_names
    reloaded_df = predictions_df.select(
        *RECORD_KEY, F.array(*map(sql.column, output_names)).alias("_reloaded")
    )
    is_match = reduce(
        and_,
        (
            F.col("_reloaded")[i].eqNullSafe(sql.column(name))
            for i, name in enumerate(output_names)
        ),
    )
    if (
        mismatch_count := join_predictions_by_position(
            reloaded_df, RECORD_KEY, experiment.predictions
        )
        .where(~is_match)
        .count()
    ):
        raise RuntimeError(
            f"the reloaded model disagrees with the experiment on {mismatch_count} holdout records"
        )
