"""Experiments: select the best candidate model, refit it, save it and write its predictions."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.features import History
from scoreloom.functions import sql, values
from scoreloom.jobs.predictions import write_ordered_predictions
from scoreloom.metrics.scorers import Scorer, get_scorer
from scoreloom.models.model import Input, Model
from scoreloom.models.store import save_model
from scoreloom.operators.binding import TIME_TYPES, infer_model_inputs
from scoreloom.operators.scoring import score
from scoreloom.runtime.threads import run_concurrently
from scoreloom.runtime.workspace import materialize, create_small_dataframe
from scoreloom.sinks.folders import PARQUET
from scoreloom.training.preparation import (
    FeatureEngineer,
    Problem,
    StandardFeatures,
    build_training_matrix,
)
from scoreloom.training.selection import (
    ExperimentSettings,
    Learner,
    Split,
    LearnerScore,
    rank_learners,
)

MAX_TARGET_LENGTH = 255
MAX_CLASSES = 100


@dataclass(frozen=True)
class Experiment:
    """The result of an experiment.

    ``model_key`` identifies the best model in the model store at ``store``. ``predictions`` is a Parquet directory.
    """

    model_key: str
    model: Model
    standings: Sequence[LearnerScore]
    training_rows: int
    store: str
    predictions: str

    def leaderboard(self, spark: SparkSession) -> DataFrame:
        rows = [
            (rank, learner.family, repr(learner), self.training_rows, score, rank == 1)
            for rank, (learner, score) in enumerate(self.standings, 1)
        ]
        schema = "place INT, family STRING, settings STRING, n_rows BIGINT, score DOUBLE, chosen BOOLEAN"
        return create_small_dataframe(spark, rows, schema)


def run_experiment(
    train: DataFrame,
    target: str,
    keys: Sequence[str],
    output: str,
    *,
    classification: bool,
    scorer: str,
    dials: ExperimentSettings = ExperimentSettings(),
    columns: Sequence[str] | None = None,
    classes: Sequence[str] = (),
    valid: DataFrame | None = None,
    test: DataFrame | None = None,
    splits: Sequence[Split] = (),
    learners: Sequence[Learner] = (),
    engineer: FeatureEngineer = StandardFeatures(),
    keyless: bool = False,
) -> Experiment:
    """Train a model to predict ``target`` from ``columns``, by default all usable columns except the row ``keys``.

    ``learners`` defaults to ``dials.candidates()``. They are ranked by the named scorer on ``splits`` if given,
    otherwise on ``valid``, otherwise by cross-validation. The test set never affects the model. ``classes`` defaults
    to the target's distinct values, sorted as strings.

    Predictions are written for the first available of the validation, test and training sets. They include the key
    columns unless ``keyless`` is set, in which case they are ordered by key and the key columns are omitted.
    """
    _check_target(train, target)
    inputs = [
        item
        for item in infer_model_inputs(train, columns)
        if item.name not in (target, *keys)
    ]
    problem = Problem(
        target,
        keys,
        inputs,
        (classes or _infer_classes(train, target)) if classification else (),
    )
    metric = get_scorer(scorer, problem.classes)
    spark = train.sparkSession
    labelled_df = problem.labelled(train)
    if not splits:
        # Every split and its features read these rows, so repartition them evenly and materialize them once.
        required_cols = map(
            sql.column, [*keys, target, *(item.name for item in inputs)]
        )
        labelled_df = materialize(
            labelled_df.select(*required_cols).repartition(*map(sql.column, keys))
        )
        splits = (
            dials.splits(labelled_df, keys)
            if valid is None
            else [Split(labelled_df, valid)]
        )

    ranking, model, num_rows = _select_best_model(
        learners or dials.candidates(), labelled_df, splits, problem, metric, engineer
    )
    store_path = f"{output}/models"
    predictions_path = f"{output}/predictions/{model.model_id}"
    scoring_df = next(df for df in (valid, test, train) if df is not None).drop(target)

    def write_predictions() -> None:
        if keyless:
            write_ordered_predictions(scoring_df, keys, model, predictions_path)
        else:
            PARQUET.write(
                score(scoring_df, model).select(
                    *map(sql.column, [*keys, *model.output_names])
                ),
                predictions_path,
            )

    model_key, _ = run_concurrently(
        spark, [lambda: save_model(spark, store_path, model), write_predictions]
    )
    return Experiment(model_key, model, ranking, num_rows, store_path, predictions_path)


def _select_best_model(
    learners: Sequence[Learner],
    train: DataFrame,
    splits: Sequence[Split],
    problem: Problem,
    scorer: Scorer,
    engineer: FeatureEngineer,
) -> tuple[list[LearnerScore], Model, int]:
    """Return the ranked learners, the best model refitted on the full training set, and the training row count."""
    tasks = [
        lambda: rank_learners(learners, splits, problem, scorer, engineer),
        lambda: build_training_matrix(train, problem, engineer),
    ]
    ranking, matrix = run_concurrently(train.sparkSession, tasks)
    return ranking, ranking[0].learner.fit(matrix), matrix.size


def run_forecast_experiment(
    df: DataFrame,
    target: str,
    series_keys: Sequence[str],
    row_key: str,
    output: str,
    *,
    test_days: int = 14,
    scorer: str = "RMSE",
    dials: ExperimentSettings = ExperimentSettings(),
    learners: Sequence[Learner] = (),
) -> Experiment:
    """Forecast the next value of each series from its timestamp and lagged values.

    The first date or timestamp column is the time column. The last ``test_days`` days form the test set, and candidates
    are ranked on the preceding period of the same length. Written predictions include the keys and ``actual`` value.

    The saved model includes its ``History`` step, so it accepts raw rows: the keys, time and observed target values.
    """
    _check_target(df, target)
    time_name = next(
        (field.name for field in df.schema if isinstance(field.dataType, TIME_TYPES)),
        None,
    )
    if not time_name:
        raise ValueError("a time-series experiment needs a date or timestamp column")
    history = History(list(series_keys), [time_name, row_key], target)
    keys = [row_key, *series_keys]
    time_col = sql.column(time_name)
    max_time = df.select(F.max(time_col)).scalar()
    period = F.expr(f"INTERVAL {test_days:d} DAYS")
    periods_ago = (
        F.when(time_col > max_time - period, 0)
        .when(time_col > max_time - period - period, 1)
        .otherwise(2)
    )
    lagged_df = history.apply(
        df.select(*map(sql.column, [*keys, time_name, target]))
    ).withColumn("_period", periods_ago)
    columns = ["lag_1", "lag_2", "lag_3", "ewma", time_name]
    features_df = materialize(
        lagged_df.select(*map(sql.column, [*keys, target, *columns, "_period"]))
    )

    ranking, base_model, num_rows = _select_best_model(
        learners or dials.candidates(),
        features_df.where("_period > 0"),
        [Split(features_df.where("_period = 2"), features_df.where("_period = 1"))],
        Problem(target, keys, infer_model_inputs(features_df, columns)),
        get_scorer(scorer, ()),
        StandardFeatures(date_parts=("hour", "weekday")),
    )
    raw_inputs = [
        *(Input(name, "RawStr") for name in series_keys),
        *infer_model_inputs(df, [time_name, row_key, target]),
    ]
    model = replace(base_model, inputs=raw_inputs, steps=[history, *base_model.steps])
    store_path = f"{output}/models"
    predictions_path = f"{output}/predictions/{model.model_id}"
    test_df = (
        features_df.where("_period = 0")
        .withColumn("actual", F.expr(values.reading(target)))
        .drop(target)
    )
    PARQUET.write(
        score(test_df, base_model).select(*map(sql.column, [*keys, "actual", target])),
        predictions_path,
    )
    return Experiment(
        save_model(df.sparkSession, store_path, model),
        model,
        ranking,
        num_rows,
        store_path,
        predictions_path,
    )


def _check_target(df: DataFrame, target: str) -> None:
    if not target or len(target) > MAX_TARGET_LENGTH:
        raise ValueError(
            f"the target's name must have 1 to {MAX_TARGET_LENGTH} characters"
        )
    if target not in df.columns:
        raise ValueError(f"the training set has no column {target!r}")


def _infer_classes(df: DataFrame, target: str) -> list[str]:
    labels_df = df.selectExpr(f"string({sql.quote(target)}) AS label").distinct()
    classes = sorted(
        label
        for (label,) in labels_df.where(f"NOT {values.is_missing_text('label')}").take(
            MAX_CLASSES + 1
        )
    )
    if not 2 <= len(classes) <= MAX_CLASSES:
        raise ValueError(
            f"classification needs 2 to {MAX_CLASSES} different values of {target!r}"
        )
    return classes
