"""Dataset-level reports on model behavior. Each report writer saves its result and returns the dataset key."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.explain.shapley import (
    CONTRIBUTIONS,
    prepare_explainable_rows,
    with_contributions,
)
from scoreloom.features.lags import History, compute_lags
from scoreloom.functions import sql, values
from scoreloom.models.model import Model
from scoreloom.models.portable import (
    apply_link,
    compute_feature_values,
    build_predictor,
)
from scoreloom.models.store import load_model
from scoreloom.operators.batches import sum_over_batches
from scoreloom.operators.binding import (
    BAD_FIELDS_COLUMN,
    bind_inputs,
    bound_input_expressions,
)
from scoreloom.operators.quantiles import compute_quantile_boundaries
from scoreloom.operators.scoring import feature_columns, score, with_features
from scoreloom.operators.series import Series
from scoreloom.runtime.workspace import materialize, create_small_dataframe
from scoreloom.sinks.datasets import DatasetStore


def _validate_target(model: Model, rows: DataFrame, target: str) -> None:
    if model is None or rows is None or not target:
        raise ValueError("an interpretation needs a model, a dataset and a target")
    if target != model.target_name:
        raise ValueError(
            f"model {model.model_id!r} predicts {model.target_name!r}, not {target!r}"
        )


def compute_feature_importances(model: Model, rows: DataFrame) -> DataFrame:
    """Return ``importance``, ``relative_importance`` and rank (``place``) for each ``feature``.

    Importance is the mean absolute Shapley contribution, summed over margins. Relative importance is normalized by
    the maximum. Ties in rank are broken by feature order.
    """
    contributions_df = with_contributions(
        prepare_explainable_rows(rows, model), model
    ).select(F.posexplode_outer(CONTRIBUTIONS))
    totals = [0.0] * (len(model.features) + 1)
    for pos, mean in contributions_df.groupBy("pos").agg(F.avg(F.abs("col"))).collect():
        totals[pos % len(totals)] += mean
    ranked = sorted(zip(model.feature_names, totals), key=lambda pair: -pair[1])
    max_importance = ranked[0][1]
    report = [
        (name, value, value / max_importance if max_importance else None, rank)
        for rank, (name, value) in enumerate(ranked, 1)
    ]
    schema = "feature STRING, importance DOUBLE, relative_importance DOUBLE, place INT"
    return create_small_dataframe(rows.sparkSession, report, schema)


def report_importance(
    store: DatasetStore, model: Model, rows: DataFrame, target: str
) -> str:
    _validate_target(model, rows, target)
    return store.save(compute_feature_importances(model, rows), "importance")


def write_partial_dependence_report(
    store: DatasetStore,
    model: Model,
    rows: DataFrame,
    target: str,
    input_names: Sequence[str],
    output_index: int = -1,
) -> str:
    """Write the partial dependence of an output (the last by default) on each given numeric input, at its deciles.

    The report contains the output's mean and population standard deviation per input and decile (Friedman, 2001). All
    grid points are scored in one pass. For models without steps, only the affected features are recomputed.
    """
    _validate_target(model, rows, target)
    numeric_exprs = {
        spec.name: expr
        for spec, expr in zip(model.inputs, bound_input_expressions(model.inputs))
        if spec.is_number
    }
    if invalid_inputs := [name for name in input_names if name not in numeric_exprs]:
        raise ValueError(
            f"these are not numeric inputs of model {model.model_id!r}: {invalid_inputs}"
        )
    valid_df = bind_inputs(rows, model.inputs).where(F.size(BAD_FIELDS_COLUMN) == 0)
    typed_df = valid_df.withColumns(
        {name: F.expr(expr) for name, expr in numeric_exprs.items()}
    )
    grids = compute_quantile_boundaries(typed_df, input_names, parts=10)
    grid_points = [
        (name, decile, value)
        for name, grid in grids.items()
        for decile, value in enumerate(grid, 1)
    ]

    if not grid_points:
        sums = []
    elif model.steps:
        sums = _compute_rescored_sums(
            typed_df.select(*map(sql.column, model.input_names)),
            model,
            grid_points,
            output_index,
        )
    else:
        interaction_inputs = sorted(
            {
                name
                for feature in model.features
                if len(feature.args) > 1
                for name in feature.args
            }
        )
        features_df = with_features(typed_df, model).select(
            *feature_columns(model), *map(sql.column, interaction_inputs)
        )
        scorer = _PartialDependenceScorer(
            model, grids, interaction_inputs, output_index
        )
        sums = (
            sum_over_batches(features_df, scorer.moments, 3 * len(grid_points))
            .reshape(-1, 3)
            .tolist()
        )
    report = [
        (
            *grid_point,
            total / count,
            max(sum_squares / count - (total / count) ** 2, 0.0) ** 0.5,
        )
        for grid_point, (count, total, sum_squares) in zip(grid_points, sums)
    ]
    schema = "input_name STRING, decile INT, grid_value DOUBLE, mean_prediction DOUBLE, stddev_prediction DOUBLE"
    return store.save(
        create_small_dataframe(rows.sparkSession, report, schema), "partial-dependence"
    )


def _compute_rescored_sums(
    rows: DataFrame, model: Model, grid_points: Sequence[tuple], output_index: int
) -> list[tuple]:
    """Rescore with the full model and return the output's count, sum and sum of squares for each grid point."""
    exploded_df = rows.select(
        "*",
        F.posexplode(F.lit([value for *_, value in grid_points])).alias(
            "_setting", "_value"
        ),
    )
    varied_input = F.get(F.lit([name for name, *_ in grid_points]), "_setting")
    overrides = {
        name: F.when(varied_input == name, F.col("_value")).otherwise(sql.column(name))
        for name, *_ in grid_points
    }
    scored_df = score(exploded_df.withColumns(overrides), replace(model, outputs=()))
    output = sql.column(scored_df.columns[len(exploded_df.columns) :][output_index])
    sums_df = scored_df.groupBy("_setting").agg(
        F.count(output), F.sum(output), F.sum(output * output)
    )
    return [row[1:] for row in sorted(sums_df.collect())]


class _PartialDependenceScorer:
    """Scores a batch at every grid point. Batch columns are the features followed by the interaction inputs."""

    def __init__(
        self,
        model: Model,
        grids: Mapping[str, Sequence[float]],
        interaction_inputs: Sequence[str],
        output: int,
    ) -> None:
        self._features = model.features
        self._link = model.link_kind
        self._predictor = build_predictor(model)
        self._grids = grids
        self._partners = interaction_inputs
        self._output = output

    def moments(self, batch: np.ndarray) -> np.ndarray:
        return np.ravel(
            [
                (len(outputs), outputs.sum(), outputs @ outputs)
                for outputs in self._outputs(batch)
            ]
        )

    def _outputs(self, batch: np.ndarray) -> Iterator[np.ndarray]:
        inputs = dict(zip(self._partners, batch.T[len(self._features) :]))
        for name, grid in self._grids.items():
            varied_features = {
                index: feature
                for index, feature in enumerate(self._features)
                if name in feature.args
            }
            fixed_values = {
                index: batch[:, index]
                for index in range(len(self._features))
                if index not in varied_features
            }
            predict_margins = self._predictor.holding(fixed_values, len(batch))
            for value in grid:
                grid_inputs = {**inputs, name: np.array([value])}
                varied_values = {
                    index: compute_feature_values(
                        feature, [grid_inputs[arg] for arg in feature.args]
                    )
                    for index, feature in varied_features.items()
                }
                yield apply_link(self._link, predict_margins(varied_values))[
                    :, self._output
                ]


def write_forecast_error_report(
    store: DatasetStore,
    model: Model,
    rows: DataFrame,
    series: Series | None = None,
    period: str = "week",
) -> str:
    """Write ``n``, ``mean_actual``, ``mean_prediction``, ``rmse`` and ``mae`` per series and ``period_start``.

    The model must either include a series step or take ``lag_<k>`` inputs of its target over the given ``series``.
    """
    return store.save(
        _compute_forecast_errors(model, rows, series, period), "forecast-errors"
    )


def write_forecast_experiment_report(
    report_store: DatasetStore,
    models_dir: str,
    model_key: str,
    rows: DataFrame,
    test_days: int = 14,
    period: str = "week",
) -> str:
    """Write forecast errors by ``split`` for an experiment's saved model, with the last ``test_days`` as ``test``."""
    model = load_model(rows.sparkSession, models_dir, model_key)
    time_col = sql.column(_get_model_series(model).order[0])
    cutoff_df = rows.select(F.max(time_col) - F.expr(f"INTERVAL {test_days:d} DAYS"))
    split_df = rows.withColumn(
        "split",
        F.when(time_col > materialize(cutoff_df).scalar(), "test").otherwise("train"),
    )
    return report_store.save(
        _compute_forecast_errors(model, split_df, None, period, ["split"]),
        "forecast-errors",
    )


def _get_model_series(model: Model) -> Series:
    for step in model.steps:
        if isinstance(step, History):
            return step.series
    raise ValueError(f"model {model.model_id!r} has no series step")


def _compute_forecast_errors(
    model: Model,
    rows: DataFrame,
    series: Series | None,
    period: str,
    by: Sequence[str] = (),
) -> DataFrame:
    if model is None or rows is None:
        raise ValueError("an interpretation needs a model and a dataset")
    if series is None or model.steps:
        series = _get_model_series(model)
        actual = values.reading(model.target_name)
        rows = rows.select(*map(sql.column, [*model.input_names, *by]))
    elif all(re.fullmatch(r"lag_[1-9]\d*", name) for name in model.input_names):
        lag_offsets = [int(name.removeprefix("lag_")) for name in model.input_names]
        rows = compute_lags(rows, series, model.target_name, lag_offsets)
        actual = "reading"
    else:
        raise ValueError(
            f"the inputs of model {model.model_id!r} are not lags: {model.input_names}"
        )
    scored_df = score(rows, model).where(f"{actual} IS NOT NULL")
    error = f"({actual} - {sql.quote(scored_df.columns[-1])})"
    metric_exprs = [
        f"count({error}) AS n",
        f"avg({actual}) AS mean_actual",
        f"avg({sql.quote(scored_df.columns[-1])}) AS mean_prediction",
        f"sqrt(avg({error} * {error})) AS rmse",
        f"avg(abs({error})) AS mae",
    ]
    period_start = F.trunc(F.to_date(sql.column(series.order[0])), period).alias(
        "period_start"
    )
    return scored_df.groupBy(*map(sql.column, series.keys), period_start, *by).agg(
        *map(F.expr, metric_exprs)
    )
