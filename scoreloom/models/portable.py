"""Wrap a stored model as a plain Python scorer, usable wherever a user-defined scorer is expected."""

import math
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd

from scoreloom.models.leaves import LeafMasks
from scoreloom.models.model import Feature, Model

_INTERACTIONS = {
    "total": np.add,
    "difference": np.subtract,
    "product": np.multiply,
    "ratio": np.divide,
}


def compute_feature_values(feature: Feature, args: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one feature for a batch of rows. NaN means missing, as does None in a string input."""
    if feature.kind == "lookup":
        values = np.append(feature.codes, np.nan)[
            pd.Index(feature.levels, dtype=object).get_indexer(args[0])
        ]
    elif feature.kind == "bins":
        values = np.where(
            np.isnan(args[0]),
            np.nan,
            np.take(feature.codes, np.searchsorted(feature.cuts, args[0])),
        )
    elif feature.kind == "plain":
        values = args[0]
    else:
        with np.errstate(all="ignore"):
            values = _INTERACTIONS[feature.kind](*args)
    return np.where(
        np.isfinite(values),
        values,
        np.nan if feature.fallback is None else feature.fallback,
    )


class WeightMatrix:
    """Vectorized predictor for linear models, with the same interface as ``LeafMasks`` for trees."""

    def __init__(self, model: Model) -> None:
        self._weights = np.zeros((len(model.features), len(model.intercepts)))
        self._offsets = np.array(model.intercepts, dtype=float)
        for term in model.weights:
            self._weights[
                model.feature_names.index(term.feature), term.margin
            ] += term.weight
            self._offsets[term.margin] -= term.weight * term.centre

    def margins(self, features: Sequence[np.ndarray]) -> np.ndarray:
        return np.column_stack(features) @ self._weights + self._offsets

    def holding(
        self, fixed_features: Mapping[int, np.ndarray], num_rows: int
    ) -> Callable[[Mapping[int, np.ndarray]], np.ndarray]:
        def sum_contributions(features: Mapping[int, np.ndarray]) -> np.ndarray:
            return sum(
                values[:, None] * self._weights[index]
                for index, values in features.items()
            )

        base_margins = np.tile(self._offsets, (num_rows, 1)) + sum_contributions(
            fixed_features
        )
        return lambda varying_features: base_margins + sum_contributions(
            varying_features
        )


def build_predictor(model: Model) -> LeafMasks | WeightMatrix:
    return LeafMasks(model) if model.nodes else WeightMatrix(model)


def apply_link(link_kind: str, margins: np.ndarray) -> np.ndarray:
    """Convert a matrix of margins to a matrix of model outputs."""
    if link_kind == "identity":
        return margins
    logits = (
        np.vstack([np.zeros(len(margins)), margins.T])
        if link_kind == "logistic"
        else margins.T.copy()
    )
    exp_logits = np.exp(logits - logits.max(axis=0))
    return (exp_logits / exp_logits.sum(axis=0)).T


def _require_no_steps(model: Model) -> None:
    if model.steps:
        raise ValueError(
            "a Python scorer can't join tables; pass the model through inlining.self_contained first"
        )


def batch_scorer(model: Model) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return a function that maps a pandas DataFrame of named inputs to a DataFrame of model outputs."""
    _require_no_steps(model)
    compute_margins = build_predictor(model).margins

    def score_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        inputs = {
            spec.name: pdf[spec.name].to_numpy(float if spec.is_number else object)
            for spec in model.inputs
        }
        features = [
            compute_feature_values(feature, [inputs[name] for name in feature.args])
            for feature in model.features
        ]
        return pd.DataFrame(
            apply_link(model.link_kind, compute_margins(features)),
            columns=model.output_names,
        )

    return score_batch


def row_scorer(model: Model) -> Callable[[Sequence], list[float]]:
    """Return a function that maps one row of inputs (None for missing values) to a list of model outputs."""
    _require_no_steps(model)
    input_names = model.input_names
    trees = model.trees()

    def score_row(row: Sequence) -> list[float]:
        inputs = dict(zip(input_names, row, strict=True))
        features = {
            spec.name: _compute_feature_value(
                spec, [inputs[name] for name in spec.args]
            )
            for spec in model.features
        }
        margins = list(model.intercepts)
        for margin, feature, weight, centre in model.weights:
            margins[margin] += weight * (features[feature] - centre)
        for tree in trees:
            node = tree[0]
            while node.feature is not None:
                value = features[node.feature]
                if value is None:
                    node = tree[node.missing_node]
                else:
                    node = tree[
                        node.low_node if value <= node.threshold else node.high_node
                    ]
            margins[node.margin] += node.leaf
        if model.link_kind == "identity":
            return margins
        logits = [0.0, *margins] if model.link_kind == "logistic" else margins
        exp_logits = [math.exp(logit - max(logits)) for logit in logits]
        return [exp_logit / sum(exp_logits) for exp_logit in exp_logits]

    return score_row


def _compute_feature_value(feature: Feature, args: Sequence) -> float | None:
    if None in args:
        return feature.fallback
    if feature.kind == "lookup":
        return (
            feature.codes[feature.levels.index(args[0])]
            if args[0] in feature.levels
            else feature.fallback
        )
    if feature.kind == "bins":
        return feature.codes[bisect_left(feature.cuts, args[0])]
    if feature.kind == "plain":
        return args[0]
    value = (
        math.nan
        if feature.kind == "ratio" and args[1] == 0
        else float(_INTERACTIONS[feature.kind](*args))
    )
    return value if math.isfinite(value) else feature.fallback
