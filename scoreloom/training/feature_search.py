"""Feature selection for experiments: select a small subset of many candidate engineered features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from scoreloom.features import EncodedBins, TargetEncoding
from scoreloom.models.model import Feature
from scoreloom.operators.batches import sum_over_batches
from scoreloom.runtime.threads import run_concurrently
from scoreloom.training.preparation import Design, Problem, StandardFeatures
from scoreloom.training.selection import ExperimentSettings

# The abbreviation used in feature names for each kind of interaction.
_INTERACTION_NAMES = {
    "total": "Add",
    "difference": "Sub",
    "product": "Mul",
    "ratio": "Div",
}
_MAX_INTERPRETABILITY_FOR_INTERACTIONS = 7
_REDUNDANCY_TOLERANCE = 1e-6


@dataclass(frozen=True)
class FeatureSearch:
    """Forward selection among the ``standard`` features, frequency encodings, encoded bins and interactions.

    Encodings are evaluated out of fold to prevent target leakage. ``dials.time`` controls how many inputs are
    considered for interactions, and a high ``dials.interpretability`` disables interactions. Unused steps are pruned.
    """

    dials: ExperimentSettings
    max_features: int = 5
    standard: StandardFeatures = StandardFeatures()

    def __call__(self, examples_df: DataFrame, problem: Problem) -> Design:
        numeric_cols = [item.name for item in problem.inputs if item.is_number]
        binning_tasks = [
            partial(
                EncodedBins.fit_each,
                examples_df,
                {name: f"NumToCatTE:{name}{suffix}" for name in numeric_cols},
                target,
            )
            for suffix, target in problem.encoding_targets().items()
        ]
        standard_design, *bin_steps = run_concurrently(
            examples_df.sparkSession,
            [lambda: self.standard(examples_df, problem), *binning_tasks],
        )
        bin_steps = [step for steps in bin_steps for step in steps]
        target_encodings = {
            step.columns[0]: step
            for step in standard_design.steps
            if isinstance(step, TargetEncoding)
        }
        frequency_encodings = [
            step.as_frequency(f"Frequent:{name}")
            for name, step in target_encodings.items()
        ]
        candidate_design = Design.of(
            problem, [*standard_design.steps, *frequency_encodings, *bin_steps]
        )

        ranked = _run_forward_selection(examples_df, problem, candidate_design)
        if self.dials.interpretability <= _MAX_INTERPRETABILITY_FOR_INTERACTIONS:
            source_cols = {name: name for name in numeric_cols} | {
                step.output: step.column for step in bin_steps
            }
            ranked_inputs = dict.fromkeys(
                source_cols[feature.name]
                for feature in ranked
                if feature.name in source_cols
            )
            interactions = list(
                _generate_interactions(list(ranked_inputs)[: 2 + self.dials.time])
            )
            ranked = _run_forward_selection(
                examples_df,
                problem,
                _prune_design(
                    candidate_design, ranked[: 2 * self.max_features] + interactions
                ),
            )
        return _prune_design(candidate_design, ranked[: self.max_features])


def _prune_design(design: Design, features: Sequence[Feature]) -> Design:
    required_cols = {name for feature in features for name in feature.args}
    return Design(
        [step for step in design.steps if step.output in required_cols], features
    )


def _generate_interactions(columns: Sequence[str]) -> Iterator[Feature]:
    for left, right in combinations(columns, 2):
        for kind, label in _INTERACTION_NAMES.items():
            yield Feature(f"Interaction{label}:{left}:{right}", kind, [left, right])


def _run_forward_selection(
    examples_df: DataFrame, problem: Problem, design: Design
) -> list[Feature]:
    """Rank features greedily, at each step selecting the one that explains the most residual target variance.

    Selection needs only the covariances of the candidates and the target, which are computed in a single pass.
    """
    candidates = design.features
    covariance = _compute_covariances(design.rows(examples_df), len(problem.classes))
    num_features, selected = len(candidates), []
    initial_variance = np.diag(covariance)[:num_features].copy()
    while (
        is_eligible := np.diag(covariance)[:num_features]
        > _REDUNDANCY_TOLERANCE * np.abs(initial_variance)
    ).any():
        residual_variance = np.where(
            is_eligible, np.diag(covariance)[:num_features], np.nan
        )
        best = np.nanargmax(
            np.square(covariance[:num_features, num_features:]).sum(axis=1)
            / residual_variance
        )
        covariance = (
            covariance
            - np.outer(covariance[best], covariance[best]) / covariance[best, best]
        )
        selected.append(candidates[best])
    return selected or list(candidates[:1])


def _compute_covariances(matrix_df: DataFrame, num_classes: int) -> np.ndarray:
    """Return the centred cross-product matrix, features first and target columns last, with mean imputation."""
    num_cols = len(matrix_df.columns) - 1 + max(num_classes, 1)

    def compute_cross_products(batch: np.ndarray) -> np.ndarray:
        label = batch[:, :1]
        columns = np.hstack(
            [batch[:, 1:], label == np.arange(num_classes) if num_classes else label]
        )
        values_and_mask = np.hstack([np.nan_to_num(columns), ~np.isnan(columns)])
        return (values_and_mask.T @ values_and_mask).ravel()

    sums = sum_over_batches(
        matrix_df, compute_cross_products, 4 * num_cols * num_cols
    ).reshape(2 * num_cols, 2 * num_cols)
    means = np.diag(sums, num_cols) / np.maximum(np.diag(sums)[num_cols:], 1)
    centring = np.vstack([np.eye(num_cols), -np.diag(means)])
    return centring.T @ sums @ centring
