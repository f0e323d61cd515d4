"""Linear, logistic and multinomial models, fitted by Newton's method.

A tabular model has few features, so each pass can aggregate the full Hessian. The fit then converges to machine
precision in about ten passes over the data, whereas a first-order method takes a hundred or more.
"""

from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame

from scoreloom.models.model import Model, Weight
from scoreloom.models.portable import apply_link
from scoreloom.operators.batches import sum_over_batches
from scoreloom.runtime.workspace import materialize
from scoreloom.training.preparation import TrainingMatrix

_MAX_PASSES = 60
_WARM_START_ROWS_PER_CLASS = 10_000
_MAX_WARM_START_FRACTION = 0.1
_CONVERGED = 1e-10
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Linear:
    """A linear learner that minimises mean log loss or squared error, plus ``l2`` times the sum of squared weights.

    The penalty applies to the weights of the standardised features. Intercepts are not penalised.
    """

    family: ClassVar[str] = "glm"

    l2: float = 0.005

    def fit(self, matrix: TrainingMatrix) -> Model:
        if not matrix.size:
            return matrix.model()
        means = np.array([stats.mean for stats in matrix.moments])
        scales = np.array([stats.inverse_stddev for stats in matrix.moments])
        solve = (
            self._log_loss_optimum if matrix.problem.classes else self._least_squares
        )
        intercepts, coefficients = solve(matrix, means, scales)
        weights = [
            Weight(margin, feature.name, coefficient, mean)
            for margin, margin_coefficients in enumerate(coefficients.tolist())
            for feature, coefficient, mean in zip(
                matrix.features, margin_coefficients, means.tolist()
            )
        ]
        return matrix.model(intercepts.tolist(), weights)

    def _least_squares(
        self, matrix: TrainingMatrix, means: np.ndarray, scales: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Solve least squares in one pass. If rank-deficient, return the minimum-norm solution in unscaled units."""
        num_cols = len(means) + 1
        label_mean = matrix.label_moments.mean

        def compute_gram(batch: np.ndarray) -> np.ndarray:
            columns = _standardise_batch(batch, means, scales)
            columns[:, 0] = batch[:, 0] - label_mean
            return (columns.T @ columns).ravel()

        gram_matrix = (
            sum_over_batches(matrix.rows, compute_gram, num_cols * num_cols).reshape(
                num_cols, num_cols
            )
            / matrix.size
        )
        eigvals, eigvecs = np.linalg.eigh(
            gram_matrix[1:, 1:] + np.diag(self.l2 + (scales == 0))
        )
        nonzero = eigvals > _RANK_TOLERANCE * eigvals[-1]
        coefficients = scales * (
            eigvecs[:, nonzero]
            @ (gram_matrix[0, 1:] @ eigvecs[:, nonzero] / eigvals[nonzero])
        )
        null_space = np.linalg.qr(scales[:, None] * eigvecs[:, ~nonzero]).Q
        return (
            np.array([label_mean]),
            (coefficients - null_space @ (null_space.T @ coefficients))[None],
        )

    def _log_loss_optimum(
        self, matrix: TrainingMatrix, means: np.ndarray, scales: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Minimise log loss. Large tables warm-start on a sample, which saves passes without changing the optimum."""
        log_counts = np.log(np.maximum(matrix.class_counts, 0.5))
        intercepts = (
            np.diff(log_counts)
            if len(log_counts) == 2
            else log_counts - log_counts.mean()
        )
        initial_params = np.column_stack(
            [intercepts, np.zeros((len(intercepts), len(means)))]
        )
        fraction = _WARM_START_ROWS_PER_CLASS / max(min(matrix.class_counts), 1)
        if fraction < _MAX_WARM_START_FRACTION:
            sample_df = materialize(
                matrix.rows.sample(fraction, seed=1).hint("rebalance")
            )
            initial_params = self._newton(
                sample_df, sample_df.count(), initial_params, means, scales
            )
        optimum = self._newton(matrix.rows, matrix.size, initial_params, means, scales)
        return optimum[:, 0], optimum[:, 1:] * scales

    def _newton(
        self,
        df: DataFrame,
        size: int,
        parameters: np.ndarray,
        means: np.ndarray,
        scales: np.ndarray,
    ) -> np.ndarray:
        """Run Newton's method with one pass per iteration, halving any step that increases the objective."""
        num_params = parameters.size
        penalty = np.tile(
            np.append(0.0, np.full(len(means), 2 * self.l2)), len(parameters)
        )
        best_objective = np.inf
        step = np.zeros_like(parameters)
        for _ in range(_MAX_PASSES):
            compute_derivatives = partial(
                _log_loss_derivatives, parameters, means, scales
            )
            sums = (
                sum_over_batches(
                    df, compute_derivatives, 1 + num_params + num_params * num_params
                )
                / size
            )
            flat_params = parameters.ravel()
            objective = sums[0] + penalty @ flat_params**2 / 2
            if objective > best_objective:
                step /= 2
                parameters = parameters + step
                continue
            gradient = sums[1 : 1 + num_params] + penalty * flat_params
            hessian = sums[1 + num_params :].reshape(num_params, num_params) + np.diag(
                penalty
            )
            step = np.linalg.lstsq(hessian, gradient, rcond=_RANK_TOLERANCE)[0].reshape(
                parameters.shape
            )
            best_objective = objective
            parameters = parameters - step
            if gradient @ step.ravel() < _CONVERGED:
                return parameters
        raise RuntimeError(
            f"the fit didn't converge in {_MAX_PASSES} passes; try a larger penalty"
        )


def _standardise_batch(
    batch: np.ndarray, means: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Standardise the features, set missing values to 0 and replace the labels with an intercept column of ones."""
    columns = (batch - np.append(0.0, means)) * np.append(0.0, scales)
    columns[np.isnan(columns)] = 0.0
    columns[:, 0] = 1.0
    return columns


def _log_loss_derivatives(
    parameters: np.ndarray, means: np.ndarray, scales: np.ndarray, batch: np.ndarray
) -> np.ndarray:
    """Return the batch's summed loss, gradient and Hessian as one flat vector.

    In binary classification, the single margin corresponds to the second class.
    """
    (num_margins, num_cols), labels, x = (
        parameters.shape,
        batch[:, 0].astype(int),
        _standardise_batch(batch, means, scales),
    )
    probabilities = apply_link(
        "logistic" if num_margins == 1 else "softmax", x @ parameters.T
    )
    loss = -np.log(
        np.maximum(probabilities[np.arange(len(x)), labels], np.finfo(float).tiny)
    ).sum()
    class_probs = probabilities.T[-num_margins:]
    is_class = labels == np.arange(probabilities.shape[1])[-num_margins:, None]
    weighted = (class_probs[:, None, :] * x.T).reshape(num_margins * num_cols, -1)
    hessian = -(weighted @ weighted.T)
    for start in range(0, num_margins * num_cols, num_cols):
        hessian[start : start + num_cols, start : start + num_cols] += (
            weighted[start : start + num_cols] @ x
        )
    return np.concatenate(
        [[loss], ((class_probs - is_class) @ x).ravel(), hessian.ravel()]
    )
