"""Ridge logistic regression on sparse features, fitted for all folds at once.

Each pass over the data aggregates the loss, gradient and Hessian diagonal of every model. L-BFGS uses the diagonal as
a preconditioner to balance rare and common features, so it converges in roughly 12 to 24 passes.
"""

from collections import deque
from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.runtime.workspace import staging

_MAX_PASSES = 500
_LBFGS_HISTORY_SIZE = 10
# A model has converged when no gradient component exceeds this per-row tolerance in magnitude.
_TOLERANCE = 3e-6
# Block layout: three arrays indexed by row, two by feature present in the block, and two by entry, sorted by feature.
_BLOCK_DTYPES = {
    "fold": "i4",
    "label": "f8",
    "count": "f8",
    "places": "i8",
    "starts": "i8",
    "row": "i4",
    "values": "f8",
}
# Parquet's defaults assume small rows. Small row groups limit how many blocks a task holds in memory at once.
_BLOCK_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def fit_out_of_fold(
    df: DataFrame, num_features: int, num_folds: int, l2: float
) -> np.ndarray:
    """Return a row of ``num_features`` weights per held-out fold, followed by one fitted on all the data.

    ``df`` is read once and has ``fold``, ``label``, ``count``, ``places`` (feature indices) and ``values``. Index 0 is
    the intercept. It isn't penalised, but an intercept-only pseudo-count of 0.5 per class keeps it finite.
    """
    spark = df.sparkSession
    with staging(spark) as stage:
        blocks_df = stage(
            df.mapInArrow(
                _pack_blocks, ", ".join(f"`{name}` BINARY" for name in _BLOCK_DTYPES)
            ),
            **_BLOCK_PARQUET_OPTIONS,
        )
        # Every task emits partial sums for most features, so more tasks than cores would only increase shuffle size.
        return _fit(
            blocks_df.coalesce(spark.sparkContext.defaultParallelism),
            num_features,
            num_folds,
            l2,
        )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one row of binary arrays, avoiding per-element conversion by Spark on each pass."""
    for batch in batches:
        feature_indices, values = (
            batch[name].flatten().to_numpy() for name in ("places", "values")
        )
        order = np.argsort(feature_indices, kind="stable")
        row_indices = np.repeat(np.arange(len(batch)), batch["places"].value_lengths())
        row_arrays = (batch[name].to_numpy() for name in ("fold", "label", "count"))
        arrays = (
            *row_arrays,
            *np.unique(feature_indices[order], return_index=True),
            row_indices[order],
            values[order],
        )
        yield pa.record_batch(
            {
                name: [array.astype(dtype).tobytes()]
                for (name, dtype), array in zip(_BLOCK_DTYPES.items(), arrays)
            }
        )


def _fit(
    blocks_df: DataFrame, num_features: int, num_folds: int, l2: float
) -> np.ndarray:
    optimisers = {
        model_index: _minimise_lbfgs(num_features)
        for model_index in range(num_folds + 1)
    }
    weights = np.array([next(optimiser) for optimiser in optimisers.values()])
    penalty = np.append(0.0, np.full(num_features - 1, 2 * l2))
    for _ in range(_MAX_PASSES):
        for model_index, (gradient, hessian_diag) in enumerate(
            _aggregate_loss_derivatives(blocks_df, weights)
        ):
            if model_index in optimisers:
                model_weights, (loss, count) = weights[model_index], (
                    gradient[-1],
                    hessian_diag[-1] + 1,
                )
                gradient = gradient[:-1] + penalty * model_weights
                hessian_diag = hessian_diag[:-1] + penalty
                loss += penalty @ model_weights**2 / 2 + np.logaddexp(
                    model_weights[0] / 2, -model_weights[0] / 2
                )
                gradient[0] += np.tanh(model_weights[0] / 2) / 2
                hessian_diag[0] += 0.25
                if abs(gradient).max() <= _TOLERANCE * count:
                    del optimisers[model_index]
                else:
                    weights[model_index] = optimisers[model_index].send(
                        (loss, gradient, hessian_diag)
                    )
        if not optimisers:
            return weights
    raise RuntimeError(
        f"the fit didn't converge in {_MAX_PASSES} passes; try a larger penalty"
    )


def _aggregate_loss_derivatives(
    blocks_df: DataFrame, weights: np.ndarray
) -> np.ndarray:
    """Return each model's gradient with its loss appended, and its Hessian diagonal with its row count appended."""
    num_models, num_features = weights.shape
    sum_cols = [f"sum_{index}" for index in range(2 * num_models)]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_models, 2, num_features + 1))
        for block in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            arrays = (
                np.frombuffer(block[name][0].as_buffer(), dtype)
                for name, dtype in _BLOCK_DTYPES.items()
            )
            fold, label, count, feature_indices, offsets, row_indices, values = arrays
            row_indices, lengths, squares = (
                row_indices.astype(np.intp),
                np.diff(offsets, append=len(row_indices)),
                values**2,
            )
            for model_index, model_weights in enumerate(weights):
                margins = np.bincount(
                    row_indices,
                    np.repeat(model_weights[feature_indices], lengths) * values,
                    len(fold),
                )
                p = np.exp(-np.logaddexp(0, -margins))
                sample_weight = count * (fold != model_index)
                sums[model_index, 0, feature_indices] += np.add.reduceat(
                    (sample_weight * (p - label))[row_indices] * values, offsets
                )
                sums[model_index, 1, feature_indices] += np.add.reduceat(
                    (sample_weight * p * (1 - p))[row_indices] * squares, offsets
                )
                sums[model_index, :, -1] += (
                    sample_weight @ (np.logaddexp(0, margins) - label * margins),
                    sample_weight.sum(),
                )
        nonzero_indices = np.flatnonzero(sums.any(axis=(0, 1)))
        yield pa.record_batch(
            [nonzero_indices, *sums.reshape(2 * num_models, -1)[:, nonzero_indices]],
            ["place", *sum_cols],
        )

    partial_sums_df = blocks_df.mapInArrow(
        aggregate_partition,
        ", ".join(["place BIGINT", *(f"{name} DOUBLE" for name in sum_cols)]),
    )
    indices, *totals = (
        partial_sums_df.groupBy("place").agg(*map(F.sum, sum_cols)).toArrow().columns
    )
    sums = np.zeros((2 * num_models, num_features + 1))
    sums[:, indices.to_numpy()] = [total.to_numpy() for total in totals]
    return sums.reshape(num_models, 2, -1)


def _minimise_lbfgs(num_features: int) -> Generator[np.ndarray, tuple, None]:
    """Run L-BFGS with step halving: yield candidate weights and receive their loss, gradient and Hessian diagonal."""
    weights = np.zeros(num_features)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient, hessian_diag = yield weights
    while True:
        step, alphas = -gradient, []
        for weight_delta, grad_delta in reversed(history):
            alphas.append(weight_delta @ step / (weight_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step = step / hessian_diag
        if history:
            weight_delta, grad_delta = history[-1]
            step *= (
                weight_delta @ grad_delta / (grad_delta @ (grad_delta / hessian_diag))
            )
        for (weight_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step += weight_delta * (
                alpha - grad_delta @ step / (weight_delta @ grad_delta)
            )
        while (evaluation := (yield weights + step))[0] > loss:
            step /= 2
        if step @ (evaluation[1] - gradient) > 0:
            history.append((step, evaluation[1] - gradient))
        weights, (loss, gradient, hessian_diag) = weights + step, evaluation
