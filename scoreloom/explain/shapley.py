"""Exact Shapley contributions of a model's features to its margins (log-odds for classifiers)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import sql
from scoreloom.models.expressions import linear_terms_sql
from scoreloom.models.leaves import ThresholdBins, Leaves, iter_row_blocks
from scoreloom.models.model import Model
from scoreloom.operators.batches import map_to_arrays
from scoreloom.operators.binding import BAD_FIELDS_COLUMN, bind_inputs
from scoreloom.operators.scoring import feature_columns, with_features, with_outputs

CONTRIBUTIONS = "contributions"

# For paths with at most this many features, precompute the contributions for every pass/fail combination.
_MAX_TABULATED = 8


class _LeafShapleyGroup:
    """Computes per-leaf Shapley values for leaves whose paths split on the same number of features.

    A leaf's payoff for a feature subset is its value times one factor per feature on its path. For a feature in the
    subset, the factor indicates whether the row satisfies its splits; otherwise it is the fraction of training rows
    that did (Lundberg et al., 2018). The Shapley value of this product is the integral of a polynomial, which
    Gauss-Legendre quadrature evaluates exactly.
    """

    def __init__(self, leaves: Leaves, cells: ThresholdBins, num_margins: int) -> None:
        on_path = leaves.share < 1
        num_leaves = len(leaves.value)
        features = np.nonzero(on_path)[1].reshape(num_leaves, -1)
        path_size = features.shape[1]
        margin_width = on_path.shape[1] + 1
        self._shares = leaves.share[on_path].reshape(num_leaves, path_size)
        self._values = leaves.value[:, None]
        self._bits = (1 << np.arange(path_size)).astype(
            np.min_scalar_type((1 << path_size) - 1)
        )
        self._passed_bits = {
            feature: leaves.passing(cells, feature)
            * ((features == feature) @ self._bits)
            for feature in np.unique(features)
        }
        self._destination = np.eye(margin_width * num_margins)[
            (features + margin_width * leaves.margin[:, None]).ravel()
        ]
        self._table = None
        if path_size <= _MAX_TABULATED:
            self._table = (
                self._solve(np.arange(1 << path_size)[:, None])
                .transpose(1, 0, 2)
                .reshape(-1, path_size)
            )
            self._first_rows = np.arange(num_leaves) << path_size

    def _solve(self, bitmasks: np.ndarray) -> np.ndarray:
        """Return contributions by row, leaf and path feature. A set bit marks a feature whose splits are satisfied."""
        deltas = ((bitmasks[..., None] & self._bits) > 0) - self._shares
        points, weights = np.polynomial.legendre.leggauss((len(self._bits) + 1) // 2)
        integral = 0.0
        for point, weight in zip((points + 1) / 2, weights / 2):
            factors = self._shares + point * deltas
            integral += weight * factors.prod(axis=-1, keepdims=True) / factors
        return self._values * deltas * integral

    def add_to(self, contributions: np.ndarray, cells: Sequence[np.ndarray]) -> None:
        for block in iter_row_blocks(len(contributions), len(self._destination)):
            bitmasks = sum(
                bits.take(cells[feature][block], axis=0)
                for feature, bits in self._passed_bits.items()
            )
            shap_values = (
                self._solve(bitmasks)
                if self._table is None
                else self._table.take(bitmasks + self._first_rows, 0)
            )
            contributions[block] += (
                shap_values.reshape(len(shap_values), -1) @ self._destination
            )


class TreeShapley:
    """Computes a tree model's contributions in batches. Each margin has one value per feature, then the bias."""

    def __init__(self, model: Model) -> None:
        self._cells = ThresholdBins(model)
        leaves = Leaves.of(model)
        num_margins = len(model.intercepts)
        self._bias = np.zeros((num_margins, len(model.features) + 1))
        weighted_values = leaves.value * leaves.share.prod(axis=1)
        self._bias[:, -1] = (
            np.bincount(leaves.margin, weighted_values, num_margins) + model.intercepts
        )
        path_sizes = (leaves.share < 1).sum(axis=1)
        self._games = [
            _LeafShapleyGroup(
                leaves.where(path_sizes == size), self._cells, num_margins
            )
            for size in np.unique(path_sizes)
            if size
        ]

    def contributions(self, features: Sequence[np.ndarray]) -> np.ndarray:
        bin_indices = [
            self._cells.of(index, values) for index, values in enumerate(features)
        ]
        contributions = np.tile(self._bias.ravel(), (len(bin_indices[0]), 1))
        for leaf_group in self._games:
            leaf_group.add_to(contributions, bin_indices)
        return contributions


def contribution_names(model: Model) -> list[str]:
    """Return ``contrib_<feature>`` and ``contrib_bias`` names, repeated with each ``.<class>`` suffix for softmax."""
    suffixes = (
        [f".{label}" for label in model.classes]
        if model.link_kind == "softmax"
        else [""]
    )
    return [
        f"contrib_{name}{suffix}"
        for suffix in suffixes
        for name in (*model.feature_names, "bias")
    ]


def with_contributions(features_df: DataFrame, model: Model) -> DataFrame:
    """Add a ``contributions`` array in :func:`contribution_names` order. Each margin's entries sum to that margin."""
    features = feature_columns(model)
    if model.nodes:
        return features_df.withColumn(
            CONTRIBUTIONS, map_to_arrays(TreeShapley(model).contributions, features)
        )
    terms = []
    for margin, intercept in enumerate(model.intercepts):
        terms += [*linear_terms_sql(model, features, margin), sql.double(intercept)]
    return features_df.withColumn(
        CONTRIBUTIONS, F.expr(sql.split_codegen_methods(sql.array(terms)))
    )


def prepare_explainable_rows(
    df: DataFrame, model: Model, columns: Sequence[str] | None = None
) -> DataFrame:
    """Filter to rows with valid model inputs and add the model's feature columns."""
    return with_features(
        bind_inputs(df, model.inputs, columns).where(F.size(BAD_FIELDS_COLUMN) == 0),
        model,
    )


def explain_rows(
    df: DataFrame,
    model: Model,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the keys, ``feature`` and ``contribution`` in long format: one row per feature, plus one for the bias."""
    contributions_df = with_contributions(
        prepare_explainable_rows(df, model, columns), model
    )
    key_cols = [*map(sql.column, keys)]
    long_df = contributions_df.select(
        *key_cols, F.posexplode_outer(CONTRIBUTIONS).alias("_place", "contribution")
    )
    return long_df.select(
        *key_cols,
        F.get(F.lit(contribution_names(model)), "_place").alias("feature"),
        "contribution",
    )


def explain_classes(df: DataFrame, model: Model, keys: Sequence[str]) -> DataFrame:
    """Return the keys, ``class_name`` and contribution columns for each row and class of a softmax model."""
    if model.link_kind != "softmax":
        raise ValueError("contributions per class need a model with a margin per class")
    names = [*model.feature_names, "bias"]
    key_cols = [*map(sql.column, keys)]
    contributions_df = with_contributions(
        prepare_explainable_rows(df, model), model
    ).select(*key_cols, CONTRIBUTIONS)
    per_class_df = contributions_df.select(
        "*", F.posexplode(F.lit(list(model.classes))).alias("_class", "class_name")
    )
    contrib_cols = (
        F.col(CONTRIBUTIONS)[F.col("_class") * len(names) + index]
        for index in range(len(names))
    )
    return per_class_df.select(
        *key_cols,
        "class_name",
        *(col.alias(f"contrib_{name}") for col, name in zip(contrib_cols, names)),
    )


def compute_reason_codes(
    df: DataFrame, model: Model, keys: Sequence[str], top: int = 3
) -> DataFrame:
    """Return each row's top contributors: rank (``place``), ``feature``, ``contribution`` and the model outputs.

    Only positive contributions count as reason codes. Ties are broken by feature order.
    """
    if len(model.intercepts) != 1:
        raise ValueError("reason codes need a model with a single margin")
    scored_df = with_outputs(
        with_contributions(prepare_explainable_rows(df, model), model), model
    )
    indexed_expr = f"transform(slice({CONTRIBUTIONS}, 1, {len(model.features)}), (c, i) -> struct(-c AS negated, i AS index))"
    reasons_expr = f"slice(sort_array(filter({indexed_expr}, reason -> reason.negated < 0)), 1, {top})"
    return scored_df.selectExpr(
        "*", f"posexplode({reasons_expr}) AS (_rank, _reason)"
    ).select(
        *map(sql.column, keys),
        (F.col("_rank") + 1).alias("place"),
        F.get(F.lit(model.feature_names), "_reason.index").alias("feature"),
        (-F.col("_reason.negated")).alias("contribution"),
        *map(sql.column, model.output_names),
    )
