"""Anomaly scores from an isolation forest (Liu, Ting and Zhou, 2008).

A forest is a regular tree model whose single margin is a row's mean path length, normalised by the expected path
length for the sample size. It can therefore be saved, loaded and scored like any other model.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.features.encoders import Frequency
from scoreloom.functions import sql, values
from scoreloom.models.model import Feature, Model, Node
from scoreloom.operators.binding import bind_inputs, infer_model_inputs
from scoreloom.operators.moments import compute_column_moments
from scoreloom.operators.scoring import feature_columns, score, with_features
from scoreloom.runtime.threads import run_concurrently

_OUTPUT_COLUMN = "relative_path_length"
_NODE_SCHEMA = "tree BIGINT, node BIGINT, feature BIGINT, value DOUBLE, cover BIGINT"
_LEAF = -1


def expected_path_length(num_rows: int) -> float:
    """Return the mean depth at which a random tree built on ``num_rows`` rows isolates a row."""
    return (
        float(num_rows == 2)
        if num_rows <= 2
        else 2 * (math.log(num_rows - 1) + np.euler_gamma)
        - 2 * (num_rows - 1) / num_rows
    )


def fit_isolation_forest(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    trees: int = 100,
    sample_size: int = 256,
    seed: int = 1,
) -> Model:
    """Fit an isolation forest, training each tree on its own random sample. ``keys`` identify a row.

    Missing numeric values are imputed with the column mean. String columns are frequency-encoded so that rare
    categories are easier to isolate.
    """
    inputs = infer_model_inputs(df, columns)
    if any(model_input.type == "Time" for model_input in inputs):
        raise ValueError(
            "an isolation forest takes numbers and texts; turn times into their calendar parts first"
        )
    numeric_columns = [
        model_input.name for model_input in inputs if model_input.is_number
    ]
    moments = (
        dict(
            zip(
                numeric_columns,
                compute_column_moments(df, [*map(values.reading, numeric_columns)]),
            )
        )
        if numeric_columns
        else {}
    )
    features, encoder_tasks = [], []
    for index, name in enumerate(columns):
        if name in moments:
            features.append(
                Feature(f"{index}_{name}", "plain", [name], fallback=moments[name].mean)
            )
        else:
            non_missing_df = df.where(f"NOT {values.is_missing_text(sql.quote(name))}")
            encoder_tasks.append(
                partial(Frequency.fit, non_missing_df, [name], f"Frequent:{name}")
            )
            features.append(
                Feature(
                    f"{index}_Frequent:{name}",
                    "plain",
                    [f"Frequent:{name}"],
                    fallback=0.0,
                )
            )
    steps = run_concurrently(df.sparkSession, encoder_tasks)
    forest = Model(
        f"forest-{uuid.uuid4().hex}",
        _OUTPUT_COLUMN,
        "identity",
        (),
        inputs,
        features,
        [0.0],
        steps=steps,
    )

    def fit_tree(key: tuple[pa.Scalar], sample: pa.Table) -> pa.Table:
        tree_id = key[0].as_py()
        points = np.column_stack(
            [column.to_numpy() for column in sample.drop_columns("_tree").columns]
        )
        nodes = _grow_tree(points, np.random.default_rng([seed, tree_id]), trees)
        return pa.Table.from_pylist([{"tree": tree_id, **node} for node in nodes])

    samples_df = with_features(
        bind_inputs(
            _sample_rows_per_tree(df, keys, columns, trees, sample_size, seed), inputs
        ),
        forest,
    )
    nodes_df = (
        samples_df.select("_tree", *feature_columns(forest))
        .groupBy("_tree")
        .applyInArrow(fit_tree, _NODE_SCHEMA)
    )
    nodes = []
    for tree_id, node_id, feature, value, cover in zip(
        *nodes_df.toArrow().to_pydict().values()
    ):
        if feature == _LEAF:
            nodes.append(Node(tree_id, node_id, 0, leaf=value, cover=cover))
        else:
            left, right = 2 * node_id + 1, 2 * node_id + 2
            nodes.append(
                Node(
                    tree_id,
                    node_id,
                    0,
                    features[feature].name,
                    value,
                    left,
                    right,
                    left,
                    cover=cover,
                )
            )
    return replace(forest, nodes=sorted(nodes))


def with_anomaly_score(
    df: DataFrame, forest: Model, output: str = "anomaly_score"
) -> DataFrame:
    """Add an anomaly score between 0 and 1. Scores well above 0.5 indicate anomalies."""
    return (
        score(df, forest)
        .withColumn(output, F.pow(2.0, -F.col(_OUTPUT_COLUMN)))
        .drop(_OUTPUT_COLUMN)
    )


def _sample_rows_per_tree(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    trees: int,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Sample ``sample_size`` rows for each ``_tree``, or all rows if there are fewer.

    Each row is hashed to a position on the ring [0, 1), and each tree takes the first rows after its own start offset.
    A row is a candidate only for trees that start shortly before it, so the cost stays linear in the row count.
    """
    fraction = min(1.0, (2 * sample_size + 50) / max(df.count(), 1))
    position_sql = f"shiftrightunsigned(xxhash64({int(seed)}L, {', '.join(map(sql.quote, keys))}), 11) / {sql.double(2**53)}"
    offsets_sql = f"sequence(0, {min(trees - 1, math.ceil(fraction * trees))})"
    candidates_df = (
        df.selectExpr(
            *map(sql.quote, columns),
            f"{position_sql} * {trees} AS _draw",
            f"explode({offsets_sql}) AS _back",
        )
        .selectExpr(
            "*",
            f"pmod(floor(_draw) - _back, {trees}) AS _tree",
            "_draw % 1 + _back AS _distance",
        )
        .where(F.col("_distance") < fraction * trees)
    )
    distance_rank = F.row_number().over(
        Window.partitionBy("_tree").orderBy("_distance")
    )
    return candidates_df.withColumn("_closeness", distance_rank).where(
        F.col("_closeness") <= sample_size
    )


def _grow_tree(points: np.ndarray, rng: np.random.Generator, trees: int) -> list[dict]:
    """Build one tree's nodes, indexed as a binary heap. A leaf's value is its contribution to the forest's margin."""
    max_depth = math.ceil(math.log2(len(points)))
    expected_length = expected_path_length(len(points))
    nodes, stack = [], [(0, 0, points)]
    while stack:
        node_id, depth, subset = stack.pop()
        mins = subset.min(axis=0)
        maxs = subset.max(axis=0)
        splittable_features = np.flatnonzero(mins < maxs)
        if depth == max_depth or not len(splittable_features):
            feature = _LEAF
            value = (
                (depth + expected_path_length(len(subset))) / expected_length
                if expected_length
                else 1.0
            ) / trees
        else:
            feature = int(splittable_features[rng.integers(len(splittable_features))])
            value = min(
                rng.uniform(mins[feature], maxs[feature]),
                np.nextafter(maxs[feature], -np.inf),
            )
            left_mask = subset[:, feature] <= value
            stack += [
                (2 * node_id + 1, depth + 1, subset[left_mask]),
                (2 * node_id + 2, depth + 1, subset[~left_mask]),
            ]
        nodes.append(
            {
                "node": node_id,
                "feature": feature,
                "value": float(value),
                "cover": len(subset),
            }
        )
    return nodes
