"""Assertion helpers and small synthetic models whose outputs can be verified by hand."""

import inspect
import math
from collections.abc import Mapping
from pathlib import Path
from types import ModuleType

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from scoreloom import Feature, Input, Model, Node, Weight


def pair_plans_with_sql(plans_module: ModuleType, sql_module: ModuleType) -> list:
    """Return pytest parameters pairing each plan with the SQL constant of the same name, if one exists."""
    return [
        pytest.param(plan, getattr(sql_module, name.upper()), id=name)
        for name, plan in inspect.getmembers(plans_module, inspect.isfunction)
        if not name.startswith("_") and hasattr(sql_module, name.upper())
    ]


def assert_dataframes_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats to nine digits."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    for field, actual_col, expected_col in zip(
        actual.schema,
        actual.sort_by(sort_keys).columns,
        expected.sort_by(sort_keys).columns,
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {field.name}"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=field.name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:3], field.name


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = (tuple(row[name] for name in columns or df.columns) for row in df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def rank_auc(is_positive, scores) -> float:
    is_positive = np.asarray(is_positive, bool)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def assert_split_proportions(splits: pd.Series, proportions: dict[str, float]) -> None:
    """Assert that each split has its expected size, within four binomial standard deviations plus one row."""
    assert set(splits) <= set(proportions)
    for name, proportion in proportions.items():
        assert (
            abs((splits == name).sum() - proportion * len(splits))
            <= 4 * math.sqrt(len(splits) * proportion * (1 - proportion)) + 1
        )


def sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))


def make_linear_model() -> Model:
    """Build a model predicting ``y = a + 10 * b``, imputing missing a as 0.5 and missing b (an integer) as -1."""
    return Model(
        model_id="sum",
        target_name="y",
        link_kind="identity",
        classes=[],
        inputs=[Input("a", "Float64"), Input("b", "Int32")],
        features=[
            Feature("fa", "plain", ["a"], fallback=0.5),
            Feature("fb", "plain", ["b"], fallback=-1.0),
        ],
        intercepts=[0.0],
        weights=[Weight(0, "fa", 1.0), Weight(0, "fb", 10.0)],
    )


def make_logistic_model() -> Model:
    """Build a classifier that uses the linear model's margin as log-odds, with output names that need quoting."""
    return Model(
        **{
            **vars(make_linear_model()),
            "target_name": "Gone?",
            "link_kind": "logistic",
            "classes": ["no-way", "Yes."],
        }
    )


def make_random_forest(
    seed: int,
    num_trees: int,
    max_depth: int,
    num_numeric_cols: int = 3,
    classes: int = 2,
) -> Model:
    """Build random trees over every feature type. Thresholds are integers, so test rows often hit them exactly."""
    rng = np.random.default_rng(seed)
    inputs = [
        Input("it's a.text", "Str"),
        *(Input(f"x{index}", "Float64") for index in range(num_numeric_cols)),
    ]
    features = [
        Feature(
            "level",
            "lookup",
            ["it's a.text"],
            ["b", "a", "é", "${x}", "A ", "\\'"],
            (),
            [1, -1, 2, 0, -2, 3],
        ),
        Feature(
            "binned",
            "bins",
            ["x0"],
            (),
            [-1.0, 0.0, 0.0, 2.0],
            [2.0, -2.0, 9.0, 1.0, 0.0],
            -1.0,
        ),
        Feature("sum", "total", ["x0", "x1"]),
        Feature("ratio", "ratio", ["x1", "x2"]),
        *(
            Feature(f"plain{index}", "plain", [f"x{index}"])
            for index in range(1, num_numeric_cols)
        ),
    ]
    num_margins = classes if classes > 2 else 1
    nodes = []

    def build_subtree(tree_id: int, node_id: int, remaining_depth: int) -> int:
        if not remaining_depth or rng.random() < 0.1:
            nodes.append(
                Node(
                    tree_id,
                    node_id,
                    tree_id % num_margins,
                    leaf=int(rng.integers(-64, 64)) / 64,
                    cover=int(rng.integers(1, 9)),
                )
            )
        else:
            left_id = 2 * node_id + 1
            right_id = 2 * node_id + 2
            cover = build_subtree(
                tree_id, left_id, remaining_depth - 1
            ) + build_subtree(tree_id, right_id, remaining_depth - 1)
            feature = features[rng.integers(len(features))].name
            threshold = float(rng.integers(-2, 3))
            missing_id = left_id if rng.random() < 0.5 else right_id
            nodes.append(
                Node(
                    tree_id,
                    node_id,
                    tree_id % num_margins,
                    feature,
                    threshold,
                    left_id,
                    right_id,
                    missing_id,
                    cover=cover,
                )
            )
        return nodes[-1].cover

    for tree_id in range(num_trees):
        build_subtree(tree_id, 0, max_depth)
    link = "softmax" if classes > 2 else "logistic"
    class_names = ["3", "100", "20"][:classes]
    return Model(
        "forest",
        "state",
        link,
        class_names,
        inputs,
        features,
        [0.25] * num_margins,
        nodes=nodes,
    )


def make_random_rows(
    seed: int, num_rows: int, num_numeric_cols: int = 3
) -> tuple[list[tuple], str]:
    """Return input rows for :func:`make_random_forest`, each with a leading id, and their schema."""
    rng = np.random.default_rng(seed)
    texts = ["a", "b", "é", "${x}", "A ", "\\'", "A", "unseen", None]
    values = [None, -3.0, -2.0, -1.0, -0.5, 0.0, 1.0, 1.5, 2.0, 7.0]
    rows = [
        (
            index,
            texts[rng.integers(len(texts))],
            *(values[i] for i in rng.integers(len(values), size=num_numeric_cols)),
        )
        for index in range(num_rows)
    ]
    return (
        rows,
        f"id BIGINT, `it's a.text` STRING, {', '.join(f'x{index} DOUBLE' for index in range(num_numeric_cols))}",
    )


def write_files(folder: Path, contents: Mapping[str, str | bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)
