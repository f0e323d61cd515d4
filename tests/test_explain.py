"""Test model explanations against brute-force reference implementations."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreloom import score
from scoreloom.explain import shapley
from scoreloom.explain.reports import report_importance, write_partial_dependence_report
from scoreloom.functions import sql
from scoreloom.operators.scoring import feature_columns
from scoreloom.sinks.datasets import DatasetStore
from tests.support import (
    make_random_forest,
    make_random_rows,
    collect_sorted_rows,
    make_linear_model,
)


def expected_margins(model, features, coalition):
    """Compute margins by following splits on coalition features and taking a cover-weighted average at all others."""

    def evaluate_node(tree, node):
        if node.feature is None:
            return node.leaf
        left = tree[node.low_node]
        right = tree[node.high_node]
        value = features[node.feature]
        if node.feature not in coalition:
            return (
                left.cover * evaluate_node(tree, left)
                + right.cover * evaluate_node(tree, right)
            ) / node.cover
        return evaluate_node(
            tree,
            (
                tree[node.missing_node]
                if value is None
                else left if value <= node.threshold else right
            ),
        )

    margins = np.array(model.intercepts)
    for tree in model.trees():
        margins[tree[0].margin] += evaluate_node(tree, tree[0])
    return margins


def brute_force_shap_values(model, features):
    names = model.feature_names
    num_features = len(model.features)
    coalition_values = {
        frozenset(s): expected_margins(model, features, s)
        for size in range(num_features + 1)
        for s in combinations(names, size)
    }
    shap_values = [
        sum(
            (coalition_values[s | {name}] - coalition_values[s])
            / (num_features * math.comb(num_features - 1, len(s)))
            for s in coalition_values
            if name not in s
        )
        for name in names
    ]
    return np.transpose([*shap_values, coalition_values[frozenset()]]).ravel()


@pytest.mark.parametrize(
    ("depth", "classes", "tabulated"), [(3, 3, 8), (6, 2, 8), (6, 2, 0), (0, 2, 8)]
)
def test_tree_shap_values_match_brute_force(
    spark, monkeypatch, depth, classes, tabulated
):
    monkeypatch.setattr(shapley, "_MAX_TABULATED", tabulated)
    model = make_random_forest(5, 3, depth, classes=classes)
    explained_df = shapley.with_contributions(
        shapley.prepare_explainable_rows(
            spark.createDataFrame(*make_random_rows(6, 25)), model
        ),
        model,
    )
    for *features, contributions in explained_df.select(
        *feature_columns(model), "contributions"
    ).collect():
        assert len(contributions) == len(shapley.contribution_names(model))
        expected = brute_force_shap_values(
            model, dict(zip(model.feature_names, features))
        )
        np.testing.assert_allclose(contributions, expected, atol=1e-12)


def test_reason_codes_keep_positive_contributions_and_break_ties_by_feature_order(
    spark,
):
    df = spark.createDataFrame(
        [(1, 10.0, 1), (2, 1.0, 1), (3, 0.0, None)], "id INT, a DOUBLE, b INT"
    )
    reasons = collect_sorted_rows(
        shapley.compute_reason_codes(df, make_linear_model(), ["id"]),
        "id",
        "place",
        "feature",
        "contribution",
    )
    assert reasons == [
        (1, 1, "fa", 10),
        (1, 2, "fb", 10),
        (2, 1, "fb", 10),
        (2, 2, "fa", 1),
    ]


@pytest.mark.parametrize(
    ("model", "swept"),
    [(make_random_forest(7, 4, 4), "x0"), (make_linear_model(), "a")],
    ids=["trees", "linear"],
)
def test_partial_dependence_matches_rescoring_at_each_grid_value(
    spark, tmp_path, model, swept
):
    df = spark.createDataFrame(*make_random_rows(8, 60)).selectExpr(
        "*", "x0 AS a", "int(x1) AS b"
    )
    store = DatasetStore(spark, str(tmp_path))
    report = (
        store.load(
            write_partial_dependence_report(
                store, model, df, model.target_name, [swept]
            )
        )
        .orderBy("decile")
        .collect()
    )
    assert [row.decile for row in report] == list(range(1, 10))
    grid_df = df.drop(swept).select(
        "*", F.posexplode(F.lit([row.grid_value for row in report])).alias("k", swept)
    )
    output_col = sql.column(model.output_names[-1])
    expected = (
        score(grid_df, model)
        .groupBy("k")
        .agg(F.avg(output_col), F.stddev_pop(output_col))
        .orderBy("k")
        .collect()
    )
    np.testing.assert_allclose(
        [row[-2:] for row in report], [row[1:] for row in expected]
    )


def test_importance_report_rejects_mismatched_target(spark, tmp_path):
    for target in ("", "other"):
        with pytest.raises(ValueError):
            report_importance(
                DatasetStore(spark, str(tmp_path)),
                make_linear_model(),
                spark.range(1),
                target,
            )
