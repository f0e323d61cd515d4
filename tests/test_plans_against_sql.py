"""Verify that every plan with an exact result matches its DuckDB reference query."""

import pytest

from scoreloom.plans import (
    datasets,
    datasets_sql,
    explanations,
    explanations_sql,
    features,
    features_sql,
    metrics,
    metrics_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.support import assert_dataframes_equal, pair_plans_with_sql

PLANS = [
    *pair_plans_with_sql(scoring, scoring_sql),
    *pair_plans_with_sql(streams, streams_sql),
    *pair_plans_with_sql(datasets, datasets_sql),
    *pair_plans_with_sql(metrics, metrics_sql),
    *pair_plans_with_sql(features, features_sql),
    *pair_plans_with_sql(explanations, explanations_sql),
]


@pytest.mark.parametrize(("plan", "statement"), PLANS)
def test_plan_matches_sql(duck, plan_table, statement):
    assert_dataframes_equal(plan_table, duck.sql(statement).to_arrow_table())
