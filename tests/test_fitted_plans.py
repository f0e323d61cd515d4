"""Validate plans with no single exact result against NumPy, on held-out rows or within their stated error bounds."""

import math

import numpy as np
import pytest

from scoreloom.features.isolation import expected_path_length
from scoreloom.plans import common_sql, datasets, features, metrics, training
from scoreloom.plans.tables import LOAN_INPUTS, NUMERIC_LOAN_INPUTS, SENSORS
from tests.support import assert_split_proportions, rank_auc


@pytest.fixture(scope="module")
def loans(duck):
    return duck.sql("FROM loans ORDER BY id").to_arrow_table().to_pandas()


@pytest.fixture(scope="module")
def cycles(duck):
    return (
        duck.sql("SELECT DISTINCT * FROM sensor_cycles ORDER BY cycle_id")
        .to_arrow_table()
        .to_pandas()
    )


@pytest.fixture
def result(plan_table):
    """Return the output of the plan under test, sorted by its first column."""
    return plan_table.sort_by(plan_table.column_names[0]).to_pandas()


def parametrize_plan(plan):
    return pytest.mark.parametrize("plan", [plan])


def numbers(pdf, columns):
    values = pdf[columns].to_numpy(float)
    return np.where(np.isfinite(values), values, np.nan)


def standardise(values, fit_rows=slice(None)):
    return np.nan_to_num(
        (values - np.nanmean(values[fit_rows], 0))
        / np.nanstd(values[fit_rows], 0, ddof=1)
    )


def add_intercept(values):
    return np.column_stack([np.ones(len(values)), values])


def iter_segments(pdf):
    yield "all", pdf
    yield from pdf.groupby(("state:" + pdf.addr_state).fillna("no_state"))


def assert_quantile_within_rank_error(estimate, values, quantile, relative_error):
    sorted_values = np.sort(values)
    rank_error = relative_error * len(values) + 1
    low = math.floor(quantile * len(values) - rank_error)
    high = math.ceil(quantile * len(values) + rank_error)
    assert (
        sorted_values[max(low, 1) - 1] - 1e-9
        <= estimate
        <= sorted_values[min(high, len(values)) - 1] + 1e-9
    )


def held_out(result, is_labelled):
    assert ((result.split == "unlabelled") == ~is_labelled).all()
    assert_split_proportions(result.split[is_labelled], {"train": 0.75, "test": 0.25})
    return result[result.split == "test"]


@parametrize_plan(training.train_glm_logistic)
def test_logistic_model_converges_to_penalised_optimum(result, loans):
    p = result.bad_loan_1.to_numpy()
    is_labelled = loans.bad_loan.isin([0, 1])
    x = add_intercept(standardise(numbers(loans, NUMERIC_LOAN_INPUTS), is_labelled))
    weights, residual, *_ = np.linalg.lstsq(x, np.log(p / (1 - p)))
    gradient = x[is_labelled].T @ (p - loans.bad_loan)[
        is_labelled
    ] / is_labelled.sum() + 0.01 * np.append(0, weights[1:])
    assert residual < 1e-12 and abs(gradient).max() < 1e-8


@parametrize_plan(training.train_glm_multinomial)
def test_multinomial_model_converges_to_penalised_optimum(result, cycles):
    p = result[["p_3", "p_100", "p_20"]].to_numpy()
    one_hot = cycles.cool_cond_y.to_numpy()[:, None] == [3, 100, 20]
    is_labelled = one_hot.any(axis=1)
    x = add_intercept(standardise(numbers(cycles, SENSORS), is_labelled))
    weights = np.linalg.lstsq(x, np.log(p) - np.log(p).mean(axis=1, keepdims=True))[0]
    weights[0] = 0
    assert (
        abs(
            x[is_labelled].T @ (p - one_hot)[is_labelled] / is_labelled.sum()
            + 0.01 * weights
        ).max()
        < 1e-8
    )


@parametrize_plan(training.train_glm_linear)
def test_linear_model_matches_least_squares(result, cycles):
    values = numbers(cycles, SENSORS)
    is_labelled = ~np.isnan(values[:, -1])
    x = add_intercept(standardise(values[:, :-1], is_labelled))
    expected = x @ np.linalg.lstsq(x[is_labelled], values[is_labelled, -1])[0]
    np.testing.assert_allclose(result.prediction, expected, rtol=1e-9)


@parametrize_plan(training.train_boosted_trees)
def test_boosted_trees_meet_auc_and_calibration_bounds_on_holdout(result, loans):
    assert result.id.equals(loans.id) and result.bad_loan_1.between(0, 1).all()
    test = held_out(result, loans.bad_loan.isin([0, 1]))
    assert rank_auc(test.bad_loan, test.bad_loan_1) >= 0.68
    assert abs(test.bad_loan_1.mean() - test.bad_loan.mean()) <= 0.06


@parametrize_plan(training.train_imbalanced_trees)
def test_rebalanced_trees_detect_churn_on_holdout(result):
    test = held_out(result, result.churn.isin(["True.", "False."]))
    churned = test.churn == "True."
    predicted_churn = test.p_true >= 0.5
    assert result.p_true.notna().all() and rank_auc(churned, test.p_true) >= 0.7
    assert (
        predicted_churn[churned].mean() >= 0.35
        and predicted_churn[~churned].mean() <= 0.3
    )


@parametrize_plan(training.cooler_train_deploy)
def test_exported_cooler_model_is_accurate_on_holdout(result, cycles):
    np.testing.assert_allclose(result.p_3 + result.p_100 + result.p_20, 1)
    test = held_out(result, cycles.cool_cond_y.isin([3, 100, 20]))
    assert (test.predicted_class.astype(int) == test.cool_cond_y).mean() >= 0.78


@parametrize_plan(training.train_rulefit)
def test_rules_can_be_evaluated_by_another_sql_engine(result, duck):
    assert (
        result.rule_no.tolist() == list(range(len(result))) and 2 <= len(result) <= 51
    )
    assert result.rule_text[0] == "true" and result.rule_text.is_unique
    assert (
        result.coefficient[1:].abs().is_monotonic_decreasing
        and result.coefficient.all()
        and result.support.all()
    )
    conditions = ", ".join(f"coalesce({rule}, false)" for rule in result.rule_text)
    evaluated = np.array(
        duck.sql(
            f"SELECT churn = 'True.', {conditions} FROM churn_accounts WHERE churn IN ('True.', 'False.')"
        ).fetchall()
    )
    assert evaluated[:, 1:].sum(axis=0).tolist() == result.support.tolist()
    assert rank_auc(evaluated[:, 0], evaluated[:, 1:] @ result.coefficient) >= 0.76


@parametrize_plan(training.experiment_leaderboard)
def test_leaderboard_ranks_both_model_families(result, duck):
    assert result.place.tolist() == [1, 2, 3, 4] and result.chosen.tolist() == [
        True,
        False,
        False,
        False,
    ]
    assert set(result.family) == {"glm", "boosted_trees"} and result.settings.is_unique
    assert result.cv_auc.is_monotonic_decreasing and 0.75 <= result.cv_auc[0] <= 0.93
    assert set(result.n_rows) == {
        len(
            duck.sql(
                "FROM churn_accounts WHERE churn IN ('True.', 'False.')"
            ).fetchall()
        )
    }


@parametrize_plan(training.experiment_regression)
def test_regression_experiment_beats_mean_baseline_on_out_of_time_holdout(
    result, loans
):
    is_train = loans.issue_d.astype("datetime64[s]") < "2023-01-01"
    assert (
        result.id.tolist() == loans.id[~is_train].tolist()
        and np.isfinite(result.prediction).all()
    )
    actual = loans.int_rate[~is_train].to_numpy()
    assert np.nanmean((actual - result.prediction) ** 2) <= 0.8**2 * np.nanmean(
        (actual - loans.int_rate[is_train].mean()) ** 2
    )


@parametrize_plan(training.experiment_timeseries)
def test_forecast_beats_mean_baseline_on_last_two_weeks(result, cycles):
    timestamped = cycles[cycles.ts.notna()]
    is_test = timestamped.ts > timestamped.ts.max() - np.timedelta64(14, "D")
    assert (
        result.cycle_id.tolist() == timestamped.cycle_id[is_test].tolist()
        and np.isfinite(result.prediction).all()
    )
    np.testing.assert_array_equal(
        result.actual, timestamped.cool_pwr_pct[is_test].astype(float)
    )
    baseline_mse = (
        (result.actual - timestamped.cool_pwr_pct[~is_test].mean()) ** 2
    ).mean()
    assert ((result.actual - result.prediction) ** 2).mean() <= 0.7**2 * baseline_mse


@parametrize_plan(training.experiment_feature_search)
def test_feature_search_selects_small_predictive_subset(result):
    assert (
        1 <= len(result) <= 5
        and result.feature.is_unique
        and result.held_out_auc[0] >= 0.65
    )


@parametrize_plan(training.experiment_mixed_columns)
def test_mixed_type_columns_are_predictive_on_out_of_time_holdout(result, loans):
    is_test = ~(loans.issue_d.astype("datetime64[s]") < "2023-01-01")
    assert (
        result.id.tolist() == loans.id[is_test].tolist()
        and result.bad_loan_1.between(0, 1).all()
    )
    labelled = result[result.bad_loan.isin([0, 1])]
    assert 0.68 <= rank_auc(labelled.bad_loan, labelled.bad_loan_1) <= 0.9
    assert abs(labelled.bad_loan_1.mean() - labelled.bad_loan.mean()) <= 0.06


@parametrize_plan(training.model_with_steps_deploy)
def test_deployed_model_matches_reference_fit_on_out_of_fold_encodings(result, loans):
    def encode_features(pdf, train):
        def get_target_stats(column):
            stats = train.groupby(train[column].map(repr)).bad_loan.agg(
                ["sum", "count"]
            )
            return stats.reindex(pdf[column].map(repr), fill_value=0).to_numpy(float).T

        (title_bad, title_count), (state_bad, state_count) = get_target_stats(
            "emp_title"
        ), get_target_stats("addr_state")
        state_bad, state_count = np.where(
            state_count > 0,
            [state_bad, state_count],
            [[train.bad_loan.sum()], [len(train)]],
        )
        state_woe = np.log((state_count - state_bad + 0.5) / (state_bad + 0.5))
        title_mean = (title_bad + 20 * train.bad_loan.mean()) / (title_count + 20)
        month = pdf.issue_d.astype("datetime64[s]").dt.month
        return np.column_stack([title_mean, state_woe, numbers(pdf, "int_rate"), month])

    labelled = loans[loans.bad_loan.isin([0, 1])].sort_values(
        "id", key=lambda ids: ids % 5, kind="stable"
    )
    oof_features = np.vstack(
        [
            encode_features(
                labelled[labelled.id % 5 == fold], labelled[labelled.id % 5 != fold]
            )
            for fold in range(5)
        ]
    )
    scoring_features = encode_features(loans, labelled)
    x = add_intercept(
        standardise(np.vstack([oof_features, scoring_features]), slice(len(labelled)))
    )
    weights = np.zeros(5)
    x_train = x[: len(labelled)]
    penalty = np.diag([0, 0.01, 0.01, 0.01, 0.01]) * len(labelled)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x_train @ weights))
        gradient = x_train.T @ (p - labelled.bad_loan.to_numpy()) + penalty @ weights
        weights -= np.linalg.solve(
            (x_train.T * p * (1 - p)) @ x_train + penalty, gradient
        )
    np.testing.assert_allclose(
        result[["title_encoded", "state_woe"]], scoring_features[:, :2], rtol=1e-9
    )
    np.testing.assert_allclose(
        result.bad_loan_1, 1 / (1 + np.exp(-x[len(labelled) :] @ weights)), rtol=1e-7
    )


@parametrize_plan(training.timeseries_train_interpret)
def test_forecast_report_aggregates_by_rig_week_and_split(result, cycles):
    timestamped = cycles[cycles.ts.notna()]
    timestamped = timestamped.assign(
        week_start=timestamped.ts.dt.to_period("W").dt.start_time.dt.date,
        split=np.where(
            timestamped.ts > timestamped.ts.max() - np.timedelta64(14, "D"),
            "test",
            "train",
        ),
        actual=numbers(timestamped, "cool_pwr_pct"),
    ).dropna(subset="actual")
    keys = ["rig_id", "week_start", "split"]
    expected = timestamped.groupby(keys).actual.agg(["count", "mean"])
    report = result.set_index(keys).sort_index()
    assert list(report.index) == list(expected.index)
    np.testing.assert_allclose(report[["n", "mean_actual"]], expected)
    assert (abs(report.mean_actual - report.mean_prediction) <= report.mae + 1e-9).all()
    for split, group in result.groupby("split"):
        baseline_mse = (
            (
                timestamped.actual[timestamped.split == split]
                - timestamped.actual[timestamped.split == "train"].mean()
            )
            ** 2
        ).mean()
        assert (
            0.25**2
            <= np.average(group.rmse**2, weights=group.n) / baseline_mse
            <= 0.7**2
        )


@parametrize_plan(features.feature_text_linear)
def test_text_score_is_out_of_fold_and_informative(result, loans):
    assert (
        result.text_score.notna() == loans.loan_desc.fillna("").str.contains(r"[^\W_]")
    ).all()
    np.testing.assert_array_equal(
        result.fold, (loans.id % 5).where(loans.bad_loan.isin([0, 1]))
    )
    is_complete = result.notna().all(axis=1)
    assert (
        0.6
        <= rank_auc(loans.bad_loan[is_complete], result.text_score[is_complete])
        < 0.95
    )


@parametrize_plan(features.feature_cluster)
def test_clusters_converge_and_are_target_encoded_out_of_fold(result, cycles):
    points = standardise(numbers(cycles, SENSORS))
    distances = result.filter(like="dist_").to_numpy()
    assert (
        result.cluster_id == distances.argmin(axis=1)
    ).all() and result.cluster_id.nunique() == 5
    cost = (distances.min(axis=1) ** 2).sum()
    recentred_cost = sum(
        points[result.cluster_id == k].var(axis=0).sum()
        * (result.cluster_id == k).sum()
        for k in range(5)
    )
    assert (
        0.99 * cost < recentred_cost <= cost * (1 + 1e-9)
        and cost <= 0.6 * (points**2).sum()
    )

    is_labelled = cycles.cool_cond_y.isin([3, 100, 20])
    is_failing = cycles.cool_cond_y == 3
    folds = (cycles.cycle_id % 5).where(is_labelled, -1)
    for (fold, cluster), group in result.groupby([folds, "cluster_id"]):
        is_train = is_labelled & (folds != fold)
        cluster_targets = is_failing[is_train & (result.cluster_id == cluster)]
        np.testing.assert_allclose(
            group.cluster_encoded,
            (cluster_targets.sum() + 20 * is_failing[is_train].mean())
            / (len(cluster_targets) + 20),
        )


@parametrize_plan(features.feature_svd)
def test_projections_match_full_svd(result, cycles):
    points = standardise(numbers(cycles, SENSORS))
    components = np.linalg.svd(points, full_matrices=False).Vh[:3]
    expected = points @ (components * np.sign(components[:, :1])).T
    np.testing.assert_allclose(result.filter(like="svd_"), expected, atol=1e-9)


@parametrize_plan(features.feature_isolation_forest)
def test_isolation_forest_detects_outlier_cycles(result, cycles):
    score = result.anomaly_score
    is_outlier = (abs(standardise(numbers(cycles, SENSORS))) > 4).sum(axis=1) >= 3
    assert score.between(0, 1).all() and score.median() < 0.5
    assert is_outlier.sum() < 10 or rank_auc(is_outlier, score) >= 0.95


def isolation_path_lengths(sample, points, rng, depth=0):
    """Recursively build one random isolation tree and return the path length of each point."""
    non_constant_columns = np.flatnonzero(np.ptp(sample, axis=0) > 0)
    if depth == 8 or not len(non_constant_columns):
        return np.full(len(points), depth + expected_path_length(len(sample)))
    column = rng.choice(non_constant_columns)
    threshold = rng.uniform(sample[:, column].min(), sample[:, column].max())
    path_lengths = np.empty(len(points))
    for is_left in (True, False):
        mask = (points[:, column] <= threshold) == is_left
        path_lengths[mask] = isolation_path_lengths(
            sample[(sample[:, column] <= threshold) == is_left],
            points[mask],
            rng,
            depth + 1,
        )
    return path_lengths


@parametrize_plan(features.feature_isolation_forest_mixed)
def test_isolation_forest_on_mixed_inputs_matches_reference_implementation(
    result, loans
):
    def encode_column(column):
        if column.name in NUMERIC_LOAN_INPUTS:
            return column.fillna(column.mean())
        return column.map(
            column[~column.str.lower().isin(["", "null"])].value_counts()
        ).fillna(0)

    points = loans[LOAN_INPUTS].apply(encode_column).to_numpy(float)
    rng = np.random.default_rng(0)
    path_lengths = [
        isolation_path_lengths(rng.choice(points, 256, replace=False), points, rng)
        for _ in range(400)
    ]
    expected = 2 ** -(np.mean(path_lengths, axis=0) / expected_path_length(256))
    score = result.anomaly_score
    assert score.between(0, 1).all() and score.median() < 0.5
    assert (
        np.corrcoef(score, expected)[0, 1] >= 0.9
        and abs(score - expected).mean() <= 0.02
    )


@parametrize_plan(datasets.dataset_split)
def test_split_proportions_are_independent_of_row_position(result, duck):
    proportions = {"estimation": 0.8, "validation": 0.01, "holdout": 0.19}
    assert (
        list(zip(result.row_no, result.id))
        == duck.sql("SELECT row_no, id FROM credit_accounts ORDER BY 1").fetchall()
    )
    for subset in (result, result[: len(result) // 2], result[len(result) // 2 :]):
        assert_split_proportions(subset.split, proportions)


@parametrize_plan(datasets.dataset_profile_approx)
def test_approximate_profile_is_within_error_bounds(result, duck):
    raw_cycles = duck.sql("FROM sensor_cycles").df()
    assert set(result.column_name) == set(SENSORS)
    for row in result.itertuples():
        values = numbers(raw_cycles, row.column_name)
        values = values[~np.isnan(values)]
        assert (row.n, row.n_missing) == (len(values), len(raw_cycles) - len(values))
        assert abs(row.n_distinct - len(set(values))) <= 0.05 * len(set(values)) + 2
        for estimate, quantile in ((row.q01, 0.01), (row.q50, 0.5), (row.q99, 0.99)):
            assert_quantile_within_rank_error(estimate, values, quantile, 0.002)


@parametrize_plan(metrics.metric_auc_approx)
def test_approximate_auc_is_within_error_bounds(result, duck):
    scoring_cte = common_sql.loan_scoring_cte("loan_glm", common_sql.LABELLED_LOANS)
    groups = dict(
        iter_segments(
            duck.sql(
                f"{scoring_cte} SELECT addr_state, bad_loan, outputs[2] AS p FROM scored"
            ).df()
        )
    )
    assert set(result.segment) == set(groups)
    for row in result.itertuples():
        group = groups[row.segment]
        assert (row.n_pos, row.n_neg) == (
            group.bad_loan.sum(),
            len(group) - group.bad_loan.sum(),
        )
        exact_auc = (
            rank_auc(group.bad_loan, group.p) if row.n_pos and row.n_neg else math.nan
        )
        assert row.auc == pytest.approx(exact_auc, abs=0.002, nan_ok=True)


@parametrize_plan(metrics.metric_mer_approx)
def test_approximate_median_error_is_within_rank_tolerance(result, duck):
    scoring_cte = common_sql.loan_scoring_cte(
        "rate_gbm", "(FROM loans WHERE isfinite(int_rate) AND int_rate != 0)"
    )
    percent_errors = duck.sql(
        f"{scoring_cte} SELECT addr_state, 100 * abs((int_rate - outputs[1]) / int_rate) AS r FROM scored"
    )
    groups = dict(iter_segments(percent_errors.df()))
    assert dict(zip(result.segment, result.n)) == {
        name: len(group) for name, group in groups.items()
    }
    for row in result.itertuples():
        assert_quantile_within_rank_error(row.mer, groups[row.segment].r, 0.5, 0.005)


@parametrize_plan(datasets.dataset_auto_charts)
def test_charts_are_ranked_and_bin_counts_cover_all_non_null_cycles(result, cycles):
    charts = result.groupby("chart_no").first()
    assert (
        charts.index.tolist() == list(range(1, len(charts) + 1)) and len(charts) <= 100
    )
    assert (
        charts.interest.between(0, 1).all() and charts.interest.is_monotonic_decreasing
    )
    assert {"histogram", "outliers", "heatmap", "bar", "group_means"} <= set(
        charts.chart_kind
    )
    for chart_no, chart in charts[
        charts.chart_kind.isin(["histogram", "heatmap"])
    ].iterrows():
        non_null = cycles[
            [name for name in (chart.x_column, chart.y_column) if name]
        ].dropna()
        assert result.n[result.chart_no == chart_no].sum() == len(non_null)
        assert not chart.y_column or chart.interest == pytest.approx(
            non_null.astype(float).corr().iloc[0, 1] ** 2
        )
