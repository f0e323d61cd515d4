"""Tests for learners and experiments on small synthetic datasets."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from scoreloom import load_model, save_model, score
from scoreloom.explain.reports import (
    write_forecast_experiment_report,
    write_partial_dependence_report,
)
from scoreloom.functions import sql
from scoreloom.metrics.scorers import get_scorer
from scoreloom.models.inlining import inline_steps
from scoreloom.operators.binding import infer_model_inputs
from scoreloom.operators.scoring import register_function
from scoreloom.sinks.datasets import DatasetStore
from scoreloom.sinks.folders import NumberedFolders
from scoreloom.sources.tables import stream_table
from scoreloom.streaming.rows import score_stream
from scoreloom.training import linear, rulefit
from scoreloom.training.boosting import BoostedTrees
from scoreloom.training.experiment import run_experiment, run_forecast_experiment
from scoreloom.training.feature_search import FeatureSearch
from scoreloom.training.linear import Linear
from scoreloom.training.preparation import (
    Problem,
    StandardFeatures,
    build_training_matrix,
)
from scoreloom.training.rulefit import RuleFit, describe_rules
from scoreloom.training.selection import ExperimentSettings, rank_learners
from tests.support import rank_auc, collect_sorted_rows, sigmoid

# Keeps experiments fast in tests that do not depend on the choice of learner.
LINEAR_LEARNERS = [Linear(l2=10.0), Linear(l2=0.001)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(1200, numPartitions=2).selectExpr(
        "id",
        "hash(id, 1) % 100 / 50 AS a",
        "hash(id, 2) % 100 / 50 AS b",
        "CASE id % 11 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE a END AS gappy",
        "element_at(array('it\\'s', 'plain', NULL, 'null'), int(id % 4) + 1) AS kind",
        "string(pmod(hash(id, 3), 250)) AS noise",
        "a * b + hash(id, 4) % 100 / 1000 AS product",
        "int(a + if(kind <=> 'plain', 1, 0) + hash(id, 5) % 100 / 100 > 1) AS flag",
    )


@pytest.mark.parametrize(
    ("estimator", "target", "classes"),
    [(GBTClassifier, "flag", ["0", "1"]), (GBTRegressor, "product", [])],
)
def test_converted_trees_match_spark_ml_predictions(
    rows, monkeypatch, estimator, target, classes
):
    spark_models, original_fit = [], estimator.fit
    monkeypatch.setattr(
        estimator,
        "fit",
        lambda self, df: spark_models.append(original_fit(self, df)) or spark_models[0],
    )
    model = BoostedTrees(trees=3).fit(
        build_training_matrix(
            rows, Problem(target, ["id"], infer_model_inputs(rows, ["a", "b"]), classes)
        )
    )
    predictions_df = spark_models[0].transform(
        score(rows.drop(target), model).withColumn(
            "features", array_to_vector(F.array("a", "b"))
        )
    )
    spark_prediction = (
        vector_to_array(F.col("probability"))[1] if classes else F.col("prediction")
    )
    assert (
        predictions_df.select(
            F.max(F.abs(spark_prediction - sql.column(model.output_names[-1])))
        ).first()[0]
        < 1e-12
    )
    for tree in model.trees():
        splits = [node for node in tree.values() if node.feature]
        assert splits and all(
            node.cover == tree[node.low_node].cover + tree[node.high_node].cover
            for node in splits
        )


def test_collinear_inputs_get_minimum_norm_weights(rows):
    df = rows.selectExpr(
        "id",
        "a",
        "3 * a + 1 AS thrice",
        "5D AS flat",
        "double(NULL) AS void",
        "10 * a + 2 AS y",
    )
    problem = Problem(
        "y", ["id"], infer_model_inputs(df, ["a", "thrice", "flat", "void"])
    )
    assert [
        term.weight
        for term in Linear(l2=0.0).fit(build_training_matrix(df, problem)).weights
    ] == pytest.approx([1, 3, 0, 0])


def test_warm_start_converges_to_same_optimum(rows, monkeypatch):
    matrix = build_training_matrix(
        rows,
        Problem("flag", ["id"], infer_model_inputs(rows, ["gappy", "b"]), ["0", "1"]),
    )
    cold_start_weights = [term.weight for term in Linear().fit(matrix).weights]
    monkeypatch.setattr(linear, "_WARM_START_ROWS_PER_CLASS", 20)
    assert [term.weight for term in Linear().fit(matrix).weights] == pytest.approx(
        cold_start_weights, abs=1e-8
    )


def test_separable_classes_produce_finite_fit(rows):
    df = rows.selectExpr("id", "a * 1e9 AS a", "a > 0 AS y")
    model = Linear(l2=1e-6).fit(
        build_training_matrix(
            df, Problem("y", ["id"], infer_model_inputs(df, ["a"]), ["false", "true"])
        )
    )
    assert score(df, model).where("(`y.true` > 0.5) != y").count() == 0


def test_described_rule_coefficients_sum_to_model_log_odds(rows):
    problem = Problem(
        "flag", ["id"], infer_model_inputs(rows, ["gappy", "kind"]), ["0", "1"]
    )
    model, rules = RuleFit(max_rules=6, trees=2).fit_rules(
        build_training_matrix(rows, problem)
    )
    rule_rows = describe_rules(rows, model, rules).collect()
    rule_matches = F.array(
        *(F.expr(f"coalesce({rule.rule_text}, false)") for rule in rule_rows)
    )
    indicators, probabilities = map(
        np.array, zip(*score(rows, model).select(rule_matches, "`flag.1`").collect())
    )
    assert 2 <= len(rule_rows) <= 7 and indicators.sum(axis=0).tolist() == [
        rule.support for rule in rule_rows
    ]
    np.testing.assert_allclose(
        [*map(sigmoid, indicators @ [rule.coefficient for rule in rule_rows])],
        probabilities,
    )


def test_cross_validation_has_no_target_leakage(rows):
    problem = Problem("flag", ["id"], infer_model_inputs(rows, ["noise"]), ["0", "1"])
    splits = ExperimentSettings(accuracy=3).splits(rows, ["id"])
    assert (
        sum(split.held_out.count() for split in splits)
        == 1200
        == splits[0].training.union(splits[0].held_out).count()
    )
    assert (
        rank_learners([Linear()], splits, problem, get_scorer("AUC", problem.classes))[
            0
        ].score
        < 0.56
    )


def test_feature_search_selects_interaction_and_ignores_noise(rows):
    problem = Problem(
        "product", ["id"], infer_model_inputs(rows, ["noise", "a", "b", "kind"])
    )
    steps, (selected_feature,) = FeatureSearch(ExperimentSettings(), max_features=1)(
        problem.examples(rows), problem
    )
    assert (
        selected_feature.kind == "product"
        and set(selected_feature.args) == {"a", "b"}
        and not steps
    )
    interpretable_result = FeatureSearch(ExperimentSettings(interpretability=10))(
        problem.examples(rows), problem
    )
    assert all(len(feature.args) == 1 for feature in interpretable_result.features)


@pytest.mark.parametrize(
    "engineer",
    [
        StandardFeatures(),
        FeatureSearch(ExperimentSettings(interpretability=10), max_features=1),
    ],
)
def test_all_categories_are_encoded_and_reloaded_model_stream_scores_match_batch(
    spark, tmp_path, engineer
):
    df = spark.range(30_000).selectExpr(
        "id", "string(id % 2500) AS level", "pmod(hash(level), 2) AS y"
    )
    problem = Problem("y", ["id"], infer_model_inputs(df, ["level"]), ["0", "1"])
    fitted_model = Linear().fit(
        build_training_matrix(df.where("id >= 2500"), problem, engineer)
    )
    reloaded_model = load_model(
        spark,
        str(tmp_path / "store"),
        save_model(spark, str(tmp_path / "store"), fitted_model),
    )
    holdout_df = df.where("id < 2500").withColumn("fold", F.lit(9))
    keys, labels, scores = zip(
        *collect_sorted_rows(score(holdout_df, fitted_model), "id", "y", "y.1")
    )
    assert rank_auc(labels, scores) > 0.99

    holdout_df.write.parquet(str(tmp_path / "in"))
    stream_df = stream_table(spark, str(tmp_path / "in"), "id BIGINT, level STRING")
    for _ in range(2):
        score_stream(
            stream_df, reloaded_model, ["id"], str(tmp_path / "out")
        ).awaitTermination()
    assert collect_sorted_rows(
        NumberedFolders(spark, str(tmp_path / "out/scores")).read(), "id", "y.1"
    ) == list(zip(keys, scores))
    with pytest.raises(ValueError, match="levels"):
        inline_steps(reloaded_model)


def test_training_matrix_has_no_target_leakage(rows):
    matrix = build_training_matrix(
        rows, Problem("flag", ["id"], infer_model_inputs(rows, ["noise"]), ["0", "1"])
    )
    assert rank_auc(*zip(*matrix.rows.collect())) < 0.56


def test_model_with_encodings_supports_sql_function_and_partial_dependence(
    spark, rows, tmp_path
):
    model = Linear().fit(
        build_training_matrix(
            rows,
            Problem(
                "flag", ["id"], infer_model_inputs(rows, ["a", "kind"]), ["0", "1"]
            ),
        )
    )
    register_function(spark, model, "encoded", "flag.1")
    assert (
        score(rows, model)
        .where("NOT abs(encoded(a, kind) - `flag.1`) < 1e-12 <=> true")
        .count()
        == 0
    )
    store = DatasetStore(spark, str(tmp_path))
    grid_point = store.load(
        write_partial_dependence_report(store, model, rows, "flag", ["a"])
    ).first()
    expected = (
        score(rows.withColumn("a", F.lit(grid_point.grid_value)), model)
        .agg(F.avg("`flag.1`"))
        .first()[0]
    )
    assert grid_point.mean_prediction == pytest.approx(expected)


def test_boosting_stops_early_when_validation_loss_stops_improving(rows):
    def count_fitted_trees(target_expr):
        problem = Problem("y", ["id"], infer_model_inputs(rows, ["a", "b"]))
        return len(
            BoostedTrees()
            .fit(
                build_training_matrix(
                    rows.withColumn("y", F.expr(target_expr)), problem
                )
            )
            .trees()
        )

    assert (
        count_fitted_trees("hash(id, 9) % 100") <= 3
        and 12 < count_fitted_trees("product") < BoostedTrees.trees
    )


def test_rulefit_raises_when_lasso_does_not_converge(rows, monkeypatch):
    monkeypatch.setattr(rulefit, "_MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="converge"):
        RuleFit(trees=1).fit(
            build_training_matrix(
                rows,
                Problem("flag", ["id"], infer_model_inputs(rows, ["a"]), ["0", "1"]),
            )
        )


@pytest.mark.parametrize(
    ("given", "predicted"), [((), 1000), (("test",), 150), (("test", "valid"), 50)]
)
def test_predictions_prefer_validation_then_test_then_training_set(
    spark, rows, tmp_path, given, predicted
):
    df = rows.selectExpr(
        "id",
        "a",
        "kind",
        "CASE WHEN a < -1 THEN 'low' WHEN a < 1 THEN 'mid' ELSE 'high' END AS band",
    )
    holdout_dfs = {
        "test": df.where("id >= 1050"),
        "valid": df.where("id >= 1000 AND id < 1050"),
    }
    kwargs = {
        "classification": True,
        "scorer": "LOGLOSS",
        "dials": ExperimentSettings(accuracy=1),
        "learners": LINEAR_LEARNERS,
    }
    kwargs |= {name: holdout_dfs[name] for name in given}
    experiment = run_experiment(
        df.where("id < 1000"), "band", ["id"], str(tmp_path), **kwargs
    )
    predictions_df = spark.read.parquet(experiment.predictions)
    assert (
        predictions_df.columns == ["id", "band.high", "band.low", "band.mid"]
        and predictions_df.count() == predicted
    )
    assert (
        experiment.standings[0].learner == Linear(l2=0.001)
        and experiment.training_rows == 1000
    )
    assert load_model(spark, experiment.store, experiment.model_key) == experiment.model


def test_forecast_does_not_leak_current_or_future_values(spark, tmp_path):
    def run_forecast(tail_value):
        series_df = spark.range(200).selectExpr(
            "id",
            "id % 2 AS unit",
            "date_add(DATE '2020-01-01', int(id DIV 2)) AS day",
            f"if(id < 190, sin(id / 9), {tail_value}) AS v",
        )
        experiment = run_forecast_experiment(
            series_df,
            "v",
            ["unit"],
            "id",
            str(tmp_path),
            test_days=10,
            learners=LINEAR_LEARNERS,
        )
        predictions = dict(
            collect_sorted_rows(spark.read.parquet(experiment.predictions), "id", "v")
        )
        rescored_df = score(
            series_df, load_model(spark, experiment.store, experiment.model_key)
        ).where("id >= 180")
        assert dict(
            collect_sorted_rows(rescored_df, "id", "v.predicted")
        ) == pytest.approx(predictions)
        return predictions

    baseline = run_forecast(0)
    perturbed = run_forecast(50)
    assert list(baseline) == list(range(180, 200))
    assert [
        key for key in baseline if baseline[key] == pytest.approx(perturbed[key])
    ] == list(range(180, 192))
    with pytest.raises(ValueError, match="required"):
        write_forecast_experiment_report(
            DatasetStore(spark, str(tmp_path)),
            str(tmp_path / "models"),
            "",
            spark.range(1),
        )


def test_invalid_experiment_settings_are_rejected(rows, tmp_path):
    for target in ("", "x" * 256, "absent"):
        with pytest.raises(ValueError, match="target|column"):
            run_experiment(
                rows, target, ["id"], str(tmp_path), classification=True, scorer="AUC"
            )
    for invalid_settings in ({"accuracy": 0}, {"time": 11}, {"interpretability": 2.5}):
        with pytest.raises(ValueError, match="dial"):
            ExperimentSettings(**invalid_settings)
    for interpretability in range(1, 11):
        candidates = ExperimentSettings(
            time=10, interpretability=interpretability
        ).candidates()
        assert (
            len(set(candidates)) == 10
            and max(getattr(learner, "depth", 0) for learner in candidates)
            == 11 - interpretability
        )
