"""Test feature engineering steps and data profiling on small edge-case datasets."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scoreloom.features.binning import (
    MonotonicBins,
    QuantileBins,
    pool_adjacent_violators,
)
from scoreloom.features.calendar import with_date_parts
from scoreloom.features.encoders import (
    Frequency,
    GroupStatistics,
    OneHot,
    TargetEncoding,
    WeightOfEvidence,
)
from scoreloom.features.folds import with_folds
from scoreloom.features.isolation import fit_isolation_forest, with_anomaly_score
from scoreloom.features.numeric import Clusters, SingularVectors, Standardisation
from scoreloom.features.steps import apply_steps, load_steps, save_steps
from scoreloom.features.text import TextScore, compute_tfidf
from scoreloom.profiling.charts import generate_charts
from scoreloom.profiling.columns import approximate_profile, infer_types, profile
from scoreloom.profiling.distributions import compute_correlations, compute_histograms
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.range(-20, 100, numPartitions=2).selectExpr(
        "id",
        "element_at(array('a b', 'A', NULL, ''), int(pmod(id, 4)) + 1) AS `the.level`",
        "if(id % 9 = 0, double('NaN'), id / 3) AS x",
        "if(id < 80, pmod(hash(id), 3) = 0, NULL) AS y",
    )
    return with_folds(df, F.col("id"), F.isnotnull("y"))


def fit_supervised_steps(df):
    return [
        TargetEncoding.fit(df, ["the.level"], F.col("y"), "mean"),
        WeightOfEvidence.fit(df, ["the.level"], F.col("y"), "woe"),
        TextScore.fit(df, "the.level", F.col("y"), "text"),
    ]


def test_out_of_fold_encodings_do_not_leak_labels(rows):
    flipped_df = rows.withColumn(
        "y", F.when(F.col("fold") == 3, ~F.col("y")).otherwise(F.col("y"))
    )
    before, after = (
        collect_sorted_rows(
            apply_steps(df, fit_supervised_steps(df)), "id", "mean", "woe", "text"
        )
        for df in (rows, flipped_df)
    )
    assert all(
        (old_row == new_row) == (old_row[0] % 5 == 3 and old_row[0] < 80)
        for old_row, new_row in zip(before, after)
    )


def test_saved_steps_encode_new_rows_using_all_folds(spark, rows, tmp_path):
    scaler = Standardisation.fit(rows, ["x"])
    steps = [
        *fit_supervised_steps(rows),
        GroupStatistics.fit(rows, ["the.level"], "x", "x"),
        Frequency.fit(rows, ["the.level"], "frequency"),
        QuantileBins.fit(rows, "x", "decile"),
        MonotonicBins.fit(rows, "x", F.col("y"), "start"),
        scaler,
        SingularVectors.fit(scaler.apply(rows), ["x"], count=1),
    ]
    save_steps(spark, steps, str(tmp_path))
    unlabeled_df = rows.where("y IS NULL")
    encoded_df = apply_steps(
        unlabeled_df.drop("fold"), load_steps(spark, str(tmp_path))
    )
    assert collect_sorted_rows(encoded_df) == collect_sorted_rows(
        apply_steps(unlabeled_df, steps).drop("fold")
    )


def test_steps_return_neutral_defaults_without_training_rows(rows):
    unlabeled_df = rows.where("id = 80")
    assert collect_sorted_rows(
        apply_steps(unlabeled_df, fit_supervised_steps(unlabeled_df)),
        "mean_count",
        "mean",
        "woe",
        "text",
    ) == [(0, None, 0, 0.5)]
    assert OneHot.fit(rows.limit(0), "the.level").apply(rows).count() == 0
    assert collect_sorted_rows(
        QuantileBins.fit(rows.limit(0), "x", "bin").apply(rows).select("bin").distinct()
    ) == [(-1,), (0,)]


def test_chunked_pool_adjacent_violators_matches_single_pass():
    rng = np.random.default_rng(0)
    bins = [
        (float(start), 9, int(rng.binomial(9, start / 300))) for start in range(300)
    ]
    pooled = pool_adjacent_violators(bins)
    assert pooled == pool_adjacent_violators(
        item
        for start in range(0, 300, 37)
        for item in pool_adjacent_violators(bins[start : start + 37])
    )
    assert all(
        a.positives / a.rows < b.positives / b.rows for a, b in zip(pooled, pooled[1:])
    )


def test_date_parts_use_utc_for_all_temporal_types(spark):
    for timestamp_literal in (
        "TIMESTAMP_NTZ '1969-12-29 23:59:58.9'",
        "TIMESTAMP '1969-12-30 01:59:58.9+02:00'",
    ):
        assert with_date_parts(spark.sql(f"SELECT {timestamp_literal} AS t"), "t").drop(
            "t"
        ).first() == (
            1969,
            4,
            12,
            29,
            363,
            1,
            1,
            23,
            59,
            58,
            -172802,
        )
    assert (
        with_date_parts(spark.sql("SELECT DATE '1970-01-02' AS t"), "t")
        .first()
        .t_epoch_seconds
        == 86400
    )


def test_tfidf_extracts_alphanumeric_tokens(spark):
    texts_df = spark.createDataFrame(
        [(1, "Été_été ЖУК-42 x²"), (2, "42"), (3, "?!"), (4, None)],
        "id INT, text STRING",
    )
    rare_idf = math.log(3 / 2)
    expected = [
        (1, "42", 1, 0),
        (1, "x", 1, rare_idf),
        (1, "été", 2, 2 * rare_idf),
        (1, "жук", 1, rare_idf),
        (2, "42", 1, 0),
    ]
    assert (
        collect_sorted_rows(
            compute_tfidf(texts_df, ["id"], "text"), "id", "token", "tf", "tfidf"
        )
        == expected
    )


def test_text_model_converges_and_predicts_positive_rate_of_repeated_text(spark):
    rng = np.random.default_rng(0)
    template = " ".join(f"t{index}" for index in range(60))
    texts = [template] * 300 + [
        " ".join(f"w{word}" for word in rng.integers(80, size=6)) for _ in range(900)
    ]
    positive_rates = [0.4 if "w1" in text else 0.05 for text in texts[300:]]
    labels = np.append(np.arange(300) < 93, rng.random(900) < positive_rates)
    df = spark.createDataFrame(
        zip(range(1200), texts, labels.tolist()), "id INT, text STRING, y BOOLEAN"
    )
    step = TextScore.fit(
        with_folds(df, F.col("id"), F.lit(True)), "text", F.col("y"), "p", l2=10.0
    )
    scores = np.array([p for _, p in collect_sorted_rows(step.apply(df), "id", "p")])
    assert scores[0] == pytest.approx(0.31, abs=0.03)

    tokens, weights = zip(
        *((token, token_weights[-1]) for token, token_weights in step.table.collect())
    )
    counts = np.array(
        [[text.split().count(token) for token in tokens] for text in texts]
    )
    idf = np.log(1201 / ((counts > 0).sum(axis=0) + 1))
    features = counts / np.linalg.norm(counts, axis=1, keepdims=True) * idf
    gradient = features.T @ (scores - labels) + 2 * 10.0 * np.array(weights) / idf
    assert len(tokens) == 140 and abs(gradient).max() / 1200 < 1e-5


def count_joins(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("Join ")


def test_broadcast_text_scoring_avoids_joins_and_matches_join_fallback(
    spark, rows, monkeypatch
):
    step = TextScore.fit(rows, "the.level", F.col("y"), "p")
    # Synthetic texts with repeated, unseen and non-Latin tokens, or no tokens at all.
    texts = ["b a A", "a, unseen a\nb", "ΟΔΟΣ İ b 42", "unseen", " ?! ", "", None]
    cases = [(text, fold) for text in texts for fold in (0, 4, None)]
    df = spark.createDataFrame(cases * 3, "`the.level` STRING, fold INT")
    assert count_joins(step.apply(df)) == 0
    broadcast_rows = collect_sorted_rows(step.apply(df))
    assert len(set(broadcast_rows)) == len(cases) and {
        text for text, _, p in broadcast_rows if p is None
    } == {" ?! ", "", None}

    monkeypatch.setattr("scoreloom.features.text.MAX_BROADCAST_BYTES", 0)
    joined_df = step.apply(df)
    scores = (
        np.array([p for *_, p in scored_rows], float)
        for scored_rows in (collect_sorted_rows(joined_df), broadcast_rows)
    )
    assert count_joins(joined_df) > 0
    np.testing.assert_allclose(*scores, rtol=1e-12)


def test_encoders_sharing_a_lookup_table_use_one_join_before_and_after_reload(
    spark, rows, tmp_path
):
    target_encoder = TargetEncoding.fit(rows, ["the.level"], F.col("y"), "mean")
    expected_df = WeightOfEvidence.fit(rows, ["the.level"], F.col("y"), "woe").apply(
        target_encoder.apply(rows)
    )
    steps = [target_encoder, target_encoder.as_evidence("woe")]
    save_steps(spark, steps, str(tmp_path))
    for pipeline in (steps, load_steps(spark, str(tmp_path))):
        actual_df = apply_steps(rows, pipeline)
        assert count_joins(actual_df) == 1 and collect_sorted_rows(
            actual_df.drop("x")
        ) == collect_sorted_rows(expected_df.drop("x"))


def test_clustering_handles_fewer_distinct_points_than_centroids(spark):
    points_df = spark.range(6).selectExpr("double(id % 2) AS x")
    clustered_df = Clusters.fit(points_df, ["x"], count=3).apply(points_df)
    assert collect_sorted_rows(
        clustered_df.selectExpr("least(dist_0, dist_1)", "cluster_id").distinct()
    ) == [(0, 0), (0, 1)]


@pytest.mark.parametrize("size", [1, 20, 5000])
def test_every_isolation_tree_uses_full_sample_size(spark, size):
    points_df = spark.range(size).selectExpr(
        "id", "if(id = 0, 1e6D, id % 10) AS x", "7D AS constant"
    )
    forest = fit_isolation_forest(
        points_df, ["id"], ["x", "constant"], trees=12, sample_size=32
    )
    assert [tree[0].cover for tree in forest.trees()] == [min(size, 32)] * 12
    scores = [
        score
        for _, score in collect_sorted_rows(
            with_anomaly_score(points_df, forest), "id", "anomaly_score"
        )
    ]
    assert (
        0 < min(scores)
        and max(scores) < 1
        and (size != 20 or scores[0] > 0.8 > max(scores[1:]))
    )


@pytest.fixture(scope="module")
def odd_columns(spark):
    return spark.range(3000, numPartitions=3).selectExpr(
        "1e9D + hash(id) % 100 / 1000 AS far",
        "if(id = 5, 1e30D, far + hash(id, 1) % 100 / 1000) AS spiked",
        "if(id = 5 OR id % 2 = 0, double('inf'), -far) AS gappy",
        "if(id % 2 = 0, id, 0.1D) AS flat_where_shared",
        "0.1D AS flat",
        "double(NULL) AS void",
    )


def test_correlations_use_pairwise_complete_rows_and_are_numerically_stable(
    odd_columns,
):
    pandas_df = odd_columns.toArrow().to_pandas().replace(math.inf, math.nan)
    result = compute_correlations(odd_columns, odd_columns.columns).collect()
    assert len(result) == 15
    for col_a, col_b, count, correlation in result:
        pair_df = pandas_df[[col_a, col_b]].dropna()
        expected = (
            pytest.approx((pair_df - pair_df.median()).corr().iloc[0, 1], abs=1e-7)
            if pair_df.nunique().min() > 1
            else None
        )
        assert (count, correlation) == (len(pair_df), expected)


def test_profiles_include_constant_and_all_null_columns(odd_columns):
    exact_stats = {
        name: stats
        for name, *stats in profile(odd_columns, ["far", "flat", "void"]).collect()
    }
    assert (
        exact_stats["flat"] == [0, 3000, 1, 0.1, 0.1, 0.1, 0, 0.1, 0.1, 0.1]
        and exact_stats["void"] == [3000, 0, 0] + [None] * 7
    )
    assert exact_stats["far"][6] == pytest.approx(
        pd.Series([row.far for row in odd_columns.collect()]).std()
    )
    assert collect_sorted_rows(approximate_profile(odd_columns, ["void"])) == [
        ("void", 3000, 0, 0, None, None, None)
    ]
    assert collect_sorted_rows(infer_types(odd_columns.limit(0), ["void"])) == [
        ("void", 0, 0, 0, 0, "string")
    ]
    assert collect_sorted_rows(
        compute_histograms(odd_columns, ["flat", "void"], bins=2)
    ) == [
        ("flat", 0, 0.1, 0.1, 3000),
        ("flat", 1, 0.1, 0.1, 0),
    ]


def test_charts_detect_known_patterns_in_synthetic_data(spark):
    df = spark.range(2000).selectExpr(
        "date_add(DATE '2020-01-01', int(id)) AS day",
        "id / 10 AS rising",
        "rising * 2 AS twin",
        "if(id % 10 = 0, 'rare', 'usual') AS kind",
        "if(id = 7, 1e6D, hash(id) % 100) AS noise",
    )
    charts = collect_sorted_rows(
        generate_charts(df, max_charts=5).select("chart_kind", "x_column").distinct()
    )
    assert charts == [
        ("bar", "kind"),
        ("heatmap", "rising"),
        ("histogram", "noise"),
        ("outliers", "noise"),
        ("trend", "day"),
    ]
    assert generate_charts(df.limit(0)).count() == 0
