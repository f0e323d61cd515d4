"""Validate metrics against their definitions on small datasets with many ties."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreloom.metrics import classification, ranking, regression
from scoreloom.metrics.scorers import get_scorer
from tests.support import rank_auc, collect_sorted_rows


def test_ranking_metrics_match_pairwise_definitions(spark, small_ranges):
    rng = np.random.default_rng(0)
    group_ids = rng.choice(3, 3000, p=[0.8, 0.15, 0.05])
    scores = rng.integers(700, size=3000) / 700
    scores[::3] = 0.5
    labels = rng.random(3000) < scores
    amounts = (5 * scores + rng.random(3000)).round(1)
    data = list(
        zip(group_ids.tolist(), labels.tolist(), scores.tolist(), amounts.tolist())
    )
    df = spark.createDataFrame(
        [*data, (0, None, 0.3, None), (0, True, None, 1.0)],
        "g INT, y BOOLEAN, p DOUBLE, v DOUBLE",
    )
    aucs = dict(collect_sorted_rows(ranking.auc(df, df.y, df.p, ["g"]), "g", "auc"))
    aucprs = dict(
        collect_sorted_rows(ranking.aucpr(df, df.y, df.p, ["g"]), "g", "aucpr")
    )
    ginis = dict(
        collect_sorted_rows(ranking.normalised_gini(df, df.v, df.p, ["g"]), "g", "gini")
    )
    for group_id in range(3):
        y, p, v = (
            labels[group_ids == group_id],
            scores[group_ids == group_id],
            amounts[group_ids == group_id],
        )
        assert aucs[group_id] == pytest.approx(
            (np.sign(p[y, None] - p[~y]).mean() + 1) / 2
        )
        assert aucprs[group_id] == pytest.approx(
            np.mean([y[p >= threshold].mean() for threshold in p[y]])
        )
        assert ginis[group_id] == pytest.approx(
            (v @ np.sign(p[:, None] - p)).sum() / (v @ np.sign(v[:, None] - v)).sum()
        )


def test_undefined_metrics_are_null(spark):
    df = spark.createDataFrame(
        [("neg", False, 0.1), ("pos", True, 0.9)], "g STRING, y BOOLEAN, p DOUBLE"
    )
    for metric in (ranking.auc, ranking.approximate_auc):
        assert collect_sorted_rows(
            metric(df, df.y, df.p, ["g"]), "n_pos", "n_neg", "auc"
        ) == [(0, 1, None), (1, 0, None)]
    assert collect_sorted_rows(ranking.aucpr(df, df.y, df.p, ["g"]), "g", "aucpr") == [
        ("neg", None),
        ("pos", 1),
    ]
    assert collect_sorted_rows(
        classification.confusion(df, df.y, df.p, ["g"]), "f1", "mcc"
    ) == [(None, None), (1, None)]
    macro_auc_df = ranking.macro_auc(
        df.limit(0), F.lit(0), F.array("p", "p"), ["b", "a"]
    )
    assert collect_sorted_rows(macro_auc_df) == [
        ("a", 0, 0, None, None),
        ("b", 0, 0, None, None),
    ]


def test_approximate_auc_is_accurate_for_narrow_score_range(spark):
    df = spark.range(200_000).selectExpr(
        "hash(id) % 50 = 0 AS y",
        "1e-7D + 1e-12D * (abs(hash(id, 1) % 900) + if(y, 200, 0)) AS p",
    )
    pdf = df.toArrow().to_pandas()
    assert ranking.approximate_auc(df, df.y, df.p).first().auc == pytest.approx(
        rank_auc(pdf.y, pdf.p), abs=0.002
    )


def test_matthews_correlation_does_not_overflow(spark):
    counts_df = spark.sql(
        "SELECT 3000000000000L AS tp, 1000000000000L AS fp, 1000000000000L AS fn, 3000000000000L AS tn"
    )
    assert counts_df.select(classification.matthews_correlation()).first()[
        0
    ] == pytest.approx(0.5)


def test_regression_metrics_skip_zero_denominators(spark):
    data = [("flat", 0.1, 0.1)] * 3 + [
        ("mixed", 2.0, 1.0),
        ("mixed", -4.0, -3.0),
        ("mixed", 0.0, 1.0),
        ("zero", 0.0, 0.0),
    ]
    df = spark.createDataFrame(data, "g STRING, actual DOUBLE, guess DOUBLE")
    assert collect_sorted_rows(
        regression.errors(df, df.actual, df.guess, ["g"]), "g", "mse", "r2", "rmsle"
    ) == [
        ("flat", 0, None, 0),
        ("mixed", 1, pytest.approx(1 - 1 / np.var([2, -4, 0])), None),
        ("zero", 0, None, 0),
    ]
    percent_errors_df = regression.percent_errors(df, df.actual, df.guess, ["g"])
    assert collect_sorted_rows(
        percent_errors_df, "g", "n", "n_nonzero", "mer", "smape"
    ) == [
        ("flat", 3, 3, 0, 0),
        ("mixed", 3, 2, 37.5, pytest.approx((200 / 3 + 200 / 7 + 200) / 3)),
        ("zero", 1, 0, None, None),
    ]


@pytest.mark.parametrize(
    ("classes", "names"),
    [
        (["n", "y"], "ACCURACY AUC AUCPR F05 F1 F2 GINI LOGLOSS MACROAUC MCC"),
        ([], "GINI MAE MAPE MER MSE R2 RMSE RMSLE RMSPE SMAPE"),
    ],
)
def test_all_scorers_prefer_more_accurate_predictions(spark, classes, names):
    df = spark.range(8, numPartitions=1).selectExpr(
        "id < 4 AS good",
        "int(id % 2) AS actual",
        "if(good = (actual = 1), 0.9D, 0.2D) AS p",
    )
    predictions_df = df.withColumn(
        "predicted", F.expr("array(1 - p, p)" if classes else "array(p)")
    )
    for name in names.split():
        scorer = get_scorer(name, classes)
        metric_values = dict(
            scorer.evaluate(predictions_df, classes, ["good"]).collect()
        )
        assert (
            metric_values[True] > metric_values[False]
        ) == scorer.higher_is_better, name
    with pytest.raises(ValueError, match="doesn't suit"):
        get_scorer("RMSE" if classes else "AUC", classes)
