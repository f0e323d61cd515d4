"""Verify that operators that split large groups match a standard window or join regardless of data skew."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scoreloom.features.lags import compute_lag_aggregates, compute_lag_ewma
from scoreloom.operators import ranges
from scoreloom.operators.lookup import join_lookup_table
from scoreloom.operators.ordering import with_running_totals, with_position
from scoreloom.operators.quantiles import (
    compute_quantile_boundaries,
    quantiles,
    value_counts,
)
from scoreloom.operators.series import Series
from scoreloom.runtime.workspace import materialize
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("small_ranges")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data (50% hot key, 10% null key) with many tied timestamps and some missing values."""
    df = spark.range(6000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 != 1 THEN string(id % 301) END AS `the.group`",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00' + INTERVAL 1 MICROSECOND * if(id % 3 = 0, 5, hash(id) % 1000) AS ts",
        "CASE id % 17 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE hash(id, 1) % 50 / 4 END AS x",
    )
    return materialize(df.repartition(3))


def test_hot_key_is_split_into_ranges_of_bounded_size(skewed):
    key_ranges = ranges.Ranges.of(skewed, ["the.group", "ts", "id"], min_keys=40)
    sizes = dict(key_ranges.assign(skewed).groupBy(ranges.RANGE).count().collect())
    assert sorted(sizes) == list(range(key_ranges.count)) and key_ranges.count > 16
    assert (
        max(sizes.values()) < 6000 / 12
        and min(sizes[index] for index in range(key_ranges.count - 1)) >= 40
    )


@pytest.mark.parametrize("by", [[], ["the.group"]])
def test_running_totals_match_standard_window(skewed, by):
    window = Window.partitionBy(*(f"`{name}`" for name in by))
    expected = skewed.select(
        "id", F.sum("id").over(window.orderBy("x", "id")), F.sum("id").over(window)
    ).collect()
    totals_df = with_running_totals(skewed, ["x", "id"], {"sum": "id"}, by)
    assert collect_sorted_rows(totals_df, "id", "sum_so_far", "sum_total") == sorted(
        expected
    )


def test_positions_follow_code_point_order(spark):
    texts = [
        f"{prefix}{number}"
        for prefix in ("", " ", "a", "Z", "é", '"\\', "￿", "\U0001f600")
        for number in range(99)
    ]
    numbered_df = with_position(
        spark.createDataFrame([(text,) for text in texts], "t STRING"), ["t"]
    )
    assert collect_sorted_rows(numbered_df, "pos", "t") == list(
        enumerate(sorted(texts))
    )


@pytest.mark.parametrize("depth", [1, 10, 70])
def test_lag_aggregates_span_range_boundaries_and_ignore_duplicates(skewed, depth):
    lag_window = (
        Window.partitionBy("`the.group`").orderBy("ts", "id").rowsBetween(-depth, -1)
    )
    value_col = F.nanvl("x", F.lit(None))
    expected = skewed.select(
        "id",
        *(agg_fn(value_col).over(lag_window) for agg_fn in (F.count, F.avg, F.max)),
    ).collect()
    raw_df = skewed.union(skewed.where("id % 5 = 0")).union(
        skewed.limit(3).withColumn("ts", F.lit(None))
    )
    result_df = compute_lag_aggregates(
        raw_df, Series(["the.group"], ["ts", "id"]), "x", depth
    )
    assert collect_sorted_rows(
        result_df, "id", "lag_count", "lag_mean", "lag_max"
    ) == sorted(expected)


def test_ewma_counts_missing_value_as_lag_with_zero_weight(spark):
    df = spark.createDataFrame(
        list(enumerate([4.0, None, 2.0, 100.0])), "t INT, x DOUBLE"
    )
    smoothed = [
        value
        for _, value in collect_sorted_rows(
            compute_lag_ewma(df, Series([], ["t"]), "x", decay=0.5), "t", "ewma"
        )
    ]
    assert smoothed == [None, 4, 4, (2 + 0.25 * 4) / 1.25]


def test_quantiles_and_bin_boundaries_are_exact(skewed):
    non_nan_df = skewed.where("NOT isnan(x)")
    pdf = non_nan_df.toPandas().dropna(subset="x").fillna("none")
    quantiles_df = quantiles(
        value_counts(non_nan_df, F.col("x"), ["the.group"]),
        {"low": 0.0, "third": 1 / 3, "top": 1.0},
        ["the.group"],
    )
    for group, *values in quantiles_df.collect():
        assert values == pytest.approx(
            np.quantile(pdf.x[pdf["the.group"] == (group or "none")], [0, 1 / 3, 1])
        )
    sorted_values = sorted(pdf.x)
    boundaries = compute_quantile_boundaries(
        skewed.withColumn("void", F.lit(None).cast("int")), ["x", "void"], 7
    )
    assert boundaries == {
        "x": [sorted_values[-(-k * len(sorted_values) // 7) - 1] for k in range(1, 7)],
        "void": [],
    }


@pytest.mark.parametrize("max_broadcast", [0, 1 << 14, 1 << 26])
def test_lookup_join_returns_same_rows_with_and_without_broadcast(
    skewed, max_broadcast, capsys
):
    lookup_df = materialize(
        skewed.where("NOT `the.group` <=> '7'").groupBy("`the.group`").count()
    )
    counts = dict(lookup_df.collect())
    joined_df = join_lookup_table(skewed, lookup_df, ["the.group"], max_broadcast)
    assert collect_sorted_rows(joined_df, "id", "count") == [
        (row_id, counts.get(group))
        for row_id, group in collect_sorted_rows(skewed, "id", "the.group")
    ]
    joined_df.explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == (max_broadcast == 0)
