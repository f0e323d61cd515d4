"""Test models, the model store and consistency across scoring methods."""

import math
import os
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from scoreloom import Feature, Input, Node, Output, load_model, save_model, score
from scoreloom.functions import sql
from scoreloom.jobs.audit import audit_inputs, describe_model
from scoreloom.jobs.predictions import (
    append_predictions,
    join_predictions_by_position,
    write_ordered_predictions,
)
from scoreloom.models.portable import batch_scorer, row_scorer
from scoreloom.operators import scoring
from scoreloom.operators.binding import bind_inputs, resolve_input_columns
from scoreloom.operators.lines import (
    build_run_counters,
    score_csv_lines,
    score_keyed_lines,
)
from scoreloom.operators.plugins import BatchPlugin, RowPlugin, parse_labels
from tests.support import (
    make_logistic_model,
    make_random_forest,
    make_random_rows,
    collect_sorted_rows,
    sigmoid,
    make_linear_model,
)


def collect_outputs_by_id(scored_df, model):
    return [
        row[1:] for row in collect_sorted_rows(scored_df, "id", *model.output_names)
    ]


@pytest.mark.parametrize(
    ("trees", "depth", "classes"), [(6, 3, 2), (6, 4, 3), (2, 8, 2), (3, 0, 3)]
)
def test_all_scoring_methods_match_row_wise_tree_traversal(
    spark, monkeypatch, trees, depth, classes
):
    model, (data, schema) = make_random_forest(
        1, trees, depth, classes=classes
    ), make_random_rows(2, 400)
    df = spark.createDataFrame(data, schema)
    expected = [row_scorer(model)(row[1:]) for row in data]
    plugin = BatchPlugin(partial(batch_scorer, model), model.inputs, model.output_names)
    scoring.register_function(spark, model, "forest")
    sql_df = df.selectExpr(
        "id", f"forest({', '.join(map(sql.quote, model.input_names))}) AS result"
    )
    results = [
        score(df, model),
        plugin.predict(bind_inputs(df, model.inputs)),
        sql_df.select("id", "result.*"),
    ]
    monkeypatch.setattr(scoring, "MAX_EXPRESSION_NODES", 0)
    for scored_df in (*results, score(df, model)):
        np.testing.assert_allclose(
            collect_outputs_by_id(scored_df, model), expected, rtol=1e-12
        )


def test_split_routes_threshold_value_left_and_missing_values_to_default_child(spark):
    nodes = [
        Node(0, 0, 0, "fa", 2.0, 1, 2, 1, cover=2),
        Node(0, 1, 0, leaf=-1.0),
        Node(0, 2, 0, leaf=1.0),
    ]
    model = replace(
        make_linear_model(),
        features=[Feature("fa", "plain", ["a"])],
        weights=[],
        nodes=nodes,
    )
    df = spark.createDataFrame(
        list(enumerate([2.0, 2.000001, None, math.nan, math.inf])), "id INT, a DOUBLE"
    )
    assert [
        y for (y,) in collect_outputs_by_id(score(df, model, allow_absent=True), model)
    ] == [-1, 1, -1, -1, -1]


def test_scoring_avoids_shuffles_and_python_udfs_and_preserves_predicate_pushdown(
    spark, tmp_path, capsys
):
    spark.createDataFrame(*make_random_rows(1, 5)).withColumn(
        "unused", F.lit(1)
    ).write.parquet(str(tmp_path / "t"))
    scored_df = score(
        spark.read.parquet(str(tmp_path / "t")), make_random_forest(1, 10, 3)
    )
    scored_df.where("id > 2 AND `state.100` > 0.5").select("id").explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan and "unused" not in plan
    assert "GreaterThan(id,2)" in plan


def test_softmax_is_stable_for_extreme_margins_and_ties_resolve_to_first_class(spark):
    model = replace(
        make_logistic_model(),
        link_kind="softmax",
        classes=["3", "100", "20"],
        intercepts=[0.0] * 3,
    )
    df = spark.createDataFrame(
        [(0, 1e300, 0), (1, -1e300, 0), (2, 0.0, 0)], "id INT, a DOUBLE, b INT"
    )
    scored_df = score(df, model).withColumn("class", scoring.predicted_class(model))
    assert collect_outputs_by_id(scored_df, model) == [
        (1, 0, 0),
        (0, 0.5, 0.5),
        (1 / 3, 1 / 3, 1 / 3),
    ]
    assert collect_sorted_rows(scored_df, "id", "class") == [
        (0, "3"),
        (1, "100"),
        (2, "3"),
    ]


def test_input_binding_by_name_position_and_automatic_resolution(spark, caplog):
    model = make_linear_model()
    swapped_df = spark.createDataFrame([("1", "2")], "b STRING, a STRING")
    assert score(swapped_df, model).first().y == 12
    assert score(swapped_df, model, swapped_df.columns).first().y == 21
    assert resolve_input_columns(swapped_df, model) == ["a", "b"] and not caplog.text
    assert (
        resolve_input_columns(swapped_df.toDF("b", "aa"), model) == ["b", "aa"]
        and "by position" in caplog.text
    )
    assert score(swapped_df.withColumn("y", F.lit(0)), model).columns == [
        "b",
        "a",
        "y",
        "y.predicted",
    ]
    with pytest.raises(ValueError, match="lacks"):
        score(swapped_df.toDF("b", "A"), model)
    with pytest.raises(ValueError, match="takes 2 inputs"):
        score(swapped_df, model, ["a"])


def test_keyed_lines_are_scored_or_rejected_with_error_counts(spark):
    # Synthetic input lines, most of them deliberately malformed.
    expected = {
        "k,1.5,2": ("k", "scored", 0, 21.5),
        ",NULL,": ("", "scored", 0, -9.5),
        "k,1": ("k", "wrong_arity", 1, None),
        'k,"1,5",x': ("k", "wrong_arity", 1, None),
        "": ("", "wrong_arity", 1, None),
        "k,abc,1.5": ("k", "bad_field", 2, None),
    }
    scored_df = score_keyed_lines(
        spark.createDataFrame([(line,) for line in expected], "raw_line STRING"),
        make_linear_model(),
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            scored_df, "raw_line", "row_key", "status", "errors", "y"
        )
    } == expected
    assert scored_df.agg(*build_run_counters()).first() == (6, 2, 4, 5)
    assert scored_df.limit(0).agg(*build_run_counters()).first() == (0, 0, 0, 0)


def test_short_csv_lines_are_padded_with_nulls_unless_disallowed(spark):
    lines_df = spark.createDataFrame(
        list(enumerate(['"1",2', "1", "", "1,2,"])), "id INT, raw_line STRING"
    )
    assert [
        y
        for _, y in collect_sorted_rows(
            score_csv_lines(lines_df, make_linear_model()), "id", "y"
        )
    ] == [21, -9, -9.5, None]
    strict_df = score_csv_lines(lines_df, make_linear_model(), allow_short=False)
    assert [y for _, y in collect_sorted_rows(strict_df, "id", "y")] == [
        21,
        None,
        None,
        None,
    ]


def test_plugin_loads_once_per_worker_and_receives_typed_values(spark):
    def load_scorer():
        token = float(np.random.default_rng().random())
        return lambda row: [
            os.getpid(),
            token,
            isinstance(row[1], int) and row[0] is None,
        ]

    plugin = RowPlugin(
        load_scorer, make_linear_model().inputs, parse_labels("pid, token,typed")
    )
    df = spark.range(400, numPartitions=40).selectExpr(
        "'null' AS a", "if(id = 7, 'x', '3.0') AS b"
    )
    results = pd.concat(
        plugin.predict(bind_inputs(df, plugin.inputs)).toPandas() for _ in range(2)
    )
    assert (
        results.typed.isna().tolist() == (results.b == "x").tolist()
        and results.typed.sum() == 2 * 399
    )
    assert (
        results.groupby("pid").token.nunique().max() == 1 and results.pid.nunique() < 40
    )


def test_label_and_output_count_mismatch_raises(spark):
    plugin = RowPlugin(
        partial(row_scorer, make_logistic_model()),
        make_logistic_model().inputs,
        ["only_one"],
    )
    with pytest.raises(PythonException, match="1 labels"):
        plugin.predict(
            bind_inputs(spark.sql("SELECT 1D AS a, 2 AS b"), plugin.inputs)
        ).collect()


def test_model_store_round_trips_models_and_rejects_invalid_ids(spark, tmp_path):
    store_path = str(tmp_path / "models")
    forest = make_random_forest(3, 4, 3)
    assert [
        save_model(spark, store_path, model) for model in (forest, make_linear_model())
    ] == ["forest", "sum"]
    assert load_model(spark, store_path, "forest") == forest
    with pytest.raises(ValueError, match="already holds"):
        save_model(spark, store_path, forest)
    with pytest.raises(LookupError):
        load_model(spark, store_path, "unknown")
    with pytest.raises(ValueError, match="required"):
        load_model(spark, store_path, "")


@pytest.mark.parametrize(
    "change",
    [
        {"link_kind": "softmax"},
        {"nodes": [Node(0, 0, 0, leaf=1.0)]},
        {"features": [Feature("fa", "plain", ["a"], fallback=0.0)]},
        {"features": [Feature("fa", "plain", ["a"]), Feature("fb", "plain", ["b"])]},
        {"inputs": make_linear_model().inputs[:1]},
    ],
)
def test_malformed_model_is_rejected(change):
    with pytest.raises(ValueError, match="malformed"):
        replace(make_linear_model(), **change)


def test_last_model_handle_row_overrides_configured_model(spark, tmp_path):
    store_path = str(tmp_path / "models")
    df = spark.sql("SELECT ' 1.0' AS a, '0' AS b")
    for model in (make_linear_model(), replace(make_logistic_model(), model_id="odds")):
        save_model(spark, store_path, model)
    handle_df = spark.createDataFrame(
        [("odds", 2), ("sum", 1)], "model_id STRING, place INT"
    )
    scored_row = append_predictions(df, store_path, "sum", handle_df, ["place"]).first()
    assert scored_row[:3] == (" 1.0", "0", "odds") and scored_row[
        "Gone?.Yes."
    ] == pytest.approx(sigmoid(1))
    assert (
        append_predictions(df, store_path, "sum", handle_df.limit(0)).first().model_id
        == "sum"
    )
    with pytest.raises(ValueError, match="names a model"):
        append_predictions(df, store_path)


def test_predictions_without_join_key_are_joined_by_position(spark, tmp_path):
    df = (
        spark.range(0, 3000, 3)
        .selectExpr("id", "if(id = 30, 'bad', string(id)) AS a", "0 AS b")
        .repartition(5)
    )
    write_ordered_predictions(df, ["id"], make_linear_model(), str(tmp_path / "p"))
    assert spark.read.parquet(str(tmp_path / "p")).columns == ["y"]
    joined_rows = collect_sorted_rows(
        join_predictions_by_position(
            df.where("id < 2997"), ["id"], str(tmp_path / "p")
        ),
        "pos",
        "id",
        "y",
    )
    assert joined_rows == [
        (pos, 3 * pos if pos < 999 else None, 3 * pos if pos != 10 else None)
        for pos in range(1000)
    ]


def test_audit_counts_input_values_and_describes_model(spark):
    df = spark.createDataFrame([("1",), ("1.5",), ("NULL",), (None,)], "b STRING")
    columns = ("input_name", "present", "n_rows", "n_missing", "n_bad", "n_ok")
    assert collect_sorted_rows(audit_inputs(df, [make_linear_model()]), *columns) == [
        ("a", False, 4, 4, 0, 0),
        ("b", True, 4, 2, 1, 1),
    ]
    description = describe_model(make_logistic_model(), "things", "id")
    assert (
        "output 1: Gone?.Yes. (Float64)" in description
        and 'SELECT id, "a", "b" FROM things' in description
    )


def test_sql_function_and_score_both_return_null_for_invalid_fields(spark):
    scoring.register_function(spark, make_linear_model(), "summed", "y")
    df = spark.createDataFrame(
        [(1.0, 1.5), (1.0, 2.0), (1.0, None), (1.0, 3e9)], "a DOUBLE, b DOUBLE"
    )
    results = score(df, make_linear_model()).selectExpr("y", "summed(a, b)").collect()
    assert [tuple(row) for row in results] == [
        (None, None),
        (21, 21),
        (-9, -9),
        (None, None),
    ]


def test_bool_input_accepts_keywords_numeric_strings_and_booleans(spark):
    model = replace(
        make_linear_model(), inputs=[Input("a", "Bool"), Input("b", "Bool")]
    )
    texts = [" YES ", "true", "1.0", "No", "FALSE", "-0", "null", "2", "y"]
    df = spark.createDataFrame(
        [(row_id, text, True) for row_id, text in enumerate(texts)],
        "id INT, a STRING, b BOOLEAN",
    )
    assert [y for (y,) in collect_outputs_by_id(score(df, model), model)] == [
        11,
        11,
        11,
        10,
        10,
        10,
        10.5,
        None,
        None,
    ]


def test_outputs_use_declared_types_and_unsupported_types_are_rejected(spark):
    outputs = [
        Output("Gone?", "Str", "label"),
        Output("class no", "Int32", "place"),
        Output("leaving", "Bool", "flag", "Yes."),
        Output("p.no", "Float32", "probability", "no-way"),
        Output("points", "Int64", "points", factor=3.0),
    ]
    df = spark.createDataFrame(
        [(0.5, "0"), (0.0, "0"), (-0.5, "0"), (1.0, "x")], "a DOUBLE, b STRING"
    )
    scored_df = score(df, replace(make_logistic_model(), outputs=outputs)).drop(
        "a", "b"
    )
    assert [dtype for _, dtype in scored_df.dtypes] == [
        "string",
        "int",
        "boolean",
        "float",
        "bigint",
    ]
    assert [tuple(row) for row in scored_df.collect()] == [
        ("Yes.", 1, True, np.float32(sigmoid(-0.5)), 1),
        ("no-way", 0, False, 0.5, 0),
        ("no-way", 0, False, np.float32(sigmoid(0.5)), -2),
        (None,) * 5,
    ]
    with pytest.raises(ValueError, match="Decimal"):
        replace(
            make_logistic_model(),
            outputs=[Output("p", "Decimal", "probability", "Yes.")],
        )
