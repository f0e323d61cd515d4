"""Multi-batch streaming job tests with a simulated crash after each batch. All test data is synthetic."""

import json
import math
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from scoreloom.explain import shapley
from scoreloom.jobs.requests import build_responses, write_responses
from scoreloom.models.portable import batch_scorer, row_scorer
from scoreloom.operators.plugins import BatchPlugin, RowPlugin
from scoreloom.sinks.destinations import Console, Kafka
from scoreloom.sinks.folders import CSV, NumberedFolders
from scoreloom.sinks.tables import KeyedTable
from scoreloom.sources.tables import stream_table
from scoreloom.streaming import files, lines, monitoring
from scoreloom.streaming.requests import answer_request_stream
from tests.support import (
    make_logistic_model,
    make_random_forest,
    collect_sorted_rows,
    sigmoid,
    make_linear_model,
    write_files,
)


def run_with_crash_recovery(start_query, output: Path) -> None:
    """Run a job, simulate a crash by deleting the last batch's commit and one _SUCCESS marker, then restart it."""
    start_query().awaitTermination()
    last_commit = max((output / "_checkpoint/commits").glob("[0-9]*"))
    for path in [
        last_commit,
        *sorted(output.glob(f"*/batch_id={last_commit.name}/_SUCCESS"))[:1],
    ]:
        path.unlink()
        path.with_name(f".{path.name}.crc").unlink()
    start_query().awaitTermination()


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a helper that runs a streaming job on one input batch at a time, with crash recovery after each."""

    def run_batches(job, schema, *batches):
        for batch in batches:
            spark.createDataFrame(batch, schema).coalesce(1).write.mode(
                "append"
            ).parquet(str(tmp_path / "in"))
            run_with_crash_recovery(
                lambda: job(stream_table(spark, str(tmp_path / "in"), schema)),
                Path(output),
            )

    return run_batches


def read_sink_rows(spark, output, sink_name, *columns):
    return collect_sorted_rows(
        NumberedFolders(spark, f"{output}/{sink_name}").read(), *columns
    )


def read_score_files(output):
    return {
        path.name: path.read_text().splitlines()
        for path in Path(output, "scores").iterdir()
    }


def test_score_feed_writes_header_and_each_line_exactly_once(spark, tmp_path, output):
    for new_files in ({"a": "1,0\n", "b": "x\n"}, {"c": "1,0"}):
        input_dir = write_files(tmp_path / "in", new_files)
        run_with_crash_recovery(
            partial(
                lines.score_feed, input_dir, make_linear_model(), output, prefix=""
            ),
            Path(output),
        )
    assert read_sink_rows(spark, output, "lines", "line") == [
        ("1.000000",),
        ("1.000000",),
        ("y",),
    ]
    assert read_sink_rows(spark, output, "quarantine", "raw_line", "bad_fields") == [
        ("x", ["a"])
    ]


def test_console_sink_emits_every_line(spark, tmp_path, output):
    def emit(text):
        with open(tmp_path / "console", "a") as console:
            console.write(text)

    input_dir = write_files(
        tmp_path / "in", {"a": "".join(f"{n},0\n" for n in range(100))}
    )
    lines.score_feed(
        input_dir, make_linear_model(), output, destination=Console(emit)
    ).awaitTermination()
    expected = [
        f"Real-Time Score: {value}"
        for value in ("y", *(f"{n}.000000" for n in range(100)))
    ]
    assert (tmp_path / "console").read_text().splitlines() == expected


def test_publish_feed_includes_output_names_and_requires_kafka_config(
    spark, deliver, output
):
    topic_sink = NumberedFolders(spark, f"{output}/topic")
    job = partial(
        lines.publish_feed,
        model=make_linear_model(),
        topic="t",
        destination=topic_sink,
        output=output,
    )
    deliver(job, "msg_id INT, raw_line STRING", [(1, "2,0"), (1, "2,0"), (2, "1,2,3")])
    assert (
        read_sink_rows(spark, output, "topic", "topic", "key", "value")
        == [("t", "1", "y:2.000000")] * 2
    )
    for invalid_call in (lambda: job("unread", topic=""), lambda: Kafka("")):
        with pytest.raises(ValueError, match="required"):
            invalid_call()


def test_redelivered_messages_are_deduplicated_across_restarts(spark, deliver, output):
    job = partial(
        lines.score_feed_once,
        model=make_linear_model(),
        output=output,
        poll_seconds=None,
    )
    deliver(
        job,
        "msg_id INT, raw_line STRING",
        [(1, "2,0")] * 500 + [(2, "2")],
        [(1, "2,0"), (3, "3,0")],
    )
    attribute_rows = read_sink_rows(
        spark, output, "attributes", "msg_id", "status", "num_rows_scored", "attributes"
    )
    assert attribute_rows == [
        (1, "success", 1, {"y_pred_0": 2}),
        (2, "failure", 0, None),
        (3, "success", 1, {"y_pred_0": 3}),
    ]
    assert read_sink_rows(spark, output, "scores", "msg_id", "y") == [(1, 2), (3, 3)]


def test_counters_survive_restarts_without_double_counting(spark, deliver, output):
    job = partial(
        lines.count_feed, model=make_logistic_model(), by=["rig"], output=output
    )
    deliver(
        job, "rig INT, raw_line STRING", [(1, "1,1"), (1, "x"), (2, "")], [(1, "0,0")]
    )
    counters_df = lines.counters_table(spark, output, ["rig"]).read()
    assert collect_sorted_rows(
        counters_df, "rig", "rows_read", "rows_rejected", "n_no-way", "n_Yes."
    ) == [
        (1, 3, 1, 1, 1),
        (2, 1, 0, 1, 0),
    ]


def test_upsert_does_not_overwrite_newer_records_with_late_data(spark, deliver, output):
    job = partial(
        lines.upsert_keyed_lines,
        model=make_linear_model(),
        order=["sent"],
        output=output,
    )
    first_batch = [(5, "k,1,0"), (1, "j,1,0"), (9, "Null,1,0")]
    second_batch = [(4, "k,2,0"), (None, "k,3,0"), (2, "j,2,0")]
    deliver(job, "sent INT, raw_line STRING", first_batch, second_batch)
    assert collect_sorted_rows(
        lines.latest_scores_table(spark, output, ["sent"]).read()
    ) == [("j", 2, 2), ("k", 5, 1)]
    assert read_sink_rows(spark, output, "quarantine", "status") == [("missing_key",)]


def test_keyed_table_reads_are_consistent_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"], snapshot_every=3)
    expected = {}
    for batch_id in range(5):
        table.upsert(
            spark.range(batch_id, batch_id + 2, numPartitions=1).selectExpr(
                "id AS k", f"{batch_id} AS v"
            ),
            batch_id,
        )
        expected |= {batch_id: batch_id, batch_id + 1: batch_id}
        assert dict(table.read().collect()) == expected


def test_daily_metrics_count_late_rows_once_by_event_date(spark, deliver, output):
    monday = datetime(2024, 1, 1, 23, 59)
    friday = datetime(2024, 6, 7)
    job = partial(
        monitoring.track_daily_metrics,
        model=make_logistic_model(),
        key="id",
        time="ts",
        output=output,
    )
    first_batch = [
        (1, monday, 1.0, 0, "Yes."),
        (2, friday, 0.0, 0, "no-way"),
        (3, None, 1.0, 0, "Yes."),
        (4, monday, 1.0, 0, "?"),
    ]
    deliver(
        job,
        "id INT, ts TIMESTAMP_NTZ, a DOUBLE, b INT, `Gone?` STRING",
        first_batch,
        [first_batch[0], (5, monday, 1.0, 0, "no-way")],
    )
    assert collect_sorted_rows(
        monitoring.daily_metrics_table(spark, output).read()
    ) == [
        (
            date(2024, 1, 1),
            2,
            0.5,
            pytest.approx(-math.log(sigmoid(1) * sigmoid(-1)) / 2),
        ),
        (date(2024, 6, 7), 1, 1.0, pytest.approx(math.log(2))),
    ]


def test_streaming_responses_are_valid_json_and_match_batch_responses(
    spark, deliver, output, tmp_path
):
    bodies = [
        '{"id": 1, "method": "score", "params": {"row": {"a": "2", "b": 1, "c": []}}}',
        '{"id": "two", "method": "score", "params": {"row": {"b": 1}, "pred_contribs": true}}',
        '{"method": "get_transformed_column_names", "params": 5}',
        '{"id": 4, "method": "score", "params": {"row": "{}"}}',
        '{"id": 5, "method": "score", "params": {"row": {"a": true}}}',
        '{"id": 6, "Method": "score"}',
        "[]",
    ]
    requests = list(enumerate(bodies))
    schema = "n INT, body STRING"
    deliver(
        partial(answer_request_stream, model=make_linear_model(), output=output),
        schema,
        requests[:3],
        requests[3:],
    )
    responses = read_sink_rows(spark, output, "answers", "n", "status", "reply")
    batch_df = write_responses(
        spark.createDataFrame(requests, schema),
        make_linear_model(),
        str(tmp_path / "batch"),
    )
    assert responses == collect_sorted_rows(batch_df, "n", "status", "reply")
    assert [
        json.loads(reply) if reply else status for _, status, reply in responses
    ] == [
        {"jsonrpc": "2.0", "id": 1, "result": [12]},
        {"jsonrpc": "2.0", "id": "two", "result": [0.5, 10, 0]},
        {"jsonrpc": "2.0", "id": None, "result": ["fa", "fb"]},
        *("bad_params", "bad_params", "unknown_method", "bad_request"),
    ]


def test_routing_preserves_file_bodies_and_writes_header_for_empty_result(
    spark, deliver, output
):
    job = partial(files.route_record_files, model=make_linear_model(), output=output)
    deliver(
        job,
        "file_id INT, layout STRING, body STRING",
        [(1, "csv", "a,b\r\n1,x"), (2, "csv", None)],
        [(3, "jsonl", "{}")],
    )
    assert read_sink_rows(spark, output, "files", "file_id", "route", "body") == [
        (1, "failure", "a,b\r\n1,x"),
        (2, "failure", None),
        (3, "original", "{}"),
    ]
    assert {
        path.read_text() for path in Path(output).glob("success/batch_id=0/*.csv")
    } == {"file_id,record_no,y\n"}
    assert collect_sorted_rows(
        NumberedFolders(spark, f"{output}/success", CSV).read()
    ) == [("3", "0", "-9.5", 1)]


def test_polled_files_are_bound_to_inputs_scored_once_and_retained(
    spark, tmp_path, output, caplog
):
    for new_files in (
        {"named": "b,a\n1,2\n", "misspelt": "b,aa\n1,2\n"},
        {"bare": "3,0\n4,0", "broken": b"\xff"},
    ):
        input_dir = write_files(tmp_path / "in", new_files)
        run_with_crash_recovery(
            partial(
                files.score_polled_files,
                input_dir,
                make_linear_model(),
                output,
                poll_seconds=None,
            ),
            Path(output),
        )
    contents = sorted(
        [line.partition(",")[2] for line in file_lines[1:]]
        for file_lines in read_score_files(output).values()
    )
    assert contents == [
        ["0,name,12.0"],
        ["0,position,21.0"],
        ["0,position,3.0", "1,position,4.0"],
    ]
    assert read_sink_rows(spark, output, "attributes", "num_rows_scored") == [
        (0,),
        (1,),
        (1,),
        (2,),
    ]
    assert read_sink_rows(spark, output, "quarantine", "failure") == [("unreadable",)]
    assert (
        "bound by position" in caplog.text and len(list(Path(input_dir).iterdir())) == 4
    )


def test_every_successful_input_has_exactly_one_score_file(deliver, output):
    plugin = BatchPlugin(
        partial(batch_scorer, make_linear_model()), make_linear_model().inputs, ["y"]
    )
    job = partial(
        files.score_polled_files_with_plugin,
        plugin=plugin,
        output=output,
        poll_seconds=None,
    )
    bodies = ["b,a\n" + "".join(f"0,{n}\n" for n in range(1000)), "b,a\n", "", "b,a\nx"]
    deliver(
        job,
        "file_id INT, layout STRING, body STRING",
        [(file_id, "csv", body) for file_id, body in enumerate(bodies)],
    )
    header = ["file_id,record_no,y"]
    scores = [f"0,{n},{n}.0" for n in range(1000)]
    assert read_score_files(output) == {
        "scores-0.csv": header + scores,
        "scores-1.csv": header,
        "scores-2.csv": header,
    }


def test_zero_byte_file_is_routed_once_across_restarts(spark, tmp_path, output):
    spark.conf.set("spark.sql.streaming.fileSource.log.compactInterval", 2)
    for new_files in (
        {"a b+%20é[1]*": "a,b\n1,2", "empty +%20é": ""},
        {"only empty": ""},
    ):
        input_dir = write_files(tmp_path / "in", new_files)
        run_with_crash_recovery(
            partial(files.route_record_files, input_dir, make_linear_model(), output),
            Path(output),
        )
    spark.conf.unset("spark.sql.streaming.fileSource.log.compactInterval")
    routes = read_sink_rows(spark, output, "routes", "route", "record_count")
    assert routes == [("original", None)] * 3 + [
        ("success", 0),
        ("success", 0),
        ("success", 1),
    ]
    routed_files = [
        (Path(name).name, body)
        for name, body in read_sink_rows(spark, output, "files", "file_name", "body")
    ]
    assert routed_files == [
        ("a b+%20é[1]*", "a,b\n1,2"),
        ("empty +%20é", ""),
        ("only empty", ""),
    ]


def test_polled_file_exceeding_max_length_is_read_in_splits(spark, tmp_path, output):
    size_limits = {
        "spark.sql.sources.binaryFile.maxLength": 2000,
        "spark.sql.files.maxPartitionBytes": 1500,
    }
    input_dir = write_files(
        tmp_path / "in",
        {"large": "".join(f"{n},0\n" for n in range(1000)), "bad": "x\n" * 3000},
    )
    for name, value in size_limits.items():
        spark.conf.set(name, value)
    query = files.score_polled_files(
        input_dir, make_linear_model(), output, poll_seconds=None
    )
    for name in size_limits:
        spark.conf.unset(name)
    query.awaitTermination()
    (scores,) = read_score_files(output).values()
    assert [line.partition(",")[2] for line in scores[1:]] == [
        f"{n},position,{n}.0" for n in range(1000)
    ]
    ((name, body),) = read_sink_rows(spark, output, "quarantine", "file_name", "body")
    assert name.endswith("/bad") and body is None


def test_empty_or_multiline_feed_file_is_quarantined_in_full(spark, tmp_path, output):
    input_dir = write_files(
        tmp_path / "in", {"one": "1,0\r\n", "three": "1,0\n2,0\n3,0", "zero": ""}
    )
    run_with_crash_recovery(
        partial(
            lines.score_feed_once,
            input_dir,
            make_linear_model(),
            output,
            poll_seconds=None,
        ),
        Path(output),
    )
    assert read_sink_rows(spark, output, "scores", "y") == [(1,)]
    attribute_rows = read_sink_rows(spark, output, "attributes", "msg_id", "status")
    assert [status for _, status in attribute_rows] == ["success", "failure", "failure"]
    quarantined = read_sink_rows(spark, output, "quarantine", "status", "raw_line")
    assert quarantined == [("not_one_line", ""), ("not_one_line", "1,0\n2,0\n3,0")]


def test_shapley_values_are_computed_only_when_requested(spark, monkeypatch):
    explained_row_count = spark.sparkContext.accumulator(0)

    class CountingTreeShapley(shapley.TreeShapley):
        def contributions(self, features):
            explained_row_count.add(len(features[0]))
            return super().contributions(features)

    monkeypatch.setattr(shapley, "TreeShapley", CountingTreeShapley)
    param_sets = [
        {"row": {}},
        {"row": {}, "pred_contribs": "true"},
        {"row": {"x0": "?"}, "pred_contribs": True},
    ] * 5
    requests = [
        (json.dumps({"method": "score", "params": params}),)
        for params in (*param_sets, {"row": {}, "pred_contribs": True})
    ]
    responses = build_responses(
        spark.createDataFrame([*requests, (None,)], "body STRING"),
        make_random_forest(1, 2, 2),
    ).collect()
    assert len(responses) == 17 and explained_row_count.value == 1


def test_polling_job_scores_first_row_of_each_new_file(spark, tmp_path, output):
    plugin = RowPlugin(
        partial(row_scorer, make_linear_model()),
        make_linear_model().inputs,
        ["my.label"],
    )
    query = files.score_first_rows(
        write_files(tmp_path / "in", {}), plugin, output, poll_seconds=0.2
    )
    write_files(tmp_path, {"late": "\n5,0\nnot,a,row\n"})
    (tmp_path / "late").rename(tmp_path / "in/late")
    query.processAllAvailable()
    query.stop()
    assert list(read_score_files(output).values()) == [["my.label", "5.0"]]
    assert read_sink_rows(
        spark, output, "attributes", "num_rows_scored", "attributes"
    ) == [(1, {"my.label_pred": 5})]
