"""Streaming plans. Each runs until its source table is fully consumed and returns the final sink contents."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions import sql
from scoreloom.models.model import Model
from scoreloom.models.portable import batch_scorer, row_scorer
from scoreloom.operators.plugins import BatchPlugin, RowPlugin, parse_labels
from scoreloom.plans.tables import Tables, class_columns
from scoreloom.runtime.workspace import new_workspace_path
from scoreloom.sinks.folders import CSV, NumberedFolders
from scoreloom.streaming import files, lines, monitoring
from scoreloom.streaming.requests import answer_request_stream


def _logged_outputs(model: Model) -> list[Column]:
    pairs = zip(model.output_names, model.classes)
    return [
        F.col("attributes")[f"{name}_pred_0"].alias(f"p_{label}")
        for name, label in pairs
    ]


def feed_stream_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the live sensor feed and return a header plus one prediction line per valid input line."""
    tables = Tables(spark, sf_dir)
    output_dir = new_workspace_path(spark, "feed-lines")
    lines.score_feed(
        tables.stream("sensor_feed"), tables.model("cooler_gbm"), output_dir
    ).awaitTermination()
    return NumberedFolders(spark, f"{output_dir}/lines").read().select("msg_id", "line")


def feed_stream_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish live sensor feed scores to a directory that simulates the topic and return the messages."""
    tables = Tables(spark, sf_dir)
    output_dir = new_workspace_path(spark, "feed-messages")
    topic_sink = NumberedFolders(spark, f"{output_dir}/topic")
    feed_df = tables.stream("sensor_feed")
    model = tables.model("cooler_gbm")
    lines.publish_feed(
        feed_df, model, "cooler_scores", topic_sink, output_dir
    ).awaitTermination()
    return topic_sink.read().selectExpr(
        "topic", "bigint(key) AS msg_id", "value AS message"
    )


def feed_stream_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return running counts per rig of lines read, scored and rejected, and of each predicted class."""
    tables = Tables(spark, sf_dir)
    output_dir = new_workspace_path(spark, "feed-counters")
    lines.count_feed(
        tables.stream("sensor_feed"), tables.model("cooler_gbm"), ["rig_id"], output_dir
    ).awaitTermination()
    return lines.counters_table(spark, output_dir, ["rig_id"]).read().drop("errors")


def polled_feed_score_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the sensor feed, deduplicating redelivered single-line files, and return the attribute log."""
    tables = Tables(spark, sf_dir)
    output_dir = new_workspace_path(spark, "feed-once")
    model = tables.model("cooler_gbm")
    lines.score_feed_once(
        tables.stream("sensor_feed"), model, output_dir, poll_seconds=None
    ).awaitTermination()
    log_df = NumberedFolders(spark, f"{output_dir}/attributes").read()
    return log_df.select(
        "msg_id",
        "status",
        "num_rows_scored",
        "model_uuid",
        "model_created_time",
        *_logged_outputs(model),
    )


def keyed_lines_stream_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert scores from a stream of loan updates and return the latest risk score per key."""
    tables = Tables(spark, sf_dir)
    output_dir = new_workspace_path(spark, "latest-scores")
    order_by = ["sent_at", "line_id"]
    lines.upsert_keyed_lines(
        tables.stream("loan_lines"), tables.model("loan_gbm"), order_by, output_dir
    ).awaitTermination()
    latest_df = lines.latest_scores_table(spark, output_dir, order_by).read()
    return latest_df.selectExpr(
        "row_key", "line_id", "sent_at", "`bad_loan.1` AS bad_loan_1"
    )


def record_files_stream_route(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route incoming sensor files and return the routing manifest."""
    tables = Tables(spark, sf_dir)
    output_dir = new_workspace_path(spark, "routed-files")
    files.route_record_files(
        tables.stream("sensor_files"), tables.model("cooler_gbm"), output_dir
    ).awaitTermination()
    manifest_df = NumberedFolders(spark, f"{output_dir}/routes").read()
    return manifest_df.select(
        "file_id", "route", "record_count", "mime_type", "model_uuid"
    )


def polled_files_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score polled CSV files, with or without headers, and return the contents of the output files."""
    tables = Tables(spark, sf_dir)
    output_dir = new_workspace_path(spark, "polled-files")
    model = tables.model("cooler_gbm")
    files.score_polled_files(
        tables.stream("sensor_files"), model, output_dir, poll_seconds=None
    ).awaitTermination()
    outputs_ddl = ", ".join(f"{sql.quote(name)} DOUBLE" for name in model.output_names)
    scores_df = CSV.read(
        spark,
        f"{output_dir}/scores",
        f"file_id BIGINT, record_no BIGINT, binding STRING, {outputs_ddl}",
    )
    return scores_df.select("file_id", "record_no", "binding", *class_columns(model))


def polled_files_plugin_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score polled CSV files with a batch plugin and return the attribute log."""
    tables = Tables(spark, sf_dir)
    output_dir = new_workspace_path(spark, "plugin-files")
    model = tables.model("cooler_glm")
    plugin = BatchPlugin(partial(batch_scorer, model), model.inputs, model.output_names)
    files_df = tables.stream("sensor_files")
    files.score_polled_files_with_plugin(
        files_df, plugin, output_dir, poll_seconds=None
    ).awaitTermination()
    log_df = NumberedFolders(spark, f"{output_dir}/attributes").read()
    return log_df.select(
        "file_id", "status", "num_rows_scored", *_logged_outputs(model)
    )


def polled_files_first_row_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the first row of each polled headerless file with a row plugin and return the logged scores."""
    tables = Tables(spark, sf_dir)
    output_dir = new_workspace_path(spark, "first-rows")
    model = tables.model("cooler_glm")
    labels = parse_labels("cool_cond_y.3,cool_cond_y.100,cool_cond_y.20")
    plugin = RowPlugin(partial(row_scorer, model), model.inputs, labels)
    files.score_first_rows(
        tables.stream("sensor_files"), plugin, output_dir, poll_seconds=None
    ).awaitTermination()
    log_df = NumberedFolders(spark, f"{output_dir}/attributes").read()
    return log_df.select("file_id", F.explode("attributes").alias("attribute", "score"))


def requests_stream_reply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one response row per incoming JSON request."""
    tables = Tables(spark, sf_dir)
    output_dir = new_workspace_path(spark, "answer-stream")
    answer_request_stream(
        tables.stream("score_requests"), tables.model("churn_gbm"), output_dir
    ).awaitTermination()
    size_expr = "coalesce(array_size(result_numbers), array_size(result_names), 0) AS result_size"
    schema = """request_id BIGINT, rpc_id BIGINT, status STRING,
        result_numbers ARRAY<DOUBLE>, result_names ARRAY<STRING>, `Churn?.True.` DOUBLE"""
    responses_df = NumberedFolders(spark, f"{output_dir}/answers").read(schema=schema)
    return responses_df.selectExpr(
        "request_id", "rpc_id", "status", size_expr, "`Churn?.True.` AS p_true"
    )


def metric_stream_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cooler model's daily accuracy and log loss, updated incrementally from the cycle stream."""
    tables = Tables(spark, sf_dir)
    output_dir = new_workspace_path(spark, "daily-metrics")
    cycles_df = tables.stream("sensor_cycles")
    model = tables.model("cooler_gbm")
    monitoring.track_daily_metrics(
        cycles_df, model, "cycle_id", "ts", output_dir
    ).awaitTermination()
    return (
        monitoring.daily_metrics_table(spark, output_dir)
        .read()
        .withColumnRenamed("day", "cycle_date")
    )
