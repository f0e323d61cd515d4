"""Streaming jobs over lines of text.

A feed is a streaming DataFrame with ``msg_id`` and ``raw_line``, or a landing folder of text files. Each job writes
under ``output``, stops after processing all available input unless a poll interval is set, and can be stopped and
restarted without losing or duplicating rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreloom.functions import delimited, sql, values
from scoreloom.models.model import Model
from scoreloom.operators.lines import (
    is_scored,
    format_prediction_line,
    get_rejected_lines,
    build_run_counters,
    score_csv_lines,
    score_keyed_lines,
)
from scoreloom.operators.merging import latest_per_key
from scoreloom.operators.scoring import (
    class_probabilities,
    lineage_columns,
    predicted_class,
)
from scoreloom.sinks.destinations import Destination
from scoreloom.sinks.folders import NumberedFolders
from scoreloom.sinks.tables import KeyedTable
from scoreloom.sources.file_order import read_whole_files
from scoreloom.sources.tables import stream_lines
from scoreloom.streaming.attributes import build_attribute_log
from scoreloom.streaming.runner import (
    DEFAULT_POLL_SECONDS,
    BatchWriter,
    fan_out,
    deduplicate_stream,
    start,
    start_folder_stream,
)

_HEADER_BATCH = -1


def _resolve_feed_stream(feed: DataFrame | str) -> DataFrame:
    return stream_lines(SparkSession.active(), feed) if isinstance(feed, str) else feed


def _make_quarantine_writer(
    spark: SparkSession, model: Model, output: str
) -> BatchWriter:
    sink = NumberedFolders(spark, f"{output}/quarantine")
    return lambda batch_df, batch_id: sink.write(
        get_rejected_lines(batch_df, model), batch_id
    )


def score_feed(
    feed: DataFrame | str,
    model: Model,
    output: str,
    prefix: str = "Real-Time Score: ",
    destination: Destination | None = None,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Write one header line, then append ``msg_id`` and a prediction ``line`` for each scored row.

    Rows are written to ``<output>/lines`` unless ``destination`` is given.
    """
    scored_df = score_csv_lines(_resolve_feed_stream(feed), model)
    spark = scored_df.sparkSession
    sink = destination or NumberedFolders(spark, f"{output}/lines")
    null_id = F.lit(None).cast(scored_df.schema["msg_id"].dataType)
    header = F.lit(prefix + delimited.format_header_line(model.output_names))
    sink.write(
        spark.range(1, numPartitions=1).select(
            null_id.alias("msg_id"), header.alias("line")
        ),
        _HEADER_BATCH,
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.write(
            batch_df.where(is_scored()).select(
                "msg_id", format_prediction_line(model, prefix).alias("line")
            ),
            batch_id,
        )

    return start(
        scored_df,
        output,
        fan_out(append_batch, _make_quarantine_writer(spark, model, output)),
        poll_seconds,
    )


def publish_feed(
    feed: DataFrame | str,
    model: Model,
    topic: str,
    destination: Destination,
    output: str,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Publish one message per scored row, with ``msg_id`` as the key and ``<output names>:<outputs>`` as the value."""
    if not topic or not destination:
        raise ValueError("a topic and a destination are required")
    scored_df = score_csv_lines(_resolve_feed_stream(feed), model)
    message_columns = [
        F.lit(topic).alias("topic"),
        F.col("msg_id").cast("string").alias("key"),
        format_prediction_line(
            model, delimited.format_header_line(model.output_names) + ":"
        ).alias("value"),
    ]

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        destination.write(
            batch_df.where(is_scored()).select(*message_columns), batch_id
        )

    return start(
        scored_df,
        output,
        fan_out(
            publish_batch,
            _make_quarantine_writer(scored_df.sparkSession, model, output),
        ),
        poll_seconds,
    )


def score_feed_once(
    feed: DataFrame | str,
    model: Model,
    output: str,
    poll_seconds: float | None = DEFAULT_POLL_SECONDS,
) -> StreamingQuery:
    """Score each single-line file once, ignoring redeliveries. Each line must contain exactly the model's inputs.

    Outputs are written to ``<output>/scores``, and every file, including failures, is logged in
    ``<output>/attributes``. With folder input, a file that is unreadable or does not have exactly one line fails with
    ``not_one_line`` and is quarantined in full.
    """
    spark = SparkSession.active() if isinstance(feed, str) else feed.sparkSession
    scores_sink = NumberedFolders(spark, f"{output}/scores")
    log_sink = NumberedFolders(spark, f"{output}/attributes")
    outcome_columns = [
        F.when(~is_scored(), F.col("status")).alias("problem"),
        is_scored().cast("bigint").alias("record_count"),
        F.when(is_scored(), class_probabilities(model)).alias("first_outputs"),
    ]

    def write_scores(batch_df: DataFrame, batch_id: int) -> None:
        scores_sink.write(
            batch_df.where(is_scored()).select(
                "msg_id", *map(sql.column, model.output_names)
            ),
            batch_id,
        )

    def write_log(batch_df: DataFrame, batch_id: int) -> None:
        log_sink.write(
            build_attribute_log(
                batch_df.select("msg_id", *outcome_columns),
                model.output_names,
                lineage_columns(model),
            ),
            batch_id,
        )

    write_batch = fan_out(
        write_scores, write_log, _make_quarantine_writer(spark, model, output)
    )

    def process_folder_batch(
        session: SparkSession, paths: list[str], batch_id: int
    ) -> None:
        write_batch(
            _score_single_line_files(read_whole_files(session, paths), model), batch_id
        )

    if isinstance(feed, str):
        return start_folder_stream(feed, output, process_folder_batch, poll_seconds)
    deduplicated_df = deduplicate_stream(feed.select("msg_id", "raw_line"), "msg_id")
    return start(
        score_csv_lines(deduplicated_df, model, allow_short=False),
        output,
        write_batch,
        poll_seconds,
    )


def _score_single_line_files(files_df: DataFrame, model: Model) -> DataFrame:
    single_line_expr = sql.let(
        "lines", delimited.split_lines("body"), "if(size(lines) = 1, lines[0], NULL)"
    )
    lines_df = files_df.selectExpr(
        "file_name AS msg_id", "body AS raw_line", f"{single_line_expr} AS _line"
    )
    scored_df = score_csv_lines(lines_df, model, "_line", allow_short=False)
    return scored_df.withColumn(
        "status", F.expr("if(_line IS NULL, 'not_one_line', status)")
    ).drop("_line")


def counters_table(spark: SparkSession, output: str, by: Sequence[str]) -> KeyedTable:
    return KeyedTable(spark, f"{output}/counters", by)


def count_feed(
    feed: DataFrame,
    model: Model,
    by: Sequence[str],
    output: str,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain running counters per group in :func:`counters_table`, with ``n_<class>`` for each predicted class."""
    scored_df = score_csv_lines(feed, model).withColumn(
        "_class", predicted_class(model)
    )
    class_counts = [
        F.count_if(F.col("_class") == label).alias(f"n_{label}")
        for label in model.classes
    ]
    counters_df = scored_df.groupBy(*map(sql.column, by)).agg(
        *build_run_counters(), *class_counts
    )
    return start(
        counters_df,
        output,
        fan_out(counters_table(feed.sparkSession, output, by).upsert),
        poll_seconds,
    )


def latest_scores_table(
    spark: SparkSession, output: str, order: Sequence[str]
) -> KeyedTable:
    return KeyedTable(spark, f"{output}/scores", ["row_key"], order)


def upsert_keyed_lines(
    lines: DataFrame,
    model: Model,
    order: Sequence[str],
    output: str,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Upsert the outputs of each key's latest scored line, ranked by ``order``, into :func:`latest_scores_table`.

    A late-arriving line never overwrites a newer one. A line without a key is rejected with status ``missing_key``.
    """
    is_missing_key = is_scored() & F.expr(values.is_missing_text("row_key"))
    status = F.when(is_missing_key, "missing_key").otherwise(F.col("status"))
    scored_df = score_keyed_lines(lines, model).withColumn("status", status)
    table = latest_scores_table(lines.sparkSession, output, order)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.where(is_scored()).select(
            "row_key", *map(sql.column, [*order, *model.output_names])
        )
        table.upsert(latest_per_key(updates_df, ["row_key"], order), batch_id)

    return start(
        scored_df,
        output,
        fan_out(
            upsert_batch, _make_quarantine_writer(lines.sparkSession, model, output)
        ),
        poll_seconds,
    )
