"""Monitor a deployed classifier on a stream of labelled rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreloom.functions import sql
from scoreloom.metrics.classification import is_correct_prediction, log_loss
from scoreloom.models.model import Model
from scoreloom.operators.scoring import class_index, class_probabilities, score
from scoreloom.sinks.tables import KeyedTable
from scoreloom.streaming.runner import fan_out, deduplicate_stream, start


def daily_metrics_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/daily", ["day"])


def track_daily_metrics(
    rows: DataFrame,
    model: Model,
    key: str,
    time: str,
    output: str,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain ``n``, ``accuracy`` and ``logloss`` per ``day`` in :func:`daily_metrics_table`.

    Labels come from the model's target column. Rows are deduplicated by ``key``, and late rows count towards their
    event date with no lateness limit. Rows with a missing label or timestamp, or an invalid field, are ignored.
    """
    label = class_index(model.classes, model.target_name)
    probabilities = class_probabilities(model)
    scored_df = score(
        rows.where(label.isNotNull() & sql.column(time).isNotNull()), model
    )
    row_metrics_df = scored_df.select(
        sql.column(key).alias("key"),
        F.to_date(sql.column(time)).alias("day"),
        is_correct_prediction(label, probabilities).cast("double").alias("hit"),
        log_loss(label, probabilities).alias("loss"),
    )
    daily_df = (
        deduplicate_stream(row_metrics_df.where("hit IS NOT NULL"), "key")
        .groupBy("day")
        .agg(
            F.count("*").alias("n"),
            F.avg("hit").alias("accuracy"),
            F.avg("loss").alias("logloss"),
        )
    )
    return start(
        daily_df,
        output,
        fan_out(daily_metrics_table(rows.sparkSession, output).upsert),
        poll_seconds,
    )
