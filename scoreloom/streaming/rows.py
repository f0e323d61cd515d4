"""Score a stream of typed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreloom.functions import sql
from scoreloom.models.model import Model
from scoreloom.operators.binding import bind_inputs
from scoreloom.operators.scoring import (
    feature_columns,
    result_columns,
    with_features,
    with_outputs,
)
from scoreloom.sinks.folders import NumberedFolders
from scoreloom.streaming.runner import start


def score_stream(
    stream_df: DataFrame,
    model: Model,
    keys: Sequence[str],
    output: str,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Append each row's keys, computed ``features`` struct and model outputs to ``<output>/scores``.

    Each micro-batch is scored as a static DataFrame, so the model may use any row-wise steps. Restarts neither lose
    nor duplicate rows.
    """
    sink = NumberedFolders(stream_df.sparkSession, f"{output}/scores")
    features_struct = F.expr(
        sql.struct(dict(zip(model.feature_names, feature_columns(model))))
    )
    output_columns = [
        value.alias(name) for name, value in result_columns(model).items()
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        features_df = with_features(
            bind_inputs(batch_df, model.inputs), model
        ).withColumn("features", features_struct)
        sink.write(
            with_outputs(features_df, model).select(
                *map(sql.column, keys), "features", *output_columns
            ),
            batch_id,
        )

    return start(stream_df, output, write_batch, poll_seconds)
