"""Process a stream of JSON scoring requests."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scoreloom.jobs.requests import route_responses
from scoreloom.models.model import Model
from scoreloom.sinks.folders import NumberedFolders
from scoreloom.streaming.runner import start


def answer_request_stream(
    requests: DataFrame, model: Model, output: str, poll_seconds: float | None = None
) -> StreamingQuery:
    """Append exactly one response per request to ``<output>/answers``. Responses match those of the batch job."""
    sink = NumberedFolders(requests.sparkSession, f"{output}/answers")
    return start(
        route_responses(requests, model),
        output,
        partial(sink.write, partition_by=["route"]),
        poll_seconds,
    )
