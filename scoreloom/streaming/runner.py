"""Query startup and shared helpers for streaming jobs."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scoreloom.runtime.threads import run_concurrently
from scoreloom.runtime.workspace import (
    SHUFFLE_PARTITIONS,
    cached,
    get_target_partition_count,
)
from scoreloom.sources.tables import list_batch_files, stream_file_arrivals

DEFAULT_POLL_SECONDS = 120
_CHECKPOINT = "_checkpoint"

BatchWriter = Callable[[DataFrame, int], None]

# Default to the on-disk RocksDB state store so that state can exceed the heap. Session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


def start(
    stream_df: DataFrame,
    output: str,
    write_batch: BatchWriter,
    poll_seconds: float | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``write_batch`` must be idempotent, since a restart may replay a micro-batch.

    The query triggers every ``poll_seconds`` or, if that is None, processes all available input and stops.
    """
    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with _query_start_lock, _use_default_settings(stream_df.sparkSession):
        return writer.start(checkpointLocation=f"{output}/{_CHECKPOINT}")


def start_folder_stream(
    folder: str,
    output: str,
    process_files: Callable[[SparkSession, list[str], int], None],
    poll_seconds: float | None,
) -> StreamingQuery:
    """Call ``process_files`` with each batch's session, paths and ID. Every file is passed once, even if zero bytes."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_files(
            batch_df.sparkSession,
            list_batch_files(
                batch_df.sparkSession, f"{output}/{_CHECKPOINT}", batch_id
            ),
            batch_id,
        )

    return start(
        stream_file_arrivals(SparkSession.active(), folder),
        output,
        process_batch,
        poll_seconds,
    )


@contextmanager
def _use_default_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. A query copies them at startup, so they can then be unset."""
    defaults = dict(_STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Stateful stages aren't coalesced, and Spark's default of 200 state stores would overload a single machine.
        defaults[SHUFFLE_PARTITIONS] = str(get_target_partition_count(spark))
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def fan_out(*writers: BatchWriter) -> BatchWriter:
    """Return a writer that computes each micro-batch once and passes it to all ``writers``.

    The batch is computed even if every writer skips it as a replay, so that a stateful query still commits its state.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            run_concurrently(
                batch_df.sparkSession,
                [partial(writer, batch_df, batch_id) for writer in writers],
            )

    return write_batch


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key. No watermark is set, so duplicates are dropped however late they arrive.

    Streaming deduplication has no map-side step, so each Arrow batch is deduplicated before the shuffle. This
    prevents a heavily duplicated key from causing skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_codes = batch[key].dictionary_encode(null_encoding="encode").indices
            yield batch.take(np.unique(key_codes.to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
