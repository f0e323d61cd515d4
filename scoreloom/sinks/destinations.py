"""Non-file sinks for streaming micro-batches."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame


class Destination(Protocol):
    """Micro-batch sink, implemented by the classes below and :class:`~scoreloom.sinks.folders.NumberedFolders`."""

    def write(self, messages_df: DataFrame, batch_id: int, /) -> None: ...


@dataclass(frozen=True)
class Kafka:
    """Kafka sink for rows of ``topic``, ``key`` and ``value``. Requires Spark's Kafka connector on the classpath.

    A replayed batch is published again, so delivery is at least once.
    """

    brokers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not self.brokers:
            raise ValueError("Kafka's bootstrap servers are required")

    def write(self, messages_df: DataFrame, batch_id: int, /) -> None:
        messages_df.write.format("kafka").option(
            "kafka.bootstrap.servers", self.brokers
        ).options(**self.options).save()


@dataclass(frozen=True)
class Console:
    """Sink that prints each row's last column from within tasks, so on a cluster the output goes to executor logs.

    ``emit`` is called with the lines of one Arrow batch at a time. A replayed batch is printed again.
    """

    emit: Callable[[str], object] = partial(print, end="", flush=True)

    def write(self, messages_df: DataFrame, batch_id: int, /) -> None:
        emit = self.emit

        def print_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                emit("".join(f"{line}\n" for line in batch[0].to_pylist()))
                yield pa.record_batch({"lines": [len(batch)]})

        line_counts_df = messages_df.select(messages_df[-1]).mapInArrow(
            print_lines, "lines BIGINT"
        )
        line_counts_df.write.format("noop").mode("append").save()
