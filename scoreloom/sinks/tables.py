"""Mutable file-backed tables whose updates are atomic for readers.

Superseded versions are retained for active readers; cleanup is left to the storage retention policy.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.operators.merging import latest_per_key
from scoreloom.sinks.folders import NumberedFolders


class VersionedTable:
    """A table that is fully replaced by each commit. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._versions = NumberedFolders(spark, folder, label="version")

    def next_version(self) -> int:
        return max(self._versions.numbers(), default=-1) + 1

    def commit(self, df: DataFrame) -> None:
        self._versions.write(df, self.next_version())

    def read(self) -> DataFrame:
        return self._versions.read(self._versions.numbers()[-1:]).drop("version")


class KeyedTable:
    """A table of the latest row per key, maintained by streaming upserts.

    The row with the greatest ``order`` is kept, with ties going to the latest batch. Most batches write only a delta,
    so their cost is independent of table size. Periodic full snapshots bound the number of deltas merged on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        order: Sequence[str] = (),
        snapshot_every: int = 50,
    ) -> None:
        self._batches = NumberedFolders(spark, folder)
        self._key = key
        self._order = [*order, "batch_id"]
        self._snapshot_every = snapshot_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Idempotently upsert a batch, which must have at most one row per key."""
        is_snapshot = batch_id % self._snapshot_every == 0
        if is_snapshot and (
            previous_ids := [
                stored_id
                for stored_id in self._batches.numbers()
                if stored_id < batch_id
            ]
        ):
            stored_df = self._batches.read(self._since_snapshot(previous_ids))
            df = self._merge(
                stored_df.unionByName(df.withColumn("batch_id", F.lit(batch_id)))
            )
        self._batches.write(df, batch_id)

    def read(self) -> DataFrame:
        batch_ids = self._since_snapshot(self._batches.numbers())
        stored_df = self._batches.read(batch_ids)
        return (
            self._merge(stored_df) if len(batch_ids) > 1 else stored_df.drop("batch_id")
        )

    def _since_snapshot(self, batch_ids: Sequence[int]) -> list[int]:
        snapshot_id = max(
            (
                batch_id
                for batch_id in batch_ids
                if batch_id % self._snapshot_every == 0
            ),
            default=0,
        )
        return [batch_id for batch_id in batch_ids if batch_id >= snapshot_id]

    def _merge(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._key, self._order).drop("batch_id")
