"""Join a lookup table of unknown size to a DataFrame whose join keys may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import sql

MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ENTRY = 32
_MAX_EXPANSION_FACTOR = 64
_MAX_HOT_KEYS = 2000
_HOT_KEY_SAMPLE_FRACTION = 0.01


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join a stored or cached lookup table that has one row per key. The join is null-safe.

    The lookup table is broadcast if its estimated size is within the limit. Otherwise only its hot-key entries are
    broadcast and rows with those keys are salted; the remaining keys are too rare to cause skew. A streaming DataFrame
    can't be sampled for hot keys, so it falls back to a plain sort-merge join.
    """
    key_struct = F.struct(*map(sql.column, join_keys))
    entries_df = lookup_df.select(
        key_struct.alias("_key"),
        *(sql.column(name) for name in lookup_df.columns if name not in join_keys)
    )
    keyed_df = df.withColumn("_key", key_struct)
    if is_within_size_limit(lookup_df, max_broadcast_bytes):
        return keyed_df.join(F.broadcast(entries_df), "_key", "left").drop("_key")

    if df.isStreaming:
        return keyed_df.join(entries_df.hint("merge"), "_key", "left").drop("_key")

    # Sampling only determines which of the two joins matches a key; every row goes through both.
    key_counts_df = (
        keyed_df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=1).groupBy("_key").count()
    )
    top_keys_df = (
        key_counts_df.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS).select("_key")
    )
    hot_keys_df = df.sparkSession.createDataFrame(
        top_keys_df.toArrow(), top_keys_df.schema
    )
    packed_df = entries_df.selectExpr("_key", "struct(* EXCEPT (_key)) AS _entry")
    hot_entries_df = hot_keys_df.join(
        packed_df.join(F.broadcast(hot_keys_df), "_key", "left_semi"), "_key", "left"
    )
    salted_df = keyed_df.join(
        F.broadcast(
            hot_entries_df.selectExpr("_key", "true AS _hot", "_entry AS _hot_entry")
        ),
        "_key",
        "left",
    )
    salted_df = salted_df.withColumn(
        "_salt", F.when(F.col("_hot"), F.spark_partition_id()).otherwise(-1)
    )
    joined_df = salted_df.join(
        packed_df.withColumn("_salt", F.explode(F.lit([-1]))).hint("merge"),
        ["_key", "_salt"],
        "left",
    )
    result_df = joined_df.withColumn("_entry", F.coalesce("_hot_entry", "_entry"))
    return result_df.select(*map(sql.column, df.columns), "_entry.*")


def broadcast_if_small(
    df: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES // 4
) -> DataFrame:
    """Add a broadcast hint to a stored table if it is within the size limit. Otherwise a join shuffles both sides."""
    return F.broadcast(df) if is_within_size_limit(df, max_broadcast_bytes) else df


def is_within_size_limit(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the estimated size of ``df`` is at most ``max_bytes``.

    No Spark job runs if plan statistics show that its files or cached blocks are far below the limit.
    """
    if (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        * _MAX_EXPANSION_FACTOR
        <= max_bytes
    ):
        return True
    size_bytes = df.agg(
        F.sum(F.octet_length(F.struct("*").cast("string")) + _BYTES_PER_ENTRY)
    ).collect()[0][0]
    return (size_bytes or 0) <= max_bytes
