"""Batch and streaming readers for Parquet tables, and streaming readers for folders of files."""

import json
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.runtime import filesystem

_ROW_GROUP_BYTES = 128 << 20
# Approximate input limit per core per micro-batch, so a backlog is processed in bounded batches.
_BATCH_BYTES_PER_CORE = 256 << 20


def repartition_if_small(scan_df: DataFrame, location: str) -> DataFrame:
    """Repartition a Parquet scan for expensive per-row work if the table may be too small to use every core.

    Parquet splits only at row group boundaries. A table with at least one file or full row group per core is
    returned unchanged.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    file_count, total_bytes = filesystem.get_file_count_and_size(
        scan_df.sparkSession, location
    )
    if file_count >= num_cores or total_bytes >= num_cores * _ROW_GROUP_BYTES:
        return scan_df
    return (
        scan_df.withColumn("_row", F.col("_metadata.row_index"))
        .repartition(num_cores, "_row")
        .drop("_row")
    )


def _read_stream(
    spark: SparkSession, location: str, file_format: str, schema: str
) -> DataFrame:
    if not location:
        raise ValueError("the location of the input is required")
    # The file source requires a folder or a glob, so convert the location to a glob to support single files too.
    parent, _, name = location.rstrip("/").rpartition("/")
    pattern = (
        location if re.search(r"[*?\[{,]", name) else f"{parent or '.'}/{{{name}}}"
    )
    max_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return spark.readStream.option("maxBytesPerTrigger", max_bytes).load(
        pattern, file_format, schema
    )


def stream_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Stream the rows of a Parquet table, including files added later."""
    return _read_stream(spark, location, "parquet", schema)


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of text files arriving in a folder as ``raw_line``, with the file path as ``msg_id``."""
    lines_df = _read_stream(spark, folder, "text", "value STRING")
    return lines_df.select(
        F.col("_metadata.file_path").alias("msg_id"), F.col("value").alias("raw_line")
    )


def stream_file_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream that triggers a micro-batch when files arrive in a folder.

    File contents are not read; use :func:`list_batch_files` to get the files in a batch.
    """
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    return _read_stream(spark, folder, "binaryFile", schema).select("path")


def list_batch_files(spark: SparkSession, checkpoint: str, batch_id: int) -> list[str]:
    """Return the glob-escaped paths of the files in one micro-batch of :func:`stream_file_arrivals`.

    Paths come from the file source log in the checkpoint, so a replay returns the same files. Zero-byte files are
    included, even though the source produces no rows for them.
    """
    offset = json.loads(
        filesystem.read_text(spark, f"{checkpoint}/offsets/{batch_id}").splitlines()[-1]
    )["logOffset"]
    source_log_df = spark.read.json(
        f"{checkpoint}/sources/0/{{{offset},{offset}.compact}}",
        "path STRING, batchId BIGINT",
    )
    uris = source_log_df.where(F.col("batchId") == offset).select("path").collect()
    return [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri)) for (uri,) in uris]
