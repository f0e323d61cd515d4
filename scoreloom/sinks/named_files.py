"""Distributed writer for many files with custom names.

Spark's built-in writers can only create a folder per name, and they commit those folders serially in a single process.
Here each task writes and names its own files, through Arrow's file systems (local, HDFS, S3, GCS, Azure).
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.runtime import filesystem
from scoreloom.runtime.workspace import get_target_partition_count

_BUFFER_BYTES = 1 << 16


def write_named_files(chunks_df: DataFrame, folder: str, header: bytes = b"") -> None:
    """Write one file per ``name``, containing the header followed by its ``content`` chunks ordered by ``position``.

    Each file is renamed into place once complete, so retries replace their own output and never expose partial files.
    """
    spark = chunks_df.sparkSession
    uri = filesystem.make_folder(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_path(uri)
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        file_count = 0
        for name, group in groupby(rows, itemgetter(0)):
            write_file_atomically(
                fs, root, name, chain([header], map(itemgetter(1), group))
            )
            file_count += 1
        yield pa.record_batch({"files": [file_count]})

    sorted_df = chunks_df.repartition(
        get_target_partition_count(spark), "name"
    ).sortWithinPartitions("name", "position")
    encoded_df = sorted_df.select(F.url_encode("name"), F.col("content").cast("binary"))
    # The files are written as a side effect, so use the noop sink to trigger the job and discard its result.
    encoded_df.mapInArrow(write_files, "files BIGINT").write.format("noop").mode(
        "append"
    ).save()


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Spark-style URI."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def write_file_atomically(
    fs: FileSystem, root: str, name: str, contents: Iterable[bytes]
) -> None:
    """Write to a hidden temporary file, then rename it to ``name`` once complete."""
    temp_path = f"{root}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        stream.writelines(contents)
    fs.move(temp_path, f"{root}/{name}")
