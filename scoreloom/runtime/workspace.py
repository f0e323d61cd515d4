"""Scratch space shared by all executors, and helpers for materializing and caching intermediate results."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreloom.runtime import filesystem

Stage = Callable[..., DataFrame]

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
CHECKPOINT_DIR = "spark.checkpoint.dir"
_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session without one gets a temporary folder."""
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
        if folder:
            return folder.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="scoreloom-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. Paths are grouped by application so they can be expired together."""
    return f"{get_shared_folder(spark)}/scoreloom-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary table in the shared folder and read it back, so the result survives executor loss.

    Downstream DataFrames may still read the table, so it is deleted only when the application exits.
    """
    folder = new_workspace_path(rows.sparkSession, "stage")
    atexit.register(
        _delete_temp_table, *filesystem.resolve_hadoop_path(rows.sparkSession, folder)
    )
    return _write_and_read_back(rows, folder)


def _delete_temp_table(system, location) -> None:
    """Delete a temporary table. If the JVM has already exited, it remains until the application's folder expires."""
    with suppress(Py4JError, ConnectionError):
        system.delete(location, True)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits.

    The function passes its keyword arguments to the Parquet writer as options.
    """
    folder = new_workspace_path(spark, "staging")
    try:
        yield lambda rows, **options: _write_and_read_back(
            rows, f"{folder}/{uuid.uuid4().hex}", **options
        )
    finally:
        fs, hadoop_path = filesystem.resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def _write_and_read_back(rows: DataFrame, folder: str, **options: object) -> DataFrame:
    rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for the duration of the context. Lost partitions are recomputed.

    The cache is populated eagerly so that concurrent actions do not each compute the DataFrame.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def get_target_partition_count(spark: SparkSession) -> int:
    """Return the partition count for repartitioning: one per core, or the shuffle partition setting if larger."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS, "1")),
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it does not require a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)
