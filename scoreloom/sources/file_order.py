"""Row numbering in physical file order, for any file format.

A task knows only a row's position within its own file split. A first pass therefore counts the rows in each split, and
the main pass offsets each split by the number of preceding rows. No data rows are shuffled or copied.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from scoreloom.operators.lookup import join_lookup_table
from scoreloom.runtime.workspace import materialize

OFFSET_COLUMNS = ("path", "split", "shift", "file_rows")
ROWS_PER_CHUNK = 256


def scan_files(
    spark: SparkSession, location: str | Sequence[str], file_format: str, **options: str
) -> DataFrame:
    """Scan one or more files or folders recursively."""
    if not location:
        raise ValueError("the location of the input files is required")
    return spark.read.load(location, file_format, recursiveFileLookup=True, **options)


def list_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``path`` of each file in a scan's file index, including empty files, which produce no rows."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).select(
        F.regexp_replace("value", "^([^/]+):///", "$1:/").alias("path")
    )


def read_whole_files(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Read each file as a row of ``path``, ``file_name`` and ``body``.

    The body is null if the file is not valid UTF-8 or exceeds the ``binaryFile`` size limit.
    """
    scan_df = scan_files(spark, locations, "binaryFile")
    within_size_limit = F.col("length") <= int(
        spark.conf.get("spark.sql.sources.binaryFile.maxLength")
    )
    path = F.col("_metadata.file_path").alias("path")
    contents_df = scan_df.where(within_size_limit).select(
        path, F.try_validate_utf8(F.col("content").cast("string")).alias("body")
    )
    empty_or_oversized_df = (
        list_files(scan_df)
        .join(scan_df.select(path, within_size_limit.alias("fits")), "path", "left")
        .where("fits IS NOT TRUE")
    )
    files_df = contents_df.union(
        empty_or_oversized_df.selectExpr("path", "if(fits IS NULL, '', NULL)")
    )
    return files_df.selectExpr(
        "path", "url_decode(replace(path, '+', '%2B')) AS file_name", "body"
    )


def with_split_positions(
    scan_df: DataFrame, columns: Sequence[Column], count_condition: Column | None = None
) -> DataFrame:
    """Select ``columns`` along with each row's file, split and position.

    Within a split, ``_id`` numbers all rows and ``serial`` numbers those matching ``count_condition`` (default: all).

    Spark would otherwise re-plan the splits on each pass based on the available cores. Round-tripping through the
    JVM RDD pins the partitions, so row numbers are stable across passes and task retries.
    """
    positions_jdf = scan_df.select(
        *columns,
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("file_size"),
        F.monotonically_increasing_id().alias("_id"),
        F.when(
            F.lit(True) if count_condition is None else count_condition,
            F.monotonically_increasing_id(),
        ).alias("serial"),
    )._jdf
    spark = scan_df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            positions_jdf.rdd(), positions_jdf.schema()
        ),
        spark,
    )


def whole_file_window() -> WindowSpec:
    """Return an ordered window spanning all splits of a file, for the output of :func:`compute_split_offsets`."""
    return (
        Window.partitionBy("path")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def compute_split_offsets(positions_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute each split's ``rows`` count, the aggregates, and the ``shift`` from ``serial`` to a file row number."""
    splits_df = positions_df.groupBy("path", "split", "file_size").agg(
        F.count("serial").alias("rows"),
        F.min("serial").alias("first_serial"),
        *aggregates,
    )
    preceding_window = whole_file_window().rowsBetween(Window.unboundedPreceding, -1)
    shift = F.zeroifnull(F.sum("rows").over(preceding_window)) - F.col("first_serial")
    return splits_df.withColumns(
        {"shift": shift, "file_rows": F.sum("rows").over(whole_file_window())}
    )


def with_row_numbers(
    positions_df: DataFrame,
    offsets_df: DataFrame,
    output_column: str,
    keep: str = "false",
) -> DataFrame:
    """Return rows that have a ``serial``, adding a zero-based file row number and any extra ``offsets_df`` columns.

    Whether a file's last row should be included may depend on the whole file. The SQL condition ``keep`` retains
    that row even if it has no ``serial``.
    """
    row_number = F.expr(f"coalesce(serial + shift, if({keep}, file_rows, NULL))")
    numbered_df = join_lookup_table(
        positions_df, materialize(offsets_df), ["path", "split"]
    ).withColumn(output_column, row_number)
    return numbered_df.where(F.isnotnull(output_column)).drop(
        "split", "file_size", "serial", "shift", "file_rows"
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read sorted Spark text output (one or more files per task) as ``line`` and a zero-based global ``pos``."""
    positions_df = with_split_positions(
        scan_files(spark, folder, "text"), [F.col("value").alias("line")]
    )
    partition_id = F.regexp_extract("path", r"/part-(\d+)[^/]*$", 1).cast("bigint")
    preceding_window = Window.orderBy(partition_id, "path", "split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits_df = positions_df.groupBy("path", "split").agg(
        F.count("*").alias("file_rows"), F.min("serial").alias("first")
    )
    offsets_df = splits_df.withColumn(
        "shift",
        F.zeroifnull(F.sum("file_rows").over(preceding_window)) - F.col("first"),
    )
    return with_row_numbers(
        positions_df, offsets_df.select(*OFFSET_COLUMNS), "pos"
    ).select("pos", "line")
