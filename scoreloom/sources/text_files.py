"""Read text files as numbered lines, from a folder or from a table with one row per file."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions import delimited
from scoreloom.runtime.workspace import materialize, get_target_partition_count
from scoreloom.sources.file_order import (
    OFFSET_COLUMNS,
    ROWS_PER_CHUNK,
    list_files,
    with_split_positions,
    scan_files,
    compute_split_offsets,
    whole_file_window,
    with_row_numbers,
)

FileMetadataTransform = Callable[[DataFrame], DataFrame]


class TextFiles(ABC):
    """A set of text files with LF or CRLF line endings."""

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return ``file_id``, ``layout`` and ``readable`` for each file, including empty files."""

    @abstractmethod
    def lines(
        self, add_metadata: FileMetadataTransform = lambda files: files
    ) -> DataFrame:
        """Return ``file_id``, ``layout``, zero-based ``line_no`` and ``line`` for each line of the readable files.

        ``add_metadata`` may add columns to a file-level DataFrame containing ``layout`` and ``first_line``. The added
        columns are computed per file and propagated to each of its lines.
        """


class FileBodies(TextFiles):
    """Files stored in a table with ``file_id``, ``layout`` and ``body``, which is null for an unreadable file."""

    def __init__(
        self, files: DataFrame, skip_empty: bool = True, first_line_only: bool = False
    ) -> None:
        self._files = files
        self._lines = F.expr(delimited.split_lines("body"))
        if skip_empty:
            self._lines = F.array_remove(self._lines, "")
        if first_line_only:
            self._lines = F.slice(self._lines, 1, 1)

    def listing(self) -> DataFrame:
        return self._files.selectExpr(
            "file_id", "layout", "body IS NOT NULL AS readable"
        )

    def lines(
        self, add_metadata: FileMetadataTransform = lambda files: files
    ) -> DataFrame:
        """Explode files into lines, repartitioned by chunk so that a large file is parsed and scored in parallel."""
        split_df = self._files.select("file_id", "layout", self._lines.alias("_lines"))
        enriched_df = add_metadata(
            split_df.withColumn("first_line", F.get("_lines", 0))
        )
        lines_df = enriched_df.selectExpr(
            "* EXCEPT (_lines, first_line)",
            "posexplode_outer(_lines) AS (line_no, line)",
        )
        return (
            lines_df.where("line_no >= 0")
            .withColumn("line_no", F.col("line_no").cast("bigint"))
            .repartition(
                get_target_partition_count(lines_df.sparkSession),
                "file_id",
                F.expr(f"line_no DIV {ROWS_PER_CHUNK}"),
            )
        )


class Folder(TextFiles):
    """Text files in a folder. Large files are read in parallel splits, and their lines are not shuffled.

    ``file_id`` and ``layout`` may be expressions over ``path``. A UTF-8 file with invalid bytes is marked unreadable,
    and a byte order mark (BOM) is excluded from the text.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | Sequence[str],
        layout: Column | str = "csv",
        encoding: str = "UTF-8",
        skip_empty: bool = False,
        file_id: Column | None = None,
        first_line_only: bool = False,
    ) -> None:
        self._wanted = "line_no = 0" if first_line_only else "true"
        self._scan = scan_files(spark, location, "text", lineSep="\n")
        self._identity = {
            "file_id": F.col("path") if file_id is None else file_id,
            "layout": F.lit(layout),
        }
        decoded = (
            F.try_validate_utf8("value")
            if encoding == "UTF-8"
            else F.decode(F.expr("binary(value)"), encoding)
        )
        count_condition = ~F.col("value").isin("", "\r") if skip_empty else None
        columns = [decoded.alias("text"), F.octet_length("value").alias("bytes")]
        self._located = with_split_positions(self._scan, columns, count_condition)
        split_aggregations = [
            "min_by(struct(text, _id), serial) AS first",
            "max(_id) AS last_id",
            "bool_and(text IS NOT NULL) AS readable",
            "sum(bytes + 1) AS bytes",
        ]
        self._splits = materialize(
            compute_split_offsets(self._located, *map(F.expr, split_aggregations))
        )

    def listing(self) -> DataFrame:
        unreadable_df = (
            self._splits.where("NOT readable").select("path", "readable").distinct()
        )
        return (
            list_files(self._scan)
            .join(unreadable_df, "path", "left")
            .fillna(True)
            .withColumns(self._identity)
        )

    def lines(
        self, add_metadata: FileMetadataTransform = lambda files: files
    ) -> DataFrame:
        # The sum counts one LF per line, so without a trailing LF it is file size + 1, or - 2 with a 3-byte BOM.
        is_unterminated = (
            F.sum("bytes").over(whole_file_window()) - F.col("file_size")
        ).isin(1, -2)
        file_columns = {
            "readable": F.bool_and("readable").over(whole_file_window()),
            "first": F.first("first", ignorenulls=True).over(whole_file_window()),
            "open_id": F.when(
                is_unterminated, F.last("last_id").over(whole_file_window())
            ),
        }
        readable_splits_df = (
            self._splits.withColumns(file_columns)
            .where("readable")
            .withColumns(self._identity)
        )
        metadata_df = readable_splits_df.select(
            *OFFSET_COLUMNS,
            *self._identity,
            "open_id",
            _strip_line_ending("first.text", "first._id").alias("first_line"),
        )
        numbered_df = with_row_numbers(
            self._located,
            add_metadata(metadata_df).drop("first_line"),
            "line_no",
            keep="_id = open_id",
        )
        lines_df = numbered_df.where(self._wanted).withColumn(
            "line", _strip_line_ending("text", "_id")
        )
        return lines_df.drop("path", "text", "bytes", "_id", "open_id")


def _strip_line_ending(text_column: str, line_id_column: str) -> Column:
    """Strip the CR of a CRLF line ending. A trailing CR on a final line with no LF is kept as content."""
    ends_with_crlf = (
        f"endswith({text_column}, '\\r') AND NOT {line_id_column} <=> open_id"
    )
    return F.expr(
        f"if({ends_with_crlf}, left({text_column}, length({text_column}) - 1), {text_column})"
    )
