"""File sinks that never overwrite or delete data. Writing to a completed folder either fails or is skipped."""

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.runtime import filesystem

_SUCCESS_MARKER = "_SUCCESS"
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Format:
    """A file format and the read/write options needed to round-trip data unchanged."""

    name: str
    mime_type: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write(
        self,
        df: DataFrame,
        folder: str,
        partition_by: Sequence[str] = (),
        **options: object,
    ) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.save(
            folder,
            self.name,
            partitionBy=list(partition_by) or None,
            **{**self.options, **options},
        )

    def read(
        self,
        spark: SparkSession,
        paths: str | list[str],
        schema: StructType | str | None = None,
        **options: object,
    ) -> DataFrame:
        return spark.read.load(paths, self.name, schema, **{**self.options, **options})


PARQUET = Format("parquet", "application/vnd.apache.parquet")
ORC = Format("orc", "application/octet-stream")
JSON = Format("json", "application/json", _MICROSECOND_TIMESTAMP_OPTIONS)
XML = Format(
    "xml", "application/xml", {"rowTag": "record", **_MICROSECOND_TIMESTAMP_OPTIONS}
)
TEXT = Format("text", "text/plain")
CSV = Format(
    "csv",
    "text/csv",
    {
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **_MICROSECOND_TIMESTAMP_OPTIONS,
    },
)


@dataclass(frozen=True)
class NumberedFolders:
    """A sink with one write-once folder per micro-batch or table version. Only committed folders are read."""

    spark: SparkSession
    folder: str
    file_format: Format = PARQUET
    label: str = "batch_id"

    def write(
        self, df: DataFrame, number: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a folder unless it is already committed. Earlier partial output is moved to a hidden folder."""
        path = self._path(number)
        if filesystem.exists(self.spark, path):
            if filesystem.exists(self.spark, f"{path}/{_SUCCESS_MARKER}"):
                return
            filesystem.rename(
                self.spark, path, f"{self.folder}/_interrupted-{uuid.uuid4().hex}"
            )
        self.file_format.write(df, path, partition_by)

    def numbers(self) -> list[int]:
        markers = filesystem.glob_paths(
            self.spark, f"{self._path('*')}/{_SUCCESS_MARKER}"
        )
        return sorted(
            int(re.search(rf"=(-?\d+)/{_SUCCESS_MARKER}$", marker)[1])
            for marker in markers
        )

    def read(
        self,
        numbers: Sequence[int] | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the given folders (all committed ones by default), with the folder number as a partition column."""
        numbers = self.numbers() if numbers is None else numbers
        if not numbers:
            raise FileNotFoundError(f"nothing has been written to {self.folder} yet")
        return self.file_format.read(
            self.spark, [*map(self._path, numbers)], schema, basePath=self.folder
        )

    def _path(self, number: int | str) -> str:
        return f"{self.folder}/{self.label}={number}"


FILE_ORDER = ("_part", "_row")


def write_in_order(sorted_df: DataFrame, folder: str) -> None:
    """Write sorted rows as one Parquet file per partition, preserving their order without storing a sort key."""
    PARQUET.write(sorted_df, folder, maxRecordsPerFile=0)


def read_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_in_order`, adding the ``FILE_ORDER`` columns needed to restore its row order."""
    partition_id = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast(
        "bigint"
    )
    return PARQUET.read(spark, folder).withColumns(
        dict(zip(FILE_ORDER, (partition_id, F.col("_metadata.row_index"))))
    )
