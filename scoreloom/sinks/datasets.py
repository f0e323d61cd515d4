"""Key-based storage for datasets and reports, used to pass data between workflow steps."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.runtime import filesystem
from scoreloom.sinks.folders import CSV, PARQUET

ROWS_PER_CSV_FILE = 100_000
_METADATA_FILE = "_dataset.json"


@dataclass(frozen=True)
class DatasetStore:
    """A folder with one subfolder per dataset, named by its key."""

    spark: SparkSession
    folder: str

    def save(self, df: DataFrame, label: str = "dataset") -> str:
        """Save a DataFrame as Parquet and return its dataset key."""
        key = f"{label}-{uuid.uuid4().hex}"
        PARQUET.write(df, self.path(key))
        return self._describe(key, PARQUET.name, df.schema)

    def save_accepted(
        self, df: DataFrame, error_column: str, label: str = "dataset"
    ) -> tuple[str, DataFrame]:
        """Save rows where ``error_column`` is null in a single pass. Return their dataset key and the rejected rows."""
        name = f"{label}-{uuid.uuid4().hex}"
        PARQUET.write(
            df.withColumn("_accepted", F.isnull(error_column)),
            self.path(name),
            ["_accepted"],
        )
        accepted_key = f"{name}/_accepted=true"
        rejected_key = f"{name}/_accepted=false"
        for partition in (accepted_key, rejected_key):
            filesystem.make_folder(self.spark, self.path(partition))
        rejected_df = PARQUET.read(self.spark, self.path(rejected_key), df.schema)
        return (
            self._describe(accepted_key, PARQUET.name, df.drop(error_column).schema),
            rejected_df,
        )

    def stage_csv(self, df: DataFrame, label: str = "dataset") -> str | None:
        """Save a DataFrame as UTF-8 CSV files with headers and return its dataset key.

        If the DataFrame is empty, write nothing and return None. Nulls are written as empty fields, so empty strings
        are read back as null. All other values round-trip unchanged.
        """
        if df.isEmpty():
            return None
        key = f"{label}-{uuid.uuid4().hex}"
        # Quote single-column output so that a null does not become a blank line, which readers skip.
        quote_options = {"quoteAll": True} if len(df.columns) == 1 else {}
        CSV.write(
            df, self.path(key), maxRecordsPerFile=ROWS_PER_CSV_FILE, **quote_options
        )
        return self._describe(key, CSV.name, df.schema)

    def load(self, key: str) -> DataFrame:
        """Load a dataset using the schema it was saved with."""
        metadata = json.loads(
            filesystem.read_text(self.spark, f"{self.path(key)}/{_METADATA_FILE}")
        )
        schema = StructType.fromJson(metadata["schema"])
        if metadata["format"] == CSV.name:
            return CSV.read(self.spark, self.path(key), schema, multiLine=True)
        return PARQUET.read(self.spark, self.path(key), schema)

    def path(self, key: str) -> str:
        if not key:
            raise ValueError("a dataset key is required")
        return f"{self.folder}/{key}"

    def _describe(self, key: str, format_name: str, schema: StructType) -> str:
        metadata = json.dumps({"format": format_name, "schema": schema.jsonValue()})
        filesystem.write_text(
            self.spark, f"{self.path(key)}/{_METADATA_FILE}", metadata
        )
        return key
