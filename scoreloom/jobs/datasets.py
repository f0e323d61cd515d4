"""Import data into the dataset store and split it for training."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame

from scoreloom.operators.splitting import assign_split
from scoreloom.runtime.threads import run_concurrently
from scoreloom.sinks.datasets import DatasetStore
from scoreloom.sinks.folders import PARQUET, Format
from scoreloom.sources.csv_files import parse_text_records
from scoreloom.sources.file_order import scan_files
from scoreloom.sources.text_files import Folder


def import_csv(
    store: DatasetStore,
    path: str,
    columns: Sequence[str],
    quarantine_path: str,
    encoding: str = "ISO-8859-1",
    separator: str = ",",
    field_length: int | None = None,
    file_id: Column | None = None,
) -> str:
    """Import the CSV files at ``path`` as one dataset of string columns and return its key.

    Each file's first line is skipped as a header. Records retain their ``file_id`` (the path by default) and
    ``line_no``. Non-empty lines with the wrong field count are written to ``quarantine_path``. Values are truncated
    only if ``field_length`` is set.
    """
    files = Folder(store.spark, path, encoding=encoding, file_id=file_id)
    key, rejected_df = store.save_accepted(
        parse_text_records(files, columns, separator, max_length=field_length),
        "_malformed",
    )
    PARQUET.write(
        rejected_df.select("file_id", "line_no", "_malformed.*"), quarantine_path
    )
    return key


def import_files(store: DatasetStore, path: str, file_format: Format = PARQUET) -> str:
    """Import files with an embedded schema from any file system or object store, and return the dataset key."""
    return store.save(
        scan_files(store.spark, path, file_format.name, **file_format.options)
    )


@dataclass(frozen=True)
class SplitPercentages:
    """Percentages of rows in the ``estimation`` (training) and ``validation`` splits. The rest is the ``holdout``."""

    estimation: float = 80
    validation: float = 1
    seed: int = 1

    @property
    def percentages(self) -> dict[str, float]:
        holdout = 100 - (self.estimation + self.validation)
        return {
            "estimation": self.estimation,
            "validation": self.validation,
            "holdout": holdout,
        }

    def part(self, keys: Sequence[str]) -> Column:
        return assign_split(keys, self.percentages, self.seed)


def split_dataset(
    store: DatasetStore,
    df: DataFrame,
    keys: Sequence[str],
    splits: SplitPercentages = SplitPercentages(),
) -> dict[str, str]:
    """Save the three splits as separate datasets and return their dataset keys by name. ``keys`` identify a row."""
    write_tasks = [
        partial(store.save, df.where(splits.part(keys) == name), name)
        for name in splits.percentages
    ]
    return dict(zip(splits.percentages, run_concurrently(store.spark, write_tasks)))
