"""Attribute log for the polling jobs, with one entry recording the outcome of each file."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_attribute_log(
    outcomes: DataFrame,
    output_names: Sequence[str],
    lineage: Mapping[str, Column],
    suffix: str = "_pred_0",
) -> DataFrame:
    """Convert file outcomes to log entries with ``status``, ``num_rows_scored`` and, on success, lineage columns.

    ``attributes`` maps ``<output><suffix>`` to that output's value for the file's first record.
    """
    succeeded = F.isnull("problem")
    log_columns = {
        "status": F.when(succeeded, "success").otherwise("failure"),
        "attributes": F.map_from_arrays(
            F.lit([name + suffix for name in output_names]), "first_outputs"
        ),
        **{name: F.when(succeeded, value) for name, value in lineage.items()},
    }
    return (
        outcomes.withColumns(log_columns)
        .withColumnRenamed("record_count", "num_rows_scored")
        .drop("first_outputs")
    )
