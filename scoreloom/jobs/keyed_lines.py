"""Batch scoring jobs for delimited lines containing a key followed by model inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import sql
from scoreloom.models.model import Model
from scoreloom.operators.lines import is_scored, get_rejected_lines, score_keyed_lines
from scoreloom.operators.merging import latest_per_key, update_matches
from scoreloom.runtime.threads import run_concurrently
from scoreloom.runtime.workspace import cached
from scoreloom.sinks.folders import PARQUET, NumberedFolders
from scoreloom.sinks.tables import VersionedTable


def _drop_scored_raw_text(
    lines_df: DataFrame, model: Model, separator: str
) -> DataFrame:
    """Score the lines and null out ``raw_line`` on success, since only rejected lines need it downstream."""
    scored_df = score_keyed_lines(lines_df, model, separator=separator)
    return scored_df.withColumn("raw_line", F.when(~is_scored(), F.col("raw_line")))


def score_lines(
    lines_df: DataFrame, model: Model, output: str, separator: str = ","
) -> DataFrame:
    """Score the ``raw_line`` column in a single pass and return the written rows.

    Scored rows go to the ``route=scored`` partition under ``output``. Rejected lines go to ``route=quarantine`` with
    their raw text and rejection reason.
    """
    route = F.when(is_scored(), "scored").otherwise("quarantine")
    routed_df = _drop_scored_raw_text(lines_df, model, separator).withColumn(
        "route", route
    )
    PARQUET.write(routed_df, output, partition_by=["route"])
    return PARQUET.read(lines_df.sparkSession, output, routed_df.schema)


def merge_revised_predictions(
    table: VersionedTable,
    key: str,
    lines_df: DataFrame,
    order: Sequence[str],
    model: Model,
    quarantine_path: str,
    separator: str = ",",
) -> None:
    """Rescore revised rows and merge the new predictions into the table. Unmatched keys are not inserted.

    A line matches a row when its key exactly equals the row's key cast to a string. For each key, the latest scored
    line by ``order`` updates every column that it shares with the table.
    """
    spark = lines_df.sparkSession
    target_df = table.read()
    with cached(_drop_scored_raw_text(lines_df, model, separator)) as scored_df:
        typed_key = F.col("row_key").try_cast(target_df.schema[key].dataType)
        update_cols = [
            name
            for name in target_df.columns
            if name in scored_df.columns and name != key
        ]
        revisions_df = scored_df.where(
            is_scored() & (typed_key.cast("string") == F.col("row_key"))
        ).select(
            typed_key.alias(key),
            *map(sql.column, dict.fromkeys([*order, *update_cols]))
        )
        latest_df = latest_per_key(revisions_df, [key], order).select(
            *map(sql.column, [key, *update_cols])
        )
        quarantine_sink = NumberedFolders(spark, quarantine_path, label="version")
        version = table.next_version()
        writes = [
            lambda: quarantine_sink.write(
                get_rejected_lines(scored_df, model), version
            ),
            lambda: table.commit(update_matches(target_df, latest_df, key)),
        ]
        run_concurrently(spark, writes)
