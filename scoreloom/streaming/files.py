"""Streaming jobs over whole files, each of which succeeds or fails as a unit.

The input is a streaming DataFrame with ``file_id``, ``layout`` and ``body``, or a landing folder. Source files are
never moved or deleted: the checkpoint under ``output`` tracks processed files, so each is scored exactly once across
polls and restarts. A file too large for a single column value is scored normally, but is archived or quarantined by
name only, without a copy of its body.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreloom.functions import delimited, sql
from scoreloom.models.model import Model
from scoreloom.operators.plugins import BatchPlugin, Plugin, RowPlugin
from scoreloom.operators.records import (
    validate_file_listing,
    compute_file_outcomes,
    parse_records,
    select_prediction_records,
    build_routing_manifest,
    score_records,
    filter_successful_records,
    with_file_failure,
)
from scoreloom.operators.scoring import lineage_columns
from scoreloom.runtime.threads import run_concurrently
from scoreloom.runtime.workspace import cached
from scoreloom.sinks.folders import CSV, Format, NumberedFolders
from scoreloom.sinks.named_files import write_named_files
from scoreloom.sources.file_order import ROWS_PER_CHUNK, read_whole_files
from scoreloom.sources.text_files import FileBodies, Folder, TextFiles
from scoreloom.streaming.attributes import build_attribute_log
from scoreloom.streaming.runner import DEFAULT_POLL_SECONDS, start, start_folder_stream

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _ScoredBatch:
    """A micro-batch of files, scored records and per-file outcomes, with a write method for each sink."""

    batch_id: int
    output: str
    files: DataFrame
    records: DataFrame
    outcomes: DataFrame

    def _write(
        self, subfolder: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        NumberedFolders(df.sparkSession, f"{self.output}/{subfolder}").write(
            df, self.batch_id, partition_by
        )

    def write_predictions(self, model: Model, writer: Format) -> None:
        sink = NumberedFolders(
            self.files.sparkSession, f"{self.output}/success", writer
        )
        sink.write(
            select_prediction_records(self.records, self.outcomes, model), self.batch_id
        )

    def write_routes(self, model: Model, writer: Format) -> None:
        self._write(
            "routes", build_routing_manifest(self.outcomes, model, writer.mime_type)
        )

    def keep_bodies(self) -> None:
        route = F.when(F.isnull("failure"), "original").otherwise("failure")
        self._write(
            "files",
            with_file_failure(self.files, self.outcomes).withColumn("route", route),
            ["route"],
        )

    def quarantine(self) -> None:
        self._write(
            "quarantine",
            with_file_failure(self.files, self.outcomes).where("failure IS NOT NULL"),
        )

    def log_attributes(
        self,
        output_names: Sequence[str],
        lineage: Mapping[str, Column],
        suffix: str = "_pred_0",
    ) -> None:
        self._write(
            "attributes",
            build_attribute_log(self.outcomes, output_names, lineage, suffix),
        )

    def write_score_files(self, columns: Sequence[str]) -> None:
        """Write one CSV per successful input file. An input with no records produces a header-only file.

        Lines are formatted and concatenated into chunks in parallel, so the task writing a file only appends chunks.
        """
        lines_df = filter_successful_records(self.records, self.outcomes).select(
            "file_id",
            F.expr(f"record_no DIV {ROWS_PER_CHUNK} AS position"),
            "record_no",
            F.to_csv(F.struct(*map(sql.column, columns)), {"escape": '"'}).alias(
                "line"
            ),
        )
        file_name = F.concat(
            F.lit("scores-"), F.col("file_id").cast("string"), F.lit(".csv")
        ).alias("name")
        content = F.expr(
            r"array_join(sort_array(collect_list((record_no, line))).line, '\n') || '\n' AS content"
        )
        empty_files_df = self.outcomes.where(
            "problem IS NULL AND record_count = 0"
        ).select(file_name, F.lit(0), F.lit(""))
        chunks_df = (
            lines_df.groupBy(file_name, "position").agg(content).union(empty_files_df)
        )
        write_named_files(
            chunks_df,
            f"{self.output}/scores",
            f"{delimited.format_header_line(columns)}\n".encode(),
        )

    def warn_of_ignored_headers(self) -> None:
        ignored_headers_df = self.records.where(
            "record_no = 0 AND has_header AND binding = 'position'"
        )
        count, example_id = ignored_headers_df.agg(
            F.count("*"), F.min("file_id")
        ).collect()[0]
        if count:
            _log.warning(
                "%d files, such as %s, have a header that isn't the inputs: bound by position",
                count,
                example_id,
            )


@dataclass(frozen=True)
class _FileScoring:
    """A file scoring job, defined by the scorer and the writers to run on each micro-batch."""

    scorer: Model | Plugin
    output: str
    writes: Sequence[Callable[[_ScoredBatch], None]]
    reconcile: bool = False
    first_line_only: bool = False

    def start(
        self, files: DataFrame | str, layout: Column | str, poll_seconds: float | None
    ) -> StreamingQuery:
        """Start the query. Files from a folder use ``layout`` and are read in splits, so they can be any size."""

        def process_table_batch(files_df: DataFrame, batch_id: int) -> None:
            self._score(
                FileBodies(files_df, first_line_only=self.first_line_only),
                files_df,
                batch_id,
            )

        def process_folder_batch(
            spark: SparkSession, paths: list[str], batch_id: int
        ) -> None:
            file_id = F.sha2("path", 256)
            source = Folder(
                spark,
                paths,
                layout,
                skip_empty=True,
                file_id=file_id,
                first_line_only=self.first_line_only,
            )
            columns = [
                file_id.alias("file_id"),
                "file_name",
                F.lit(layout).alias("layout"),
                "body",
            ]
            self._score(
                source, read_whole_files(spark, paths).select(*columns), batch_id
            )

        if isinstance(files, str):
            return start_folder_stream(
                files, self.output, process_folder_batch, poll_seconds
            )
        return start(files, self.output, process_table_batch, poll_seconds)

    def _score(self, source: TextFiles, files_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_records(
            source, [field.name for field in self.scorer.inputs], self.reconcile
        )
        scored_df = score_records(parsed_df, self.scorer)
        listing_df = validate_file_listing(source)
        with cached(scored_df), cached(
            compute_file_outcomes(listing_df, scored_df, self.scorer.output_names)
        ) as outcomes_df:
            batch = _ScoredBatch(
                batch_id, self.output, files_df, scored_df, outcomes_df
            )
            run_concurrently(
                files_df.sparkSession, [partial(write, batch) for write in self.writes]
            )


def _filter_by_layout(files: DataFrame | str, *layouts: str) -> DataFrame | str:
    return (
        files if isinstance(files, str) else files.where(F.col("layout").isin(*layouts))
    )


def route_record_files(
    files: DataFrame | str,
    model: Model,
    output: str,
    layout: Column | str = "csv",
    writer: Format = CSV,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Score files using their declared layout and route each to ``success`` and ``original``, or to ``failure``.

    Under ``output``, predictions are written to ``success``, unchanged bodies to ``files`` (partitioned by route), and
    the manifest to ``routes``. ``layout`` applies only to folder input.
    """
    writers = [
        lambda batch: batch.write_predictions(model, writer),
        lambda batch: batch.write_routes(model, writer),
        _ScoredBatch.keep_bodies,
    ]
    return _FileScoring(model, output, writers).start(files, layout, poll_seconds)


def score_polled_files(
    files: DataFrame | str,
    model: Model,
    output: str,
    poll_seconds: float | None = DEFAULT_POLL_SECONDS,
) -> StreamingQuery:
    """Score CSV files with or without a header.

    Columns are bound by name only if the header lists exactly the model's inputs; any other header logs a warning and
    falls back to binding by position. Under ``output``, each file produces ``scores/scores-<file_id>.csv`` and a log
    entry in ``attributes``. Failed files are written to ``quarantine``.
    """
    writers = [
        lambda batch: batch.write_score_files(
            ["file_id", "record_no", "binding", *model.output_names]
        ),
        lambda batch: batch.log_attributes(model.output_names, lineage_columns(model)),
        _ScoredBatch.quarantine,
        _ScoredBatch.warn_of_ignored_headers,
    ]
    job = _FileScoring(model, output, writers, reconcile=True)
    return job.start(_filter_by_layout(files, "csv", "csv_bare"), "csv", poll_seconds)


def score_polled_files_with_plugin(
    files: DataFrame | str,
    plugin: BatchPlugin,
    output: str,
    poll_seconds: float | None = DEFAULT_POLL_SECONDS,
) -> StreamingQuery:
    """Score CSV files with headers using a batch plugin, writing to the same sinks as :func:`score_polled_files`."""
    writers = [
        lambda batch: batch.write_score_files(
            ["file_id", "record_no", *plugin.output_names]
        ),
        lambda batch: batch.log_attributes(plugin.output_names, {}),
        _ScoredBatch.quarantine,
    ]
    return _FileScoring(plugin, output, writers).start(
        _filter_by_layout(files, "csv"), "csv", poll_seconds
    )


def score_first_rows(
    files: DataFrame | str,
    plugin: RowPlugin,
    output: str,
    poll_seconds: float | None = DEFAULT_POLL_SECONDS,
) -> StreamingQuery:
    """Score only the first non-empty line of each headerless file using a row plugin.

    Each score file contains a header of labels and one data row. Log attributes are named ``<label>_pred``.
    """
    writers = [
        lambda batch: batch.write_score_files(plugin.output_names),
        lambda batch: batch.log_attributes(plugin.output_names, {}, "_pred"),
        _ScoredBatch.quarantine,
    ]
    job = _FileScoring(plugin, output, writers, first_line_only=True)
    return job.start(_filter_by_layout(files, "csv_bare"), "csv_bare", poll_seconds)
