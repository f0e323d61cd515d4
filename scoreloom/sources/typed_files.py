"""Read Parquet, ORC and XML files with per-file schemas, so that a corrupt file does not affect the others.

Spark's readers require one schema for all files and fail on the first corrupt file. This module uses two passes over
Arrow file systems instead: one reads each file's footer, and the next reads row groups or stripes in separate tasks.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import orc, parquet
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from scoreloom.models.model import Input
from scoreloom.runtime.workspace import get_target_partition_count
from scoreloom.sinks.named_files import resolve_arrow_path

_BATCH_ROWS = 10_000
_VALUE_TYPE = pa.struct({"number": pa.float64(), "text": pa.string()})
_CORRUPT_FILE_ERRORS = (pa.ArrowException, OSError, ValueError, ElementTree.ParseError)


def read_typed_records(
    files: DataFrame, inputs: Sequence[Input], row_tag: str = "record"
) -> DataFrame:
    """Read files listed by ``path`` and ``format`` into rows of ``path``, ``record_no``, ``problem`` and input values.

    Column ``value_<i>`` holds the i-th input, ready for binding. Column names must match exactly; for duplicate names,
    the last column is used. ``problem`` is ``absent_column`` if the file's schema lacks an input, but an absent or
    empty XML element is just a missing value. A file that cannot be fully read yields a row marked ``unreadable``.
    """
    value_fields = {
        f"value_{index}": _VALUE_TYPE if field.is_number else pa.string()
        for index, field in enumerate(inputs)
    }
    schema = pa.schema(
        {
            "path": pa.string(),
            "record_no": pa.int64(),
            "problem": pa.string(),
            **value_fields,
        }
    )

    def read_split(split: dict) -> Iterator[pa.RecordBatch]:
        record_no = split["first_record"]
        with _open_input_file(split["path"]) as file:
            try:
                for batch in _batches(
                    file,
                    split["format"],
                    split["group"],
                    [field.name for field in inputs],
                    row_tag,
                ):
                    batch.validate(full=True)
                    errors, columns = _extract_input_values(batch, inputs)
                    key_columns = [
                        pa.repeat(split["path"], len(batch)),
                        np.arange(record_no, record_no + len(batch)),
                    ]
                    yield pa.record_batch(
                        [*key_columns, errors, *columns], schema=schema
                    )
                    record_no += len(batch)
            except _CORRUPT_FILE_ERRORS:
                yield pa.RecordBatch.from_pylist(
                    [{**split, "record_no": -1, "problem": "unreadable"}], schema
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _coalesce_batches(
            batch
            for splits in batches
            for split in splits.to_pylist()
            for batch in read_split(split)
        )

    num_partitions = get_target_partition_count(files.sparkSession)
    splits_df = files.select("path", "format").repartition(num_partitions, "path")
    splits_df = splits_df.mapInArrow(
        _plan_file_splits,
        "path STRING, format STRING, group BIGINT, first_record BIGINT",
    )
    return splits_df.repartition(num_partitions, "path", "group").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_arrow_path(uri)
    return filesystem.open_input_file(path)


def _plan_file_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plan one split per row group or stripe. Other files get one split with a null group; zero-byte files get none."""
    for batch in batches:
        splits = [
            {**file_info, "group": group, "first_record": first_record}
            for file_info in batch.to_pylist()
            for group, first_record in _list_row_groups(
                file_info["path"], file_info["format"]
            )
        ]
        schema = pa.schema(
            [*batch.schema, ("group", pa.int64()), ("first_record", pa.int64())]
        )
        yield pa.RecordBatch.from_pylist(splits, schema)


def _list_row_groups(uri: str, file_format: str) -> list[tuple[int | None, int]]:
    with _open_input_file(uri) as file:
        if not file.size():
            return []
        try:
            if file_format == "parquet":
                footer = parquet.read_metadata(file)
                row_counts = [
                    footer.row_group(group).num_rows
                    for group in range(footer.num_row_groups)
                ]
            elif file_format == "orc":
                orc_file = orc.ORCFile(file)
                row_counts = [
                    len(orc_file.read_stripe(group, orc_file.schema.names[:1]))
                    for group in range(orc_file.nstripes)
                ]
            else:
                return [(None, 0)]
        except _CORRUPT_FILE_ERRORS:
            return [(None, 0)]
    return list(enumerate(np.cumsum([0, *row_counts])[:-1].tolist()))


def _batches(
    file: pa.NativeFile,
    file_format: str,
    group: int | None,
    column_names: Sequence[str],
    row_tag: str,
) -> Iterable[pa.RecordBatch]:
    if file_format == "xml":
        schema = pa.schema(dict.fromkeys(column_names, pa.string()))
        return (
            pa.RecordBatch.from_pylist(rows, schema)
            for rows in batched(_iter_xml_records(file, row_tag), _BATCH_ROWS)
        )
    if group is None:
        raise ValueError("the format is unknown or the footer is damaged")
    if file_format == "orc":
        return [orc.ORCFile(file).read_stripe(group)]
    return parquet.ParquetFile(file).iter_batches(
        _BATCH_ROWS, [group], use_threads=False
    )


def _iter_xml_records(file: pa.NativeFile, row_tag: str) -> Iterator[dict[str, str]]:
    """Yield each ``row_tag`` child of the root as a record, removing elements from the tree as they are read."""
    events = ElementTree.iterparse(
        file, ("start", "end"), ElementTree.XMLParser(encoding="utf-8")
    )
    (_, root), depth = next(events), 0
    for event, element in events:
        depth += 1 if event == "start" else -1
        if event == "end" and depth == 0:
            if element.tag == row_tag:
                yield {field.tag: "".join(field.itertext()) for field in element}
            root.clear()


def _extract_input_values(
    batch: pa.RecordBatch, inputs: Sequence[Input]
) -> tuple[pa.Array, list[pa.Array]]:
    """Return per-record error codes and per-input values. Numbers stay numeric if they cast losslessly to double."""
    source_columns = dict(zip(batch.schema.names, batch.columns))
    value_columns = []
    errors = pa.nulls(len(batch), pa.string())
    for field in inputs:
        column = source_columns.get(field.name, pa.nulls(len(batch)))
        column = (
            column.dictionary_decode()
            if pa.types.is_dictionary(column.type)
            else column
        )
        number = pa.nulls(len(batch), pa.float64())
        text = pa.nulls(len(batch), pa.string())
        if field.name not in source_columns:
            errors = pa.repeat("absent_column", len(batch))
        elif pa.types.is_nested(column.type) or "binary" in str(column.type):
            errors = pc.coalesce(
                errors, pc.if_else(column.is_valid(), "bad_field", None)
            )
        elif field.is_number and _fits_double(column.type):
            number = column.cast(pa.float64())
        else:
            text = column.cast(pa.string())
        value_columns.append(
            pa.StructArray.from_arrays([number, text], type=_VALUE_TYPE)
            if field.is_number
            else text
        )
    return errors, value_columns


def _fits_double(data_type: pa.DataType) -> bool:
    return (
        pa.types.is_floating(data_type)
        or pa.types.is_integer(data_type)
        and data_type.bit_width <= 32
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches from small files so that all but the last have at least ``_BATCH_ROWS`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= _BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
