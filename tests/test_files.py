"""Test folder ingestion and dataset writes. All file contents are synthetic, and some are deliberately corrupted."""

import math
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyarrow import orc, parquet
from pyspark.sql import functions as F

from scoreloom.jobs.csv_lines import score_csv_folder
from scoreloom.jobs.datasets import (
    SplitPercentages,
    import_csv,
    import_files,
    split_dataset,
)
from scoreloom.jobs.keyed_lines import merge_revised_predictions
from scoreloom.jobs.record_files import SelfDescribingFormat, score_record_folder
from scoreloom.jobs.workflow import run_workflow
from scoreloom.sinks.datasets import DatasetStore
from scoreloom.sinks.folders import CSV, JSON, ORC, PARQUET, XML
from scoreloom.sinks.tables import VersionedTable
from scoreloom.sources.csv_files import read_csv_with_inferred_schema
from scoreloom.sources.text_files import FileBodies, Folder
from tests.support import collect_sorted_rows, make_linear_model, write_files


def file_name():
    return F.url_decode(F.substring_index("path", "/", -1))


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def store(spark, tmp_path):
    return DatasetStore(spark, str(tmp_path / "store"))


@pytest.mark.parametrize("skip_empty", [False, True])
def test_split_reads_match_whole_file_reads(spark, tmp_path, tiny_splits, skip_empty):
    contents = {
        "long file é.csv": "\n" * 1600
        + "".join(f"{n}\r\n" if n % 7 else "\r\n" for n in range(900))
        + "cut\r",
        "empty": "",
        "blank": "\n\r\n",
        "returns": "a\rb\r\r\nc",
        "lone return": "x\n\r",
    }
    folder = Folder(
        spark,
        write_files(tmp_path / "in", contents),
        skip_empty=skip_empty,
        file_id=file_name(),
    )
    files_df = spark.createDataFrame(
        [(name, "csv", body) for name, body in contents.items()],
        ["file_id", "layout", "body"],
    )

    def collect_lines(source):
        lines_df = source.lines(
            lambda headers_df: headers_df.withColumn("head", F.col("first_line"))
        )
        return collect_sorted_rows(lines_df, "file_id", "line_no", "line", "head")

    assert collect_lines(folder) == collect_lines(FileBodies(files_df, skip_empty))
    assert collect_sorted_rows(folder.listing(), "file_id", "readable") == [
        (name, True) for name in sorted(contents)
    ]


def test_line_numbering_avoids_shuffle_and_is_stable_across_split_sizes(
    spark, tmp_path, tiny_splits
):
    lines_df = Folder(
        spark, write_files(tmp_path, {"f": "".join(f"{n}\n" for n in range(3000))})
    ).lines()
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    assert collect_sorted_rows(lines_df, "line_no", "line") == [
        (n, str(n)) for n in range(3000)
    ]
    assert (
        "partitioning(" not in lines_df._jdf.queryExecution().executedPlan().toString()
    )


def test_malformed_record_fails_only_its_own_file(spark, tmp_path):
    valid_files = {
        "permuted.csv": 'b,extra,a,b\r\n9,x,1,2\r\n\r\n9,"y,z",,"3"',
        "bare.csv_bare": "\n4,0\n",
        "objects.jsonl": '{"b": "1", "a": 2, "z": {}}\n{}\n',
        "empty.csv": "",
        "only header.csv": "c,d\n",
    }
    invalid_files = {
        "bad_field.csv": "a,b\n1,2\n1,2.5\n",
        "wrong_arity.csv_bare": "1,2\n1\n",
        "absent_column.csv": "a,B\n1,2\n",
        "not_an_object.jsonl": '{"a": 1}\n[1]\n',
        "unreadable.csv": b"a,b\n1,2\n\xff",
        "unknown_layout.xls": "1,2\n",
    }
    input_dir = write_files(tmp_path / "in", valid_files | invalid_files)
    output_dir = str(tmp_path / "out")
    scored_df = score_record_folder(
        spark,
        make_linear_model(),
        input_dir,
        output_dir,
        F.substring_index("path", ".", -1),
        JSON,
        file_name(),
    )
    assert collect_sorted_rows(scored_df) == [
        ("bare.csv_bare", 0, 4),
        ("objects.jsonl", 0, 12),
        ("objects.jsonl", 1, -9.5),
        ("permuted.csv", 0, 21),
        ("permuted.csv", 1, 30.5),
    ]
    routes_df = spark.read.parquet(f"{output_dir}/routes")
    failures = collect_sorted_rows(
        routes_df.where("route = 'failure'"), "file_id", "problem"
    )
    assert failures == [
        (name, name.partition(".")[0]) for name in sorted(invalid_files)
    ]
    assert dict(
        collect_sorted_rows(
            routes_df.where("route = 'success'"), "file_id", "record_count"
        )
    ) == dict(zip(valid_files, [2, 1, 2, 0, 0]))
    assert collect_sorted_rows(routes_df.where("route = 'original'"), "file_id") == [
        (name,) for name in sorted(valid_files)
    ]


@pytest.mark.parametrize(
    ("reader", "writer"),
    [(PARQUET, XML), (ORC, CSV), (XML, ORC)],
    ids=lambda fmt: fmt.name,
)
def test_scores_self_describing_file_formats(spark, tmp_path, reader, writer):
    df = spark.range(50, numPartitions=2).selectExpr(
        "id AS a", "if(id = 49, 0.5D, 0D) AS b"
    )
    reader.write(df, str(tmp_path / "in"))
    scored_df = score_record_folder(
        spark,
        make_linear_model(),
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        reader,
        writer,
    )
    assert collect_sorted_rows(scored_df, "record_no", "y") == [
        (number, number) for number in range(25)
    ]


def test_self_describing_files_are_validated_independently(spark, tmp_path):
    def serialize_table(format_module, columns, **options):
        sink = pa.BufferOutputStream()
        format_module.write_table(pa.table(columns), sink, **options)
        return sink.getvalue().to_pybytes()

    parquet_bytes = serialize_table(
        parquet, {"a": range(25), "b": [0] * 25}, row_group_size=4
    )
    valid_files = {
        "groups.parquet": (parquet_bytes, list(range(25))),
        "doubles.parquet": (
            serialize_table(
                parquet, {"b": [1.0, None], "z": [[1], []], "a": [0.5, math.nan]}
            ),
            [10.5, -9.5],
        ),
        "texts.orc": (
            serialize_table(
                orc, {"a": [" 2", "NULL"], "b": pa.array([1, 2], pa.int8())}
            ),
            [12, 20.5],
        ),
        "tags.xml": (
            "<records><record><a>9</a><a>3</a><b/></record><note/><record/></records>",
            [-7, -9.5],
        ),
        "no bytes.orc": (b"", []),
        "no records.parquet": (
            serialize_table(parquet, {"other": pa.array([], pa.int64())}),
            [],
        ),
    }
    invalid_files = {
        "absent_column.parquet": serialize_table(parquet, {"a": [1], "B": [1]}),
        "bad_field.1.parquet": serialize_table(parquet, {"a": [[1.0]], "b": [1]}),
        "bad_field.2.orc": serialize_table(orc, {"a": [1.0, 1.0], "b": [1.0, 1.5]}),
        "unreadable.1.parquet": parquet_bytes[:-20],
        "unreadable.2.parquet": parquet_bytes[:4] + bytes(60) + parquet_bytes[64:],
        "unreadable.3.orc": parquet_bytes,
        "unreadable.4.xml": "<records><record><a>1</a></record>",
        "unreadable.5.avro": parquet_bytes,
    }
    input_dir = write_files(
        tmp_path / "in",
        {name: body for name, (body, _) in valid_files.items()} | invalid_files,
    )
    reader = SelfDescribingFormat(F.substring_index("path", ".", -1))
    output_dir = str(tmp_path / "out")
    scored_df = score_record_folder(
        spark, make_linear_model(), input_dir, output_dir, reader, PARQUET, file_name()
    )
    assert collect_sorted_rows(scored_df) == sorted(
        (name, *pair)
        for name, (_, expected_scores) in valid_files.items()
        for pair in enumerate(expected_scores)
    )
    routes = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/routes").where("route != 'original'"),
        "file_id",
        "problem",
    )
    assert dict(routes) == dict.fromkeys(valid_files) | {
        name: name.partition(".")[0] for name in invalid_files
    }


def test_prediction_lines_are_written_in_input_order_after_the_header(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"2.csv": "7,7\n3,0\nx,0\n\n", "1.csv": "a,b\n2,0\n1,0,0\n1,0"}
    )
    scored_df = score_csv_folder(
        spark, make_linear_model(), input_dir, str(tmp_path / "out"), prefix="> "
    )
    expected = ["> y", "> 2.000000", "> 1.000000", "> 3.000000", "> -9.500000"]
    assert collect_sorted_rows(scored_df) == list(enumerate(expected, -1))
    assert (
        "".join(
            path.read_text() for path in sorted((tmp_path / "out/lines").glob("part-*"))
        ).splitlines()
        == expected
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert collect_sorted_rows(quarantine_df, "line", "status") == [
        ("1,0,0", "wrong_arity"),
        ("x,0", "bad_field"),
    ]


@pytest.mark.parametrize("options", [{}, {"field_length": 254}])
def test_import_preserves_text_and_quarantines_rows_with_wrong_field_count(
    spark, tmp_path, store, options
):
    body = f'h\n é ;"a;""b"""\n\nNULL;""\nshort\n{"£" * 300};\x85'.encode("latin-1")
    key = import_csv(
        store,
        write_files(tmp_path / "in", {"f": body}),
        ["x", "y.z"],
        str(tmp_path / "bad"),
        separator=";",
        **options,
    )
    assert collect_sorted_rows(store.load(key), "line_no", "x", "y.z") == [
        (1, " é ", 'a;"b"'),
        (3, "NULL", None),
        (5, "£" * options.get("field_length", 300), "\x85"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "bad")), "line_no", "line"
    ) == [(4, "short")]
    assert store.load(import_files(store, store.path(key))).count() == 3
    with pytest.raises(ValueError, match="required"):
        import_csv(store, "", ["x"], str(tmp_path / "unused"))


def test_first_row_without_numeric_fields_is_detected_as_header(spark, tmp_path):
    with_header_df = read_csv_with_inferred_schema(
        spark, write_files(tmp_path / "named", {"f": "b,a\n1,2.5\n"})
    )
    headerless_df = read_csv_with_inferred_schema(
        spark, write_files(tmp_path / "bare", {"f": "x,2.5\n"})
    )
    assert with_header_df.dtypes == [
        ("b", "int"),
        ("a", "double"),
    ] and collect_sorted_rows(headerless_df) == [("x", 2.5)]


def test_staged_csv_round_trips_all_values_except_empty_strings(spark, store):
    texts = [
        " a ",
        ",",
        '"',
        '""',
        '"a"',
        'a"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "\n",
        "\t",
        "null",
        "#x",
    ]
    texts += ["Żółć 😀", "\x00", "a\x00b", "﻿a", "x" * 100_000, "text", "", None]
    numbers = [math.inf, -math.inf, 5e-324, 0.1 + 0.2, None]
    data = [
        (
            text,
            index,
            numbers[index % 5],
            date(1999, 12, 31),
            datetime(2024, 3, 10, 2, 30, 0, 7),
            text,
        )
        for index, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        data, "text STRING, id INT, x DOUBLE, d DATE, t TIMESTAMP_NTZ, last STRING"
    )
    expected = [
        (text or None, *other_values, text or None) for text, *other_values, _ in data
    ]
    assert store.load(store.stage_csv(df)).orderBy("id").collect() == expected
    assert store.load(store.stage_csv(df.select("text"))).count() == len(texts)


def test_stage_csv_skips_empty_input_and_splits_large_input_across_files(
    spark, store, tmp_path
):
    assert store.stage_csv(spark.range(0)) is None and not (tmp_path / "store").exists()
    key = store.stage_csv(spark.range(100_001, numPartitions=1))
    assert sorted(
        len(path.read_text().splitlines())
        for path in (tmp_path / "store" / key).glob("*.csv")
    ) == [2, 100_001]


def test_dataset_split_depends_on_seed_not_partitioning_or_row_order(spark, store):
    def collect_holdout(df, seed):
        return collect_sorted_rows(
            store.load(
                split_dataset(store, df, ["id"], SplitPercentages(50, 10, seed))[
                    "holdout"
                ]
            )
        )

    df = spark.range(500)
    assert (
        collect_holdout(df, 1)
        == collect_holdout(df.orderBy(F.desc("id")).repartition(3), 1)
        != collect_holdout(df, 2)
    )
    with pytest.raises(ValueError, match="percentages"):
        SplitPercentages(80, 30).part(["id"])


def test_merge_ignores_partially_written_version_and_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    table.commit(spark.range(3).withColumn("y", F.lit(0.0)))
    write_files(tmp_path / "table/version=1", {"part-0.parquet": "cut off"})
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 0), (2, 0)]
    lines_df = spark.createDataFrame(
        list(enumerate(["1,5,0", "1,6,0", "1,x,0", "02,7,0", "9,8,0"])),
        "n INT, raw_line STRING",
    )
    for _ in range(2):
        merge_revised_predictions(
            table, "id", lines_df, ["n"], make_linear_model(), str(tmp_path / "bad")
        )
        assert collect_sorted_rows(table.read()) == [(0, 0), (1, 6), (2, 0)]


def test_workflow_trains_and_explains_model_without_truncating_fields(spark, tmp_path):
    lines = [
        f"{n},{'oops' if n % 50 == 1 else n % 10},{'n' * 300},{int(n % 10 > 5)}\n"
        for n in range(600)
    ]
    contents = {
        "a": "".join(["head\n", *lines[:200]]),
        "b": "".join(["head\nshort\n", *lines[200:]]),
    }
    input_dir = write_files(tmp_path / "in", contents)
    result = run_workflow(
        spark,
        input_dir,
        ["id", "x", "note", "y"],
        "y",
        str(tmp_path / "out"),
        ignore=["id"],
    )
    assert sum(result.store.load(key).count() for key in result.samples.values()) == 600
    holdout_df = (
        result.store.load(result.holdout_predictions).where("x IS NOT NULL").toPandas()
    )
    assert (
        set(holdout_df.note) == {"n" * 300}
        and ((holdout_df["y.1"] > 0.5) == (holdout_df.y == "1")).all()
    )
    assert (
        result.store.load(result.importance).where("place = 1").first().feature == "0_x"
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine")), "line"
    ) == [("short",)]
