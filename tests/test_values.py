"""Test number, line, field and JSON parsing against pure Python references, using synthetic, often malformed input."""

import json
import math
import random
import re

import numpy as np
import pytest

from scoreloom import Input
from scoreloom.functions import delimited, json_values, sql
from scoreloom.operators.binding import bind_inputs, bound_input_expressions

NUMERIC_EDGE_CASES = [
    *(
        "",
        " ",
        "null",
        "NuLl",
        " null",
        "NaN",
        "Infinity",
        "-inf",
        "7d",
        "1f",
        "12%",
        "0x10",
        "0x1p3",
        "1_000",
    ),
    *(
        "3",
        "3.0",
        "3.",
        ".5",
        ".",
        "-0",
        "+4",
        " 7500 ",
        "\t1",
        "1\n",
        "1 2",
        "1e3",
        "1e+04",
        "1e",
        "e1",
        "٣",
    ),
    *(
        "1e39",
        "1e308",
        "1e309",
        "1e-999",
        "0.1",
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "1" * 5000 + "x",
    ),
]


def evaluate(spark, texts, expression):
    df = spark.createDataFrame([(text,) for text in texts], "t STRING").coalesce(1)
    return [value for (value,) in df.selectExpr(expression).collect()]


def make_random_strings(alphabet, count, max_tokens):
    rng = random.Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_tokens)))
        for _ in range(count)
    ]


def expected_input(text, input_type):
    """Return the expected bound value and whether the field is invalid."""
    if text is None or text.lower() in ("", "null"):
        return None, False
    if input_type == "Str":
        return text, False
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" ")
    ):
        return None, True
    with np.errstate(over="ignore"):
        value = (
            float(np.float32(float(text))) if input_type == "Float32" else float(text)
        )
    is_valid = math.isfinite(value)
    if is_valid and input_type.startswith("Int"):
        limit = 2 ** (int(input_type[3:]) - 1)
        exact_value = int(text) if text.lstrip("-").isdigit() else value
        is_valid = value.is_integer() and -limit <= exact_value < limit
    return (value, False) if is_valid else (None, True)


@pytest.mark.parametrize("input_type", ["Str", "Int32", "Int64", "Float32", "Float64"])
def test_bind_inputs_classifies_strings_as_missing_valid_or_invalid(spark, input_type):
    texts = [
        None,
        *NUMERIC_EDGE_CASES,
        *make_random_strings("0123456789.eE+- xpdf\t", 3000, 5),
    ]
    inputs = [Input("t", input_type)]
    bound_df = bind_inputs(
        spark.createDataFrame([(text,) for text in texts], "t STRING"), inputs
    )
    for text, *result in bound_df.selectExpr(
        "t", *bound_input_expressions(inputs), "size(bad_fields) > 0"
    ).collect():
        assert tuple(result) == expected_input(text, input_type), text


def test_numeric_columns_are_validated_against_narrower_input_types(spark):
    df = spark.createDataFrame(
        [(3.0,), (1.5,), (math.nan,), (-math.inf,), (1e39,)], "x DOUBLE"
    ).coalesce(1)
    inputs = [Input("whole", "Int32"), Input("short", "Float32")]
    results = (
        bind_inputs(df, inputs, ["x", "x"])
        .selectExpr(*bound_input_expressions(inputs), "bad_fields")
        .collect()
    )
    missing = (None, None, [])
    assert results == [
        (3.0, 3.0, []),
        (None, 1.5, ["whole"]),
        missing,
        missing,
        (None, None, ["whole", "short"]),
    ]


def expected_fields(line, separator):
    """Split a CSV line, unquoting a field only if a separator or the end of the line follows its closing quote."""
    fields, remaining = [], line + separator
    while remaining:
        end = 1
        while end < len(remaining) and (
            remaining[end] != '"' or remaining[end : end + 2] == '""'
        ):
            end += 2 if remaining[end] == '"' else 1
        if remaining[0] == '"' and remaining[end : end + 2] == '"' + separator:
            field = remaining[1:end].replace('""', '"')
            remaining = remaining[end + 2 :]
        else:
            field, _, remaining = remaining.partition(separator)
        fields.append(field)
    return fields


@pytest.mark.parametrize("separator", [",", "|", "\t", "^"])
def test_parse_csv_fields_unquotes_only_fully_quoted_fields(spark, separator):
    lines = [
        *make_random_strings(['"', '"', separator, "a", " ", "é", "\\"], 2000, 9),
        '"' + 'x""' * 20000 + '"',
    ]
    assert evaluate(spark, lines, delimited.parse_csv_fields("t", separator)) == [
        expected_fields(line, separator) for line in lines
    ]


def test_split_fields_treats_separator_as_literal(spark):
    assert evaluate(spark, ['a.|"b.|c".|', ""], delimited.split_fields("t", ".|")) == [
        ["a", '"b', 'c"', ""],
        [""],
    ]


def test_split_lines_handles_lf_and_crlf(spark):
    bodies = make_random_strings("a\r\n\n", 500, 6)
    expected = [
        [re.sub(r"\r?\n\Z", "", line) for line in re.findall(r"[^\n]*\n|[^\n]+", body)]
        for body in bodies
    ]
    assert evaluate(spark, [*bodies, None], delimited.split_lines("t")) == [
        *expected,
        None,
    ]


def test_format_numeric_line_writes_null_as_empty_field(spark):
    df = spark.sql(
        "SELECT 1e-9D AS `a.b`, double(NULL) AS c, 0.12345678D AS d, 1e7D AS e"
    )
    assert (
        df.selectExpr(delimited.format_numeric_line(df.columns)).first()[0]
        == "0.000000,,0.123457,10000000.000000"
    )
    assert delimited.format_header_line(["a b", 'c,"d"']) == 'a b,"c,""d"""'


def test_sql_literals_and_identifiers_are_escaped(spark):
    for text in ("it's", "back\\slash\\", "${env:HOME}", "`tick`", "a\nb", "%_"):
        assert (
            spark.range(1)
            .selectExpr(f"{sql.text(text)} AS {sql.quote('a.`b`')}")
            .first()["a.`b`"]
            == text
        )


def test_extract_document_fields_returns_null_for_malformed_or_non_object_json(spark):
    invalid_docs = [
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1},{"a":2}',
        '[{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":01}',
    ]
    invalid_docs += [
        "",
        "null",
        "5",
        '"s"',
        '{"a":"x\ty"}',
        '{"z":"\\x"}',
        '{"a":{"b":1,}}',
        '{"a":1',
        '{"a":"',
        None,
    ]
    assert evaluate(
        spark, invalid_docs, json_values.extract_document_fields("t", ["a"])
    ) == [None] * len(invalid_docs)


def test_json_validation_matches_python_parser(spark):
    tokens = [
        "{",
        "}",
        "[",
        "]",
        ",",
        ":",
        '"a"',
        '"a":',
        '"',
        "\\",
        "1",
        "null",
        " ",
        '{"a":',
        "}",
    ]
    documents = ["{" + body + "}" for body in make_random_strings(tokens, 5000, 5)]

    def is_valid(document):
        try:
            return json.loads(document) is not None
        except ValueError:
            return False

    fields_expr = json_values.extract_document_fields("t", ["a"])
    assert evaluate(spark, documents, f"{fields_expr} IS NOT NULL") == [
        *map(is_valid, documents)
    ]


def test_extracted_fields_preserve_json_types(spark):
    value_expr = f"{json_values.extract_document_fields('t', ['a'])}[0]"
    accessors = (
        json_values.content,
        json_values.json_text,
        json_values.is_true,
        json_values.integer,
    )
    cases = {
        '{"a": true}': ("true", "true", True, None),
        '{"a": "true"}': ("true", '"true"', False, None),
        '{"a": "7", "A": 8}': ("7", '"7"', False, None),
        '{"a": "x", "a": -7}': ("-7", "-7", False, -7),
        '{"a": 7.0}': ("7.0", "7.0", False, None),
        '{"a": 9223372036854775808}': (
            "9223372036854775808",
            "9223372036854775808",
            False,
            None,
        ),
        '{"\\u0061": "~\\"q"}': ('~"q', '"~\\"q"', False, None),
        '{"a": {"b": ["~"]}}': ('{"b":["~"]}', '{"b":["~"]}', False, None),
        '{"a": 1, "a": null}': (None, "null", False, None),
    }
    assert evaluate(
        spark,
        cases,
        f"struct({', '.join(accessor(value_expr) for accessor in accessors)})",
    ) == list(cases.values())
