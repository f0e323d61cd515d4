"""Strict parsing of JSON objects whose fields may have any type.

Spark's JSON parser is too lenient for validation in two ways: it ignores trailing content after the first value, and
a field read as a string looks the same whether it was ``true`` or ``"true"``. Documents are therefore *tagged* first,
by prefixing every string with a marker character. The functions in this module work with this tagged JSON text.
"""

from collections.abc import Sequence

from scoreloom.functions import sql

_STRING_TAG = "~"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?+)'
_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'columnNameOfCorruptRecord', 'malformed')"""


def _build_schema(keys: Sequence[str]) -> str:
    return ", ".join(f"{sql.quote(_STRING_TAG + key)}: STRING" for key in keys)


def _values(keys: Sequence[str], parsed: str) -> str:
    return sql.array(f"{parsed}.{sql.quote(_STRING_TAG + key)}" for key in keys)


def extract_document_fields(document: str, keys: Sequence[str]) -> str:
    """Extract an array with the tagged value of each key, or null if the document is not exactly one JSON object.

    Keys are case-sensitive, duplicate keys resolve to the last value, and a missing key or JSON null yields null. The
    document is parsed as the first element of an array, followed by a sentinel containing the document's hash. The
    sentinel only parses correctly if the document is a single complete value.
    """
    tagged = f"regexp_replace({document}, {sql.text(_STRING_PATTERN)}, {sql.text(chr(34) + _STRING_TAG + '$1')})"
    checksum = f"string(xxhash64({document}))"
    wrapped = (
        f"""concat('{{"items":[', {tagged}, ',{{"seal":"', {checksum}, '"}}]}}')"""
    )
    schema = sql.text(
        f"STRUCT<malformed: STRING, items: ARRAY<STRUCT<seal: STRING, {_build_schema(keys)}>>>"
    )
    is_valid = f"""parsed.malformed IS NULL AND size(parsed.items) = 2
                AND get(parsed.items, 0) IS NOT NULL AND get(parsed.items, 1).seal = {checksum}"""
    parsed = f"from_json({wrapped}, {schema}, {_STRICT_JSON_OPTIONS})"
    return sql.let(
        "parsed", parsed, f"if({is_valid}, {_values(keys, 'parsed.items[0]')}, NULL)"
    )


def extract_fields(value: str, keys: Sequence[str]) -> str:
    """Extract fields like :func:`extract_document_fields`, but from a nested value that is already tagged."""
    parsed = f"from_json(if(startswith({value}, '{{'), {value}, NULL), {sql.text(f'STRUCT<{_build_schema(keys)}>')})"
    return sql.let("item", parsed, f"if(item IS NULL, NULL, {_values(keys, 'item')})")


def content(value: str) -> str:
    """Strip the tags from a value, returning the content of a string or the JSON text of any other type."""
    tagged_pattern = sql.text('"' + _STRING_TAG + _STRING_PATTERN[1:])
    untagged = f"regexp_replace({value}, {tagged_pattern}, {sql.text(chr(34) + '$1')})"
    return f"if(startswith({value}, '{_STRING_TAG}'), substr({value}, 2), {untagged})"


def json_text(value: str) -> str:
    """Convert a tagged value back to plain JSON text."""
    quoted = f"regexp_extract(to_json(array({content(value)})), '(?s)^.(.*).$')"
    return f"coalesce(if(startswith({value}, '{_STRING_TAG}'), {quoted}, {content(value)}), 'null')"


def is_true(value: str) -> str:
    """Check whether a tagged value is the JSON boolean ``true``. The string ``"true"`` does not match."""
    return f"({value} <=> 'true')"


def integer(value: str) -> str:
    """Cast a tagged JSON integer to BIGINT, returning null for other types or on overflow."""
    return f"if({value} RLIKE '^-?[0-9]+$', try_cast({value} AS BIGINT), NULL)"
