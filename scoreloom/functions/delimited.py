"""Split delimited text into lines and fields, and format predictions as CSV lines."""

from collections.abc import Sequence

from scoreloom.functions import sql

_QUOTED_FIELD_PATTERN = r'"(?:[^"\n]++|"")*+"'


def _escape_separator(separator: str) -> str:
    """Escape only regex metacharacters in the separator. Spark splits on a plain comma without running a regex."""
    return "".join(
        f"\\{char}" if char in r"\^$.|?*+()[]{}-&" else char for char in separator
    )


def split_lines(body: str) -> str:
    """Split text into lines on LF or CRLF. The final line ending is optional, and an empty string has no lines."""
    parts = f"split(replace({body}, '\\r\\n', '\\n'), '\\n', -1)"
    return sql.let(
        "pieces",
        parts,
        "slice(pieces, 1, size(pieces) - int(element_at(pieces, -1) = ''))",
    )


def split_fields(line: str, separator: str = ",") -> str:
    """Split a line on the separator, treating quotes as literal characters and keeping trailing empty fields."""
    return f"split({line}, {sql.text(_escape_separator(separator))}, -1)"


def parse_csv_fields(line: str, separator: str = ",") -> str:
    """Parse a CSV line into a variable-length array of untrimmed fields.

    A field fully enclosed in double quotes is unquoted and may contain separators and doubled quotes. Any other quote
    is treated as a literal character, so an unbalanced quote never consumes the following fields.
    """
    if len(separator) != 1:
        raise ValueError(f"a CSV separator is one character, got {separator!r}")
    separator_pattern = _escape_separator(separator)
    field_pattern = sql.text(
        f"({_QUOTED_FIELD_PATTERN}|[^{separator_pattern}]*+){separator_pattern}"
    )
    quoted_pattern = sql.text(rf"\A{_QUOTED_FIELD_PATTERN}\z")
    raw_fields = (
        f"regexp_extract_all(concat({line}, {sql.text(separator)}), {field_pattern}, 1)"
    )
    unquoted = f"""if(field RLIKE {quoted_pattern}, replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""if(contains({line}, '"'), transform({raw_fields}, field -> {unquoted}), {split_fields(line, separator)})"""


def format_numeric_line(columns: Sequence[str], decimals: int = 6) -> str:
    """Format the columns as a comma-separated line with fixed decimal places. Nulls become empty fields."""
    fields = (
        f"coalesce(string(CAST({sql.quote(name)} AS DECIMAL(38, {decimals}))), '')"
        for name in columns
    )
    return f"concat_ws(',', {', '.join(fields)})"


def format_header_line(names: Sequence[str]) -> str:
    """Return a CSV header line as plain text, quoting names where needed."""
    return ",".join(
        '"' + name.replace('"', '""') + '"' if set(name) & set(',"') else name
        for name in names
    )
