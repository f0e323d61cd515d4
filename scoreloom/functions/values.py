"""SQL expressions for detecting missing values, parsing numbers and validating model input types."""

import math

from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from scoreloom.functions import sql

# A decimal number with an optional exponent and surrounding spaces. Possessive quantifiers prevent backtracking.
NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def finite_or_null(value: str) -> str:
    """Cast a numeric value to double, returning null if it is null, NaN or infinite."""
    return f"if(abs(CAST({value} AS DOUBLE)) < {sql.double(math.inf)}, CAST({value} AS DOUBLE), NULL)"


def reading(name: str) -> str:
    """Read the named numeric column as a double, replacing NaN and infinite values with null."""
    return finite_or_null(sql.quote(name))


def floor(value: str) -> str:
    """Return the floor of a double as a double. Spark's built-in floor returns a BIGINT, which can overflow."""
    return f"if(abs({value}) < {sql.double(2.0**52)}, CAST(floor({value}) AS DOUBLE), {value})"


def is_missing_text(value: str) -> str:
    """Check whether a string is null, empty or the literal "null" (case-insensitive)."""
    return (
        f"coalesce(octet_length({value}) <= 4 AND lower({value}) IN ('', 'null'), true)"
    )


def text_or_null(value: str) -> str:
    return f"if({is_missing_text(value)}, NULL, {value})"


def parse_number(value: str) -> str:
    """Parse a string as a double, or null if invalid. Unlike a cast, this rejects ``NaN``, ``7d`` and hexadecimal.

    Any string that a cast accepts but the regex rejects starts with a control character, ends in a non-digit or
    contains an x. A fast path checks for these, so typical numbers skip the much more expensive regex.
    """
    fast_path = (
        f"{value} >= '+' AND substr({value}, -1) >= '0' AND substr({value}, -1) <= '9'"
        f" AND NOT contains({value}, 'x') AND NOT contains({value}, 'X')"
    )
    return f"if({fast_path} OR {value} RLIKE {sql.text(NUMBER_PATTERN)}, try_cast({value} AS DOUBLE), NULL)"


def parse_truth(value: str) -> str:
    """Parse true/yes as 1 and false/no as 0, ignoring case and surrounding spaces. Parse anything else as a number."""
    normalized = f"lower(trim({value}))"
    return f"if({normalized} IN ('true', 'yes'), 1D, if({normalized} IN ('false', 'no'), 0D, {parse_number(value)}))"


def to_utc_time(value: str, data_type: DataType) -> str:
    """Convert a date, timestamp or string to a UTC TIMESTAMP_NTZ (null if invalid), ignoring the session time zone."""
    if isinstance(data_type, TimestampType):
        return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 MICROSECOND * unix_micros({value}))"
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return f"CAST({value} AS TIMESTAMP_NTZ)"
    return f"try_cast(string({value}) AS TIMESTAMP_NTZ)"


def has_no_numeric_fields(fields: str) -> str:
    """Check that no string in an array is numeric. Used to distinguish header lines from records."""
    return f"forall({fields}, candidate -> {finite_or_null(parse_number('candidate'))} IS NULL)"


def cast_to_input_type(number: str, input_type: str, raw_value: str) -> str:
    """Convert the double ``number`` to a value of a numeric input type, or null if the type can't represent it.

    ``raw_value`` is the original value, used to check the 64-bit integer bounds where a double is too imprecise.
    """
    if input_type == "Bool":
        return f"if({number} = 0D OR {number} = 1D, {number}, NULL)"
    if input_type == "Float64":
        return finite_or_null(number)
    if input_type == "Float32":
        return finite_or_null(f"CAST({number} AS FLOAT)")
    if input_type == "Int32":
        in_range = f"{number} >= {-(2**31)}D AND {number} < {2**31}D"
    else:
        exact_value = f"try_cast(try_cast({raw_value} AS DECIMAL(38, 0)) AS BIGINT)"
        in_range = f"(abs({number}) < {2**63}D OR {exact_value} IS NOT NULL)"
    return f"if({number} = rint({number}) AND {in_range}, {number}, NULL)"
