"""Helpers for quoting and composing SQL strings."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name as an identifier. Always needed, as model columns may have dots, spaces or apostrophes."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, without treating dots as struct field access."""
    return F.col(quote(name))


def text(value: str) -> str:
    """Build a string literal. Dollar signs are escaped because Spark substitutes ``${...}`` variables in SQL."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double(value: float | None) -> str:
    """Build a double literal with no loss of precision."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"{float(value)!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct(fields: Mapping[str, str]) -> str:
    return f"named_struct({', '.join(f'{text(name)}, {value}' for name, value in fields.items())})"


def total(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced expression tree to limit the nesting depth of long sums."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` once per row."""
    return f"transform(array({value}), {name} -> {body})[0]"


def split_codegen_methods(value: str) -> str:
    """Wrap ``value`` so that its projection compiles into many small methods instead of one.

    Whole-stage codegen puts a projection into a single Java method, and the JVM does not JIT-compile methods over
    8,000 bytes, a limit that even a modest model exceeds. A lambda anywhere in a projection makes Spark generate its
    code separately, split by expression, which makes scoring several times faster.
    """
    return f"if(forall(array(true), always -> always), {value}, NULL)"


def pushdown_barrier(columns: Mapping[str, str]) -> str:
    """Build a select expression that adds these columns and evaluates each exactly once.

    Predicate pushdown inlines projected expressions into the filter, which would repeat parsing and scoring for every
    reference. Filters on a generator's output are not pushed below it, while filters on other columns are still
    pushed down to the scan.
    """
    return f"inline(array({struct(columns)}))"


def search_intervals(
    value: str,
    thresholds: Sequence[str],
    results: Sequence[str],
    comparison: str = "<=",
) -> str:
    """Select the result for the first threshold where ``value <comparison> threshold`` holds, else the last result.

    ``thresholds`` must be sorted. The expression is a binary search, so it takes O(log n) comparisons per row.
    """
    if not thresholds:
        return results[0]
    middle = len(thresholds) // 2
    left = search_intervals(
        value, thresholds[:middle], results[: middle + 1], comparison
    )
    right = search_intervals(
        value, thresholds[middle + 1 :], results[middle + 1 :], comparison
    )
    return f"if({value} {comparison} {thresholds[middle]}, {left}, {right})"
