"""Document fingerprints by improved consistent weighted sampling (Ioffe 2010), using only Spark SQL functions.

A text's terms are its lowercased words, weighted by term frequency. For each sample, a hash of the term provides
r and c from Gamma(2, 1) and a uniform b, and a term of weight w draws c / exp(r (floor(ln w / r + b) - b + 1)). The
probability that two texts have the same minimum draw equals their generalised Jaccard similarity: the sum of the
per-term minimum weights divided by the sum of the per-term maximum weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import sql
from scoreloom.llm.texts import sanitize_text

HEX_DIGITS = 4
# For a text of total weight W, the minimum draw is exponential with rate W, so it exceeds _DRAW_LIMIT / W with
# probability 1e-10.
_DRAW_LIMIT = 23.0

_SORTED_TERMS = r"sort_array(transform(array_remove(split(lower(text), '\\s+'), ''), word -> xxhash64(word)))"
_RUN_ENDS = "filter(sequence(0, size(terms)), i -> i > 0 AND NOT get(terms, i - 1) <=> get(terms, i))"
_WEIGHTED = "transform(ends, (e, j) -> struct(terms[e - 1] AS term, e - zeroifnull(get(ends, j - 1)) AS weight))"

# The (bit offset, bit width) of each uniform variate that a draw extracts from a single hash.
_UNIFORMS = {"u": (0, 14), "x": (14, 13), "y": (27, 13), "v": (40, 24)}
# With r = -ln(u v), the ratio b = -ln(u) / r is uniform and independent of r. With c = -ln(x y), the draw is then
# c v (u v)^level, where the level is 0 unless w v >= 1. Since c >= 1 - x y, a lower bound needs no logarithms.
_DRAW = "-ln(x * y) * v * if(weight * v < 1, 1D, pow(u * v, floor(ln(u / weight) / ln(u * v))))"
_MAY_BE_SMALLEST = "if(weight * v < 1, (1 - x * y) * v < ceiling, (1 - x * y) * v * u < weight * ceiling)"


def _compute_candidate_draws(
    texts: DataFrame, keys: Sequence[str], n_samples: int
) -> DataFrame:
    """For each ``sample``, compute the ``draw`` of a text's first term and of any other that could be the minimum."""
    uniform_exprs = (
        f"((shiftrightunsigned(bits, {offset}) & {2**width - 1}) + 0.5D) * {sql.double(2.0**-width)} AS {name}"
        for name, (offset, width) in _UNIFORMS.items()
    )
    return (
        texts.selectExpr(*keys, f"{_SORTED_TERMS} AS terms")
        .selectExpr(
            "*",
            f"{_RUN_ENDS} AS ends",
            f"{sql.double(_DRAW_LIMIT)} / greatest(size(terms), 1) AS ceiling",
        )
        .selectExpr(*keys, "ceiling", f"posexplode_outer({_WEIGHTED})")
        .selectExpr(
            *keys,
            "ceiling",
            "zeroifnull(pos) = 0 AS first",
            "col.term",
            "coalesce(col.weight, 1D) AS weight",
        )
        .selectExpr("*", f"explode(sequence(0, {n_samples - 1})) AS sample")
        .selectExpr("*", "xxhash64(term, sample) AS bits", *uniform_exprs)
        .where(f"first OR {_MAY_BE_SMALLEST}")
        .selectExpr(*keys, "sample", "first", f"{_DRAW} AS draw")
    )


def fingerprint(
    docs: DataFrame,
    passthrough_columns: Sequence[str] = ("doc_id",),
    n_samples: int = 64,
) -> DataFrame:
    """Return each row's ``passthrough_columns`` and a ``fingerprint`` string of ``HEX_DIGITS`` hex digits per sample.

    Identical texts have identical fingerprints, and all texts that are null or have no words share one. Duplicate rows
    and rows with nulls in ``passthrough_columns`` are preserved, other columns are ignored, and empty input produces
    empty output. Terms are counted within each row and draws are aggregated map-side, so the shuffle moves one number
    per sample regardless of text length.
    """
    columns = [name for name in passthrough_columns if name.lower() != "fingerprint"]
    keys = [f"key_{i}" for i in range(len(columns) + 1)]
    texts = docs.select(
        *map(sql.column, columns),
        F.xxhash64(sanitize_text("text")),
        sanitize_text("text"),
    ).toDF(*keys, "text")
    # A draw is determined by the term and its level, so the minimum draw identifies the sampled (term, level) pair.
    minhashes = _compute_candidate_draws(texts, keys, n_samples).groupBy(
        *keys, "sample"
    )
    minhashes = minhashes.agg(
        F.expr(f"xxhash64(min(draw)) & {16**HEX_DIGITS - 1} AS code"),
        F.expr("count_if(first) copies"),
    )
    codes_sql = sql.array(
        f"sum(if(sample = {sample}, code, 0))" for sample in range(n_samples)
    )
    signatures = minhashes.groupBy(*keys, "copies").agg(F.expr(f"{codes_sql} AS codes"))
    hex_sql = f"lower(array_join(transform(codes, code -> lpad(hex(code), {HEX_DIGITS}, '0')), ''))"
    return signatures.selectExpr(
        *keys[:-1], f"explode(array_repeat({hex_sql}, int(copies)))"
    ).toDF(*columns, "fingerprint")


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of samples on which two fingerprints match."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(HEX_DIGITS))
    left, right = F.encode(left, "US-ASCII"), F.encode(right, "US-ASCII")
    matches = F.filter(
        starts,
        lambda pos: F.substring(left, pos, HEX_DIGITS)
        == F.substring(right, pos, HEX_DIGITS),
    )
    return F.when(right.isNotNull(), F.array_size(matches) / F.array_size(starts))
