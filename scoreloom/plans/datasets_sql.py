"""DuckDB reference queries for the exact plans in :mod:`scoreloom.plans.datasets`."""

from scoreloom.plans import common_sql as common
from scoreloom.plans.tables import CREDIT_COLUMNS, NUMERIC_LOAN_INPUTS, SENSORS


def _pad_if_empty(table: str) -> str:
    """Build a subquery that adds ``is_row`` and pads an empty table with a null row, so summaries list its columns."""
    return (
        f"(FROM (SELECT 1) LEFT JOIN (SELECT *, true AS is_row FROM {table}) ON true)"
    )


DATASET_STAGE = """
    SELECT id, loan_amnt, nullif(term, '') AS term, total_acc, issue_d, nullif(emp_length, '') AS emp_length,
           nullif(emp_title, '') AS emp_title, nullif(loan_desc, '') AS loan_desc, bad_loan
    FROM loans"""

DATASET_INFER_TYPES = f"""
    WITH cells AS (
        SELECT *, {common.parse_number("txt")} AS raw
        FROM (SELECT is_row, unnest({CREDIT_COLUMNS}) AS column_name, unnest([{", ".join(CREDIT_COLUMNS)}]) AS txt
              FROM {_pad_if_empty("credit_accounts")}))
    SELECT column_name, count(is_row) FILTER ({common.is_missing("txt")}) AS n_missing,
           count({common.typed("raw", "'Int64'")}) AS n_whole, count(raw) - n_whole AS n_fraction,
           count(is_row) - n_missing - count(raw) AS n_text,
           if(n_text > 0 OR count(raw) = 0, 'string', if(n_fraction > 0, 'double', 'bigint')) AS inferred_type
    FROM cells GROUP BY column_name"""

DATASET_PROFILE_COLUMNS = f"""
    SELECT column_name, count(is_row) - count(value) AS n_missing, count(value) AS n,
           count(DISTINCT value) AS n_distinct,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean, stddev_samp(value) AS stddev,
           quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75
    FROM {common.unpivot_subquery(_pad_if_empty("loans"), NUMERIC_LOAN_INPUTS, "is_row")} GROUP BY ALL"""

_READINGS = f"(FROM {common.unpivot_subquery(common.DISTINCT_CYCLES, SENSORS, 'cycle_id')} WHERE value IS NOT NULL)"

DATASET_HISTOGRAMS = f"""
    WITH extents AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM {_READINGS} GROUP BY ALL),
    counts AS (
        SELECT column_name, if(hi = lo, 0, least(floor(20 * (value - lo) / (hi - lo)), 19))::INT AS bin, count(*) AS n
        FROM {_READINGS} JOIN extents USING (column_name) GROUP BY ALL)
    SELECT column_name, bin, lo + bin * (hi - lo) / 20 AS bin_low, lo + (bin + 1) * (hi - lo) / 20 AS bin_high,
           coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(20))::INT AS bin FROM extents) LEFT JOIN counts USING (column_name, bin)"""

DATASET_CORRELATIONS = f"""
    WITH long AS MATERIALIZED (FROM {common.unpivot_subquery(_pad_if_empty(common.DISTINCT_CYCLES), SENSORS, "cycle_id")})
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n,
           {common.finite("corr(a.value, b.value)")} AS correlation
    FROM long a JOIN long b ON a.cycle_id IS NOT DISTINCT FROM b.cycle_id AND a.column_no < b.column_no GROUP BY ALL"""

_CATEGORIES = [
    "term",
    "emp_length",
    "home_ownership",
    "verification_status",
    "addr_state",
    "emp_title",
]

DATASET_TOP_LEVELS = f"""
    SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, level_text)::INT AS place,
           level_text, count(*) AS n, count(*) / sum(count(*)) OVER same_column AS share,
           count(*) OVER same_column AS n_levels
    FROM (SELECT unnest({_CATEGORIES}) AS column_name, unnest([{", ".join(_CATEGORIES)}]) AS level_text FROM loans)
    WHERE level_text IS NOT NULL GROUP BY column_name, level_text
    WINDOW same_column AS (PARTITION BY column_name) QUALIFY place <= 20"""
