"""DuckDB reference queries for the exact plans in :mod:`scoreloom.plans.features`."""

from scoreloom.plans import common_sql as common
from scoreloom.plans.tables import CHARGES

_LOANS = """(SELECT *, if(bad_loan IN (0, 1), bad_loan, NULL) AS y, if(y IS NULL, NULL, (id % 5 + 5) % 5) AS fold
             FROM loans)"""


def _fit(agg_expr: str, *group_cols: str) -> str:
    """Build a correlated subquery that aggregates the out-of-fold training rows in ``base`` for outer row ``r``.

    If ``group_cols`` are given, only rows that match ``r`` on those columns (null-safe) are included.
    """
    predicates = "".join(
        f" AND f.{name} IS NOT DISTINCT FROM r.{name}" for name in group_cols
    )
    return f"(SELECT {agg_expr} FROM base f WHERE f.fold != coalesce(r.fold, -1){predicates})"


def _smoothed_target_mean(*group_cols: str) -> str:
    return f"(coalesce({_fit('sum(y)', *group_cols)}, 0) + 20 * {_fit('avg(y)')}) / ({_fit('count(*)', *group_cols)} + 20)"


def _weight_of_evidence(*group_cols: str) -> str:
    log_odds = "ln((sum(1 - y) + 0.5) / (sum(y) + 0.5))"
    return f"coalesce({_fit(log_odds, *group_cols)}, {_fit(log_odds)}, 0)"


def _with_monotonic_bins(source_sql: str, column: str) -> str:
    """Build a WITH clause whose ``base`` CTE adds ``bin_start`` to the source rows.

    A pooled bin starts at a boundary where every contiguous value range ending just before it has a lower positive
    rate than every range starting at it.
    """
    return f"""WITH valued AS (SELECT *, {common.finite(column)} AS value FROM {source_sql}),
    steps AS (
        SELECT floor(value) AS start, sum(count(*)) OVER up AS n_to, sum(sum(y)) OVER up AS y_to,
               n_to - count(*) AS n_from, y_to - sum(y) AS y_from
        FROM valued WHERE fold IS NOT NULL AND value IS NOT NULL GROUP BY start WINDOW up AS (ORDER BY start)),
    starts AS (
        SELECT coalesce(list(start ORDER BY start), []) AS starts FROM steps s
        WHERE coalesce((SELECT max((s.y_from - o.y_from) / (s.n_from - o.n_from))
                        FROM steps o WHERE o.start < s.start), -1)
            < (SELECT min((o.y_to - s.y_from) / (o.n_to - s.n_from)) FROM steps o WHERE o.start >= s.start)),
    base AS MATERIALIZED (
        SELECT *, if(value IS NULL, NULL, coalesce(list_max([s FOR s IN starts IF s <= value]), starts[1])) AS bin_start
        FROM valued, starts)"""


_ACCOUNTS = """(
    SELECT *, CASE churn WHEN 'True.' THEN 1 WHEN 'False.' THEN 0 END AS y,
           CASE WHEN y IS NULL THEN 'test' WHEN signup_date >= DATE '2023-07-01' THEN 'valid' ELSE 'train' END AS frame,
           if(frame = 'train', (account_id % 5 + 5) % 5, NULL) AS fold
    FROM churn_accounts)"""

TRANSFORM_FRAMES = f"""{_with_monotonic_bins(_ACCOUNTS, "custserv_calls")}
    SELECT account_id, frame, intl_charge, night_charge, {_smoothed_target_mean("intl_plan")} AS plan_encoded,
           {common.finite("day_charge")} + {common.finite("eve_charge")} AS day_eve_sum,
           {_weight_of_evidence("bin_start")} AS calls_woe, churn
    FROM base r"""

FEATURE_INTERACTIONS = f"""
    WITH long AS (FROM {common.unpivot_subquery("churn_accounts", CHARGES, "account_id")})
    SELECT a.account_id, a.column_name AS column_a, b.column_name AS column_b, a.value AS value_a, b.value AS value_b,
           a.value + b.value AS total, a.value - b.value AS difference, a.value * b.value AS product,
           a.value / nullif(b.value, 0) AS ratio
    FROM long a JOIN long b ON a.account_id = b.account_id AND a.column_no < b.column_no"""

FEATURE_TARGET_ENCODE = f"""WITH base AS {_LOANS}
    SELECT id, {_fit("count(*)", "emp_title")} AS n_fit, {_smoothed_target_mean("emp_title")} AS encoded FROM base r"""

FEATURE_WOE = f"""WITH base AS (SELECT *, floor({common.finite("dti")} / 5) AS dti_bin FROM {_LOANS})
    SELECT id, {_weight_of_evidence("addr_state")} AS state_woe, {_weight_of_evidence("dti_bin")} AS dti_woe FROM base r"""

FEATURE_WOE_MONOTONIC = f"""{_with_monotonic_bins(_LOANS, "revol_util")}
    SELECT id, bin_start, {_weight_of_evidence("bin_start")} AS woe FROM base r"""

FEATURE_BINNED_TARGET_ENCODE = f"""
    WITH deciles AS (
        SELECT [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
        FROM (SELECT list(annual_inc ORDER BY annual_inc) AS sorted
              FROM {common.LABELLED_LOANS} WHERE isfinite(annual_inc))),
    base AS MATERIALIZED (
        SELECT *, if(isfinite(annual_inc), len([c FOR c IN cuts IF c < annual_inc]), -1)::INT AS income_bin
        FROM {_LOANS}, deciles)
    SELECT id, income_bin, {_smoothed_target_mean("income_bin")} AS bin_encoded,
           {_smoothed_target_mean("income_bin", "home_ownership")} AS cross_encoded
    FROM base r"""

FEATURE_GROUP_STATS = f"""WITH base AS (SELECT *, {common.finite("annual_inc")} AS income FROM {_LOANS})
    SELECT id, {_fit("count(income)", "addr_state")} AS n_fit, {_fit("avg(income)", "addr_state")} AS income_mean,
           {_fit("stddev_samp(income)", "addr_state")} AS income_stddev
    FROM base r"""

FEATURE_FREQUENCY = f"""
    SELECT id, count(y) OVER (PARTITION BY emp_title) AS title_count,
           count(y) OVER (PARTITION BY addr_state, home_ownership) AS state_home_count
    FROM {_LOANS}"""


def _level_index_subquery(column: str, index_col: str) -> str:
    return f"""(SELECT {column}, row_number() OVER (ORDER BY {column}) - 1 AS {index_col}
                FROM {common.LABELLED_LOANS} WHERE {column} IS NOT NULL GROUP BY {column})"""


FEATURE_LABEL_ENCODE = f"""
    SELECT id, title_index, state_index
    FROM loans LEFT JOIN {_level_index_subquery("emp_title", "title_index")} USING (emp_title)
    LEFT JOIN {_level_index_subquery("addr_state", "state_index")} USING (addr_state)"""

FEATURE_ONE_HOT = f"""
    SELECT id, level_index::INT AS level_index, l.home_ownership AS level_text,
           (loans.home_ownership IS NOT DISTINCT FROM l.home_ownership)::INT AS indicator
    FROM loans, {_level_index_subquery("home_ownership", "level_index")} l"""

FEATURE_DATES = f"""
    SELECT cycle_id, year(ts)::INT AS ts_year, quarter(ts)::INT AS ts_quarter, month(ts)::INT AS ts_month,
           day(ts)::INT AS ts_day, dayofyear(ts)::INT AS ts_day_of_year, isodow(ts)::INT AS ts_weekday,
           week(ts)::INT AS ts_week, hour(ts)::INT AS ts_hour, minute(ts)::INT AS ts_minute,
           second(ts)::INT AS ts_second, floor(epoch(ts))::BIGINT AS epoch_seconds
    FROM {common.DISTINCT_CYCLES}"""

FEATURE_HOLIDAY = """
    SELECT id, if(issue_d IS NULL, NULL, EXISTS (
        FROM holidays h WHERE holiday_date = issue_d AND (h.addr_state IS NULL OR h.addr_state = loans.addr_state)
    )) AS is_holiday
    FROM loans"""

FEATURE_LAGS = f"""
    SELECT cycle_id, rig_id, earlier[1] AS lag_1, earlier[2] AS lag_2, earlier[3] AS lag_3,
           lag_1 - lag_2 AS diff_1_2, lag_1 - lag_3 AS diff_1_3
    FROM {common.lagged_readings_subquery(3)}"""

FEATURE_LAG_AGGREGATES = f"""
    SELECT cycle_id, rig_id, list_count(earlier)::INT AS lag_count, list_avg(earlier) AS lag_mean,
           list_min(earlier) AS lag_min, list_max(earlier) AS lag_max
    FROM {common.lagged_readings_subquery(10)}"""

FEATURE_EWMA_LAGS = f"""
    SELECT cycle_id, rig_id, list_sum([earlier[j] * 0.7 ** (j - 1) FOR j IN range(1, 11)])
           / list_sum([0.7 ** (j - 1) FOR j IN range(1, 11) IF earlier[j] IS NOT NULL]) AS ewma
    FROM {common.lagged_readings_subquery(10)}"""

FEATURE_TEXT_TFIDF = r"""
    WITH words AS (SELECT id, unnest(regexp_extract_all(lower(loan_desc), '[\p{L}\p{Nd}]+')) AS token FROM loans)
    SELECT id, token, count(*) AS tf, count(*) OVER (PARTITION BY token) AS df,
           tf * ln(((SELECT count(DISTINCT id) FROM words) + 1) / (df + 1)) AS tfidf
    FROM words GROUP BY id, token"""
