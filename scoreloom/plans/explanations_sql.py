"""DuckDB reference queries for the plans in :mod:`scoreloom.plans.explanations`."""

from scoreloom.plans import common_sql as common
from scoreloom.plans.tables import SENSORS

SHAPLEY_LINEAR = f"""{common.loan_scoring_cte("loan_glm")}
    SELECT id, 'contrib_' || feature AS feature, linear_terms.term AS contribution
    FROM source JOIN linear_terms USING (k)
    UNION ALL SELECT id, 'contrib_bias', intercepts[1] FROM source, model"""

SHAPLEY_TREES = f"""{common.ACCOUNT_SCORING_CTE}, {common.TREE_SHAPLEY}
    SELECT account_id, 'contrib_' || feature AS feature, contribution FROM source JOIN shapley USING (k)"""

_EXPLAINING_CYCLES = f"{common.cycle_scoring_cte('cooler_gbm', common.DISTINCT_CYCLES)}, {common.TREE_SHAPLEY}"
_CONTRIBUTORS = [*(f"{index}_{name}" for index, name in enumerate(SENSORS)), "bias"]

SHAPLEY_TREES_MULTICLASS = f"""{_EXPLAINING_CYCLES}
    SELECT cycle_id, classes[margin + 1] AS class_name,
           {", ".join(f"sum(contribution) FILTER (feature = '{name}') AS contrib_{name}" for name in _CONTRIBUTORS)}
    FROM model, source JOIN shapley USING (k) GROUP BY ALL"""

INTERPRET_MULTICLASS_IMPORTANCE = f"""{_EXPLAINING_CYCLES}
    SELECT feature, importance, importance / nullif(max(importance) OVER (), 0) AS relative_importance,
           row_number() OVER (ORDER BY importance DESC, feature_no)::INT AS place
    FROM (SELECT feature, feature_no, coalesce(sum(abs(contribution)) / count(DISTINCT k), 0) AS importance
          FROM definitions LEFT JOIN shapley USING (feature, feature_no) GROUP BY ALL)"""

SHAPLEY_REASON_CODES = f"""{common.loan_scoring_cte("loan_glm")}
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY t.term DESC, feature_no)::INT AS place, feature,
           t.term AS contribution, outputs[2] AS bad_loan_1
    FROM scored JOIN linear_terms t USING (k) WHERE t.term > 0 QUALIFY place <= 3"""

INTERPRET_IMPORTANCE = f"""{common.loan_scoring_cte("loan_gbm")}, {common.TREE_SHAPLEY}
    SELECT feature, importance, importance / nullif(max(importance) OVER (), 0) AS relative_importance,
           row_number() OVER (ORDER BY importance DESC, feature_no)::INT AS place
    FROM (SELECT feature, feature_no, coalesce(avg(abs(contribution)), 0) AS importance
          FROM definitions LEFT JOIN shapley USING (feature, feature_no) GROUP BY ALL)"""

_SWEPT = ["int_rate", "dti", "revol_util"]
_LOANS_AT_DECILES = f"""(
    SELECT * REPLACE ({", ".join(f"if(swept = '{name}', grid_value, {name}) AS {name}" for name in _SWEPT)})
    FROM loans, (
        SELECT swept, decile, sorted[(decile * len(sorted) + 9) // 10] AS grid_value
        FROM range(1, 10) r(decile), (
            SELECT column_name AS swept, list(value ORDER BY value) AS sorted
            FROM {common.unpivot_subquery("loans", _SWEPT)} WHERE value IS NOT NULL GROUP BY ALL)))"""

INTERPRET_PARTIAL_DEPENDENCE = f"""{common.loan_scoring_cte("loan_gbm", _LOANS_AT_DECILES)}
    SELECT swept AS input_name, decile::INT AS decile, grid_value, avg(outputs[2]) AS mean_prediction,
           stddev_pop(outputs[2]) AS stddev_prediction
    FROM scored GROUP BY ALL"""

INTERPRET_TIMESERIES = f"""{common.scoring_cte("power_forecast", common.lagged_readings_subquery(3), "earlier::VARCHAR[]")}
    SELECT rig_id, date_trunc('week', ts)::DATE AS week_start, count(*) AS n,
           sqrt(avg((reading - outputs[1]) ** 2)) AS rmse, avg(abs(reading - outputs[1])) AS mae
    FROM scored WHERE reading IS NOT NULL GROUP BY ALL"""
