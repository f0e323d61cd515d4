"""DuckDB reference queries for the plans in :mod:`scoreloom.plans.scoring`."""

from scoreloom.plans import common_sql as common
from scoreloom.plans.tables import CHURN_INPUTS, CREDIT_COLUMNS

SCORE_CLASS_LABEL = f"""{common.cycle_scoring_cte("cooler_glm", "sensor_cycles")}
    SELECT cycle_id, {common.COOLER_OUTPUTS}, predicted_class, list_max(outputs) AS probability FROM scored"""

SCORE_REGRESSION = f"{common.loan_scoring_cte('rate_gbm')} SELECT id, outputs[1] AS prediction FROM scored"

SCORE_LARGE_ENSEMBLE = f"""{common.loan_scoring_cte("loan_gbm_large")}
    SELECT id, margins[1] AS margin, {common.LOAN_OUTPUTS} FROM scored"""

SCORE_PLUGIN_ROWS = f"""{common.ACCOUNT_SCORING_CTE}
    SELECT account_id, outputs[1] AS p_stay, outputs[2] AS p_leave FROM scored"""

SCORE_PLUGIN_BATCHES = f"{common.loan_scoring_cte('loan_gbm')} SELECT id, {common.LOAN_OUTPUTS} FROM scored"

SQL_FUNCTION_SCORE = f"""{common.loan_scoring_cte("loan_gbm")}
    SELECT coalesce('state:' || addr_state, 'no_state') AS segment, count(*) AS n_loans, avg(outputs[2]) AS mean_risk,
           max(outputs[2]) AS max_risk, count(*) FILTER (outputs[2] >= 0.5) AS n_high
    FROM scored GROUP BY ALL"""

KEYED_LINES_SCORE = f"""{common.keyed_line_scoring_cte("loan_gbm")}
    SELECT line_id, row_key, if(len(fields) != 17, 'wrong_arity', if(n_bad > 0, 'bad_field', 'scored')) AS status,
           if(len(fields) != 17, 1, n_bad)::INT AS errors, if(status = 'bad_field', bad_fields, NULL) AS bad_fields,
           if(status = 'scored', outputs[1], NULL) AS bad_loan_0, if(status = 'scored', outputs[2], NULL) AS bad_loan_1
    FROM scored"""

KEYED_LINES_RUN_STATS = f"""
    SELECT count(*) AS rows_read, count(*) FILTER (status = 'scored') AS rows_scored,
           count(*) FILTER (status != 'scored') AS rows_rejected, coalesce(sum(errors), 0)::BIGINT AS errors
    FROM ({KEYED_LINES_SCORE})"""

KEYED_LINES_MERGE_SCORES = f"""
    SELECT id, coalesce(revised, original) AS bad_loan_1, line_id
    FROM ({common.loan_scoring_cte("loan_glm")} SELECT id, outputs[2] AS original FROM scored)
    LEFT JOIN ({common.keyed_line_scoring_cte("loan_glm")}
        SELECT row_key, line_id, outputs[2] AS revised FROM scored WHERE len(fields) = 17 AND n_bad = 0
        QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY sent_at DESC NULLS LAST, line_id DESC) = 1
    ) ON row_key = id::VARCHAR"""

_CREDIT_CELL = (
    f"[{', '.join(CREDIT_COLUMNS)}][list_position({CREDIT_COLUMNS}, input_name)]"
)

MODEL_INPUT_AUDIT = f"""
    WITH wanted AS (
        SELECT model_id, (generate_subscripts(inputs, 1) - 1)::INT AS input_index, unnest(inputs, recursive := true)
        FROM models WHERE target_name = 'default_next_month'),
    cells AS (
        SELECT wanted.*, row_no, {_CREDIT_CELL} AS txt, {common.is_missing("txt")} AS missing,
               {common.parse_number("txt")} AS raw
        FROM wanted LEFT JOIN credit_accounts ON true)
    SELECT model_id, input_index, input_name, input_type, input_name IN {CREDIT_COLUMNS} AS present,
           count(row_no) AS n_rows, count(row_no) FILTER (missing) AS n_missing,
           count(*) FILTER (NOT missing AND input_type != 'Str'
                            AND {common.typed("raw", "input_type")} IS NULL) AS n_bad,
           n_rows - n_missing - n_bad AS n_ok
    FROM cells GROUP BY model_id, input_index, input_name, input_type"""


def _credit_account_scoring_cte(model_id: str) -> str:
    names_sql = f"(SELECT [item.input_name FOR item IN inputs] AS names FROM models WHERE model_id = '{model_id}')"
    return common.scoring_cte(
        model_id,
        f"(FROM credit_accounts, {names_sql})",
        f"[{_CREDIT_CELL} FOR input_name IN names]",
    )


PREDICT_APPEND = f"""{_credit_account_scoring_cte("credit_gbm")}
    SELECT row_no, {", ".join(CREDIT_COLUMNS)},
           (SELECT last(model_id ORDER BY created_time, model_id) FROM models
            WHERE target_name = 'default_next_month') AS model_id,
           outputs[1] AS p_0, outputs[2] AS p_1
    FROM scored"""

PREDICTIONS_POSITIONAL_JOIN = f"""{_credit_account_scoring_cte("credit_glm")}
    SELECT row_number() OVER (ORDER BY row_no) - 1 AS pos, row_no, id, outputs[1] AS p_0, outputs[2] AS p_1
    FROM scored"""

REQUESTS_REPLY = f"""{common.REQUEST_RESPONSES_CTE}, {common.TREE_SHAPLEY},
    elements AS (
        SELECT k, 'score' AS method, false AS explained, generate_subscripts(outputs, 1) AS place,
               unnest(outputs) AS result_number, NULL::VARCHAR AS result_name FROM scored
        UNION ALL SELECT k, 'score', true, feature_no, contribution, NULL FROM shapley
        UNION ALL SELECT k, 'get_transformed_column_names', explained, feature_no, NULL, feature
        FROM answers, definitions)
    SELECT request_id, coalesce(place - 1, 0)::INT AS pos, rpc_id, status, result_number, result_name
    FROM answers LEFT JOIN (SELECT *, 'ok' AS status FROM elements) USING (k, method, explained, status)"""

SCORE_TYPED_OUTPUTS = f"""{common.scoring_cte("churn_typed", "churn_accounts", common.to_text_list(CHURN_INPUTS), "typed_models")}
    SELECT account_id, predicted_class, (predicted_class = 'True.')::INT AS class_no,
           predicted_class = 'True.' AS leaving, scored.outputs[1]::FLOAT AS p_false, scored.outputs[2] AS p_true,
           if(n_bad = 0, floor(margins[1] * model.outputs[6].factor)::BIGINT, NULL) AS risk_points
    FROM scored, model"""
