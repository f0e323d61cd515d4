"""DuckDB reference queries that compute the sink contents of :mod:`scoreloom.plans.streams` from the same input."""

from scoreloom.plans import common_sql as common
from scoreloom.plans.tables import SENSORS

_SCORING_FEED = common.scoring_cte(
    "cooler_gbm", "sensor_feed", common.split_csv_fields("raw_line")
)
_IS_SCORED = "(len(texts) <= 16 AND n_bad = 0)"

FEED_STREAM_SCORE = f"""{_SCORING_FEED}
    SELECT msg_id, 'Real-Time Score: ' || {common.COOLER_LINE} AS line FROM scored WHERE {_IS_SCORED}
    UNION ALL SELECT NULL, 'Real-Time Score: {common.COOLER_HEADER}'"""

FEED_STREAM_PUBLISH = f"""{_SCORING_FEED}
    SELECT 'cooler_scores' AS topic, msg_id, '{common.COOLER_HEADER}:' || {common.COOLER_LINE} AS message
    FROM scored WHERE {_IS_SCORED}"""

FEED_STREAM_COUNTERS = f"""{_SCORING_FEED}
    SELECT rig_id, count(*) AS rows_read, count(*) FILTER {_IS_SCORED} AS rows_scored,
           count(*) FILTER (NOT {_IS_SCORED}) AS rows_rejected,
           count(*) FILTER ({_IS_SCORED} AND predicted_class = '3') AS n_3,
           count(*) FILTER ({_IS_SCORED} AND predicted_class = '100') AS n_100,
           count(*) FILTER ({_IS_SCORED} AND predicted_class = '20') AS n_20
    FROM scored GROUP BY rig_id"""

POLLED_FEED_SCORE_ONCE = f"""{_SCORING_FEED},
    successes AS (
        SELECT DISTINCT ON (msg_id) msg_id, outputs, model_uuid, created_time
        FROM scored, model WHERE len(texts) = 16 AND n_bad = 0)
    SELECT msg_id, if(outputs IS NULL, 'failure', 'success') AS status,
           (outputs IS NOT NULL)::BIGINT AS num_rows_scored,
           model_uuid, created_time AS model_created_time, {common.COOLER_OUTPUTS}
    FROM (SELECT DISTINCT msg_id FROM sensor_feed) LEFT JOIN successes USING (msg_id)"""

KEYED_LINES_STREAM_UPSERT = f"""{common.keyed_line_scoring_cte("loan_gbm")}
    SELECT row_key, line_id, sent_at, outputs[2] AS bad_loan_1
    FROM scored WHERE len(fields) = 17 AND n_bad = 0 AND NOT {common.is_missing("row_key")}
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY sent_at DESC NULLS LAST, line_id DESC) = 1"""

RECORD_FILES_STREAM_ROUTE = f"""{common.record_file_scoring_cte("cooler_gbm")}
    SELECT file_id, 'success' AS route, records AS record_count, 'text/csv' AS mime_type, model_uuid
    FROM outcomes, model WHERE succeeded
    UNION ALL SELECT file_id, if(succeeded, 'original', 'failure'), NULL, NULL, NULL FROM outcomes"""

_RECONCILED_RECORDS = f"""(
    SELECT *, entry_no - (len([1 FOR name IN header IF {common.parse_number("name")} IS NOT NULL]) = 0)::INT AS record_no,
           if(list_sort(header) = {sorted(SENSORS)}, 'name', 'position') AS binding
    FROM {common.NON_EMPTY_SENSOR_LINES} WHERE layout IN ('csv', 'csv_bare') AND record_no >= 0)"""
_RECONCILED_INPUTS = f"if(binding = 'name', [fields[list_position(header, name)] FOR name IN {SENSORS}], fields)"

POLLED_FILES_SCORE = f"""{common.scoring_cte("cooler_gbm", _RECONCILED_RECORDS, _RECONCILED_INPUTS)}
    SELECT file_id, record_no, binding, {common.COOLER_OUTPUTS} FROM scored
    QUALIFY bool_and(len(fields) = 16 AND n_bad = 0) OVER (PARTITION BY file_id)"""

POLLED_FILES_PLUGIN_SCORE = f"""{common.record_file_scoring_cte("cooler_glm")}
    SELECT file_id, if(succeeded, 'success', 'failure') AS status, if(succeeded, records, 0) AS num_rows_scored,
           {common.COOLER_OUTPUTS}
    FROM (SELECT *, if(succeeded, first_outputs, NULL) AS outputs FROM outcomes WHERE layout = 'csv')"""

_FIRST_ROWS = (
    f"(FROM {common.NON_EMPTY_SENSOR_LINES} WHERE layout = 'csv_bare' AND entry_no = 0)"
)

POLLED_FILES_FIRST_ROW_SCORE = f"""{common.scoring_cte("cooler_glm", _FIRST_ROWS, "fields")}
    SELECT file_id, unnest(string_split('{common.COOLER_HEADER}', ',')) || '_pred' AS attribute,
           unnest(outputs) AS score
    FROM scored WHERE len(fields) = 16 AND n_bad = 0"""

REQUESTS_STREAM_REPLY = f"""{common.REQUEST_RESPONSES_CTE}
    SELECT request_id, rpc_id, status,
           CASE WHEN status != 'ok' THEN 0 WHEN method != 'score' THEN 5
                WHEN explained THEN 6 ELSE 2 END AS result_size,
           if(status = 'ok' AND method = 'score', outputs[2], NULL) AS p_true
    FROM answers"""

METRIC_STREAM_DAILY = f"""{common.cycle_scoring_cte("cooler_gbm", common.DISTINCT_CYCLES)}
    SELECT ts::DATE AS cycle_date, {common.COOLER_ACCURACY_AND_LOSS}
    FROM scored WHERE cool_cond_y IN (3, 100, 20) AND ts IS NOT NULL GROUP BY ALL"""
