"""Shared DuckDB SQL fragments for the reference queries that the plans are tested against.

The SQL shares no logic with the library: it reads the ``models`` table directly and traverses each tree node by node.
It is intended for small tables and favours obvious correctness over performance.
"""

from collections.abc import Sequence

from scoreloom.plans.tables import CHURN_INPUTS, LOAN_INPUT_TYPES, LOAN_INPUTS, SENSORS

DISTINCT_CYCLES = "(SELECT DISTINCT * FROM sensor_cycles)"
LABELLED_LOANS = "(FROM loans WHERE bad_loan IN (0, 1))"
COOLER_HEADER = "cool_cond_y.3,cool_cond_y.100,cool_cond_y.20"
COOLER_OUTPUTS = "outputs[1] AS p_3, outputs[2] AS p_100, outputs[3] AS p_20"
COOLER_LINE = "printf('%.6f,%.6f,%.6f', outputs[1], outputs[2], outputs[3])"
LOAN_OUTPUTS = "outputs[1] AS bad_loan_0, outputs[2] AS bad_loan_1"
COOLER_ACCURACY_AND_LOSS = """count(*) AS n, avg((predicted_class = cool_cond_y::VARCHAR)::INT) AS accuracy,
    avg(-ln(greatest(outputs[list_position([3, 100, 20], cool_cond_y)], 1e-15))) AS logloss"""

_TEXT_COLUMNS = {
    "intl_plan",
    *(name for name, data_type in LOAN_INPUT_TYPES.items() if data_type == "STRING"),
}


def finite(value: str) -> str:
    return f"CASE WHEN isfinite({value}::DOUBLE) THEN {value}::DOUBLE END"


def is_missing(text: str) -> str:
    return f"coalesce(lower({text}) IN ('', 'null'), true)"


def parse_number(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {finite(f'TRY_CAST({text} AS DOUBLE)')} END"


def typed(value: str, input_type: str) -> str:
    return f"""CASE {input_type}
        WHEN 'Bool' THEN CASE WHEN {value} IN (0, 1) THEN {value} END
        WHEN 'Float64' THEN {value}
        WHEN 'Float32' THEN {finite(f"TRY_CAST({value} AS FLOAT)")}
        WHEN 'Int32' THEN CASE WHEN TRY_CAST({value} AS INT) = {value} THEN {value} END
        WHEN 'Int64' THEN CASE WHEN TRY_CAST({value} AS BIGINT) = {value} THEN {value} END END"""


def to_text_list(columns: Sequence[str]) -> str:
    """Build SQL that casts typed columns to a list of strings without losing precision."""
    return f"[{', '.join(name if name in _TEXT_COLUMNS else f'({finite(name)})::VARCHAR' for name in columns)}]"


def split_csv_fields(line: str) -> str:
    quoted_pattern = '"(?:[^"]|"")*"'
    return f"""list_transform(regexp_extract_all({line} || ',', '({quoted_pattern}|[^,]*),', 1),
        lambda f: CASE WHEN regexp_full_match(f, '{quoted_pattern}') THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def file_lines_subquery(files: str) -> str:
    """Build a subquery that explodes ``body`` into ``line`` and a zero-based ``line_no``, keeping other columns."""
    return rf"""(
        SELECT * EXCLUDE (body, parts), regexp_replace(unnest(parts), '\r?\n$', '') AS line,
               generate_subscripts(parts, 1) - 1 AS line_no
        FROM (SELECT *, regexp_extract_all(body, '[^\n]*\n|[^\n]+') AS parts FROM {files}))"""


def unpivot_subquery(table: str, columns: Sequence[str], id_cols: str = "NULL") -> str:
    """Build a subquery that unpivots numeric columns into ``column_no``, ``column_name`` and ``value``."""
    return f"""(SELECT {id_cols}, unnest(range({len(columns)})) AS column_no, unnest({list(columns)}) AS column_name,
                       unnest([{", ".join(map(finite, columns))}]) AS value FROM {table})"""


def scoring_cte(
    model_id: str, source: str, inputs_sql: str, models_table: str = "models"
) -> str:
    """Build a WITH clause ending in ``scored``, given an expression for each row's list of input strings.

    ``scored`` adds ``texts``, ``n_bad``, ``bad_fields``, ``margins``, ``outputs`` and ``predicted_class`` to each row.
    """
    return f"""WITH RECURSIVE
    model AS (FROM {models_table} WHERE model_id = '{model_id}'),
    definitions AS (SELECT unnest(features, max_depth := 2), generate_subscripts(features, 1) AS feature_no FROM model),
    tree_nodes AS (SELECT unnest(nodes, recursive := true) FROM model),
    source AS MATERIALIZED (SELECT *, {inputs_sql} AS texts, row_number() OVER () AS k FROM {source}),
    parsed AS MATERIALIZED (
        SELECT k, i.*, CASE WHEN NOT {is_missing("texts[place]")} THEN texts[place] END AS txt,
               CASE WHEN input_type = 'Bool' AND lower(trim(txt)) IN ('true', 'yes', 'false', 'no')
                    THEN (lower(trim(txt)) IN ('true', 'yes'))::DOUBLE ELSE {parse_number("texts[place]")} END AS raw
        FROM source, (SELECT unnest(inputs, recursive := true), generate_subscripts(inputs, 1) AS place FROM model) i),
    cells AS MATERIALIZED (
        SELECT *, {typed("raw", "input_type")} AS num, input_type != 'Str' AND txt IS NOT NULL AND num IS NULL AS bad
        FROM parsed),
    feature_values AS MATERIALIZED (
        SELECT a.k, feature, feature_no, coalesce(CASE kind
            WHEN 'plain' THEN a.num
            WHEN 'total' THEN a.num + b.num
            WHEN 'lookup' THEN codes[list_position(levels, a.txt)]
            WHEN 'bins' THEN if(a.num IS NULL, NULL, codes[1 + len(list_filter(cuts, lambda c: c < a.num))])
            END, fallback) AS value
        FROM definitions JOIN cells a ON a.input_name = args[1]
        LEFT JOIN cells b ON b.k = a.k AND b.input_name = args[2]),
    walk AS (
        SELECT k, tree, node FROM source, tree_nodes WHERE node = 0
        UNION ALL
        SELECT k, tree, CASE WHEN value IS NULL THEN missing_node
                             WHEN value <= threshold THEN low_node ELSE high_node END
        FROM walk JOIN tree_nodes USING (tree, node) JOIN feature_values USING (k, feature)),
    linear_terms AS (
        SELECT k, margin, feature, feature_no, weight * (value - centre) AS term
        FROM feature_values JOIN (SELECT unnest(weights, recursive := true) FROM model) USING (feature)),
    terms AS (
        SELECT k, generate_subscripts(intercepts, 1) - 1 AS margin, unnest(intercepts) AS term FROM source, model
        UNION ALL SELECT k, margin, term FROM linear_terms
        UNION ALL SELECT k, margin, leaf FROM walk JOIN tree_nodes USING (tree, node) WHERE feature IS NULL),
    summed AS (
        SELECT k, list(total ORDER BY margin) AS margins, max(total) AS top
        FROM (SELECT k, margin, sum(term) AS total FROM terms GROUP BY ALL) GROUP BY k),
    linked AS (
        SELECT k, n_bad, bad_fields, margins, list_transform(margins, lambda m: exp(m - top)) AS powers,
               CASE WHEN n_bad > 0 THEN NULL
                    WHEN link_kind = 'identity' THEN margins
                    WHEN link_kind = 'logistic' THEN [1 - 1 / (1 + exp(-top)), 1 / (1 + exp(-top))]
                    ELSE list_transform(powers, lambda p: p / list_sum(powers)) END AS outputs,
               classes[list_position(outputs, list_max(outputs))] AS predicted_class
        FROM (SELECT link_kind, classes FROM model), summed JOIN (
            SELECT k, count(*) FILTER (bad) AS n_bad,
                   string_agg(input_name, ',' ORDER BY place) FILTER (bad) AS bad_fields
            FROM cells GROUP BY k) USING (k)),
    scored AS MATERIALIZED (FROM source JOIN linked USING (k))"""


def loan_scoring_cte(model_id: str, source: str = "loans") -> str:
    excluded = ("int_rate", "installment") if model_id == "rate_gbm" else ()
    return scoring_cte(
        model_id,
        source,
        to_text_list([name for name in LOAN_INPUTS if name not in excluded]),
    )


def cycle_scoring_cte(model_id: str, source: str) -> str:
    return scoring_cte(model_id, source, to_text_list(SENSORS))


ACCOUNT_SCORING_CTE = scoring_cte(
    "churn_gbm", "churn_accounts", to_text_list(CHURN_INPUTS)
)

# Extends ``scoring_cte`` with ``shapley``: feature contributions, then the bias, keyed by k, margin and feature_no.
# Each leaf is treated as a cooperative game among the features on its path, and all coalitions are enumerated.
TREE_SHAPLEY = """
    routes AS (
        SELECT tree, 0 AS node, []::STRUCT(parent INT, child INT)[] AS steps FROM tree_nodes WHERE node = 0
        UNION ALL
        SELECT tree, child, list_append(steps, {parent: node, child: child})
        FROM routes JOIN (SELECT tree, node, unnest([low_node, high_node]) AS child
                          FROM tree_nodes WHERE feature IS NOT NULL) USING (tree, node)),
    leaves AS (
        SELECT tree, node, margin, leaf, steps, cover / sum(cover) OVER (PARTITION BY tree) AS reach
        FROM routes JOIN tree_nodes USING (tree, node) WHERE feature IS NULL),
    tests AS (
        SELECT k, s.tree, s.node, s.margin, s.leaf, feature_no, round(product(c.cover / p.cover), 15) AS share,
               bool_and(s.child = CASE WHEN value IS NULL THEN p.missing_node
                                       WHEN value <= p.threshold THEN p.low_node ELSE p.high_node END)::INT AS passed
        FROM (SELECT tree, node, margin, leaf, unnest(steps, recursive := true) FROM leaves) s
        JOIN tree_nodes p ON p.tree = s.tree AND p.node = s.parent
        JOIN tree_nodes c ON c.tree = s.tree AND c.node = s.child
        JOIN feature_values v ON v.feature = p.feature
        GROUP BY ALL),
    games AS (
        SELECT margin, leaf, players, list(k) AS ks
        FROM (SELECT k, tree, node, margin, leaf,
                     list_sort(list({f: feature_no, passed: passed, share: share})) AS players FROM tests GROUP BY ALL)
        GROUP BY tree, node, margin, leaf, players),
    payouts AS (
        SELECT ks, margin, players[i].f AS feature_no, leaf * (players[i].passed - players[i].share) * list_sum([
            factorial(bit_count(s)) * factorial((len(players) - 1 - bit_count(s))::INT) / factorial(len(players)::INT)
            * list_product([if(j = i, 1, if((s >> (j - 1)) & 1 = 1, players[j].passed, players[j].share))
                            FOR j IN range(1, len(players) + 1)])
            FOR s IN range(1 << len(players)) IF (s >> (i - 1)) & 1 = 0]) AS amount
        FROM (SELECT *, generate_subscripts(players, 1) AS i FROM games)),
    biases AS (
        SELECT margin, intercepts[margin + 1] + sum(leaf * reach) AS bias
        FROM leaves, model GROUP BY margin, intercepts),
    shapley AS (
        SELECT k, margin, feature_no, feature, coalesce(amount, 0) AS contribution
        FROM (FROM feature_values, biases) LEFT JOIN (
            SELECT k, margin, feature_no, sum(amount) AS amount
            FROM (SELECT unnest(ks) AS k, * EXCLUDE (ks) FROM payouts) GROUP BY ALL) USING (k, margin, feature_no)
        UNION ALL
        SELECT k, margin, len(features) + 1, 'bias', bias FROM source, model, biases)"""

_REQUESTS = "(SELECT request_id, CASE WHEN json_valid(body) THEN body END AS call FROM score_requests)"
_REQUEST_INPUTS = """list_transform(['Int''l Plan', 'Day Charge', 'Eve Charge', 'Night Charge', 'Intl Charge',
    'CustServ Calls'], lambda name: json_extract_string(call, '/params/row/' || name))"""

# A WITH clause ending in ``answers``: the scored JSON requests with their response status.
REQUEST_RESPONSES_CTE = f"""{scoring_cte("churn_gbm", _REQUESTS, _REQUEST_INPUTS)},
    answers AS (
        SELECT *, json_extract_string(call, '/method') AS method,
               coalesce(json_extract(call, '/params/pred_contribs')::VARCHAR = 'true', false) AS explained,
               CASE WHEN json_type(call, '/id') LIKE '%BIGINT'
                    THEN TRY_CAST(json_extract_string(call, '/id') AS BIGINT) END AS rpc_id,
               CASE WHEN json_type(call) IS DISTINCT FROM 'OBJECT' THEN 'bad_request'
                    WHEN method = 'get_transformed_column_names' THEN 'ok'
                    WHEN method IS DISTINCT FROM 'score' THEN 'unknown_method'
                    WHEN json_type(call, '/params/row') IS DISTINCT FROM 'OBJECT' OR n_bad > 0 THEN 'bad_params'
                    ELSE 'ok' END AS status
        FROM scored)"""

NON_EMPTY_SENSOR_LINES = f"""(
    SELECT file_id, layout, line, {split_csv_fields("line")} AS fields, row_number() OVER in_file - 1 AS entry_no,
           first({split_csv_fields("line")}) OVER in_file AS header
    FROM {file_lines_subquery("sensor_files")} WHERE line != '' WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no))"""


def record_file_scoring_cte(model_id: str) -> str:
    """Build a WITH clause ending in ``scored`` for the sensor files' records and ``outcomes`` for the files."""
    records_sql = f"""(
        SELECT *, entry_no - (layout = 'csv')::INT AS record_no,
               CASE WHEN layout = 'jsonl' AND json_valid(line) THEN line END AS object
        FROM {NON_EMPTY_SENSOR_LINES} WHERE layout != 'csv' OR entry_no > 0)"""
    inputs_sql = f"""CASE layout
        WHEN 'csv' THEN [list_reverse(fields)[list_position(list_reverse(header), name)] FOR name IN {SENSORS}]
        WHEN 'jsonl' THEN [json_extract_string(object, '/' || name) FOR name IN {SENSORS}]
        ELSE fields END"""
    return f"""{scoring_cte(model_id, records_sql, inputs_sql)},
    outcomes AS (
        SELECT file_id, f.layout, count(k) AS records, first(outputs ORDER BY record_no) AS first_outputs,
               any_value(body IS NOT NULL AND f.layout IN ('csv', 'csv_bare', 'jsonl')) AND bool_and(k IS NULL OR
                   n_bad = 0 AND CASE f.layout
                       WHEN 'csv' THEN len(fields) = len(header) AND list_has_all(header, {SENSORS})
                       WHEN 'jsonl' THEN json_type(object) IS NOT DISTINCT FROM 'OBJECT'
                       ELSE len(fields) = 16 END) AS succeeded
        FROM sensor_files f LEFT JOIN scored USING (file_id) GROUP BY ALL)"""


def keyed_line_scoring_cte(model_id: str) -> str:
    lines_sql = "(SELECT *, string_split(raw_line, ',') AS fields, fields[1] AS row_key FROM loan_lines)"
    return scoring_cte(model_id, lines_sql, "fields[2:]")


def lagged_readings_subquery(max_lag: int) -> str:
    """Build a subquery with each distinct timestamped cycle's ``reading`` and a list of ``max_lag`` prior readings."""
    lags_sql = ", ".join(
        f"lag(reading, {offset}) OVER series" for offset in range(1, max_lag + 1)
    )
    return f"""(SELECT *, [{lags_sql}] AS earlier
        FROM (SELECT cycle_id, rig_id, ts, {finite("cool_pwr_pct")} AS reading
              FROM {DISTINCT_CYCLES} WHERE ts IS NOT NULL)
        WINDOW series AS (PARTITION BY rig_id ORDER BY ts, cycle_id))"""
