"""DuckDB reference queries for the exact plans in :mod:`scoreloom.plans.metrics`."""

from scoreloom.plans import common_sql as common

_SEGMENT = "unnest(['all', coalesce('state:' || addr_state, 'no_state')]) AS segment"

_DEFAULTS = f"""{common.loan_scoring_cte("loan_gbm", common.LABELLED_LOANS)},
    pairs AS (SELECT {_SEGMENT}, bad_loan = 1 AS y, outputs[2] AS p FROM scored)"""

_RATES = f"""{common.loan_scoring_cte("rate_gbm", "(FROM loans WHERE isfinite(int_rate))")},
    pairs AS (SELECT {_SEGMENT}, int_rate AS y, outputs[1] AS p FROM scored)"""

_LABELLED_CYCLES = f"(FROM {common.DISTINCT_CYCLES} WHERE cool_cond_y IN (3, 100, 20))"
_MCC = "(tp::DOUBLE * tn - fp::DOUBLE * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0)"
_LABEL_COUNTS = "count(*) FILTER (y) AS n_pos, count(*) FILTER (NOT y) AS n_neg"
_RANK_SUM_AUC = "(avg(rank_p) FILTER (y) - (count(*) FILTER (y) + 1) / 2) / nullif(count(*) FILTER (NOT y), 0) AS auc"


def _mean_rank(value: str, group: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY {group}, {value})"
    return f"rank() OVER (PARTITION BY {group} ORDER BY {value}) + ({tie_count} - 1) / 2 AS rank_{value}"


METRIC_AUC_GINI = f"""{_DEFAULTS}
    SELECT segment, {_LABEL_COUNTS}, {_RANK_SUM_AUC}, 2 * auc - 1 AS gini
    FROM (SELECT *, {_mean_rank("p", "segment")} FROM pairs) GROUP BY segment"""

METRIC_AUCPR = f"""{_DEFAULTS}
    SELECT segment, count(*) AS n, count(*) FILTER (y) AS n_pos, avg(prec) FILTER (y) AS aucpr
    FROM (SELECT *, avg(y::INT) OVER (PARTITION BY segment ORDER BY p DESC) AS prec FROM pairs) GROUP BY segment"""

METRIC_CONFUSION = f"""{_DEFAULTS}
    SELECT segment, count(*) FILTER (p >= 0.5 AND y) AS tp, count(*) FILTER (p >= 0.5 AND NOT y) AS fp,
           count(*) FILTER (p < 0.5 AND y) AS fn, count(*) FILTER (p < 0.5 AND NOT y) AS tn,
           5 * tp / nullif(5 * tp + fn + 4 * fp, 0) AS f05, 2 * tp / nullif(2 * tp + fn + fp, 0) AS f1,
           5 * tp / nullif(5 * tp + 4 * fn + fp, 0) AS f2, {_MCC} AS mcc, (tp + tn) / count(*) AS accuracy
    FROM pairs GROUP BY segment"""

METRIC_THRESHOLD_CURVE = f"""{_DEFAULTS}
    SELECT *, tp / (tp + fp) AS prec, tp / nullif(tp + fn, 0) AS recall, fp / nullif(fp + tn, 0) AS fpr,
           2 * tp / (2 * tp + fp + fn) AS f1, {_MCC} AS mcc
    FROM (SELECT DISTINCT dense_rank() OVER flagged AS place, p AS threshold,
                 count(*) FILTER (y) OVER flagged AS tp, count(*) FILTER (NOT y) OVER flagged AS fp,
                 count(*) FILTER (y) OVER () - tp AS fn, count(*) FILTER (NOT y) OVER () - fp AS tn
          FROM pairs WHERE segment = 'all' WINDOW flagged AS (ORDER BY p DESC))"""

METRIC_ACCURACY_LOGLOSS = f"""{common.cycle_scoring_cte("cooler_glm", _LABELLED_CYCLES)}
    SELECT rig_id, {common.COOLER_ACCURACY_AND_LOSS} FROM scored GROUP BY rig_id"""

METRIC_MACRO_AUC = f"""{common.cycle_scoring_cte("cooler_gbm", _LABELLED_CYCLES)},
    pairs AS (
        SELECT class_label, cool_cond_y::VARCHAR = class_label AS y, outputs[place] AS p
        FROM (SELECT unnest(classes) AS class_label, generate_subscripts(classes, 1) AS place FROM model)
        LEFT JOIN scored ON true)
    SELECT *, avg(auc) OVER () AS macro_auc
    FROM (SELECT class_label, {_LABEL_COUNTS}, {_RANK_SUM_AUC}
          FROM (SELECT *, {_mean_rank("p", "class_label")} FROM pairs) GROUP BY class_label)"""

METRIC_REGRESSION_GINI = f"""{_RATES}
    SELECT segment, count(*) AS n, if(min(y) < max(y), covar_pop(y, rank_p) / covar_pop(y, rank_y), NULL) AS gini
    FROM (SELECT *, {_mean_rank("p", "segment")}, {_mean_rank("y", "segment")} FROM pairs) GROUP BY segment"""

METRIC_REGRESSION_ERRORS = f"""{_RATES}
    SELECT segment, count(*) AS n, avg((y - p) ** 2) AS mse, sqrt(mse) AS rmse,
           if(min(y) < max(y), 1 - mse / var_pop(y), NULL) AS r2, avg(abs(y - p)) AS mae,
           if(bool_or(y < 0 OR p < 0), NULL, sqrt(avg((ln(1 + abs(y)) - ln(1 + abs(p))) ** 2))) AS rmsle
    FROM pairs GROUP BY segment"""

METRIC_PERCENT_ERRORS = f"""{_RATES}
    SELECT segment, count(*) AS n, count(r) AS n_nonzero, avg(r) AS mape, sqrt(avg(r * r)) AS rmspe, median(r) AS mer,
           avg(200 * abs(y - p) / nullif(abs(y) + abs(p), 0)) AS smape
    FROM (SELECT *, 100 * abs((y - p) / nullif(y, 0)) AS r FROM pairs) GROUP BY segment"""

_ALL_DEFAULT_MODELS = " UNION ALL ".join(
    f"""({common.loan_scoring_cte(model_id, common.LABELLED_LOANS)}
         SELECT model_id, model_uuid, bad_loan = 1 AS y, outputs[2] AS p, outputs[bad_loan + 1] AS q
         FROM model LEFT JOIN scored ON true)"""
    for model_id in ("loan_glm", "loan_gbm", "loan_gbm_large")
)

MODELS_COMPARE = f"""
    SELECT *, row_number() OVER (ORDER BY auc DESC NULLS LAST, model_id)::INT AS place
    FROM (SELECT model_id, model_uuid, count(y) AS n, {_RANK_SUM_AUC},
                 avg(-ln(greatest(q, 1e-15))) FILTER (q IS NOT NULL) AS logloss
          FROM (SELECT *, {_mean_rank("p", "model_id")} FROM ({_ALL_DEFAULT_MODELS})) GROUP BY model_id, model_uuid)"""
