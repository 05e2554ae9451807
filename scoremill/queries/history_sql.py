"""SQL equivalents of the history feature queries."""

from scoremill.queries.common_sql import (
    ALL_NUMERIC_FEATURES,
    FEATURES,
    FORM_CATEGORICAL_FEATURES,
    HISTORY_ROWS,
    history_features_sql,
    known,
    join_history_sql,
)

HISTORY_SEMI_JOIN = f"""
SELECT sk_id_curr, days_credit, {known("amt_credit_sum_debt")} AS amt_credit_sum_debt, credit_day_overdue
FROM bureau SEMI JOIN applications USING (sk_id_curr)"""

AGG_BUREAU = f"SELECT * FROM {history_features_sql('bureau')} SEMI JOIN applications USING (sk_id_curr)"
AGG_CREDIT_CARD = f"SELECT * FROM {history_features_sql('credit_card_balance')} SEMI JOIN applications USING (sk_id_curr)"
AGG_INSTALLMENTS = f"SELECT * FROM {history_features_sql('installments_payments')}"
AGG_POS_CASH = f"SELECT * FROM {history_features_sql('pos_cash_balance')}"
AGG_PREVIOUS_APPLICATIONS = (
    f"SELECT * FROM {history_features_sql('previous_applications')}"
)

LAST_N_MEAN = f"""
SELECT sk_id_curr, len(paid) AS n_rows, list_avg(paid[:3]) AS avg_last_3, list_avg(paid[:6]) AS avg_last_6,
    list_avg(paid[:12]) AS avg_last_12
FROM (
    SELECT sk_id_curr, list({known("amt_payment")} ORDER BY days_paid DESC NULLS LAST, payment_seq DESC) AS paid
    FROM installments_payments WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr)"""

ENRICH_LEFT_JOIN = f"""
SELECT * FROM (SELECT sk_id_curr, target FROM applications) LEFT JOIN {history_features_sql("bureau")} USING (sk_id_curr)"""

FEATURE_TABLE = f"SELECT * FROM {FEATURES}"

PROJECT_FEATURES_LABEL = (
    f"SELECT * EXCLUDE (sk_id_curr, applied_at, target), target FROM {FEATURES}"
)

SPLIT_SHAPES = f"""
WITH sizes AS (
    SELECT round_even(count(*) / 2, 0)::BIGINT AS drawn, (drawn + 4) // 5 AS held_out,
        {len(ALL_NUMERIC_FEATURES) + len(FORM_CATEGORICAL_FEATURES)} AS n_features
    FROM applications)
SELECT split, n_rows, n_features + 3 AS n_columns, n_features
FROM (SELECT unnest(['train', 'test']) AS split, unnest([drawn - held_out, held_out]) AS n_rows, n_features FROM sizes)
WHERE n_rows > 0"""

_POINT_IN_TIME_HISTORY = """(
    SELECT past.* FROM {} past JOIN applications USING (sk_id_curr) WHERE loaded_on <= applied_at::DATE)"""
_LATE_ROWS = f"""(
    SELECT sk_id_curr, count(*) FILTER (loaded_on > applied_at::DATE) AS late_rows
    FROM applications LEFT JOIN {HISTORY_ROWS} USING (sk_id_curr) GROUP BY sk_id_curr)"""
FEATURE_TABLE_AS_OF = (
    f"SELECT * FROM {join_history_sql(_LATE_ROWS, _POINT_IN_TIME_HISTORY.format)}"
)

_LOADED_KEYS = f"""(
    SELECT sk_id_curr, max(loaded_on) AS last_loaded_on,
        CASE
            WHEN max(loaded_on) < DATE '2025-01-01' THEN 'unchanged'
            WHEN min(loaded_on) < DATE '2025-01-01' THEN 'updated'
            ELSE 'inserted'
        END AS change_kind
    FROM {HISTORY_ROWS} WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr)"""
FEATURE_STORE_MERGE = f"SELECT * FROM {join_history_sql(_LOADED_KEYS)}"
