"""SQL equivalents of the raw table queries."""

from scoremill.queries.common_sql import (
    CLEAN_APPLICATIONS,
    FEATURES,
    FORM_NUMERIC_FEATURES,
    FORM_CATEGORICAL_FEATURES,
    HISTORY_TABLES,
    TIME_SPLIT,
    cells,
    known,
    scores,
)

SCAN_PARQUET = f"SELECT * FROM {CLEAN_APPLICATIONS}"

SCAN_PARQUET_COLUMNS = f"""
SELECT * FROM (
    SELECT 'bureau' AS table_name, sk_id_curr, days_credit, {known("amt_credit_sum_debt")} AS amt_credit_sum_debt,
        credit_day_overdue
    FROM bureau
    UNION ALL BY NAME
    SELECT 'credit_card_balance' AS table_name, sk_id_curr, {known("amt_balance")} AS amt_balance,
        amt_credit_limit_actual, {known("amt_drawings_atm_current")} AS amt_drawings_atm_current
    FROM credit_card_balance
    UNION ALL BY NAME
    SELECT 'installments_payments' AS table_name, sk_id_curr, {known("amt_payment")} AS amt_payment, payment_seq
    FROM installments_payments
    UNION ALL BY NAME
    SELECT 'pos_cash_balance' AS table_name, sk_id_curr, {known("cnt_instalment_future")} AS cnt_instalment_future,
        sk_dpd
    FROM pos_cash_balance
    UNION ALL BY NAME
    SELECT 'previous_applications' AS table_name, sk_id_curr, {known("amt_application")} AS amt_application,
        {known("amt_credit")} AS amt_credit
    FROM previous_applications)
WHERE sk_id_curr IS NOT NULL"""

SINK_PARQUET = f"SELECT *, {TIME_SPLIT} AS split FROM {FEATURES}"

SINK_CSV = f"""
SELECT sk_id_curr, channel, probability, score FROM {scores("champion", "applications", "sk_id_curr, channel")}"""

SELECT_BY_TYPE = f"SELECT sk_id_curr, {', '.join(FORM_NUMERIC_FEATURES + FORM_CATEGORICAL_FEATURES)} FROM {CLEAN_APPLICATIONS}"

PROFILE_FEATURES = f"""
SELECT feature, 'numeric' AS kind, count(sk_id_curr) - count(number) AS n_missing,
    count(DISTINCT number) AS n_distinct, min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
    list(number ORDER BY number NULLS LAST)[(count(number) + 1) // 2] AS median_value
FROM (SELECT unnest({FORM_NUMERIC_FEATURES}) AS feature) LEFT JOIN {cells("applications", "sk_id_curr")} USING (feature)
GROUP BY feature
UNION ALL BY NAME
SELECT feature, 'categorical' AS kind, coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS n_missing,
    count(text) AS n_distinct, first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_category
FROM (SELECT unnest({FORM_CATEGORICAL_FEATURES}) AS feature)
LEFT JOIN (SELECT feature, text, count(*) AS n FROM {cells("applications", "sk_id_curr")} GROUP BY ALL) USING (feature)
GROUP BY feature"""

VALIDATE_HISTORY = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) - count(sk_id_curr) AS null_key_rows,
        count(sk_id_curr) FILTER (
            sk_id_curr NOT IN (SELECT sk_id_curr FROM applications UNION SELECT sk_id_curr FROM incoming_applications)
        ) AS orphan_rows,
        count(*) - (
            SELECT count(*) FROM (SELECT DISTINCT COLUMNS(lambda name: name <> 'payment_seq') FROM {table})
        ) AS repeated_rows,
        (SELECT count(*) FROM applications ANTI JOIN {table} USING (sk_id_curr)) AS applications_without,
        (
            SELECT coalesce(max(n), 0) FROM (SELECT count(sk_id_curr) AS n FROM {table} GROUP BY sk_id_curr)
        ) AS max_rows_per_key
    FROM {table}""" for table in HISTORY_TABLES)
