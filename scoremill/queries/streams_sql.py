"""SQL equivalents of the streaming jobs' output tables after all input rows have been processed."""

from scoremill.queries.common_sql import (
    ALL_NUMERIC_FEATURES,
    LATEST_VERSIONS,
    DEDUPLICATED_MESSAGES,
    history_features_sql,
    scores,
    weights,
    join_history_sql,
)

STREAM_BUREAU_FEATURES = f"SELECT * FROM {history_features_sql('bureau')}"

STREAM_LAST_PAYMENTS = f"""
SELECT *
FROM (SELECT sk_id_curr, count(*) AS n_rows, max(payment_seq) AS last_payment_seq FROM installments_payments GROUP BY 1)
JOIN {history_features_sql("installments_payments")} USING (sk_id_curr)"""

STREAM_WOE = f"SELECT feature, bucket, n, events, woe FROM {weights()}"

STREAM_SCORE_APPLICATIONS = f"""
SELECT message_id, sk_id_curr, probability, prediction, score
FROM {scores("extended", join_history_sql(DEDUPLICATED_MESSAGES), "message_id, sk_id_curr", ALL_NUMERIC_FEATURES)}"""

STREAM_CURRENT_SCORES = f"""
SELECT sk_id_curr, message_id, n_versions, probability, score
FROM {scores("champion", LATEST_VERSIONS, "sk_id_curr, message_id")}
JOIN (SELECT sk_id_curr, count(*) AS n_versions FROM {DEDUPLICATED_MESSAGES} GROUP BY sk_id_curr) USING (sk_id_curr)"""

STREAM_SCORE_MONITOR = f"""
SELECT applied_at::DATE AS applied_on, channel, count(*) AS n, count(*) FILTER (prediction = 1) AS n_flagged,
    count(*) FILTER (received_at > applied_at + INTERVAL 24 HOURS) AS n_late, avg(probability) AS mean_probability
FROM {scores("champion", DEDUPLICATED_MESSAGES, "message_id, applied_at, received_at, channel")} GROUP BY ALL"""

STREAM_OUTCOME_MATCH = f"""
SELECT message_id, outcome_id, sk_id_curr, target, probability, prediction
FROM {scores("champion", DEDUPLICATED_MESSAGES, "message_id, sk_id_curr, applied_at")}
JOIN (SELECT DISTINCT * FROM loan_outcomes) USING (sk_id_curr)
WHERE observed_at BETWEEN applied_at AND applied_at + INTERVAL 365 DAYS"""
