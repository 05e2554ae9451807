"""Reference SQL for weight of evidence (WoE) encoding and feature selection."""

from scoremill.queries.common_sql import (
    FORM_NUMERIC_FEATURES,
    FORM_COLUMN_TYPES,
    DEDUPLICATED_MESSAGES,
    auc_by_group_sql,
    buckets,
    cells,
    weights,
)

WOE_FIT = f"SELECT * FROM {weights()}"

WOE_TRANSFORM = f"""
SELECT message_id, sk_id_curr,
    {", ".join(f"coalesce(max(woe) FILTER (feature = '{name}'), 0) AS {name}" for name in FORM_COLUMN_TYPES)}
FROM {buckets(DEDUPLICATED_MESSAGES, "message_id, sk_id_curr")} LEFT JOIN {weights()} USING (feature, bucket)
GROUP BY message_id, sk_id_curr"""

_APPLICATIONS_WITH_QUARTER = "(SELECT *, date_trunc('quarter', applied_at)::DATE AS quarter_start FROM applications)"
WOE_BY_QUARTER = f"""
SELECT feature, quarter_start, bucket, own.n, own.events, own.woe, overall.woe AS overall_woe,
    sum(own.iv_part) OVER (PARTITION BY feature, quarter_start) AS quarter_iv
FROM {weights(_APPLICATIONS_WITH_QUARTER, "quarter_start")} own JOIN {weights()} overall USING (feature, bucket)"""

IV_FILTER = f"""
SELECT feature, iv, iv > 0.05 AS kept,
    CASE WHEN kept THEN row_number() OVER (PARTITION BY kept ORDER BY list_position({list(FORM_COLUMN_TYPES)}, feature))
    END::INTEGER AS kept_no
FROM (
    SELECT feature, coalesce(sum(iv_part), 0) AS iv
    FROM (SELECT unnest({list(FORM_COLUMN_TYPES)}) AS feature) LEFT JOIN {weights()} USING (feature) GROUP BY feature)"""

CORRELATION_MATRIX = f"""
WITH encoded AS MATERIALIZED (
    SELECT sk_id_curr, feature, woe
    FROM {buckets("applications", "sk_id_curr")} JOIN {weights()} USING (feature, bucket))
SELECT *
FROM (SELECT feature_a, unnest({list(FORM_COLUMN_TYPES)}) AS feature_b FROM (SELECT unnest({list(FORM_COLUMN_TYPES)}) AS feature_a))
LEFT JOIN (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
        CASE WHEN min(a.woe) < max(a.woe) AND min(b.woe) < max(b.woe) THEN corr(a.woe, b.woe) END AS correlation
    FROM encoded a JOIN encoded b USING (sk_id_curr) GROUP BY ALL
) USING (feature_a, feature_b)"""

_NON_NULL_NUMERIC_VALUES = f"(SELECT * FROM {cells('applications', 'target', texts=[])} WHERE number IS NOT NULL)"
FEATURE_GINI = f"""
SELECT feature, coalesce(n, 0) AS n, coalesce(events, 0) AS events, auc, gini
FROM (SELECT unnest({FORM_NUMERIC_FEATURES}) AS feature) LEFT JOIN {auc_by_group_sql(_NON_NULL_NUMERIC_VALUES, "feature", "number")} USING (feature)"""
