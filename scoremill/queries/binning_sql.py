"""Reference SQL for the binning queries that need no optimisation step."""

from scoremill.queries.common_sql import FORM_COLUMN_TYPES, buckets, cells

PREBIN_CATEGORICAL = f"""
SELECT *,
    CASE
        WHEN 50 * n >= sum(n) OVER (PARTITION BY feature)
            THEN row_number() OVER (PARTITION BY feature ORDER BY n DESC, category) - 1
        ELSE -2
    END::INTEGER AS prebin
FROM (
    SELECT feature, text AS category, count(*) AS n FROM {cells("applications", "sk_id_curr", numbers=[])}
    WHERE text IS NOT NULL GROUP BY ALL)"""

APPLY_BUCKETS = f"""
SELECT sk_id_curr, {", ".join(f"max(bucket) FILTER (feature = '{name}') AS {name}" for name in FORM_COLUMN_TYPES)}
FROM {buckets("applications", "sk_id_curr")} GROUP BY sk_id_curr"""
