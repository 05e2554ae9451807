"""SQL equivalents of the drift and backtest queries."""

from scoremill.queries.common_sql import (
    CHAMPION_SCORES,
    LATEST_VERSIONS,
    auc_by_group_sql,
    buckets,
    feature_points_sql,
    scores,
)

_LATEST_VERSIONS_WITH_MONTH = f"(SELECT *, date_trunc('month', applied_at)::DATE AS month_start FROM {LATEST_VERSIONS})"
_RECENT_SCORES = scores(
    "champion", _LATEST_VERSIONS_WITH_MONTH, "sk_id_curr, month_start"
)


def _psi_sql(baseline: str, recent: str) -> str:
    """Build SQL for ``n, n_unseen, psi`` per feature and month from two relations with ``feature`` and ``bucket``."""
    return f"""(
        WITH expected AS (
            SELECT feature, bucket, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS e
            FROM {baseline} GROUP BY feature, bucket
        ), actual AS (
            SELECT feature, month_start, bucket, count(*) AS n,
                count(*) / sum(count(*)) OVER (PARTITION BY feature, month_start) AS a
            FROM {recent} GROUP BY feature, month_start, bucket)
        SELECT feature, month_start, sum(n)::BIGINT AS n, coalesce(sum(n) FILTER (e IS NULL), 0)::BIGINT AS n_unseen,
            sum((greatest(a, 1e-4) - greatest(e, 1e-4)) * ln(greatest(a, 1e-4) / greatest(e, 1e-4))) AS psi
        FROM (SELECT * FROM expected JOIN (SELECT DISTINCT feature, month_start FROM actual) USING (feature))
        FULL JOIN actual USING (feature, month_start, bucket)
        GROUP BY feature, month_start)"""


def _score_bands_sql(relation: str) -> str:
    return f"(SELECT *, 'score' AS feature, (SELECT count(*) FROM edges WHERE edge < score) AS bucket FROM {relation})"


SCORE_STABILITY = f"""
WITH labelled AS MATERIALIZED {CHAMPION_SCORES}, arriving AS MATERIALIZED {_RECENT_SCORES},
edges AS (
    SELECT unnest([ordered[(len(ordered) * tenth + 9) // 10] FOR tenth IN range(1, 10)]) AS edge
    FROM (SELECT list(score ORDER BY score) AS ordered FROM labelled))
SELECT month_start, n, mean_score, psi
FROM {_psi_sql(_score_bands_sql("labelled"), _score_bands_sql("arriving"))}
JOIN (SELECT month_start, avg(score) AS mean_score FROM arriving GROUP BY month_start) USING (month_start)"""

FEATURE_STABILITY = f"SELECT * FROM {_psi_sql(buckets('applications', 'sk_id_curr'), buckets(_LATEST_VERSIONS_WITH_MONTH, 'month_start'))}"

SCORE_SHIFT_BY_FEATURE = f"""
SELECT *, mean_points - baseline_points AS shift
FROM (
    SELECT feature, month_start, count(*) AS n, avg(points) AS mean_points
    FROM {feature_points_sql(_LATEST_VERSIONS_WITH_MONTH, "month_start")} WHERE model_name = 'champion' GROUP BY ALL)
LEFT JOIN (
    SELECT feature, avg(points) AS baseline_points
    FROM {feature_points_sql("applications", "sk_id_curr")} WHERE model_name = 'champion' GROUP BY ALL
) USING (feature)"""

OUTCOME_BACKTEST = f"""
WITH followed AS MATERIALIZED (
    SELECT * FROM {_RECENT_SCORES}
    LEFT JOIN (
        SELECT sk_id_curr, last(target ORDER BY observed_at, outcome_id) AS target FROM loan_outcomes GROUP BY ALL
    ) USING (sk_id_curr))
SELECT month_start, count(*) AS n_scored, count(target) AS n_labelled, count(*) FILTER (target = 1) AS events,
    avg(probability) FILTER (target IS NOT NULL) AS mean_probability, any_value(auc) AS auc
FROM followed LEFT JOIN {auc_by_group_sql("(SELECT * FROM followed WHERE target IS NOT NULL)", "month_start")} USING (month_start)
GROUP BY month_start"""
