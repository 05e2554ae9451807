"""Reference SQL for the exact evaluation queries."""

from scoremill.queries.common_sql import (
    ALL_NUMERIC_FEATURES,
    CHAMPION_SCORES,
    FEATURES,
    TIME_SPLIT,
    all_scores_sql,
    auc_by_group_sql,
    known,
)

_CHAMPION_SCORES_WITH_SPLIT = (
    f"(SELECT *, {TIME_SPLIT} AS split FROM {CHAMPION_SCORES})"
)

ROC_AUC = f"SELECT split, n, events, auc FROM {auc_by_group_sql(_CHAMPION_SCORES_WITH_SPLIT, 'split')}"
GINI = f"SELECT split, n, events, gini FROM {auc_by_group_sql(_CHAMPION_SCORES_WITH_SPLIT, 'split')}"

_ALL_MODEL_SCORES = f"""(
    SELECT *, {TIME_SPLIT} AS split FROM {all_scores_sql(FEATURES, "sk_id_curr, target, applied_at", ALL_NUMERIC_FEATURES)})"""
EVALUATION_METRICS = f"""
SELECT model_name,
    max(auc) FILTER (split = 'train') AS train_auc, max(auc) FILTER (split = 'test') AS test_auc,
    max(gini) FILTER (split = 'train') AS train_gini, max(gini) FILTER (split = 'test') AS test_gini
FROM scorecard_terms LEFT JOIN {auc_by_group_sql(_ALL_MODEL_SCORES, "model_name, split")} USING (model_name) GROUP BY model_name"""

_SEGMENTS = f"""(
    SELECT target, margin, unnest(['contract_type', 'channel', 'branch_code']) AS segment_by,
        unnest([contract_type, channel, branch_code]) AS segment
    FROM {CHAMPION_SCORES} JOIN applications USING (sk_id_curr, target))"""
SEGMENT_AUC = f"SELECT * FROM {auc_by_group_sql(_SEGMENTS, 'segment_by, segment')}"

CLASSIFICATION_REPORT = f"""
WITH counts AS (
    SELECT split, label, count(*) FILTER (target = label) AS support, count(*) FILTER (prediction = label) AS predicted,
        count(*) FILTER (target = label AND prediction = label) AS hits
    FROM (SELECT *, unnest([0, 1]) AS label FROM {_CHAMPION_SCORES_WITH_SPLIT}) GROUP BY split, label
), classes AS (
    SELECT *, coalesce(hits / nullif(predicted, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM counts)
SELECT split, label::VARCHAR AS report_row, p AS "precision", r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT split, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM classes GROUP BY split
UNION ALL
SELECT split, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY split
UNION ALL
SELECT split, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
    sum(f * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY split"""

ROC_CURVE = f"""
SELECT row_number() OVER above AS point_no, margin,
    (sum(bad) OVER above)::BIGINT AS true_positives, (sum(good) OVER above)::BIGINT AS false_positives,
    sum(bad) OVER above / nullif(sum(bad) OVER (), 0) AS tpr, sum(good) OVER above / nullif(sum(good) OVER (), 0) AS fpr
FROM (SELECT margin, sum(target) AS bad, sum(1 - target) AS good FROM {CHAMPION_SCORES} GROUP BY margin)
WINDOW above AS (ORDER BY margin DESC)"""

KS_STATISTIC = f"""
SELECT split, n, events, max(gap) / nullif(events * (n - events), 0) AS ks,
    CASE WHEN ks IS NOT NULL THEN first(margin ORDER BY gap DESC, margin) END AS at_margin
FROM (
    SELECT split, margin, count(*) OVER whole AS n, (sum(target) OVER whole)::BIGINT AS events,
        abs(sum(1 - target) OVER below * events - sum(target) OVER below * (n - events)) AS gap
    FROM {_CHAMPION_SCORES_WITH_SPLIT}
    WINDOW whole AS (PARTITION BY split), below AS (PARTITION BY split ORDER BY margin))
GROUP BY split, n, events"""

GAINS_TABLE = f"""
SELECT *, events / n AS event_rate,
    sum(events) OVER (ORDER BY decile) / nullif(sum(events) OVER (), 0) AS captured_share,
    events / n / (nullif(sum(events) OVER (), 0) / sum(n) OVER ()) AS lift
FROM (
    SELECT decile, count(*) AS n, sum(target)::BIGINT AS events, min(margin) AS min_margin, max(margin) AS max_margin
    FROM (
        SELECT *, (10 * (rank() OVER (ORDER BY margin DESC) - 1) // count(*) OVER () + 1)::INTEGER AS decile
        FROM {CHAMPION_SCORES})
    GROUP BY decile)"""

CALIBRATION_TABLE = f"""
SELECT least(floor(20 * probability), 19)::INTEGER AS band, count(*) AS n, sum(target)::BIGINT AS events,
    avg(probability) AS mean_probability, avg(target) AS event_rate, avg((probability - target) ** 2) AS brier
FROM {CHAMPION_SCORES} GROUP BY band"""

CUTOFF_STRATEGY = f"""
SELECT DISTINCT ON (score) score AS cutoff,
    count(*) OVER approved AS n_approved, count(*) OVER approved / count(*) OVER () AS approval_rate,
    (sum(target) OVER approved)::BIGINT AS approved_events, avg(target) OVER approved AS bad_rate,
    sum(amount) OVER approved AS approved_amount, sum(amount * target) OVER approved AS defaulted_amount
FROM {CHAMPION_SCORES}
JOIN (SELECT sk_id_curr, coalesce({known("amt_loan")}, 0) AS amount FROM applications) USING (sk_id_curr)
WINDOW approved AS (ORDER BY score DESC)"""

CHAMPION_CHALLENGER_SWAP = f"""
SELECT champion_approves, challenger_approves, count(*) AS n, sum(target)::BIGINT AS events, avg(target) AS event_rate
FROM (
    SELECT sk_id_curr, target, bool_or(approves AND model_name = 'champion') AS champion_approves,
        bool_or(approves AND model_name = 'challenger') AS challenger_approves
    FROM (
        SELECT *,
            5 * row_number() OVER (PARTITION BY model_name ORDER BY margin, sk_id_curr)
                <= 4 * count(*) OVER (PARTITION BY model_name) AS approves
        FROM {all_scores_sql("applications", "sk_id_curr, target")})
    GROUP BY ALL)
GROUP BY ALL"""
