"""SQL equivalents of the scoring queries."""

from scoremill.queries.common_sql import (
    ALL_NUMERIC_FEATURES,
    CHAMPION_SCORES,
    LATEST_VERSIONS,
    FEATURES,
    SCORECARD_WOE,
    TERMS,
    ROUNDED_POINTS,
    all_scores_sql,
    buckets,
    feature_points_sql,
    scores,
    join_history_sql,
)

PREDICT_PROBABILITY = (
    f"SELECT sk_id_curr, margin, probability, prediction FROM {CHAMPION_SCORES}"
)

PREDICT_CLASS = f"SELECT sk_id_curr, model_name, prediction FROM {all_scores_sql(FEATURES, 'sk_id_curr', ALL_NUMERIC_FEATURES)}"

APPLICATION_POINTS = f"SELECT sk_id_curr, score, 100 - 20 / ln(2) * margin AS exact_score FROM {CHAMPION_SCORES}"

REASON_CODES = f"""
SELECT sk_id_curr,
    row_number() OVER (PARTITION BY sk_id_curr ORDER BY best - points DESC, feature)::INTEGER AS reason_no,
    feature, bucket, best - points AS points_lost
FROM {feature_points_sql("applications", "sk_id_curr")}
JOIN (
    SELECT model_name, feature, max({ROUNDED_POINTS}) AS best
    FROM {TERMS} JOIN {SCORECARD_WOE} USING (model_name, feature) GROUP BY ALL
) USING (model_name, feature)
WHERE model_name = 'champion' AND best > points
QUALIFY reason_no <= 3"""

# All columns of the points table except the bucket labels.
POINTS_WITHOUT_LABELS = f"""
SELECT model_name, feature, bucket, n, woe, coef, coef * woe AS contribution, {ROUNDED_POINTS} AS points
FROM (
    SELECT model_name, feature, bucket, coalesce(n, 0) AS n, coalesce(woe, 0) AS woe
    FROM (
        SELECT model_name, feature, bucket, count(*) AS n
        FROM {buckets(FEATURES, "sk_id_curr", ALL_NUMERIC_FEATURES)} JOIN {TERMS} USING (feature) GROUP BY ALL)
    FULL JOIN {SCORECARD_WOE} USING (model_name, feature, bucket))
JOIN {TERMS} USING (model_name, feature)
UNION ALL
SELECT model_name, term, 0, (SELECT count(*) FROM applications), 0, coef, 0, 0
FROM scorecard_terms WHERE term = 'const'"""

SCORE_FROM_SAVED_MODEL = f"""
SELECT sk_id_curr, message_id, margin, probability, prediction, score
FROM {scores("extended", join_history_sql(LATEST_VERSIONS), "sk_id_curr, message_id", ALL_NUMERIC_FEATURES)}"""
