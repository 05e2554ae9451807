"""SQL equivalents of the jobs whose results can be expressed in SQL."""

from scoremill.queries.common_sql import (
    ALL_NUMERIC_FEATURES,
    HISTORY_ROWS,
    scores,
    join_history_sql,
)

# Each (application, day) pair gets a surrogate key and a copy of the history available as of that day.
_POINT_IN_TIME_HISTORY = """(
    SELECT history.* REPLACE (day_key AS sk_id_curr)
    FROM {} AS history JOIN days ON history.sk_id_curr = applicant AND loaded_on <= valid_from)"""
_APPLICATIONS_BY_DAY = """(
    SELECT applications.* REPLACE (day_key AS sk_id_curr), applicant, valid_from
    FROM applications JOIN days ON applications.sk_id_curr = applicant)"""

JOB_SCORE_BACKFILL = f"""
    WITH days AS MATERIALIZED (
        SELECT *, row_number() OVER () AS day_key
        FROM (
            SELECT sk_id_curr AS applicant, applied_at::DATE AS valid_from FROM applications
            UNION
            SELECT sk_id_curr, loaded_on FROM applications JOIN {HISTORY_ROWS} USING (sk_id_curr)
            WHERE loaded_on > applied_at)),
    known AS MATERIALIZED {join_history_sql(_APPLICATIONS_BY_DAY, _POINT_IN_TIME_HISTORY.format)},
    changes AS (
        SELECT *, score - lag(score) OVER (PARTITION BY applicant ORDER BY valid_from) AS score_change
        FROM {scores("extended", "known", "applicant, valid_from", ALL_NUMERIC_FEATURES)})
    SELECT applicant AS sk_id_curr, valid_from,
        lead(valid_from) OVER (PARTITION BY applicant ORDER BY valid_from) AS valid_to, score, score_change
    FROM changes WHERE score_change IS DISTINCT FROM 0"""
