"""Shared fragments for the reference SQL. Each function returns a parenthesised DuckDB subquery or an expression.

The statements favour verifiability over performance: they join rules to rows and sort entire tables.
"""

from collections.abc import Callable, Sequence

from scoremill.operators.history import HISTORY_FEATURES
from scoremill.sources.schemas import FORM_SCHEMA

FORM_COLUMN_TYPES = dict(field.split() for field in FORM_SCHEMA.split(", "))
FORM_NUMERIC_FEATURES = [
    name for name, data_type in FORM_COLUMN_TYPES.items() if data_type != "string"
]
FORM_CATEGORICAL_FEATURES = [
    name for name, data_type in FORM_COLUMN_TYPES.items() if data_type == "string"
]
ALL_NUMERIC_FEATURES = [*FORM_NUMERIC_FEATURES, *HISTORY_FEATURES]

TIME_SPLIT = (
    "CASE WHEN applied_at < TIMESTAMP '2024-07-01' THEN 'train' ELSE 'test' END"
)


def known(column: str) -> str:
    """Return an expression that converts NaN to null."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


CLEAN_APPLICATIONS = "(SELECT * REPLACE ({}) FROM applications)".format(
    ", ".join(
        f"{known(name)} AS {name}"
        for name, data_type in FORM_COLUMN_TYPES.items()
        if data_type == "double"
    )
)
DEDUPLICATED_MESSAGES = "(SELECT DISTINCT ON (message_id) * FROM incoming_applications)"
LATEST_VERSIONS = """(
    SELECT * FROM incoming_applications
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY applied_at DESC, message_id DESC) = 1)"""

_HISTORY_AGGREGATES = {
    "bureau": f"""
        count(days_credit) AS bureau_loan_count,
        avg(days_credit) AS avg_days_credit,
        coalesce(sum({known("amt_credit_sum_debt")}), 0) AS total_debt_amount,
        avg({known("amt_credit_sum_debt")}) AS avg_debt_amount,
        coalesce(sum(credit_day_overdue), 0)::BIGINT AS total_overdue_days,
        avg(credit_day_overdue) AS avg_overdue_days""",
    "credit_card_balance": f"""
        avg({known("amt_balance")}) AS avg_monthly_balance,
        avg(amt_credit_limit_actual) AS avg_credit_limit,
        coalesce(sum({known("amt_drawings_atm_current")}), 0) AS sum_atm_drawings,
        avg({known("amt_drawings_atm_current")}) AS avg_atm_drawings""",
    "installments_payments": f"""
        avg({known("amt_payment")}) AS avg_payment_amount,
        list_avg(list({known("amt_payment")} ORDER BY payment_seq DESC)[:3]) AS avg_last_3_payments""",
    "pos_cash_balance": f"""
        avg({known("cnt_instalment_future")}) AS avg_remaining_instalments,
        max(sk_dpd) AS max_dpd,
        avg(sk_dpd) AS avg_dpd""",
    "previous_applications": f"""
        count({known("amt_application")}) AS previous_app_count,
        avg({known("amt_application")}) AS avg_previous_app_amount,
        coalesce(sum({known("amt_credit")}), 0) AS sum_previous_app_credit,
        avg({known("amt_credit")}) AS avg_previous_app_credit""",
}
HISTORY_TABLES = list(_HISTORY_AGGREGATES)
HISTORY_ROWS = "({})".format(
    " UNION ALL ".join(
        f"SELECT sk_id_curr, loaded_on FROM {name}" for name in HISTORY_TABLES
    )
)


def history_features_sql(table: str, source: str | None = None) -> str:
    """Aggregate a history table into features per non-null key, reading from ``source`` instead if provided."""
    return f"(SELECT sk_id_curr, {_HISTORY_AGGREGATES[table]} FROM {source or table} WHERE sk_id_curr IS NOT NULL GROUP BY ALL)"


def join_history_sql(source: str, resolve_table: Callable[[str], str] = str) -> str:
    """Left join all 19 history features onto ``source``."""
    joins = " ".join(
        f"LEFT JOIN {history_features_sql(table, resolve_table(table))} USING (sk_id_curr)"
        for table in HISTORY_TABLES
    )
    return f"(SELECT * FROM {source} {joins})"


FEATURES = join_history_sql(CLEAN_APPLICATIONS)


def cells(
    source: str,
    keep: str,
    numbers: Sequence[str] = FORM_NUMERIC_FEATURES,
    texts: Sequence[str] = FORM_CATEGORICAL_FEATURES,
) -> str:
    """Unpivot features to long format: the ``keep`` columns, ``feature``, and its value in ``number`` or ``text``."""
    structs = [
        f"{{feature: '{name}', number: {known(f'{name}::DOUBLE')}, text: NULL::VARCHAR}}"
        for name in numbers
    ]
    structs += [
        f"{{feature: '{name}', number: NULL::DOUBLE, text: {name}}}" for name in texts
    ]
    return f"(SELECT {keep}, unnest([{', '.join(structs)}], recursive := true) FROM {source})"


def buckets(
    source: str, keep: str, numbers: Sequence[str] = FORM_NUMERIC_FEATURES
) -> str:
    """Apply the current bins, returning the ``keep`` columns, ``feature`` and ``bucket`` per source row and feature."""
    return f"""(
        SELECT {keep}, feature,
            CASE
                WHEN number IS NOT NULL THEN len([cut FOR cut IN cuts IF cut <= number])
                WHEN text IS NOT NULL
                    THEN coalesce([entry.bucket FOR entry IN category_map IF entry.category = text][1], other_bucket)
                ELSE -1
            END::INTEGER AS bucket
        FROM {cells(source, keep, numbers)} JOIN feature_bins USING (feature))"""


def weights(source: str = "applications", by: str = "") -> str:
    """Compute counts, ``woe`` and ``iv_part`` per form feature and non-empty bucket, optionally grouped by ``by``."""
    by = f", {by}" if by else ""
    return f"""(
        SELECT * EXCLUDE (good, bad), ln(good / bad) AS woe, (good - bad) * ln(good / bad) AS iv_part
        FROM (
            SELECT *,
                (non_events + 1e-4) / (sum(non_events) OVER (PARTITION BY feature {by}) + 2e-4) AS good,
                (events + 1e-4) / (sum(events) OVER (PARTITION BY feature {by}) + 2e-4) AS bad
            FROM (
                SELECT feature {by}, bucket, count(*) AS n, sum(target)::BIGINT AS events,
                    sum(1 - target)::BIGINT AS non_events
                FROM {buckets(source, f"target {by}")} GROUP BY ALL)))"""


TERMS = """(
    SELECT model_name, term AS feature, coef, bucket_woe, count(*) OVER (PARTITION BY model_name) - 1 AS k,
        max(coef) FILTER (term = 'const') OVER (PARTITION BY model_name) AS intercept
    FROM scorecard_terms QUALIFY term <> 'const')"""
SCORECARD_WOE = "(SELECT model_name, term AS feature, unnest(bucket_woe, recursive := true) FROM scorecard_terms)"
ROUNDED_POINTS = (
    "round_even(100 / k - 20 / ln(2) * (coef * woe + intercept / k), 0)::INTEGER"
)


def feature_points_sql(
    source: str, keep: str, numbers: Sequence[str] = FORM_NUMERIC_FEATURES
) -> str:
    """Compute ``bucket``, ``woe`` and integer ``points`` per source row, model and feature."""
    return f"""(
        SELECT *, {ROUNDED_POINTS} AS points
        FROM (
            SELECT {keep}, model_name, feature, bucket, coef, k, intercept, coalesce(woe, 0) AS woe
            FROM {buckets(source, keep, numbers)} JOIN {TERMS} USING (feature)
            LEFT JOIN {SCORECARD_WOE} USING (model_name, feature, bucket)))"""


def all_scores_sql(
    source: str, keep: str, numbers: Sequence[str] = FORM_NUMERIC_FEATURES
) -> str:
    """Compute ``margin, probability, prediction, score`` per model and source row. ``keep`` must form a unique key."""
    return f"""(
        SELECT *, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::INTEGER AS prediction
        FROM (
            SELECT {keep}, model_name, round(any_value(intercept) + sum(coef * woe), 9) AS margin,
                sum(points)::INTEGER AS score
            FROM {feature_points_sql(source, keep, numbers)} GROUP BY ALL))"""


def scores(
    model: str, source: str, keep: str, numbers: Sequence[str] = FORM_NUMERIC_FEATURES
) -> str:
    """Filter ``all_scores_sql`` to a single model."""
    return f"(SELECT * FROM {all_scores_sql(source, keep, numbers)} WHERE model_name = '{model}')"


CHAMPION_SCORES = scores("champion", "applications", "sk_id_curr, target, applied_at")


def auc_by_group_sql(source: str, by: str, score_col: str = "margin") -> str:
    """Compute ``n, events, auc, gini`` per group from the sum of the events' mid-ranks (the Mann-Whitney statistic)."""
    return f"""(
        SELECT *, 2 * auc - 1 AS gini
        FROM (
            SELECT {by}, count(*) AS n, sum(target)::BIGINT AS events,
                (sum(target * mid_rank) - events * (events + 1) / 2) / nullif(events * (n - events), 0) AS auc
            FROM (
                SELECT *,
                    rank() OVER (PARTITION BY {by} ORDER BY {score_col})
                        + (count(*) OVER (PARTITION BY {by}, {score_col}) - 1) / 2 AS mid_rank
                FROM {source})
            GROUP BY {by}))"""
