"""Explicit schemas for streaming and CSV sources, where schema inference is not available."""

from scoremill.functions.csv_lines import DOUBLE, BIGINT

FORM_SCHEMA = (
    "contract_type string, amt_income double, amt_loan double, amt_annuity double, amt_goods double, "
    "term_months bigint, income_type string, education string, family_status string, housing string, "
    "owns_home string, occupation string, employer_sector string, channel string, branch_code string, "
    "age_days bigint, employed_days bigint, address_months bigint, phone_months bigint, children bigint, "
    "household_size double, car_age double, region_grade bigint, city_grade bigint, floor_area double, "
    "agency_score_a double, agency_score_b double, agency_score_c double, reseller_score bigint, "
    "enquiries_year double, has_phone bigint, has_guarantor bigint, remark string"
)

STREAM_SCHEMAS = {
    "applications": f"sk_id_curr bigint, target bigint, applied_at timestamp_ntz, {FORM_SCHEMA}",
    "incoming_applications": (
        f"message_id bigint, sk_id_curr bigint, applied_at timestamp_ntz, received_at timestamp_ntz, {FORM_SCHEMA}"
    ),
    "loan_outcomes": "outcome_id bigint, sk_id_curr bigint, target bigint, observed_at timestamp_ntz",
    "bureau": (
        "sk_id_bureau bigint, sk_id_curr bigint, credit_status string, credit_kind string, days_credit bigint, "
        "credit_day_overdue bigint, amt_credit_sum double, amt_credit_sum_debt double, loaded_on date"
    ),
    "installments_payments": (
        "payment_seq bigint, sk_id_prev bigint, sk_id_curr bigint, instalment_no bigint, days_paid bigint, "
        "amt_payment double, loaded_on date"
    ),
}

BUREAU_CSV_SCHEMA = {
    "sk_id_curr": BIGINT,
    "days_credit": BIGINT,
    "amt_credit_sum_debt": DOUBLE,
    "credit_day_overdue": BIGINT,
}
PAYMENTS_CSV_SCHEMA = {"sk_id_curr": BIGINT, "days_paid": BIGINT, "amt_payment": DOUBLE}
CSV_FEED_SCHEMAS = {"bureau": BUREAU_CSV_SCHEMA, "payments": PAYMENTS_CSV_SCHEMA}
