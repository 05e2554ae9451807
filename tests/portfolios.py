"""Synthetic test portfolios, built by injecting edge cases into a small baseline portfolio."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

HISTORY_TABLES = [
    "bureau",
    "credit_card_balance",
    "installments_payments",
    "pos_cash_balance",
    "previous_applications",
]
MODEL_TABLES = ["feature_bins", "scorecard_terms"]
TABLES = [
    "applications",
    *HISTORY_TABLES,
    "incoming_applications",
    "loan_outcomes",
    *MODEL_TABLES,
]

# Synthetic strings that expose bugs caused by naive quoting, variable substitution or UTF-16 sort order.
EDGE_CASE_TEXTS = [
    "it's",
    'say "hi", twice',
    "back\\slash",
    "${spark.master}",
    "\U0001f600",
    "～",
    "",
    " ",
    "a\nb",
]


def read(source_dir, table_name):
    return pq.read_table(Path(source_dir) / f"{table_name}.parquet")


def write(tables, output_dir, files_per_table=1):
    """Write each table as a directory of Parquet files and return the portfolio directory."""
    for name, table in tables.items():
        (Path(output_dir) / f"{name}.parquet").mkdir(parents=True)
        for part_no, row_indices in enumerate(
            np.array_split(np.arange(table.num_rows), files_per_table)
        ):
            pq.write_table(
                table.take(row_indices),
                Path(output_dir) / f"{name}.parquet" / f"part-{part_no}.parquet",
            )
    return str(output_dir)


def empty(source_dir):
    """Return a portfolio in which all tables are empty except the saved bins and scorecards."""
    return {
        name: read(source_dir, name).slice(0, None if name in MODEL_TABLES else 0)
        for name in TABLES
    }


def one_class(source_dir):
    """Return a portfolio with no loan defaults (every target is 0)."""
    tables = {name: read(source_dir, name) for name in TABLES}
    for name in ("applications", "loan_outcomes"):
        zeros = pa.array(np.zeros(tables[name].num_rows, np.int64))
        tables[name] = tables[name].set_column(
            tables[name].schema.get_field_index("target"), "target", zeros
        )
    return tables


def awkward(source_dir):
    """Return a portfolio with hot keys, many duplicates and ties, all-null columns, NaNs, bin-edge values and boundary dates."""
    rng = np.random.default_rng(7)
    schemas = {name: read(source_dir, name).schema for name in TABLES}
    rows = {name: read(source_dir, name).to_pylist() for name in TABLES}
    _inject_application_edge_cases(rows["applications"], rng)
    for name in HISTORY_TABLES:
        _inject_history_edge_cases(
            rows[name], schemas[name], rows["applications"][0], rng
        )
    _inject_message_edge_cases(rows["incoming_applications"], rows["loan_outcomes"])
    _inject_model_edge_cases(rows["feature_bins"], rows["scorecard_terms"])
    return {
        name: pa.Table.from_pylist(list(rng.permutation(rows[name])), schemas[name])
        for name in TABLES
    }


def _inject_application_edge_cases(applications, rng):
    non_feature_cols = ("sk_id_curr", "target", "applied_at")
    riskiest_application = max(
        applications,
        key=lambda row: (row["region_grade"] or 0, -(row["agency_score_b"] or 1)),
    )
    tied_features = {
        name: value
        for name, value in riskiest_application.items()
        if name not in non_feature_cols
    }
    boundary_dates = [
        datetime(2024, 7, 1),
        datetime(2024, 7, 1) - timedelta(microseconds=1),
        datetime(2025, 1, 1),
    ]
    for i, row in enumerate(applications):
        if i % 3 == 2:
            row.update(tied_features)
        elif i % 5 == 0:
            row.update(
                channel=EDGE_CASE_TEXTS[i // 5 % len(EDGE_CASE_TEXTS)],
                agency_score_b=0.45,
                age_days=13900,
            )
        elif i % 7 == 0:
            row.update(
                contract_type=None,
                amt_loan=float("nan"),
                enquiries_year=-0.0,
                floor_area=-1e15,
            )
        elif i % 31 == 0:
            row.update(dict.fromkeys(tied_features))
        row.update(car_age=None, owns_home=None, city_grade=row["region_grade"])
        row.update(
            housing=EDGE_CASE_TEXTS[
                rng.integers(len(EDGE_CASE_TEXTS) - 4 * row["target"])
            ]
        )
        if i % 20 == 1:
            row.update(applied_at=boundary_dates[i // 20 % len(boundary_dates)])
    applications[-1]["sk_id_curr"], applications[-2]["sk_id_curr"] = -(2**63), 2**63 - 1


def _inject_history_edge_cases(rows, schema, hot_application, rng):
    float_cols = [field.name for field in schema if field.type == pa.float64()]
    for row in rows:
        draw = rng.random()
        if draw < 0.33:
            row["sk_id_curr"] = hot_application["sk_id_curr"]
        if draw < 0.02:
            row["loaded_on"] = hot_application["applied_at"].date()
        if rng.random() < 0.15:
            row.update(dict.fromkeys(float_cols, float("nan")))
        if "days_paid" in row and rng.random() < 0.3:
            row["days_paid"] = None if draw > 0.6 else -1
        if draw > 0.95:
            row["sk_id_curr"] = None
    if "payment_seq" not in schema.names:
        rows += [dict(rows[0])] * 200 + [dict(row) for row in rows[::9]]


def _inject_message_edge_cases(messages, outcomes):
    hot_message = messages[0]
    for i, message in enumerate(messages[1:40]):
        applied_at = hot_message["applied_at"] + timedelta(days=i % 4)
        received_at = applied_at + timedelta(hours=24, microseconds=i % 2)
        overrides = {
            "message_id": 10**15 + i,
            "sk_id_curr": hot_message["sk_id_curr"],
            "applied_at": applied_at,
        }
        messages.append(
            message
            | overrides
            | {"received_at": received_at, "channel": [None, *EDGE_CASE_TEXTS][i % 10]}
        )
    messages += [messages[5]] * 80
    microsecond = timedelta(microseconds=1)
    year = timedelta(days=365)
    for i, delay in enumerate(
        [-microsecond, timedelta(0), year, year + microsecond, year + microsecond]
    ):
        outcome = {
            "outcome_id": 10**15 + i,
            "sk_id_curr": hot_message["sk_id_curr"],
            "target": i % 2,
        }
        outcomes.append(outcome | {"observed_at": hot_message["applied_at"] + delay})
    outcomes += [outcomes[3]] * 40


def _inject_model_edge_cases(bins, terms):
    for rule in bins:
        if rule["feature"] in ("channel", "housing"):
            rule["category_map"] += [
                {"category": text, "bucket": i * 7 % 20}
                for i, text in enumerate(EDGE_CASE_TEXTS)
            ]
    for term in terms:
        if term["term"] == "education":
            term["bucket_woe"] = []
        if term["term"] == "region_grade":
            term["bucket_woe"] = [*term["bucket_woe"], {"bucket": 99, "woe": 1.25}]
