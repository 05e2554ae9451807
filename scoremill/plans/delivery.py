"""Ingest raw CSV exports and write the feature table."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scoremill.errors import InputError
from scoremill.functions.csv_lines import DOUBLE, BIGINT
from scoremill.operators.history import (
    HISTORIES,
    HISTORY_FEATURES,
    INSTALLMENTS,
    attach_history,
)
from scoremill.plans.outputs import Outputs
from scoremill.plans.prepare import FEATURES
from scoremill.settings import KEY, LABEL
from scoremill.sources.csv import infer_csv_schemas
from scoremill.sources.files import child
from scoremill.sources.portfolio import APPLICATIONS, Portfolio
from scoremill.sources.tables import write_table

RAW_FILES = {
    APPLICATIONS: "applications_raw.csv",
    "bureau": "bureau_raw.csv",
    "credit_card_balance": "credit_card_balance_raw.csv",
    "installments_payments": "installments_payments_raw.csv",
    "pos_cash_balance": "pos_cash_balance_raw.v2.csv",
    "previous_applications": "previous_applications_raw.csv",
}

# Required columns that are read as BIGINT. The rest are amounts, read as DOUBLE.
_INTEGER_COLUMNS = {
    KEY,
    LABEL,
    "days_credit",
    "credit_day_overdue",
    "amt_credit_limit_actual",
    "sk_dpd",
}


def build_features_from_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    file_names: Mapping[str, str] = RAW_FILES,
) -> DataFrame:
    """Convert the six CSV files in ``input_dir`` to Parquet tables in ``output_dir`` and build ``features`` from them.

    Each payment's row position in its file is stored as ``payment_seq``. All files are validated before anything is
    written, and errors identify the invalid file and column. Other jobs can then read their tables from ``output_dir``.
    """
    required_cols = {
        spec.table: [KEY, *(measure.column for measure in spec.measures)]
        for spec in HISTORIES
    }
    required_cols[APPLICATIONS] = [KEY, LABEL]
    valid_files, errors = infer_csv_schemas(
        spark, input_dir, [file_names[table] for table in required_cols]
    )
    if errors:
        raise InputError(
            "; ".join(f"{name}: {error}" for name, error in errors.items())
        )

    def read_validated_table(table: str) -> DataFrame:
        column_types = {
            name: BIGINT if name in _INTEGER_COLUMNS else DOUBLE
            for name in required_cols[table]
        }
        try:
            csv_file = valid_files[file_names[table]].declared(column_types)
        except InputError as error:
            raise InputError(f"{file_names[table]}: {error}") from error
        return csv_file.rows(
            position=INSTALLMENTS.order[0] if table == INSTALLMENTS.table else None
        )

    portfolio = Portfolio(spark, output_dir)
    tables = [(table, read_validated_table(table)) for table in required_cols]
    Outputs(spark, output_dir).save(
        {
            portfolio.pattern.format(name): partial(write_table, df)
            for name, df in tables
        }
    )
    features_df = attach_history(
        portfolio.applications.drop(*HISTORY_FEATURES), portfolio.histories
    )
    return write_table(features_df, child(output_dir, FEATURES))
