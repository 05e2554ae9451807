"""Queries that read, profile, sample and write the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from scoremill.functions.columns import nan_to_null
from scoremill.operators import features, profiling
from scoremill.operators.history import select_history_columns
from scoremill.operators.history_checks import check_history
from scoremill.operators.sampling import build_sample_filter, split_by_label
from scoremill.queries.common import (
    score_with_champion,
    resolve_output_folder,
    with_time_split,
)
from scoremill.settings import KEY, LABEL, SPLIT
from scoremill.sources.portfolio import APPLICATIONS, Portfolio
from scoremill.sources.tables import read_csv, write_csv, write_table


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the applications table, converting NaN to null."""
    return nan_to_null(Portfolio(spark, data_dir).applications)


def scan_parquet_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rows with a non-null key from all five history tables, pruned to the columns the features need."""
    history_dfs = (
        select_history_columns(df, spec).select(
            lit(spec.table).alias("table_name"), "*"
        )
        for spec, df in Portfolio(spark, data_dir).histories.items()
    )
    return features.union_all(history_dfs)


def sink_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feature table as Parquet, partitioned by split, and read it back."""
    features_df = with_time_split(Portfolio(spark, data_dir).features)
    return write_table(
        features_df,
        resolve_output_folder(spark, output, "features"),
        partition_by=SPLIT,
    )


def sink_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each application's sales channel, probability and score as CSV, and read the export back."""
    scores_df = score_with_champion(spark, data_dir)
    path = resolve_output_folder(spark, output, "score-export")
    export_df = scores_df.select(KEY, "channel", "probability", "score")
    write_csv(export_df, path)
    return read_csv(spark, path, export_df.schema)


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the application key, then the numeric features, then the categorical ones, based on column type."""
    applications = scan_parquet(spark, data_dir)
    groups = (
        features.features_of_kind(applications, kind)
        for kind in (features.NUMERIC, features.CATEGORICAL)
    )
    return features.select_columns(
        applications, [KEY, *(name for group in groups for name in group)]
    )


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each application feature."""
    return profiling.profile_features(Portfolio(spark, data_dir).applications)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in the six raw tables."""
    portfolio = Portfolio(spark, data_dir)
    histories = {spec.table: df for spec, df in portfolio.histories.items()}
    return profiling.estimate_distinct_counts(
        {APPLICATIONS: portfolio.applications, **histories}
    )


def validate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys, orphan rows, duplicates, coverage and key skew for each history table."""
    portfolio = Portfolio(spark, data_dir)
    return check_history(
        portfolio.applications, portfolio.incoming, portfolio.histories
    )


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each application is in a reproducible, exact 50% sample."""
    applications = Portfolio(spark, data_dir).applications
    return applications.select(KEY, build_sample_filter(applications).alias("drawn"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign applications to an exact 80/20 split stratified by label, with the test row count of each class."""
    applications = Portfolio(spark, data_dir).applications
    split, test_counts = split_by_label(applications)
    test_count = (
        when(col(LABEL) == 1, test_counts.get(1, 0))
        .otherwise(test_counts.get(0, 0))
        .cast("bigint")
    )
    return applications.select(
        KEY, LABEL, split.alias(SPLIT), test_count.alias("class_test_rows")
    )
