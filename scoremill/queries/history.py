"""Queries that aggregate history features and build the feature table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from scoremill.functions.columns import is_before
from scoremill.operators import features
from scoremill.operators.history import (
    BUREAU,
    CREDIT_CARD,
    INSTALLMENTS,
    POS_CASH,
    PREVIOUS_APPLICATIONS,
    HistorySpec,
    HistoryTables,
    Measure,
    Statistic,
    attach_history,
    history_features,
    select_history_columns,
    filter_to_applications,
)
from scoremill.operators.lookup import semi_join
from scoremill.operators.sampling import sample_and_split
from scoremill.operators.summaries import LOADED_ON, build_point_in_time_features
from scoremill.plans.feature_store import FeatureStore
from scoremill.queries.common import resolve_output_folder
from scoremill.settings import KEY, LABEL
from scoremill.sources.portfolio import Portfolio

TRAILING_PAYMENTS = HistorySpec(
    INSTALLMENTS.table,
    (
        Measure("n_rows", Statistic.ROWS, "amt_payment"),
        *(
            Measure(f"avg_last_{n}", Statistic.LATEST_MEAN, "amt_payment", latest=n)
            for n in (3, 6, 12)
        ),
    ),
    order=("days_paid", "payment_seq"),
)


def history_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semi-join bureau rows to labelled applications, selecting only the columns that the features need."""
    portfolio = Portfolio(spark, data_dir)
    return semi_join(
        select_history_columns(portfolio.history(BUREAU), BUREAU),
        portfolio.applications,
        KEY,
    )


def agg_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count, age, debt and days overdue of bureau credits per labelled application."""
    portfolio = Portfolio(spark, data_dir)
    return filter_to_applications(
        _build_history_features(portfolio, BUREAU), portfolio.applications
    )


def agg_credit_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit card balances, limits and cash withdrawals per labelled application."""
    portfolio = Portfolio(spark, data_dir)
    return filter_to_applications(
        _build_history_features(portfolio, CREDIT_CARD), portfolio.applications
    )


def agg_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's mean payment and the mean of its last three payments in file order."""
    return _build_history_features(Portfolio(spark, data_dir), INSTALLMENTS)


def agg_pos_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's remaining instalments and its maximum and mean days past due."""
    return _build_history_features(Portfolio(spark, data_dir), POS_CASH)


def agg_previous_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count and the requested and granted amounts of previous applications per key."""
    return _build_history_features(Portfolio(spark, data_dir), PREVIOUS_APPLICATIONS)


def last_n_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the means of each key's latest 3, 6 and 12 payments, ordered by payment day."""
    return _build_history_features(Portfolio(spark, data_dir), TRAILING_PAYMENTS)


def _build_history_features(portfolio: Portfolio, spec: HistorySpec) -> DataFrame:
    return history_features(portfolio.history(spec), spec)


def enrich_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join bureau features onto applications, leaving nulls where there is no bureau record."""
    portfolio = Portfolio(spark, data_dir)
    return attach_history(
        portfolio.applications.select(KEY, LABEL), {BUREAU: portfolio.history(BUREAU)}
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every application with all 19 history features."""
    return Portfolio(spark, data_dir).features


def project_features_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the features followed by the label for external modelling tools, dropping the key and timestamp."""
    return features.modelling_matrix(Portfolio(spark, data_dir).features)


def split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, column and feature counts of the train and test sets after the default sample and split."""
    portfolio = Portfolio(spark, data_dir)
    sampled_df, _ = sample_and_split(portfolio.applications)
    return features.split_shapes(attach_history(sampled_df, portfolio.histories))


def feature_table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time history features using only the data available on each application date."""
    portfolio = Portfolio(spark, data_dir)
    return build_point_in_time_features(portfolio.applications, portfolio.histories)


def feature_store_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a feature store from pre-2025 history, then merge two incremental batches and replay the second."""
    tables = Portfolio(spark, data_dir).histories
    store = FeatureStore(spark, resolve_output_folder(spark, output, "feature-store"))

    def select_batch(condition: Column) -> HistoryTables:
        return {spec: df.filter(condition) for spec, df in tables.items()}

    before_january, before_july = (
        is_before(LOADED_ON, date(2025, month, 1)) for month in (1, 7)
    )
    store.merge(select_batch(before_january), "until 2024")
    store.merge(select_batch(before_july & ~before_january), "first half of 2025")
    store.merge(select_batch(~before_july), "from July 2025")
    store.merge(select_batch(~before_july), "from July 2025")
    return store.read()
