"""Performance metrics and approval strategy analysis for the saved scorecards on the labelled applications."""

from pyspark.sql import DataFrame, SparkSession

from scoremill.operators import metrics
from scoremill.operators.binning import select_lookups
from scoremill.operators.bootstrap import gini_interval
from scoremill.operators.features import (
    map_positions_to_features,
    fill_missing_rows,
    stack,
)
from scoremill.operators.scorecard import compute_margins_by_model
from scoremill.operators.strategy import build_cutoff_table, build_swap_set_table
from scoremill.queries.common import score_with_champion, event, rivals, with_time_split
from scoremill.settings import LABEL, SPLIT
from scoremill.sources.portfolio import Portfolio

SEGMENT_COLUMNS = ["contract_type", "channel", "branch_code"]
APPROVAL_RATE = 0.8


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.margin_counts(score_with_champion(spark, data_dir), event())


def _margin_counts_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.margin_counts(
        with_time_split(score_with_champion(spark, data_dir)), event(), [SPLIT]
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's exact AUC on the time-based train and test splits."""
    return metrics.auc(_margin_counts_by_split(spark, data_dir), [SPLIT]).drop("gini")


def gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's exact Gini coefficient on the time-based train and test splits."""
    return metrics.auc(_margin_counts_by_split(spark, data_dir), [SPLIT]).drop("auc")


def evaluation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test AUC and Gini of every saved scorecard."""
    portfolio = Portfolio(spark, data_dir)
    by = ["model_name", SPLIT]
    scored_df = compute_margins_by_model(
        with_time_split(portfolio.features), portfolio.scorecards, keep=[LABEL, SPLIT]
    )
    auc_df = metrics.pivot_auc_by_split(
        metrics.auc(metrics.margin_counts(scored_df, event(), by), by), ["model_name"]
    )
    return fill_missing_rows(auc_df, "model_name", portfolio.scorecards)


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate champion and challenger AUC and Gini from a histogram. The AUC is accurate to within 0.001."""
    portfolio = Portfolio(spark, data_dir)
    scored_df = compute_margins_by_model(
        portfolio.applications, rivals(portfolio), keep=[LABEL]
    )
    auc_df = metrics.approximate_auc(scored_df, event(), ["model_name"])
    return fill_missing_rows(auc_df, "model_name", rivals(portfolio)).fillna(
        0, ["n", "events"]
    )


def bootstrap_gini_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's Gini with its standard error and 95% confidence interval from 200 bootstrap resamples."""
    return gini_interval(_counts(spark, data_dir))


def auc_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the AUC difference between challenger and champion; ``|z| > 1.96`` indicates statistical significance."""
    portfolio = Portfolio(spark, data_dir)
    margins = {
        name: scorecard.margin_sql() for name, scorecard in rivals(portfolio).items()
    }
    return metrics.auc_difference(
        select_lookups(portfolio.applications, margins, keep=[LABEL]), event(), *margins
    )


def segment_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's AUC and Gini for each contract type, channel and branch."""
    stacked_df = stack(
        score_with_champion(spark, data_dir),
        SEGMENT_COLUMNS,
        "string",
        keep=["margin", LABEL],
    )
    by = ["position", "value"]
    auc_df = map_positions_to_features(
        metrics.auc(metrics.margin_counts(stacked_df, event(), by), by), SEGMENT_COLUMNS
    )
    return auc_df.withColumnsRenamed({"feature": "segment_by", "value": "segment"})


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's precision, recall and F1 on the time-based train and test splits."""
    return metrics.classification_report(
        with_time_split(score_with_champion(spark, data_dir)), event(), [SPLIT]
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's ROC curve, with one point per distinct margin."""
    return metrics.roc_curve(_counts(spark, data_dir))


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's Kolmogorov-Smirnov statistic on the time-based train and test splits."""
    return metrics.ks_statistic(_margin_counts_by_split(spark, data_dir), [SPLIT])


def gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate, cumulative capture rate and lift per decile of the champion's predicted risk."""
    return metrics.gains_table(_counts(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the champion's predicted default rate with the observed rate, in bands of five percentage points."""
    return metrics.calibration_table(score_with_champion(spark, data_dir), event())


def cutoff_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approval count, approved loan amount and resulting defaults at each champion score cutoff."""
    return build_cutoff_table(score_with_champion(spark, data_dir), event(), "amt_loan")


def champion_challenger_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a champion/challenger swap set analysis at an 80% approval rate.

    Returns counts and default rates for applications approved by both models, only one, or neither.
    """
    portfolio = Portfolio(spark, data_dir)
    return build_swap_set_table(
        portfolio.applications, rivals(portfolio), APPROVAL_RATE
    )
