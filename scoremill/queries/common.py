"""Constants and helpers shared by the predefined queries."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from scoremill.functions.columns import event_flag
from scoremill.operators.sampling import split_by_date
from scoremill.operators.scorecard import Scorecard
from scoremill.plans.outputs import Outputs
from scoremill.session import new_scratch_path
from scoremill.settings import LABEL, SPLIT
from scoremill.sources.portfolio import Portfolio
from scoremill.sources.tables import require_empty_path

log = logging.getLogger(__name__)

# Scorecard names: the production model, its challenger, and a model that also uses credit history features.
CHAMPION = "champion"
CHALLENGER = "challenger"
EXTENDED = "extended"

# Applications on or after this date form the test set in time-based splits.
TEST_START_DATE = date(2024, 7, 1)


def event() -> Column:
    """Return the event indicator: 1 for a loan default and 0 otherwise."""
    return event_flag(LABEL)


def with_time_split(df: DataFrame) -> DataFrame:
    """Add a ``split`` column: 'train' before ``TEST_START_DATE`` and 'test' on or after it."""
    return df.withColumn(SPLIT, split_by_date(TEST_START_DATE))


def score_with_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled applications with the champion's margin, score, probability and prediction."""
    portfolio = Portfolio(spark, data_dir)
    return portfolio.scorecard(CHAMPION).apply(portfolio.applications)


def rivals(portfolio: Portfolio) -> dict[str, Scorecard]:
    """Return the champion and challenger scorecards, keyed by name."""
    return {name: portfolio.scorecard(name) for name in (CHAMPION, CHALLENGER)}


def resolve_output_folder(
    spark: SparkSession, output: str | None, output_name: str
) -> str:
    """Return ``output`` after checking that it is empty, or a new path in the shared scratch folder if it is unset."""
    if output:
        require_empty_path(spark, output)
    folder = output or new_scratch_path(spark, output_name)
    log.info("saving %s in %s", output_name, folder)
    return folder


def create_output_writer(
    spark: SparkSession, output: str | None, output_name: str
) -> Outputs:
    """Create a writer for a query with multiple outputs, using the path from ``resolve_output_folder``."""
    return Outputs(spark, resolve_output_folder(spark, output, output_name))
