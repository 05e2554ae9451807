"""Stage 1: build train and test feature tables from the raw tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from scoremill.operators.features import (
    feature_kinds,
    require_columns,
    select_columns,
    split_shapes,
)
from scoremill.operators.history import attach_history, require_history_columns
from scoremill.operators.sampling import sample_and_split
from scoremill.plans.outputs import Outputs, publish_report
from scoremill.settings import DEFAULT_SETTINGS, SPLIT, TRAIN, Settings
from scoremill.sources.portfolio import APPLICATIONS, Portfolio
from scoremill.sources.tables import write_table

FEATURES = "features"
LABELS = "labels"
SHAPES = "shapes"


@dataclass(frozen=True)
class PrepareResult:
    """The saved feature table for the sampled applications, and the applications left out of the sample."""

    features: DataFrame
    undrawn: DataFrame
    n_train: int
    n_features: int


def validate_required_tables(
    portfolio: Portfolio, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Raise a descriptive error if a table or column required by this stage is missing. No rows are read."""
    time_cols = [settings.time_column] if settings.test_from else []
    require_columns(
        portfolio.applications, APPLICATIONS, [settings.key, settings.label, *time_cols]
    )
    for history, history_df in portfolio.histories.items():
        require_history_columns(history_df, history, settings.key)


def prepare(
    portfolio: Portfolio, outputs: Outputs, settings: Settings = DEFAULT_SETTINGS
) -> PrepareResult:
    """Sample and split the applications, and join their history features.

    Saves ``applications``, ``features`` and ``labels``, each partitioned by split, and the report ``shapes``. The
    feature table includes the key and label to avoid a join in later stages; neither is ever used as a feature. History
    features are computed independently per key, so both splits can share one aggregation without data leakage.
    """
    validate_required_tables(portfolio, settings)
    sampled_df, unsampled_df = sample_and_split(portfolio.applications, settings)
    features_df = attach_history(sampled_df, portfolio.histories, settings.key)
    labels_df = select_columns(sampled_df, [settings.key, settings.label, SPLIT])
    saved_outputs = outputs.save(
        {
            FEATURES: partial(write_table, features_df, partition_by=SPLIT),
            APPLICATIONS: partial(write_table, sampled_df, partition_by=SPLIT),
            LABELS: partial(write_table, labels_df, partition_by=SPLIT),
            SHAPES: partial(publish_report, split_shapes(features_df, settings)),
        }
    )
    n_train = sum(
        shape.n_rows
        for shape in saved_outputs[SHAPES].collect()
        if shape[SPLIT] == TRAIN
    )
    return PrepareResult(
        saved_outputs[FEATURES],
        unsampled_df,
        n_train,
        len(feature_kinds(features_df.drop(SPLIT), settings)),
    )
