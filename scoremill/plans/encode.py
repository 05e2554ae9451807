"""Stage 2: encode a feature table as weight of evidence (WoE) model input."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scoremill.operators.binning import apply_buckets
from scoremill.operators.bucketing import binning_rules, bucket_summary, learn_buckets
from scoremill.operators.design import WHOLE, Design
from scoremill.operators.evidence import (
    Weights,
    apply_weights_to_buckets,
    weights_from_counts,
)
from scoremill.operators.features import feature_kinds, require_columns, select_columns
from scoremill.operators.history import HISTORY_DECIMALS
from scoremill.operators.selection import (
    SELECTION_RESULT_SCHEMA,
    Selection,
    FeatureSelectionResult,
    compute_correlation_matrices,
    informative,
)
from scoremill.plans.outputs import Outputs
from scoremill.session import run_concurrently
from scoremill.settings import DEFAULT_SETTINGS, SPLIT, TRAIN, Settings
from scoremill.sources.files import child
from scoremill.sources.models import (
    get_binnings,
    load_bins,
    load_feature_list,
    load_weights,
    save_bins,
    save_feature_list,
    save_weights,
)
from scoremill.sources.tables import (
    read_table,
    create_local_dataframe,
    write_state,
    write_table,
)

log = logging.getLogger(__name__)

BINS = "bins"
BUCKETED = "bucketed"
BUCKET_SUMMARY = "bucket_summary"
BUCKETED_INFORMATIVE = "bucketed_informative"
WEIGHTS = "weights"
MODEL_INPUT = "model_input"
SELECTED_FEATURES = "kept_features"
SELECTION_RESULTS = "verdicts"


@dataclass(frozen=True)
class EncodeResult:
    """Feature selection results and the saved training tables."""

    selection: Selection
    bucketed: DataFrame
    model_input: DataFrame
    n_train: int

    @property
    def n_features(self) -> int:
        """The number of features in the model input."""
        return len(self.selection.kept)


def encode(
    features_df: DataFrame, outputs: Outputs, settings: Settings = DEFAULT_SETTINGS
) -> EncodeResult:
    """Fit bins and WoE, select features by information value, and drop those highly correlated with an earlier one.

    Only the 'train' split is used; a table without splits is all training data. Saves the fitted ``bins``, ``weights``,
    ``bucket_summary``, ``verdicts`` and ``kept_features``, and the training rows as ``bucketed``,
    ``bucketed_informative`` and ``model_input``.

    Each raw column is scanned twice: once to fit its bins, whose counts also give the WoE, and once to assign buckets.
    All later steps read the compact integer bucket IDs in ``bucketed``.
    """
    spark = features_df.sparkSession
    passthrough_cols = [settings.key, settings.label]
    require_columns(features_df, "the feature table", passthrough_cols)
    has_split = (SPLIT, "string") in features_df.dtypes
    train_df = (
        features_df.filter(col(SPLIT) == TRAIN).drop(SPLIT)
        if has_split
        else features_df
    )
    feature_types = feature_kinds(train_df, settings)
    merged_prebins_df = learn_buckets(train_df, settings, HISTORY_DECIMALS)
    prebins = merged_prebins_df.collect()
    binnings = binning_rules(prebins, feature_types, HISTORY_DECIMALS)
    weights = weights_from_counts(prebins, binnings)
    candidates = informative(weights, settings.iv_threshold)

    def select_features_and_save() -> tuple[Selection, DataFrame, DataFrame]:
        bucketed_df = outputs.save(
            {
                BUCKETED: partial(
                    write_table, apply_buckets(train_df, binnings, passthrough_cols)
                )
            }
        )[BUCKETED]
        with Design(
            bucketed_df,
            (woe.binning for woe in candidates),
            settings.label,
            bucketed=True,
        ) as design:
            [corr_matrix] = compute_correlation_matrices(design, [(WHOLE, candidates)])
        selection = Selection.prune(
            weights, candidates, corr_matrix, settings.corr_limit
        )
        informative_df = select_columns(
            bucketed_df, [*passthrough_cols, *(woe.feature for woe in candidates)]
        )
        writers = {
            MODEL_INPUT: partial(
                write_table,
                apply_weights_to_buckets(bucketed_df, selection.kept, passthrough_cols),
            ),
            BUCKETED_INFORMATIVE: partial(write_table, informative_df),
            SELECTION_RESULTS: partial(
                write_state,
                create_local_dataframe(
                    spark, selection.verdicts, SELECTION_RESULT_SCHEMA
                ),
            ),
            SELECTED_FEATURES: partial(
                save_feature_list, spark, [woe.feature for woe in selection.kept]
            ),
        }
        return selection, bucketed_df, outputs.save(writers)[MODEL_INPUT]

    state_writers = {
        BINS: partial(save_bins, spark, binnings),
        WEIGHTS: partial(save_weights, spark, weights),
        BUCKET_SUMMARY: lambda path: write_state(
            bucket_summary(merged_prebins_df, feature_types), path
        ),
    }
    (selection, bucketed_df, model_input_df), _ = run_concurrently(
        spark, [select_features_and_save, partial(outputs.save, state_writers)]
    )
    log_selection_results(selection.verdicts)
    return EncodeResult(
        selection,
        bucketed_df,
        model_input_df,
        int(weights[0].n.sum()) if weights else bucketed_df.count(),
    )


def load_kept_weights(spark: SparkSession, folder: str) -> list[Weights]:
    """Load the bins and WoE of the selected features, in saved order, from the ``encode`` output in ``folder``."""
    selected_features = load_feature_list(spark, child(folder, SELECTED_FEATURES))
    return load_weights(
        spark,
        get_binnings(load_bins(spark, child(folder, BINS)), selected_features),
        child(folder, WEIGHTS),
    )


def load_verdicts(spark: SparkSession, folder: str) -> list[FeatureSelectionResult]:
    """Load the selection result for every feature from the ``encode`` output in ``folder``."""
    return [
        FeatureSelectionResult(*row)
        for row in read_table(
            spark, child(folder, SELECTION_RESULTS), SELECTION_RESULT_SCHEMA
        ).collect()
    ]


def log_selection_results(results: Sequence[FeatureSelectionResult]) -> None:
    """Log the features selected so far and those dropped by each selection step."""
    for status in dict.fromkeys(result.verdict for result in results):
        features = [result.term for result in results if result.verdict == status]
        log.info("%s (%d): %s", status, len(features), ", ".join(features))
