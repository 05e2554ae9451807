"""Stage 3: train a scorecard from a feature table and binned candidate features."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from scoremill.operators.binning import Binning
from scoremill.operators.design import Design
from scoremill.operators.features import has_column, require_columns, select_columns
from scoremill.operators.logistic import COEFFICIENT_STATS_SCHEMA, Fit, Problem, fit_all
from scoremill.operators.metrics import (
    auc,
    classification_report,
    margin_counts,
    pivot_auc_by_split,
)
from scoremill.operators.scorecard import INTERCEPT, POINTS_SCHEMA
from scoremill.operators.selection import (
    INSIGNIFICANT,
    KEPT,
    SELECTION_RESULT_SCHEMA,
    FeatureSelectionResult,
)
from scoremill.operators.training import (
    TRAIN_COHORT,
    predict_margins,
    split_to_part_id,
    refit_significant_features,
)
from scoremill.plans.encode import log_selection_results
from scoremill.plans.outputs import Outputs, publish_report
from scoremill.settings import DEFAULT_SETTINGS, SPLIT, Settings
from scoremill.sources.models import save_feature_list, save_scorecards
from scoremill.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

FIRST_MODEL = "first"
FINAL_MODEL = "final"
STATISTICS = "coefficient_stats"
FINAL_COEFFICIENT_STATS = "final_coefficient_stats"
RUN_REPORT = "run_report"
SIGNIFICANT_FEATURES = "significant_features"
CLASSIFICATION_REPORT = "classification_report"
METRICS = "metrics"
POINTS_TABLE = "points"

RUN_REPORT_SCHEMA = f"{SELECTION_RESULT_SCHEMA}, first_z double, coef double, std_err double, z double, p_value double"


@dataclass(frozen=True)
class ModelResult:
    """The final fit, if there is one, with its points table, its train and test metrics, and the run report."""

    final: Fit | None
    points: DataFrame
    metrics: Row
    n_train: int
    n_train_events: int
    report: DataFrame

    @property
    def n_features(self) -> int | None:
        """The number of features in the final model."""
        return len(self.final.features) if self.final else None


def build_model(
    features_df: DataFrame,
    candidates: Sequence[Binning],
    outputs: Outputs,
    settings: Settings = DEFAULT_SETTINGS,
    labels_df: DataFrame | None = None,
    verdicts: Sequence[FeatureSelectionResult] = (),
) -> ModelResult:
    """Fit the ``candidates`` on the 'train' split, drop the insignificant ones, refit, evaluate and scale to points.

    ``labels_df`` is joined on the key only if ``features_df`` has no label column. Saves the models ``first`` and
    ``final``, the list ``significant_features``, and the reports ``coefficient_stats``, ``final_coefficient_stats``,
    ``classification_report``, ``metrics``, ``points`` and ``run_report``. The run report includes ``verdicts``, the
    previous stage's feature selection results. If the training data is missing a class, no model is fitted and these
    outputs are empty.
    """
    spark = features_df.sparkSession
    if labels_df is not None and not has_column(features_df, settings.label):
        features_df = features_df.join(
            select_columns(labels_df, [settings.key, settings.label]),
            settings.key,
            "left",
        )
    require_columns(features_df, "the feature table", [settings.label, SPLIT])

    with Design(
        features_df, candidates, settings.label, split_to_part_id(col(SPLIT))
    ) as design:
        [initial_fit] = fit_all(
            design,
            [Problem(TRAIN_COHORT, design.weights(TRAIN_COHORT), settings.penalty)],
        )
        [final_fit] = refit_significant_features(
            design, [initial_fit], settings.p_value_threshold
        )
        if final_fit is None:
            log.warning(
                "there is no model, because the training rows do not hold both classes"
            )
        scored_df = predict_margins(design, [final_fit])
        n_train, n_train_events = design.totals(TRAIN_COHORT)
        saved_outputs = outputs.save(
            {
                METRICS: partial(_publish_metrics, scored_df),
                CLASSIFICATION_REPORT: partial(
                    _publish_classification_report, scored_df
                ),
                FIRST_MODEL: partial(save_fit, spark, FIRST_MODEL, initial_fit),
                STATISTICS: partial(
                    publish_report, build_coefficient_table(spark, initial_fit)
                ),
                FINAL_COEFFICIENT_STATS: partial(
                    publish_report, build_coefficient_table(spark, final_fit)
                ),
                RUN_REPORT: partial(
                    publish_report,
                    _build_run_report(spark, verdicts, initial_fit, final_fit),
                ),
                SIGNIFICANT_FEATURES: partial(
                    save_feature_list, spark, final_fit.features if final_fit else []
                ),
                FINAL_MODEL: partial(save_fit, spark, FINAL_MODEL, final_fit),
                POINTS_TABLE: partial(
                    publish_report,
                    _build_points_table(spark, final_fit, n_train, settings),
                ),
            }
        )
    return ModelResult(
        final_fit,
        saved_outputs[POINTS_TABLE],
        saved_outputs[METRICS].first(),
        n_train,
        n_train_events,
        saved_outputs[RUN_REPORT],
    )


def save_fit(spark: SparkSession, name: str, fit: Fit | None, folder: str) -> None:
    """Save a fitted model with its bins and WoE. If ``fit`` is None, any existing model in ``folder`` is cleared."""
    save_scorecards(spark, {name: fit.scorecard} if fit else {}, folder)


def build_coefficient_table(spark: SparkSession, fit: Fit | None) -> DataFrame:
    """Return each term's coefficient, standard error, z-score and p-value."""
    return create_local_dataframe(
        spark, fit.stats if fit else [], COEFFICIENT_STATS_SCHEMA
    )


def _build_run_report(
    spark: SparkSession,
    previous_results: Sequence[FeatureSelectionResult],
    initial_fit: Fit | None,
    final_fit: Fit | None,
) -> DataFrame:
    """Return a ``RUN_REPORT_SCHEMA`` row for the intercept and each feature, with initial z-score and final stats."""
    if final_fit is None:
        return create_local_dataframe(spark, [], RUN_REPORT_SCHEMA)
    initial_z_scores = {term.term: term.z for term in initial_fit.stats}
    final_stats = {term.term: term[1:] for term in final_fit.stats}
    selection_results = {result.term: result for result in previous_results} | {
        woe.feature: FeatureSelectionResult(
            woe.feature, woe.iv, KEPT if woe.feature in final_stats else INSIGNIFICANT
        )
        for woe in initial_fit.problem.inputs
    }
    log_selection_results(list(selection_results.values()))
    term_results = [
        FeatureSelectionResult(INTERCEPT, None),
        *selection_results.values(),
    ]
    rows = (
        (
            *result,
            initial_z_scores.get(result.term),
            *final_stats.get(result.term, [None] * 4),
        )
        for result in term_results
    )
    return create_local_dataframe(spark, rows, RUN_REPORT_SCHEMA)


def _publish_metrics(scored: DataFrame, path: str) -> DataFrame:
    return publish_report(
        pivot_auc_by_split(auc(margin_counts(scored, col("event"), [SPLIT]), [SPLIT])),
        path,
    )


def _publish_classification_report(scored: DataFrame, path: str) -> DataFrame:
    return publish_report(classification_report(scored, col("event"), [SPLIT]), path)


def _build_points_table(
    spark: SparkSession, fit: Fit | None, n_train: int, settings: Settings
) -> DataFrame:
    if fit is None:
        return create_local_dataframe(spark, [], POINTS_SCHEMA)
    bucket_counts = {
        (row.feature, row.bucket): row.n
        for woe in fit.problem.inputs
        for row in woe.rows
    }
    return create_local_dataframe(
        spark,
        fit.scorecard.points_table(bucket_counts, n_train, settings),
        POINTS_SCHEMA,
    )
