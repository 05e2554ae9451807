"""Update models with new applications: champion/challenger retraining and reject inference."""

import logging
from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, try_divide, when

from scoremill.errors import InputError
from scoremill.functions.columns import event_flag, log_loss, margin_to_probability
from scoremill.operators.design import Design
from scoremill.operators.features import select_columns
from scoremill.operators.logistic import Fit, Problem, fit_all
from scoremill.operators.metrics import auc, margin_counts
from scoremill.operators.sampling import split_by_date
from scoremill.operators.scorecard import INTERCEPT, Scorecard, compute_margins_by_model
from scoremill.plans.encode import encode
from scoremill.plans.model import build_model
from scoremill.plans.outputs import Outputs, publish_report
from scoremill.plans.prepare import FEATURES
from scoremill.settings import DEFAULT_SETTINGS, ENCODE, MODEL, SPLIT, TEST, Settings
from scoremill.sources.files import child, list_entry_names
from scoremill.sources.models import load_scorecards
from scoremill.sources.registry import ModelRegistry
from scoremill.sources.tables import create_local_dataframe, write_table

log = logging.getLogger(__name__)

RETRAINED = "retrained"
MODEL_COMPARISON_SCHEMA = (
    "model_name string, n_train bigint, n_holdout bigint, holdout_events bigint, n_features int, auc double, "
    "log_loss double, in_service boolean"
)
INFERRED_BUCKETS_SCHEMA = "feature string, bucket int, n_labelled bigint, n_inferred bigint, event_weight double, woe double, coef double"
_LABELLED = frozenset({0})
_INFERRED = frozenset({1})


def upsert_applications(
    applications_df: DataFrame,
    updates_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert ``updates_df`` into ``applications_df`` by key and return the result."""
    unchanged_df = applications_df.join(
        updates_df.select(settings.key), settings.key, "left_anti"
    )
    return select_columns(updates_df, applications_df.columns).unionByName(unchanged_df)


def retrain_and_promote(
    features_df: DataFrame,
    registry: ModelRegistry,
    holdout_from: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a challenger on rows before ``holdout_from``, and promote it only if its holdout AUC beats the champion's.

    Returns one ``MODEL_COMPARISON_SCHEMA`` row for the challenger and one for the champion (the model that was active).
    The challenger is registered whether or not it is promoted, and all run outputs are saved to a new folder under the
    registry's ``runs`` folder.
    """
    spark = features_df.sparkSession
    champion_folder = registry.in_service()
    runs_folder = child(registry.folder, "runs")
    if champion_folder is None:
        raise InputError(f"no model is in service in {registry.folder}")
    [(champion_name, champion)] = load_scorecards(spark, champion_folder).items()
    champion_name = (
        f"{champion_name} earlier" if champion_name == RETRAINED else champion_name
    )
    run_folder = child(
        runs_folder,
        f"{1 + max(map(int, list_entry_names(spark, runs_folder)), default=0):06d}",
    )

    features_df = features_df.withColumn(SPLIT, split_by_date(holdout_from, settings))
    features_df = write_table(
        features_df, child(run_folder, FEATURES), partition_by=SPLIT
    )
    selection = encode(
        features_df, Outputs(spark, child(run_folder, ENCODE)), settings
    ).selection
    candidates = [woe.binning for woe in selection.kept]
    outputs = Outputs(spark, child(run_folder, MODEL))
    challenger = build_model(
        features_df, candidates, outputs, settings, verdicts=selection.verdicts
    )

    models = {champion_name: champion} | (
        {RETRAINED: challenger.final.scorecard} if challenger.final else {}
    )
    metrics_by_model = _evaluate_models(
        features_df.filter(col(SPLIT) == TEST), models, settings
    )
    empty_metrics = Row(n=0, events=0, auc=None, log_loss=None)
    champion_metrics = metrics_by_model.get(champion_name, empty_metrics)
    challenger_metrics = metrics_by_model.get(RETRAINED, empty_metrics)
    should_promote = (
        champion_metrics.auc is not None
        and challenger_metrics.auc is not None
        and challenger_metrics.auc > champion_metrics.auc
    )
    rows = [
        (
            RETRAINED,
            challenger.n_train,
            champion_metrics.n,
            champion_metrics.events,
            challenger.n_features,
            challenger_metrics.auc,
            challenger_metrics.log_loss,
            should_promote,
        ),
        (
            champion_name,
            challenger.n_train,
            champion_metrics.n,
            champion_metrics.events,
            len(champion.terms),
            champion_metrics.auc,
            champion_metrics.log_loss,
            not should_promote,
        ),
    ]
    comparison_df = publish_report(
        create_local_dataframe(spark, rows, MODEL_COMPARISON_SCHEMA),
        child(run_folder, "contest"),
    )
    if challenger.final:
        version = registry.add(RETRAINED, challenger.final.scorecard)
        if should_promote:
            registry.promote(version)
    log.info("the model in service is %s", registry.in_service())
    return comparison_df


def _evaluate_models(
    df: DataFrame, models: Mapping[str, Scorecard], settings: Settings
) -> dict[str, Row]:
    """Compute ``n, events, auc, log_loss`` for each model in a single scan of ``df``."""
    margins_df = compute_margins_by_model(df, models, keep=[settings.label])
    counts_df = margin_counts(margins_df, event_flag(settings.label), ["model_name"])
    counts_df = counts_df.withColumn(
        "loss", log_loss(col("margin"), col("n"), col("events"))
    )
    metrics_df = auc(counts_df, ["model_name"], also_sum=["loss"]).withColumn(
        "log_loss", try_divide("loss", "n")
    )
    return {row.model_name: row for row in metrics_df.collect()}


def run_reject_inference(
    df: DataFrame, scorecard: Scorecard, settings: Settings = DEFAULT_SETTINGS
) -> tuple[Fit | None, DataFrame]:
    """Refit ``scorecard`` with its existing bins on both labelled and unlabelled rows, using fuzzy augmentation.

    An unlabelled row counts as a default with weight p and as repaid with weight 1 - p, where p is its predicted
    probability under ``scorecard``. Logistic loss is linear in the label, so the row gets the soft label p instead of
    being duplicated. Returns the fit and one ``INFERRED_BUCKETS_SCHEMA`` row for the intercept and each non-empty
    bucket, or None and an empty DataFrame if either class has zero weight.
    """
    is_unlabelled = col(settings.label).isNull()
    soft_label = when(
        is_unlabelled, margin_to_probability(scorecard.margin())
    ).otherwise(event_flag(settings.label))
    with Design(
        df, scorecard.binnings, soft_label, is_unlabelled.cast("int")
    ) as design:
        combined_cohort = _LABELLED | _INFERRED
        [fit] = fit_all(
            design,
            [
                Problem(
                    combined_cohort, design.weights(combined_cohort), settings.penalty
                )
            ],
        )
        return fit, create_local_dataframe(
            df.sparkSession,
            _iter_inferred_bucket_rows(design, fit) if fit else [],
            INFERRED_BUCKETS_SCHEMA,
        )


def _iter_inferred_bucket_rows(design: Design, fit: Fit) -> Iterator[tuple]:
    (n_total, event_weight), (n_labelled, _) = design.totals(
        fit.problem.cohort
    ), design.totals(_LABELLED)
    intercept, *coefs = fit.coefs.tolist()
    yield INTERCEPT, 0, n_labelled, n_total - n_labelled, event_weight, 0.0, intercept
    for woe, labelled_woe, coef in zip(
        fit.problem.inputs, design.weights(_LABELLED), coefs, strict=True
    ):
        labelled_counts = dict(
            zip(labelled_woe.binning.buckets, labelled_woe.n.tolist(), strict=True)
        )
        for row in woe.rows:
            yield row.feature, row.bucket, labelled_counts[
                row.bucket
            ], row.n - labelled_counts[row.bucket], row.events, row.woe, coef
