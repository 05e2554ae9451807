"""End-to-end jobs. Each runs in a new folder and returns one summary table."""

from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit

from scoremill.functions.columns import column, margin_to_probability
from scoremill.operators.backfill import score_history
from scoremill.operators.evidence import to_long_format
from scoremill.operators.history import HISTORY_FEATURES, attach_history
from scoremill.operators.messages import MESSAGE_ID, latest_applications, with_outcomes
from scoremill.operators.scorecard import INTERCEPT
from scoremill.plans.encode import BUCKETED, encode
from scoremill.plans.jobs import RunFolder
from scoremill.plans.model import ModelResult, build_model, save_fit
from scoremill.plans.retraining import (
    run_reject_inference,
    retrain_and_promote,
    upsert_applications,
)
from scoremill.plans.scoring import encode_applications
from scoremill.queries.common import (
    CHAMPION,
    EXTENDED,
    TEST_START_DATE,
    create_output_writer,
    resolve_output_folder,
    with_time_split,
)
from scoremill.session import new_scratch_path
from scoremill.settings import (
    DEFAULT_SETTINGS,
    ENCODE,
    KEY,
    LABEL,
    MODEL,
    PREPARE,
    SPLIT,
    STAGES,
    Settings,
)
from scoremill.sources.portfolio import Portfolio
from scoremill.sources.registry import ModelRegistry
from scoremill.sources.tables import create_local_dataframe, write_table

OUT_OF_TIME = replace(DEFAULT_SETTINGS, sample_share=None, test_from=TEST_START_DATE)
# Retrained models are evaluated on applications submitted on or after this date.
HOLDOUT_FROM = date(2025, 5, 1)

SCORECARD = (
    "feature string, bucket int, n bigint, events bigint, woe double, coef double, points int, train_auc double, "
    "test_auc double, train_gini double, test_gini double"
)


class SimulatedInterruption(Exception):
    """Raised to abort the first run in ``job_scorecard_resume``."""


def _create_run_folder(spark: SparkSession, output: str | None) -> RunFolder:
    return RunFolder(spark, resolve_output_folder(spark, output, "run"))


def job_prepare(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the prepare stage and return every application with its split and, if sampled, its history features."""
    prepare_result = _create_run_folder(spark, output).run(
        "prepare", Portfolio(spark, data_dir)
    )[PREPARE]
    unsampled_df = prepare_result.undrawn.select(KEY, LABEL, lit("unused").alias(SPLIT))
    return prepare_result.features.select(
        KEY, LABEL, SPLIT, *HISTORY_FEATURES
    ).unionByName(unsampled_df, allowMissingColumns=True)


def job_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode the full feature table and return the bucket and WoE per application and selected feature."""
    features_df = write_table(
        Portfolio(spark, data_dir).features, new_scratch_path(spark, "features")
    )
    encode_result = encode(features_df, create_output_writer(spark, output, ENCODE))
    return to_long_format(
        encode_result.bucketed, encode_result.selection.kept, keep=[KEY]
    )


def job_model_input(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the default job and return each feature's selection status and, if selected, its min, max and mean WoE."""
    encode_result = _create_run_folder(spark, output).run(
        portfolio=Portfolio(spark, data_dir)
    )[ENCODE]
    selection = encode_result.selection
    feature_names = [woe.feature for woe in selection.kept]
    agg_exprs = (
        array(*(agg_fn(column(name)) for agg_fn in (F.min, F.max, avg)))
        for name in feature_names
    )
    stats_by_feature = dict(
        zip(
            feature_names,
            encode_result.model_input.select(*agg_exprs).first() or (),
            strict=True,
        )
    )
    rows = (
        (
            woe.feature,
            woe.binning.kind,
            encode_result.n_train,
            woe.iv,
            selection.verdict(woe),
        )
        + tuple(stats_by_feature.get(woe.feature, [None] * 3))
        for woe in selection.weights
    )
    selection_schema = (
        "feature string, kind string, n_train bigint, iv double, verdict string"
    )
    return create_local_dataframe(
        spark,
        rows,
        f"{selection_schema}, woe_min double, woe_max double, woe_mean double",
    )


def job_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the model stage on the extended scorecard's features and bins, split by time. Return points and metrics."""
    portfolio = Portfolio(spark, data_dir)
    binnings = portfolio.scorecard(EXTENDED).binnings
    model_result = build_model(
        with_time_split(portfolio.features),
        binnings,
        create_output_writer(spark, output, MODEL),
    )
    return _build_scorecard_table(spark, model_result).drop("n", "events")


def job_scorecard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Run all stages and return the points table with training counts and train and test metrics."""
    results = _create_run_folder(spark, output).run(
        "scorecard", Portfolio(spark, data_dir), settings
    )
    return _build_scorecard_table(spark, results[MODEL])


def _build_scorecard_table(spark: SparkSession, modelled: ModelResult) -> DataFrame:
    inputs = modelled.final.problem.inputs if modelled.final else []
    event_counts = {
        (row.feature, row.bucket): row.events for woe in inputs for row in woe.rows
    }
    event_counts[INTERCEPT, 0] = modelled.n_train_events
    rows = (
        (
            row.feature,
            row.bucket,
            row.n,
            event_counts[row.feature, row.bucket],
            row.woe,
            row.coef,
            row.points,
        )
        + modelled.metrics
        for row in modelled.points.collect()
    )
    return create_local_dataframe(spark, rows, SCORECARD)


def scorecard_out_of_time(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages with an out-of-time split and no sampling, and return each application's probability."""
    results = _create_run_folder(spark, output).run(
        "scorecard", Portfolio(spark, data_dir), OUT_OF_TIME
    )
    final_fit = results[MODEL].final
    probability = (
        margin_to_probability(final_fit.scorecard.margin())
        if final_fit
        else lit(None).cast("double")
    )
    return results[PREPARE].features.select(
        KEY, SPLIT, LABEL, probability.alias("probability")
    )


def job_scorecard_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a failure midway through the encode stage, then resume the job using only its run folder.

    Return each stage's summary metrics and the run in which it completed.
    """
    run_folder = _create_run_folder(spark, output)

    def interrupt_after_bucketing(saved_path: str) -> None:
        if saved_path == run_folder.outputs(ENCODE).path(BUCKETED):
            raise SimulatedInterruption

    with suppress(SimulatedInterruption):
        RunFolder(spark, run_folder.folder, interrupt_after_bucketing).run(
            "scorecard", Portfolio(spark, data_dir), OUT_OF_TIME
        )
    run_folder.run("scorecard", settings=OUT_OF_TIME, resume=True)

    def build_stage_summary(stage: str) -> tuple:
        record = run_folder.record(stage)
        aucs = (record.metrics.get(name) for name in ("train_auc", "test_auc"))
        return stage, record.run, record.n_train, record.n_features, *aucs

    schema = "stage string, finished_in_run int, n_train bigint, n_features int, train_auc double, test_auc double"
    return create_local_dataframe(spark, map(build_stage_summary, STAGES), schema)


def job_run_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages with an out-of-time split. Report which step dropped each feature and final model statistics."""
    return (
        _create_run_folder(spark, output)
        .run("scorecard", Portfolio(spark, data_dir), OUT_OF_TIME)[MODEL]
        .report
    )


def encode_from_saved_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the encode stage, then encode each incoming application's latest version using only the saved artifacts."""
    portfolio = Portfolio(spark, data_dir)
    writer = create_output_writer(spark, output, "encoding")
    job_encode(spark, data_dir, writer.path(ENCODE))
    encoded_df = encode_applications(
        portfolio.incoming,
        portfolio.history,
        writer.path(ENCODE),
        writer.path("incoming"),
    )
    return encoded_df.select(KEY, "feature", MESSAGE_ID, "feature_no", "bucket", "woe")


def job_retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain with the newly labelled applications, and promote the model only if it ranks the holdout set better.

    ``output`` is a reusable model registry; a new registry starts with the extended scorecard in production.
    Return both models' size and holdout metrics, and which one is now in production.
    """
    portfolio = Portfolio(spark, data_dir)
    registry = ModelRegistry(
        spark, output or resolve_output_folder(spark, None, "registry")
    )
    if registry.in_service() is None:
        registry.promote(registry.add(EXTENDED, portfolio.scorecard(EXTENDED)))
    labelled_df = with_outcomes(
        latest_applications(portfolio.incoming), portfolio.outcomes
    ).filter(col(LABEL).isNotNull())
    features_df = attach_history(
        upsert_applications(portfolio.applications, labelled_df), portfolio.histories
    )
    return retrain_and_promote(features_df, registry, HOLDOUT_FROM)


def job_reject_inference(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit and save the champion with inferred outcomes for unlabelled applications.

    Return each bucket's labelled and inferred row counts, weighted defaults and WoE, and the coefficients.
    """
    portfolio = Portfolio(spark, data_dir)
    latest_df = with_outcomes(
        latest_applications(portfolio.incoming), portfolio.outcomes
    )
    fit, report_df = run_reject_inference(
        upsert_applications(portfolio.applications, latest_df),
        portfolio.scorecard(CHAMPION),
    )
    save_fit(
        spark, "reject_inference", fit, resolve_output_folder(spark, output, "model")
    )
    return report_df


def job_score_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill, save and return each application's daily extended score as SCD Type 2 validity intervals."""
    portfolio = Portfolio(spark, data_dir)
    scores_df = score_history(
        portfolio.applications, portfolio.histories, portfolio.scorecard(EXTENDED)
    )
    return write_table(scores_df, resolve_output_folder(spark, output, "score-history"))
