"""Out-of-sample validation of the full training pipeline.

Each model runs WoE encoding, feature selection and fitting on its own training rows. All models share one cached
design matrix, so the number of Spark jobs does not grow with the number of models.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit

from scoremill.functions.columns import (
    column,
    is_before,
    log_loss,
    margin_to_probability,
)
from scoremill.operators.binning import Binning
from scoremill.operators.design import Design
from scoremill.operators.logistic import Problem, fit_all
from scoremill.operators.sampling import assign_folds
from scoremill.operators.scorecard import selected_model_margin
from scoremill.operators.training import (
    TRAIN_COHORT,
    Trial,
    compute_fit_aucs,
    predict_margins,
    split_to_part_id,
    select_features,
    train,
)
from scoremill.settings import DEFAULT_SETTINGS, SPLIT, TEST, TRAIN, Settings
from scoremill.sources.tables import create_local_dataframe


def cross_validate(
    df: DataFrame,
    binnings: Sequence[Binning],
    n_folds: int = 5,
    settings: Settings = DEFAULT_SETTINGS,
) -> tuple[DataFrame, DataFrame]:
    """Run stratified k-fold cross-validation.

    Returns two DataFrames: each row's key, label, ``fold`` and out-of-fold ``probability``, and a report with columns
    ``fold, n, events, auc``.
    """
    folds_df = df.withColumn("fold", assign_folds(df, n_folds, settings))
    with Design(folds_df, binnings, settings.label, col("fold")) as design:
        _, fits = train(
            design,
            [
                Trial(frozenset(range(n_folds)) - {fold}, settings)
                for fold in range(n_folds)
            ],
        )
        aucs = compute_fit_aucs(
            design, fits, lambda model, fold: TEST if fold == model else None
        )
        report = [
            (fold, *design.totals(frozenset({fold})), aucs.get((fold, TEST)))
            for fold in range(n_folds)
        ]
    probability = margin_to_probability(
        selected_model_margin([fit.scorecard if fit else None for fit in fits], "fold")
    )
    scores_df = folds_df.select(
        column(settings.key),
        column(settings.label),
        "fold",
        probability.alias("probability"),
    )
    return scores_df, create_local_dataframe(
        df.sparkSession, report, "fold int, n bigint, events bigint, auc double"
    )


def walk_forward_validate(
    df: DataFrame,
    binnings: Sequence[Binning],
    boundaries: Sequence[date],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """For each period between ascending ``boundaries``, train on all earlier rows and test on that period."""
    part_id_col = sum(
        ((~is_before(settings.time_column, day)).cast("int") for day in boundaries),
        lit(0),
    )
    train_cohorts = [
        frozenset(range(period + 1)) for period in range(len(boundaries) - 1)
    ]

    def get_split(period: int, part_id: int) -> str | None:
        if part_id <= period:
            return TRAIN
        return TEST if part_id == period + 1 else None

    with Design(df, binnings, settings.label, part_id_col) as design:
        _, fits = train(design, [Trial(cohort, settings) for cohort in train_cohorts])
        aucs = compute_fit_aucs(design, fits, get_split)
        report = [
            (
                boundaries[period],
                design.totals(train_cohorts[period])[0],
                design.totals(frozenset({period + 1}))[0],
                len(fit.features) if fit else None,
                aucs.get((period, TRAIN)),
                aucs.get((period, TEST)),
            )
            for period, fit in enumerate(fits)
        ]
    schema = "period_start date, n_train bigint, n_test bigint, n_features int, train_auc double, test_auc double"
    return create_local_dataframe(df.sparkSession, report, schema)


def sweep_thresholds(
    df: DataFrame,
    binnings: Sequence[Binning],
    split: Column,
    iv_thresholds: Sequence[float],
    corr_limits: Sequence[float],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Grid search the IV and correlation thresholds, returning the selected features and train/test AUC per pair."""
    grid = [
        replace(settings, iv_threshold=iv, corr_limit=limit)
        for iv in iv_thresholds
        for limit in corr_limits
    ]
    with Design(df, binnings, settings.label, split_to_part_id(split)) as design:
        _, fits = train(design, [Trial(TRAIN_COHORT, params) for params in grid])
        aucs = compute_fit_aucs(design, fits)
    feature_lists = [fit.features if fit else [] for fit in fits]
    report = (
        (
            params.iv_threshold,
            params.corr_limit,
            len(names),
            ",".join(names),
            aucs.get((i, TRAIN)),
            aucs.get((i, TEST)),
        )
        for i, (params, names) in enumerate(zip(grid, feature_lists, strict=True))
    )
    schema = "iv_threshold double, corr_limit double, n_features int, feature_list string, train_auc double, test_auc double"
    return create_local_dataframe(df.sparkSession, report, schema)


def search_penalty(
    df: DataFrame,
    binnings: Sequence[Binning],
    split: Column,
    penalties: Sequence[float],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the coefficient norm and mean train/test log loss for each regularisation penalty.

    The penalty with the lowest test loss is flagged as ``best``. Ties are broken in favour of the stronger penalty.
    """
    with Design(df, binnings, settings.label, split_to_part_id(split)) as design:
        [selection] = select_features(design, [Trial(TRAIN_COHORT, settings)])
        fits = fit_all(
            design,
            [Problem(TRAIN_COHORT, selection.kept, penalty) for penalty in penalties],
        )
        grouped_margins = predict_margins(design, fits).groupBy("model", SPLIT)
        mean_loss_df = grouped_margins.agg(
            avg(log_loss(col("margin"), lit(1), col("event")))
        )
        losses = {
            (model, split_name): loss
            for model, split_name, loss in mean_loss_df.collect()
        }
    evaluated_indices = [i for i in range(len(fits)) if (i, TEST) in losses]
    best_index = min(
        evaluated_indices, key=lambda i: (losses[i, TEST], -penalties[i]), default=None
    )
    coef_norms = [float(np.linalg.norm(fit.coefs[1:])) if fit else None for fit in fits]
    report = (
        (
            float(penalty),
            coef_norms[i],
            losses.get((i, TRAIN)),
            losses.get((i, TEST)),
            i == best_index,
        )
        for i, penalty in enumerate(penalties)
    )
    schema = "penalty double, coef_norm double, train_log_loss double, test_log_loss double, best boolean"
    return create_local_dataframe(df.sparkSession, report, schema)
