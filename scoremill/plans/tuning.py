"""Joint grid search over the hyperparameters for binning, feature selection and model fitting."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit

from scoremill.errors import InputError
from scoremill.operators.binning import Binning
from scoremill.operators.bucketing import binning_rules, learn_prebins
from scoremill.operators.design import Design
from scoremill.operators.features import feature_kinds
from scoremill.operators.history import HISTORY_DECIMALS
from scoremill.operators.merging import merge_prebins
from scoremill.operators.sampling import assign_folds
from scoremill.operators.training import (
    TRAIN_COHORT,
    Trial,
    compute_fit_aucs,
    refit_significant_features,
    train,
)
from scoremill.session import run_concurrently
from scoremill.settings import DEFAULT_SETTINGS, TEST, Settings
from scoremill.sources.tables import create_local_dataframe

VALIDATION = "validation"

TUNABLE_PARAM_TYPES = {
    "max_prebins": "int",
    "min_prebin_share": "double",
    "rare_share": "double",
    "max_buckets": "int",
    "min_bucket_share": "double",
    "iv_threshold": "double",
    "corr_limit": "double",
    "penalty": "double",
}


def run_grid_search(
    features_df: DataFrame,
    param_grid: Mapping[str, Sequence],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a full scorecard for every combination of values in ``param_grid``, and compare them on held-out data.

    Rows are split 60/20/20 into train, validation and test sets. The ``best`` trial has the highest validation AUC,
    with ties broken by fewest features. The test set is used only to report ``test_auc``. Returns one row per trial:
    its number, its parameters and ``n_features, feature_list, validation_auc, test_auc, best``.
    """
    if unknown_params := sorted(set(param_grid) - set(TUNABLE_PARAM_TYPES)):
        raise InputError(
            f"cannot tune {', '.join(unknown_params)}; the choices are {', '.join(TUNABLE_PARAM_TYPES)}"
        )
    configs = [
        replace(settings, **dict(zip(param_grid, values, strict=True)))
        for values in product(*param_grid.values())
    ]
    part_id = greatest(assign_folds(features_df, 5, settings) - 2, lit(0))
    binnings = _fit_binnings(features_df.filter(part_id == 0), configs)

    with Design(
        features_df,
        (rule for rules in binnings for rule in rules),
        settings.label,
        part_id,
    ) as design:
        trials = [
            Trial(TRAIN_COHORT, config, rules)
            for config, rules in zip(configs, binnings, strict=True)
        ]
        fits = refit_significant_features(
            design, train(design, trials)[1], settings.p_value_threshold
        )
        aucs = compute_fit_aucs(
            design, fits, lambda _, part_id: (None, VALIDATION, TEST)[part_id]
        )

    feature_lists = [fit.features if fit else [] for fit in fits]
    evaluated_indices = [
        i for i in range(len(configs)) if aucs.get((i, VALIDATION)) is not None
    ]
    best_index = min(
        evaluated_indices,
        key=lambda i: (-aucs[i, VALIDATION], len(feature_lists[i])),
        default=None,
    )
    report_rows = (
        (
            i + 1,
            *(getattr(config, name) for name in param_grid),
            len(feature_lists[i]),
            ",".join(feature_lists[i]),
        )
        + (aucs.get((i, VALIDATION)), aucs.get((i, TEST)), i == best_index)
        for i, config in enumerate(configs)
    )
    param_schema = "".join(
        f"{name} {TUNABLE_PARAM_TYPES[name]}, " for name in param_grid
    )
    result_schema = "n_features int, feature_list string, validation_auc double, test_auc double, best boolean"
    return create_local_dataframe(
        features_df.sparkSession,
        report_rows,
        f"trial int, {param_schema}{result_schema}",
    )


def _fit_binnings(
    train_df: DataFrame, configs: Sequence[Settings]
) -> list[list[Binning]]:
    """Fit binning rules for each config. Prebinning and merging each run once per distinct set of their parameters."""

    def get_prebinning_key(config: Settings) -> tuple:
        return config.max_prebins, config.min_prebin_share, config.rare_share

    def get_binning_key(config: Settings) -> tuple:
        return *get_prebinning_key(config), config.max_buckets, config.min_bucket_share

    def fit_rules(config: Settings) -> list[Binning]:
        merged_prebins = merge_prebins(
            prebins_by_key[get_prebinning_key(config)], config
        ).collect()
        return binning_rules(
            merged_prebins, feature_kinds(train_df, config), HISTORY_DECIMALS
        )

    prebins_by_key = {
        key: learn_prebins(train_df, config, HISTORY_DECIMALS)
        for key, config in {
            get_prebinning_key(config): config for config in configs
        }.items()
    }
    distinct_configs = {get_binning_key(config): config for config in configs}
    fitted_rules = run_concurrently(
        train_df.sparkSession,
        (partial(fit_rules, config) for config in distinct_configs.values()),
    )
    rules_by_key = dict(zip(distinct_configs, fitted_rules, strict=True))
    return [rules_by_key[get_binning_key(config)] for config in configs]
