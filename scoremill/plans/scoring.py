"""Score and encode new applications using the artifacts of a previous run."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from scoremill.operators.binning import Binning, apply_buckets
from scoremill.operators.evidence import to_long_format, apply_weights_to_buckets
from scoremill.operators.features import has_column
from scoremill.operators.history import HISTORIES, HistorySpec, attach_history
from scoremill.operators.messages import MESSAGE_ID, latest_applications
from scoremill.plans.encode import BUCKETED, MODEL_INPUT, load_kept_weights
from scoremill.settings import DEFAULT_SETTINGS, Settings
from scoremill.sources.files import child
from scoremill.sources.models import load_scorecards, get_scorecard
from scoremill.sources.registry import ModelRegistry
from scoremill.sources.tables import require_empty_path, write_table


def score_applications(
    applications_df: DataFrame,
    read_history: Callable[[HistorySpec], DataFrame],
    model_folder: str,
    output_path: str,
    model_name: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score ``applications_df`` with the model in ``model_folder``, and return the new table at ``output_path``.

    If the folder is a model registry, its active model is used. Missing values, missing history and unseen categories
    all map to buckets, so every application gets a score.
    """
    spark = applications_df.sparkSession
    require_empty_path(spark, output_path)
    model_folder = ModelRegistry(spark, model_folder).in_service() or model_folder
    scorecard = get_scorecard(load_scorecards(spark, model_folder), model_name)
    features_df, id_cols = _join_history_features(
        applications_df, read_history, scorecard.binnings, settings
    )
    scored_df = scorecard.apply(features_df, settings)
    return write_table(
        scored_df.select(*id_cols, "margin", "probability", "prediction", "score"),
        output_path,
    )


def encode_applications(
    applications_df: DataFrame,
    read_history: Callable[[HistorySpec], DataFrame],
    encode_folder: str,
    output_path: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Encode ``applications_df`` as model input, using only the 'encode' stage artifacts in ``encode_folder``.

    Writes the tables ``bucketed`` and ``model_input`` to the new folder ``output_path``, with one column per selected
    feature in saved order. Returns both in long format: one row per application and ``feature``, with ``bucket``,
    ``woe`` and ``feature_no``.
    """
    spark = applications_df.sparkSession
    require_empty_path(spark, output_path)
    weights = load_kept_weights(spark, encode_folder)
    binnings = [woe.binning for woe in weights]
    features_df, id_cols = _join_history_features(
        applications_df, read_history, binnings, settings
    )
    bucketed_df = write_table(
        apply_buckets(features_df, binnings, id_cols), child(output_path, BUCKETED)
    )
    write_table(
        apply_weights_to_buckets(bucketed_df, weights, id_cols),
        child(output_path, MODEL_INPUT),
    )
    feature_names = lit([woe.feature for woe in weights]).cast("array<string>")
    feature_no = array_position(feature_names, col("feature")).cast("int")
    return to_long_format(bucketed_df, weights, id_cols).withColumn(
        "feature_no", feature_no
    )


def _join_history_features(
    applications_df: DataFrame,
    read_history: Callable[[HistorySpec], DataFrame],
    binnings: Sequence[Binning],
    settings: Settings,
) -> tuple[DataFrame, list[str]]:
    """Join the history features required by ``binnings`` to the applications, and return the result and its ID columns.

    Input with a ``message_id`` column is first deduplicated to the latest version of each application.
    """
    feature_names = {binning.feature for binning in binnings}
    required_histories = {
        history: read_history(history)
        for history in HISTORIES
        if feature_names.intersection(history.names)
    }
    id_cols = [settings.key]
    if has_column(applications_df, MESSAGE_ID):
        applications_df = latest_applications(applications_df, settings)
        id_cols = [settings.key, MESSAGE_ID]
    return attach_history(applications_df, required_histories, settings.key), id_cols
