"""Train a separate scorecard for each portfolio segment, such as each loan product."""

from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from scoremill.functions.columns import event_flag
from scoremill.functions.sql_text import identifier, literal
from scoremill.operators.binning import Binning
from scoremill.operators.design import Design
from scoremill.operators.training import Trial, train
from scoremill.settings import DEFAULT_SETTINGS, Settings
from scoremill.sources.files import child
from scoremill.sources.models import TERMS_SCHEMA, save_bins, scorecard_to_rows
from scoremill.sources.tables import read_table, create_local_dataframe, write_state

SEGMENT_TERMS_SCHEMA = f"{TERMS_SCHEMA}, n bigint, events bigint"


def fit_segments(
    df: DataFrame,
    binnings: Sequence[Binning],
    segment_col: str,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    models_at_once: int = 500,
) -> DataFrame:
    """Compute WoE, select features and fit coefficients for each value of ``segment_col``, including null.

    The models are saved to ``folder``, each named after its segment. Returns the model terms, each with its segment's
    ``n`` and ``events``. Segments with only one class are skipped.

    Rows are never shuffled by segment, so a dominant segment does not cause partition skew. Models are trained in
    batches of ``models_at_once`` that share each pass, which bounds the fitted state in memory regardless of the number
    of segments.
    """
    spark = df.sparkSession
    segment_expr = f"string({identifier(segment_col)})"
    event_rates_df = df.groupBy(expr(segment_expr)).agg(
        avg(event_flag(settings.label)).alias("rate")
    )
    segments = (
        row[0]
        for row in event_rates_df.filter("rate > 0 AND rate < 1").toLocalIterator()
    )
    save_bins(spark, binnings, child(folder, "bins"))
    write_state(
        create_local_dataframe(spark, [], SEGMENT_TERMS_SCHEMA), child(folder, "terms")
    )
    while batch := list(islice(segments, models_at_once)):
        terms_df = create_local_dataframe(
            spark,
            _fit_segment_batch(df, binnings, segment_expr, batch, settings),
            SEGMENT_TERMS_SCHEMA,
        )
        terms_df.coalesce(1).write.mode("append").parquet(child(folder, "terms"))
    return read_table(spark, child(folder, "terms"), SEGMENT_TERMS_SCHEMA)


def _fit_segment_batch(
    df: DataFrame,
    binnings: Sequence[Binning],
    segment_expr: str,
    segments: Sequence[str | None],
    settings: Settings,
) -> Iterator[tuple]:
    when_clauses = " ".join(
        f"WHEN {segment_expr} <=> {literal(segment)} THEN {part_id}"
        for part_id, segment in enumerate(segments)
    )
    cohorts = [frozenset({part_id}) for part_id in range(len(segments))]
    with Design(
        df, binnings, settings.label, expr(f"CASE {when_clauses} END")
    ) as design:
        _, fits = train(design, [Trial(cohort, settings) for cohort in cohorts])
        for segment, cohort, fit in zip(segments, cohorts, fits, strict=True):
            yield from (
                (*term, *design.totals(cohort))
                for term in scorecard_to_rows(segment, fit.scorecard)
            )
