"""Cutoff and swap set analysis for score-based loan approval strategies."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, create_map, desc, expr, lit

from scoremill.functions.columns import column, event_flag, number_sql
from scoremill.functions.formulas import to_exact_fraction
from scoremill.operators.features import stack
from scoremill.operators.metrics import MARGIN_BAND_WIDTH
from scoremill.operators.ordering import RankSearch, band_by_width, running_totals
from scoremill.operators.scorecard import Scorecard
from scoremill.session import cached
from scoremill.settings import DEFAULT_SETTINGS, Settings
from scoremill.sources.tables import computed


def build_cutoff_table(
    scored_df: DataFrame, event: Column, amount_col: str
) -> DataFrame:
    """Compute approvals, defaults and amounts for the applications at or above each distinct ``score`` cutoff."""
    amount = coalesce(expr(number_sql(amount_col)), lit(0.0))
    score_totals_df = scored_df.groupBy("score").agg(
        count("*").alias("n"),
        F.sum(event).alias("events"),
        F.sum(amount).alias("amount"),
        F.sum(amount * event).alias("defaulted"),
    )
    # Scores are bounded integers, so these unpartitioned windows process a few hundred rows regardless of input size.
    cumulative_window = Window.orderBy(desc("score"))
    global_window = Window.partitionBy()
    num_approved = F.sum("n").over(cumulative_window)
    approved_events = F.sum("events").over(cumulative_window)
    return score_totals_df.select(
        col("score").alias("cutoff"),
        num_approved.alias("n_approved"),
        (num_approved / F.sum("n").over(global_window)).alias("approval_rate"),
        approved_events.alias("approved_events"),
        (approved_events / num_approved).alias("bad_rate"),
        F.sum("amount").over(cumulative_window).alias("approved_amount"),
        F.sum("defaulted").over(cumulative_window).alias("defaulted_amount"),
    )


def build_swap_set_table(
    df: DataFrame,
    scorecards: Mapping[str, Scorecard],
    approval_rate: float,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the row count, event count and event rate for each combination of ``<name>_approves`` decisions.

    Each model approves exactly ``approval_rate`` of the rows, rounded down, in ascending margin order. Ties are broken
    by ascending key, which must be an integer. Only the last approved row has to be found, which avoids a full sort.
    """
    margin_cols = [f"margin_{position}" for position in range(len(scorecards))]
    margins_df = df.select(
        column(settings.key).alias("key"),
        event_flag(settings.label).alias("event"),
        *(
            scorecard.margin().alias(name)
            for scorecard, name in zip(scorecards.values(), margin_cols, strict=True)
        ),
    )
    with cached(margins_df):
        decisions = zip(
            scorecards,
            _approval_conditions(margins_df, margin_cols, approval_rate),
            strict=True,
        )
        grouped = margins_df.groupBy(
            *(is_approved.alias(f"{name}_approves") for name, is_approved in decisions)
        )
        agg_exprs = (
            count("*").alias("n"),
            F.sum("event").alias("events"),
            avg("event").alias("event_rate"),
        )
        return computed(grouped.agg(*agg_exprs))


def _approval_conditions(
    df: DataFrame, margin_cols: list[str], approval_rate: float
) -> list[Column]:
    rate = to_exact_fraction(approval_rate)
    stacked_df = stack(df, margin_cols, "double", ["key"])
    counts_df = band_by_width(
        stacked_df.groupBy("position", "value").agg(count("*").alias("n")),
        "value",
        MARGIN_BAND_WIDTH,
    )
    remaining_quota = expr(
        f"CAST(total_n AS decimal(19, 0)) * {rate.numerator} div {rate.denominator} - running_n + n"
    )
    cutoffs = (
        running_totals(counts_df, "value", ["n"], ["position"])
        .select("position", "value", "n", remaining_quota.alias("places"))
        .filter(col("places").between(1, col("n")))
        .collect()
    )
    tied_cutoffs = [row for row in cutoffs if row.places < row.n]
    max_keys = {}
    if tied_cutoffs:
        cutoff_by_model = create_map(
            *(lit(entry) for row in tied_cutoffs for entry in (row.position, row.value))
        )
        tied_df = stacked_df.filter(col("value") == cutoff_by_model[col("position")])
        max_keys = RankSearch(tied_df, col("key"), col("position")).values_at(
            (row.position, row.places) for row in tied_cutoffs
        )
    conditions = [lit(False)] * len(margin_cols)
    for position, cutoff, _, quota in cutoffs:
        tiebreak = (
            col("key") <= max_keys[position, quota]
            if (position, quota) in max_keys
            else lit(True)
        )
        conditions[position] = (col(margin_cols[position]) < cutoff) | (
            (col(margin_cols[position]) == cutoff) & tiebreak
        )
    return conditions
