"""Metrics for how well scores discriminate between defaulted and repaid loans.

Ranking metrics aggregate to one row per distinct margin, which collapses ties, then sort those counts within each band
(see ``ordering``). The results are exact, and no single task sorts an entire group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from scoremill.operators.lookup import salted_join
from scoremill.operators.ordering import BAND, band_by_width, running_totals
from scoremill.operators.scorecard import predicted_class
from scoremill.settings import SPLIT, TEST, TRAIN
from scoremill.sources.tables import computed

# Margins have nine decimals, so a band has under eight million distinct values. Log-odds span a few thousand bands.
MARGIN_BAND_WIDTH = 1 / 128


def margin_counts(
    scored: DataFrame, event: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``*by, margin, n, events, band`` per distinct margin. Rows with a null ``event`` are not counted."""
    counts = scored.groupBy(*by, "margin").agg(
        count(event).alias("n"), count_if(event == 1).alias("events")
    )
    return band_by_width(counts, "margin", MARGIN_BAND_WIDTH)


def auc(
    counts: DataFrame,
    by: Sequence[str] = (),
    value: str = "margin",
    also_sum: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact AUC from banded counts per distinct ``value``.

    Returns ``*by, n, events, auc, gini``, followed by the sums of the ``also_sum`` columns. The AUC is the fraction of
    (event, non-event) pairs in which the event has the greater value, with ties counting as half. It is null for a
    group that is missing either class.
    """
    bands = _merge_segments(
        counts.withColumn("pairs", _total_pair_count() / 2),
        [*by, BAND],
        value,
        also_sum,
    )
    return auc_from_segments(bands, by, BAND, also_sum)


def auc_from_segments(
    segments: DataFrame, by: Sequence[str], order_by: str, also_sum: Sequence[str] = ()
) -> DataFrame:
    """Compute ``auc`` from a bounded number of segments per group, with ``n``, ``events`` and concordant ``pairs``."""
    auc_col = try_divide("pairs", _total_pair_count())
    groups = _merge_segments(segments, by, order_by, also_sum)
    return groups.select(
        *by,
        "n",
        "events",
        auc_col.alias("auc"),
        (2 * auc_col - 1).alias("gini"),
        *also_sum,
    )


def _total_pair_count() -> Column:
    return col("events").cast("double") * (col("n") - col("events"))


def _merge_segments(
    segments: DataFrame, by: Sequence[str], order_by: str, also_sum: Sequence[str]
) -> DataFrame:
    """Merge each group's segments, adding the concordant pairs that events form with non-events in lower segments."""
    preceding = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    non_events_below = coalesce(F.sum(col("n") - col("events")).over(preceding), lit(0))
    concordant = segments.withColumn(
        "pairs", col("pairs") + col("events").cast("double") * non_events_below
    )
    return concordant.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in ("n", "events", "pairs", *also_sum))
    )


def approximate_auc(
    scored: DataFrame, event: Column, by: Sequence[str] = (), max_error: float = 0.001
) -> DataFrame:
    """Estimate ``auc`` to within ``max_error`` for a few groups, shuffling only a histogram of the margins.

    Only pairs within the same histogram bin can be misranked, so the histogram also gives an error bound. Falls back
    to the exact AUC if the margins are so concentrated that the bound exceeds ``max_error``.
    """
    histogram = (
        band_by_width(scored, "margin", 2 * max_error)
        .groupBy(*by, BAND)
        .agg(
            count("*").alias("n"),
            F.sum(event).alias("events"),
            (F.min("margin") < F.max("margin")).alias("mixed"),
        )
        .withColumns(
            {
                "pairs": _total_pair_count() / 2,
                "doubt": when(col("mixed"), _total_pair_count() / 2),
            }
        )
    )
    estimates = computed(auc_from_segments(histogram, by, BAND, also_sum=["doubt"]))
    if estimates.filter(col("doubt") > max_error * _total_pair_count()).isEmpty():
        return estimates.drop("doubt")
    return auc(margin_counts(scored, event, by), by)


def auc_difference(
    scored: DataFrame, event: Column, first: str, second: str
) -> DataFrame:
    """Compare the AUCs of two margin columns on the same rows, using the paired test of DeLong et al. (1988).

    Returns one row: ``n, events``, ``<column>_auc`` for both columns, their ``difference`` (second minus first),
    ``std_err`` and ``z``. A row's *placement value* is the fraction of the opposite class that it is ranked correctly
    against. The AUC is the mean placement value, and the test only needs the variance of the placement differences,
    so no cross join is required.
    """
    joint_counts = scored.groupBy(first, second).agg(
        F.sum(event).alias("bad"), F.sum(1 - event).alias("good")
    )
    with_placements = joint_counts
    for name, other in ((first, second), (second, first)):
        counts = joint_counts.groupBy(name).agg(
            F.sum("bad").alias("bad"), F.sum("good").alias("good")
        )
        placements = running_totals(
            band_by_width(counts, name, MARGIN_BAND_WIDTH), name, ["bad", "good"]
        ).selectExpr(
            name,
            f"try_divide(running_good - good / 2, total_good) AS bad_{name}",
            f"1 - try_divide(running_bad - bad / 2, total_bad) AS good_{name}",
        )
        with_placements = salted_join(
            with_placements, placements, [name], spread_by=other
        )

    def variance_of_mean_sql(group: str) -> str:
        diff = f"({group}_{second} - {group}_{first})"
        mean, mean_square = (
            f"try_divide(sum({group} * pow({diff}, {power})), sum({group}))"
            for power in (1, 2)
        )
        return f"try_divide(abs({mean_square} - pow({mean}, 2)), sum({group}) - 1)"

    stats = with_placements.selectExpr(
        "coalesce(sum(bad + good), 0) AS n",
        "coalesce(sum(bad), 0) AS events",
        *(
            f"try_divide(sum(bad * bad_{name}), sum(bad)) AS {name}_auc"
            for name in (first, second)
        ),
        f"try_divide(sum(bad * (bad_{second} - bad_{first})), sum(bad)) AS difference",
        f"sqrt({variance_of_mean_sql('bad')} + {variance_of_mean_sql('good')}) AS std_err",
    )
    return stats.withColumn("z", try_divide("difference", "std_err"))


def pivot_auc_by_split(split_aucs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, train_auc, test_auc, train_gini, test_gini`` from the result of ``auc`` by split."""
    return split_aucs.groupBy(*by).agg(
        *(
            F.max(when(col(SPLIT) == split, col(metric))).alias(f"{split}_{metric}")
            for metric in ("auc", "gini")
            for split in (TRAIN, TEST)
        )
    )


def roc_curve(counts: DataFrame) -> DataFrame:
    """Return one ROC point per distinct margin, numbered from the highest, with the class counts at or above it."""
    increments = counts.withColumns(
        {"points": lit(1), "non_events": col("n") - col("events")}
    )
    return running_totals(
        increments, "margin", ["points", "events", "non_events"], descending=True
    ).select(
        col("running_points").alias("point_no"),
        "margin",
        col("running_events").alias("true_positives"),
        col("running_non_events").alias("false_positives"),
        try_divide("running_events", "total_events").alias("tpr"),
        try_divide("running_non_events", "total_non_events").alias("fpr"),
    )


def ks_statistic(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic: the maximum distance between the two classes' CDFs.

    Returns ``*by, n, events, ks, at_margin``, where ``at_margin`` is the lowest margin that reaches the maximum.
    """

    def multiply_as_decimal(left: str, right: str) -> Column:
        return col(left).cast("decimal(18, 0)") * col(right).cast("decimal(18, 0)")

    class_counts = counts.withColumn("non_events", col("n") - col("events"))
    # Compare CDF gaps as integers over a common denominator so that ties are exact.
    gap = F.abs(
        multiply_as_decimal("running_non_events", "total_events")
        - multiply_as_decimal("running_events", "total_non_events")
    )
    max_gaps = (
        running_totals(class_counts, "margin", ["events", "non_events"], by)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            F.sum("events").alias("events"),
            F.max(gap).cast("double").alias("gap"),
            min_by("margin", struct(-gap, "margin")).alias("margin"),
        )
    )
    ks = try_divide("gap", _total_pair_count())
    return max_gaps.select(
        *by,
        "n",
        "events",
        ks.alias("ks"),
        when(ks.isNotNull(), col("margin")).alias("at_margin"),
    )


def gains_table(counts: DataFrame, num_quantiles: int = 10) -> DataFrame:
    """Compute event rate, cumulative captured share and lift per decile, riskiest first. Ties share a decile."""
    deciles = (
        running_totals(counts, "margin", ["n", "events"], descending=True)
        .groupBy(
            expr(f"int({num_quantiles} * (running_n - n) div total_n) + 1").alias(
                "decile"
            )
        )
        .agg(
            F.sum("n").alias("n"),
            F.sum("events").alias("events"),
            F.min("margin").alias("min_margin"),
            F.max("margin").alias("max_margin"),
            (F.sum("events") / F.sum("n")).alias("event_rate"),
            try_divide(F.max("running_events"), F.max("total_events")).alias(
                "captured_share"
            ),
            (F.max("total_events") / F.max("total_n")).alias("overall_rate"),
        )
    )
    return deciles.withColumn("lift", try_divide("event_rate", "overall_rate")).drop(
        "overall_rate"
    )


def calibration_table(
    scored: DataFrame, event: Column, num_bands: int = 20
) -> DataFrame:
    """Compute predicted and observed default rates and the Brier score per equal-width ``probability`` band."""
    band = least(floor(col("probability") * num_bands), lit(num_bands - 1)).cast("int")
    return scored.groupBy(band.alias("band")).agg(
        count("*").alias("n"),
        F.sum(event).alias("events"),
        avg("probability").alias("mean_probability"),
        avg(event).alias("event_rate"),
        avg((col("probability") - event) ** 2).alias("brier"),
    )


def classification_report(
    scored: DataFrame, event: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus accuracy and the macro and weighted averages.

    A metric with a zero denominator is reported as 0.
    """
    prediction = predicted_class(col("margin"))
    confusion = scored.groupBy(*by).agg(
        count("*").alias("n"),
        *(count_if(event == label).alias(f"support_{label}") for label in (0, 1)),
        *(
            count_if(prediction == label).alias(f"predicted_{label}")
            for label in (0, 1)
        ),
        *(
            count_if((event == label) & (prediction == label)).alias(f"right_{label}")
            for label in (0, 1)
        ),
    )

    def compute_class_metrics(label: int) -> list[Column]:
        correct, predicted, support = (
            col(f"{name}_{label}") for name in ("right", "predicted", "support")
        )
        ratios = (
            (correct, predicted),
            (correct, support),
            (2 * correct, predicted + support),
        )
        return [coalesce(try_divide(*ratio), lit(0.0)) for ratio in ratios]

    def build_report_row(name: str, metrics: Sequence[Column], support: str) -> Column:
        aliased = (
            metric.alias(alias)
            for metric, alias in zip(
                metrics, ("precision", "recall", "f1"), strict=True
            )
        )
        return struct(
            lit(name).alias("report_row"), *aliased, col(support).alias("support")
        )

    repaid = compute_class_metrics(0)
    defaulted = compute_class_metrics(1)
    metric_pairs = list(zip(repaid, defaulted, strict=True))
    null_col = lit(None).cast("double")
    weighted = [
        (neg * col("support_0") + pos * col("support_1")) / col("n")
        for neg, pos in metric_pairs
    ]
    rows = array(
        build_report_row("0", repaid, "support_0"),
        build_report_row("1", defaulted, "support_1"),
        build_report_row(
            "accuracy",
            [null_col, null_col, (col("right_0") + col("right_1")) / col("n")],
            "n",
        ),
        build_report_row(
            "macro avg", [(neg + pos) / 2 for neg, pos in metric_pairs], "n"
        ),
        build_report_row("weighted avg", weighted, "n"),
    )
    return confusion.filter(col("n") > 0).select(*by, inline(rows))
