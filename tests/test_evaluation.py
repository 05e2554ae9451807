"""Tests for scoring with saved models and for evaluation metrics that cannot be expressed in plain SQL."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from scoremill.errors import InputError
from scoremill.operators import metrics
from scoremill.operators.binning import Binning
from scoremill.operators.bootstrap import gini_interval
from scoremill.operators.recalibration import recalibrate
from scoremill.operators.scorecard import (
    Scorecard,
    Term,
    exact_score,
    compute_reason_codes,
)
from scoremill.operators.strategy import build_swap_set_table
from scoremill.plans.scoring import score_applications
from scoremill.queries import common_sql, evaluation, monitoring, tables
from scoremill.queries.common import score_with_champion, event
from scoremill.settings import DEFAULT_SETTINGS
from scoremill.sources.models import load_scorecards, save_scorecards, get_scorecard
from scoremill.sources.portfolio import Portfolio
from scoremill.sources.tables import create_local_dataframe
from tests import brute_force, portfolios
from tests.helpers import assert_same_rows, plain_sql, rows_of

AGE_TERM = Term(Binning("age", "numeric", (30.0,), decimals=2), -1.0, {0: -0.5, 1: 0.5})
HOME_TERM = Term(
    Binning("home", "categorical", categories=(("own", 0),), other_bucket=1),
    -1.0,
    {0: 0.5, 1: -0.5},
)
SMALL_MODEL = Scorecard(-2.0, (HOME_TERM, AGE_TERM))


def get_margins_and_labels(folder, model_name):
    scores_pdf = plain_sql(
        folder,
        f"FROM {common_sql.scores(model_name, 'applications', 'sk_id_curr, target')} ORDER BY 1",
    )
    return scores_pdf["margin"].to_numpy(), scores_pdf["target"].to_numpy()


def compute_pairwise_wins(folder, model_name):
    """Return an event-by-non-event matrix: 1 where the event has the higher margin, 0.5 for ties, otherwise 0."""
    margins, labels = get_margins_and_labels(folder, model_name)
    return (np.sign(margins[labels == 1, None] - margins[None, labels == 0]) + 1) / 2


def compute_delong_standard_error(wins):
    return math.sqrt(
        sum(wins.mean(axis).var(ddof=1) / wins.shape[1 - axis] for axis in (0, 1))
    )


def test_scorecard_save_and_load_round_trip(spark, awkward_dir, tmp_path):
    models = Portfolio(spark, awkward_dir).scorecards | {
        "small": SMALL_MODEL,
        "flat": Scorecard(0.1 + 0.2, ()),
    }
    save_scorecards(spark, models, str(tmp_path))
    assert load_scorecards(spark, str(tmp_path)) == models
    with pytest.raises(InputError, match="the saved ones are"):
        get_scorecard(models)


def test_scoring_reports_missing_feature_columns(spark, tmp_path):
    save_scorecards(spark, {"small": SMALL_MODEL}, str(tmp_path / "model"))
    df = spark.range(3).selectExpr("id AS sk_id_curr", "id AS age")
    load_history = Portfolio(spark, str(tmp_path)).history
    with pytest.raises(InputError, match="lacks the columns: home"):
        score_applications(
            df, load_history, str(tmp_path / "model"), str(tmp_path / "scores")
        )


def test_scaling_maps_base_odds_to_base_score(spark):
    settings = replace(
        DEFAULT_SETTINGS, base_score=600.0, base_odds=50.0, points_to_double=40.0
    )
    [scores] = rows_of(
        spark.range(1).select(
            *(exact_score(lit(-math.log(odds)), settings) for odds in (50, 100))
        )
    )
    assert scores == pytest.approx((600, 640))
    scored_df = SMALL_MODEL.apply(
        create_local_dataframe(
            spark, [(45.0, "own"), (None, "boat")], "age double, home string"
        ),
        settings,
    )
    comparison_df = scored_df.select("score", exact_score(col("margin"), settings))
    assert all(abs(rounded - exact) <= 1 for rounded, exact in comparison_df.collect())


def test_reason_codes_break_ties_by_name_and_skip_max_score_applications(spark):
    applications = [(1, 45.0, "own"), (2, 20.0, "boat"), (3, None, "boat")]
    reasons_df = compute_reason_codes(
        create_local_dataframe(
            spark, applications, "sk_id_curr bigint, age double, home string"
        ),
        SMALL_MODEL,
    )
    expected = [
        (2, 1, "age", 0, 29),
        (2, 2, "home", 1, 29),
        (3, 1, "home", 1, 29),
        (3, 2, "age", -1, 14),
    ]
    assert_same_rows(reasons_df, expected)


def test_ks_selects_lowest_margin_on_exact_tie(spark):
    scored_df = create_local_dataframe(
        spark, list(enumerate([0, 1, 0, 1, 0, 1])), "margin double, target int"
    )
    assert_same_rows(
        metrics.ks_statistic(metrics.margin_counts(scored_df, event())),
        [(6, 3, 1 / 3, 0.0)],
    )


def test_approval_cutoff_breaks_large_ties_by_key(spark):
    df = spark.range(1003).selectExpr(
        "id AS sk_id_curr", "int(id >= 900) AS target", "if(id < 300, 20, 40) AS age"
    )
    swap_set_df = build_swap_set_table(
        df, {"flat": Scorecard(0.0, ()), "by_age": Scorecard(0.0, (AGE_TERM,))}, 0.8
    )
    assert_same_rows(
        swap_set_df,
        [
            (True, True, 601, 0, 0.0),
            (True, False, 201, 0, 0.0),
            (False, True, 201, 103, 103 / 201),
        ],
    )


def test_approximate_auc_is_within_error_bound(spark, any_dir):
    estimates = evaluation.approx_auc(spark, any_dir).collect()
    assert sorted(row.model_name for row in estimates) == ["challenger", "champion"]
    for name, n, events, auc, gini in estimates:
        margins, labels = get_margins_and_labels(any_dir, name)
        exact_auc = brute_force.compute_pairwise_auc(margins, labels)
        assert (n, events) == (len(labels), labels.sum())
        assert (auc, gini) == (
            (None, None)
            if exact_auc is None
            else (pytest.approx(exact_auc, abs=0.001), 2 * auc - 1)
        )


def test_approximate_auc_stays_accurate_for_tightly_clustered_margins(spark):
    scored_df = spark.range(1000).selectExpr(
        "id * 1e-8 AS margin", "int(id >= 900) AS target"
    )
    assert metrics.approximate_auc(scored_df, event()).first().auc == 1.0


def test_auc_difference_matches_pairwise_comparison(spark, data_dir):
    champion, challenger = (
        compute_pairwise_wins(data_dir, name) for name in ("champion", "challenger")
    )
    difference = (challenger - champion).mean()
    std_err = compute_delong_standard_error(challenger - champion)
    expected = (
        sum(champion.shape),
        len(champion),
        champion.mean(),
        challenger.mean(),
        difference,
        std_err,
    )
    assert_same_rows(
        evaluation.auc_difference(spark, data_dir), [(*expected, difference / std_err)]
    )


def test_auc_difference_returns_only_counts_for_single_class_input(
    spark, one_class_dir
):
    assert rows_of(evaluation.auc_difference(spark, one_class_dir)) == [
        (500, 0, *[None] * 5)
    ]


def test_bootstrap_matches_delong_standard_error(spark, data_dir):
    wins = compute_pairwise_wins(data_dir, "champion")
    gini = 2 * wins.mean() - 1
    std_err = 2 * compute_delong_standard_error(wins)
    [result] = evaluation.bootstrap_gini_interval(spark, data_dir).collect()
    assert (result.n, result.gini) == (sum(wins.shape), pytest.approx(gini))
    assert result.std_err == pytest.approx(std_err, rel=0.25)
    assert (result.gini_low, result.gini_high) == pytest.approx(
        (gini - 1.96 * std_err, gini + 1.96 * std_err), abs=std_err
    )


def test_bootstrap_is_independent_of_partitioning_and_batch_size(
    spark, tiny_dir, session_settings
):
    scored_df = score_with_champion(spark, tiny_dir)
    baseline = rows_of(gini_interval(metrics.margin_counts(scored_df, event())))
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    assert_same_rows(
        gini_interval(metrics.margin_counts(scored_df.repartition(5), event())),
        baseline,
    )


def test_bootstrap_returns_only_counts_for_single_class_or_empty_input(
    spark, one_class_dir, empty_dir
):
    assert rows_of(evaluation.bootstrap_gini_interval(spark, one_class_dir)) == [
        (500, None, None, None, None)
    ]
    assert rows_of(evaluation.bootstrap_gini_interval(spark, empty_dir)) == [
        (0, None, None, None, None)
    ]


def test_approximate_distinct_counts_are_within_error_bound(spark, any_dir):
    estimates = {
        (table, column): counts
        for table, column, *counts in rows_of(
            tables.approx_distinct_values(spark, any_dir)
        )
    }
    for table in ["applications", *portfolios.HISTORY_TABLES]:
        for column, values in portfolios.read(any_dir, table).to_pydict().items():
            non_null = pd.Series(values, dtype=object).dropna()
            assert estimates.pop((table, column)) == [
                len(non_null),
                pytest.approx(non_null.nunique(), rel=0.05, abs=2),
            ]
    assert not estimates


def test_recalibration_matches_brute_force(spark, data_dir):
    latest_outcomes_sql = "SELECT sk_id_curr, last(target ORDER BY observed_at, outcome_id) AS target FROM loan_outcomes GROUP BY 1"
    expected = []
    for name in ("champion", "challenger"):
        scores_sql = common_sql.scores(name, common_sql.LATEST_VERSIONS, "sk_id_curr")
        labelled_pdf = plain_sql(
            data_dir,
            f"FROM {scores_sql} JOIN ({latest_outcomes_sql}) USING (sk_id_curr)",
        )
        margins, labels = (
            labelled_pdf["margin"].to_numpy(),
            labelled_pdf["target"].to_numpy(),
        )
        intercept, slope = brute_force.fit_logistic_regression(
            margins, labels, penalty=0.0
        )[0].tolist()
        losses = (
            brute_force.log_loss(log_odds, labels)
            for log_odds in (margins, intercept + slope * margins)
        )
        expected.append(
            (name, len(labels), int(labels.sum()), intercept, slope, *losses)
        )
    assert_same_rows(monitoring.recalibrate_scorecard(spark, data_dir), expected)


def test_recalibration_requires_overlapping_classes(spark):
    cases = {
        "one class": [(-1, 3, 0), (1, 3, 0)],
        "separated": [(-1, 3, 0), (1, 3, 3)],
        "separated the wrong way": [(-1, 3, 3), (1, 3, 0)],
        "touching": [(-1, 3, 0), (0, 2, 1), (1, 3, 3)],
        "one margin": [(0, 4, 1)],
        "far off": [(800, 4, 3), (801, 4, 1)],
        "no rows": [],
    }
    rows = [(name, *counts) for name, case in cases.items() for counts in case]
    counts = create_local_dataframe(
        spark, rows, "model_name string, margin double, n bigint, events bigint"
    )
    results = {result.model_name: result for result in recalibrate(counts, cases)}
    assert [name for name in cases if results[name].slope is not None] == ["far off"]
    assert results["far off"].slope == pytest.approx(-2 * math.log(3))
    assert [name for name in cases if results[name].log_loss_before is None] == [
        "no rows"
    ]


def test_rescaled_model_applies_intercept_and_slope_to_margins(spark, tiny_dir):
    portfolio = Portfolio(spark, tiny_dir)
    model = portfolio.scorecard("champion")
    df = portfolio.applications
    rescaled_df = df.select("sk_id_curr", model.rescaled(0.25, 0.5).margin())
    assert_same_rows(rescaled_df, df.select("sk_id_curr", 0.25 + 0.5 * model.margin()))
