"""Tests for feature selection, model fitting and validation of the full training pipeline."""

from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col

from scoremill.errors import ConvergenceError, InputError
from scoremill.operators import design as design_module
from scoremill.operators.binning import Binning
from scoremill.operators.design import WHOLE, Design
from scoremill.operators.evidence import apply_weights
from scoremill.operators.logistic import Problem, fit_all
from scoremill.operators.newton import LossDerivatives, minimise
from scoremill.operators.selection import find_correlated_features, compute_vif
from scoremill.operators.training import Trial, compute_fit_aucs, train
from scoremill.plans.segments import fit_segments
from scoremill.plans.tuning import run_grid_search
from scoremill.queries import encoding, fitting
from scoremill.sources.models import load_scorecards
from scoremill.sources.portfolio import Portfolio
from tests import brute_force
from tests.brute_force import build_form_study
from tests.helpers import assert_same_rows, rows_of

GRADE_BINNING = Binning("grade", "numeric", (1.0, 2.0))


@pytest.fixture(scope="module")
def graded(spark):
    """Return a DataFrame with three grades whose default rates are 5/50, 5/30 and 10/20."""
    labels = [1] * 5 + [0] * 45 + [1] * 5 + [0] * 25 + [1] * 10 + [0] * 10
    grades = [0] * 50 + [1] * 30 + [2] * 20
    return spark.createDataFrame(
        pa.table({"target": labels, "grade": grades, "copy": grades})
    )


@pytest.mark.parametrize(
    ("penalty", "intercept", "slope"),
    [
        (1.0, (-1.374344, 0.270591), (-0.925918, 0.281528, 0.001006)),
        (0.0, (-1.386299, 0.274893), (-1.000008, 0.284318, 0.000436)),
    ],
)
def test_single_feature_fit_has_expected_coefficients(
    graded, penalty, intercept, slope
):
    with Design(graded, [GRADE_BINNING]) as design:
        [fit] = fit_all(design, [Problem(WHOLE, design.weights(WHOLE), penalty)])
    intercept_stats, grade_stats = fit.stats
    assert (intercept_stats.coef, intercept_stats.std_err) == pytest.approx(
        intercept, abs=1e-6
    )
    assert (
        grade_stats.coef,
        grade_stats.std_err,
        grade_stats.p_value,
    ) == pytest.approx(slope, abs=1e-6)


def test_single_feature_scorecard_has_expected_woe_points_and_auc(graded):
    with Design(graded, [GRADE_BINNING]) as design:
        [selection], [fit] = train(design, [Trial()])
        assert compute_fit_aucs(design, [fit]) == {(0, "train"): 0.71875}
    [weights], [term] = selection.kept, fit.scorecard.terms
    assert weights.by_bucket == pytest.approx(
        {0: 0.810920, 1: 0.223135, 2: -1.386287}, abs=1e-6
    )
    assert weights.iv == pytest.approx(0.787212, abs=1e-6)
    assert [fit.scorecard.points(term, bucket) for bucket in range(3)] == [
        161,
        146,
        103,
    ]


def test_collinear_features_have_equal_coefficients_and_null_statistics(graded):
    with Design(
        graded, [GRADE_BINNING, Binning("copy", "numeric", GRADE_BINNING.cuts)]
    ) as design:
        collinear_fit, intercept_only_fit = fit_all(
            design,
            [Problem(WHOLE, design.weights(WHOLE), 1.0), Problem(WHOLE, [], 1.0)],
        )
    assert collinear_fit.coefs[1] == pytest.approx(collinear_fit.coefs[2])
    assert {term[2:] for term in collinear_fit.stats} == {
        (None, None, None)
    } and not collinear_fit.insignificant(0.0)
    assert intercept_only_fit.coefs == pytest.approx([np.log(20 / 80)])


def test_fit_converges_from_poor_initial_coefficients(graded):
    with Design(graded, [GRADE_BINNING]) as design:
        starts = [None, np.array([9.0, 12.0])]
        baseline_fit, poor_start_fit = fit_all(
            design,
            [Problem(WHOLE, design.weights(WHOLE), 1.0, start) for start in starts],
        )
    assert poor_start_fit.coefs == pytest.approx(baseline_fit.coefs, abs=1e-10)


def test_coefficients_stay_finite_under_perfect_separation(spark):
    df = spark.range(4000).selectExpr(
        "int(id < 400) AS target", "int(id < 400) AS grade"
    )
    with Design(df, [GRADE_BINNING]) as design:
        [selection], [fit] = train(design, [Trial()])
    labels = (np.arange(4000) < 400).astype(int)
    expected, _ = brute_force.fit_logistic_regression(
        selection.kept[0].woe[labels + 1], labels
    )
    assert fit.coefs == pytest.approx(expected, abs=1e-8)


def test_loss_without_minimum_raises_convergence_error():
    def evaluate_decreasing_loss(points):
        return {
            name: LossDerivatives(np.exp(-x[0]), -np.exp(-x), np.exp(-x)[None])
            for name, x in points.items()
        }

    with pytest.raises(ConvergenceError):
        minimise({"slope": np.zeros(1)}, evaluate_decreasing_loss)


def test_rejects_non_binary_labels(graded):
    mislabelled_df = graded.withColumn("target", col("grade"))
    with (
        pytest.raises(Exception, match="the label target must be 0 or 1"),
        Design(mislabelled_df, [GRADE_BINNING]) as design,
    ):
        design.totals(WHOLE)


def test_fit_matches_mllib(spark, tiny_dir):
    portfolio = Portfolio(spark, tiny_dir)
    with Design(portfolio.applications, portfolio.form_bins) as design:
        _, [fit] = train(design, [Trial()])
    encoded_df = apply_weights(
        portfolio.applications, fit.problem.inputs, keep=["target"]
    )
    assembled_df = VectorAssembler(
        inputCols=fit.features, outputCol="features"
    ).transform(encoded_df)
    estimator = LogisticRegression(
        labelCol="target",
        regParam=1 / encoded_df.count(),
        standardization=False,
        tol=1e-12,
    )
    mllib_model = estimator.setMaxIter(500).fit(assembled_df)
    assert fit.coefs == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], abs=1e-4
    )


def test_fit_is_unchanged_by_executor_side_aggregation(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(design_module, "MAX_COLLECTED_PARTITIONS", 3)
    portfolio, coefs = Portfolio(spark, tiny_dir), []
    for num_partitions in (1, 11):
        with Design(
            portfolio.applications.repartition(num_partitions), portfolio.form_bins
        ) as design:
            coefs.append(train(design, [Trial()])[1][0].coefs)
    assert coefs[1] == pytest.approx(coefs[0], abs=1e-12)


def test_pruning_depends_on_column_order_and_keeps_features_at_threshold():
    corr_matrix = np.array([[1, 0.7, -0.6], [0.7, 1, -0.7], [-0.6, -0.7, 1]])
    assert find_correlated_features(corr_matrix, 0.6) == {1: 0}
    assert find_correlated_features(corr_matrix[np.ix_([1, 0, 2], [1, 0, 2])], 0.6) == {
        1: 0,
        2: 0,
    }
    assert find_correlated_features(np.full((2, 2), np.nan), 0.6) == {}


def test_vif_of_single_duplicate_and_constant_features():
    nan = np.nan
    corr_matrix = np.array(
        [[1, 1, 0.5, nan], [1, 1, 0.5, nan], [0.5, 0.5, 1, nan], [nan, nan, nan, nan]]
    )
    assert compute_vif(corr_matrix) == [None, None, pytest.approx(4 / 3), None]
    assert compute_vif(np.ones((1, 1))) == [1.0]


def test_pruning_matches_brute_force(spark, data_dir):
    study = build_form_study(data_dir)
    expected = [
        (
            name,
            correlated_with is None,
            correlated_with,
            correlated_with and float(study.correlation[name][correlated_with]),
        )
        for name, correlated_with in study.rivals().items()
    ]
    assert_same_rows(encoding.prune_correlated(spark, data_dir), expected)


def test_projection_selects_informative_features_and_keeps_all_rows(spark, data_dir):
    projected_df = encoding.project_selected(spark, data_dir)
    features_pdf = brute_force.feature_table(data_dir)
    expected = features_pdf[["target", *build_form_study(data_dir).informative()]]
    assert (
        projected_df.toArrow()
        .to_pandas()
        .set_index("sk_id_curr")
        .sort_index()
        .equals(expected)
    )


def test_vif_matches_regressing_each_feature_on_the_others(spark, data_dir):
    study = build_form_study(data_dir)
    encoded_pdf = study.encoded[study.informative()]
    expected = []
    for name, values in encoded_pdf.items():
        predictors = encoded_pdf.drop(columns=name).assign(const=1.0).to_numpy()
        unexplained_fraction = np.var(
            values - predictors @ np.linalg.lstsq(predictors, values)[0]
        ) / np.var(values)
        expected.append(
            (
                name,
                (
                    float(1 / unexplained_fraction)
                    if unexplained_fraction > 1e-9
                    else None
                ),
            )
        )
    assert_same_rows(encoding.variance_inflation(spark, data_dir), expected)


def test_fit_statistics_and_refit_match_brute_force(spark, data_dir):
    initial_fit = build_form_study(data_dir).fit()
    final_fit = build_form_study(data_dir).final()
    expected_stats = [
        (
            term,
            coef,
            initial_fit.std_err[term],
            initial_fit.z[term],
            initial_fit.p_value[term],
        )
        for term, coef in initial_fit.coef.items()
    ]
    expected_selection = [
        (name, initial_fit.p_value[name], name in final_fit.names)
        for name in initial_fit.names
    ]
    expected_refit = [
        (term, coef, term in final_fit.coef, final_fit.coef.get(term))
        for term, coef in initial_fit.coef.items()
    ]
    assert_same_rows(fitting.scorecard_fit(spark, data_dir), initial_fit.coef.items())
    assert_same_rows(fitting.coefficient_stats(spark, data_dir), expected_stats)
    assert_same_rows(fitting.pvalue_filter(spark, data_dir), expected_selection)
    assert_same_rows(fitting.scorecard_refit(spark, data_dir), expected_refit)


@pytest.mark.parametrize("portfolio", ["tiny_dir", "ordinary_dir", "awkward_dir"])
def test_backward_elimination_matches_brute_force(spark, request, portfolio):
    folder = request.getfixturevalue(portfolio)
    study = build_form_study(folder)
    model, removed_terms = study.fit(study.informative()), []
    while (
        model.p_value[
            least_significant := max(
                reversed(model.names), key=lambda n: model.p_value[n] or 0
            )
        ]
        or 0
    ) > 0.05:
        removed_terms.append(
            (
                least_significant,
                len(removed_terms) + 1,
                model.coef[least_significant],
                model.z[least_significant],
            )
        )
        model = study.fit([name for name in model.names if name != least_significant])
    retained_terms = [
        (term, None, coef, model.z[term]) for term, coef in model.coef.items()
    ]
    assert_same_rows(
        fitting.backward_elimination(spark, folder), removed_terms + retained_terms
    )


def test_selection_audit_matches_brute_force(spark, data_dir):
    study = brute_force.Study(
        brute_force.saved_buckets(data_dir), brute_force.feature_table(data_dir).target
    )
    correlated_with = study.rivals()
    initial_fit = study.fit()
    statuses = dict.fromkeys(study.iv, "low_iv") | dict.fromkeys(
        correlated_with, "correlated"
    )
    statuses |= dict.fromkeys(initial_fit.names, "insignificant") | dict.fromkeys(
        study.final().names, "kept"
    )
    expected = [
        (name, iv, statuses[name], correlated_with.get(name), initial_fit.z.get(name))
        for name, iv in study.iv.items()
    ]
    assert_same_rows(fitting.selection_audit(spark, data_dir), expected)


def compute_segment_terms(folder, segment_col):
    features_pdf = brute_force.feature_table(folder)
    for segment in features_pdf[segment_col].unique():
        mask = np.array([value == segment for value in features_pdf[segment_col]])
        n, events = int(mask.sum()), int(features_pdf.target[mask].sum())
        if 0 < events < n:
            yield from (
                (segment, term, coef, n, events)
                for term, coef in build_form_study(folder, mask).fit().coef.items()
            )


def test_product_scorecards_match_brute_force(spark, data_dir):
    assert_same_rows(
        fitting.segment_scorecards(spark, data_dir),
        compute_segment_terms(data_dir, "contract_type"),
    )


def test_segment_models_are_fitted_in_batches_and_saved(spark, awkward_dir, tmp_path):
    portfolio = Portfolio(spark, awkward_dir)
    expected = list(compute_segment_terms(awkward_dir, "housing"))
    terms_df = fit_segments(
        portfolio.applications,
        portfolio.form_bins,
        "housing",
        str(tmp_path),
        models_at_once=2,
    )
    assert_same_rows(
        terms_df.select("model_name", "term", "coef", "n", "events"), expected
    )
    intercepts = {
        name: model.intercept
        for name, model in load_scorecards(spark, str(tmp_path)).items()
    }
    assert intercepts == pytest.approx(
        {segment: coef for segment, term, coef, *_ in expected if term == "const"}
    )


def test_cross_validation_matches_brute_force_on_stratified_folds(spark, data_dir):
    result = rows_of(fitting.cross_validated_scores(spark, data_dir))
    features_pdf = brute_force.feature_table(data_dir)
    folds = np.array([fold for _, _, fold, _ in sorted(result)])
    assert all(
        np.ptp(np.bincount(folds[features_pdf.target == label], minlength=5)) <= 1
        for label in (0, 1)
    )
    out_of_fold_probs = np.choose(
        folds,
        [
            build_form_study(data_dir, folds != fold).fit().probabilities
            for fold in range(5)
        ],
    )
    assert_same_rows(
        result,
        zip(
            features_pdf.index,
            features_pdf.target,
            folds.tolist(),
            out_of_fold_probs.tolist(),
            strict=True,
        ),
    )


def test_walk_forward_matches_brute_force(spark, data_dir):
    quarters = brute_force.feature_table(data_dir).applied_at.dt.to_period("Q")
    expected = []
    for quarter in range(1, 5):
        train_mask = (quarters < f"2024Q{quarter}").to_numpy()
        test_mask = (quarters == f"2024Q{quarter}").to_numpy()
        model = build_form_study(data_dir, train_mask).fit()
        sizes = (int(train_mask.sum()), int(test_mask.sum()))
        aucs = model.auc(train_mask), model.auc(test_mask)
        expected.append(
            (date(2024, 3 * quarter - 2, 1), *sizes, len(model.names), *aucs)
        )
    assert_same_rows(fitting.walk_forward_validation(spark, data_dir), expected)


def test_threshold_sweep_matches_brute_force(spark, data_dir):
    study = build_form_study(data_dir, brute_force.is_before_split_date(data_dir))
    expected = []
    for iv_threshold in (0.02, 0.05, 0.1):
        for corr_threshold in (0.4, 0.6, 0.8):
            model = study.fit(study.kept(iv_threshold, corr_threshold))
            aucs = model.auc(study.train), model.auc(~study.train)
            expected.append(
                (
                    iv_threshold,
                    corr_threshold,
                    len(model.names),
                    ",".join(model.names),
                    *aucs,
                )
            )
    assert_same_rows(fitting.selection_threshold_sweep(spark, data_dir), expected)


def test_penalty_search_matches_brute_force(spark, data_dir):
    study = build_form_study(data_dir, brute_force.is_before_split_date(data_dir))
    trials = []
    for penalty in (0.1, 1.0, 10.0, 100.0, 1000.0, 10000.0):
        model = study.fit(penalty=penalty)
        losses = (
            brute_force.log_loss(model.margins[mask], study.labels[mask])
            for mask in (study.train, ~study.train)
        )
        trials.append(
            (penalty, float(np.linalg.norm(list(model.coef.values())[1:])), *losses)
        )
    best_trial = min(trials, key=lambda trial: trial[3])
    assert_same_rows(
        fitting.penalty_search(spark, data_dir),
        [(*trial, trial is best_trial) for trial in trials],
    )


def test_tuning_selects_best_validation_auc_and_default_trial_matches_brute_force(
    spark, tiny_dir
):
    trials = fitting.tune_scorecard_settings(spark, tiny_dir).collect()
    features_pdf = brute_force.feature_table(tiny_dir)
    [best_trial] = [trial for trial in trials if trial.best]
    assert len(trials) == 32 and best_trial.validation_auc == max(
        trial.validation_auc for trial in trials
    )

    folds = np.array(
        [
            fold
            for _, _, fold, _ in sorted(
                rows_of(fitting.cross_validated_scores(spark, tiny_dir))
            )
        ]
    )
    buckets = brute_force.bucketize_features(
        tiny_dir, frozenset(features_pdf.index[folds < 3])
    )
    model = brute_force.Study(buckets, features_pdf.target, folds < 3).final()
    [default_trial] = [
        trial for trial in trials if trial[1:6] == (5, 0.05, 0.05, 0.6, 1.0)
    ]
    assert default_trial.feature_list == ",".join(model.names)
    assert (default_trial.validation_auc, default_trial.test_auc) == pytest.approx(
        (model.auc(folds == 3), model.auc(folds == 4))
    )


def test_grid_search_rejects_non_tunable_settings(graded):
    with pytest.raises(InputError, match="cannot tune seed"):
        run_grid_search(graded, {"seed": [1, 2]})


@pytest.mark.parametrize("portfolio", ["one_class_dir", "empty_dir"])
def test_single_class_or_empty_input_produces_no_model(spark, request, portfolio):
    folder = request.getfixturevalue(portfolio)
    fit_queries = (
        fitting.scorecard_fit,
        fitting.scorecard_refit,
        fitting.backward_elimination,
        fitting.segment_scorecards,
    )
    assert all(
        query(spark, folder).isEmpty()
        for query in (*fit_queries, fitting.coefficient_stats, fitting.pvalue_filter)
    )
    null_column_by_query = {
        fitting.cross_validated_scores: "probability",
        fitting.walk_forward_validation: "n_features",
        fitting.selection_threshold_sweep: "train_auc",
        fitting.penalty_search: "test_log_loss",
        fitting.selection_audit: "z",
        fitting.tune_scorecard_settings: "test_auc",
    }
    for query, column in null_column_by_query.items():
        assert all(row[column] is None for row in query(spark, folder).collect())
