"""Tests that queries write to the requested output directory and that saved outputs match the returned results."""

import pyarrow.parquet as pq
import pytest

from scoremill.cli import main
from scoremill.queries import binning, encoding, fitting, history, monitoring, scoring
from scoremill.sources.models import load_bins, load_feature_list, load_scorecards
from scoremill.sources.portfolio import Portfolio
from tests import brute_force
from tests.helpers import assert_same_rows, read_report_lines, read_parquet_rows


def coefficients(scorecard):
    return {"const": scorecard.intercept} | {
        term.feature: term.coef for term in scorecard.terms
    }


def read_indexed_by_key(path):
    return (
        pq.read_table(path)
        .to_pandas()
        .set_index("sk_id_curr")
        .sort_index()
        .drop(columns="target")
    )


@pytest.mark.parametrize(
    "query", [encoding.woe_fit, binning.apply_buckets, binning.bucket_summary]
)
def test_saved_table_matches_query_result(spark, tiny_dir, tmp_path, query):
    result_df = query(spark, tiny_dir, str(tmp_path))
    assert_same_rows(pq.read_table(tmp_path, columns=result_df.columns), result_df)


def test_saved_bins_match_returned_rules(spark, tiny_dir, tmp_path):
    rules_df = binning.fit_bucketing(spark, tiny_dir, str(tmp_path))
    bins = load_bins(spark, str(tmp_path))
    cuts = [(name, cut) for name in bins for cut in bins[name].cuts]
    assert_same_rows(
        rules_df.select("feature", "lower_bound").dropna(), cuts, tolerance=0
    )
    categories = [(name, *entry) for name in bins for entry in bins[name].categories]
    assert_same_rows(
        rules_df.select("feature", "category", "bucket").dropna(), categories
    )


def test_filters_save_selected_features(spark, ordinary_dir, tmp_path):
    study = brute_force.build_form_study(ordinary_dir)
    buckets = brute_force.saved_buckets(ordinary_dir)
    encoding.iv_filter(spark, ordinary_dir, str(tmp_path / "informative"))
    assert (
        read_indexed_by_key(tmp_path / "informative").to_dict()
        == buckets[study.informative()].to_dict()
    )
    encoding.prune_correlated(spark, ordinary_dir, str(tmp_path / "pruned"))
    assert (
        load_feature_list(spark, str(tmp_path / "pruned/kept_features")) == study.kept()
    )
    assert read_indexed_by_key(
        tmp_path / "pruned/model_input"
    ).to_numpy() == pytest.approx(study.encoded[study.kept()].to_numpy())


def test_fit_and_refit_save_models(spark, ordinary_dir, tmp_path):
    study = brute_force.build_form_study(ordinary_dir)
    assert (
        main(
            [
                "query",
                "scorecard_fit",
                "--data",
                ordinary_dir,
                "--save-to",
                str(tmp_path / "first"),
            ]
        )
        == 0
    )
    fitting.scorecard_refit(spark, ordinary_dir, str(tmp_path / "refit"))
    for model_dir, expected_model in (
        ("first", study.fit()),
        ("refit/final", study.final()),
    ):
        [saved_model] = load_scorecards(spark, str(tmp_path / model_dir)).values()
        assert coefficients(saved_model) == pytest.approx(expected_model.coef)
        assert all(
            term.woe == pytest.approx(study.woe[term.feature])
            for term in saved_model.terms
        )
    assert (
        load_feature_list(spark, str(tmp_path / "refit/significant_features"))
        == study.final().names
    )


def test_recalibration_saves_rescaled_models(spark, ordinary_dir, tmp_path):
    results = monitoring.recalibrate_scorecard(
        spark, ordinary_dir, str(tmp_path)
    ).collect()
    saved = load_scorecards(spark, str(tmp_path))
    original = Portfolio(spark, ordinary_dir).scorecards
    assert saved == {
        row.model_name: original[row.model_name].rescaled(row.intercept, row.slope)
        for row in results
    }


def test_cross_validation_reports_auc_per_fold(spark, ordinary_dir, tmp_path):
    folds = (
        fitting.cross_validated_scores(spark, ordinary_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
        .groupby("fold")
    )
    aucs = [
        brute_force.compute_pairwise_auc(
            fold.probability.to_numpy(), fold.target.to_numpy()
        )
        for _, fold in folds
    ]
    assert [
        float(line.split(",")[-1]) for line in read_report_lines(tmp_path)[1:]
    ] == pytest.approx(aucs)


def test_points_are_saved_as_csv(spark, tiny_dir, tmp_path):
    assert (
        scoring.scorecard_points(spark, tiny_dir, str(tmp_path)).count()
        == len(read_report_lines(tmp_path)) - 1
    )


def test_feature_store_export_contains_latest_row_per_key(spark, tiny_dir, tmp_path):
    latest_df = history.feature_store_merge(spark, tiny_dir, str(tmp_path / "store"))
    assert (
        main(["export", str(tmp_path / "store"), "--output", str(tmp_path / "plain")])
        == 0
    )
    columns = ["sk_id_curr", *brute_force.HISTORY_FEATURES]
    exported_rows = [
        [row[name] for name in columns] for row in read_parquet_rows(tmp_path / "plain")
    ]
    assert_same_rows(exported_rows, latest_df.select(columns))
