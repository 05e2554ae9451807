"""Tests for downstream scorecard jobs: reporting, encoding new applications, retraining and reject inference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from scoremill.cli import main
from scoremill.queries import common_sql, jobs
from scoremill.sources.models import load_scorecards
from scoremill.sources.registry import ModelRegistry
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    plain_sql,
    read_report_lines,
    read_parquet_rows,
)
from tests.test_jobs import build_study

LABELS_SQL = """(
    SELECT sk_id_curr, target FROM loan_outcomes
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY observed_at DESC, outcome_id DESC) = 1)"""


def build_upserted_applications_sql(join_type):
    """Build SQL that joins the latest application versions to their labels and upserts them into applications."""
    return f"""(
        SELECT * FROM (FROM applications UNION ALL BY NAME FROM {common_sql.LATEST_VERSIONS} {join_type} {LABELS_SQL}
            USING (sk_id_curr))
        QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY message_id NULLS LAST) = 1)"""


def test_run_report_matches_brute_force_and_is_saved(spark, data_dir, tmp_path):
    study = build_study(data_dir, brute_force.is_before_split_date(data_dir))
    initial_fit = study.fit()
    final_fit = study.final()
    correlated_with = study.rivals()
    statuses = dict.fromkeys(correlated_with, "correlated") | dict.fromkeys(
        initial_fit.coef, "insignificant"
    )
    statuses |= dict.fromkeys(final_fit.coef, "kept")
    report_columns = (
        correlated_with,
        initial_fit.z,
        final_fit.coef,
        final_fit.std_err,
        final_fit.z,
        final_fit.p_value,
    )
    expected = [
        (
            term,
            study.iv.get(term),
            statuses.get(term, "low_iv"),
            *(column.get(term) for column in report_columns),
        )
        for term in ["const", *study.iv]
    ]
    assert_same_rows(jobs.job_run_report(spark, data_dir, str(tmp_path)), expected)
    assert (
        len(read_report_lines(tmp_path / "model/run_report"))
        == len(read_parquet_rows(tmp_path / "encode/verdicts")) + 2
        == 54
    )
    saved_stats = [
        line.split(",")
        for line in read_report_lines(tmp_path / "model/final_coefficient_stats")[1:]
    ]
    assert {term: float(coef) for term, coef, *_ in saved_stats} == pytest.approx(
        final_fit.coef
    )


def test_encodes_incoming_applications_from_saved_run(
    spark, data_dir, tmp_path, caplog
):
    study = brute_force.Study(
        brute_force.bucketize_features(data_dir),
        brute_force.feature_table(data_dir).target,
    )
    incoming = brute_force.feature_table(data_dir, common_sql.LATEST_VERSIONS)
    expected = []
    for position, name in enumerate(study.kept(), 1):
        buckets = (
            brute_force.learn_bins(data_dir)[name].buckets(incoming[name]).tolist()
        )
        for key, message_id, bucket in zip(
            incoming.index, incoming.message_id, buckets, strict=True
        ):
            expected.append(
                (
                    key,
                    name,
                    message_id,
                    position,
                    bucket,
                    study.woe[name].get(bucket, 0.0),
                )
            )
    assert_same_rows(
        jobs.encode_from_saved_run(spark, data_dir, str(tmp_path / "run")), expected
    )

    command = [
        "transform",
        "--data",
        data_dir,
        "--output",
        str(tmp_path / "again"),
        "--encoding",
    ]
    assert (
        main([*command, str(tmp_path)]) == 2
        and "there is no Parquet table" in caplog.text
    )
    assert (
        main([*command, str(tmp_path / "run/encode"), "--table", "loan_outcomes"]) == 2
        and "lacks" in caplog.text
    )
    assert main([*command, str(tmp_path / "run/encode")]) == 0
    model_input = (
        pq.read_table(tmp_path / "again/model_input")
        .to_pandas()
        .set_index("sk_id_curr")
    )
    assert list(model_input) == ["message_id", *study.kept()]
    assert [model_input.at[key, name] for key, name, *_ in expected] == pytest.approx(
        [row[-1] for row in expected]
    )


def test_retraining_matches_brute_force(spark, data_dir, tmp_path):
    source = build_upserted_applications_sql("JOIN")
    pdf = brute_force.feature_table(data_dir, source)
    train = (pdf.applied_at < "2025-05-01").to_numpy()
    labels = pdf.target.to_numpy()
    model = brute_force.Study(
        brute_force.bucketed(pdf, brute_force.fit_bins(pdf[train])), labels, train
    ).final()
    scores_sql = common_sql.scores(
        "extended",
        common_sql.join_history_sql(source),
        "sk_id_curr",
        common_sql.ALL_NUMERIC_FEATURES,
    )
    extended_margins = plain_sql(
        data_dir, f"SELECT margin FROM {scores_sql} ORDER BY sk_id_curr"
    )["margin"].to_numpy()
    n_terms = (
        plain_sql(
            data_dir, "FROM scorecard_terms WHERE model_name = 'extended'"
        ).num_rows
        - 1
    )

    def compute_holdout_metrics(margins):
        holdout = margins[~train], labels[~train]
        return brute_force.compute_pairwise_auc(*holdout), brute_force.log_loss(
            *holdout
        )

    new = compute_holdout_metrics(model.margins)
    old = compute_holdout_metrics(extended_margins)
    counts = (int(train.sum()), int((~train).sum()), int(labels[~train].sum()))
    promoted = (new[0] or 0) > (old[0] or 0)
    expected = [
        ("retrained", *counts, len(model.names), *new, promoted),
        ("extended", *counts, n_terms, *old, not promoted),
    ]
    assert_same_rows(
        jobs.job_retrain_and_promote(spark, data_dir, str(tmp_path)), expected
    )
    registry = ModelRegistry(spark, str(tmp_path))
    assert [
        list(load_scorecards(spark, registry.path(version))) for version in (1, 2)
    ] == [["extended"], ["retrained"]]
    assert registry.in_service() == registry.path(1 + promoted)


def test_better_model_is_promoted_only_if_run_completes(
    spark, ordinary_dir, tmp_path, monkeypatch
):
    def interrupt_run(*_):
        raise InterruptedError

    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    inverted_scorecard = (
        jobs.Portfolio(spark, ordinary_dir).scorecard("champion").rescaled(0.0, -1.0)
    )
    registry.promote(registry.add("backwards", inverted_scorecard))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ModelRegistry, "promote", interrupt_run)
        jobs.job_retrain_and_promote(spark, ordinary_dir, registry.folder)
    assert registry.in_service() == registry.path(1)
    registry.promote(2)
    scoring_args = [
        "--data",
        ordinary_dir,
        "--model",
        registry.folder,
        "--output",
        str(tmp_path / "scores"),
    ]
    assert main(["score", *scoring_args, "--model-name", "retrained"]) == 0


def test_reject_inference_minimises_weighted_loss_on_augmented_rows(
    spark, data_dir, tmp_path
):
    source = build_upserted_applications_sql("LEFT JOIN")
    augmented_sql = f"""
        SELECT sk_id_curr, feature, bucket, target IS NOT NULL AS labelled, label,
            coalesce((target = label)::DOUBLE, if(label = 1, probability, 1 - probability)) AS weight
        FROM {common_sql.feature_points_sql(source, "sk_id_curr, target")} AS earned
        JOIN {common_sql.scores("champion", source, "sk_id_curr")} USING (sk_id_curr, model_name),
        (VALUES (0), (1)) AS labels(label)"""
    augmented = plain_sql(data_dir, augmented_sql).to_pandas()
    samples = augmented.groupby(["sk_id_curr", "label"])[["labelled", "weight"]].first()
    report_df = jobs.job_reject_inference(spark, data_dir, str(tmp_path))
    coefs = {row.feature: row.coef for row in report_df.collect()}
    class_totals = samples.weight.groupby("label").sum()
    counts = int(samples.labelled.sum()) // 2, int((~samples.labelled).sum()) // 2
    expected = [("const", 0, *counts, class_totals[1], 0.0, coefs["const"])]
    for (feature, bucket), group in augmented.groupby(["feature", "bucket"]):
        weights = group.groupby("label").weight.sum()
        good_share, bad_share = (weights + 1e-4) / (class_totals + 2e-4)
        augmented.loc[group.index, "woe"] = woe = math.log(good_share / bad_share)
        counts = int(group.labelled.sum()) // 2, int((~group.labelled).sum()) // 2
        expected.append(
            (feature, int(bucket), *counts, weights[1], woe, coefs[feature])
        )
    assert_same_rows(report_df, expected)

    inputs = augmented.pivot(
        index=["sk_id_curr", "label"], columns="feature", values="woe"
    ).assign(const=1.0)
    coef_vector = np.array([coefs[name] for name in inputs])
    errors = (
        1 / (1 + np.exp(-inputs.to_numpy() @ coef_vector))
        - inputs.index.get_level_values("label").to_numpy()
    )
    gradient = inputs.to_numpy().T @ (
        samples.weight.to_numpy() * errors
    ) + coef_vector * (inputs.columns != "const")
    assert np.abs(gradient).max() < 1e-7
    [saved_model] = load_scorecards(spark, str(tmp_path)).values()
    assert {"const": saved_model.intercept} | {
        term.feature: term.coef for term in saved_model.terms
    } == coefs


def test_jobs_skip_training_on_empty_or_single_class_data(
    spark, one_class_dir, empty_dir
):
    assert jobs.job_run_report(spark, one_class_dir).isEmpty()
    assert jobs.encode_from_saved_run(spark, empty_dir).isEmpty()
    assert jobs.job_reject_inference(spark, empty_dir).isEmpty()
    retrained, extended = jobs.job_retrain_and_promote(spark, empty_dir).collect()
    assert retrained == ("retrained", 0, 0, 0, None, None, None, False) and extended[
        -3:
    ] == (None, None, True)
