"""Tests for the end-to-end jobs, their saved outputs, resume behaviour and the CLI."""

from dataclasses import replace
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from scoremill.cli import QUERIES, STREAMS, main
from scoremill.errors import InputError
from scoremill.operators import numeric_prebins
from scoremill.plans.jobs import RunFolder
from scoremill.queries import jobs, tables
from scoremill.settings import DEFAULT_SETTINGS, Settings
from scoremill.sources.models import (
    load_bins,
    load_feature_list,
    load_scorecards,
    load_weights,
)
from scoremill.sources.portfolio import Portfolio
from tests import brute_force, portfolios
from tests.helpers import (
    assert_same_rows,
    plain_sql,
    read_report_lines,
    rows_of,
    read_parquet_rows,
)

PARQUET_OUTPUTS = [
    *(f"prepare/{name}" for name in ("applications", "features", "labels")),
    *(
        f"encode/{name}"
        for name in (
            "bins",
            "bucketed",
            "bucketed_informative",
            "bucket_summary",
            "weights",
        )
    ),
    *(f"encode/{name}" for name in ("model_input", "kept_features")),
    *(f"model/{name}" for name in ("significant_features", "first/bins", "final/bins")),
]


@pytest.fixture(scope="module")
def splits(spark, data_dir):
    """Return each application's split under the default settings, sorted to match the brute-force feature table."""
    return jobs.job_prepare(spark, data_dir).toArrow().sort_by("sk_id_curr")


def build_study(data_dir, train_mask, sample_mask=slice(None)):
    features = brute_force.feature_table(data_dir)
    buckets = brute_force.bucketize_features(
        data_dir, frozenset(features.index[train_mask])
    )
    return brute_force.Study(
        buckets[sample_mask], features.target[sample_mask], train_mask[sample_mask]
    )


def build_default_study(data_dir, splits):
    split = splits["split"].to_numpy()
    return build_study(data_dir, split == "train", split != "unused")


@pytest.fixture(scope="module")
def finished_run(spark, ordinary_dir, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("run")
    assert (
        main(
            [
                "scorecard",
                "--data",
                ordinary_dir,
                "--output",
                str(run_dir),
                "--sample-share",
                "none",
            ]
        )
        == 0
    )
    return run_dir


def assert_same_outputs(spark, actual_dir, expected_dir):
    for name in PARQUET_OUTPUTS:
        assert_same_rows(
            pq.read_table(actual_dir / name), pq.read_table(expected_dir / name)
        )
    assert_same_model(spark, actual_dir / "model", expected_dir / "model")


def assert_same_model(spark, actual_dir, expected_dir):
    [actual], [expected] = (
        load_scorecards(spark, str(path / "final")).values()
        for path in (actual_dir, expected_dir)
    )
    assert (
        [term.feature.lower() for term in actual.terms]
        == [term.feature.lower() for term in expected.terms]
        != []
    )
    assert [term.woe for term in actual.terms] == [term.woe for term in expected.terms]
    assert [term.coef for term in actual.terms] == pytest.approx(
        [term.coef for term in expected.terms], abs=1e-10
    )


def test_prepare_joins_history_only_to_sampled_applications(spark, data_dir, splits):
    is_sampled = dict(rows_of(tables.sample_fraction(spark, data_dir)))
    columns = ["sk_id_curr", "target", *brute_force.HISTORY_FEATURES]
    rows = rows_of(
        plain_sql(
            data_dir,
            f"SELECT {', '.join(columns)} FROM {brute_force.common_sql.FEATURES}",
        )
    )
    assert_same_rows(
        splits.select(columns),
        [row if is_sampled[row[0]] else (*row[:2], *[None] * 19) for row in rows],
    )
    assert all(
        is_sampled[row["sk_id_curr"]] == (row["split"] != "unused")
        for row in splits.to_pylist()
    )
    assert splits["split"].to_pylist().count("test") == -(
        -sum(is_sampled.values()) // 5
    )


def test_encode_matches_brute_force(spark, data_dir):
    buckets = brute_force.bucketize_features(data_dir)
    study = brute_force.Study(buckets, brute_force.feature_table(data_dir).target)
    expected = [
        (key, name, idx, study.woe[name][idx])
        for name in study.kept()
        for key, idx in buckets[name].items()
    ]
    assert_same_rows(jobs.job_encode(spark, data_dir), expected)


def test_model_input_matches_brute_force(spark, data_dir, splits):
    study = build_default_study(data_dir, splits)
    expected = []
    statuses = dict.fromkeys(study.informative(), "correlated") | dict.fromkeys(
        study.kept(), "kept"
    )
    for name, iv in study.iv.items():
        feature_type = (
            "categorical"
            if name in brute_force.common_sql.FORM_CATEGORICAL_FEATURES
            else "numeric"
        )
        stats = (
            study.encoded[name][study.train].agg(["min", "max", "mean"])
            if name in study.kept()
            else [None] * 3
        )
        expected.append(
            (
                name,
                feature_type,
                int(study.train.sum()),
                iv,
                statuses.get(name, "low_iv"),
                *stats,
            )
        )
    assert_same_rows(jobs.job_model_input(spark, data_dir), expected)


def test_model_matches_brute_force(spark, data_dir):
    terms = portfolios.read(data_dir, "scorecard_terms").to_pylist()
    candidates = [
        row["term"]
        for row in terms
        if row["model_name"] == "extended" and row["term"] != "const"
    ]
    labels = brute_force.feature_table(data_dir).target
    train_mask = brute_force.is_before_split_date(data_dir)
    model = brute_force.Study(
        brute_force.saved_buckets(data_dir), labels, train_mask
    ).final(candidates)
    assert_same_rows(
        jobs.job_model(spark, data_dir),
        [row[:2] + row[4:] for row in model.points_rows()],
    )


@pytest.mark.parametrize(
    "max_cells", [numeric_prebins.MAX_CELLS, 1300], ids=["whole", "thinned"]
)
def test_scorecard_matches_brute_force(spark, data_dir, splits, monkeypatch, max_cells):
    monkeypatch.setattr(numeric_prebins, "MAX_CELLS", max_cells)
    assert_same_rows(
        jobs.job_scorecard(spark, data_dir),
        build_default_study(data_dir, splits).final().points_rows(),
    )


def test_out_of_time_scorecard_and_resume_job_match_brute_force(spark, data_dir):
    features = brute_force.feature_table(data_dir)
    train_mask = brute_force.is_before_split_date(data_dir)
    study = build_study(data_dir, train_mask)
    model = study.final()
    n_train = int(train_mask.sum())
    split = ["train" if flag else "test" for flag in train_mask]
    expected_scores = zip(
        features.index,
        split,
        features.target,
        model.probabilities.tolist(),
        strict=True,
    )
    assert_same_rows(jobs.scorecard_out_of_time(spark, data_dir), expected_scores)
    expected_stages = [
        ("prepare", 1, n_train, 52, None, None),
        ("encode", 2, n_train, len(study.kept()), None, None),
        (
            "model",
            2,
            n_train,
            len(model.names),
            model.auc(train_mask),
            model.auc(~train_mask),
        ),
    ]
    assert_same_rows(jobs.job_scorecard_resume(spark, data_dir), expected_stages)


@pytest.mark.parametrize("portfolio", ["one_class_dir", "empty_dir"])
def test_jobs_finish_without_model_when_class_is_missing(spark, request, portfolio):
    data_dir = request.getfixturevalue(portfolio)
    assert jobs.job_scorecard(spark, data_dir).isEmpty()
    assert jobs.job_model_input(spark, data_dir).count() == 52
    assert all(
        row.probability is None
        for row in jobs.scorecard_out_of_time(spark, data_dir).collect()
    )


def test_model_predicts_event_rate_when_no_features_are_selected(
    spark, tiny_dir, tmp_path
):
    settings = replace(DEFAULT_SETTINGS, iv_threshold=100.0)
    stage_results = RunFolder(spark, str(tmp_path)).run(
        "scorecard", Portfolio(spark, tiny_dir), settings
    )
    result = stage_results["model"]
    scored_df = result.final.scorecard.apply(stage_results["prepare"].features)
    [row] = scored_df.select("probability", "score").distinct().collect()
    assert (
        row.probability == pytest.approx(result.n_train_events / result.n_train)
        and row.score > 100
    )
    assert [entry.feature for entry in result.points.collect()] == [
        "const"
    ] and result.metrics.test_auc == 0.5


def test_run_saves_consistent_outputs(spark, finished_run):
    def read_column_names(name):
        return pq.read_table(finished_run / name).column_names

    selected = load_feature_list(spark, str(finished_run / "encode/kept_features"))
    significant = load_feature_list(
        spark, str(finished_run / "model/significant_features")
    )
    bins = load_bins(spark, str(finished_run / "encode/bins"))
    weights = load_weights(
        spark, list(bins.values()), str(finished_run / "encode/weights")
    )
    iv_by_feature = {
        row["feature"]: row["iv"]
        for row in read_parquet_rows(finished_run / "encode/bucket_summary")
    }

    assert (
        list(bins) == brute_force.FEATURES == read_column_names("encode/bucketed")[2:]
    )
    assert iv_by_feature == pytest.approx(
        {entry.feature: entry.iv for entry in weights}, abs=1e-12
    )
    assert read_column_names("encode/bucketed_informative")[2:] == [
        name for name in bins if iv_by_feature[name] > 0.05
    ]
    assert read_column_names("encode/model_input") == [
        "sk_id_curr",
        "target",
        *selected,
    ]
    for name, features in (("first", selected), ("final", significant)):
        assert load_scorecards(spark, str(finished_run / "model" / name))[
            name
        ].binnings == [bins[f] for f in features]
    for name in ("applications", "features", "labels"):
        sizes = [
            len(read_parquet_rows(finished_run / "prepare" / name / f"split={split}"))
            for split in ("train", "test")
        ]
        assert sizes == [4000, 1000]
    assert sorted(read_report_lines(finished_run / "prepare/shapes")[1:]) == [
        "test,1000,55,52",
        "train,4000,55,52",
    ]
    assert read_report_lines(finished_run / "model/metrics")[:-1] == [
        "train_auc,test_auc,train_gini,test_gini"
    ]
    assert len(read_report_lines(finished_run / "model/classification_report")) == 11
    assert (
        len(read_report_lines(finished_run / "model/coefficient_stats"))
        == len(selected) + 2
    )
    header, *_ = read_report_lines(finished_run / "model/points")
    assert header == "feature,bucket,bucket_label,n,woe,coef,contribution,points"


@pytest.mark.parametrize("stop_after", ["prepare/labels", "encode/bins", "model/final"])
def test_resumed_run_matches_uninterrupted_run(
    spark, ordinary_dir, finished_run, tmp_path, stop_after
):
    def interrupt_run(output_path):
        if output_path.endswith(stop_after):
            # Simulate a partial file left behind by a killed writer.
            Path(output_path, "part-99999.parquet").write_text("half a file")
            raise InterruptedError

    settings = replace(DEFAULT_SETTINGS, sample_share=None)
    interrupted_stage = stop_after.split("/")[0]
    with pytest.raises(InterruptedError):
        RunFolder(spark, str(tmp_path), interrupt_run).run(
            "scorecard", Portfolio(spark, ordinary_dir), settings
        )
    raw_tables = (
        Portfolio(spark, ordinary_dir) if interrupted_stage == "prepare" else None
    )
    rerun_stages = RunFolder(spark, str(tmp_path)).run(
        "scorecard", raw_tables, settings, resume=True
    )
    assert next(iter(rerun_stages)) == interrupted_stage
    assert_same_outputs(spark, tmp_path, finished_run)


def test_resume_reruns_only_stale_stages(spark, tiny_dir, tmp_path):
    run = RunFolder(spark, str(tmp_path))
    portfolio = Portfolio(spark, tiny_dir)
    run.run("scorecard", portfolio)
    assert list(run.run("scorecard", portfolio, resume=True)) == []
    assert list(
        run.run(
            "scorecard", portfolio, replace(DEFAULT_SETTINGS, penalty=5.0), resume=True
        )
    ) == ["model"]

    run.run("prepare", portfolio, replace(DEFAULT_SETTINGS, sample_share=0.2))
    assert len(read_parquet_rows(tmp_path / "prepare/features")) == 100
    with pytest.raises(InputError, match="needs a finished, current stage 'encode'"):
        run.run("model")
    # Simulate a run that was killed while writing its run record.
    (tmp_path / "prepare/runs/000009.json").write_text('{"run": 9, "inp')
    assert not run.is_current("prepare")


def test_resume_detects_changed_input_files(spark, tiny_dir, tmp_path):
    tables_by_name = {
        name: portfolios.read(tiny_dir, name) for name in portfolios.TABLES
    }
    applications = tables_by_name["applications"]
    run = RunFolder(spark, str(tmp_path / "run"))
    data_dir = portfolios.write(
        tables_by_name | {"applications": applications.slice(0, 300)}, tmp_path / "data"
    )
    assert run.run("prepare", Portfolio(spark, data_dir))["prepare"].n_train == 120
    pq.write_table(
        applications.slice(300), f"{data_dir}/applications.parquet/more.parquet"
    )
    assert (
        run.run("prepare", Portfolio(spark, data_dir), resume=True)["prepare"].n_train
        == 200
    )


def test_holdout_labels_do_not_leak_into_model(spark, ordinary_dir, tmp_path):
    tables_by_name = {
        name: portfolios.read(ordinary_dir, name) for name in portfolios.TABLES
    }
    applications = tables_by_name["applications"]
    is_test = pc.greater_equal(
        applications["applied_at"].cast("date32"), jobs.TEST_START_DATE
    )
    flipped_labels = pc.if_else(
        is_test, pc.subtract(1, applications["target"]), applications["target"]
    )
    tables_by_name["applications"] = applications.set_column(
        1, "target", flipped_labels
    )
    flipped_dir = portfolios.write(tables_by_name, tmp_path)
    expected, actual = (
        jobs.scorecard_out_of_time(spark, path).drop("target")
        for path in (ordinary_dir, flipped_dir)
    )
    assert_same_rows(actual, expected)


def test_stages_run_standalone_from_saved_tables(spark, finished_run, tmp_path):
    features = pq.read_table(finished_run / "prepare/features")
    pq.write_table(
        features.drop_columns("target").replace_schema_metadata(),
        tmp_path / "unlabelled.parquet",
    )
    encoded_dir = tmp_path / "encoded"
    model_dir = tmp_path / "model"
    assert (
        main(
            [
                "encode",
                "--features",
                str(finished_run / "prepare/features"),
                "--output",
                str(encoded_dir),
            ]
        )
        == 0
    )
    inputs = {
        "--features": tmp_path / "unlabelled.parquet",
        "--labels": finished_run / "prepare/labels",
        "--bins": encoded_dir / "bins",
        "--feature-list": encoded_dir / "kept_features",
    }
    assert (
        main(
            [
                "model",
                *(f"{option}={path}" for option, path in inputs.items()),
                "--output",
                str(model_dir),
            ]
        )
        == 0
    )
    assert_same_model(spark, model_dir, finished_run / "model")


def test_pipeline_handles_csv_with_uppercase_headers_and_no_payment_seq(
    spark, ordinary_dir, finished_run, tmp_path
):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for name in portfolios.HISTORY_TABLES:
        pdf = portfolios.read(ordinary_dir, name).to_pandas(integer_object_nulls=True)
        pdf = (
            pdf.sort_values("payment_seq").drop(columns="payment_seq")
            if "payment_seq" in pdf
            else pdf
        )
        pdf.rename(columns=str.upper).to_csv(raw_dir / f"{name}_raw.csv", index=False)
    applications = portfolios.read(ordinary_dir, "applications").drop_columns(
        "applied_at"
    )
    renamed_columns = [
        "DEFAULTED" if name == "target" else name.upper()
        for name in applications.column_names
    ]
    pq.write_table(
        applications.rename_columns(renamed_columns),
        raw_dir / "applications_raw.parquet",
    )

    args = [
        "--data",
        str(raw_dir),
        "--pattern",
        "{}_raw.parquet",
        "--label",
        "defaulted",
        "--sample-share",
        "none",
    ]
    assert main(["ingest", str(raw_dir)]) == 0
    assert main([*args, "--output", str(tmp_path / "run")]) == 0
    assert sorted(path.name for path in (tmp_path / "run").iterdir()) == [
        "encode",
        "prepare",
    ]
    assert main(["model", *args, "--output", str(tmp_path / "run")]) == 0
    assert_same_model(spark, tmp_path / "run/model", finished_run / "model")
    scoring_args = [
        "--model",
        str(tmp_path / "run/model/final"),
        "--table",
        "applications",
    ]
    assert main(["score", *args, *scoring_args, "--output", str(tmp_path / "out")]) == 0
    assert len(read_parquet_rows(tmp_path / "out")) == applications.num_rows


def test_queries_and_streams_run_by_name(spark, tiny_dir, tmp_path):
    assert {"job_scorecard", "roc_curve"} <= set(QUERIES) and all(
        name.startswith("stream_") for name in STREAMS
    )
    assert (
        main(
            [
                "query",
                "gains_table",
                "--data",
                tiny_dir,
                "--output",
                str(tmp_path / "gains"),
            ]
        )
        == 0
    )
    assert len(read_parquet_rows(tmp_path / "gains")) == 10
    assert (
        main(
            [
                "stream",
                "stream_woe",
                "--data",
                tiny_dir,
                "--output",
                str(tmp_path / "weights"),
            ]
        )
        == 0
    )
    assert read_parquet_rows(tmp_path / "weights/table/batches")


def test_missing_tables_and_columns_fail_before_writing_output(
    spark, tiny_dir, tmp_path, caplog
):
    tables_by_name = {
        name: portfolios.read(tiny_dir, name) for name in portfolios.TABLES
    }
    tables_by_name["bureau"] = tables_by_name["bureau"].drop_columns("days_credit")
    expected_errors = {
        str(tmp_path): "there is no Parquet table at",
        portfolios.write(
            tables_by_name, tmp_path / "data"
        ): "bureau lacks the columns: days_credit",
    }
    for data_dir, message in expected_errors.items():
        assert (
            main(["prepare", "--data", data_dir, "--output", str(tmp_path / "run")])
            == 2
        )
        assert message in caplog.text and not (tmp_path / "run").exists()


def test_jobs_do_not_overwrite_unrelated_files(spark, tiny_dir, tmp_path, caplog):
    notes_path = tmp_path / "prepare/labels/notes.txt"
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep me")
    assert main(["query", "gini", "--data", tiny_dir, "--output", str(tmp_path)]) == 2
    assert main(["prepare", "--data", tiny_dir, "--output", str(tmp_path)]) == 2
    assert "is already in use" in caplog.text and "refusing to replace" in caplog.text
    assert notes_path.read_text() == "keep me"


@pytest.mark.parametrize(
    "setting",
    [{"sample_share": 0.0}, {"test_share": 1.0}, {"penalty": -1.0}, {"base_odds": 0.0}],
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(InputError, match=next(iter(setting))):
        Settings(**setting)
