"""Tests for the execution plan properties that determine whether jobs scale on a cluster."""

import re
import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from scoremill.errors import InputError
from scoremill.operators.bucketing import learn_buckets
from scoremill.operators.design import Design
from scoremill.operators.history import INSTALLMENTS, attach_history, history_features
from scoremill.operators.history_checks import check_history
from scoremill.operators.lookup import semi_join
from scoremill.operators.messages import latest_per_key
from scoremill.operators.metrics import auc, auc_difference, margin_counts, roc_curve
from scoremill.operators.numeric_prebins import grow_trees, numeric_prebins, value_cells
from scoremill.operators.sampling import sample_and_split
from scoremill.operators.summaries import build_point_in_time_features
from scoremill.operators.training import Trial, train
from scoremill.plans.encode import encode
from scoremill.plans.ingest import profile_csv_folder
from scoremill.plans.outputs import Outputs
from scoremill.queries import binning, evaluation, history, monitoring, scoring, tables
from scoremill.session import CHECKPOINT_DIR_KEY, new_scratch_path
from scoremill.sources.portfolio import Portfolio
from tests.helpers import assert_same_rows, get_physical_plan

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.maxMetadataStringLength": "1000",
}


def iter_plan_nodes(df):
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        yield node


def count_shuffled_rows(df):
    """Execute ``df`` and return the number of rows written by each shuffle."""
    df.collect()
    shuffles = (node for node in iter_plan_nodes(df) if node.nodeName() == "Exchange")
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles]


def count_spark_jobs(spark, action):
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))


@pytest.mark.parametrize(
    "query",
    [
        scoring.predict_probability,
        scoring.application_points,
        scoring.reason_codes,
        tables.stratified_split,
    ],
    ids=lambda query: query.__name__,
)
def test_scoring_and_splitting_avoid_shuffles_joins_and_python_udfs(
    spark, tiny_dir, query
):
    assert not re.search(
        "Exchange|Python|Arrow|Join", get_physical_plan(query(spark, tiny_dir))
    )


def test_history_scans_prune_columns_and_shuffle_once(
    spark, tiny_dir, session_settings
):
    session_settings(LARGE_TABLE_CONF)
    plan = get_physical_plan(history.feature_table(spark, tiny_dir))
    assert not re.search("loaded_on|sk_id_prev|credit_status", plan)
    assert plan.count("PushedFilters: [IsNotNull(sk_id_curr)]") == 5
    assert plan.count("Exchange hashpartitioning") == plan.count("FileScan") == 6


def test_sample_filter_is_pushed_down_to_history_scans(
    spark, tiny_dir, session_settings
):
    session_settings(LARGE_TABLE_CONF)
    portfolio = Portfolio(spark, tiny_dir)
    plan = get_physical_plan(
        attach_history(sample_and_split(portfolio.applications)[0], portfolio.histories)
    )
    assert len(re.findall(r"Filter .*xxhash64.*\n.*\n.*FileScan", plan)) == 6


def test_tree_prebinning_uses_one_scan_and_two_shuffles(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    df = spark.range(9000).selectExpr("id AS x", "int(id % 7 < id / 2000) AS target")
    assert (
        get_physical_plan(grow_trees(value_cells(df, {"x": "x"}), ["x"], 40, 1)).count(
            "Exchange"
        )
        == 2
    )
    numeric_prebins(df.mapInArrow(count_rows, df.schema), max_cells=4000)
    assert rows_scanned.value == 9000


def test_feature_stability_shuffles_bucket_ids_not_raw_strings(
    spark, tiny_dir, session_settings
):
    session_settings(LARGE_TABLE_CONF)
    nodes = iter_plan_nodes(monitoring.feature_stability(spark, tiny_dir))
    schemas = [
        node.schema().catalogString() for node in nodes if node.nodeName() == "Exchange"
    ]
    [keyed_schema] = [schema for schema in schemas if "sk_id_curr" in schema]
    assert "remark:int" in keyed_schema and "string" not in keyed_schema


def test_encoding_sends_only_informative_feature_buckets_to_python(
    spark, tiny_dir, tmp_path, monkeypatch
):
    applications = Portfolio(spark, tiny_dir).applications
    input_schemas = []
    original_map_in_arrow = type(applications).mapInArrow

    def spy_map_in_arrow(df, *args):
        input_schemas.append(dict(df.dtypes))
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(applications), "mapInArrow", spy_map_in_arrow)
    informative = encode(
        applications, Outputs(spark, str(tmp_path))
    ).selection.informative
    [row_schema] = [schema for schema in input_schemas if "event" in schema]
    assert len(row_schema) == len(informative) + 2 and set(row_schema.values()) == {
        "int",
        "bigint",
    }


@pytest.mark.parametrize(
    "query",
    [
        evaluation.roc_curve,
        evaluation.ks_statistic,
        evaluation.gains_table,
        binning.optimal_bins_categorical,
    ],
    ids=lambda query: query.__name__,
)
def test_reused_counts_require_single_scan(spark, tiny_dir, session_settings, query):
    session_settings(LARGE_TABLE_CONF)
    assert get_physical_plan(query(spark, tiny_dir)).count("FileScan") == 1


def test_hot_keys_and_tied_scores_are_reduced_before_shuffle(spark, session_settings):
    session_settings(LARGE_TABLE_CONF)
    payments = spark.range(0, 200_000, 1, 4).selectExpr(
        "if(id % 1000 = 0, id, 7) AS sk_id_curr",
        "id AS payment_seq",
        "double(id % 2) AS amt_payment",
        "date_add(DATE '2024-01-01', int(id % 5)) AS loaded_on",
    )
    applications = spark.range(10).selectExpr(
        "id AS sk_id_curr", "TIMESTAMP_NTZ '2024-01-03' AS applied_at"
    )
    counts_df = margin_counts(
        payments.withColumn("margin", col("sk_id_curr") / 1e5), col("amt_payment")
    )
    results = [
        history_features(payments, INSTALLMENTS),
        build_point_in_time_features(applications, {INSTALLMENTS: payments}),
        check_history(applications, applications, {INSTALLMENTS: payments}),
        latest_per_key(payments, "payment_seq"),
        auc(counts_df),
        roc_curve(counts_df),
    ]
    assert all(0 < max(count_shuffled_rows(result)) < 1000 for result in results)


def make_distinct_payments(spark, key_expr):
    columns = (
        f"{key_expr} AS sk_id_curr",
        "id AS payment_seq",
        "double(id) AS amt_payment",
    )
    return spark.range(0, 60_000, 1, 4).selectExpr(*columns)


def test_check_history_shuffles_rows_once(spark, session_settings):
    session_settings(LARGE_TABLE_CONF)
    applications = spark.range(10).toDF("sk_id_curr")
    report_df = check_history(
        applications,
        applications,
        {INSTALLMENTS: make_distinct_payments(spark, "id % 20000")},
    )
    assert 60_000 <= sum(count_shuffled_rows(report_df)) < 60_100


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_check_history_partitions_hot_key_rows_by_content(spark, session_settings, hot):
    session_settings(LARGE_TABLE_CONF)
    applications = spark.range(10).toDF("sk_id_curr")
    payments = make_distinct_payments(spark, f"if(id % 5 = 0, {hot}, 10 + id % 20000)")
    *other_counts, shuffled_by_content, shuffled_by_key = sorted(
        count_shuffled_rows(
            check_history(applications, applications, {INSTALLMENTS: payments})
        )
    )
    assert (shuffled_by_content, shuffled_by_key) == (12_000, 48_000) and sum(
        other_counts
    ) < 100


def test_semi_join_spreads_skewed_key_across_partitions(spark, session_settings):
    session_settings(LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "24"})
    skewed_df = spark.range(0, 90_000, 1, 24).selectExpr(
        "if(id % 3 = 0, 0, id * 7919 % 90000) AS key"
    )
    matched_df = semi_join(
        skewed_df, spark.range(90_000).selectExpr("id - id % 2 AS key"), "key"
    )
    matched_df = matched_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(matched_df["key"]) == [0] * 30_000 + [
        key for key in range(0, 90_000, 2) if key % 3
    ]
    partition_sizes = matched_df["task"].value_counts()
    assert partition_sizes.max() < 3 * partition_sizes.median()


def test_auc_difference_salts_score_joins_for_both_models(spark, session_settings):
    session_settings(LARGE_TABLE_CONF)
    scored_df = spark.range(100).selectExpr("id", "sin(id) AS old", "cos(id) AS new")
    plan = get_physical_plan(auc_difference(scored_df, col("id") % 2, "old", "new"))
    joins = re.findall(r"Join .*\b(?:old|new)#.*LeftOuter", plan)
    assert len(joins) >= 2 and all("_salt" in join for join in joins)


def test_csv_profiling_job_count_is_independent_of_file_count(spark, tmp_path):
    profiles, job_counts = [], []
    for n_files in (1, 30):
        for number in range(n_files):
            (tmp_path / f"{number} é+%41 #[x].csv").write_text(
                f"c{number}\n" + "1\n" * number
            )
        job_counts.append(
            count_spark_jobs(
                spark, lambda: profiles.append(profile_csv_folder(spark, str(tmp_path)))
            )
        )
    assert job_counts[0] == job_counts[1] <= 3
    assert_same_rows(
        profiles[1].select("column_name", "n_values"),
        [(f"c{number}", number) for number in range(30)],
    )


def test_job_count_is_independent_of_feature_and_model_count(spark, tiny_dir):
    portfolio = Portfolio(spark, tiny_dir)
    applications = portfolio.applications
    bins = portfolio.form_bins

    def fit(n_models):
        with Design(applications, bins) as design:
            train(design, [Trial()] * n_models)

    narrow_df = applications.select("target", "age_days", "amt_loan", "education")
    assert (
        count_spark_jobs(spark, lambda: fit(1))
        == count_spark_jobs(spark, lambda: fit(20))
        < 15
    )
    assert count_spark_jobs(
        spark, lambda: learn_buckets(narrow_df)
    ) == count_spark_jobs(spark, lambda: learn_buckets(applications))


def test_fit_recovers_from_lost_cache_blocks_and_unpersists_on_exit(spark, tiny_dir):
    portfolio = Portfolio(spark, tiny_dir)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    existing_rdd_ids = set(get_cached_rdds())
    with Design(portfolio.applications, portfolio.form_bins) as design:
        _, [fit_before] = train(design, [Trial()])
        [rdd_id] = set(get_cached_rdds()) - existing_rdd_ids
        spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
            rdd_id, True
        )
        _, [fit_after] = train(design, [Trial()])
    assert (
        fit_after.coefs.tolist() == fit_before.coefs.tolist()
        and set(get_cached_rdds()) <= existing_rdd_ids
    )


def make_fake_session(master, settings):
    """Return a fake session for testing other checkpoint directories, since a real session's is fixed at startup."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {CHECKPOINT_DIR_KEY: "hdfs://cluster/shared/"}
    )
    assert new_scratch_path(cluster_session, "run").startswith(
        "hdfs://cluster/shared/run-"
    )


def test_checkpoint_dir_is_optional_only_in_local_mode():
    local_session = make_fake_session("local[2]", {})
    assert new_scratch_path(local_session, "run").startswith(
        f"{local_session.sparkContext.folder}/run-"
    )
    with pytest.raises(InputError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(make_fake_session("yarn", {}), "run")
