"""Test that streaming results match batch results regardless of arrival order and restarts."""

import os
import time
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from scoremill.operators import lookup
from scoremill.operators.history import BUREAU
from scoremill.queries import streams, streams_sql
from scoremill.sources import incremental, sharded
from scoremill.sources.files import write_text
from scoremill.sources.schemas import PAYMENTS_CSV_SCHEMA, STREAM_SCHEMAS
from scoremill.streaming import runtime
from scoremill.streaming.features import maintain_history_features, load_csv_files
from scoremill.streaming.runtime import STATE_DEFAULTS, StreamJob, read_parquet_stream
from tests import portfolios
from tests.helpers import assert_same_rows, plain_sql
from tests.test_csv import (
    EDGE_CASE_FILE_NAMES,
    PAYMENT_LINES,
    get_expected_rows,
    write_lines,
)

STREAM_SOURCE_TABLES = {
    "stream_bureau_features": ["bureau"],
    "stream_last_payments": ["installments_payments"],
    "stream_woe": ["applications"],
    "stream_score_applications": ["incoming_applications"],
    "stream_current_scores": ["incoming_applications"],
    "stream_score_monitor": ["incoming_applications"],
    "stream_outcome_match": ["incoming_applications", "loan_outcomes"],
}


def delete_last_commit(job_dir):
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    commits_dir = Path(job_dir, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def copy_with_empty_sources(source_dir, name, target_dir):
    """Copy a portfolio, leaving the source tables of stream ``name`` as empty directories."""
    for table in STREAM_SOURCE_TABLES[name]:
        (target_dir / f"{table}.parquet").mkdir(parents=True)
    static_tables = {
        table: portfolios.read(source_dir, table)
        for table in portfolios.TABLES
        if table not in STREAM_SOURCE_TABLES[name]
    }
    return portfolios.write(static_tables, target_dir)


def deliver_batch(source_dir, table, batch_index, num_batches, target_dir, name="wave"):
    """Write one batch of the table's rows. Later batches get older modification times to mimic copied files."""
    rows = portfolios.read(source_dir, table)
    path = Path(target_dir, f"{table}.parquet", f"{name}-{batch_index}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows.take(np.arange(batch_index, rows.num_rows, num_batches)), path)
    os.utime(path, (0, path.stat().st_mtime - batch_index * 30 * 86400))


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_processes_rows_exactly_once_across_restarts_replays_and_compaction(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(sharded, "MAX_PARTS", 1)
    data_dir = copy_with_empty_sources(awkward_dir, name, tmp_path / "data")
    job_dir = str(tmp_path / "job")
    run_stream = getattr(streams, name)
    assert run_stream(spark, data_dir, job_dir).isEmpty()
    for batch_index in range(3):
        for table in STREAM_SOURCE_TABLES[name]:
            deliver_batch(awkward_dir, table, batch_index, 3, data_dir)
        result_df = run_stream(spark, data_dir, job_dir)
        if batch_index == 1:
            delete_last_commit(job_dir)
    assert_same_rows(
        result_df, plain_sql(awkward_dir, getattr(streams_sql, name.upper()))
    )


@pytest.mark.parametrize(
    "name", ["stream_bureau_features", "stream_last_payments", "stream_outcome_match"]
)
def test_reprocesses_written_but_uncommitted_batch(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    def failing_write_text(session, path):
        if "/table/" in path:
            raise OSError("the storage is away")
        write_text(session, path)

    data_dir = copy_with_empty_sources(awkward_dir, name, tmp_path / "data")
    job_dir = str(tmp_path / "job")
    for table in STREAM_SOURCE_TABLES[name]:
        deliver_batch(awkward_dir, table, 0, 2, data_dir)
    getattr(streams, name)(spark, data_dir, job_dir)
    for table in STREAM_SOURCE_TABLES[name]:
        deliver_batch(awkward_dir, table, 1, 2, data_dir)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the storage is away"
    ):
        patch.setattr(incremental, "write_text", failing_write_text)
        getattr(streams, name)(spark, data_dir, job_dir)
    result_df = getattr(streams, name)(spark, data_dir, job_dir)
    assert_same_rows(
        result_df, plain_sql(awkward_dir, getattr(streams_sql, name.upper()))
    )


def test_running_job_updates_table_and_preserves_session_config(
    spark, tiny_dir, tmp_path
):
    original_conf = {name: spark.conf.get(name, None) for name in STATE_DEFAULTS}
    deliver_batch(tiny_dir, "bureau", 0, 3, tmp_path, name="copy [1]")
    deliver_batch(tiny_dir, "bureau", 1, 3, tmp_path)
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "bureau.parquet"), STREAM_SCHEMAS["bureau"]
    )
    job = maintain_history_features(stream_df, BUREAU, str(tmp_path / "job"))
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert any(
            name.startswith("rocksdb")
            for name in query.recentProgress[0].stateOperators[0].customMetrics
        )
        deliver_batch(tiny_dir, "bureau", 2, 3, tmp_path / "staging")
        os.link(
            tmp_path / "staging/bureau.parquet/wave-2.parquet",
            tmp_path / "bureau.parquet/wave-2.parquet",
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.read(), plain_sql(tiny_dir, streams_sql.STREAM_BUREAU_FEATURES)
    )
    assert {
        name: spark.conf.get(name, None) for name in STATE_DEFAULTS
    } == original_conf


def test_loads_csv_files_exactly_once_across_restarts(spark, tmp_path):
    def run_stream():
        landing_dir = str(tmp_path / "landing")
        job_dir = str(tmp_path / "job")
        return load_csv_files(
            spark, landing_dir, PAYMENTS_CSV_SCHEMA, job_dir, files_per_batch=2
        ).catch_up()

    lines = [*PAYMENT_LINES, "", *PAYMENT_LINES]
    write_lines(tmp_path / "landing/upload.tmp", ["key,day,amount", "1,1,1"])
    for file_index in range(5):
        write_lines(
            tmp_path / f"landing/{file_index}.csv",
            ["key,day,amount", *lines[file_index::5]],
        )
        if file_index == 2:
            run_stream()
            delete_last_commit(tmp_path / "job")
    assert_same_rows(run_stream(), get_expected_rows(lines))


@pytest.mark.parametrize("max_broadcast_keys", [0, 10_000])
def test_lookups_match_plain_joins_with_and_without_broadcast(
    spark, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    skewed_df = spark.range(900).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 2 WHEN id % 50 > 0 THEN id END AS key", "id"
    )
    lookup_df = spark.range(0, 2000, 2).selectExpr("id AS key", "id * 10 AS value")
    assert_same_rows(
        lookup.salted_join(skewed_df, lookup_df, ["key"], "id"),
        skewed_df.join(lookup_df, "key", "left"),
    )
    keys_df = lookup.prepare_semi_join_keys(skewed_df.select("key"), 900)
    assert_same_rows(
        lookup_df.join(keys_df, "key", "left_semi"),
        lookup_df.join(skewed_df, "key", "left_semi"),
    )


@pytest.mark.parametrize(
    "name", ["stream_bureau_features", "stream_last_payments", "stream_woe"]
)
def test_running_job_reads_new_files_with_glob_characters_exactly_once(
    spark, tiny_dir, tmp_path, monkeypatch, name
):
    captured_jobs = []
    monkeypatch.setattr(
        StreamJob, "catch_up", lambda job: captured_jobs.append(job) or job.read()
    )
    [table], data_dir = STREAM_SOURCE_TABLES[name], copy_with_empty_sources(
        tiny_dir, name, tmp_path / "data"
    )
    for batch_index, stem in enumerate(["copy [1]", "plain", "other", "what {now}?"]):
        deliver_batch(tiny_dir, table, batch_index, 4, tmp_path / "staging", stem)
    getattr(streams, name)(spark, data_dir, str(tmp_path / "job"))
    [job] = captured_jobs
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        # Rename the directory atomically so all files arrive in one micro-batch.
        os.replace(tmp_path / f"staging/{table}.parquet", f"{data_dir}/{table}.parquet")
        time.sleep(0.3)
        query.processAllAvailable()
    finally:
        query.stop()
    expected = plain_sql(tiny_dir, getattr(streams_sql, name.upper()))
    assert_same_rows(job.read().select(expected.column_names), expected)
    assert (
        sum(progress.numInputRows for progress in query.recentProgress)
        == portfolios.read(tiny_dir, table).num_rows
    )


def test_running_job_loads_new_csv_files_with_edge_case_names_exactly_once(
    spark, tmp_path, monkeypatch
):
    def create_job():
        return load_csv_files(
            spark, str(tmp_path / "landing"), PAYMENTS_CSV_SCHEMA, str(tmp_path / "job")
        )

    monkeypatch.setattr(runtime, "SECONDS_BETWEEN_FETCHES", 0.2)
    (tmp_path / "landing").mkdir()
    for name in [*EDGE_CASE_FILE_NAMES, "archive/old.csv"]:
        write_lines(tmp_path / "staging" / name, ["key,day,amount", *PAYMENT_LINES])
    query = create_job().start(every="100 milliseconds")
    deadline = time.monotonic() + 60
    try:
        os.replace(tmp_path / "staging", tmp_path / "landing")
        while sum(progress.numInputRows for progress in query.recentProgress) < len(
            EDGE_CASE_FILE_NAMES
        ) * (len(PAYMENT_LINES) + 1):
            assert not query.awaitTermination(0.2) and time.monotonic() < deadline
    finally:
        query.stop()
    assert_same_rows(
        create_job().catch_up(),
        get_expected_rows(list(PAYMENT_LINES) * len(EDGE_CASE_FILE_NAMES)),
    )


@pytest.mark.parametrize("hot_rows", [(20, 30_000), (30_000, 20), (1500, 1500)])
def test_grid_join_balances_partitions_with_skew_on_either_side(
    spark, session_settings, hot_rows
):
    session_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    messages_df, outcomes_df = (
        spark.range(90_000).selectExpr(
            f"if(id < {hot_row_count}, 0, id) AS key", f"id AS {id_column}"
        )
        for hot_row_count, id_column in zip(
            hot_rows, ["message_id", "outcome_id"], strict=True
        )
    )
    joined_df = lookup.grid_join(
        messages_df, outcomes_df, ["key"], "message_id", "outcome_id"
    )
    agg_exprs = count("*").alias("n"), F.sum(F.hash("message_id", "outcome_id")).alias(
        "digest"
    )
    partition_stats = joined_df.groupBy(spark_partition_id()).agg(*agg_exprs).toPandas()
    assert (
        len(partition_stats) == 8
        and partition_stats.n.max() < 2 * partition_stats.n.median()
    )
    assert (partition_stats.n.sum(), partition_stats.digest.sum()) == messages_df.join(
        outcomes_df, "key"
    ).agg(*agg_exprs).first()


def test_scoring_stream_does_not_require_history_tables_after_first_run(
    spark, tiny_dir, tmp_path
):
    model_tables = {
        name: portfolios.read(tiny_dir, name) for name in portfolios.MODEL_TABLES
    }
    data_dir = portfolios.write(model_tables, tmp_path / "data")
    job_dir = str(tmp_path / "job")
    for table in portfolios.HISTORY_TABLES:
        Path(data_dir, f"{table}.parquet").symlink_to(
            Path(tiny_dir, f"{table}.parquet")
        )
    deliver_batch(tiny_dir, "incoming_applications", 0, 2, data_dir)
    streams.stream_score_applications(spark, data_dir, job_dir)
    for table in portfolios.HISTORY_TABLES:
        Path(data_dir, f"{table}.parquet").unlink()
    deliver_batch(tiny_dir, "incoming_applications", 1, 2, data_dir)
    expected = plain_sql(tiny_dir, streams_sql.STREAM_SCORE_APPLICATIONS)
    assert_same_rows(
        streams.stream_score_applications(spark, data_dir, job_dir), expected
    )
