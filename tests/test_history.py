"""Tests for history features, using small inputs that can be verified by hand, and for the feature store."""

from datetime import date, datetime
from math import nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import dayofmonth, expr, lit, xxhash64

from scoremill.errors import InputError
from scoremill.operators.history import (
    BUREAU,
    INSTALLMENTS,
    attach_history,
    features_by_key,
    history_features,
)
from scoremill.operators.history_checks import check_history
from scoremill.operators.summaries import build_point_in_time_features
from scoremill.plans.feature_store import FeatureStore
from scoremill.sources import sharded
from scoremill.sources.incremental import BatchTable
from scoremill.sources.portfolio import Portfolio
from scoremill.sources.sharded import KeyedTable, ShardedTable
from scoremill.sources.tables import create_local_dataframe
from tests import portfolios
from tests.helpers import assert_same_rows

CREDIT_SCHEMA = "sk_id_curr bigint, days_credit bigint, amt_credit_sum_debt double, credit_day_overdue bigint"
PAYMENT_SCHEMA = (
    "sk_id_curr bigint, payment_seq bigint, amt_payment double, loaded_on date"
)


def payments(spark, amounts, first=1):
    """Create a payments DataFrame for a single key, where sequence number n is loaded on January n."""
    return create_local_dataframe(
        spark,
        [(1, n, amount, date(2024, 1, n)) for n, amount in enumerate(amounts, first)],
        PAYMENT_SCHEMA,
    )


def test_sums_are_zero_for_missing_values_and_null_for_unmatched_keys(spark):
    rows = [
        (1, -10, 100.0, 0),
        (1, None, 300.0, 4),
        (2, -5, nan, None),
        (None, -1, 1.0, 1),
        (9, -1, 1.0, 1),
    ]
    enriched_df = attach_history(
        spark.range(1, 4).toDF("sk_id_curr"),
        {BUREAU: create_local_dataframe(spark, rows, CREDIT_SCHEMA)},
    )
    expected = [
        (1, 1, -10.0, 400.0, 200.0, 4, 2.0),
        (2, 1, -5.0, 0.0, None, 0, None),
        (3, *[None] * 6),
    ]
    assert_same_rows(enriched_df, expected)


@pytest.mark.parametrize(
    "hot", [1, None, 9], ids=["known key", "null key", "unknown key"]
)
def test_duplicate_counts_are_consistent_for_regular_and_hot_keys(spark, hot):
    # There are four distinct amounts, since nulls compare equal, NaNs compare equal and 0.0 equals -0.0.
    amounts = [None, None, nan, -nan, 0.0, -0.0, 1.0]
    records = [
        (key, amount)
        for key in (1, None, 9)
        for amount in amounts * (100 if key == hot else 1)
    ]
    records += [(key, 1.0) for key in range(10, 3010)]
    payments_df = create_local_dataframe(
        spark,
        [(key, n, amount, None) for n, (key, amount) in enumerate(records)],
        PAYMENT_SCHEMA,
    ).coalesce(1)
    applications_df = create_local_dataframe(
        spark, [(1,), (1,), (2,), (None,)], "sk_id_curr bigint"
    )
    tables = {
        INSTALLMENTS: payments_df,
        BUREAU: create_local_dataframe(spark, [], CREDIT_SCHEMA),
    }
    report_df = check_history(
        applications_df, spark.range(10, 3010).toDF("sk_id_curr"), tables
    )
    null_key_count, orphan_count = (700 if key == hot else 7 for key in (None, 9))
    expected = [
        (
            "installments_payments",
            3714,
            null_key_count,
            orphan_count,
            702,
            2,
            700 if hot else 7,
        )
    ]
    assert_same_rows(report_df, [*expected, ("bureau", 0, 0, 0, 0, 4, 0)])


@pytest.mark.parametrize(
    ("amounts", "means"),
    [
        ([10, 20, 30, None, 50], (27.5, 40.0)),
        ([10, 20], (15.0, 15.0)),
        ([10, None, nan, None], (10.0, None)),
    ],
)
def test_selects_last_three_rows_before_skipping_missing_values(spark, amounts, means):
    assert_same_rows(
        history_features(payments(spark, amounts).repartition(3), INSTALLMENTS),
        [(1, *means)],
    )


def test_payments_without_sequence_column_use_file_order(spark, tmp_path):
    payments_table = pa.table(
        {"sk_id_curr": [1] * 6, "amt_payment": [90.0, 80.0, 70.0, 3.0, 2.0, 1.0]}
    )
    portfolio = Portfolio(
        spark,
        portfolios.write(
            {INSTALLMENTS.table: payments_table}, tmp_path, files_per_table=3
        ),
    )
    assert_same_rows(
        history_features(portfolio.history(INSTALLMENTS), INSTALLMENTS),
        [(1, 41.0, 2.0)],
    )


def test_features_are_bitwise_identical_regardless_of_row_order(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS sk_id_curr",
        "id AS payment_seq",
        "if(id = 7, 1e300, double(xxhash64(id) % 10000000) / 100) AS amt_payment",
    )
    shuffled_df = df.repartition(5, xxhash64("payment_seq")).sortWithinPartitions(
        "amt_payment"
    )
    assert_same_rows(
        history_features(shuffled_df, INSTALLMENTS),
        history_features(df, INSTALLMENTS),
        tolerance=0,
    )


def test_rejects_non_numeric_measure_column(spark):
    df = create_local_dataframe(spark, [], CREDIT_SCHEMA).withColumn(
        "days_credit", lit("-10")
    )
    with pytest.raises(
        InputError, match="bureau must hold numbers in the columns: days_credit"
    ):
        history_features(df, BUREAU)


def test_point_in_time_features_include_application_date_and_exclude_later_rows(spark):
    applications_df = create_local_dataframe(
        spark,
        [(1, datetime(2024, 1, 4))],
        "sk_id_curr bigint, applied_at timestamp_ntz",
    )
    features_df = build_point_in_time_features(
        applications_df, {INSTALLMENTS: payments(spark, [10, 20, 30, 40, 999, 999])}
    )
    assert_same_rows(features_df, [(1, 2, 25.0, 30.0)])


def test_store_matches_full_rebuild_regardless_of_batch_order(
    spark, awkward_dir, tmp_path
):
    tables = Portfolio(spark, awkward_dir).histories
    store = FeatureStore(spark, str(tmp_path))
    is_odd_day = dayofmonth("loaded_on") % 2 == 1
    store.merge(
        {history: df.filter(is_odd_day) for history, df in tables.items()}, "odd days"
    )
    store.merge(
        {
            history: df.filter(~is_odd_day)
            for history, df in tables.items()
            if history != BUREAU
        },
        "most others",
    )
    store.merge({BUREAU: tables[BUREAU].filter(~is_odd_day)}, "late bureau")
    saved_df = FeatureStore(spark, str(tmp_path)).read()
    assert_same_rows(
        saved_df.drop("last_loaded_on", "change_kind"), features_by_key(tables)
    )


def test_store_merge_is_idempotent_and_recovers_from_failure(spark, tmp_path):
    def open_store():
        return FeatureStore(spark, str(tmp_path), [INSTALLMENTS])

    second_batch_df = payments(spark, [30, 40], first=3)
    failing_df = second_batch_df.repartition(2).withColumn(
        "amt_payment", expr("if(payment_seq = 4, raise_error('lost'), 1D)")
    )
    assert open_store().merge(
        {INSTALLMENTS: payments(spark, [10, 20])}, "2024/01 part-1"
    )
    with pytest.raises(Exception, match="lost"):
        open_store().merge({INSTALLMENTS: failing_df}, "2024/01 part-2")
    assert_same_rows(
        open_store().read(), [(1, date(2024, 1, 2), "unchanged", 15.0, 15.0)]
    )
    assert open_store().merge({INSTALLMENTS: second_batch_df}, "2024/01 part-2")
    assert not open_store().merge({INSTALLMENTS: second_batch_df}, "2024/01 part-2")
    assert_same_rows(
        open_store().read(), [(1, date(2024, 1, 4), "updated", 25.0, 30.0)]
    )


def test_keyed_table_upserts_match_dict_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharded, "MAX_PARTS", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for batch_index, keys in enumerate(
        [[1, 2, None], [2], [], [None, 3], [1], [4, 3], [2]]
    ):
        expected |= dict.fromkeys(keys, batch_index)
        table.upsert(
            create_local_dataframe(
                spark, [(key, batch_index) for key in keys], "key int, value int"
            ),
            f"batch {batch_index}",
        )
        assert_same_rows(
            KeyedTable(spark, str(tmp_path), ["key"]).read(), expected.items()
        )
    assert_same_rows(
        table.rows_of(create_local_dataframe(spark, [[None], [4], [7]], "key int")),
        [(None, 3), (4, 5)],
    )
    active_batches = {path.split("/")[-3] for path in table.read().inputFiles()}
    superseded_batches = {folder.split("/")[-1] for folder in table.superseded()}
    assert (
        superseded_batches
        and not superseded_batches & active_batches
        and len(superseded_batches | active_batches) == 7
    )


@pytest.mark.parametrize("kind", [ShardedTable, KeyedTable])
def test_small_batches_read_and_rewrite_only_affected_shards(
    spark, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(sharded, "MAX_PARTS", 2)
    table = kind(spark, str(tmp_path), ["id"])
    table.append(spark.range(8000), "all")
    for batch_index in range(7):
        table.append(spark.range(5, 6), f"small {batch_index}")
    matched_df = table.rows_of(spark.range(5, 6))
    assert matched_df.count() == (1 if kind is KeyedTable else 8)
    assert len({path.split("/")[-2] for path in matched_df.inputFiles()}) == 1
    assert len({path.split("/")[-3] for path in matched_df.inputFiles()}) == 4
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        < 8000 * 1.2
    )


def test_read_ignores_uncommitted_batch(spark, tmp_path):
    spark.range(100, 103).write.parquet(str(tmp_path / "batches/0000000000"))
    with pytest.raises(InputError, match="nothing has been published"):
        BatchTable(spark, str(tmp_path)).read()
    BatchTable(spark, str(tmp_path)).append(spark.range(2), "first")
    assert_same_rows(BatchTable(spark, str(tmp_path)).read(), [(0,), (1,)])
