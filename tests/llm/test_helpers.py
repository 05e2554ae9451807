"""Test the shared helpers for text batching, shard routing, salted joins and scratch tables."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from scoremill.llm import cells
from scoremill.llm.scratch import Scratch
from scoremill.llm.spread import salted_join
from scoremill.llm.words import text_blocks
from scoremill.session import get_shared_folder
from scoremill.sources.files import list_entry_names


@settings(deadline=None)
@for_all(
    st.lists(st.lists(st.none() | st.text(max_size=200), max_size=9), max_size=5),
    st.integers(1, 900),
)
def test_text_blocks_preserve_texts_and_bound_block_size(batches, block_bytes):
    record_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    blocks = [
        block["text"].to_pylist() for block in text_blocks(record_batches, block_bytes)
    ]
    assert sum(blocks, []) == sum(batches, [])
    assert all(
        sum(len((text or "").encode()) for text in block[:-1]) < block_bytes
        for block in blocks
    )


@settings(deadline=None)
@for_all(st.lists(st.integers(0, 2**64 - 1)), st.integers(1, 10**7))
def test_shard_routing_round_trip_preserves_key_order(hashes, n_shards):
    keys = np.array(sorted(hashes), np.uint64)
    messages = pa.table(
        cells.route_to_shards(7, cells.assign_shards(keys, n_shards), keys=keys)
    )
    assert all(0 <= address < n_shards for address in messages["address"].to_pylist())
    assert cells.decode_messages(
        messages.sort_by("address")["keys"], np.uint64
    ).tolist() == sorted(hashes)


def test_salted_join_distributes_skewed_key_across_partitions(spark, session_settings):
    session_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    session_settings({"spark.sql.shuffle.partitions": "40"})
    skewed_df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = salted_join(
        skewed_df,
        spark.range(90_000).selectExpr("id AS key", "-id AS value"),
        ["key"],
        "id",
    )
    partition_sizes = (
        joined_df.groupBy(spark_partition_id()).count().toPandas()["count"]
    )
    assert (
        partition_sizes.sum() == 90_000
        and partition_sizes.max() < 3 * partition_sizes.median()
    )


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    entries_before = list_entry_names(spark, get_shared_folder(spark))
    with pytest.raises(Exception, match="lost"), Scratch(spark) as scratch:
        scratch.table(
            scratch.table(spark.range(5)).selectExpr(
                "if(id = 3, raise_error('lost'), id) AS id"
            )
        )
    assert sorted(list_entry_names(spark, get_shared_folder(spark))) == sorted(
        entries_before
    )
