"""Streaming jobs that produce scorecard inputs: file ingestion, history features and weights of evidence (WoE)."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from scoremill.operators.binning import Binning
from scoremill.operators.evidence import bucket_counts, add_woe
from scoremill.operators.features import union_all
from scoremill.operators.history import (
    HistorySpec,
    history_features,
    select_history_columns,
)
from scoremill.operators.summaries import LOADED_ON
from scoremill.plans.feature_store import FeatureStore
from scoremill.session import cached
from scoremill.settings import KEY, LABEL
from scoremill.sources.csv import parse_and_validate_lines, without_headers
from scoremill.sources.files import child
from scoremill.sources.incremental import BatchTable
from scoremill.sources.tables import create_local_dataframe
from scoremill.streaming.runtime import (
    FILES_PER_BATCH,
    LandingZone,
    StreamJob,
    create_append_job,
    make_idempotent_writer,
    get_table_path,
    create_upsert_job,
)


def load_csv_files(
    spark: SparkSession,
    landing_folder: str,
    fields: Mapping[str, str],
    folder: str,
    key: str = KEY,
    suffix: str = ".csv",
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamJob:
    """Create a job that ingests CSV files from ``landing_folder`` into a table partitioned by status.

    ``status=loaded`` holds the parsed rows, and each other partition quarantines rows for one rejection reason. A
    single sink writes all partitions, so a file's valid and invalid rows are committed atomically.
    """
    landing_zone = LandingZone(spark, landing_folder, child(folder, "copies"), suffix)
    lines = union_all(map(without_headers, landing_zone.lines(files_per_batch)))
    job = create_append_job(
        parse_and_validate_lines(lines, fields, key), folder, partition_by=["status"]
    )
    return replace(job, fetch=landing_zone.copy_hidden)


def maintain_history_features(
    rows: DataFrame, spec: HistorySpec, folder: str, key: str = KEY
) -> StreamJob:
    """Create a job that maintains the features in ``spec`` as one row per key, upserting the keys in each batch.

    Simple aggregates use Spark's state store. If the spec needs each key's latest rows, every batch is merged into a
    feature store instead, which persists those rows in a format independent of the Spark version.
    """
    if not spec.depth:
        return create_upsert_job(history_features(rows, spec, key), [key], folder)

    spark = rows.sparkSession
    store = FeatureStore(spark, get_table_path(folder), [spec], key)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            store.merge({spec: batch_df}, str(batch_id))

    def read_features() -> DataFrame:
        if store.is_empty:
            return history_features(
                create_local_dataframe(spark, [], rows.schema), spec, key
            )
        return store.read().select(key, *spec.names)

    input_df = select_history_columns(rows, spec, key, LOADED_ON)
    return StreamJob(
        spark, folder, input_df.writeStream.foreachBatch(merge_batch), read_features
    )


def maintain_woe_table(
    applications: DataFrame,
    binnings: Sequence[Binning],
    folder: str,
    label: str = LABEL,
) -> StreamJob:
    """Create a job that maintains the counts and WoE of every bucket.

    Each new row changes the class totals and therefore every WoE value, so each batch overwrites the whole (small) table.
    """
    spark = applications.sparkSession
    counts = bucket_counts(applications, binnings, label)
    table = BatchTable(spark, get_table_path(folder), add_woe(counts).schema)
    write_batch = make_idempotent_writer(
        table,
        lambda running_counts, batch_name: table.replace(
            add_woe(running_counts.repartition(1)), batch_name
        ),
    )
    return StreamJob(
        spark,
        folder,
        counts.writeStream.outputMode("complete").foreachBatch(write_batch),
        table.read,
    )
