"""Shared runtime for streaming jobs: file sources, state store configuration, and starting and resuming queries.

No job uses a watermark. Credit records must be processed however late they arrive, so state is retained indefinitely.
It is stored off-heap in RocksDB, on the executors' disks and in the checkpoint.
"""

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from threading import Lock, Thread

import numpy as np
import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_count
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from scoremill.session import is_local_mode
from scoremill.sources.files import (
    RAW_LOCAL_FS_OPTIONS,
    child,
    copy_files,
    escape_glob,
    list_file_names,
    is_hidden,
    make_folder,
    to_qualified_uri,
)
from scoremill.sources.incremental import BatchTable
from scoremill.sources.sharded import KeyedTable
from scoremill.sources.tables import read_table

# Maximum files per micro-batch. Limits the work lost if a query stops while processing a backlog.
FILES_PER_BATCH = 1000
SECONDS_BETWEEN_FETCHES = 30

STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STARTING = Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream existing and new Parquet files from ``path``, which may be a folder or a single file."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(_to_glob_pattern(path))
    )


@dataclass(frozen=True)
class LandingZone:
    """A source for all existing and new files directly under ``folder`` that end in ``suffix``, including hidden files.

    Spark ignores names that start with a dot or an underscore, so those files are copied to ``copies`` and read there.
    """

    spark: SparkSession
    folder: str
    copies: str
    suffix: str = ".csv"

    def lines(self, files_per_batch: int = FILES_PER_BATCH) -> list[DataFrame]:
        """Return two streams of lines: one for the visible files and one for the copies of hidden files."""
        make_folder(self.spark, self.copies)
        reader = _create_stream_reader(self.spark, files_per_batch).option(
            "pathGlobFilter", f"*{self.suffix}"
        )

        def read_top_level_files(folder: str) -> DataFrame:
            depth = len(
                re.findall("/+", to_qualified_uri(self.spark, child(folder, "name")))
            )
            return reader.text(escape_glob(folder)).filter(
                regexp_count("_metadata.file_path", lit("/+")) == depth
            )

        return [read_top_level_files(self.folder), read_top_level_files(self.copies)]

    def copy_hidden(self) -> None:
        """Copy any hidden files that have not been copied yet."""
        existing_copies = set(list_file_names(self.spark, self.copies))
        destinations = {}
        for name in list_file_names(self.spark, self.folder):
            copy_name = hashlib.sha256(name.encode()).hexdigest() + self.suffix
            if (
                is_hidden(name)
                and name.endswith(self.suffix)
                and copy_name not in existing_copies
            ):
                destinations[child(self.folder, name)] = child(self.copies, copy_name)
        copy_files(self.spark, destinations)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        # By default the source skips files over a week older than the newest one, which would drop late-arriving files.
        maxFileAge="36500d",
        # Spark 4.1 lists all files in the batch again for every path containing one of \*?[]{}. Recursive lookup
        # deduplicates files by path, so each is still read only once.
        recursiveFileLookup=True,
        **RAW_LOCAL_FS_OPTIONS,
    )


def _to_glob_pattern(path: str) -> str:
    """Convert ``path`` to a glob. The file source requires a plain path to be a folder, but a glob can match a file."""
    parent, separator, name = escape_glob(path.rstrip("/")).rpartition("/")
    escaped_name = name.replace(",", r"\,")
    return f"{parent}{separator}{{{escaped_name}}}"


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate ``stream`` by ``id_column``, regardless of how often or how late duplicates arrive.

    Spark's streaming deduplication has no map-side combine, so a burst of duplicates would all be shuffled to one task.
    To limit that skew, each Arrow batch is deduplicated first.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(
                    batch[id_column].to_numpy(zero_copy_only=False), return_index=True
                )[1]
            )

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        [id_column]
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start, with a ``read`` function that returns its output table.

    The table and checkpoint are stored under ``folder``, so recreating a job with the same folder resumes it. ``fetch``
    stages files that the query's sources cannot see. It runs before the query starts and periodically while it runs.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    fetch: Callable[[], None] | None = None

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that polls for new files at the trigger interval ``every``."""
        query = self._start(self.writer.trigger(processingTime=every))
        if self.fetch:
            Thread(target=self._keep_fetching, args=[query], daemon=True).start()
        return query

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self._start(self.writer.trigger(availableNow=True)).awaitTermination()
        return self.read()

    def _keep_fetching(self, query: StreamingQuery) -> None:
        """Call ``fetch`` periodically. If it fails, stop the query so that files are not silently missed."""
        try:
            with suppress(StreamingQueryException):
                while not query.awaitTermination(SECONDS_BETWEEN_FETCHES):
                    self.fetch()
        finally:
            query.stop()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        if self.fetch:
            self.fetch()
        with _STARTING, _use_state_store_defaults(self.spark):
            return writer.option(
                "checkpointLocation", child(self.folder, "checkpoint")
            ).start()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. They are only needed until the query starts and copies them."""
    defaults = dict(STATE_DEFAULTS)
    if is_local_mode(spark):
        # Stateful partitions are never coalesced, and each has its own state store.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    defaults_to_apply = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in defaults_to_apply.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in defaults_to_apply:
            spark.conf.unset(name)


def get_table_path(folder: str) -> str:
    """Return the output table path for the job in ``folder``."""
    return child(folder, "table")


def create_upsert_job(
    changes: DataFrame, keys: Sequence[str], folder: str
) -> StreamJob:
    """Create a job that upserts the changed rows of a streaming aggregation into a keyed table."""
    table = KeyedTable(
        changes.sparkSession, get_table_path(folder), keys, changes.schema
    )
    writer = changes.writeStream.outputMode("update").foreachBatch(
        make_idempotent_writer(table, table.upsert)
    )
    return StreamJob(changes.sparkSession, folder, writer, table.read)


def create_append_job(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Create a job that appends ``rows`` to a Parquet table. The file sink's metadata log ensures exactly-once writes."""
    spark = rows.sparkSession
    path = get_table_path(folder)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return StreamJob(
        spark,
        folder,
        writer,
        lambda: read_table(spark, path, rows.schema).select(rows.columns),
    )


def make_idempotent_writer(
    table: BatchTable, write: Callable[[DataFrame, str], None]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that calls ``write(rows, name)`` unless ``table`` already contains the batch.

    Spark replays the last batch on restart. It must still be fully evaluated, or its state would never be committed.
    """

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        if str(batch_id) in table:
            rows.write.format("noop").mode("append").save()
        else:
            write(rows, str(batch_id))

    return process_batch
