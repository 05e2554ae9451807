"""A persisted table of history features, updated incrementally from batches of new rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from scoremill.errors import InputError
from scoremill.operators.features import union_all
from scoremill.operators.history import HISTORIES, HistorySpec, HistoryTables
from scoremill.operators.summaries import LOADED_ON, aggregate_history
from scoremill.settings import KEY
from scoremill.sources.sharded import KeyedTable


class FeatureStore:
    """A feature table with one row per key, always equivalent to a full rebuild from all batches merged so far.

    Each row stores the partial aggregates its features are derived from. A merge therefore reads no earlier raw rows,
    opens only the shards containing the batch's keys and upserts only those keys. An interrupted merge leaves the table
    unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        histories: Sequence[HistorySpec] = HISTORIES,
        key: str = KEY,
    ):
        self._table = KeyedTable(spark, folder, [key])
        self._histories = histories
        self._key = key

    @property
    def is_empty(self) -> bool:
        """Whether no batch has been merged yet."""
        return not self._table.batches

    def merge(self, batch: HistoryTables, batch_id: str) -> bool:
        """Merge a batch of history rows and return True, or return False if ``batch_id`` was already merged.

        The first batch must include all of the store's tables, even if empty; later batches may omit some.
        """
        if batch_id in self._table:
            return False
        if self.is_empty and (
            missing_tables := [
                history.table for history in self._histories if history not in batch
            ]
        ):
            raise InputError(
                f"the first delivery lacks the tables: {', '.join(missing_tables)}"
            )
        existing_df = None
        if not self.is_empty:
            existing_df = self._table.rows_of(
                union_all(df.select(self._key) for df in batch.values())
            )
        batch_number_cols = dict.fromkeys(
            ["first_delivery", "last_delivery"], lit(len(self._table.batches))
        )
        numbered_batch = {
            history: df.withColumns(batch_number_cols) for history, df in batch.items()
        }
        metadata_aggs = {
            LOADED_ON: F.max,
            "first_delivery": F.min,
            "last_delivery": F.max,
        }
        self._table.upsert(
            aggregate_history(
                numbered_batch, self._histories, self._key, existing_df, metadata_aggs
            ),
            batch_id,
        )
        return True

    def read(self) -> DataFrame:
        """Return the key, ``last_loaded_on``, ``change_kind`` and feature columns.

        ``change_kind`` is 'unchanged', 'updated' or 'inserted', relative to the first batch.
        """
        change_kind = (
            when(col("last_delivery") == 0, "unchanged")
            .when(col("first_delivery") > 0, "inserted")
            .otherwise("updated")
        )
        feature_cols = (name for history in self._histories for name in history.names)
        last_loaded_on = col(LOADED_ON).alias("last_loaded_on")
        return self._table.read().select(
            self._key, last_loaded_on, change_kind.alias("change_kind"), *feature_cols
        )
