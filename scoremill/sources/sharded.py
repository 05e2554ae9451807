"""Batch tables that are hash-sharded by key, so the cost of a batch depends only on the data it touches.

A batch writes one *part*, sorted by key, to each shard it has rows for. A lookup reads only the shards for its keys.
Once a shard has ``MAX_PARTS`` parts of one generation, the next batch compacts them into a part of the next
generation. Write amplification and the number of parts per shard therefore grow logarithmically with the batch count.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, lit, pmod, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from scoremill.operators.lookup import prepare_semi_join_keys
from scoremill.session import cached, is_local_mode
from scoremill.sources.files import (
    child,
    list_entry_names,
    escape_glob,
    is_file,
    read_text,
    write_text,
)
from scoremill.sources.incremental import BatchTable
from scoremill.sources.tables import create_local_dataframe

MAX_PARTS = 8
_LAYOUT = "_layout.json"

# Maps each shard to the (batch number, generation) pairs of its parts, oldest first.
Parts = Mapping[int, Sequence[Sequence[int]]]


class ShardedTable(BatchTable):
    """A table that supports appends and lookups by ``keys``. Key matching is null-safe.

    The first batch fixes the number of shards at the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: StructType | None = None,
    ):
        super().__init__(spark, folder, schema)
        self._keys = list(keys)
        self._shards = _get_default_num_shards(spark)
        self._parts = {}
        if layout := _get_table_layout(self):
            self._schema = StructType.fromJson(layout["schema"])
            self._shards = layout["shards"]
            self._parts = {
                int(shard): parts for shard, parts in layout["parts"].items()
            }

    def read(self) -> DataFrame:
        """Return all rows in the table."""
        return self._current(self._scan_parts(self._parts)).drop("_batch")

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, pruning the scan by shard and key range."""
        lookup_keys = keys.select(
            *(col(key).cast(self.schema[key].dataType) for key in self._keys)
        )
        leading_key = col(self._keys[0])
        agg_exprs = (
            collect_set(self._shard()),
            count("*"),
            F.min(leading_key),
            F.max(leading_key),
        )
        shards, key_count, min_key, max_key = lookup_keys.agg(*agg_exprs).first()
        rows = self._scan_parts({shard: self._parts.get(shard, []) for shard in shards})
        rows = rows.filter(
            leading_key.isNull() | leading_key.between(lit(min_key), lit(max_key))
        )
        return self._current(
            self._match(
                rows, prepare_semi_join_keys(lookup_keys, key_count), "left_semi"
            )
        ).drop("_batch")

    def superseded(self) -> list[str]:
        """Return the batch folders new readers no longer need. The caller handles retention for existing readers."""
        live_batches = {number for parts in self._parts.values() for number, _ in parts}
        return [
            self._path(batch.number)
            for batch in self.batches[:-1]
            if batch.number not in live_batches
        ]

    def _write(self, rows: DataFrame, number: int, whole: bool) -> None:
        self._schema, path = rows.schema.toNullable(), self._path(number)
        live_parts = {}
        parts_to_compact = {}
        generations = {}
        for shard, parts in () if whole else self._parts.items():
            end, generation = len(parts), 0
            while end >= MAX_PARTS and parts[end - MAX_PARTS][1] == generation:
                end, generation = end - MAX_PARTS, generation + 1
            live_parts[shard], parts_to_compact[shard], generations[shard] = (
                parts[:end],
                parts[end:],
                generation,
            )
        self._write_parts(
            rows.withColumn("_batch", lit(number)), parts_to_compact, path
        )

        for name in list_entry_names(self._spark, path):
            if name.startswith("_shard="):
                shard = int(name.removeprefix("_shard="))
                live_parts[shard] = [
                    *live_parts.get(shard, []),
                    (number, generations.get(shard, 0)),
                ]
        layout = {
            "keys": self._keys,
            "unique": isinstance(self, KeyedTable),
            "shards": self._shards,
            "parts": live_parts,
        }
        write_text(
            self._spark,
            child(path, _LAYOUT),
            json.dumps(layout | {"schema": self._schema.jsonValue()}),
        )
        self._parts = live_parts

    def _write_parts(self, rows: DataFrame, parts_to_compact: Parts, path: str) -> None:
        """Write range-partitioned parts, salted by row hash to spread hot keys across tasks. Costs a sampling pass."""
        with cached(rows):
            merged = rows.unionByName(self._scan_parts(parts_to_compact)).withColumn(
                "_shard", self._shard()
            )
            self._write_sorted(
                merged.repartitionByRange(
                    "_shard", *self._keys, xxhash64(*rows.columns)
                ),
                path,
            )

    def _write_sorted(self, rows: DataFrame, path: str) -> None:
        writer = rows.sortWithinPartitions("_shard", *self._keys).write.partitionBy(
            "_shard"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            path
        )

    def _current(self, rows: DataFrame) -> DataFrame:
        return rows

    def _shard(self) -> Column:
        return pmod(F.hash(*self._keys), lit(self._shards))

    def _scan_parts(self, parts: Parts) -> DataFrame:
        schema = StructType([*self.schema, StructField("_batch", IntegerType())])
        paths = [
            child(self._path(number), f"_shard={shard}")
            for shard in parts
            for number, _ in parts[shard]
        ]
        if not paths:
            return create_local_dataframe(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(*map(escape_glob, paths))

    def _match(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        join_keys = keys.select(*(col(key).alias(f"_{key}") for key in self._keys))
        return rows.join(
            join_keys, [col(key).eqNullSafe(col(f"_{key}")) for key in self._keys], how
        )


class KeyedTable(ShardedTable):
    """A table with one row per ``keys``, where the row from the latest batch replaces earlier versions."""

    def upsert(self, changes: DataFrame, name: str) -> None:
        """Upsert ``changes``, which must have one row per key, unless batch ``name`` is already committed."""
        self.append(changes, name)

    def read(self) -> DataFrame:
        """Return the latest row per key. Each shard's oldest part is its largest, so it is anti-joined, not ranked."""
        rows = self._scan_parts(
            {shard: parts[:1] for shard, parts in self._parts.items()}
        )
        if newer_parts := {
            shard: parts[1:] for shard, parts in self._parts.items() if parts[1:]
        }:
            changes = self._scan_parts(newer_parts)
            rows = self._match(rows, changes, "left_anti").unionByName(
                self._current(changes)
            )
        return rows.drop("_batch")

    def _write_parts(self, rows: DataFrame, parts_to_compact: Parts, path: str) -> None:
        merged = rows.unionByName(self._scan_parts(parts_to_compact)).repartition(
            self._shards, *self._keys
        )
        merged = self._current(merged) if any(parts_to_compact.values()) else merged
        self._write_sorted(merged.withColumn("_shard", self._shard()), path)

    def _current(self, rows: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("_batch"))
        )
        return (
            rows.withColumn("_place", row_number)
            .filter(col("_place") == 1)
            .drop("_place")
        )


def open_table(spark: SparkSession, folder: str) -> BatchTable:
    """Open the batch table in ``folder``, detecting its type from the layout metadata."""
    table = BatchTable(spark, folder)
    if layout := _get_table_layout(table):
        return (KeyedTable if layout["unique"] else ShardedTable)(
            spark, folder, layout["keys"]
        )
    return table


def _get_table_layout(table: BatchTable) -> dict | None:
    """Return the table's layout metadata from the last committed batch, or None if there is none."""
    path = table.batches and child(table._path(table.batches[-1].number), _LAYOUT)
    return (
        json.loads(read_text(table._spark, path))
        if path and is_file(table._spark, path)
        else None
    )


def _get_default_num_shards(spark: SparkSession) -> int:
    if (
        is_local_mode(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
