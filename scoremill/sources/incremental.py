"""Incremental Parquet tables with exactly-once batch writes.

Each batch is written to its own folder and then committed with an empty marker file named after it. Readers see only
committed batches, so an interrupted write leaves the table unchanged. Writes are idempotent: a replayed batch is
detected by name and skipped. A table supports one writer at a time and any number of readers.
"""

from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoremill.errors import InputError
from scoremill.sources.files import child, escape_glob, list_file_names, write_text
from scoremill.sources.tables import read_table, create_local_dataframe


class Batch(NamedTuple):
    """A committed batch. If ``whole`` is true, it is a full snapshot that supersedes all earlier batches."""

    number: int
    whole: bool
    name: str


class BatchTable:
    """A table in ``folder`` that is written incrementally in named batches.

    An instance sees only the batches committed before it was created and those it commits itself.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | None = None
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        markers = (
            marker.split("-", 2)
            for marker in list_file_names(spark, child(folder, "published"))
        )
        self.batches = [
            Batch(int(number), batch_type == "whole", unquote(name))
            for number, batch_type, name in markers
        ]

    def __contains__(self, name: str) -> bool:
        return any(batch.name == name for batch in self.batches)

    def append(self, rows: DataFrame, name: str) -> None:
        """Append ``rows``, unless a batch with this name is already committed."""
        self._publish(rows, name, whole=False)

    def replace(self, rows: DataFrame, name: str) -> None:
        """Replace the table contents with ``rows``, unless a batch with this name is already committed."""
        self._publish(rows, name, whole=True)

    @property
    def schema(self) -> StructType:
        """The table schema, read from the latest batch if not already known."""
        if self._schema is None:
            if not self.batches:
                raise InputError(f"nothing has been published in {self._folder}")
            self._schema = read_table(
                self._spark, self._path(self.batches[-1].number)
            ).schema
        return self._schema

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        if not self.batches:
            return create_local_dataframe(self._spark, [], self.schema)
        paths = (escape_glob(self._path(batch.number)) for batch in self._live())
        return self._spark.read.schema(self.schema).parquet(*paths)

    def superseded(self) -> list[str]:
        """List the superseded batch folders. Retention is up to the caller, as older readers may still need them."""
        return [
            self._path(batch.number)
            for batch in self.batches[: len(self.batches) - len(self._live())]
        ]

    def _live(self) -> list[Batch]:
        return self.batches[
            max((batch.number for batch in self.batches if batch.whole), default=0) :
        ]

    def _path(self, number: int) -> str:
        return child(self._folder, "batches", f"{number:010d}")

    def _write(self, rows: DataFrame, number: int, whole: bool) -> None:
        rows.write.mode("overwrite").parquet(self._path(number))
        self._schema = rows.schema

    def _publish(self, rows: DataFrame, name: str, whole: bool) -> None:
        if name in self:
            return
        batch = Batch(len(self.batches), whole, name)
        self._write(rows, batch.number, whole)
        marker = (
            f"{batch.number:010d}-{'whole' if whole else 'part'}-{quote(name, safe='')}"
        )
        write_text(self._spark, child(self._folder, "published", marker))
        self.batches.append(batch)
