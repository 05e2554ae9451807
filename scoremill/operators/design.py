"""The training rows in the compact form that correlation and regression read again and again.

Correlations, gradients and Hessians are sums over rows of small matrix products. A ``Design`` reduces every row to one
byte per feature, its bucket's slot, and caches those bytes in blocks across the cluster. A pass turns slots into
weights, multiplies with NumPy, and sends back only sums. Many models share each pass, so five folds or a grid of
settings cost as many Spark jobs as one model.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from scoremill.functions.columns import event_flag
from scoremill.functions.sql_text import identifier
from scoremill.operators.binning import Binning, require_features
from scoremill.operators.evidence import Weights
from scoremill.settings import LABEL

# A subset of rows, identified by its part IDs (such as folds or periods).
Cohort = frozenset[int]
WHOLE: Cohort = frozenset({0})

# Above this partition count, partial sums are pre-aggregated on the executors before being collected.
MAX_COLLECTED_PARTITIONS = 64

_SUMS = "task int, total binary"


class Block(NamedTuple):
    """A batch of rows from one part: their event flags and a slot matrix with one row per binning rule."""

    part: int
    events: np.ndarray
    slots: np.ndarray


class Design:
    """Labelled rows, bucketed by ``binnings`` and grouped by the integer ``part``. Use as a context manager.

    Rows with a null part are dropped. Multiple rules may bin the same feature. ``label`` is the name of a 0/1 column
    or an expression for a fractional label. Set ``bucketed`` if the feature columns already contain buckets.
    """

    def __init__(
        self,
        rows: DataFrame,
        binnings: Iterable[Binning],
        label: str | Column = LABEL,
        part: Column | None = None,
        bucketed: bool = False,
    ):
        self.binnings = list(dict.fromkeys(binnings))
        self._bucketed = bucketed
        require_features(rows, self.binnings)
        self._event_type = np.uint8 if isinstance(label, str) else np.float64
        self._positions = {
            binning: position for position, binning in enumerate(self.binnings)
        }
        self._width = max(
            (len(binning.buckets) for binning in self.binnings), default=1
        )
        self._slot_type = np.min_scalar_type(self._width)
        event = event_flag(label) if isinstance(label, str) else label
        self._blocks = self._pack(rows, event, lit(0) if part is None else part)

    def __enter__(self) -> "Design":
        self._blocks.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def totals(self, cohort: Cohort) -> tuple[int, int | float]:
        """Return the row count and event count of ``cohort``."""
        n, events = self._counts_of(cohort)[-1, :, 0]
        return int(n), events.item()

    def weights(
        self, cohort: Cohort, binnings: Iterable[Binning] | None = None
    ) -> list[Weights]:
        """Compute weights of evidence for ``binnings`` (all rules by default) using only the rows in ``cohort``."""
        counts = self._counts_of(cohort)

        def compute_woe(binning: Binning) -> Weights:
            n, events = counts[self._positions[binning], :, : len(binning.buckets)]
            return Weights.from_counts(binning, n.astype(np.int64), events)

        return [
            compute_woe(binning)
            for binning in (self.binnings if binnings is None else binnings)
        ]

    def encoder(
        self, lookups: Sequence[tuple[Binning, np.ndarray]]
    ) -> Callable[[Block], np.ndarray]:
        """Return a function that maps a block's slots to their lookup values, as a matrix with one row per lookup."""
        tables = [(self._positions[binning], values) for binning, values in lookups]

        def encode(block: Block) -> np.ndarray:
            matrix = np.empty((len(tables), len(block.events)))
            for row, (position, values) in zip(matrix, tables, strict=True):
                values.take(block.slots[position], out=row, mode="clip")
            return matrix

        return encode

    def sums(
        self, tasks: Sequence[tuple[Cohort, Callable[[Block], np.ndarray]]]
    ) -> list[np.ndarray]:
        """Sum each function's flattened output over its cohort's blocks, in one pass. Cohorts must be non-empty."""
        if not tasks:
            return []
        tasks_by_part = defaultdict(list)
        for task_id, (cohort, func) in enumerate(tasks):
            for part in cohort:
                tasks_by_part[part].append((task_id, func))
        totals = self._add_up(
            lambda block: (
                (task_id, func(block)) for task_id, func in tasks_by_part[block.part]
            )
        )
        return [totals[task_id] for task_id in range(len(tasks))]

    def map_blocks(
        self, func: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the blocks of each partition."""
        n_rules = len(self.binnings)
        slot_type = self._slot_type
        event_type = self._event_type

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
            for batch in batches:
                for part, events, slots in zip(*batch.columns, strict=True):
                    flags = np.frombuffer(events.as_buffer(), event_type)
                    matrix = np.frombuffer(slots.as_buffer(), slot_type).reshape(
                        n_rules, len(flags)
                    )
                    yield Block(part.as_py(), flags, matrix)

        return self._blocks.mapInArrow(lambda batches: func(unpack(batches)), schema)

    def _pack(self, rows: DataFrame, event: Column, part: Column) -> DataFrame:
        bucketed = self._bucketed
        slot_type = self._slot_type
        event_type = self._event_type
        exprs = [
            identifier(binning.feature) if bucketed else binning.value_sql
            for binning in self.binnings
        ]
        unique_exprs = list(dict.fromkeys(exprs))
        rules = [
            (unique_exprs.index(expr), binning)
            for expr, binning in zip(exprs, self.binnings, strict=True)
        ]

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slots = np.empty((len(rules), batch.num_rows), slot_type)
                for row, (column_index, binning) in zip(slots, rules, strict=True):
                    values = batch[column_index]
                    row[:] = (
                        np.searchsorted(binning.buckets, values)
                        if bucketed
                        else binning.slots(values)
                    )
                parts = batch["part"].to_numpy()
                events = batch["event"].to_numpy().astype(event_type)
                for part_id in np.unique(parts):
                    mask = parts == part_id
                    packed = {
                        "events": [events[mask].tobytes()],
                        "slots": [slots.compress(mask, axis=1).tobytes()],
                    }
                    yield pa.record_batch(
                        {"part": pa.array([part_id], pa.int32()), **packed}
                    )

        features = (
            F.expr(f"{expr} AS value_{column_index}")
            for column_index, expr in enumerate(unique_exprs)
        )
        projected = rows.select(
            *features, part.cast("int").alias("part"), event.alias("event")
        )
        return projected.filter("part IS NOT NULL").mapInArrow(
            pack, "part int, events binary, slots binary"
        )

    @cached_property
    def _counts(self) -> dict[int, np.ndarray]:
        """Per-part row counts at ``[rule, 0, slot]`` and event counts at ``[rule, 1, slot]``.

        An extra trailing rule holds the overall totals in a single slot.
        """
        width = self._width
        count_type = np.result_type(self._event_type, np.int64)

        def count_slots(block: Block) -> Iterator[tuple[int, np.ndarray]]:
            slots = (
                row.astype(np.intp)
                for row in [*block.slots, np.zeros(len(block.events))]
            )
            yield block.part, np.array(
                [
                    [
                        np.bincount(row, weights, width)
                        for weights in (None, block.events)
                    ]
                    for row in slots
                ]
            )

        return {
            part: total.reshape(-1, 2, width).astype(count_type)
            for part, total in self._add_up(count_slots).items()
        }

    def _counts_of(self, cohort: Cohort) -> np.ndarray:
        empty = np.zeros((len(self.binnings) + 1, 2, self._width), np.int64)
        return sum((self._counts.get(part, empty) for part in cohort), empty)

    @cached_property
    def _partitions(self) -> int:
        return self._blocks.select("part").rdd.getNumPartitions()

    def _add_up(
        self, mapper: Callable[[Block], Iterable[tuple[int, np.ndarray]]]
    ) -> dict[int, np.ndarray]:
        """Apply ``mapper`` to every block and sum the resulting arrays by key."""
        partial_sums = self.map_blocks(
            lambda blocks: _to_batches(
                term for block in blocks for term in mapper(block)
            ),
            _SUMS,
        )
        if self._partitions > MAX_COLLECTED_PARTITIONS:
            # Repartition by source partition ID so that a retried task sends its sums to the same reducer.
            n_reducers = min(math.isqrt(self._partitions), MAX_COLLECTED_PARTITIONS)
            shuffled = (
                partial_sums.withColumn("source", spark_partition_id())
                .repartition(n_reducers, "source")
                .drop("source")
            )
            partial_sums = shuffled.mapInArrow(
                lambda batches: _to_batches(_from_batches(batches)), _SUMS
            )
        return _sum_by_task(_from_batches(partial_sums.toArrow().to_batches()))


def _sum_by_task(terms: Iterable[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    totals = {}
    for task_id, values in terms:
        totals[task_id] = totals.get(task_id, 0.0) + values.ravel()
    return totals


def _to_batches(terms: Iterable[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    totals = _sum_by_task(terms)
    packed = pa.array([total.tobytes() for total in totals.values()], pa.binary())
    yield pa.record_batch({"task": pa.array(list(totals), pa.int32()), "total": packed})


def _from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for task_id, total in zip(*batch.columns, strict=True):
            yield task_id.as_py(), np.frombuffer(total.as_buffer())
