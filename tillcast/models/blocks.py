"""Training examples packed into blocks for the repeated passes of gradient boosting.

A block holds tens of thousands of binned examples from one `group`, i.e. one model. Each pass aggregates block by block
within each task and returns only the totals, whose size depends on the settings rather than the data volume.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.models.ensemble import to_column_major, columns_to_bins
from tillcast.models.examples import LABEL_COL, WEIGHT_COL, as_number, get_sample_weight
from tillcast.models.trees import Tree
from tillcast.models.workers import ready_for_many_passes
from tillcast.scratch import checkpoint

# A task holds all of its examples in memory only while sorting them, and they are packed at that point.
MAX_EXAMPLES_PER_TASK = 4_000_000
_BLOCK_SCHEMA = "task int, group long, bin_type string, bins binary, labels binary, weights binary, keys binary"
# Large enough to amortize NumPy call overhead, and small enough to fit in the CPU cache.
_EXAMPLES_PER_BLOCK = 65_000
_EXAMPLES_PER_SHUFFLE_BATCH = 250_000
# Trade-off: every pass reapplies the trees added since the last update, but an update rewrites all cached blocks.
_TREES_PER_UPDATE = 6
_UPDATES_PER_CHECKPOINT = 10
_MOST_TASKS_TO_COLLECT_FROM = 64
_MOST_SLOTS_IN_A_TABLE = 500_000


class Block(NamedTuple):
    """Binned examples with one row of `bins` per feature. Residuals are `targets` minus the `pending` trees' output.

    If `weights` is None, every example has weight 1. `keys` are content hashes used for deterministic sampling.
    """

    group: int
    bins: np.ndarray
    targets: np.ndarray
    weights: np.ndarray | None
    keys: np.ndarray | None
    pending: Sequence[Tree] = ()

    @classmethod
    def from_row(cls, group: int, bin_type: str, *buffers: bytes | None) -> Block:
        typed_buffers = zip(buffers, (bin_type, float, float, np.uint64), strict=True)
        bins, targets, weights, keys = (
            None if buf is None else np.frombuffer(buf, dtype)
            for buf, dtype in typed_buffers
        )
        return cls(group, bins.reshape(-1, len(targets)), targets, weights, keys)

    @classmethod
    def joined(cls, blocks: Sequence[Block]) -> Block:
        arrays = zip(
            *(
                (block.bins, block.targets, block.all_weights(), block.keys)
                for block in blocks
            ),
            strict=True,
        )
        return cls(
            blocks[0].group, *(np.concatenate(parts, axis=-1) for parts in arrays)
        )

    def as_row(self, task_id: int) -> pa.RecordBatch:
        arrays = (
            self.bins,
            self.targets,
            None if (self.all_weights() == 1).all() else self.weights,
            self.keys,
        )
        buffers = (
            pa.array([None if arr is None else arr.tobytes()], pa.binary())
            for arr in arrays
        )
        columns = [
            pa.array([task_id], pa.int32()),
            pa.array([self.group]),
            pa.array([self.bins.dtype.name]),
            *buffers,
        ]
        return pa.record_batch(
            columns, [column.split()[0] for column in _BLOCK_SCHEMA.split(",")]
        )

    def take(self, places: np.ndarray) -> Block:
        arrays = self.bins, self.targets, self.weights, self.keys
        return Block(
            self.group,
            *(None if arr is None else arr.take(places, axis=-1) for arr in arrays),
            self.pending,
        )

    def all_weights(self) -> np.ndarray:
        return (
            np.broadcast_to(1.0, len(self.targets))
            if self.weights is None
            else self.weights
        )

    def weighted(self, values: np.ndarray) -> np.ndarray:
        return values if self.weights is None else values * self.weights

    def residuals(self) -> np.ndarray:
        residuals = self.targets
        for tree in self.pending:
            predictions = tree.values_of(self.bins)
            residuals = np.subtract(residuals, predictions, out=predictions)
        return residuals

    def is_drawn(self, fraction: float, seed: int, sample_id: int) -> np.ndarray:
        """Return a mask that samples `fraction` of the examples by content hash, so task retries get the same sample."""
        if fraction in (0, 1):
            return np.full(len(self.targets), fraction == 1)
        multiplier, offset = np.random.default_rng([seed, sample_id]).integers(
            2**64, size=2, dtype=np.uint64
        )
        return self.keys * (multiplier | np.uint64(1)) + offset < np.uint64(
            fraction * 2.0**64
        )


class Totals(NamedTuple):
    """A sparse histogram of amounts and weights, indexed by slot."""

    slots: np.ndarray
    amounts: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, partials: Iterable[Totals]) -> Totals:
        """Merge partial totals in slot order, dropping zero-weight slots. A narrow slot range avoids the sort."""
        slots, amounts, weights = map(np.concatenate, zip(*partials, strict=True))
        if (
            len(slots)
            and (max_slot := slots.max()) - (min_slot := slots.min())
            < _MOST_SLOTS_IN_A_TABLE
        ):
            unique_slots, indices = np.arange(min_slot, max_slot + 1), slots - min_slot
        else:
            unique_slots, indices = np.unique(slots, return_inverse=True)
        amounts, weights = (
            np.bincount(indices, values) for values in (amounts, weights)
        )
        nonzero = np.flatnonzero(weights != 0)
        return cls(unique_slots[nonzero], amounts[nonzero], weights[nonzero])


class TotalsAccumulator:
    """A running sum of `Totals`.

    Once enough entries are buffered, a dense table is allocated. Later totals within its range are added in place.
    """

    def __init__(self) -> None:
        self._waiting: list[Totals] = []
        self._n_new = 0
        self._first, self._table = 0, np.zeros((0, 2))

    def add(self, totals: Totals) -> None:
        if (
            len(self._table)
            and self._first <= totals.slots.min()
            and totals.slots.max() < self._first + len(self._table)
        ):
            indices = totals.slots - self._first
            for sums, values in zip(
                self._table.T, (totals.amounts, totals.weights), strict=True
            ):
                np.add.at(sums, indices, values)
            return
        self._waiting.append(totals)
        self._n_new += len(totals.slots)
        if self._n_new > _MOST_SLOTS_IN_A_TABLE:
            merged = Totals.of(self._waiting)
            self._waiting, self._n_new = [merged], 0
            if len(merged.slots) and not len(self._table):
                self._first = (
                    merged.slots[0] + merged.slots[-1] - _MOST_SLOTS_IN_A_TABLE
                ) // 2
                self._table = np.zeros((_MOST_SLOTS_IN_A_TABLE, 2))

    def total(self) -> Totals:
        nonzero = np.flatnonzero(self._table[:, 1] != 0)
        return Totals.of(
            [*self._waiting, Totals(nonzero + self._first, *self._table[nonzero].T)]
        )


def _sum_by_group(partials: Iterable[tuple[int, tuple]]) -> list[tuple[int, tuple]]:
    """Sum `Totals` by group and return plain tuples, which are much cheaper to serialize than class instances."""
    accumulators = defaultdict(TotalsAccumulator)
    for group, totals in partials:
        if len(totals[0]):
            accumulators[group].add(Totals(*totals))
    return [(group, tuple(acc.total())) for group, acc in accumulators.items()]


def split_by_group(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    """Split rows by the `group` column into (group, rows) pairs."""
    groups, counts = np.unique(rows["group"].to_numpy(), return_counts=True)
    rows = rows.sort_by("group") if len(groups) > 1 else rows
    return zip(
        groups.tolist(), map(rows.slice, counts.cumsum() - counts, counts), strict=True
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Combine whole batches into tables of at least `n_rows` rows. The last table may be smaller."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer)


def _sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort a task's examples by content hash, so floating-point sums do not depend on arrival order."""
    fragments = defaultdict(list)
    for batch in batches:
        for task_id, *row in zip(*batch.columns, strict=True):
            fragment = Block.from_row(*(value.as_py() for value in row))
            fragments[task_id.as_py(), fragment.group].append(fragment)
    for task_id, group in sorted(fragments):
        merged = Block.joined(fragments.pop((task_id, group)))
        order = merged.keys.argsort()
        for start in range(0, len(order), _EXAMPLES_PER_BLOCK):
            yield merged.take(order[start : start + _EXAMPLES_PER_BLOCK]).as_row(
                task_id
            )


def _split_int64(column: Column) -> list[Column]:
    """Split a long into its upper and lower 32 bits, each exactly representable as a double."""
    return [
        F.shiftright(column, 32).cast("double"),
        column.bitwiseAND(2**32 - 1).cast("double"),
    ]


def _combine_int64(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    return upper.astype(np.int64) << 32 | lower.astype(np.int64)


def pack_blocks(
    examples_df: DataFrame,
    inputs: Sequence[str],
    group: Column,
    edges: Mapping[int, list],
    n_rows: Mapping[int, int],
    n_tasks: int,
    nested: bool = False,
) -> DataFrame:
    """Bin examples with their group's edges and pack them into even partitions, each with as few groups as possible.

    Packing happens map-side, so the shuffle moves a few large rows instead of one row per example.
    With `nested` groups, each example is read once and packed for its own group and every later group.
    Each value sent to Python adds overhead, so weights are sent only if present, and group IDs only if there are several.
    """
    feature_cols = [as_number(name) for name in inputs]
    label = F.col(LABEL_COL).cast("double")
    feature_names = [f"input_{i}" for i in range(len(inputs))]
    long_cols = ["key", "group"] if len(n_rows) > 1 else ["key"]
    double_cols = (
        [*feature_names, "label", "weight"]
        if WEIGHT_COL in examples_df.columns
        else [*feature_names, "label"]
    )
    # Hash in single precision so that rounding noise in a mean price does not change the sample.
    key = F.xxhash64(
        F.lit(0).cast("long") if nested else group,
        *(col.cast("float") for col in (*feature_cols, label)),
    )
    row_array = F.array(
        *(half for name in long_cols for half in _split_int64(F.col(name))),
        *double_cols,
    )
    weight = get_sample_weight(examples_df).cast("double")
    keyed_df = examples_df.select(group, key, weight, label, *feature_cols).toDF(
        "group", "key", "weight", "label", *feature_names
    )
    groups = sorted(n_rows)
    rows_per_task = sum(n_rows.values()) / n_tasks
    group_offsets = dict(
        zip(groups, accumulate(map(n_rows.get, groups), initial=0), strict=False)
    )

    def unpack_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_halves = 2 * len(long_cols)
        columns = np.ascontiguousarray(
            to_column_major(batch["numbers"], n_halves + len(double_cols))
        )
        long_arrays = map(_combine_int64, columns[:n_halves:2], columns[1:n_halves:2])
        return pa.record_batch(
            [*long_arrays, *columns[n_halves:]], long_cols + double_cols
        )

    def iter_groups(table: pa.Table) -> Iterable[tuple[int, pa.Table]]:
        if len(groups) == 1:
            return [(groups[0], table)]
        if not nested:
            return split_by_group(table)
        return (
            (group_id, table.filter(table["group"].to_numpy() <= group_id))
            for group_id in groups
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_id, table in chain.from_iterable(
            map(
                iter_groups,
                coalesce_batches(
                    map(unpack_columns, batches), _EXAMPLES_PER_SHUFFLE_BATCH
                ),
            )
        ):
            keys, labels, *columns = (
                table[name].to_numpy() for name in ("key", "label", *feature_names)
            )
            weights = table["weight"].to_numpy() if "weight" in double_cols else None
            block = Block(
                group_id,
                columns_to_bins(columns, edges[group_id]),
                labels,
                weights,
                keys.view(np.uint64),
            )
            ranks = group_offsets[group_id] + block.keys / 2.0**64 * n_rows[group_id]
            task_ids = np.minimum(ranks / rows_per_task, n_tasks - 1).astype(
                np.min_scalar_type(n_tasks)
            )
            indices_by_task = np.split(
                task_ids.argsort(kind="stable"), np.bincount(task_ids).cumsum()
            )
            yield from (
                block.take(indices).as_row(task_id)
                for task_id, indices in enumerate(indices_by_task)
                if len(indices)
            )

    partitioned_df = (
        keyed_df.select(row_array.alias("numbers"))
        .mapInArrow(pack_partition, _BLOCK_SCHEMA)
        .repartitionById(n_tasks, "task")
    )
    return checkpoint(
        partitioned_df.mapInArrow(_sort_blocks, _BLOCK_SCHEMA).drop("task")
    )


def _load_block_with_pending_trees(
    record: tuple, pending: Mapping[int, Sequence[Tree]]
) -> Block:
    block = Block(*record)
    return block._replace(pending=pending.get(block.group, ()))


class Residuals:
    """The training blocks and their current residuals during a single fit.

    Blocks are cached as an RDD of plain tuples, which stream to Python without conversion; a DataFrame would convert and
    copy each whole partition on every pass. Lost blocks are recomputed from the last checkpoint in the shared directory.
    """

    def __init__(
        self, blocks_df: DataFrame, n_tasks: int, uses_sampling: bool = True
    ) -> None:
        df = (
            blocks_df
            if uses_sampling
            else blocks_df.withColumn("keys", F.lit(None).cast("binary"))
        )
        self._blocks = df.rdd.map(lambda row: tuple(Block.from_row(*row))).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._n_tasks, self._n_updates = n_tasks, 0
        self._pending: dict[int, list[Tree]] = {}
        self._superseded: list[RDD] = []

    def subtract(self, trees: Mapping[int, Tree]) -> None:
        """Subtract each tree's predictions from its group's residuals."""
        pending = self._pending | {
            group: [*self._pending.get(group, ()), tree]
            for group, tree in trees.items()
        }
        if max(map(len, pending.values())) < _TREES_PER_UPDATE:
            self._pending = pending
            return

        def apply_pending_trees(record: tuple) -> tuple:
            ready_for_many_passes()
            block = _load_block_with_pending_trees(record, pending)
            return tuple(block._replace(targets=block.residuals(), pending=()))

        self._superseded.append(self._blocks)
        self._blocks, self._pending = (
            self._blocks.map(apply_pending_trees).persist(
                StorageLevel.MEMORY_AND_DISK_DESER
            ),
            {},
        )
        self._n_updates += 1
        if self._n_updates % _UPDATES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()

    def add_up(
        self, aggregators: Mapping[int, Callable[[Block], Totals]]
    ) -> dict[int, Totals]:
        """Apply each group's aggregator to its blocks and sum the results in one pass. Omit groups with no totals."""
        pending = self._pending

        def aggregate_partition(
            records: Iterable[tuple],
        ) -> Iterator[list[tuple[int, tuple]]]:
            ready_for_many_passes()
            blocks = (
                _load_block_with_pending_trees(record, pending) for record in records
            )
            yield _sum_by_group(
                (block.group, aggregators[block.group](block))
                for block in blocks
                if block.group in aggregators
            )

        partials_rdd = self._blocks.mapPartitions(aggregate_partition)
        if self._n_tasks > _MOST_TASKS_TO_COLLECT_FROM:
            totals = partials_rdd.treeReduce(
                lambda left, right: _sum_by_group(left + right)
            )
        else:
            totals = _sum_by_group(chain.from_iterable(partials_rdd.collect()))
        self._release_superseded()
        return {group: Totals(*arrays) for group, arrays in totals}

    def close(self) -> None:
        self._release_superseded()
        self._blocks.unpersist()

    def _release_superseded(self) -> None:
        while self._superseded:
            self._superseded.pop().unpersist()
