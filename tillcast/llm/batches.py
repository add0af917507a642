"""Helpers for processing Spark's Arrow batches with NumPy in blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import bounded_slices, lengths_to_offsets, run_offsets
from tillcast.llm.frames import shuffle_partitions, with_struct_fields

# Intermediate arrays are many times larger than the input text. This block size keeps them in the CPU cache.
BLOCK_BYTES = 1 << 20


def text_slices(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices with at most `max_bytes` of text each. An oversized text gets its own slice."""
    return bounded_slices(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), max_bytes
    )


def text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks based on the byte size of their `text` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def numbers(rows: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    """Convert a column to a NumPy array. The column must not contain nulls."""
    return rows[column].to_numpy(zero_copy_only=False)


def annotate_texts(
    docs_df: DataFrame,
    annotate: Callable[[pa.Array], pa.StructArray],
    fields: str,
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `annotate` to each block of texts and add the resulting `fields` as columns.

    Only the `text` column is sent to Python, with invalid UTF-8 converted to the Unicode replacement character.
    """

    @F.arrow_udf(f"struct<{fields}>")
    def annotate_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [annotate(texts[row_slice]) for row_slice in text_slices(texts, max_bytes)]
        )

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return with_struct_fields(
        docs_df, annotate_udf.asNondeterministic()(F.make_valid_utf8("text"))
    )


def map_groups(
    rows: DataFrame,
    key: str,
    process: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Group rows by an integer key and apply `process` to each group. The caller must keep the groups small.

    Unlike `applyInArrow`, this transfers many groups per Arrow batch, which matters when most have only a few rows.
    Consecutive keys go to consecutive partitions, which balances a large job better than hash partitioning.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        group_batches: list[pa.RecordBatch] = []
        current_key = None
        for batch in batches:
            keys, results = numbers(batch, key), []
            offsets = run_offsets(keys)
            for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                if group_batches and keys[start] != current_key:
                    results.extend(process(pa.concat_batches(group_batches)))
                    group_batches = []
                group_batches.append(batch[start:end])
                current_key = keys[start]
            if results:
                yield pa.concat_batches(results)
        if group_batches:
            yield from process(pa.concat_batches(group_batches))

    n_partitions = shuffle_partitions(rows)
    partitioned_df = rows.repartitionById(
        n_partitions, F.pmod(key, F.lit(n_partitions)).cast("int")
    )
    return partitioned_df.sortWithinPartitions(key).mapInArrow(
        process_partition, schema
    )
