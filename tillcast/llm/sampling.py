"""Size-bounded stratified sampling of classifier training data."""

from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.frames import stage

# Hash sampling returns a variable number of rows, so target twice the requested count plus this margin.
_OVERSAMPLE_ROWS = 32


class SampleBounds(NamedTuple):
    """Sample limits: at most `n_strata` strata, each sampled until it reaches `n_rows` texts or `n_bytes` bytes."""

    n_strata: int
    n_rows: int
    n_bytes: int


def sampling_columns() -> list[Column]:
    """Return the `draw` (text hash) and `n_bytes` columns, used to sample rows without shuffling their text."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return [F.xxhash64("text").alias("draw"), n_bytes.alias("n_bytes")]


def bounded_sample(
    docs: DataFrame, candidates: DataFrame, stratum: Column, bounds: SampleBounds
) -> pa.Table:
    """Sample distinct (`label`, `text`) pairs, in a pseudo-random order determined only by the texts.

    `candidates` holds a `label` and the `sampling_columns` for each eligible row of `docs`. Each stratum is
    downsampled on the executors according to its size, so only the sample is collected to the driver. Texts that
    individually exceed the byte limit are selected last.
    """
    spark = docs.sparkSession
    eligible = stage(
        candidates.select(
            stratum.alias("stratum"), "label", "draw", "n_bytes"
        ).distinct()
    )
    stratum_counts = (
        eligible.groupBy("stratum").count().limit(bounds.n_strata + 1).toArrow()
    )
    if len(stratum_counts) > bounds.n_strata:
        raise ValueError(
            f"the training rows fall into more than {bounds.n_strata} classes"
        )
    with_counts = eligible.join(
        F.broadcast(spark.createDataFrame(stratum_counts)), "stratum"
    )
    sample = (
        with_counts.where(
            F.pmod("draw", "count") < 2 * bounds.n_rows + _OVERSAMPLE_ROWS
        )
        .toArrow()
        .to_pandas()
    )

    sample = sample.assign(too_long=sample.n_bytes > bounds.n_bytes).sort_values(
        ["too_long", "draw", "label"]
    )
    stratum_bytes = sample.groupby("stratum").n_bytes
    sample = sample[
        (stratum_bytes.cumcount() < bounds.n_rows)
        & (stratum_bytes.cumsum() - sample.n_bytes < bounds.n_bytes)
    ]
    hashes = pa.array(sample.draw)
    sampled_keys = F.broadcast(spark.createDataFrame(pa.table({"draw": hashes})))
    texts = (
        docs.select("text", *sampling_columns())
        .join(sampled_keys, "draw", "left_semi")
        .distinct()
        .toArrow()
    )
    return pa.table(
        {
            "label": pa.array(sample.label),
            "text": texts["text"].take(pc.index_in(hashes, texts["draw"])),
        }
    )
