"""Python worker tuning for the hundreds of short tasks run during model fitting."""

import gc
from functools import cache

import numpy as np

_WORKING_BYTES = 24 * 2**20


@cache
def ready_for_many_passes() -> None:
    """Reduce per-iteration memory allocation and garbage collection overhead. Runs once per worker.

    Allocating and freeing one larger array stops the allocator from returning working arrays to the OS and
    reallocating them for every block. Freezing the GC stops it from traversing all imported modules after each task.
    """
    np.empty(_WORKING_BYTES, np.uint8)
    gc.collect()
    gc.freeze()
