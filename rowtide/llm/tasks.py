"""Helpers for running numpy on Arrow batches in Spark tasks and staging intermediate results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from rowtide.sinks.scratch import staged

Stage = Callable[[DataFrame], DataFrame]

_EAGER_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# By default, the Arrow and numpy allocators retain memory long after a worker frees it.
_WORKER_ENVIRONMENT = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "NUMPY_MADVISE_HUGEPAGE": "0",
}


def prepare_workers(spark: SparkSession) -> None:
    """Reduce Python worker memory usage and add this package to the workers' `PYTHONPATH`.

    User settings take precedence. Workers import the package from the driver's path, which works
    for a single-machine checkout or a shared mount. Use `--py-files` on other clusters.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")
    environment = spark.sparkContext.environment
    environment.update(_WORKER_ENVIRONMENT | environment)
    python_paths = [
        entry for entry in environment.get("PYTHONPATH", "").split(os.pathsep) if entry
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that stages a DataFrame in shared storage and reads it back.

    Losing an executor then recomputes at most one step. A step's shuffle files are released as
    soon as its table is written, and the staged tables are deleted when the context exits.
    """
    with ExitStack() as stack:
        previous_setting = spark.conf.get(_EAGER_SHUFFLE_CLEANUP)
        spark.conf.set(_EAGER_SHUFFLE_CLEANUP, "true")
        stack.callback(spark.conf.set, _EAGER_SHUFFLE_CLEANUP, previous_setting)
        yield lambda df: stack.enter_context(staged(df))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to `limit`. A larger item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        max_end = ends[start] - sizes[start] + limit
        stop = max(start + 1, int(np.searchsorted(ends, max_end, side="right")))
        yield slice(start, stop)
        start = stop


def chunk_texts(
    column: pa.Array, limit: int = 2**20
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield `(row slice, UTF-8 texts)` chunks of about `limit` bytes, without splitting a text.

    Intermediate arrays are many times larger than their input text, so the chunk size bounds task
    memory. Nulls are treated as empty texts.
    """
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    for rows in chunk_by_size(sizes + 1, limit):
        yield rows, [
            text or b"" for text in column[rows].cast(pa.large_binary()).to_pylist()
        ]
