"""Helpers for the few steps that run NumPy or Arrow code on executors."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

import chartlake


def ship_kernels() -> None:
    """Pickle this package by value so executors can run its kernels without installing it."""
    cloudpickle.register_pickle_by_value(chartlake)


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system.

    Spark reuses idle Python workers, which would otherwise stay at their peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_memory_release(
    kernel: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a `mapInArrow` kernel to call `release_memory` per output batch and on completion."""

    def wrapper(batches: Iterator) -> Iterator:
        for batch in kernel(batches):
            release_memory()
            yield batch
            del batch
        release_memory()

    return wrapper


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine `batches` into tables of about `target_rows` rows.

    The target should be large enough to aggregate efficiently and small enough to fit in memory.
    """
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)
