"""Wrappers that release Python worker memory at the end of each task.

Workers are reused across tasks, and their allocators retain freed memory. Without these wrappers,
every idle worker on an executor would hold on to the peak memory of its largest batch.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_memory_release(
    func: Callable[[Iterator], Iterable],
) -> Callable[[Iterator], Iterator]:
    """Wrap a function over a task's batches to call ``release_memory`` after the last batch."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(batches)
        release_memory()

    return process_batches


def batch_udf(return_type: str) -> Callable[[Callable], Callable[[Column], Column]]:
    """Turn a function from one Arrow array to another into a UDF that uses ``with_memory_release``."""

    def decorate(func: Callable[[pa.Array], pa.Array]) -> Callable[[Column], Column]:
        wrapper = with_memory_release(lambda arrays: map(func, arrays))
        wrapper.__name__ = func.__name__
        return arrow_udf(wrapper, return_type)

    return decorate
