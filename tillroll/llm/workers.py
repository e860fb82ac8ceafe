"""Memory of Python workers, which Spark keeps for later tasks and which stand beside its own memory."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

Work = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _give_back() -> None:
    """Return freed memory to the system: Arrow's, and that of the C library where it can."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)(0)


def returning_memory(work: Work) -> Work:
    """``work`` for ``mapInArrow``, which returns the memory of its batches once they are done.

    Otherwise a worker holds the most that any of its tasks needed, also while
    it waits and Spark sorts or shuffles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in work(batches):
            schema = batch.schema
            yield batch
            del batch
            pa.default_memory_pool().release_unused()
        if schema is not None:
            # Whoever writes the batches holds the last one, and the input it may refer to, until another comes.
            yield pa.RecordBatch.from_pylist([], schema=schema)
        _give_back()

    return run


cloudpickle.register_pickle_by_value(sys.modules[__name__])
