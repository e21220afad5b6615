"""What Python workers keep from task to task, and what they give back.

A worker outlives its tasks, and its next one may belong to another operator. Memory that it
only holds in reserve, or for an operator that has ended, is missing elsewhere on the machine.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa

_CACHES: list[Callable] = []


def kept_by_worker(make: Callable) -> Callable:
    """``make`` for tasks: its last result is kept until the worker runs another kind of task."""
    cached = lru_cache(maxsize=1)(make)
    _CACHES.append(cached)
    return cached


@lru_cache(maxsize=1)
def use_one_core() -> None:
    """Keep matrix products and tokenizers to the one core that a task has, if numpy's library can be told so.

    More threads would take the cores of other tasks, and mostly wait for each other. Each would
    also hold memory of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    for path in Path(np.__file__).parent.parent.glob("numpy.libs/*openblas*"):
        library = ctypes.CDLL(str(path))
        for name in ("scipy_openblas_set_num_threads64_", "scipy_openblas_set_num_threads", "openblas_set_num_threads"):
            if hasattr(library, name):
                getattr(library, name)(1)


def give_back() -> None:
    """Return free memory to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def task(
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], uses: Callable | None = None
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` for ``mapInArrow``, with free memory given back when a task ends.

    Of what earlier tasks kept, only the results of ``uses`` stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_one_core()
        for cached in _CACHES:
            if cached is not uses:
                cached.cache_clear()
        yield from work(batches)
        give_back()

    return run


def group_task(work: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """``work`` for ``applyInArrow``, with free memory given back after each group."""

    def run(rows: pa.Table) -> pa.Table:
        done = work(rows)
        del rows
        give_back()
        return done

    return run
