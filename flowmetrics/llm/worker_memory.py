"""Memory of Python worker processes, which live on from task to task.

What a task has freed stays with its process, in reserve for the next one. On an executor with many idle
workers these reserves add up, while later stages need the memory.
"""

from __future__ import annotations

import ctypes
from functools import wraps

import pyarrow as pa


def free_reserves() -> None:
    """Hand memory that this process no longer uses back to the system."""
    pa.default_memory_pool().release_unused()
    try:
        trim = ctypes.CDLL(None).malloc_trim
    except (AttributeError, OSError, TypeError):  # only the GNU C library has it
        return
    trim(0)


def returns_memory(run):
    """``run``, a generator over the batches of a task, followed by :func:`free_reserves`."""

    @wraps(run)
    def whole(batches):
        yield from run(batches)
        free_reserves()  # all that ``run`` held is free by now

    return whole
