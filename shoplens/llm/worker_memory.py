"""What Python workers keep in memory between tasks.

Spark gives a worker one task after the other, also of different jobs. What each kind of work
keeps at hand would add up in a long session, so a worker keeps one table at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps

import pyarrow as pa

_KEPT: list[Callable] = []


def free_unused() -> None:
    """Give memory that the worker no longer uses back to the system."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def drop_kept() -> None:
    """Drop the table that the worker keeps, for work that needs none."""
    for function in _KEPT:
        function.cache_clear()
    free_unused()


def kept_alone(make: Callable) -> Callable:
    """Keep the latest result of `make` from task to task, until a worker needs another or that of another such function."""

    @lru_cache(maxsize=1)
    @wraps(make)
    def made(*args):
        drop_kept()
        return make(*args)

    _KEPT.append(made)
    return made
