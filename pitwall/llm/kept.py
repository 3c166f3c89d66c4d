"""What a Python worker keeps from one task to the next.

Spark reuses its workers, so a vocabulary with its word cache need not be built for every task. A later
step has caches of its own, though, and an executor's memory must hold only one step's at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_KEPT: dict[Hashable, Any] = {}


def keep(key: Hashable, make: Callable[[], Any]) -> Any:
    """``make()``, or what it gave this worker before under ``key``; anything else kept is given up."""
    if key not in _KEPT:
        release()
        _KEPT[key] = make()
    return _KEPT[key]


def release() -> None:
    """Give up what earlier steps kept; tasks with large caches of their own call this first."""
    _KEPT.clear()
    pa.default_memory_pool().release_unused()
