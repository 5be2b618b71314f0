"""Objects that a worker process keeps between tasks, such as loaded models.

Workers import this module by name, so it lives as long as the process.  State in a module that is shipped
with each task would be new every time.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

_KEPT: dict[Hashable, object] = {}


def kept(key: Hashable, make: Callable[[], object]) -> object:
    """The object under ``key``; ``make`` is called once per worker process."""
    if key not in _KEPT:
        _KEPT[key] = make()
    return _KEPT[key]
