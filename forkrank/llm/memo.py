"""A bounded per-process memory of results for keys that repeat, such as words."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa


class Memo(dict):
    """``memo[key]`` computes ``compute(key)`` once and remembers it.

    Keys longer than ``max_key`` are computed anew each time.  When the memory
    holds ``max_entries``, it becomes the older half and a new one begins; keys
    that are asked for again move over, the rest is forgotten at the next turn.
    """

    def __init__(self, compute: Callable[[str], object], max_entries: int = 60_000, max_key: int = 48):
        super().__init__()
        self._compute, self._max_entries, self._max_key = compute, max_entries, max_key
        self._older: dict = {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        if len(key) <= self._max_key:
            if len(self) >= self._max_entries:
                self._older = dict(self)
                self.clear()
            self[key] = value
        return value


_resident: list = [None, None]


def resident(key, build: Callable):
    """``build(key)``, kept until this process is asked for another model, so
    that workers that serve one job after another hold one model at a time."""
    if _resident[0] != key:
        _resident[:] = None, None  # frees the last one before the next is built
        pa.default_memory_pool().release_unused()
        _resident[:] = key, build(key)
    return _resident[1]
