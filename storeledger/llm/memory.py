"""What a Python worker keeps between batches and tasks, bounded in bytes.

Workers are used again by later stages and by other operators.  A worker
keeps one resource at a time: the first task of another operator lets go of
what the last one had loaded and remembered.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

#: Bytes of an entry besides its characters and values: object headers, and the dict's slot with its spare ones.
ENTRY = 180

_held: dict[Hashable, Any] = {}


def held(name: Hashable, make: Callable[[], Any]) -> Any:
    """The resource ``name``, made once and kept until another one is asked for."""
    if name not in _held:
        _held.clear()
        _held[name] = make()
    return _held[name]


class Memory(dict):
    """A dict that takes new entries while they fit in about ``limit`` bytes."""

    def __init__(self, limit: int):
        super().__init__()
        self.room = limit

    def keep(self, key: str, value: Any, size: int) -> None:
        """Remember ``value``, which takes ``size`` bytes, if there is room."""
        size += ENTRY + len(key) if key.isascii() else ENTRY + 2 * len(key)
        if size <= self.room:
            self.room -= size
            self[key] = value
