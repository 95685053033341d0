"""Results that Python workers remember between tasks, bounded together.

Workers live on from stage to stage, so what one operator remembered would
otherwise stay in memory while the next ones fill theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from sys import getsizeof
from typing import Any
from weakref import WeakSet

#: Bytes that all memories of a process hold together, about.
BYTES_KEPT = 100_000_000
#: What an entry takes beside its key and value.
ENTRY_BYTES = 100
#: Longer keys hardly recur.
LONGEST_KEY = 100


class Remembered(dict):
    """The results of ``make`` by its argument, computed on first use.

    When all memories together grow beyond ``BYTES_KEPT``, all start afresh.
    """

    _all: WeakSet[Remembered] = WeakSet()
    _bytes = 0

    __hash__ = object.__hash__

    def __init__(self, make: Callable[[Any], Any]):
        super().__init__()
        self.make = make
        Remembered._all.add(self)

    def __missing__(self, key: Hashable) -> Any:
        value = self.make(key)
        if len(key) < LONGEST_KEY:
            Remembered._bytes += getsizeof(key) + getsizeof(value) + ENTRY_BYTES
            if Remembered._bytes > BYTES_KEPT:
                for memory in Remembered._all:
                    memory.clear()
                Remembered._bytes = 0
            self[key] = value
        return value
