"""A table of results per word that stays within a given size."""

from __future__ import annotations

from collections.abc import Callable
from sys import getsizeof

ENTRY_BYTES = 100
LONGEST_WORD = 1000


class WordCache(dict):
    """Computes the value of a missing word and keeps it.

    When the table has used ``max_bytes``, it becomes the older generation and
    a new one begins; words that are still in use are taken over from there, so
    frequent words are computed once. Words of more than ``LONGEST_WORD``
    characters are not kept. At most about twice ``max_bytes`` are in use.
    """

    def __init__(self, compute: Callable, max_bytes: int = 80_000_000):
        super().__init__()
        self.compute = compute
        self.max_bytes = max_bytes
        self.used = 0
        self.older: dict = {}

    def __missing__(self, word):
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
            if len(word) > LONGEST_WORD:
                return value
        self.used += getsizeof(word) + getsizeof(value) + ENTRY_BYTES
        if self.used > self.max_bytes:
            self.older = {}
            self.older = self.copy()
            self.clear()
            self.used = 0
        self[word] = value
        return value
