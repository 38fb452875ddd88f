"""A bounded memory of what was computed for words."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any


class WordMemo:
    """Values of words, each computed once as long as it is remembered.

    When ``limit`` words are reached, those that were met a second time stay, as
    long as they fill no more than half of it.  Frequent words are thus kept."""

    def __init__(self, compute: Callable[[list[str]], Sequence[Any]], limit: int = 600_000):
        self.compute, self.limit = compute, limit
        self.known: dict[str, Any] = {}
        self.met_again: set[str] = set()

    def values_of(self, words: set[str]) -> dict[str, Any]:
        """A mapping that holds all of ``words``."""
        if len(self.known) > self.limit:
            stay = self.met_again if len(self.met_again) <= self.limit // 2 else ()
            self.known = {word: self.known[word] for word in stay}
            self.met_again = set()
        new = list(words.difference(self.known))
        self.met_again |= words.difference(new)
        self.known.update(zip(new, self.compute(new)))
        return self.known
