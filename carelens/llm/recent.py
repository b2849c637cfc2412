"""Results by word, kept while the word is in use."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any


class Recent:
    """Remembers results of a pure function of words, computing those of new words in one call.

    When more than ``limit`` results have gathered, they become the older half, from which only
    words that occur again are taken over.  So frequent words stay and memory is bounded.
    Words of more than ``longest`` characters are forgotten after each use.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[Any]], limit: int, longest: int = 64):
        self.compute, self.limit, self.longest = compute, limit, longest
        self.young: dict[str, Any] = {}
        self.older: dict[str, Any] = {}
        self.long: list[str] = []

    def results(self, texts: list[list[str]]) -> dict[str, Any]:
        """Results of all words of ``texts``, valid until the next call."""
        for word in self.long:
            del self.young[word]
        if len(self.young) > self.limit:
            self.young, self.older = {}, self.young
        young, older = self.young, self.older
        missing = set().union(*texts).difference(young)
        new = []
        for word in missing:
            if word in older:
                young[word] = older[word]
            else:
                new.append(word)
        if new:
            young.update(zip(new, self.compute(new), strict=True))
        self.long = [word for word in new if len(word) > self.longest]
        return young
