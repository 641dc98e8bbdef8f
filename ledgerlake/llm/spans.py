"""Ordered stretches of text, walked side by side."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class Taken:
    """Stretches (start, end) in any order, asked about from left to right in one walk over them."""

    def __init__(self, stretches: Iterable[tuple[int, int]]) -> None:
        self._ahead: Iterator[tuple[int, int]] = iter(sorted(stretches))
        self._next = next(self._ahead, None)
        self._reach = 0

    def overlaps(self, start: int, end: int) -> bool:
        """Whether one of them overlaps this stretch; ``end`` must not fall from call to call."""
        while self._next and self._next[0] < end:
            self._reach = max(self._reach, self._next[1])
            self._next = next(self._ahead, None)
        return self._reach > start
