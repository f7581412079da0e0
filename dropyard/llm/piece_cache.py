"""Token ids of text pieces that a tokenizer encodes on their own.

Words repeat, so most of a text's ids come from a dictionary; only pieces not
seen lately reach the tokenizer, many at once, which lets it use its threads.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import filterfalse

from pyspark import TaskContext


def use_task_threads() -> None:
    """Give the tokenizers library as many threads as Spark gives the task cores."""
    task = TaskContext.get()
    if task is not None:
        os.environ.setdefault("RAYON_NUM_THREADS", str(task.cpus()))


class PieceCache(dict):
    """Maps a piece to its ids as unsigned 32-bit numbers in the machine's byte order, little-endian on all Spark hosts."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int] | bytes]], limit: int = 200_000):
        super().__init__()
        self._encode, self._limit = encode, limit
        self._older: dict[str, bytes] = {}

    def learn(self, pieces: Collection[str]) -> None:
        """Make every piece (each given once) known; beyond the limit, pieces not used lately are forgotten."""
        if len(self) > self._limit:
            self._older = dict(self)
            self.clear()
        self[""] = b""
        missing = [*filterfalse(self.__contains__, pieces)]
        asked = [*filterfalse(self._older.__contains__, missing)]
        if len(asked) < len(missing):
            self.update((piece, self._older[piece]) for piece in filter(self._older.__contains__, missing))
        for piece, ids in zip(asked, self._encode(asked) if asked else ()):
            self[piece] = ids if isinstance(ids, bytes) else array("I", ids).tobytes()

    def encode(self, texts: Iterable[str | None], split: Callable[[str], list[str]]) -> Iterator[bytes]:
        """Ids of each text (null: none), from the pieces into which ``split`` cuts it."""
        waiting: list[list[str]] = []
        held = 0
        for text in texts:
            waiting.append(split(text) if text else [])
            held += len(waiting[-1])
            if held >= 200_000:
                yield from self._flush(waiting)
                waiting, held = [], 0
        yield from self._flush(waiting)

    def _flush(self, waiting: list[list[str]]) -> Iterator[bytes]:
        self.learn(set().union(*waiting))
        for pieces in waiting:
            yield b"".join(map(self.__getitem__, pieces))
