"""Words of a text, and blocks of texts that keep a task's memory bounded."""

from __future__ import annotations

import ctypes
import gc
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

BLOCK_BYTES = 4_000_000
LONGEST_KEPT = 100
ENTRY_BYTES = 170  # what Python needs for an entry besides its word and ids


def words(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space (space, tab to carriage return)."""
    return text.split()


def numbering() -> defaultdict:
    """A dictionary that gives each new key the next integer, so equal words get equal numbers."""
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of an Arrow column, about ``limit`` characters at a time.

    Yields the position of the first text and the texts; null counts as empty.
    A text longer than the limit is a block of its own and stays whole.
    """
    start, held, size = 0, [], 0
    for i in range(len(column)):
        text = column[i].as_py() or ""
        if held and size + len(text) > limit:
            yield start, held
            start, held, size = i, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield start, held


class WordIds:
    """Token ids by word, kept from block to block so that each distinct word is encoded once.

    ``encode_new`` takes a set of words and gives the ids of each as
    little-endian 32-bit integers.  Memory is bounded, which changes no result: words longer than
    ``LONGEST_KEPT`` are forgotten at once, and beyond ``most_bytes`` everything is.
    """

    def __init__(self, encode_new: Callable[[set], dict], most_bytes: int):
        self.encode_new, self.most_bytes = encode_new, most_bytes
        self.known: dict = {}
        self.held = 0

    def join(self, texts: list[list]) -> list[bytes]:
        """Ids of each text, given as its words."""
        if self.held > self.most_bytes:
            self.known, self.held = {}, 0
        found = [list(map(self.known.get, text)) for text in texts]
        joined, new, waiting = [], set(), []
        for i, ids in enumerate(found):
            try:
                joined.append(b"".join(ids))
            except TypeError:  # a word without ids yet
                joined.append(b"")
                waiting.append(i)
                new.update(w for w, x in zip(texts[i], ids, strict=True) if x is None)
        if new:
            self.known.update(self.encode_new(new))
        for i in waiting:
            joined[i] = b"".join(map(self.known.__getitem__, texts[i]))
        for word in new:
            if len(word) > LONGEST_KEPT:
                del self.known[word]
            else:
                self.held += len(word) + len(self.known[word]) + ENTRY_BYTES
        return joined


def releasing(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """The same generator, after whose end the worker, which lives on, keeps no unused memory."""
    @wraps(task)
    def run(*args, **kwargs) -> Iterator:
        try:
            yield from task(*args, **kwargs)
        finally:
            release_memory()
    return run


def release_memory() -> None:
    """Gives memory that is no longer used back to the system, where the C library can."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
