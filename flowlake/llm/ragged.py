"""Rows of unequal length held as one value array plus offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import batched, chain

import numpy as np


def take(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the picked rows; returns their values and the new offsets."""
    starts = offsets[picks]
    lengths = offsets[picks + 1] - starts
    ends = np.zeros(len(picks) + 1, np.int64)
    np.cumsum(lengths, out=ends[1:])
    at = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)
    return values[at], ends


class WordIds(dict):
    """Remembers the token ids of every word seen, as row numbers of one ragged array.

    Looking a new word up gives it the next row number. ``encode`` turns a list
    of new words into their ids and ends, many at once, when their rows are
    needed. A memory that has grown beyond ``limit`` words is emptied before the
    next ``step`` texts, so a worker's memory stays bounded.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 500_000, step: int = 200):
        super().__init__()
        self.encode, self.limit, self.step = encode, limit, step
        self.forget()

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.new.append(word)
        return row

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def rows(self, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words with these row numbers, and where each word's ids end."""
        if self.new:
            ids, ends = self.encode(self.new)
            self.ends = np.concatenate([self.ends, ends[1:] + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids])
            self.new = []
        return take(self.ids, self.ends, picks)

    def encode_all(self, texts: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each given as its list of words, and where each text's ids end."""
        ids, sizes = [np.zeros(0, np.int32)], [0]
        for some in batched(texts, self.step):  # words as strings take many times the memory of their text
            if len(self) > self.limit:
                self.forget()
            cuts = np.cumsum([0, *map(len, some)])
            picks = np.fromiter(map(self.__getitem__, chain.from_iterable(some)), np.int64, int(cuts[-1]))
            values, ends = self.rows(picks)
            ids.append(values)
            sizes += np.diff(ends[cuts]).tolist()
        return np.concatenate(ids), np.cumsum(sizes)
