"""Runs of repeated words: stretches such as "ha ha ha ha ha ha" or a menu that is pasted over and over.

Squares, that is stretches whose two halves are equal, are caught while words are
appended.  Whenever 1, 2, 4, ... words are complete, they become a block with a
catcher of its own.  The left half of every square holds a block about a
quarter to half as long as the half itself, so that the catcher of a block only
waits for the block to come again at such distances: at any time two blocks of each
size do.  Each appended word advances the comparison of the latest words with these
blocks.  A square is caught once four blocks in a row have come again at the same
distance, and squares that overlap at one distance merge into a run.

All comparisons of a call of :meth:`SquareCatcher.append` are made at once, with
hashes of the latest 1, 2, 4, ... words at each place; what they catch is then
compared word by word.  The work is proportional to n log n for n words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIODS = 4  # a run repeats its first words so often, counting the first time
MIN_WORDS = 6
_OLDER, _LATER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many values two sequences share before they first differ."""
    length, done, step = min(len(left), len(right)), 0, 64
    while done < length:
        stop = min(done + step, length)
        differ = np.flatnonzero(left[done:stop] != right[done:stop])
        if len(differ):
            return done + int(differ[0])
        done, step = stop, 2 * step
    return length


class SquareCatcher:
    """Runs among words (as integers) that are appended one by one or many at a time."""

    def __init__(self) -> None:
        self._words = np.zeros(0, np.int64)
        self._suffixes: list[np.ndarray] = []  # for each size of block, hashes of so many latest words at each place
        self._found: list[tuple[int, int, int]] = []  # start, end, period

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, period) of every run so far, by start and then period; the period is the smallest."""
        return sorted((start, end - start, period) for start, end, period in self._found
                      if end - start >= max(MIN_WORDS, PERIODS * period))

    def append(self, words: np.ndarray) -> None:
        old = len(self._words)
        self._words = np.concatenate([self._words, words])
        self._found = [(start, end + _agreement(self._words[end:], self._words[end - period:]) if end == old else end, period)
                       for start, end, period in self._found]
        level, size = 0, 1
        while PERIODS * (2 * size - 1) <= len(self._words):
            latest = self._hashed(level)
            blocks = latest[size - 1::size]
            for older in (0, 1):  # the two blocks of this size that wait for each word
                first = (3 + older) * size - 2  # the first place where a block can come again
                skipped = max(0, (old - 3 * size - first) // size)
                first += skipped * size
                again = latest[first:] == np.repeat(blocks[skipped:], size)[:max(0, len(latest) - first)]
                if np.count_nonzero(again) < PERIODS:
                    continue
                caught = again[3 * size:] & again[2 * size:-size] & again[size:-2 * size] & again[:-3 * size]
                offsets = np.flatnonzero(caught)
                if len(offsets):
                    shortest = (2 + older) * size - 1
                    self._merge(first + 3 * size + offsets, shortest + offsets % size, size, shortest + size)
            level, size = level + 1, 2 * size

    def _hashed(self, level: int) -> np.ndarray:
        """Hashes of the latest ``2 ** level`` words at every place that has so many."""
        if level == len(self._suffixes):
            self._suffixes.append(np.zeros(0, np.uint64))
        known = self._suffixes[level]
        if not level:
            added = self._words[len(known):].astype(np.uint64) * _LATER
        else:
            half, size = self._suffixes[level - 1], 1 << level - 1
            start = len(known)
            added = half[start:] * _LATER
            before = half[max(0, start - size):len(half) - size]
            added[len(added) - len(before):] ^= before * _OLDER
        self._suffixes[level] = known = np.concatenate([known, added ^ added >> np.uint64(29)])
        return known

    def _merge(self, places: np.ndarray, periods: np.ndarray, size: int, limit: int) -> None:
        """Take in the squares that end at ``places``, whose periods are below ``limit``."""
        # A square inside a run of a shorter or equal period belongs to that run.
        found = sorted(run for run in self._found if run[2] < limit)
        if found:
            starts, reach = np.array([run[0] for run in found]), np.maximum.accumulate([run[1] for run in found])
            before = np.searchsorted(starts, places + 1 - PERIODS * size - periods, "right") - 1
            new = (before < 0) | (reach[before] <= places)
            places, periods = places[new], periods[new]
        order = np.lexsort((places, periods))
        places, periods = places[order], periods[order]
        i = 0
        while i < len(places):
            place, period = int(places[i]) + 1, int(periods[i])
            end = place + _agreement(self._words[place:], self._words[place - period:])
            start = place - period - _agreement(self._words[period:place][::-1], self._words[:place - period][::-1])
            if end - start >= 2 * period:
                self._found.append((start, end, period))
            same = np.searchsorted(periods, period, "right")
            i += max(1, int(np.searchsorted(places[i:same], end)))


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs in a list of words."""
    if len(words) < MIN_WORDS:
        return []
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    catcher = SquareCatcher()
    catcher.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    return catcher.runs()


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``runs`` and ``collapsed``, the words left when each run keeps its first period only, for every row of ``docs``.

    Words lie between white space of ASCII and are numbered from 0.  A run is a
    longest stretch that repeats its first ``period`` words at least four times
    in all and has six words or more.  ``runs`` lists (start, length, period); the words
    left are joined by one space.  A null, empty or blank text has no runs and
    no words.  Repeated rows give a row each, an empty table none; other columns don't take part.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                words = (text or b"").split()
                found = find_runs(words)
                if found:
                    kept = np.ones(len(words), bool)
                    for start, length, period in found:
                        kept[start + period:start + length] = False
                    words = compress(words, kept.tolist())
                runs.append([{"start": start, "length": length, "period": period} for start, length, period in found])
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(collapse, schema).withColumnRenamed("id", id_col)
