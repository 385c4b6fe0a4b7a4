"""Removal of passages that occur more than once in a corpus, byte for byte.

A suffix array would hold every position of the corpus.  Here suffixes start only
at anchors: the run of 100 bytes with the smallest hash inside each stretch of
200.  Equal stretches have equal anchors, wherever they are.  The suffixes at
anchors are range-partitioned at sampled splitters by the hash of their leading
bytes, sorted, and compared with their neighbours:

* an anchor that occurs once rules out all stretches around it;
* anchors whose whole surroundings are equal are repeated as a whole;
* the rest, near the ends of repeated passages and at the boundaries of
  partitions, are compared stretch by stretch with all others of their anchor.

An anchor with very many different surroundings is dealt to several tasks; what
they can't settle alone is compared between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterwatch.llm.storage import stored

SPAN = 200
ANCHOR = 100
CROWD = 100  # surroundings of an anchor that are compared in one place
_BLOCK = 1 << 20
_SHARES = 128
_BASE = 0x9E3779B97F4A7C15


@lru_cache(4)
def _powers(length: int, inverse: bool) -> np.ndarray:
    powers = np.full(length, pow(_BASE, -1, 1 << 64) if inverse else _BASE, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


@lru_cache(1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)


class Hashes:
    """Hashes of any stretches of ``data``, from prefix sums modulo 2^64."""

    def __init__(self, data: np.ndarray) -> None:
        size = 2 * _BLOCK if len(data) < 2 * _BLOCK else len(data) + 1
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * _powers(size, False)[:len(data)], out=self._sums[1:])
        self._inverse = _powers(size, True)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def all(self, length: int) -> np.ndarray:
        n = len(self._sums) - length
        return _mixed((self._sums[length:] - self._sums[:n]) * self._inverse[:n])


def _mixed(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def _blocks(texts: list[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
    """(row, start, bytes) of all texts, about a megabyte at a time; parts of a text overlap by a stretch less one."""
    block, size = [], 0
    for row, text in enumerate(texts):
        for start in range(0, len(text) - SPAN + 1, _BLOCK):
            part = text[start:start + _BLOCK + SPAN - 1]
            if block and size + len(part) > _BLOCK:
                yield block
                block, size = [], 0
            block.append((row, start, part))
            size += len(part)
    if block:
        yield block


def find_anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of stretches with the same anchor: row, first and last start, hash of the anchor and of all bytes of the run."""
    found = []
    for block in _blocks(texts):
        data = np.frombuffer(b"".join(part for _, _, part in block), np.uint8)
        lengths = np.array([len(part) for _, _, part in block])
        owner = np.repeat(np.arange(len(block)), lengths)
        hashes = Hashes(data)
        # The smallest hash in reach and its place, the first one of equals, for a reach that doubles.
        least, width, reach = hashes.all(ANCHOR), SPAN - ANCHOR + 1, 1
        at = np.arange(len(least), dtype=np.int32)
        while reach < width:
            step = min(reach, width - reach)
            later = least[step:] < least[:-step]
            least, at = np.where(later, least[step:], least[:-step]), np.where(later, at[step:], at[:-step])
            reach += step
        starts = np.flatnonzero(owner[:len(least)] == owner[SPAN - 1:])
        least, at = least[starts], at[starts]
        new = np.concatenate([[True], at[1:] != at[:-1]])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(starts)) - 1
        start, end, part = starts[first], starts[last], owner[starts[first]]
        shift = np.array([start for _, start, _ in block]) - (np.cumsum(lengths) - lengths)
        found.append((np.array([row for row, _, _ in block])[part], start + shift[part], end + shift[part],
                      least[first], hashes.of(start, end + SPAN)))
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else tuple(np.zeros(0, np.int64) for _ in range(5))


def _repeated_runs(sorted_anchors: pa.Table) -> pa.RecordBatch:
    """From a partition's runs, sorted by anchor and surroundings: those that are repeated, or to be compared closely."""
    anchor, around = sorted_anchors["anchor"].to_numpy(), sorted_anchors["around"].to_numpy()
    n = len(anchor)
    new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    new_around = new_anchor | np.concatenate([[True], around[1:] != around[:-1]])
    anchor_of, around_of = np.cumsum(new_anchor) - 1, np.cumsum(new_around) - 1
    kinds = np.bincount(anchor_of, new_around)[anchor_of]  # different surroundings of the anchor
    whole = np.bincount(around_of)[around_of] > 1
    at_edge = (anchor_of == 0) | (anchor_of == anchor_of[-1])  # may go on in the next partition
    closely = new_around & ((kinds > 1) | at_edge)
    chosen = pa.array(np.flatnonzero(whole | closely))
    columns = [sorted_anchors[name].combine_chunks().take(chosen) for name in ("key", "anchor", "first", "last")]
    return pa.RecordBatch.from_arrays([*columns, pa.array(whole).take(chosen), pa.array(closely).take(chosen)],
                                      ["key", "anchor", "first", "last", "whole", "closely"]) if n else None


def _stretch_hashes(surroundings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in it and hash of every stretch."""
    rows, places, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for block in _blocks(surroundings):
        data = np.frombuffer(b"".join(part for _, _, part in block), np.uint8)
        lengths = np.array([len(part) for _, _, part in block])
        owner = np.repeat(np.arange(len(block)), lengths)
        starts = np.flatnonzero(owner[:len(data) - SPAN + 1] == owner[SPAN - 1:])
        part = owner[starts]
        rows.append(np.array([row for row, _, _ in block])[part])
        places.append(starts - (np.cumsum(lengths) - lengths)[part])
        values.append(Hashes(data).all(SPAN)[starts])
    return np.concatenate(rows), np.concatenate(places), np.concatenate(values)


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """(``key``, ``first``, ``last``): starts of the 200-byte stretches of ``texts`` (``key``, ``data``) found elsewhere too."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, first, last, anchor, around = find_anchors(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64)),
                 pa.array(first), pa.array(last)], ["key", "anchor", "around", "first", "last"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := [batch for batch in batches if len(batch)]:
            yield _repeated_runs(pa.Table.from_batches(rows))

    order = ["anchor", "around", "key", "first"]
    runs = stored(texts.select("key", "data").mapInArrow(anchors, "key long, anchor long, around long, first long, last long")
                  .repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInArrow(compare, "key long, anchor long, first long, last long, whole boolean, closely boolean"), "runs")

    close = runs.where("closely").groupBy("key").agg(F.collect_set(F.struct("anchor", "first", "last")).alias("runs"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, run["anchor"], run["first"], data[run["first"]:run["last"] + SPAN])
                    for key, data, found in zip(*(column.to_pylist() for column in batch.columns), strict=True) for run in found]
            columns = zip(*rows, strict=True) if rows else [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                                             ["key", "anchor", "first", "data"])

    near = stored(texts.join(stored(close, "close_runs"), "key").select("key", "data", "runs").mapInArrow(
        surroundings, "key long, anchor long, first long, data binary"), "surroundings")
    crowded = (near.groupBy("anchor").count().where(F.col("count") > CROWD)
               .select("anchor", F.ceil(F.col("count") / CROWD).alias("parts")))

    def equal_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := [batch for batch in batches if len(batch)]):
            return
        table = pa.Table.from_batches(batches)
        keys, firsts, spread = (table[name].to_numpy() for name in ("key", "first", "spread"))
        row, place, value = _stretch_hashes(table["data"].to_pylist())
        _, once, back, count = np.unique(value, return_index=True, return_inverse=True, return_counts=True)
        repeated = count[back] > 1
        owner, offset, single = row, place, ~repeated & spread[row]
        known = once[(count > 1) & (np.bincount(back, spread[row], len(once)) > 0)]
        row, place = row[repeated], place[repeated]
        new = np.concatenate([[True], (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)])[:len(row)]
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(row))[:len(begin)] - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[row[begin]]), pa.array(firsts[row[begin]] + place[begin]), pa.array(firsts[row[begin]] + place[end]),
             pa.nulls(len(begin), pa.int32()), pa.nulls(len(begin), pa.binary())], names)
        # What tasks that share an anchor still have to compare: their single stretches, and one of each that they know repeated.
        alone = np.stack([value.view(np.int64)[single], keys[owner[single]], firsts[owner[single]] + offset[single]])
        known = value.view(np.int64)[known]
        rest = np.concatenate([alone, np.stack([known, np.zeros_like(known), np.full_like(known, -1)])], axis=1)
        share = rest[0] % _SHARES
        rest = rest[:, np.argsort(share, kind="stable")]
        bounds = np.searchsorted(np.sort(share), np.arange(_SHARES + 1))
        packed = [(i, rest[:, a:b].tobytes()) for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
        nothing = pa.nulls(len(packed), pa.int64())
        yield pa.RecordBatch.from_arrays([nothing, nothing, nothing, pa.array([i for i, _ in packed], pa.int32()),
                                          pa.array([rows for _, rows in packed], pa.binary())], names)

    def between_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.frombuffer(part, np.int64).reshape(3, -1) for batch in batches for part in batch.column(0).to_pylist()]
        if parts:
            value, key, first = np.concatenate(parts, axis=1)
            _, back, count = np.unique(value, return_inverse=True, return_counts=True)
            chosen = (count[back] > 1) & (first >= 0)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (key[chosen], first[chosen], first[chosen]))], names[:3])

    names = ["key", "first", "last", "share", "rest"]
    part = F.coalesce(F.pmod(F.xxhash64("key", "first"), F.col("parts")), F.lit(0))
    found = stored(near.join(stored(crowded, "crowded"), "anchor", "left")
                   .select("key", "anchor", "first", "data", F.col("parts").isNotNull().alias("spread"), part.alias("part"))
                   .repartition("anchor", "part")
                   .mapInArrow(equal_stretches, "key long, first long, last long, share int, rest binary"), "found")
    late = (found.where("share is not null").select("rest", "share").repartition("share").select("rest")
            .mapInArrow(between_tasks, "key long, first long, last long"))
    return (runs.where("whole").select("key", "first", "last")
            .unionByName(found.where("share is null").select("key", "first", "last")).unionByName(late))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes``, ``removed`` and ``kept``.

    Every byte inside a 200-byte stretch that also starts anywhere else, in this
    text or another, is removed; ``removed`` lists the (``start``, ``end``) places
    of the removed runs, ``kept`` has the other bytes.  A null text is empty.
    Repeated rows count as texts of their own.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("data"),
                        F.xxhash64(id_col, text_col).alias("key"))  # rows of one key are copies of each other
    runs = repeated_stretches(texts).groupBy("key").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for data, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                cuts: list[dict[str, int]] = []
                for run in found or ():
                    if cuts and run["first"] <= cuts[-1]["end"]:
                        cuts[-1]["end"] = max(cuts[-1]["end"], run["last"] + SPAN)
                    else:
                        cuts.append({"start": run["first"], "end": run["last"] + SPAN})
                edges = [0, *(place for cut in cuts for place in (cut["start"], cut["end"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(cuts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(data) for data in batch.column(1).to_pylist()], pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "removed", "kept"])

    schema = (f"id {texts.schema['id'].dataType.simpleString()}, n_bytes long, removed array<struct<start:long,end:long>>, "
              "kept binary")
    return (texts.join(stored(runs, "repeated_runs"), "key", "left").select("id", "data", "runs")
            .mapInArrow(remove, schema).withColumnRenamed("id", id_col))
