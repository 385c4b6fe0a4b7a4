"""Compression of vectors to short codes by product quantization, in exact integer arithmetic.

Components become integers, and every vector is cut into parts of equal width.  For
each part a codebook is fitted by rounds of k-means, and a vector's code
names the nearest entry for each of its parts.

The points of each part are stored along a Hilbert curve and cut into flat blocks, so
that a block's points lie close together.  A block keeps its box (the least and greatest of
each component) and the sum of its points.  A round compares the entries with
the boxes first: an entry that is further from the whole box than another entry is
from the box's farthest corner can be nearest to none of its points.  What remains is the block's shortlist.
With one entry on it, the stored sum stands for all points; otherwise they are compared with the few entries left.
Rounds read the stored blocks, and only sums per entry leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterwatch.llm.storage import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
POINTS = 128  # in a block
LIMIT = 1 << 27  # of an integer component; the errors of a vector then fit 64 bits
_BLOCKS = "rows {rows}, order binary, points binary, low binary, high binary, sums binary"


def whole_numbers(vectors: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """``floor(scale * x)`` of every component, within ``LIMIT``."""
    with np.errstate(over="ignore"):
        return np.clip(np.floor(vectors * scale), -LIMIT, LIMIT).astype(np.int64)


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The places of ``points`` in order along a Hilbert curve through the box that holds them."""
    points = points[:, :63]
    width = points.shape[1]
    bits = max(1, min(8, 63 // width))
    low, high = points.min(0), points.max(0)
    axes = (points - low) * ((1 << bits) - 1) // np.maximum(high - low, 1)
    # Each cube is turned or mirrored so that the curve enters it where it left the last one.
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(width):
            upper = axes[:, i] >> bit & 1 == 1
            swapped = np.where(upper, 0, (axes[:, 0] ^ axes[:, i]) & below)
            axes[:, 0] ^= np.where(upper, below, swapped)
            axes[:, i] ^= swapped
    for i in range(1, width):
        axes[:, i] ^= axes[:, i - 1]
    turned = np.zeros(len(axes), np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[:, -1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    axes ^= turned[:, None]
    key = np.zeros(len(axes), np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(width):
            key = key << 1 | axes[:, i] >> bit & 1
    return np.argsort(key, kind="stable")


def usable(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """The rows whose vector is neither null nor empty and holds finite numbers only."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size(vector_col) > 0) & finite)


def sorted_blocks(vectors: DataFrame, keep: Sequence[str] = ("vec_id",), vector_col: str = "embedding",
                  parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """The usable vectors as stored blocks, some thousand vectors a row, with their columns ``keep``.

    All vectors have one width, a multiple of ``parts``.
    """
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            points = whole_numbers(batch.column(1).flatten().to_numpy().reshape(n, -1), scale)
            if points.shape[1] % parts:
                raise ValueError(f"vectors of {points.shape[1]} components can't be cut into {parts} equal parts")
            starts, columns = np.arange(0, n, POINTS), ([], [], [], [], [])
            for part in np.split(points, parts, axis=1):
                order = hilbert_order(part)
                part = part[order]
                found = (order.astype(np.int32), part.astype(np.int32), np.minimum.reduceat(part, starts),
                         np.maximum.reduceat(part, starts), np.add.reduceat(part, starts))
                for column, values in zip(columns, found, strict=True):
                    column.append(values)
            rows = pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), batch.column(0))
            yield pa.RecordBatch.from_arrays([rows, *[pa.array([np.stack(column).tobytes()]) for column in columns]],
                                             ["rows", "order", "points", "low", "high", "sums"])

    numbers = usable(vectors, vector_col).select(F.struct(*keep).alias("rows"), F.col(vector_col).cast("array<double>"))
    rows = f"array<{numbers.schema['rows'].dataType.simpleString()}>"
    return stored(numbers.mapInArrow(sort, _BLOCKS.format(rows=rows)), "vector_blocks")


def nearest_entries(book: np.ndarray, points: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry of ``book`` nearest to each point (the lowest of equals), and which blocks have one entry for all."""
    below, above = low[:, None] - book, book - high[:, None]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
    listed = nearest <= farthest.min(1, keepdims=True)
    single = listed.sum(1) == 1
    found = np.repeat(listed.argmax(1), POINTS)[:len(points)]
    for block in np.flatnonzero(~single):
        entries, part = np.flatnonzero(listed[block]), slice(block * POINTS, (block + 1) * POINTS)
        apart = points[part, None] - book[entries]
        found[part] = entries[(apart * apart).sum(2).argmin(1)]
    return found, single


def _parts(row: dict, books: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each part of a stored row: order, points, low, high, sums."""
    parts, _, width = books.shape
    read = lambda name, kind, *shape: np.frombuffer(row[name], kind).reshape(parts, -1, *shape)
    order, points = read("order", np.int32), read("points", np.int32, width).astype(np.int64)
    return zip(order, points, *[read(name, np.int64, width) for name in ("low", "high", "sums")], strict=True)


def _entry_sums(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """``part``, ``entry``, ``n`` and the component sums ``s0``, ... of the points nearest to each entry."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                for total, book, (_, points, low, high, sums) in zip(totals, books, _parts(row, books), strict=True):
                    found, single = nearest_entries(book, points, low, high)
                    counts = np.minimum(POINTS, len(points) - np.arange(len(low)) * POINTS)
                    np.add.at(total, found[::POINTS][single], np.column_stack([counts, sums])[single])
                    mixed = np.repeat(~single, POINTS)[:len(points)]
                    np.add.at(total, found[mixed], np.column_stack([np.ones(mixed.sum(), np.int64), points[mixed]]))
        part, entry = np.nonzero(totals[:, :, 0])
        columns = [part.astype(np.int32), entry.astype(np.int32), *totals[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)

    names = ["part", "entry", "n", *[f"s{i}" for i in range(width)]]
    found = blocks.drop("rows").mapInArrow(
        add, "part int, entry int, " + ", ".join(f"{name} long" for name in names[2:]))
    return found.groupBy("part", "entry").agg(*[F.sum(name).alias(name) for name in names[2:]])


def fit_codebooks(vectors: DataFrame, blocks: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Integer codebooks (part, entry, component) of ``vectors``, whose ``blocks`` come from :func:`sorted_blocks`.

    They start as the parts of the ``entries`` usable vectors with the smallest ids (null
    last).  Each round replaces an entry by the rounded-down mean of the points
    nearest to it; an entry that is nearest to none stays.  With fewer vectors there are fewer entries.
    """
    firsts = (usable(vectors, vector_col).select(id_col, F.col(vector_col).cast("array<double>").alias("vector"))
              .orderBy(F.col(id_col).asc_nulls_last(), "vector").limit(entries).collect())
    if not firsts:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.stack(np.split(whole_numbers(np.array([row["vector"] for row in firsts]), scale), parts, axis=1))
    for _ in range(rounds):
        for part, entry, n, *sums in _entry_sums(blocks, books).collect():  # parts * entries rows at most
            books[part, entry] = [total // n for total in sums]
    return books


def encode(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """``code`` (two hex digits a part) and ``error`` of every vector in ``blocks``, with its kept columns.

    The error is the squared distance between the integer vector and the entries that stand for it.
    """
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, row in enumerate(batch.drop_columns("rows").to_pylist()):
                kept = batch.column(0).slice(place, 1).flatten()
                codes, errors = np.zeros((len(kept), len(books)), np.uint8), np.zeros(len(kept), np.int64)
                for i, (order, points, low, high, _) in enumerate(_parts(row, books)):
                    found, _ = nearest_entries(books[i], points, low, high)
                    codes[order, i] = found
                    errors[order] += ((points - books[i][found]) ** 2).sum(1)
                digits, size = codes.tobytes().hex(), 2 * len(books)
                texts = pa.array([digits[start:start + size] for start in range(0, len(digits), size)], pa.string())
                yield pa.RecordBatch.from_arrays([*kept.flatten(), texts, pa.array(errors)], names)

    if books.shape[1] > 256:
        raise ValueError("a code has two hex digits a part, which name 256 entries at most")
    kept = blocks.schema["rows"].dataType.elementType
    names = [*kept.names, "code", "error"]
    fields = [f"`{field.name}` {field.dataType.simpleString()}" for field in kept]
    return blocks.mapInArrow(code, ", ".join([*fields, "code string", "error long"]))
