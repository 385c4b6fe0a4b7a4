"""Near-duplicate texts by SimHash.

A text's fingerprint has 64 bits, one byte at each of eight positions.  Two
fingerprints that differ in at most d bits differ in at most d bytes, so they
share at least 8 - d bytes in place, and half of these lie in the same half of
the fingerprint.  An inverted index lists fingerprints by that many bytes of a
half.  In each list the bytes that two members share in place are tallied, and
only pairs whose tally reaches 8 - d are compared bit by bit.

Equal fingerprints are one entry of the index, however many texts have them.
Lists of more than ``LONG_LIST`` members are cut by further bytes until all
members share 8 - d of them, which bounds a list's length by ``256 ** d``.
Linking a list gives fewer links than it has members, since only reachability
counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterwatch.llm.components import connected_components
from clusterwatch.llm.storage import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
LONG_LIST = 4096
_ROUND = 1 << 16  # shingles whose bits are tallied at once


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: a bit is set if more than half of the shingles' XXH64 hashes have it.

    Words are split at ASCII white space after lower-casing A-Z; a text of fewer
    words is one shingle, and one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_digest, b" ".join
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else iter([words])
    tally, total = np.zeros(64, np.int64), max(1, len(words) - shingle_words + 1)
    for _ in range(0, total, _ROUND):
        hashes = b"".join([digest(join(run), SEED) for run in islice(runs, _ROUND)])
        tally += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * tally > total).tobytes(), "big")


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs``: its id and ``bits``, the fingerprint as a signed long."""
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text, shingle_words) for text in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["id", "bits"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, bits long"
    return rows.mapInArrow(hash_texts, schema).withColumnRenamed("id", id_col)


def _listed_by(choices: list[tuple[int, ...]], *names: str) -> Column:
    """One row per choice of byte positions: its number and the bytes of ``bits`` found there."""
    masks = [sum(0xFF << 8 * place for place in chosen) for chosen in choices]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    return F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(mask)) for mask in signed])).alias(*names)


def linked_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, long_list: int = LONG_LIST) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct ``bits`` as far as steps of ``max_distance`` bits reach."""
    least = 8 - max_distance  # bytes that near fingerprints share at least
    halves = [chosen for half in (range(4), range(4, 8)) for chosen in combinations(half, (least + 1) // 2)]
    index = fingerprints.select("bits").repartition("bits").select("bits", _listed_by(halves, "choice", "shared"))
    long = stored(index.groupBy("choice", "shared").count().where(F.col("count") > long_list).drop("count"), "long_lists")
    short_lists = index.join(long, ["choice", "shared"], "left_anti").groupBy("choice", "shared")
    finer = _listed_by(list(combinations(range(8), least)), "finer_choice", "finer_shared")
    cut_lists = index.join(long, ["choice", "shared"], "left_semi").select("bits").distinct().select("bits", finer)
    lists = [grouped.agg(F.collect_list("bits").alias("members")).where(F.size("members") > 1).select("members")
             for grouped in (short_lists, cut_lists.groupBy("finer_choice", "finer_shared"))]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [_spanning_links(np.array(members, np.int64), max_distance) for members in batch.column(0).to_pylist()]
            a, b = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return lists[0].unionByName(lists[1]).mapInArrow(link, "a long, b long").distinct()


def _near(fingerprint: np.int64, others: np.ndarray, max_distance: int) -> np.ndarray:
    """Which of ``others`` share enough bytes with ``fingerprint`` and then differ in few enough bits."""
    differing = others ^ fingerprint
    shared = np.count_nonzero(differing.view(np.uint8).reshape(-1, 8) == 0, axis=1)
    near = shared >= 8 - max_distance
    near[near] = np.bitwise_count(differing[near].view(np.uint64)) <= max_distance
    return near


def _spanning_links(members: np.ndarray, max_distance: int) -> np.ndarray:
    """Links that join the members reachable from each other: a search that visits every member once."""
    left, found = np.sort(members), []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            now = queue.pop()
            near = _near(now, left, max_distance)
            reached, left = left[near], left[~near]
            found.append(np.stack([np.full(len(reached), now), reached]))
            queue.extend(reached)
    return np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Per row of ``docs``: its id, ``bits`` and ``component_id``, the smallest id in reach over near fingerprints.

    Null and empty texts share fingerprint 0 and are linked like any others.
    Repeated rows each give a row.  Null ids never name a component unless it
    has no others.  Other columns of ``docs`` are ignored.
    """
    rows = stored(with_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    entries = stored(rows.groupBy("bits").agg(F.min(id_col).alias("least_id")), "entries")
    links = stored(linked_fingerprints(entries, max_distance), "fingerprint_links")
    groups = connected_components(links).withColumnRenamed("node", "bits")
    grouped = entries.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = stored(grouped.join(least, "component").select("bits", "component_id"), "named")
    return rows.join(named, "bits").select(id_col, "bits", "component_id")
