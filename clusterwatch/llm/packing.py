"""Packing of tokenized documents into training sequences.

Documents are dealt to partitions, and each partition packs its own by
best-fit decreasing: the longest first, each into the fullest sequence that
still has room.  Dual feasible functions give a lower bound on the number of
sequences that any packing of those documents needs.  A partition that meets
its bound is certified, and its sequences stand, but for the emptiest.  The
documents of the other partitions, and of the emptiest sequences, are dealt
anew among each other and packed again.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterwatch.llm.storage import stored

CAPACITY = 1024
END_OF_DOCUMENT = 2
PARTITION_PIECES = 2000
ROUNDS = 4
_TEXTS = 1000  # tokenized at once, which bounds the memory that their ids take

#: How a text is cut before byte pairs are merged: English contractions, words, numbers, other characters, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Strings that are one token of their own wherever they stand in a text, with their ids.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


class Encoder:
    """Token ids of texts under a byte-pair vocabulary, however long their runs of white space are.

    The library gives up on a text whose white space overflows the stack of its
    split pattern.  Such a text is cut around its long runs, each of which the
    pattern takes as one piece, but for a last character that precedes a word.
    """

    def __init__(self, ranks: bytes, special_tokens: dict[str, int]) -> None:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        for token in special_tokens:
            merges.pop(token.encode(), None)
        self._texts = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=special_tokens)
        self._spaces = tiktoken.Encoding("white space", pat_str=r"\s+", mergeable_ranks=merges, special_tokens={})
        ends = "".join(rf"|(?={regex.escape(token)})" for token in special_tokens)
        self._long_spaces = regex.compile(rf"(\p{{White_Space}}{{1000,}})(?:(?!\P{{White_Space}}){ends})")

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._texts.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            parts = self._long_spaces.split(text)
            return np.concatenate([self._spaces.encode_to_numpy(part) if i % 2 else
                                   self._texts.encode_to_numpy(part, allowed_special="all") for i, part in enumerate(parts)])


@lru_cache(2)
def _encoder(ranks: bytes, special_tokens: tuple[tuple[str, int], ...]) -> Encoder:
    return Encoder(ranks, dict(special_tokens))


def cut(ids: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, np.ndarray]]:
    """(start, ids) of a document's pieces: all of ``capacity`` ids but the first, which has the rest."""
    first = (len(ids) - 1) % capacity + 1
    starts = [0, *range(first, len(ids), capacity)]
    return [(start, ids[start:end]) for start, end in zip(starts, [*starts[1:], len(ids)], strict=True)]


def tokenize(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
             capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT, keep_ids: bool = False,
             special_tokens: dict[str, int] = SPECIAL_TOKENS) -> DataFrame:
    """The pieces of every row of ``docs``: its id, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document's ids are those of its whole text (null: empty), then ``end_id``.
    ``ranks_file`` is a byte-pair vocabulary on the submitting machine, one
    base64 token and its id a line; ``special_tokens`` are found in texts, too.
    The checksum is that of the ids as little-endian unsigned 32-bit numbers.
    With ``keep_ids`` the pieces also have their ``ids``.  Repeated rows have pieces
    of their own, an empty table has none, and other columns don't take part.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary, about 1 MB

    special = tuple(special_tokens.items())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value, special)
        for batch in (batch.slice(start, _TEXTS) for batch in batches for start in range(0, batch.num_rows, _TEXTS)):
            rows, pieces = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = np.append(encoder.encode(text or ""), end_id).astype("<u4")
                cuts = cut(ids, capacity)
                rows += [row] * len(cuts)
                pieces += [(i, start, len(part), zlib.crc32(part.tobytes()), part) for i, (start, part) in enumerate(cuts)]
            number, start, length, crc, parts = zip(*pieces, strict=True) if pieces else [()] * 5
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(number, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            if keep_ids:
                columns.append(pa.array([part.astype(np.int32) for part in parts], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
              + ", ids array<int>" * keep_ids)
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def least_sequences(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """A lower bound on the sequences that ``lengths`` need, the best of two families of dual feasible functions."""
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    # Lengths over capacity - e count as full, those under e as nothing, for every e up to half the capacity.
    e = np.arange(capacity // 2 + 1)
    below = np.concatenate([[0], np.cumsum(count * sizes)])
    above = len(lengths) - np.cumsum(count)[capacity - e]
    totals = [above * capacity + below[capacity - e + 1] - below[e]]
    # Lengths are rounded down to k-ths, unless they are whole (k + 1)-ths.
    for k in range(1, 33):
        parts, rest = np.divmod((k + 1) * sizes, capacity)
        totals.append(np.array([-(-int((count * np.where(rest == 0, sizes * k, parts * capacity)).sum()) // k)]))
    return int(max(-(-int(total.max()) // capacity) for total in totals))


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the sequence of each length, and the room left in each sequence."""
    sequence, room = np.zeros(len(lengths), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[left].pop()
            if not with_room[left]:
                rooms &= ~(1 << left)
        else:
            chosen, left = len(room), capacity
            room.append(capacity)
        room[chosen] = left - length
        with_room[left - length].append(chosen)
        rooms |= 1 << left - length
        sequence[i] = chosen
    return sequence, np.array(room, np.int64)


def pack(pieces: DataFrame, capacity: int = CAPACITY, partition_pieces: int = PARTITION_PIECES,
         rounds: int = ROUNDS) -> DataFrame:
    """``pieces`` (with a ``length`` from 1 to ``capacity``) with a ``sequence_id`` and an ``offset`` there.

    Sequences hold their pieces without gaps from offset 0.  All columns of
    ``pieces`` are kept, except that older ones of these two names are replaced.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = stored(pieces.select(*columns), "pieces")
    full = pieces.where(F.col("length") >= capacity).select(
        *columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    done, left = stored(full, "sequences"), pieces.where(F.col("length") < capacity)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def place(part: pd.DataFrame) -> pd.DataFrame:
        lengths = part["length"].to_numpy()
        sequence, room = best_fit(lengths, capacity)
        certified = len(room) == least_sequences(lengths, capacity)
        order = np.argsort(sequence, kind="stable")
        part, sequence, lengths = part.iloc[order], sequence[order], lengths[order]
        before = np.cumsum(lengths) - lengths
        first = np.searchsorted(sequence, sequence)
        return part[columns].assign(sequence_id=(part["part"].to_numpy() << 20) + sequence, offset=before - before[first],
                                    stands=certified & (sequence != room.argmax()))

    for number in range(rounds):
        parts = max(1, -(-left.count() // partition_pieces))
        dealt = left.withColumn("part", F.pmod(F.xxhash64(*columns, F.lit(number)), F.lit(parts)))
        placed = stored(dealt.groupBy("part").applyInPandas(place, f"{schema}, sequence_id long, offset long, stands boolean"),
                        "placed").withColumn("sequence_id", F.col("sequence_id") * rounds + number)
        last = parts == 1 or number == rounds - 1
        done = done.unionByName((placed if last else placed.where("stands")).drop("stands"))
        if last:
            break
        left = placed.where("not stands").select(*columns)
    return done


def pack_by_length(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Like :func:`pack`, for pieces with large columns such as ``ids``: only lengths take part in the rounds.

    The other columns are shuffled once, when each piece gets its place.
    """
    pieces = stored(pieces.withColumn("piece_key", F.monotonically_increasing_id()), "tokens")
    places = stored(pack(pieces.select("piece_key", "length"), capacity).drop("length"), "places")
    # The places are hashed, so that the large rows needn't be sorted.
    return pieces.join(places.hint("shuffle_hash"), "piece_key").drop("piece_key")
