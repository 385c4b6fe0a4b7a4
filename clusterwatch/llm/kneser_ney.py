"""A bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts the words and the pairs of neighbours of the training texts and
writes them as sorted arrays of hashes and counts, cut into shards.  The
workers that score texts map these files into memory and search them, so the
model may be larger than a worker's memory and is read only where needed.  Where
the shared folder is in a store that only Spark reads, the words and pairs to look
up are sent to the shards instead.

A word counts by its 64-bit hash, a pair by the upper halves of its two words'
hashes.  The shard of a pair depends on its first word and three bits of the
second, which spreads the followers of a very frequent word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterwatch.llm.storage import stored
from clusterwatch.session import new_run_dir

START, END = b" ", b"\n"  # no word holds white space
_TOKENS = 4_000_000  # counted together before they are sent on
_PORTION = 2_000_000


def token_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens of ``texts``, and each text's number of tokens.

    Tokens are the words between ASCII white space, A-Z lower-cased, and one end.
    """
    tokens = [[*(text or "").encode("utf-8", "surrogatepass").lower().split(), END] for text in texts]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(token) for text in tokens for token in text])
    return np.frombuffer(hashes, ">u8").astype(np.uint64), np.array([len(text) for text in tokens], np.int64)


def _portions(texts: list[str | None]) -> Iterator[list[str | None]]:
    """``texts`` in order, about two million characters at a time."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size > _PORTION or i == len(texts) - 1:
            yield texts[start:i + 1]
            start, size = i + 1, 0


def _codes(hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit codes of every token and of the token before it (a start for the first)."""
    codes = hashes >> np.uint64(32)
    before = np.roll(codes, 1)
    before[np.cumsum(lengths) - lengths] = xxhash.xxh64_intdigest(START) >> 32
    return before, codes


def _word_shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys % np.uint64(shards)).astype(np.int32)


def _pair_shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((((keys >> np.uint64(32)) * np.uint64(8) + (keys & np.uint64(7))) * np.uint64(0x9E3779B1) >> np.uint64(7))
            % np.uint64(shards)).astype(np.int32)


@dataclass
class HashArrays:
    """Sorted hashes with ``width`` numbers each, in one file a shard: all hashes, then the numbers row by row."""

    files: dict[int, str]
    shards: int
    width: int
    pairs: bool = False
    _open: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def _shard(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        if shard not in self._open:
            self.open(shard, np.memmap(self.files[shard], np.uint8, "r"))
        return self._open[shard]

    def open(self, shard: int, data: np.ndarray) -> None:
        """Use ``data``, the bytes of a shard's file."""
        rows = len(data) // (8 + 8 * self.width)  # the writer ends each file with a line feed
        keys = data[:8 * rows].view(np.uint64)
        self._open[shard] = keys, data[8 * rows:8 * rows * (1 + self.width)].view(np.float64).reshape(rows, self.width)

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (_pair_shard if self.pairs else _word_shard)(keys, self.shards)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of each key, zeros for keys that aren't there."""
        wanted, back = np.unique(keys, return_inverse=True)
        out = np.zeros((len(wanted), self.width))
        shard_of = self.shard_of(wanted)
        order = np.argsort(shard_of, kind="stable")
        bounds = np.searchsorted(shard_of[order], np.arange(self.shards + 1))
        for shard in self.files:
            here = order[bounds[shard]:bounds[shard + 1]]
            if len(here):
                known, numbers = self._shard(shard)
                at = np.minimum(np.searchsorted(known, wanted[here]), len(known) - 1)
                hit = known[at] == wanted[here]
                out[here[hit]] = numbers[at[hit]]
        return out[back]


def _write_arrays(rows: DataFrame, numbers: list[str], shards: int, path: str) -> None:
    """Add up ``numbers`` by ``kind``, ``shard`` and ``key``, and write a file for each kind and shard."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, keys, values = None, [], []

        def file() -> pa.RecordBatch:
            key = np.concatenate(keys)
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            sums = np.add.reduceat(np.concatenate(values), first, axis=0)
            return pa.RecordBatch.from_arrays([pa.array([now[0]], pa.int32()), pa.array([now[1]], pa.int32()), pa.array(
                [key[first].tobytes() + sums.tobytes()], pa.binary())], ["kind", "shard", "value"])

        for batch in batches:
            columns = [column.to_numpy() for column in batch.columns]
            group = columns[0].astype(np.int64) * shards + columns[1]
            cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1), len(group)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if now != (mark := (columns[0][start], columns[1][start])):
                    if keys:
                        yield file()
                    now, keys, values = mark, [], []
                keys.append(columns[2][start:end].view(np.uint64))
                values.append(np.stack([column[start:end] for column in columns[3:]], axis=1).astype(np.float64))
        if keys:
            yield file()

    order = ["kind", "shard", "key"]
    # Hashes are ordered as unsigned numbers, as the workers search them.
    unsigned = F.col("key").bitwiseXOR(F.lit(-1 << 63))
    (rows.repartition(shards, "kind", "shard").sortWithinPartitions("kind", "shard", unsigned).select(*order, *numbers)
     .mapInArrow(merge, "kind int, shard int, value binary")
     .select("kind", "shard", F.col("value").cast("string")).write.partitionBy("kind", "shard").text(path))


def _open_arrays(spark: SparkSession, path: str, kind: int, shards: int, width: int, pairs: bool = False) -> HashArrays:
    """The arrays of a kind; files outside mounted folders keep their address, which only Spark can read."""
    files = {}
    for uri in spark.read.format("binaryFile").load(path).inputFiles():
        found = re.search(r"/kind=(\d+)/shard=(\d+)/", uri)
        if found and int(found[1]) == kind:
            parts = urlparse(uri)
            files[int(found[2])] = unquote(parts.path) if parts.scheme in ("", "file") else uri
    return HashArrays(files, shards, width, pairs)


def _discounts(counts: list[float]) -> np.ndarray:
    """What is taken off counts of 1, 2 and 3 or more, from how many things were counted 1, 2, 3 and 4 times."""
    n = np.maximum(counts, 1e-9)
    share = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(np.clip(k + 1 - (k + 2) * share * n[k + 1] / n[k], 0.1 * (k + 1), 0.9 * (k + 1)) for k in range(3))])


@dataclass
class Model:
    """``words``: count by word; ``pairs``: count by pair; ``places``: by word, what follows it and what it follows."""

    words: HashArrays
    pairs: HashArrays
    places: HashArrays
    n_tokens: int
    n_words: int
    n_codes: int
    n_pairs: int
    pair_discounts: np.ndarray
    place_discounts: np.ndarray
    place_share: float
    folder: str = ""

    def chances(self, before: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The probability of each word given the one before it."""
        places = self.places.find(np.concatenate([codes, before]))
        follows = places[:len(codes), 4]  # how many words it follows
        total, once, twice, more = places[len(codes):, :4].T
        level = lambda values: np.minimum(values, 3).astype(np.int64)
        new = (follows - self.place_discounts[level(follows)]) / max(1, self.n_pairs) + self.place_share / (self.n_codes + 1)
        pair = self.pairs.find((before << np.uint64(32)) | codes)[:, 0]
        left = self.pair_discounts[1] * once + self.pair_discounts[2] * twice + self.pair_discounts[3] * more
        seen = np.maximum(total, 1)
        return np.where(total > 0, (pair - self.pair_discounts[level(pair)] + left * new) / seen, new)

    def score(self, texts: list[str | None]) -> dict[str, np.ndarray]:
        """Per text: ``n_tokens``, ``n_known``, ``base_score`` (add 0.5 to word counts) and ``score``, in log10."""
        hashes, lengths = token_hashes(texts)
        first = np.cumsum(lengths) - lengths
        add_up = lambda values: np.add.reduceat(values, first) if len(first) else np.zeros(0)
        count = self.words.find(hashes)[:, 0]
        base = np.log10((count + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1)))
        before, codes = _codes(hashes, lengths)
        return {"n_tokens": lengths, "n_known": add_up((count > 0).astype(np.int64)), "base_score": add_up(base),
                "score": add_up(np.log10(self.chances(before, codes)))}


def train(docs: DataFrame, text_col: str = "text") -> Model:
    """Count all texts of ``docs`` (null: empty) and write the model to the shared folder; without texts it knows nothing."""
    spark = docs.sparkSession
    folder, shards = new_run_dir(spark, "language_model"), 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    spec, numbers = ["kind", "shard", "key", "n"], pa.list_(pa.float64())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, waiting = [], [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            for kind, parts, shard_of in ((1, words, _word_shard), (2, pairs, _pair_shard)):
                keys, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(shard_of(keys, shards)),
                                                  pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], spec)
                parts.clear()

        for texts in (texts for batch in batches for texts in _portions(batch.column(0).to_pylist())):
            hashes, lengths = token_hashes(texts)
            before, codes = _codes(hashes, lengths)
            words.append(hashes)
            pairs.append((before << np.uint64(32)) | codes)
            waiting += len(hashes)
            if waiting >= _TOKENS:
                yield from counted()
                waiting = 0
        if waiting:
            yield from counted()

    counts = docs.select(text_col).mapInArrow(count, "kind int, shard int, key long, n long")
    _write_arrays(counts, ["n"], shards, f"{folder}/counts")

    def columns(content: bytes) -> tuple[np.ndarray, np.ndarray]:
        rows = len(content) // 16
        return np.frombuffer(content, np.uint64, rows), np.frombuffer(content, np.float64, rows, 8 * rows)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, content in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                n = columns(content)[1]
                times = [float((n == k).sum()) for k in range(1, 5)]
                yield pa.RecordBatch.from_arrays([pa.array([kind], pa.int32()), pa.array([[len(n), n.sum(), *times]], numbers)],
                                                 ["kind", "v"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0).to_pylist():
                keys, n = columns(content)
                before, codes = keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)
                words, back = np.unique(np.concatenate([before, codes]), return_inverse=True)
                first, second = back[:len(keys)], back[len(keys):]
                tally = lambda weight: np.bincount(first, weight, len(words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.zeros(len(words), np.int32)), pa.array(_word_shard(words, shards)), pa.array(words.view(np.int64)),
                     *map(pa.array, (tally(n), tally(n == 1), tally(n == 2), tally(n > 2),
                                     np.bincount(second, minlength=len(words)).astype(np.float64)))], [*spec[:3], *places])

    places = ["total", "once", "twice", "more", "follows"]
    files = spark.read.format("binaryFile").load(f"{folder}/counts")
    if "kind" not in files.columns:  # no texts
        none = HashArrays({}, shards, 1)
        return Model(none, none, HashArrays({}, shards, 5), 0, 0, 0, 0, _discounts([0] * 4), _discounts([0] * 4), 1.0)
    sums = {row[0]: row[1:] for row in files.select("kind", "content").mapInArrow(totals, "kind int, v array<double>")
            .groupBy("kind").agg(*[F.sum(F.col("v")[i]) for i in range(6)]).collect()}
    _write_arrays(files.where("kind = 2").select("content").mapInArrow(
        neighbours, "kind int, shard int, key long, " + ", ".join(f"{name} double" for name in places)),
        places, shards, f"{folder}/places")

    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0).to_pylist():
                rows = len(content) // 48
                n = np.frombuffer(content, np.float64, 5 * rows, 8 * rows).reshape(rows, 5)[:, 4]
                times = [float((n == k).sum()) for k in range(1, 5)]
                yield pa.RecordBatch.from_arrays([pa.array([[(n > 0).sum(), *times, (n > 2).sum()]], numbers)], ["v"])

    codes, *times, many = [x or 0 for x in spark.read.format("binaryFile").load(f"{folder}/places").select("content").mapInArrow(
        followed, "v array<double>").agg(*[F.sum(F.col("v")[i]) for i in range(6)]).first()]
    words, pairs = sums.get(1, [0] * 6), sums.get(2, [0] * 6)
    place_discounts = _discounts(times)
    taken = place_discounts[1] * times[0] + place_discounts[2] * times[1] + place_discounts[3] * many
    return Model(
        _open_arrays(spark, f"{folder}/counts", 1, shards, 1), _open_arrays(spark, f"{folder}/counts", 2, shards, 1, True),
        _open_arrays(spark, f"{folder}/places", 0, shards, 5), int(words[1]), int(words[0]), int(codes), int(pairs[0]),
        _discounts(pairs[2:]), place_discounts, taken / pairs[0] if pairs[0] else 1.0, folder)


def _score_in_store(rows: DataFrame, model: Model, schema: str) -> DataFrame:
    """Scores of ``rows`` (``id``, ``text``) by a model that only Spark can read: each shard is read once, by one task."""
    spark, names = rows.sparkSession, {0: "places", 1: "words", 2: "pairs"}
    tables = {kind: getattr(model, name) for kind, name in names.items()}
    empty = {kind: replace(table, files={}, _open={}) for kind, table in tables.items()}
    plain = replace(model, **{name: empty[kind] for kind, name in names.items()})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in _portions(batch.column(1).to_pylist()):
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, len(texts)], pa.concat_arrays([column])) for column in part.columns], ["ids", "texts"])
                start += len(texts)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for portion, texts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                hashes, lengths = token_hashes(texts)
                before, codes = _codes(hashes, lengths)
                asked = []
                for kind, keys in ((0, np.concatenate([codes, before])), (1, hashes), (2, (before << np.uint64(32)) | codes)):
                    keys = np.unique(keys)
                    shard_of = empty[kind].shard_of(keys)
                    asked += [(kind, int(shard), portion, keys[shard_of == shard].tobytes()) for shard in np.unique(shard_of)]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                    zip(*asked), (pa.int32(), pa.int32(), pa.int64(), pa.binary()))], ["kind", "shard", "portion", "keys"])

    def answer(asked: pa.Table, files: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(files):
            kind, shard = files["kind"][0].as_py(), files["shard"][0].as_py()
            table = replace(empty[kind], files={shard: ""}, _open={})
            table.open(shard, np.frombuffer(files["content"][0].as_py(), np.uint8))
            found = [(kind, shard, portion, keys + table.find(np.frombuffer(keys, np.uint64)).tobytes())
                     for portion, keys in zip(asked["portion"].to_pylist(), asked["keys"].to_pylist(), strict=True)]
        columns = zip(*found) if found else [()] * 4
        return pa.table([pa.array(column, kind) for column, kind in zip(
            columns, (pa.int32(), pa.int32(), pa.int64(), pa.binary()))], ["kind", "shard", "portion", "data"])

    def score(portion: pa.Table, answers: pa.Table) -> pa.Table:
        own = {kind: replace(table, files={}, _open={}) for kind, table in empty.items()}
        for kind, shard, data in zip(*(answers[name].to_pylist() for name in ("kind", "shard", "data")), strict=True):
            own[kind].files[shard] = ""
            own[kind].open(shard, np.frombuffer(data, np.uint8))
        found = replace(plain, **{name: own[kind] for kind, name in names.items()}).score(portion["texts"][0].as_py())
        return pa.table([portion["ids"][0].values, *map(pa.array, found.values())], ["id", *found])

    kind_of_id = rows.schema["id"].dataType.simpleString()
    portions = stored(rows.mapInArrow(gather, f"ids array<{kind_of_id}>, texts array<string>")
                      .withColumn("portion", F.monotonically_increasing_id()), "portions")
    files = [spark.read.format("binaryFile").load(f"{model.folder}/{name}").select("kind", "shard", "content") for name in ("counts", "places")]
    asked = portions.select("portion", "texts").mapInArrow(ask, "kind int, shard int, portion long, keys binary")
    answers = (asked.groupBy("kind", "shard").cogroup(files[0].unionByName(files[1]).groupBy("kind", "shard"))
               .applyInArrow(answer, "kind int, shard int, portion long, data binary"))
    return portions.groupBy("portion").cogroup(answers.groupBy("portion")).applyInArrow(score, schema)


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id and the numbers of :meth:`Model.score`; null texts are empty, other columns ignored."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in _portions(batch.column(1).to_pylist()):
                found = model.score(texts)
                ids = batch.column(0).slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found.values())], ["id", *found])
                start += len(texts)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double"
    in_store = any(":/" in path for path in model.words.files.values())
    return (_score_in_store(rows, model, schema) if in_store else rows.mapInArrow(score, schema)).withColumnRenamed("id", id_col)
