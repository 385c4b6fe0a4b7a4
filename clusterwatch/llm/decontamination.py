"""Benchmark passages in training documents, found by winnowing.

A window is ten words of a benchmark item.  Its fingerprint is the smallest
hash among its runs of five words; a document that has the window has the same
fingerprint at the same place, so joining the distinct fingerprints of documents
and benchmark misses none.  Only windows at such hits are compared word by word
with those of the benchmark.  An item of fewer than ten words is one window, and
its fingerprint is the hash of all its words.

Everything is column expressions and joins.  A passage that many documents share
adds one row per document and fingerprint, never a row per pair of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterwatch.llm.storage import stored

WINDOW_WORDS = 10
GRAM_WORDS = 5
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Runs of digits, letters a-z and characters beyond ASCII, after lower-casing A-Z; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.filter(F.split(lowered, _SEPARATORS), lambda word: word != "")


def _gram_hashes(hashes: Column, length: int) -> Column:
    """The hash of every run of ``length`` neighbours in an array of word hashes."""
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (length - 1), F.lit(0)))
    return F.transform(starts, lambda first, i: F.xxhash64(first, *[F.get(hashes, i + k) for k in range(1, length)]))


def _with_fingerprints(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """``rows`` (with ``words``) with ``prints_n``, the fingerprint of every window of n words, for each n in ``lengths``."""
    rows = rows.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    for length in lengths:
        if length < WINDOW_WORDS:
            rows = rows.withColumn(f"prints_{length}", _gram_hashes(F.col("hashes"), length))
    rows = rows.withColumn("grams", _gram_hashes(F.col("hashes"), GRAM_WORDS))
    span = WINDOW_WORDS - GRAM_WORDS + 1
    starts = F.slice("grams", 1, F.greatest(F.size("grams") - (span - 1), F.lit(0)))
    least = F.transform(starts, lambda _, i: F.array_min(F.slice("grams", i + 1, F.lit(span))))
    return rows.withColumn(f"prints_{WINDOW_WORDS}", least).drop("hashes", "grams")


def _windows(rows: DataFrame, lengths: list[int], chosen: Column | None = None) -> DataFrame:
    """A row for every window of ``rows``: ``start``, ``length``, ``print`` and ``window``, its words; or for those in ``chosen``."""
    def of(length: int) -> Column:
        windows = F.transform(f"prints_{length}", lambda value, i: F.struct(
            i.alias("start"), F.lit(length).alias("length"), value.alias("print")))
        return windows if chosen is None else F.filter(windows, lambda w: F.array_contains(chosen, w["print"]))

    found = rows.withColumn("w", F.explode(F.concat(*map(of, lengths))))
    text = F.array_join(F.slice("words", F.col("w.start") + 1, F.col("w.length")), " ")
    return found.select("*", "w.*", text.alias("window")).drop("w")


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, ``hits`` and ``items``.

    ``hits`` lists the (``start``, ``end``) places, in words, of all benchmark
    windows in the document, ``items`` the ids of the items they come from.  A
    null text has no words, an item without words matches nothing, null item ids
    are not listed, and repeated rows each give a row.  Other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).alias("item"), words(F.col(item_text_col)).alias("words")).where("size(words) > 0")
    size = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    lengths = sorted({WINDOW_WORDS} | {n for (n,) in items.select(size).distinct().collect()})  # ten values at most
    known = stored(_windows(_with_fingerprints(items.withColumn("size", size), lengths), lengths).where("length = size")
                   .groupBy("window", "print").agg(F.collect_set("item").alias("items")), "benchmark_windows")

    key = F.xxhash64(id_col, text_col)  # rows of one key are copies of each other
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), key.alias("key"))
    split = texts.withColumn("words", words(F.col("text")))
    prints = _with_fingerprints(split, lengths).select(
        "id", "key", F.size("words").cast("long").alias("n_words"),
        F.array_distinct(F.concat(*[f"prints_{n}" for n in lengths])).alias("prints"))
    rows = stored(prints, "document_fingerprints")
    shared = rows.select("key", F.explode("prints").alias("print")).join(known.select("print").distinct(), "print")
    candidates = stored(shared.groupBy("key").agg(F.collect_set("print").alias("shared")), "candidates")

    near = texts.join(candidates, "key").withColumn("words", words(F.col("text"))).drop("text")
    windows = _windows(_with_fingerprints(near, lengths), lengths, F.col("shared")).select("key", "start", "length", "window")
    place = F.struct(F.col("start"), (F.col("start") + F.col("length")).alias("end"))
    found = (stored(windows, "candidate_windows").join(known.select("window", "items"), "window")
             .groupBy("key").agg(F.array_sort(F.collect_set(place)).alias("hits"),
                                 F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))
    return rows.select("id", "key", "n_words").join(stored(found, "hits"), "key", "left").select(
        F.col("id").alias(id_col), "n_words", "hits", "items")


def words_hit(hits: Column) -> Column:
    """How many words the sorted (``start``, ``end``) stretches of ``hits`` cover; 0 for null."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("done"))
    covered = F.aggregate(hits, start, lambda acc, hit: F.struct(
        (acc["n"] + F.greatest(F.lit(0), hit["end"] - F.greatest(hit["start"], acc["done"]))).alias("n"),
        F.greatest(acc["done"], hit["end"]).alias("done")))
    return F.coalesce(covered["n"], F.lit(0)).cast("long")
