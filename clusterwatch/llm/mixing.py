"""Mixing of sources to target weights, with built-in functions only.

The documents of a source are laid end to end, and the row of words is cut into
blocks of fixed length.  The mix has shards with as many places each, and every place takes a
block.  How many places of a shard each source gets is a multinomial draw; what a source draws
beyond its target in all shards goes to the sources that fell short.  A source's places
count up through all shards, and a pseudorandom permutation of its blocks, a new one for each
time through, names the block of a place.  So no block comes again before all others of its source have come.

Only sizes and numbers take part in all this.  Each text moves once, at the end, to the places that its document fills.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterwatch.llm.storage import stored

WEIGHTS = (5, 2, 1)
REPEATS = 3
BLOCK_WORDS = 64  # short, so that small sources meet their targets, too
SHARD_BLOCKS = 1024
SEED = 42
WORD = r"[^\x20\x09-\x0D]+"
_GROUP = 1000  # documents that are laid out together
_PLACES = 10_000  # of the mix, filled by one task at least
_CELLS = 4096


def random_sums(size: Column, *key: Column, rounds: int = 24) -> Column:
    """What all numbers below ``size`` share in :func:`permuted`: the number and the random sum of every round."""
    return F.transform(F.sequence(F.lit(1), F.lit(rounds)), lambda number: F.struct(
        number.alias("number"), F.pmod(F.xxhash64(F.lit("sum"), *key, number), size).alias("sum")))


def permuted(index: Column, size: Column, *key: Column, sums: Column | None = None) -> Column:
    """``index`` (from 0 to below ``size``) under a pseudorandom permutation that ``key`` chooses.

    Each round pairs up the numbers that have the same random sum, and swaps some of the pairs.  ``sums`` may
    hold the :func:`random_sums` of the same size and key, if many numbers share them.
    """
    def swap(x: Column, round_: Column) -> Column:
        other = F.pmod(round_["sum"] - x, size)
        return F.when(F.xxhash64(F.greatest(x, other), *key, round_["number"]) % 2 == 0, other).otherwise(x)

    return F.aggregate(random_sums(size, *key) if sums is None else sums, index.cast("long"), swap)


def _before(value: str | Column, window) -> Column:
    """The sum of ``value`` over the earlier rows of the window."""
    return F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _rows(docs: DataFrame, keep: Sequence[str], text_col: str, source_col: str) -> DataFrame:
    """``kept``, ``source`` and ``text`` of ``docs``, with a random ``order`` that only copies of a document share."""
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    return rows.withColumn("order", F.xxhash64("kept", "text"))


def lay_out(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Every row of ``docs`` with its ``source``, its ``size`` in words and ``start``, the words before it in its source.

    ``kept`` holds the columns ``keep``.  The ``order`` within a source is random, but the same in every run.
    """
    group = F.pmod("order", F.lit(max(1, docs.count() // _GROUP)))
    sized = _rows(docs, keep, text_col, source_col).select(
        "kept", "source", "order", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), group.alias("group"))
    sized = stored(sized, "sizes")  # texts are read and counted once
    totals = sized.groupBy("source", "group").agg(F.sum("size").alias("words"))
    groups = totals.select(F.col("source").alias("of"), F.col("group").alias("in"),
                           _before("words", Window.partitionBy("source").orderBy("group")).alias("earlier"))
    inside = _before("size", Window.partitionBy("source", "group").orderBy("order", "kept"))
    placed = sized.withColumn("inside", inside).join(groups, F.col("source").eqNullSafe(F.col("of")) & (F.col("group") == F.col("in")))
    return stored(placed.select("kept", "source", "order", "size", (F.col("earlier") + F.col("inside")).alias("start")), "laid_out")


def source_targets(placed: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: float = REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target``, all in words, of each source; the targets add up to all sizes.

    The ``weights`` go round the sources in order of their names, null last.  A target stops at
    ``repeats`` times its source's size, and the others share what is left by weight.
    """
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "*", weight.alias("weight"), (F.col("source_size") * float(repeats)).alias("limit"))
    # If the sources that reach their limits first have theirs, the others share the rest.  The largest such share is the true one.
    first = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = F.sum("source_size").over(everything) - _before("limit", first)
    share = rest / (F.sum("weight").over(everything) - _before("weight", first))
    return sources.withColumn("share", share).select(
        "source", "source_size", F.least("limit", F.max("share").over(everything) * F.col("weight")).alias("target"))


def draw_places(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = SEED) -> DataFrame:
    """``shard``, ``source`` and ``block`` of every place in a mix that meets the ``targets`` to within a block."""
    blocks = F.ceil(F.col("source_size") / block_words)
    wanted = F.round(F.col("target") * blocks / F.col("source_size")).cast("long")
    quotas = targets.where("source_size > 0").select("source", blocks.alias("blocks"), wanted.alias("wanted"))
    quotas = stored(quotas.withColumn("first", _before("wanted", Window.orderBy("source"))), "quotas")
    total = quotas.agg(F.sum("wanted")).first()[0] or 0
    # Every place draws a number, and each source has as many numbers as it wants places; cells of numbers make this an equal join.
    cell = max(1, total // _CELLS)
    owners = quotas.where("wanted > 0").withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("first") / cell), F.floor((F.col("first") + F.col("wanted") - 1) / cell))))
    drawn = quotas.sparkSession.range(total).select(
        F.floor(F.col("id") / shard_blocks).alias("shard"), F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(1, total))).alias("number"))
    drawn = drawn.withColumn("cell", F.floor(F.col("number") / cell)).join(owners, "cell").where(
        (F.col("number") >= F.col("first")) & (F.col("number") < F.col("first") + F.col("wanted")))
    counts = stored(drawn.groupBy("shard", "source", "blocks", "wanted").agg(F.count("*").alias("n")), "draws")

    def numbered(first: Column, n: Column) -> Column:
        return F.explode(F.when(n > 0, F.sequence(first, first + n - 1)))

    # The few rows of draws become many places, so they are dealt to tasks by that number.
    counts = counts.withColumn("turn", _before("n", Window.partitionBy("source").orderBy("shard"))).repartition(1 + total // _PLACES, "shard", "source")
    within = F.greatest(F.lit(0), F.least("n", F.col("wanted") - F.col("turn")))
    kept = counts.select("shard", "source", "blocks", numbered(F.col("turn"), within).alias("turn"))
    # Places beyond a source's target pass, in order, to the sources that drew too few.
    spare = counts.select("shard", (F.col("n") - within).alias("n"), "source").where("n > 0")
    spare = spare.withColumn("first", _before("n", Window.orderBy("source", "shard"))).select(
        "shard", numbered(F.col("first"), F.col("n")).alias("spare"))
    totals = counts.groupBy(F.col("source").alias("of")).agg(F.sum("n").alias("n"))
    short = quotas.join(totals, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "blocks", F.coalesce("n", F.lit(0)).alias("turn"), (F.col("wanted") - F.coalesce("n", F.lit(0))).alias("n")).where("n > 0")
    lacking = short.withColumn("first", _before("n", Window.orderBy("source"))).select(
        "source", "blocks", "turn", "first", numbered(F.col("first"), F.col("n")).alias("spare"))
    passed = spare.join(lacking, "spare").select("shard", "source", "blocks", (F.col("turn") + F.col("spare") - F.col("first")).alias("turn"))
    places, size = kept.unionByName(passed), F.col("blocks")
    places = places.withColumn("time", F.floor(F.col("turn") / size))
    key = F.lit(seed), F.col("source"), F.col("time")
    times = quotas.where("wanted > 0").select("source", "blocks", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("wanted") - 1) / size))).alias("time"))
    times = stored(times.select(F.col("source").alias("of"), F.col("time").alias("at"), random_sums(size, *key).alias("sums")), "times")
    return places.join(times, F.col("source").eqNullSafe(F.col("of")) & (F.col("time") == F.col("at"))).select(
        "shard", "source", permuted(F.col("turn") % size, size, *key, sums=F.col("sums")).alias("block"))


def fill_places(places: DataFrame, placed: DataFrame, docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text",
                source_col: str = "source", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The parts of documents in the block of every place: ``shard``, ``source``, ``block``, ``kept``, ``start``, ``first``, ``words`` and ``passage``.

    ``first`` is the number of the part's first word in its document, ``words`` their number, and ``passage`` holds
    the words themselves.  ``placed`` is what :func:`lay_out` gives for the same ``docs``.
    """
    start, end, number = F.col("start"), F.col("start") + F.col("size"), F.col("number")
    cut = placed.where("size > 0").select("source", "order", "start", "size", F.explode(F.sequence(
        F.floor(start / block_words), F.floor((end - 1) / block_words))).alias("number"))
    first = F.greatest(start, number * block_words)
    cut = cut.select(F.col("source").alias("of"), "order", "number", "start", (first - start).alias("first"),
                     (F.least(end, (number + 1) * block_words) - first).alias("words"))
    here = F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == number)
    parts = places.join(cut, here).groupBy(F.col("order").alias("by")).agg(
        F.collect_list(F.struct("shard", "source", "block", "start", "first", "words")).alias("parts"))

    def filled(words: Column) -> Column:
        passage = lambda part: F.array_join(F.slice(words, (part["first"] + 1).cast("int"), part["words"].cast("int")), " ")
        return F.transform("parts", lambda part: part.withField("passage", passage(part)))

    # Copies of a document have the same text, so the first gives the passages of all.
    copy = F.row_number().over(Window.partitionBy("order").orderBy("order"))
    texts = _rows(docs, keep, text_col, source_col).select("kept", "text", "order").withColumn("copy", copy)
    words = F.array(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))  # split once, for all parts
    found = texts.join(parts, F.col("order") == F.col("by")).select("kept", F.inline(F.when(F.col("copy") == 1, F.flatten(F.transform(words, filled)))))
    return found.select("shard", "source", "block", "kept", "start", "first", "words", "passage")


def mix_sources(docs: DataFrame, keep: Sequence[str] = ("doc_id",), weights: Sequence[float] = WEIGHTS, repeats: float = REPEATS,
                block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = SEED) -> DataFrame:
    """A mix of ``docs`` in which each source has its target share of the words; see :func:`fill_places` for the columns.

    Null, empty and blank texts give no words, and a null source is a source like any other.  Repeated rows
    count each time, and an empty table gives an empty mix.  Other columns don't take part.
    """
    placed = lay_out(docs, keep)
    return fill_places(draw_places(source_targets(placed, weights, repeats), block_words, shard_blocks, seed),
                       placed, docs, keep, block_words=block_words)
