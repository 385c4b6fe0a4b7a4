"""Mixes of sources: targets, places and passages."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clusterwatch.llm import jobs, mixing


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permutations(spark, size):
    index = spark.range(size).select([mixing.permuted(F.col("id"), F.lit(size), F.lit(key)).alias(f"k{key}") for key in range(3)])
    columns = list(zip(*index.collect(), strict=True))
    assert all(sorted(column) == list(range(size)) for column in columns)
    assert size < 1000 or len(set(columns)) == 3 and all(sum(i == x for i, x in enumerate(c)) < 10 for c in columns)


def plain_targets(sizes, weights=(5, 2, 1), repeats=3):
    """Share everything by weight, and share what is beyond a limit among the others until nothing is."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(repeats * sizes[name] for name in full)
        total = sum(weight[name] for name in names if name not in full)
        targets = {name: repeats * sizes[name] if name in full else rest * weight[name] / total for name in names}
        beyond = {name for name in names if name not in full and targets[name] > repeats * sizes[name]}
        if not beyond:
            return targets
        full |= beyond


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 500, "d": 1, None: 40}, {"a": 5}, {"a": 1, "b": 1, "c": 1, "d": 10_000}, {"x": 0, "y": 3}])
def test_targets(spark, sizes):
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()}
    assert got == pytest.approx(plain_targets(sizes)) and sum(got.values()) == pytest.approx(sum(sizes.values()))


def test_mix_meets_targets_and_limits(spark, sf0001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = jobs.mixed_documents(spark, sf0001).collect()
    size, taken, target = Counter(), Counter(), {}
    assert {r.doc_id for r in got} == docs.keys() and len(got) == len(docs)
    for r in got:
        source = docs[r.doc_id].source
        assert r.size == len((docs[r.doc_id].text or "").encode().split()) and r.taken <= 3 * r.size
        size[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
    assert target == pytest.approx(plain_targets(size)) and all(r.source_size == size[docs[r.doc_id].source] for r in got)
    assert all(abs(taken[source] - target[source]) <= 96 for source in size)
    assert sorted(jobs.mixed_documents(spark, sf0001).collect()) == sorted(got)


def test_passages_hold_the_words_of_their_documents(spark, odd_docs):
    docs = odd_docs.withColumn("source", F.when(F.col("doc_id") > 4, "long")).withColumn("start", F.lit("clash"))
    mix = mixing.mix_sources(docs, ["doc_id", "start"], shard_blocks=10).collect()
    texts = {r.doc_id: (r.text or "").split() for r in odd_docs.collect()}
    assert all(r.passage.split(" ") == texts[r.kept.doc_id][r["first"]:r["first"] + r.words] for r in mix)
    assert abs(sum(r.words for r in mix) - sum(len(r.text.split()) for r in docs.where("text is not null").collect())) <= 128
    shards = {r.shard for r in mix}
    assert shards == set(range(len(shards))) and len(shards) > 5
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_documents_are_counted_from_the_passages_of_the_mix(spark, sf0001, monkeypatch):
    columns, fill = [], mixing.fill_places

    def seen(*args):
        mix = fill(*args)
        columns.extend(mix.columns)
        return mix

    monkeypatch.setattr(mixing, "fill_places", seen)
    jobs.mixed_documents(spark, sf0001)
    assert "passage" in columns


def test_copies_of_a_document_each_fill_places(spark):
    # Numbered words, made up for the test.
    docs = spark.createDataFrame([(i // 2, " ".join(f"w{i // 2}_{n}" for n in range(200)), "a") for i in range(20)], "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs).collect()
    assert sum(r.words for r in mix) == 4000 and len({(r.start, r["first"]) for r in mix}) == len(mix)
    assert all(r.passage.split(" ") == [f"w{r.kept.doc_id}_{n}" for n in range(r["first"], r["first"] + r.words)] for r in mix)


def test_texts_take_no_part_in_the_layout(spark, odd_docs):
    assert not {"text", "passage"} & set(mixing.lay_out(odd_docs.withColumn("source", F.lit("a"))).columns)
