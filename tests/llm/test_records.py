"""Archives, conversations, vectors and packing: round trips and comparisons with all pairs."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clusterwatch.llm import chat, jobs, near_vectors, packing
from clusterwatch.sources.tables import read_table

# A made-up record, put inside payloads to mislead the reader.
RECORD = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def plain_archive(pages):
    data = [(i, (html or "").encode()) for i, html in pages]
    first = {}
    for i, html in data:
        first[html] = max(i, first.get(html, i))
    again = lambda i, html: len(html) >= 1000 and first[html] != i
    return sorted((i, len(html), hashlib.sha1(html).hexdigest(), "revisit" if again(i, html) else "response",
                   first[html] if again(i, html) else None) for i, html in data)


def test_archives_round_trip(spark, sf0001, folder):
    made = [(1, None), (2, ""), (3, "x" * 1000), (4, "x" * 1000), (5, "x" * 999), (6, "x" * 999), (7, RECORD + "é"), (8, RECORD),
            (9, "WARC/1.1\r\n" * 3), (10, "\r\n\r\nWARC/1.1\r\n"), (11, RECORD * 300), (12, RECORD * 300)]
    made += [(100 + r.page_id, r.html) for r in read_table(spark, sf0001, "pages").collect()]
    pages = spark.createDataFrame([(i, "http://a.example/b c\r\n", html) for i, html in made], "page_id long, url string, html string")
    where = folder(pages=pages)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        assert sorted(map(tuple, jobs.archived_pages(spark, where).collect())) == plain_archive(made)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


# Turns are made up of the template's control characters.
@given(st.lists(st.tuples(st.text("\\#:</turn> \na"), st.text("\\#</turn>\n a")), max_size=4))
def test_turns_round_trip(turns):
    turns += [("assistant", "".join(text for _, text in turns))]
    formatted, loss = chat.format_turns(turns)
    assert chat.read_turns(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in loss] == [text for role, text in turns if role == "assistant"]


def test_reply_tree_paths_and_ranks(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "good", 2.0), (1, 3, 1, "assistant", "bad", 1.0),
            (1, 4, 2, "user", "thanks", 2.0), (1, 4, 2, "user", "thanks", 2.0), (2, 1, 7, None, None, None)]
    tree = spark.createDataFrame(rows, "conv long, message long, parent long, role string, text string, score double")
    found = {(r.conv, r.branch): [text for _, text in chat.read_turns(r.formatted)] for r in chat.format_conversations(tree, 2).collect()}
    assert found == {(1, 1): ["q", "good", "thanks"], (1, 2): ["q", "bad"], (2, 1): [""]}
    ring = spark.createDataFrame([(1, 1, 2, "", "", 0.0), (1, 2, 1, "", "", 0.0), (1, 3, 1, "", "", 0.0)], tree.schema)
    with pytest.raises(ValueError, match="ring"):
        chat.format_conversations(ring)


def test_a_null_conversation_is_formatted(spark):
    # Turns made up for the test.
    turns = spark.createDataFrame([(None, 0, "user", "q"), (None, 1, "assistant", "a"), (None, 2, "user", "b"), (1, 0, "user", "c")],
                                  "conv_id long, turn long, role string, text string")
    found = {r.conv: [text for _, text in chat.read_turns(r.formatted)] for r in chat.format_conversations(chat.as_replies(turns)).collect()}
    assert found == {None: ["q", "a", "b"], 1: ["c"]}


def test_vectors_match_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.standard_normal((150, 32))
    points = np.concatenate([centres + random.standard_normal((150, 32)) * noise for noise in (0, 0, 0.02, 0.1, 0.15, 0.2)])
    labels = np.tile(np.arange(150) % 3, 6)
    rows = [(i, list(map(float, p.astype(np.float32))), int(label)) for i, (p, label) in enumerate(zip(points, labels, strict=True))]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [float("inf")] * 32, [None] + [1.0] * 31]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000 + i, rows[0][1], None) for i in range(2)]
    found = {r.vec_id: r for r in near_vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([r[1] for r in rows[:900]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    got, want = np.array([found[i].n_links for i in range(900)]), near.sum(1) - 1
    assert (got <= want).all() and got.sum() >= 0.99 * want.sum() and want.sum() > 1000
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in found if i >= 1000)


def test_links_of_a_large_group_are_all_counted(spark):
    rng = np.random.default_rng(4)
    center = rng.standard_normal(16)
    points = center + 0.14 * rng.standard_normal((300, 16)) * np.linalg.norm(center) / 4
    copies = rng.integers(1, 4, 300)
    component = np.arange(300) % 10 // 9  # a large and a small one
    rows = [(i, int(c), int(n), p.tolist()) for i, (c, n, p) in enumerate(zip(component, copies, points, strict=True))]
    members = spark.createDataFrame(rows, "id long, component long, copies long, vector array<double>")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (component[:, None] == component) & ~np.eye(300, dtype=bool)
    assert 0.1 < linked.mean() < 0.9
    for block in (40, 512):
        assert dict(near_vectors.links_inside(members, block=block).collect()) == dict(enumerate((linked @ copies).tolist()))


def test_packing_covers_all_tokens(spark, sf0001):
    vocabulary = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in read_table(spark, sf0001, "documents").collect()}
    out = jobs.packed_documents(spark, sf0001).collect()
    for doc, text in texts.items():
        ids = np.array([*vocabulary.encode(text, add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r.start, r.length, r.ids_crc32) for r in out if r.doc_id == doc)
        assert pieces == [(s, len(p), zlib.crc32(p.tobytes())) for s, p in packing.cut(ids)]
    places = sorted((r.sequence_id, r.offset, r.length) for r in out)
    for (sequence, offset, length), (following, start, _) in zip(places, places[1:]):
        assert start == (offset + length if sequence == following else 0)
    used = len({r.sequence_id for r in out})
    assert max(offset + length for _, offset, length in places) <= 1024
    assert used <= -(-sum(r.length for r in out) // 1024) + 3


def test_special_tokens_in_texts(spark):
    vocabulary = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["<|endoftext|>", "a  <|endoftext|>  b", "x<|endoftext|><|endoftext|>\n\n", "<|endoftext", "<|endoftext|", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = packing.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), keep_ids=True).collect()
    assert {r.doc_id: r.ids for r in out} == {
        i: [*vocabulary.encode(text, add_special_tokens=False).ids, 2] for i, text in enumerate(texts)}


def test_very_long_white_space(spark):
    vocabulary = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    long = 1_000_000
    texts = ["a" + " " * long + "b", "\n" * long + " b \x1c c", "end" + " " * long, "x\n" + "\t" * long + "<|endoftext|>" + "  " * long + "<b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = packing.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).collect()
    for i, text in enumerate(texts):
        ids = np.array([*vocabulary.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert [r.ids_crc32 for r in out if r.doc_id == i] == [zlib.crc32(part.tobytes()) for _, part in packing.cut(ids)]


@given(st.lists(st.integers(1, 1024), max_size=60))
def test_bound_holds_for_best_fit(lengths):
    lengths = np.array(lengths, np.int64)
    sequence, room = packing.best_fit(lengths)
    assert packing.least_sequences(lengths) <= len(room)
    assert (np.bincount(sequence, lengths, len(room)) + room == 1024).all()
    assert packing.least_sequences(np.full(7, 600)) == 7 and packing.least_sequences(np.full(7, 400)) == 4


def test_formatted_conversations(spark, sf0001):
    table = read_table(spark, sf0001, "conversations")
    want = {}
    for r in table.orderBy("conv_id", "turn").collect():
        want.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    for r in jobs.format_check(table.withColumn("score", F.lit("x"))).collect():
        turns = want.pop(r.conv_id)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_chars == sum(len(text) for role, text in turns if role == "assistant")
    assert not want
