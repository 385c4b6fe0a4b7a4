"""Operators on whole texts against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tokenizers
import xxhash

from clusterwatch import session
from clusterwatch.llm import decontamination, jobs, kneser_ney, language_id, packing, repeats, secret_scan, simhash
from clusterwatch.sources.tables import read_table

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def texts(spark, folder):
    return [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes) > 0)


def plain_groups(bits):
    """The smallest id in reach over links of three bits."""
    ids = sorted(bits)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            least = min(group[b] for b in ids if (bits[a] ^ bits[b]).bit_count() <= 3)
            changed |= least != group[a]
            group[a] = least
    return group


def test_near_duplicates_match_all_pairs(spark, sf0001):
    docs = dict(texts(spark, sf0001))
    bits = {i: plain_fingerprint(text) for i, text in docs.items()}
    want = plain_groups(bits)
    got = jobs.near_duplicate_texts(spark, sf0001).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{bits[i]:016x}", want[i]) for i in docs}


def test_every_shingle_of_a_long_text_counts(monkeypatch):
    # Word i is made up so that every shingle differs.
    words = [f"w{i}" for i in range(2 * simhash._ROUND + 5)]
    hashed, digest = [], xxhash.xxh64_digest
    monkeypatch.setattr(simhash.xxhash, "xxh64_digest", lambda run, seed: hashed.append(run) or digest(run, seed))
    assert simhash.fingerprint(" ".join(words)) == plain_fingerprint(" ".join(words))
    assert hashed == [" ".join(words[i:i + 3]).encode() for i in range(len(words) - 2)]


def test_fingerprint_chains_are_linked(spark):
    chain = [(0xF0 << 56) ^ ((1 << 2 * i) - 1) for i in range(20)]  # neighbours differ in two bits
    values = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in chain], "bits long")
    links = simhash.linked_fingerprints(values)
    assert simhash.connected_components(links).select("component").distinct().count() == 1


@pytest.mark.parametrize("long_list", [4, 4096])
def test_links_connect_what_all_pairs_connect(spark, long_list):
    rng = np.random.default_rng(3)
    values = {int(v) for v in rng.integers(0, 1 << 63, 20)}
    for _ in range(3):  # neighbours of neighbours, some one bit too far
        values |= {v ^ sum(1 << int(bit) for bit in rng.choice(64, rng.integers(1, 6), replace=False)) for v in values}
    signed = {int(np.uint64(v).astype(np.int64)): v for v in values}
    links = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "bits long"), long_list=long_list)
    got = dict(simhash.connected_components(links).collect())
    want = plain_groups(signed)
    assert {v: got.get(v, v) for v in signed} == want and len(set(want.values())) < len(want)


def test_odd_rows_give_a_row_each(spark, odd_docs, folder):
    where = folder(documents=odd_docs, benchmark=spark.createDataFrame([(1, None), (2, "cat sat")], "item_id long, text string"))
    for job in (jobs.near_duplicate_texts, jobs.document_languages, jobs.secret_findings, jobs.benchmark_overlap,
                jobs.language_model_scores, jobs.repeated_passages):
        assert sorted(r[0] for r in job(spark, where).collect()) == [1, 2, 3, 3, 4, 5, 6, 7]
    empty = odd_docs.limit(0)
    for found in (simhash.near_duplicates(empty), repeats.without_repeats(empty), secret_scan.scan_secrets(empty),
                  decontamination.contamination(empty, read_table(spark, where, "benchmark")),
                  language_id.identify(empty, language_id.fit_prototypes(empty)),
                  kneser_ney.score_texts(odd_docs, kneser_ney.train(empty)).where("score > 0")):
        assert found.count() == 0


def test_languages_of_held_out_texts(spark, sf001):
    found = jobs.document_languages(spark, sf001).join(read_table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id").collect()
    held_out = [r for r in found if r.held_out]
    assert {r.doc_id for r in held_out} == {r.doc_id for r in found if zlib.crc32(str(r.doc_id).encode()) % 3 == 1}
    assert sum(r.lang == r.lang_pred for r in held_out) > 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_without_letters_have_no_language(spark):
    model = {"xx": language_id.text_vectors(["abc"])[0]}
    assert language_id.closest([None, "", "12 !?", "a"], model)[0] == ["und", "und", "und", "xx"]


# All credentials here are made up for the test.
SECRETS = [
    'password = "hunter2hunter2"; API_KEY: short', "AKIA" + "B" * 12 + " AKIA" + "C" * 11, "f" * 32 + "g" + "a" * 31,
    "token=token=abcdefgh", "pas\u017fword=abcdefghij", "-----BEGIN PRIVATE KEY-----\nAAAA\n-----END PRIVATE KEY-----", "",
]


def test_secrets_match_a_full_scan():
    for text, found in zip(SECRETS, secret_scan.find_spans(SECRETS), strict=True):
        want = [(m.start(), order, m.end()) for order, rule in enumerate(secret_scan.RULES) for m in rule.compiled().finditer(text)
                if len(m[rule.group]) >= rule.least]
        assert found == [(s, e, secret_scan.RULES[order].kind) for s, order, e in sorted(want)]
    kinds = [[kind for *_, kind in found] for found in secret_scan.find_spans(SECRETS)]
    assert kinds == [["assign"], ["access"], ["hex"], ["assign"], [], ["private_key"], []]
    assert secret_scan.redact(SECRETS[0], secret_scan.find_spans(SECRETS[:1])[0]) == '[SECRET]"; API_KEY: short'


def plain_overlap(docs, items):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
    windows = {}
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    out = []
    for doc, text in docs:
        words, hit, found = split(text), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(words) - size + 1):
                if known := windows.get(tuple(words[i:i + size])):
                    hit |= set(range(i, i + size))
                    found |= known
        out.append((doc, len(words), len(hit), len(found), sha(",".join(sorted(map(str, found)))), bool(hit)))
    return sorted(out, key=str)


def test_benchmark_overlap_matches_all_windows(spark, sf001, folder):
    items = [(r.item_id, r.text) for r in read_table(spark, sf001, "benchmark").collect()]
    assert rows(jobs.benchmark_overlap(spark, sf001)) == plain_overlap(texts(spark, sf001), items)
    made = [(1, "The cat Sat on É mat"), (2, None), (3, "x cat y"), (4, " ".join(map(str, range(30)))), (5, "cat " * 40)]
    items = [(1, "cat"), (2, "cat sat"), (3, None), (4, " ".join(map(str, range(5, 17)))), (5, "on é"), (6, "on É"), (7, "!"), (8, "cat " * 12)]
    where = folder(documents=spark.createDataFrame(made, "doc_id long, text string"),
                   benchmark=spark.createDataFrame(items, "item_id long, text string"))
    assert rows(jobs.benchmark_overlap(spark, where)) == plain_overlap(made, items)


def plain_repeats(docs):
    data = [(i, (text or "").encode()) for i, text in docs]
    count = Counter(text[k:k + 200] for _, text in data for k in range(len(text) - 199))
    out = []
    for i, text in data:
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - 199):
            if count[text[k:k + 200]] > 1:
                gone[k:k + 200] = True
        runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0])
        out.append((i, len(text), int(gone.sum()), runs, sha(np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes())))
    return sorted(out, key=str)


def test_repeats_match_all_stretches(spark, sf0001, folder):
    assert rows(jobs.repeated_passages(spark, sf0001)) == plain_repeats(texts(spark, sf0001))
    random = np.random.default_rng(1)
    new = lambda n: "".join(random.choice(list("abcdefgh é"), n))
    almost, passage, long = new(190), new(230), new(5000)
    made = [almost + "x", new(30) + almost + "y", passage + new(10), "ab " * 500, "a" * 199, "a" * 201, "b" * 200, long, long,
            long[:2500] + "!" + long[2500:], new(300) + long[100:320] + new(300), None, ""]
    made += [new(random.integers(400)) + passage + new(random.integers(400)) for _ in range(2 * repeats.CROWD)]
    docs = list(enumerate(made))
    assert rows(jobs.repeated_passages(spark, folder(documents=spark.createDataFrame(docs, "doc_id long, text string")))) == plain_repeats(docs)


def test_language_model_counts_and_chances(spark, sf0001):
    docs = {i: (text or "").encode().lower().split() + [b"\n"] for i, text in texts(spark, sf0001)}
    held_out = {i for i in docs if zlib.crc32(str(i).encode()) % 5 == 1}
    count = Counter(word for i, words in docs.items() if i not in held_out for word in words)
    total = sum(count.values())
    gain = 0
    for r in jobs.language_model_scores(spark, sf0001).collect():
        words = docs[r.doc_id]
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in count for w in words), total)
        assert r.base_score == pytest.approx(base)
        gain += (r.score - r.base_score) * (r.doc_id in held_out)
    assert gain > 0


def test_language_model_in_a_store_that_only_spark_reads(spark, odd_docs, tmp_path, monkeypatch):
    want = rows(kneser_ney.score_texts(odd_docs, kneser_ney.train(odd_docs)))
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.models.link./shared", tmp_path.as_uri())
    monkeypatch.setattr(session, "shared_dir", lambda spark: "viewfs://models/shared")
    model = kneser_ney.train(odd_docs)
    assert all(path.startswith("viewfs:") for path in model.words.files.values())
    got = rows(kneser_ney.score_texts(odd_docs, model))
    assert got == want and len(got) == odd_docs.count()


def test_model_chances_of_next_words_add_up_to_one(spark):
    model = kneser_ney.train(spark.createDataFrame([(t,) for t in ("a b a c", "a b b d", "c a", "b a c d e", "a")], "text string"))
    code = lambda word: xxhash.xxh64_intdigest(word) >> 32
    words = np.array([code(word) for word in (b"a", b"b", b"c", b"d", b"e", kneser_ney.END, b"new")], np.uint64)
    for before in words:
        chances = model.chances(np.full(len(words), before), words)
        assert chances.sum() == pytest.approx(1) and chances.min() > 0


def test_pipeline_keeps_and_cleans(spark, sf0001):
    pipeline = pytest.importorskip("corpus_pipeline")
    out = pipeline.run(spark, sf0001).collect()
    used = Counter()
    for r in out:
        used[r.sequence_id] += r.length
    assert out and max(used.values()) <= 1024 and os.environ["TOKENIZER_DIR"]


def test_pipeline_returns_the_tokens(spark, monkeypatch):
    pipeline = pytest.importorskip("corpus_pipeline")
    monkeypatch.setattr(packing, "_TEXTS", 2)
    texts = ["the cat sat", None, "on the mat " * 900, "the cat sat", "a dog"]
    docs = spark.createDataFrame([(i // 2, text) for i, text in enumerate(texts)], "doc_id long, text string")
    vocabulary = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = [(i // 2, start, ids.tolist()) for i, text in enumerate(texts)
            for start, ids in packing.cut(np.array([*vocabulary.encode(text or "", add_special_tokens=False).ids, 2]))]
    out = pipeline.packed(spark, docs, "").collect()
    assert sorted((r.doc_id, r.start, r.ids) for r in out) == sorted(want)
    taken = [(r.sequence_id, r.offset + i) for r in out for i in range(r.length)]
    assert len(taken) == len(set(taken)) == sum(len(r.ids) for r in out) and max(place for _, place in taken) < 1024


def test_pipeline_keeps_unlabelled_texts(spark, odd_docs):
    pipeline = pytest.importorskip("corpus_pipeline")
    kept = pipeline.identified_language(spark, odd_docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [3, 3, 5, 6, 7]


def test_pipeline_drops_only_contaminated_texts(spark, folder):
    pipeline = pytest.importorskip("corpus_pipeline")
    passage = "one two three four five six seven eight nine ten"
    data = folder(benchmark=spark.createDataFrame([(1, passage)], "item_id long, text string"))
    rows = [(None, f"so {passage}"), (None, "clean"), (1, passage), (1, "clean too"), (1, None), (2, "other")]
    kept = pipeline.without_benchmark(spark, spark.createDataFrame(rows, "doc_id long, text string"), data).collect()
    assert {tuple(r) for r in kept} == {(None, "clean"), (1, "clean too"), (1, None), (2, "other")}
