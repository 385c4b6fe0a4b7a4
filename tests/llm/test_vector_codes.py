"""Vector codes against a plain product quantization."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from clusterwatch.llm import jobs, vector_codes


def plain_codes(rows, parts=16, entries=64, rounds=2):
    kept = [(i, [math.floor(256 * x) for x in vector], label) for i, vector, label in rows
            if vector and all(x is not None and math.isfinite(x) for x in vector)]
    kept.sort(key=lambda row: row[0])
    width = len(kept[0][1]) // parts
    part = lambda vector, p: vector[p * width:(p + 1) * width]
    books = [[part(vector, p) for _, vector, _ in kept[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    assign = lambda vector: [min((apart(part(vector, p), entry), e) for e, entry in enumerate(books[p])) for p in range(parts)]
    for _ in range(rounds):
        members = defaultdict(list)
        for _, vector, _ in kept:
            for p, (_, e) in enumerate(assign(vector)):
                members[p, e].append(part(vector, p))
        for (p, e), points in members.items():
            books[p][e] = [sum(column) // len(points) for column in zip(*points, strict=True)]
    found = [(i, label, assign(vector)) for i, vector, label in kept]
    errors = defaultdict(int)
    for _, label, nearest in found:
        errors[label] += sum(d for d, _ in nearest)
    checksum = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, "".join(f"{e:02x}" for _, e in nearest), sum(d for d, _ in nearest), errors[label], checksum)
                  for i, label, nearest in found)


def test_codes_match_a_plain_version(spark, data_root):
    for name in ("sf0.001", "odd"):
        rows = spark.read.parquet(f"{data_root}/{name}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
        got = jobs.vector_codes_by_label(spark, f"{data_root}/{name}").collect()
        assert sorted(map(tuple, got)) == plain_codes(map(tuple, rows))


@pytest.mark.parametrize("spread", [3.0, 0.02])
def test_blocks_of_close_and_repeated_vectors(spark, folder, spread):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(9, 32)) * 4
    vectors = (centres[rng.integers(0, 9, 700)] + rng.normal(size=(700, 32)) * spread).tolist()
    vectors[100:400] = [vectors[0]] * 300
    rows = [(i, vector, i % 3 or None) for i, vector in enumerate(vectors)]
    rows += [(-1, None, 1), (-2, [None] * 32, 1), (-3, [math.nan] * 32, 2), (-4, [math.inf] + [0.0] * 31, None), (-5, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, jobs.vector_codes_by_label(spark, folder(embeddings=table)).collect())) == plain_codes(rows)


def test_no_vectors(spark, folder):
    empty = spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int")
    assert jobs.vector_codes_by_label(spark, folder(embeddings=empty)).count() == 0


def test_hilbert_order_steps_to_a_neighbour():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3) * 255 // 7
    steps = np.abs(np.diff(grid[vector_codes.hilbert_order(grid)], axis=0))
    assert ((steps > 0).sum(1) == 1).all() and steps.max() <= 37
