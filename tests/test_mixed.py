"""Clusters over numbers and categories."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterwatch.operators.features import fit_ranges, scaled_cols, training_rows
from clusterwatch.plans import mixed
from clusterwatch.schema import CATEGORICAL_COLUMNS
from clusterwatch.sources.tables import read_table


def test_centres_settle_and_costs_fall(spark):
    rng = np.random.default_rng(2)
    kinds = rng.integers(0, 3, 600)
    # Numbers tell two groups apart; only the category tells the third.
    numbers = np.where(kinds[:, None] == 2, 5.0, 0.0) + rng.normal(size=(600, 2)) * 0.2
    rows = [(row.tolist(), ["=ab"[:2] if kind == 1 else "=c", "", f"={i % 7}"]) for i, (row, kind) in enumerate(zip(numbers, kinds, strict=True))]
    table = spark.createDataFrame(rows, "features array<double>, categories array<string>").cache()
    centres, costs, totals = mixed.fit_mixed(table, 3, weight=4.0)
    assert all(later <= earlier * (1 + 1e-12) for earlier, later in zip(totals, totals[1:])) and sum(costs.values()) == pytest.approx(totals[-1])
    found = [r.cluster for r in centres.nearest(table).select("cluster").collect()]
    assert len(set(zip(found, kinds.tolist(), strict=True))) == 3


def test_stored_centres_follow_from_their_members(spark, sf0001, tmp_path):
    records = read_table(spark, sf0001, "conn_records")
    got = {r.cluster: r for r in mixed.train_mixed(records, str(tmp_path / "run")).collect()}
    train = training_rows(records, keep=CATEGORICAL_COLUMNS)
    ranges, n = fit_ranges(train)
    members, squares = defaultdict(list), defaultdict(list)
    for row in train.select(F.array(*scaled_cols(ranges)).alias("x"), *CATEGORICAL_COLUMNS).collect():
        values = tuple(None if row[c] is None else row[c].strip(" ").lower() for c in CATEGORICAL_COLUMNS)
        apart = {c: sum((a - b) ** 2 for a, b in zip(row.x, r.center, strict=True)) + sum(v != r[name] for v, name in zip(values, CATEGORICAL_COLUMNS, strict=True))
                 for c, r in got.items()}
        nearest = min(apart, key=lambda c: (apart[c], c))
        members[nearest].append((row.x, values))
        squares[nearest].append(apart[nearest])
    assert sum(r.n_members for r in got.values()) == n and len(got) == 4
    for c, r in got.items():
        assert r.n_members == len(members[c]) and r.cost == pytest.approx(sum(squares[c]))
        assert r.threshold == pytest.approx(np.percentile(np.sqrt(squares[c]), 97, method="weibull"))
        assert np.abs(np.mean([x for x, _ in members[c]], axis=0) - r.center).max() < 1e-3
        for i, name in enumerate(CATEGORICAL_COLUMNS):
            counts = Counter(values[i] for _, values in members[c])
            assert counts[r[name]] == max(counts.values())
    report = spark.read.parquet(str(tmp_path / "run" / "report.parquet")).collect()
    assert len(report) == 4 and all(r.correct + r.incorrect == r.total > 0 for r in report)


def test_no_task_reads_more_than_its_part(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(mixed, "PART_ROWS", 100)
    sizes = []
    fit = mixed.fit_mixed

    def measured(rows, *args):
        sizes.extend(r[0] for r in rows.groupBy(F.spark_partition_id()).count().select("count").collect())
        return fit(rows, *args)

    monkeypatch.setattr(mixed, "fit_mixed", measured)
    mixed.train_mixed(read_table(spark, sf0001, "conn_records"), str(tmp_path / "run"), k=2)
    assert sum(sizes) > 300 and max(sizes) < 200
