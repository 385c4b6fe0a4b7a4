"""Clusterings for many k at once, against what k-means promises."""

from __future__ import annotations

import numpy as np
import pytest
from clusterwatch.plans import experiment
from clusterwatch.sources.detector import Detector, Ranges, load_detector, save_detectors
from clusterwatch.sources.tables import read_table


def test_detectors_of_a_sweep_are_stored(spark, sf0001, tmp_path):
    experiment.k_sweep(read_table(spark, sf0001, "conn_records"), str(tmp_path), ks=(2, 4))
    for k in (2, 4):
        det = load_detector(spark, str(tmp_path / "models"), k)
        assert (det.k, len(det.centres), len(det.thresholds)) == (k, k, k)


def test_many_detectors_are_stored_as_one_table_each(spark, tmp_path, monkeypatch):
    ranges, made, create = Ranges(("a",), (0.0,), (1.0,)), [], type(spark).createDataFrame
    monkeypatch.setattr(type(spark), "createDataFrame", lambda self, *args, **more: made.append(1) or create(self, *args, **more))
    save_detectors(spark, [Detector(k, ranges, tuple(range(k)), ((0.5,),) * k, k) for k in range(1, 9)], str(tmp_path))
    counts = [spark.read.parquet(str(path)).count() for path in sorted(tmp_path.glob("*.parquet"))]
    assert len(made) == 3 and counts == [36, 8, 36]


def test_labelled_records_are_parsed_once_for_all_k(spark, sf0001, tmp_path):
    records, vocab = (read_table(spark, sf0001, name) for name in ("conn_records", "label_vocab"))
    counts = experiment.sweep_label_counts(records, vocab, str(tmp_path), ks=(2, 3))
    stored = spark.read.parquet(str(tmp_path / "labelled.parquet"))
    assert stored.count() == records.where("label is not null").count() and counts.count() == 5 * vocab.count()
