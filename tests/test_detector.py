"""Loading, validating and storing detectors."""

import pytest

from clusterwatch.schema import NUMERIC_FEATURES
from clusterwatch.sources.detector import RANGES_SCHEMA, load_detector, read_ranges


def _ranges(spark, rows):
    return spark.createDataFrame(rows, RANGES_SCHEMA)


def _rows(model=7, width=38):
    return [(model, i + 1, NUMERIC_FEATURES[i], 0.0, float(i)) for i in range(width)]


def test_width_must_match(spark):
    with pytest.raises(ValueError):
        read_ranges(_ranges(spark, _rows(width=37)), 7)


def test_copies_count_once_and_conflicts_fail(spark):
    rows = _rows()
    got = read_ranges(_ranges(spark, rows + rows[:5]), 7)
    assert got.hi == tuple(float(i) for i in range(38))
    bad = rows + [(7, 1, NUMERIC_FEATURES[0], 0.0, 99.0)]
    with pytest.raises(ValueError):
        read_ranges(_ranges(spark, bad), 7)


def test_stored_detector_round_trip(spark, sf0001, tmp_path):
    det = load_detector(spark, sf0001, 101)
    det.save(spark, str(tmp_path / "m"))
    again = load_detector(spark, str(tmp_path / "m"), 101)
    assert again.ranges == det.ranges and again.centres == det.centres
    assert again.clusters == det.clusters and again.thresholds == det.thresholds
    with pytest.raises(Exception):
        det.save(spark, str(tmp_path / "m"))
