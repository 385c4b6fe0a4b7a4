"""Stored results equal those of the jobs that compute one table each."""

from __future__ import annotations

from clusterwatch import jobs
from clusterwatch.plans.results import RESULT_TABLES, write_results
from clusterwatch.sources.detector import load_detector
from clusterwatch.sources.tables import read_table


def test_written_tables_equal_their_jobs(spark, sf0001, tmp_path):
    arguments = (read_table(spark, sf0001, "conn_records"), load_detector(spark, sf0001, 101), read_table(spark, sf0001, "label_vocab"), str(tmp_path))
    write_results(*arguments)
    counts = dict(map(tuple, write_results(*arguments).collect()))
    assert counts == dict(zip(RESULT_TABLES, (38, 4, 4, 36, 4), strict=True))
    for name in RESULT_TABLES:
        stored, wanted = spark.read.parquet(f"{tmp_path}/{name}.parquet"), getattr(jobs, name)(spark, sf0001)
        rounded = lambda df: sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())
        assert stored.columns == wanted.columns and rounded(stored) == rounded(wanted)
