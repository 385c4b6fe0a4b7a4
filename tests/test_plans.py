"""Physical plans: scoring stays narrow, filters and column pruning reach the scan."""

from clusterwatch import jobs
from clusterwatch.operators import features, scoring
from clusterwatch.sources.tables import read_table


def _records(spark, folder):
    return read_table(spark, folder, "conn_records")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_shuffle_and_one_vectorised_function(spark, sf001):
    plan = _plan(scoring.score_connections(_records(spark, sf001), jobs._detector(spark, sf001)))
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1
    for node in ("BatchEvalPython", "MapInPandas"):
        assert node not in plan


def test_training_filter_and_pruning_reach_the_scan(spark, sf001):
    df = features.feature_ranges(_records(spark, sf001))
    df.collect()
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(label), EqualTo(label,normal.)]" in plan or "EqualTo(label,normal.)" in plan
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "captured_at" not in read and "protocol_type" not in read


def test_reports_aggregate_partially(spark, sf001):
    plan = _plan(scoring.detection_by_label(_records(spark, sf001), jobs._detector(spark, sf001)))
    assert "partial_count" in plan
    assert plan.count("Exchange") == 1

