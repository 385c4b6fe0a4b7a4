"""Label histograms matched against a vocabulary ignoring case."""

from clusterwatch.operators.profiles import label_counts


def test_first_case_blind_match_takes_the_count(spark):
    vocab = spark.createDataFrame([(1, "A"), (2, "a"), (3, "b")], "pos int, label string")
    records = spark.createDataFrame([(1, "a"), (2, "A"), (3, "c"), (4, None)], "conn_id long, label string")
    got = {r["label"]: r["n"] for r in label_counts(records, vocab).collect()}
    assert got == {"A": 2, "a": 0, "b": 0}
