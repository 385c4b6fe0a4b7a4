"""Label predicates and the seeded splits."""

from pyspark.sql import functions as F

from clusterwatch.operators import splits
from clusterwatch.sources.tables import read_table

# Labels made up for the test: exact, case, white-space and invisible-character variants.
LABELS = [(1, "normal."), (2, "Normal."), (3, "normalX"), (4, None), (5, " normal."),
          (6, "normal.\u200b"), (7, "flood."), (8, "normal")]


def test_label_predicates(spark):
    df = spark.createDataFrame(LABELS, "conn_id long, label string")
    normal = {r["conn_id"] for r in splits.filter_normal(df).collect()}
    anomalous = {r["conn_id"] for r in splits.filter_anomalous(df).collect()}
    assert normal == {1}
    assert anomalous == {2, 3, 5, 6, 7, 8}


def test_split_is_stable_under_repartitioning(spark, sf001):
    records = read_table(spark, sf001, "conn_records").select("conn_id")
    a = {(r[0], r[1]) for r in splits.weighted_split(records).select("conn_id", "split").collect()}
    b = {(r[0], r[1]) for r in splits.weighted_split(records.repartition(7, "conn_id")).select("conn_id", "split").collect()}
    assert a == b
    shares = {s: sum(1 for _, x in a if x == s) / len(a) for s in ("train", "eval", "test")}
    assert abs(shares["train"] - 0.65) < 0.03 and abs(shares["eval"] - 0.15) < 0.03


def test_bucket_matches_hash_definition(spark):
    import hashlib
    ids = [0, 1, 17, 123456789, 2**40]
    df = spark.createDataFrame([(i,) for i in ids], "conn_id long")
    got = {r["conn_id"]: r["bucket"] for r in splits.weighted_split(df).collect()}
    for i in ids:
        want = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100
        assert got[i] == want


def test_one_class_split_discards_anomalous_training(spark, sf001):
    records = read_table(spark, sf001, "conn_records")
    out = splits.one_class_split(records)
    assert out.where((F.col("split") == "train") & ~F.col("is_normal")).count() == 0
    counts = {(r["split"], r["is_normal"]): r["n_rows"] for r in splits.split_counts(records).collect()}
    assert len(counts) == 6
    assert sum(counts.values()) == records.where(F.col("label").isNotNull()).count()
    assert out.count() == sum(v for (s, n), v in counts.items() if n or s != "train")


def test_keyless_split_covers_input_once(spark, sf001, tmp_path):
    items = read_table(spark, sf001, "lineitem")
    parts = {r["part"]: r["n_rows"] for r in splits.keyless_split(items, str(tmp_path / "a")).collect()}
    again = {r["part"]: r["n_rows"] for r in splits.keyless_split(items, str(tmp_path / "b")).collect()}
    total = items.count()
    assert parts == again and sum(parts.values()) == total
    for name, w in zip(("train", "eval", "test"), (0.65, 0.15, 0.20)):
        assert abs(parts[name] / total - w) < 0.02
