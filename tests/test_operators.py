"""Operators checked against plain versions of their rules on built rows."""

from collections import Counter

from pyspark.sql import functions as F

from gavel.operators.denorm import with_all_matches


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_with_all_matches_equals_left_join(spark):
    # Key 1 is hot, key 3 repeats on the base, None never matches, 9 is only on the side.
    base = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "c"), (3, "c"), (None, "n"), (4, "d")], "k bigint, b string"
    )
    side = spark.createDataFrame(
        [(1, float(i)) for i in range(50)] + [(3, 0.5), (3, 0.5), (None, 7.0), (9, 9.0)],
        "k bigint, v double",
    )
    got = with_all_matches(base, "k", side)
    assert got.columns == ["k", "b", "v"]
    assert _rows(got) == _rows(base.join(side, "k", "left"))


def test_with_all_matches_lets_a_hot_key_be_split(spark):
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    saved = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        base = spark.range(0, 200).select(F.col("id").alias("k"), (F.col("id") * 2).alias("b"))
        # A third of the side's rows share key 0.
        side = spark.range(0, 30_000).select(
            F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 200).alias("k"),
            F.col("id").alias("v"),
        )
        got = with_all_matches(base, "k", side)
        assert got.count() == base.join(side, "k", "left").count()
        got.collect()
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
