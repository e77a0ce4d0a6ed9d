"""The salted joins equal plain joins, NULL keys and repeated keys included."""

from __future__ import annotations

import pytest

from usagelens.operators.skew import hot_keys, skew_join, skew_left_join_right_hot


def _frames(spark):
    # One hot key (a, 1) with many rows, repeated keys on the other side and NULL keys.
    big = [("a", 1, i) for i in range(40)] + [("a", 2, 100), ("b", 1, 101), (None, 1, 102), ("a", None, 103)]
    small = [("a", 1, "x"), ("a", 1, "y"), ("b", 1, "z"), ("c", 9, "w"), (None, 1, "n")]
    return (
        spark.createDataFrame(big, "org string, k long, v long"),
        spark.createDataFrame(small, "org string, k long, s string"),
    )


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_equals_plain_join(spark, how):
    big, small = _frames(spark)
    plain = big.join(small, ["org", "k"], how)
    salted = skew_join(big, small, ["org", "k"], how, min_rows=5)
    assert _rows(salted.select(*plain.columns)) == _rows(plain)


def test_left_join_with_hot_right_side(spark):
    big, small = _frames(spark)
    plain = small.join(big, ["org", "k"], "left")
    salted = skew_left_join_right_hot(small, big, ["org", "k"], min_rows=5)
    assert _rows(salted.select(*plain.columns)) == _rows(plain)


def test_hot_rows_spread_over_salts(spark):
    big, small = _frames(spark)
    from usagelens.operators import skew

    hot = skew.hot_keys(big, ["org", "k"], 5)
    salted = skew._salted(big, hot, ["org", "k"])
    salts = {r[0] for r in salted.where("org = 'a' AND k = 1").select("_salt").collect()}
    assert len(salts) > 1


def test_hotter_keys_get_more_salts(spark):
    rows = [("a", 1)] * 1000 + [("a", 2)] * 100 + [("a", 3)] * 10 + [("a", 4)] * 9
    found = hot_keys(spark.createDataFrame(rows, "org string, k long"), ["org", "k"], 10)
    assert {r["k"]: r["_salts"] for r in found.collect()} == {1: 101, 2: 11, 3: 2}


def test_hot_key_holding_a_third_of_rows_is_spread(spark):
    # A made-up visit table where one user holds a third of all rows.
    from pyspark.sql import functions as F

    n = 30_000
    big = spark.range(n).select(
        F.lit("a").alias("org"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") + 100).alias("k"),
        F.col("id").alias("v"),
    )
    small = spark.range(200_000).select(F.lit("a").alias("org"), F.col("id").alias("k"), F.lit("x").alias("s"))
    old_aqe = spark.conf.get("spark.sql.adaptive.enabled")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_bcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = skew_join(big, small, ["org", "k"], "inner", min_rows=1_000)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        plain = big.join(small, ["org", "k"], "inner")
        plain_sizes = [r["count"] for r in plain.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old_aqe)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old_bcast)
    assert sum(sizes) == sum(plain_sizes) == n
    assert max(plain_sizes) >= n // 3
    assert max(sizes) < n // 6
