"""Salted joins give the rows of plain joins while spreading a hot key over several tasks."""

from pyspark.sql import functions as F

from orderpay.operators.skew import SALT, hot_keys, salted_join


def _large(spark):
    # made-up keys: 'hot' holds half of the rows; each row is distinct through its index
    return spark.range(0, 20_000, numPartitions=8).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 500).cast("string")))
        .alias("key"),
        F.col("id").alias("v"),
    )


def _small(spark):
    rows = [("hot", "a"), ("hot", "b"), ("k1", "c"), ("k2", "d"), ("k2", "e"), ("missing", "f")]
    return spark.createDataFrame(rows, "key string, w string")


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hot_keys_finds_the_hot_key_with_several_salts(spark):
    hot = {r.key: r._salts for r in hot_keys(_large(spark), "key", partitions=8).collect()}
    assert set(hot) == {"hot"} and hot["hot"] >= 4


def test_salted_inner_join_equals_plain_join(spark):
    large, small = _large(spark), _small(spark)
    salted = salted_join(small, large, "key", hot=hot_keys(large, "key", partitions=8))
    assert salted.select(SALT).distinct().count() > 1
    _same(salted.drop(SALT).select("key", "w", "v"), small.join(large, "key").select("key", "w", "v"))


def test_salted_left_join_keeps_every_large_row(spark):
    large, small = _large(spark), _small(spark)
    salted = salted_join(small, large, "key", how="large_left", hot=hot_keys(large, "key", partitions=8))
    _same(salted.drop(SALT).select("key", "v", "w"), large.join(small, "key", "left").select("key", "v", "w"))


def test_salted_anti_join_equals_plain_anti_join(spark):
    large, small = _large(spark), _small(spark)
    salted = salted_join(small, large, "key", how="large_anti", hot=hot_keys(large, "key", partitions=8))
    _same(salted, large.join(small, "key", "left_anti"))


def test_hot_order_rows_spread_over_tasks(spark):
    large, small = _large(spark), _small(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = salted_join(small, large, "key", hot=hot_keys(large, "key", partitions=8))
        sizes = sorted(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # 20,000 joined rows of the hot key (10,000 rows x 2 matches) would sit in one task without salts
    assert sizes[-1] < 12_000


def test_rows_without_a_key_are_spread_and_kept(spark):
    large = spark.range(800).selectExpr("cast(null as string) AS key", "id AS v")
    small = spark.createDataFrame([("a", 1), (None, 2)], "key string, s int")
    joined = salted_join(small, large, "key", how="large_left").collect()
    assert len(joined) == 800 and {r.s for r in joined} == {None}
    assert len({r[SALT] for r in joined}) == int(spark.conf.get("spark.sql.shuffle.partitions"))
