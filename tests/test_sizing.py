"""Partition counts follow real sizes, and only sides of a known size are broadcast."""

from pyspark.sql import functions as F

from lineorder.plans import sizing


def test_partitions_after_a_checkpointed_join(spark):
    left = spark.range(20_000).select(F.col("id").alias("a"), (F.col("id") % 7).alias("k"))
    joined = left.join(left.select(F.col("a").alias("b"), F.col("k").alias("j")), (F.col("a") == F.col("b")) & (F.col("k") <= F.col("j")))
    stored = sizing.durable(joined)
    assert sizing.partitions_for(stored) == 4
    assert 5 < sizing.partitions_for(stored, target_bytes=100_000) < 40  # 20,000 rows of some 60 bytes


def _broadcasts(df) -> bool:
    return "ResolvedHint (strategy=broadcast)" in df._jdf.queryExecution().analyzed().toString()


def test_long_texts_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTE_LIMIT", 100_000)
    big = spark.range(10).withColumnRenamed("id", "k")
    texts = spark.range(10).select(F.col("id").alias("k"), F.repeat(F.lit("x"), 20_000).alias("text"))
    assert not _broadcasts(sizing.attach_small(big, texts, ["k"], row_bound=10))
    assert not _broadcasts(sizing.attach_small(big, texts, ["k"], row_bound=10, text_bytes=20_000))
    assert _broadcasts(sizing.attach_small(big, texts.withColumn("text", F.substring("text", 1, 9)), ["k"], row_bound=10))
    assert _broadcasts(sizing.attach_small(big, texts.select("k"), ["k"], row_bound=10))
    assert not _broadcasts(sizing.attach_small(big, texts.select("k"), ["k"], row_bound=10_000))
