"""Constant features, positions outside a model, unfinished fits, and topic offsets that are left out or go on."""

import pytest
from pyspark.sql import functions as F
from sensorflow.plans.readings import feature_correlations
from sensorflow.sources.topic import next_start_offsets, publish, read_topic_stream, record_offsets


def test_correlation_with_a_constant_is_null(spark, sf0001, scratch):
    readings = spark.read.parquet(f"{sf0001}/readings.parquet").withColumn("Light", F.lit(0.1))
    readings.write.parquet(f"{scratch}/readings.parquet")
    for r in feature_correlations(spark, scratch).collect():
        assert (r["r"] is None) == ("Light" in (r["feature_a"], r["feature_b"]))


def test_offsets_keep_earlier_records(spark, scratch):
    schema = "kafka_partition int, kafka_offset long"
    record_offsets(spark.createDataFrame([(0, 5), (1, 9)], schema), f"{scratch}/read")
    record_offsets(spark.createDataFrame([], schema), f"{scratch}/read")
    record_offsets(spark.createDataFrame([(0, 3), (1, 12)], schema), f"{scratch}/read")
    assert next_start_offsets(spark, f"{scratch}/read") == {0: 6, 1: 13}


def test_partitions_without_a_start_are_read_whole(spark, sf0001, scratch):
    stream = read_topic_stream(spark, folder=sf0001, table="messages", starting_offsets={0: 1 << 60})
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/c")
    query.trigger(availableNow=True).start(f"{scratch}/out").awaitTermination()
    expected = spark.read.parquet(f"{sf0001}/messages.parquet").where("kafka_partition != 0").count()
    assert spark.read.parquet(f"{scratch}/out").count() == expected > 0


def test_a_second_publish_continues_the_offsets(spark, scratch):
    rows = spark.range(10).selectExpr("cast(id as string) AS value").repartition(3)
    for times in (1, 2):
        publish(rows, "points", folder=f"{scratch}/topic")
        places = spark.read.parquet(f"{scratch}/topic").select("kafka_partition", "kafka_offset").collect()
        assert len(set(places)) == 10 * times
