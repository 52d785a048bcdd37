"""The Kafka and Elasticsearch paths hand their work to Spark's connectors.

The connectors are not installed here, so these tests only check that each
path asks Spark for the right data source and fails loudly without it.
"""

import pytest
from tapeline.sinks.topic import publish
from tapeline.sources.streams import bar_topic, tick_topic


def test_topic_readers_use_the_kafka_source(spark):
    for reader in (bar_topic, tick_topic):
        with pytest.raises(Exception, match="(?i)kafka"):
            reader(spark, "localhost:9092")


def test_kafka_publish_needs_brokers_and_the_kafka_sink(spark):
    messages = spark.createDataFrame([("KVX", "[]")], "key string, value string")
    with pytest.raises(ValueError):
        publish(messages, "bars_1m")
    with pytest.raises(Exception, match="(?i)kafka"):
        publish(messages, "bars_1m", bootstrap_servers="localhost:9092")
