"""Message topics: Kafka options, Kafka's column layout, and message frames.

Jobs work on a *message frame*: ``topic``, ``kafka_partition``,
``kafka_offset``, ``msg_key``, ``msg_value`` (text) and ``ts``. Spark's Kafka
source yields ``key``/``value`` as binary plus ``topic``, ``partition``,
``offset`` and ``timestamp``; :func:`from_kafka_layout` turns that into a
message frame, so the same jobs run on a live topic or on a table of stored
messages. Spark keeps consumed offsets in the query checkpoint, which is
what makes a restarted query resume without loss or repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "msg_key", "msg_value", "ts"]


def kafka_source_options(
    brokers: str, group_id: str, topics: Sequence[str] | str, starting: str = "earliest", extra: dict | None = None
) -> dict:
    """Options for ``readStream.format('kafka')``; brokers, group and topics are required.

    New partitions of subscribed topics are picked up while the query runs
    (the source re-reads topic metadata every ``partition_discovery_ms``).
    """
    if isinstance(topics, str):
        topics = [t for t in topics.split(",") if t]
    missing = [name for name, value in (("brokers", brokers), ("group id", group_id), ("topics", topics)) if not value]
    if missing:
        raise ValueError(f"topic source needs {', '.join(missing)}")
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    options = {
        "kafka.bootstrap.servers": brokers,
        "kafka.group.id": group_id,
        "subscribe": ",".join(topics),
        "startingOffsets": starting,
        "failOnDataLoss": "true",
        "kafka.metadata.max.age.ms": "10000",
    }
    options.update(extra or {})
    return options


def from_kafka_layout(df: DataFrame) -> DataFrame:
    """Kafka source columns to a message frame (key and value decoded as UTF-8 text)."""
    return df.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("ts"),
    )


def read_kafka(spark: SparkSession, brokers: str, group_id: str, topics: Sequence[str] | str, starting: str = "earliest") -> DataFrame:
    """A live topic as a message frame stream (needs the Kafka connector on the classpath)."""
    options = kafka_source_options(brokers, group_id, topics, starting)
    return from_kafka_layout(spark.readStream.format("kafka").options(**options).load())


def topic_lines(messages: DataFrame, topics: Sequence[str] = ("lines-in",)) -> DataFrame:
    """String values of the given topics as lines, with topic, partition, offset and time."""
    if not topics:
        raise ValueError("at least one topic is required")
    return messages.filter(F.col("topic").isin(list(topics))).select(
        "topic", "kafka_partition", "kafka_offset", "ts", F.col("msg_value").alias("line")
    )


def json_object_text(text) -> F.Column:
    """``text`` re-encoded as compact JSON when it parses as a JSON object, else null."""
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.try_parse_json(text)
    is_object = F.startswith(F.schema_of_variant(parsed), F.lit("OBJECT"))
    return F.when(parsed.isNotNull() & is_object, F.to_json(parsed))


def envelope(messages: DataFrame) -> DataFrame:
    """Decoded key and value JSON with a metadata record of offset, topic and partition."""
    return messages.select(
        json_object_text("msg_key").alias("key_json"),
        json_object_text("msg_value").alias("value_json"),
        F.struct(
            F.col("kafka_offset").alias("offset"), F.col("topic").alias("topic"), F.col("kafka_partition").alias("partition")
        ).alias("metadata"),
    )


def parse_declared(messages: DataFrame, schema: str, keep: Sequence[str] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Declared columns read from each JSON value; missing keys and malformed values give nulls."""
    parsed = F.from_json(F.col("msg_value"), schema, {"mode": "PERMISSIVE"})
    fields = [f.strip().split(" ")[0] for f in schema.split(",")]
    return messages.select(*keep, *[parsed[f].alias(f) for f in fields])
