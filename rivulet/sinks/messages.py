"""Publishing rows as JSON messages.

A message is ``(msg_key, msg_value)``: here a null key and a JSON object of
every column by name, timestamps as ISO-8601 text with microseconds and null
columns left out. :func:`publish_json` writes them to a topic, either through
Spark's Kafka sink (when the connector is on the classpath) or to a topic
folder, ``<folder>/topic=<name>``, that stands in for a broker where none is
reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def json_messages(df: DataFrame, key: str | None = None) -> DataFrame:
    """(msg_key, msg_value) with every column of ``df`` in the JSON value."""
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"timestampFormat": ISO_MICROS, "ignoreNullFields": "true"})
    msg_key = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(msg_key.alias("msg_key"), value.alias("msg_value"))


def kafka_write_options(brokers: str, topic: str, extra: dict | None = None) -> dict:
    """Options for ``df.write.format('kafka')``; brokers and topic are required."""
    if not brokers or not topic:
        raise ValueError("publishing needs brokers and a topic")
    return {"kafka.bootstrap.servers": brokers, "topic": topic, **(extra or {})}


def publish_json(
    df: DataFrame, topic: str, brokers: str | None = None, folder_sink: str | None = None, key: str | None = None
) -> None:
    """Publish every row of ``df`` as a JSON message to ``topic``."""
    messages = json_messages(df, key)
    if brokers:
        kafka = messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        kafka.write.format("kafka").options(**kafka_write_options(brokers, topic)).save()
        return
    if not folder_sink:
        raise ValueError("give brokers or a topic folder")
    messages.withColumn("topic", F.lit(topic)).write.mode("append").partitionBy("topic").parquet(folder_sink)
