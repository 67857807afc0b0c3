"""Publishing readings to a topic as unkeyed text messages ``id,millis,temperature``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddyline.functions.text import java_double_text


def reading_messages(readings: DataFrame) -> DataFrame:
    """(seq, value) per reading with a temperature; the time is written in milliseconds."""
    present = readings.where(F.col("temperature").isNotNull())
    value = F.concat_ws(",", F.col("sensor_id"), (F.col("ts") * F.lit(1000)).cast("string"),
                        java_double_text("temperature"))
    return present.select("seq", value.alias("value"))


def publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Write a batch of messages (no key) to a topic."""
    (messages.select(F.col("value").cast("string").alias("value")).write.format("kafka")
        .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def publish_stream(messages: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Publish a stream of messages; after a restart, delivery is at least once."""
    return (messages.select(F.col("value").cast("string").alias("value")).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
