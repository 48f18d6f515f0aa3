"""Message-topic sources and sinks over Kafka, for deployments that carry the connector.

The jobs in this package read folders of files; on a cluster with the Kafka connector the
same jobs run on topics by turning a topic into the columns a job expects (`line` for the
behaviour log, `message` for the change log) and by writing JSON rows back to topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PROVIDER = "org.apache.spark.sql.kafka010.KafkaSourceProvider"


def connector_available(spark: SparkSession) -> bool:
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(_PROVIDER)
        return True
    except Exception:
        return False


def _require(spark: SparkSession) -> None:
    if not connector_available(spark):
        raise RuntimeError("the Kafka connector (spark-sql-kafka) is not on this session's classpath")


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """A topic as a stream of (value text, Kafka timestamp, partition, offset)."""
    _require(spark)
    src = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return src.select(
        F.col("value").cast("string").alias("value"), F.col("timestamp"), "partition", "offset"
    )


def app_log_from_topic(records: DataFrame) -> DataFrame:
    """Behaviour-log columns from topic records: a sequence number from (partition, offset)."""
    return records.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("log_id"),
        F.col("timestamp").alias("received_at"),
        F.col("value").alias("line"),
    )


def changes_from_topic(records: DataFrame) -> DataFrame:
    """Change-log columns from topic records."""
    return records.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("binlog_pos"),
        F.col("timestamp").alias("captured_at"),
        F.col("value").alias("message"),
    )


def write_topic(df: DataFrame, servers: str, checkpoint: str, topic: str | None = None, topic_col: str | None = None):
    """Append each row as one JSON message, to a fixed topic or to the topic named per row."""
    _require(df.sparkSession)
    payload = [c for c in df.columns if c != topic_col]
    out = df.select(
        *([F.col(topic_col).alias("topic")] if topic_col else []),
        F.to_json(F.struct(*payload)).alias("value"),
    )
    w = out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "checkpointLocation", checkpoint
    )
    if topic:
        w = w.option("topic", topic)
    return w.start()
