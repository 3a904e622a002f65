"""Kafka source and sink, as an alternative to a file-based topic.

Requires the ``org.apache.spark:spark-sql-kafka-0-10`` package on the session's classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.times import from_instant
from tickwright.session import get_settings_by_prefix

SCHEME = "kafka://"

# Require acks from all in-sync replicas, and prevent retries from duplicating or reordering messages.
_PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}


def is_kafka(address: str) -> bool:
    """Return whether ``address`` refers to a Kafka topic rather than a directory."""
    return str(address).startswith(SCHEME)


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the topic record schema."""
    return kafka_df.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("log_offset"),
        from_instant(F.col("timestamp")).alias("sent_at"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka_rows(records_df: DataFrame) -> DataFrame:
    """Convert topic records to Kafka rows, omitting the key so hot symbols use all partitions."""
    return records_df.select(F.col("payload").cast("binary").alias("value"))


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on ``servers``. ``options``, such as ``kafka.sasl.*``, are passed to the connector."""

    spark: SparkSession
    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_address(cls, spark: SparkSession, address: str) -> KafkaTopic:
        """Parse an address of the form ``kafka://host:port[,host:port]/topic``.

        Session settings named ``spark.tickwright.kafka.*`` become ``kafka.*`` options.
        """
        servers, _, name = address.removeprefix(SCHEME).partition("/")
        if not (is_kafka(address) and servers and name):
            raise ValueError(f"expected {SCHEME}host:port/topic, got {address!r}")
        settings = get_settings_by_prefix(spark, "spark.tickwright.kafka.")
        return cls(
            spark,
            servers,
            name,
            {f"kafka.{key}": value for key, value in settings.items()},
        )

    def reader_options(self, starting_offsets: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **_PRODUCER_OPTIONS,
            **self.options,
        }

    def read(self) -> DataFrame:
        """Read all records retained in the topic."""
        reader = self.spark.read.format("kafka").options(
            **self.reader_options("earliest")
        )
        return from_kafka_rows(reader.load())

    def stream(self, **options: str) -> DataFrame:
        """Stream records from the latest offsets, or from the checkpoint after a restart."""
        reader = self.spark.readStream.format("kafka")
        return from_kafka_rows(
            reader.options(**self.reader_options("latest") | options).load()
        )

    def send(self, records_df: DataFrame) -> None:
        """Publish the record payloads with at-least-once delivery."""
        writer = to_kafka_rows(records_df).write.format("kafka").mode("append")
        writer.options(**self.writer_options()).save()
