"""Topics of JSON records, backed by Kafka or a directory.

Both backends expose `record_id`, `received_at`, `record_key` and `record_value`.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.schemas import TOPIC_RECORD_SCHEMA
from isotherm.sources import filesystem
from isotherm.sources.batch_tables import AppendTable

KAFKA_SCHEME = "kafka://"

# The Kafka header that carries the record ID. Records from external producers lack it, so their
# ID is built from the offset (high bits) and the partition (low bits).
_ID_HEADER = "record_id"
_PARTITION_BITS = 16


class Topic(Protocol):
    def publish(self, records_df: DataFrame, batch_id: int) -> None:
        """Publish the records of one micro-batch."""

    def subscribe(self) -> DataFrame:
        """Return a stream of all records, starting from the earliest."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Publishing a batch is atomic and idempotent.

    Each streaming query publishes under its own ID, so any number of jobs can share a topic.
    """

    spark: SparkSession
    location: str

    def publish(self, records_df: DataFrame, batch_id: int) -> None:
        producer_id = (
            self.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"
        )
        path = f"{self.location}/producer={producer_id}"
        AppendTable(spark=self.spark, location=path, schema=TOPIC_RECORD_SCHEMA).write(
            records_df, batch_id
        )

    def subscribe(self) -> DataFrame:
        filesystem.make_folder(self.spark, self.location)
        reader = self.spark.readStream.schema(TOPIC_RECORD_SCHEMA)
        return reader.parquet(self.location, recursiveFileLookup=True)

    def read(self) -> DataFrame:
        """Read the records published so far, with their `producer` and `batch_id`."""
        filesystem.make_folder(self.spark, self.location)
        schema = f"{TOPIC_RECORD_SCHEMA}, producer string, batch_id bigint"
        return self.spark.read.schema(schema).parquet(self.location)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector."""

    spark: SparkSession
    servers: str
    name: str

    def publish(self, records_df: DataFrame, batch_id: int) -> None:
        writer = to_kafka(records_df).write.option(
            "kafka.bootstrap.servers", self.servers
        )
        writer.save(format="kafka", topic=self.name)

    def subscribe(self) -> DataFrame:
        reader = self.spark.readStream.option("kafka.bootstrap.servers", self.servers)
        reader = reader.option("includeHeaders", True)
        return from_kafka(
            reader.load(format="kafka", subscribe=self.name, startingOffsets="earliest")
        )


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/name`, else a `FolderTopic`."""
    if address.startswith(KAFKA_SCHEME):
        servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
        return KafkaTopic(spark, servers, name)
    return FolderTopic(spark, address)


def to_kafka(records_df: DataFrame) -> DataFrame:
    """Convert topic records to the Kafka sink schema."""
    encoded_id = F.col("record_id").cast("string").cast("binary")
    return records_df.select(
        F.col("record_key").alias("key"),
        F.col("record_value").alias("value"),
        F.map_entries(F.create_map(F.lit(_ID_HEADER), encoded_id)).alias("headers"),
    )


def from_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to topic records, preserving producer-assigned IDs.

    Offsets are not comparable across partitions, so only these IDs show which revision is newer.
    """
    id_headers = F.filter("headers", lambda header: header.key == _ID_HEADER)
    header_id = F.get(id_headers, 0).value.cast("string").try_cast("bigint")
    fallback_id = F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")
    return messages_df.select(
        F.coalesce(header_id, fallback_id).alias("record_id"),
        F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
    )
