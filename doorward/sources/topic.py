"""Message sources: a Kafka topic or, when there is no broker, a directory of Parquet deliveries.

Both produce rows matching ``schemas.MESSAGE_SCHEMA``, so every streaming job runs on either.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorward.functions.payload import encode_payload
from doorward.functions.times import HOUR, time_bucket
from doorward.operators.constraints import row_in_partition
from doorward.schemas import MESSAGE_SCHEMA, to_ddl
from doorward.sources.catalog import create_literal_dataframe
from doorward.sources.files import Folder

DEFAULT_TOPIC = "security-events"
POSITION = "position"

# A Kafka partition with more messages than this in one batch is split across several tasks.
_MESSAGES_PER_TASK = 1_000_000

# Parsing a message costs far more than reading it. Small row groups let Spark split a file across many tasks.
_ROW_GROUP_OPTIONS = {"parquet.block.size": str(4 * 2**20)}


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event as a message ``value`` with no key."""
    return events.select(encode_payload().cast("binary").alias("value"))


def to_messages(records: DataFrame) -> DataFrame:
    """Rename and cast Kafka record columns to match ``schemas.MESSAGE_SCHEMA``."""
    return records.select(
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("received_at"),
        "value",
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka source and sink. The session requires the ``spark-sql-kafka-0-10`` package.

    ``options``, such as security settings or ``maxOffsetsPerTrigger``, are passed to the
    connector unchanged.
    """

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(
        self, starting_offsets: str = "latest", fail_on_data_loss: bool = False
    ) -> DataFrame:
        """Subscribe to the topic. An existing checkpoint takes precedence over ``starting_offsets``."""
        read_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": str(fail_on_data_loss).lower(),
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
        }
        return to_messages(
            self.spark.readStream.load(format="kafka", **read_options | self.options)
        )

    def publish(self, events: DataFrame) -> None:
        """Publish one message per event, at least once: a retried task may send duplicates."""
        write_options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        encode_events(events).write.save(
            format="kafka", mode="append", **write_options | self.options
        )


class MessageFolder:
    """A file-based message log of numbered Parquet deliveries, each committed atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def read(self) -> DataFrame:
        if not self.last_delivery():
            return create_literal_dataframe(self.spark, [], MESSAGE_SCHEMA)
        return self._load(self.spark.read).select(*MESSAGE_SCHEMA)

    def stream(self, after_delivery: int = 0) -> DataFrame:
        """Stream the deliveries after ``after_delivery`` (all by default), pruning the rest.

        Each batch reports the last delivery it read in the ``POSITION`` observed metric.
        """
        self.folder.make()
        messages = self._load(self.spark.readStream).filter(
            F.col("delivery") > after_delivery
        )
        return messages.observe(POSITION, F.max("delivery").alias("delivery")).select(
            *MESSAGE_SCHEMA
        )

    def count_after(self, delivery: int) -> int:
        """Count the messages in all deliveries after the given one."""
        paths = [
            f"{self.folder.path}/delivery={index + 1}"
            for index in range(delivery, self.last_delivery())
        ]
        return (
            self.spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(*paths).count()
            if paths
            else 0
        )

    def stream_from_latest(self, state_dir: str) -> DataFrame:
        """Stream only new deliveries, persisting the starting position in ``state_dir`` for restarts."""
        state = Folder(self.spark, state_dir)
        if not state.numbers("after_delivery"):
            (state / f"after_delivery={self.last_delivery()}").make()
        return self.stream(state.numbers("after_delivery")[0])

    def last_delivery(self) -> int:
        return self.folder.last("delivery")

    def deliver(self, messages: DataFrame) -> None:
        """Append recorded messages as a single delivery."""
        self._release(
            self.folder.stage(messages.select(*MESSAGE_SCHEMA), **_ROW_GROUP_OPTIONS)
        )

    def deliver_hourly(self, messages: DataFrame) -> Iterator[datetime]:
        """Commit one delivery per arrival hour, yielding the start of the hour after each.

        If deliveries already exist, resume by yielding the last delivered hour, as its readers may not have finished.
        """
        hourly_df = messages.select(
            *MESSAGE_SCHEMA, time_bucket("received_at", HOUR).alias("hour")
        )
        staging_dir = self.folder.stage(hourly_df, ["hour"], **_ROW_GROUP_OPTIONS)
        last_delivery = self.last_delivery()
        for delivery, hour in enumerate(staging_dir.numbers("hour"), start=1):
            if delivery > last_delivery:
                self._release(staging_dir / f"hour={hour}")
            if delivery >= last_delivery:
                yield datetime.fromtimestamp(hour * HOUR, UTC)

    def last_arrival(self) -> datetime:
        """Return the latest ``received_at`` in the last delivery, which replay jobs use as the current time."""
        delivery_df = self.spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(
            f"{self.folder.path}/delivery={self.last_delivery()}"
        )
        return delivery_df.agg(F.max("received_at")).toArrow()[0][0].as_py()

    def publish(self, events: DataFrame) -> None:
        """Append one message per event, assigning offsets above the current maximum."""
        last_offset = (
            self.last_delivery() and self.read().agg(F.max("msg_offset")).first()[0]
        )
        metadata_columns = {
            "msg_partition": F.spark_partition_id().cast("bigint"),
            "msg_offset": row_in_partition() + (last_offset or 0) + 1,
            "received_at": F.current_timestamp(),
        }
        self.deliver(encode_events(events).withColumns(metadata_columns))

    def _load(self, reader) -> DataFrame:
        return (
            reader.schema(to_ddl({**MESSAGE_SCHEMA, "delivery": "int"}))
            .option("basePath", self.folder.path)
            .parquet(f"{self.folder.path}/delivery=*")
        )

    def _release(self, staging_dir: Folder) -> None:
        staging_dir.move_to(self.folder.next("delivery"))
