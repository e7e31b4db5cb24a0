"""A message topic: a Kafka topic when connection options are given, else a folder of parquet files.

Both transports deliver the same columns (``topic, partition, offset, key, value, timestamp``),
so every consumer job runs unchanged on either. Connection settings (servers, SASL, TLS) are
always the caller's; nothing is built in.

The folder transport stands in for a broker where none is available: publishing appends parquet
files, a file stream picks up every new file, partitions come from a hash of the key and offsets
increase within each partition (with gaps, as on a compacted or transactional topic); a later
publish continues above the highest offset already stored.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from kestrel.schemas import MESSAGE_SCHEMA
from kestrel.session import path_exists

HEADER_TYPE = ArrayType(StructType([StructField("key", StringType()), StructField("value", BinaryType())]))
FILE_TOPIC_SCHEMA = StructType(list(MESSAGE_SCHEMA.fields) + [StructField("headers", HEADER_TYPE)])


@dataclass
class Topic:
    """Where a topic lives: ``kafka_options`` (``kafka.bootstrap.servers`` and friends) or ``path``.

    ``path`` may be a folder of parquet files or a glob over them; ``schema`` is the file schema.
    """

    name: str
    path: str | None = None
    kafka_options: dict = field(default_factory=dict)
    partitions: int = 3
    schema: StructType = MESSAGE_SCHEMA

    @property
    def is_kafka(self) -> bool:
        return bool(self.kafka_options)

    def _files(self) -> str:
        assert self.path is not None, "a file topic needs a path"
        return self.path

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch read of the whole topic, from the earliest offset of every partition."""
        if self.is_kafka:
            return (spark.read.format("kafka").options(**self.kafka_options)
                    .option("subscribe", self.name).option("startingOffsets", "earliest")
                    .option("endingOffsets", "latest").load()
                    .select(*MESSAGE_SCHEMA.fieldNames()))
        return spark.read.schema(self.schema).parquet(self._files()).select(*MESSAGE_SCHEMA.fieldNames())

    def read_stream(self, spark: SparkSession, starting: str = "earliest") -> DataFrame:
        """Streaming read. ``starting`` applies only when the consumer's checkpoint is new."""
        if self.is_kafka:
            return (spark.readStream.format("kafka").options(**self.kafka_options)
                    .option("subscribe", self.name).option("startingOffsets", starting).load()
                    .select(*MESSAGE_SCHEMA.fieldNames()))
        reader = spark.readStream.schema(self.schema)
        if "*" in self._files():
            base = os.path.dirname(self._files())
            while "*" in base:
                base = os.path.dirname(base)
            reader = reader.option("basePath", base)
        return reader.parquet(self._files()).select(*MESSAGE_SCHEMA.fieldNames())

    def publish(self, messages: DataFrame) -> None:
        """Send every row of ``messages`` (``key``, ``value`` and optional ``headers``).

        Kafka's sink flushes its producer before each task ends, so a finished write means every
        message was acknowledged; a failed task is retried, which can deliver a message twice.
        """
        cols = [c for c in ("key", "value", "headers") if c in messages.columns]
        out = messages.select(*[F.col(c) if c == "headers" else F.col(c).cast("binary").alias(c) for c in cols])
        if self.is_kafka:
            (out.write.format("kafka").options(**self.kafka_options).option("topic", self.name)
             .option("includeHeaders", "true").save())
            return
        spark = messages.sparkSession
        start = 0
        if path_exists(spark, self._files()):
            top = self.read(spark).agg(F.max("offset")).first()[0]
            start = 0 if top is None else top + 1
        stamped = (out.withColumn("topic", F.lit(self.name))
                   .withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(self.partitions)).cast("int"))
                   .withColumn("offset", F.monotonically_increasing_id() + F.lit(start))
                   .withColumn("timestamp", F.localtimestamp()))
        if "headers" not in stamped.columns:
            stamped = stamped.withColumn("headers", F.lit(None).cast(HEADER_TYPE))
        stamped.select(*FILE_TOPIC_SCHEMA.fieldNames()).write.mode("append").parquet(self._files())

    def publish_stream(self, messages: DataFrame, checkpoint: str) -> None:
        """Send a streaming frame of messages until caught up; the checkpoint makes a restart
        continue where it stopped. File topics get offsets from the micro-batch id and row."""
        cols = [c for c in ("key", "value", "headers") if c in messages.columns]
        out = messages.select(*[F.col(c) if c == "headers" else F.col(c).cast("binary").alias(c) for c in cols])
        writer = out.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
        if self.is_kafka:
            (writer.format("kafka").options(**self.kafka_options).option("topic", self.name)
             .start().awaitTermination())
            return
        topic = self

        def append(batch: DataFrame, epoch_id: int) -> None:
            stamped = (batch.withColumn("topic", F.lit(topic.name))
                       .withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(topic.partitions)).cast("int"))
                       .withColumn("offset", F.lit(epoch_id).cast("long") * F.lit(1 << 40) + F.monotonically_increasing_id())
                       .withColumn("timestamp", F.localtimestamp()))
            if "headers" not in stamped.columns:
                stamped = stamped.withColumn("headers", F.lit(None).cast(HEADER_TYPE))
            (stamped.select(*FILE_TOPIC_SCHEMA.fieldNames()).write.mode("overwrite")
             .parquet(os.path.join(topic._files(), f"batch={epoch_id}")))

        writer.foreachBatch(append).start().awaitTermination()

    def read_with_headers(self, spark: SparkSession) -> DataFrame:
        """File topics only: messages with their headers."""
        return spark.read.schema(FILE_TOPIC_SCHEMA).parquet(self._files())
