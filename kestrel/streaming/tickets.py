"""Ticket files that keep arriving: running counts per month, and loading them into the month table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import ends_with_year
from kestrel.operators.tickets import tickets_of_year, with_month
from kestrel.schemas import TICKET_NAMES, TICKET_SCHEMA
from kestrel.session import path_exists
from kestrel.sources.delimited import line_rejection, parse_lines, read_file_lines
from kestrel.streaming.sinks import keep_current

#: What the intake writes: folder, format and partitions above the one of each micro-batch.
MONTH_TABLE = ("tickets_orc", "orc", ["month"])
QUARANTINE = ("quarantine", "parquet", [])
ACCOUNT = ("account", "parquet", [])


def month_counts(tickets: DataFrame, year: str = "2017") -> DataFrame:
    """Ticket rows per month; works on a batch or a streaming frame."""
    return (with_month(tickets_of_year(tickets, year)).groupBy("month")
            .agg(F.count(F.lit(1)).alias("tickets")))


def run_month_counts(tickets_stream: DataFrame, folder: str, year: str = "2017") -> DataFrame:
    """Fold the arrived files into per-month counts (state kept in the checkpoint) and return the
    current table. Calling it again after more files land continues where it stopped."""
    sink, checkpoint = os.path.join(folder, "counts"), os.path.join(folder, "checkpoint")
    return keep_current(month_counts(tickets_stream, year), sink, checkpoint, ["month"]).read("month string, tickets bigint")


def write_batch(rows: DataFrame, folder: str, table: tuple[str, str, list[str]], number: int) -> None:
    """Put the rows of micro-batch ``number`` into a table. Each partition keeps one folder per
    micro-batch, so a repeated micro-batch replaces its own rows and no others."""
    name, fmt, partitions = table
    if partitions:
        rows = rows.hint("rebalance", *partitions)
    (rows.withColumn("batch", F.lit(number)).write.format(fmt).mode("overwrite").option("compression", "snappy")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "batch").save(os.path.join(folder, name)))


def run_intake(spark: SparkSession, incoming: str, folder: str, year: str = "2017",
               max_files: int | None = None) -> DataFrame:
    """Load all ticket files that have arrived below ``incoming`` and account for every line.

    Of each file's lines behind the first, empty ones do not count. A line that does not fit the
    declared columns goes to the quarantine as it is, a ticket of ``year`` to the month table; the
    others are counted only. Returns the account so far: ``file_name``, ``lines``, ``loaded``, ``other_year``,
    ``rejected``. Checkpoint and tables lie below ``folder``. After a stop at any point the next call
    goes on from there and loads nothing twice.
    """
    fits, of_year = F.col("reason").isNull(), F.coalesce(ends_with_year("IssueDate", year), F.lit(False))

    def load(batch: DataFrame, number: int) -> None:
        parsed = parse_lines(line_rejection(batch, TICKET_SCHEMA), TICKET_SCHEMA, keep=("file_name", "line", "reason")).persist()
        try:
            write_batch(with_month(parsed.where(fits & of_year)).select(*TICKET_NAMES, "month"), folder, MONTH_TABLE, number)
            write_batch(parsed.where(~fits).select("file_name", "reason", "line"), folder, QUARANTINE, number)
            write_batch(parsed.groupBy("file_name").agg(
                F.count(F.lit(1)).alias("lines"), F.count_if(fits & of_year).alias("loaded"),
                F.count_if(fits & ~of_year).alias("other_year"), F.count_if(~fits).alias("rejected")), folder, ACCOUNT, number)
        finally:
            parsed.unpersist()

    reader = spark.readStream.option("maxFilesPerTrigger", max_files) if max_files else spark.readStream
    (read_file_lines(reader, incoming).where(F.col("line") != "").writeStream
     .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True)
     .foreachBatch(load).start().awaitTermination())
    return intake_table(spark, folder, ACCOUNT, "file_name string, lines bigint, loaded bigint, other_year bigint, "
                        "rejected bigint").groupBy("file_name").agg(
        *[F.sum(name).alias(name) for name in ("lines", "loaded", "other_year", "rejected")])


def intake_table(spark: SparkSession, folder: str, table: tuple[str, str, list[str]], columns: str) -> DataFrame:
    """One of the tables that the intake wrote below ``folder``; empty before the first file."""
    path = os.path.join(folder, table[0])
    if not path_exists(spark, path):
        return spark.createDataFrame([], columns)
    return spark.read.schema(f"{columns}, batch bigint").format(table[1]).load(path).drop("batch")
