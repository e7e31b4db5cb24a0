"""Streams that keep the keyed table and the hash counters current.

Cell snapshot: a streaming aggregation keeps, per (row_key, family, qualifier, op), the newest
mutation; every micro-batch merges its changed keys into the current state table. The live cells
are then read from that table exactly as from the batch log, so arrival order, batch split and restarts do not change the result.

Hash counters: each micro-batch is logged by ``seq`` chunk and only the chunks and fields it
touches are re-summarised and re-folded (see ``run_hash_counters``), so the result does not
depend on arrival order, batch split or restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators import hashes, keyed
from kestrel.schemas import HASH_OPS_SCHEMA
from kestrel.streaming.sinks import CurrentTable, keep_current

STATE_KEY = ["row_key", "family", "qualifier", "op"]
HASH_COLUMN_NAMES = HASH_OPS_SCHEMA.fieldNames()
HASH_COLUMNS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in HASH_OPS_SCHEMA.fields)


def newest_mutations(log: DataFrame) -> DataFrame:
    """Per cell (puts) and per row (deletes, with NULL family and qualifier), the newest mutation."""
    return (log.groupBy(*STATE_KEY).agg(F.max(F.struct("seq", "value")).alias("_last"))
            .select(*STATE_KEY, F.col("_last.seq").alias("seq"), F.col("_last.value").alias("value")))


def run_cell_snapshot(log_stream: DataFrame, folder: str) -> DataFrame:
    sink, checkpoint = os.path.join(folder, "state"), os.path.join(folder, "checkpoint")
    state = keep_current(newest_mutations(log_stream), sink, checkpoint, STATE_KEY).read(
        "row_key string, family string, qualifier string, op string, seq bigint, value string")
    return keyed.live_cells(state)


def run_hash_counters(ops_stream: DataFrame, folder: str, chunk: int = 1 << 20) -> DataFrame:
    """Fold hash commands into per-field state as they stream in, exact for any arrival order.

    Every micro-batch is appended to a command log partitioned by ``seq`` chunk (one idempotent
    folder per epoch). Only the (field, chunk) pairs the batch touched are re-summarised, from
    their log chunks alone (a join on the log's partition column finds them), and only
    the touched fields are re-folded from their summaries and merged into the current table.
    """
    spark = ops_stream.sparkSession
    log_dir, checkpoint = os.path.join(folder, "log"), os.path.join(folder, "checkpoint")
    summaries = CurrentTable(spark, os.path.join(folder, "summaries"), hashes.SUMMARY_KEY)
    state = CurrentTable(spark, os.path.join(folder, "state"), hashes.KEY)
    log_schema = f"{HASH_COLUMNS}, epoch bigint, _chunk bigint"

    def process(batch: DataFrame, epoch_id: int) -> None:
        (hashes.with_chunks(batch, chunk).write.mode("overwrite").partitionBy("_chunk")
         .parquet(os.path.join(log_dir, f"epoch={epoch_id}")))
        logged = spark.read.schema(log_schema).parquet(log_dir)
        touched = logged.where(F.col("epoch") == epoch_id).select(*hashes.SUMMARY_KEY).distinct()
        log = logged.drop("epoch")
        rows = log.join(touched, hashes.SUMMARY_KEY, "left_semi").dropDuplicates(["seq"])
        summaries.merge(hashes.chunk_summaries(rows), epoch_id)
        fields = touched.select(*hashes.KEY).distinct()
        current = summaries.read().join(fields, hashes.KEY, "left_semi")
        every_command = log.drop("_chunk").dropDuplicates(["seq"])
        state.merge(hashes.resolve_overflow(every_command, hashes.fold_summaries(current)), epoch_id)

    (ops_stream.select(*HASH_COLUMN_NAMES).writeStream.outputMode("update")
     .option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .foreachBatch(process).start().awaitTermination())
    return state.read(hashes.OUTPUT_SCHEMA)
