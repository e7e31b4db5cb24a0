"""Order messages: encode, decode, validate, de-duplicate, find late arrivals, audit.

Decoding parses each value once into VARIANTs and reads the six fields by exact name with
their JSON types checked, all inside the JVM: a quoted number, a float where an integer is due,
a JSON null or a missing field yields NULL, and a value that is not a JSON object yields six
NULLs. Every transformation here works on batch and streaming frames alike, except
``late_messages``, which needs the whole partition history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import with_json
from kestrel.schemas import ORDER_NAMES, ORDER_SCHEMA

# Expected JSON type of each order field.
_KIND = {"bigint": "integer", "double": "number", "string": "string"}
_FIELDS_AS_VARIANTS = "struct<" + ",".join(f"{f.name}:variant" for f in ORDER_SCHEMA.fields) + ">"


def _typed(value: Column, type_name: str) -> Column:
    """``value`` (a VARIANT) as ``type_name`` when its JSON type fits, else NULL."""
    kind = F.schema_of_variant(value)
    expected = _KIND[type_name]
    if expected == "integer":
        ok = kind == "BIGINT"
    elif expected == "number":
        ok = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    else:
        ok = kind == "STRING"
    return F.when(ok, F.try_variant_get(value, "$", type_name))


def with_decoded(df: DataFrame, value: str = "value") -> DataFrame:
    """Adds the six typed order fields decoded from ``value`` (UTF-8 JSON bytes or text).

    The value is parsed once, straight into a struct of six VARIANT fields (NULL unless the
    value is a JSON object); the next step checks each field's JSON type. Keeping the two
    steps apart stops the parse from being repeated once per field. The fields come out of a
    generator because Spark leaves filters on them behind it; before it, each condition would parse
    the value again.
    """
    parsed = with_json(df, value, "_json").withColumn("_fields", F.try_variant_get("_json", "$", _FIELDS_AS_VARIANTS))
    order = F.struct(*[_typed(F.col("_fields")[f.name], f.dataType.simpleString()).alias(f.name) for f in ORDER_SCHEMA.fields])
    return parsed.select(*df.columns, F.inline(F.array(order)))


def present(messages: DataFrame) -> DataFrame:
    """Skip messages whose value is NULL (tombstones and empty polls)."""
    return messages.where(F.col("value").isNotNull())


def decode(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, key`` (text) and the six decoded fields per non-NULL message."""
    return with_decoded(present(messages)
                        .select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                                F.col("value"), F.col("timestamp")))


def is_valid() -> Column:
    cond = F.lit(True)
    for name in ORDER_NAMES:
        cond = cond & F.col(name).isNotNull()
    return cond


def classify(messages: DataFrame) -> DataFrame:
    """Decoded messages with ``status`` 'valid' or 'rejected'."""
    return decode(messages).withColumn("status", F.when(is_valid(), "valid").otherwise("rejected"))


def valid_orders(messages: DataFrame) -> DataFrame:
    return decode(messages).where(is_valid())


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per distinct (key, value): the copy with the earliest timestamp, then partition,
    then offset. An aggregation, so it merges partially per task and never sorts a partition."""
    first = (present(messages).groupBy("key", "value")
             .agg(F.min(F.struct("timestamp", "partition", "offset", "topic")).alias("_first")))
    return first.select("_first.topic", "_first.partition", "_first.offset",
                        F.col("key").cast("string").alias("key"), "_first.timestamp")


def digest() -> Column:
    """A short text that stands for a message's key and value."""
    parts = [F.coalesce(F.sha2(name, 256), F.lit("")) for name in ("key", "value")]
    return F.sha2(F.concat(*parts), 256)


def drop_redeliveries(messages: DataFrame, lateness: str | None = None) -> DataFrame:
    """Keep one copy of every (key, value). On a stream the digests of seen pairs live in the state
    store; with ``lateness`` (for example ``"2 hours"``) a pair is forgotten once the event-time
    watermark has passed it by that much, which bounds the state but lets a redelivery that
    arrives later than the bound through again. Without it the result is exact."""
    marked = messages.withColumn("_digest", digest())
    if lateness is None:
        return marked.dropDuplicates(["_digest"]).drop("_digest")
    timed = marked.withColumn("_event_time", F.col("timestamp").cast("timestamp"))
    return (timed.withWatermark("_event_time", lateness)
            .dropDuplicatesWithinWatermark(["_digest"]).drop("_digest", "_event_time"))


def late_messages(messages: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """Messages stamped earlier than the latest timestamp at a smaller offset of their partition.

    A running maximum over a whole partition would sort that partition in one task. Offsets are
    cut into chunks instead: one small aggregate gives each chunk the maximum of all earlier
    chunks, and the running maximum inside a chunk is a window over at most ``chunk`` offsets.
    """
    m = messages.select("topic", "partition", "offset", "timestamp",
                        F.floor(F.col("offset") / chunk).alias("_chunk"))
    per_chunk = m.groupBy("topic", "partition", "_chunk").agg(F.max("timestamp").alias("_cmax"))
    earlier_chunks = Window.partitionBy("topic", "partition").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_chunk.select("topic", "partition", "_chunk",
                             F.max("_cmax").over(earlier_chunks).alias("_carry"))
    earlier_rows = Window.partitionBy("topic", "partition", "_chunk").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    local = m.withColumn("_local", F.max("timestamp").over(earlier_rows))
    prior = F.greatest(F.col("_local"), F.col("_carry"))
    joined = local.join(carry, ["topic", "partition", "_chunk"], "left").withColumn("_prior", prior)
    return (joined.where(F.col("timestamp") < F.col("_prior"))
            .select("topic", "partition", "offset", "timestamp",
                    F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("_prior")).alias("lag_us")))


def delivery_audit(messages: DataFrame) -> DataFrame:
    """Messages and offset range per topic partition, NULL values included."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"))


def encode(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One message per order row: a fresh random UUID key and a JSON object of exactly the six
    fields, NULL written as JSON null."""
    value = F.to_json(F.struct(*[F.col(n) for n in ORDER_NAMES]), {"ignoreNullFields": "false"})
    return orders.select(*keep, F.expr("uuid()").alias("key"), value.alias("value"))


def render_line(decoded: DataFrame) -> Column:
    """A printable line showing all six field values (NULL shown as null)."""
    parts = [F.concat(F.lit(f"{n}="), F.coalesce(F.col(n).cast("string"), F.lit("null"))) for n in ORDER_NAMES]
    return F.concat_ws(", ", *parts)
