"""Hash fields driven by ``set`` and ``incr`` commands, applied in ``seq`` order per (hkey, field).

``set`` stores a text. ``incr`` adds an integer: the delta must be an optional minus and digits
within 64-bit range, a missing field counts as 0, and a stored text that is not such an integer,
a bad delta or an overflowing sum rejects the command and leaves the field unchanged. Sums are
stored as plain decimal text.

The fold is sequential per field, but a hot key (one counter taking a large share of all
commands) must not be folded in one task, so it runs in two levels:

1. ``seq`` is cut into chunks and every (field, chunk) is summarised by windows over at most
   one chunk: its last ``set``, the deltas before its first ``set`` (count, sum, running
   extremes), the rejections after its first ``set``, and the deltas after its last ``set``.
2. A window over the few summaries of a field gives the state entering every chunk, from which
   each chunk's rejections and the field's final value follow.

Summaries depend only on the commands inside their chunk, so a stream can keep them in a table
and recompute just the chunks a micro-batch touches, whatever order the commands arrive in.
Sums are carried as DECIMAL(38,0), so 64-bit overflow is visible; fields where one occurs are
recomputed exactly by a sequential fold of that field's commands (a rare path), which reads them
sorted, as a stream, and keeps only the current value and count.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import strict_int
from kestrel.session import cut_lineage

KEY = ["hkey", "field"]
WIDE = "decimal(38,0)"
INT64_MIN, INT64_MAX = -(2 ** 63), 2 ** 63 - 1
OUTPUT_SCHEMA = "hkey string, field string, value string, rejected bigint"
OUTPUT_TYPES = (pa.string(), pa.string(), pa.string(), pa.int64())
_INTEGER = re.compile(r"-?[0-9]+")


def parse_int64(text: str | None) -> int | None:
    """The integer of an exact ``-?[0-9]+`` text within 64-bit range, else None."""
    if text is None or not _INTEGER.fullmatch(text):
        return None
    n = int(text)
    return n if INT64_MIN <= n <= INT64_MAX else None


def fold_commands(commands: Iterable[tuple[int, str, str]]) -> tuple[str | None, int]:
    """Sequential fold of one field's ``(seq, op, value)`` commands in ``seq`` order."""
    return fold_in_order((op, value) for _, op, value in sorted(commands, key=lambda c: c[0]))


def fold_in_order(commands: Iterable[tuple[str, str]]) -> tuple[str | None, int]:
    """Final text and rejections of one field's ``(op, value)`` commands, each read once."""
    stored, number, rejected = None, 0, 0
    for op, value in commands:
        if op == "set":
            stored, number = value, 0 if value is None else parse_int64(value)
        elif op == "incr":
            delta = parse_int64(value)
            if delta is None or number is None or not INT64_MIN <= number + delta <= INT64_MAX:
                rejected += 1
            else:
                number += delta
                stored = str(number)
    return stored, rejected


def fold_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One result row per field from batches of ``hkey, field, op, value`` sorted by field and ``seq``.
    A field may run over any number of batches; one batch is held at a time."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    folded = ((*key, *fold_in_order(row[2:] for row in own)) for key, own in groupby(rows, key=itemgetter(0, 1)))
    for some in batched(folded, 1000):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some), OUTPUT_TYPES)],
                                         names=["hkey", "field", "value", "rejected"])


def _integer(c):
    return strict_int(c, "bigint").cast(WIDE)


SUMMARY_KEY = [*KEY, "_chunk"]


def with_chunks(ops: DataFrame, chunk: int) -> DataFrame:
    return ops.select("seq", *KEY, "op", "value", F.floor(F.col("seq") / chunk).alias("_chunk"))


def chunk_summaries(chunked: DataFrame) -> DataFrame:
    """One summary row per (hkey, field, chunk) of commands that carry a ``_chunk`` column.

    Intermediate values are named columns computed once each, so the plan stays small."""
    rows = chunked.select(
        "seq", *SUMMARY_KEY, "value",
        (F.col("op") == "set").alias("_is_set"), (F.col("op") == "incr").alias("_is_incr"),
        F.when(F.col("op") == "incr", _integer("value")).alias("_d"))
    whole = Window.partitionBy(*SUMMARY_KEY)
    so_far = whole.orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(
        "*",
        F.max(F.when(F.col("_is_set"), F.col("seq"))).over(so_far).alias("_lset_seq"),
        F.last(F.when(F.col("_is_set"), F.col("value")), ignorenulls=True).over(so_far).alias("_lset_val"))
    since_set = Window.partitionBy(*SUMMARY_KEY, "_lset_seq").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(
        "*",
        F.coalesce(F.sum("_d").over(since_set), F.lit(0).cast(WIDE)).alias("_run"),
        F.count("_d").over(since_set).alias("_cnt"),
        _integer(F.col("_lset_val")).alias("_base"))
    rows = rows.select(
        "*",
        F.col("_lset_seq").isNull().alias("_prefix"),
        F.col("_d").isNotNull().alias("_valid"),
        (F.col("_base") + F.col("_run")).alias("_after"))
    accepted_after = ~F.col("_prefix") & F.col("_is_incr") & F.col("_base").isNotNull() & F.col("_valid")
    out_of_range = (F.col("_after") > F.lit(INT64_MAX)) | (F.col("_after") < F.lit(INT64_MIN))
    prefix, valid = F.col("_prefix"), F.col("_valid")
    return rows.groupBy(*SUMMARY_KEY).agg(
        F.max(F.when(F.col("_is_set"), F.struct("seq", "value"))).alias("_set"),
        F.count_if(prefix & F.col("_is_incr")).alias("_pre_incr"),
        F.count_if(prefix & valid).alias("_pre_valid"),
        F.coalesce(F.sum(F.when(prefix, F.col("_d"))), F.lit(0).cast(WIDE)).alias("_pre_sum"),
        F.max(F.when(prefix & valid, F.col("_run"))).alias("_pre_max"),
        F.min(F.when(prefix & valid, F.col("_run"))).alias("_pre_min"),
        F.count_if(~prefix & F.col("_is_incr") & ~(F.col("_base").isNotNull() & valid)).alias("_rej_after"),
        F.coalesce(F.max(accepted_after & out_of_range), F.lit(False)).alias("_overflow_in"),
        F.max_by("_run", "seq").alias("_tail_sum"),
        F.max_by("_cnt", "seq").alias("_tail_cnt"))


def fold_summaries(summaries: DataFrame) -> DataFrame:
    """Final ``value``, ``rejected`` and an ``_overflow`` flag per (hkey, field) from its chunk
    summaries; a window over the summaries of each field carries the state between chunks."""
    before = Window.partitionBy(*KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    has_set = F.col("_set").isNotNull()
    s = summaries.select(
        "*", has_set.alias("_has_set"),
        F.coalesce(F.sum("_tail_sum").over(before), F.lit(0).cast(WIDE)).alias("_s_excl"),
        F.coalesce(F.sum("_tail_cnt").over(before), F.lit(0)).alias("_c_excl"),
        F.max(F.col("_set.seq")).over(before).alias("_in_set_seq"),
        F.last(F.col("_set.value"), ignorenulls=True).over(before).alias("_in_set_val"))
    s = s.select(
        "*",
        F.last(F.when(F.col("_has_set"), F.col("_s_excl")), ignorenulls=True).over(before).alias("_s_at"),
        F.last(F.when(F.col("_has_set"), F.col("_c_excl")), ignorenulls=True).over(before).alias("_c_at"))
    prior = F.col("_in_set_seq").isNotNull()
    s = s.select(
        "*", prior.alias("_prior"),
        F.when(prior, F.col("_s_excl") - F.col("_s_at")).otherwise(F.col("_s_excl")).alias("_in_sum"),
        F.when(prior, F.col("_c_excl") - F.col("_c_at")).otherwise(F.col("_c_excl")).alias("_in_cnt"),
        _integer(F.col("_in_set_val")).alias("_prior_num"),
        _integer(F.col("_set.value")).alias("_set_num"))
    s = s.select(
        "*",
        (~F.col("_prior") | F.col("_prior_num").isNotNull()).alias("_ok"),
        (F.coalesce(F.when(F.col("_prior"), F.col("_prior_num")), F.lit(0).cast(WIDE)) + F.col("_in_sum")).alias("_num"))
    ok, num = F.col("_ok"), F.col("_num")
    text = (F.when(~ok, F.col("_in_set_val")).when(F.col("_in_cnt") > 0, num.cast("string"))
            .otherwise(F.col("_in_set_val")))
    rejected = F.col("_pre_incr") - F.when(ok, F.col("_pre_valid")).otherwise(0) + F.col("_rej_after")
    overflow = F.col("_overflow_in") | (ok & ((num + F.col("_pre_max") > F.lit(INT64_MAX))
                                              | (num + F.col("_pre_min") < F.lit(INT64_MIN))))
    set_val, set_num = F.col("_set.value"), F.col("_set_num")
    after_set = (F.when(set_num.isNull(), set_val)
                 .when(F.col("_tail_cnt") > 0, (set_num + F.col("_tail_sum")).cast("string"))
                 .otherwise(set_val))
    no_set = (F.when(~ok, text)
              .when(F.col("_in_cnt") + F.col("_pre_valid") > 0, (num + F.col("_pre_sum")).cast("string"))
              .otherwise(text))
    final = F.when(F.col("_has_set"), after_set).otherwise(no_set)
    per_chunk = s.select(*KEY, "_chunk", final.alias("_text"), rejected.alias("_rej"),
                         F.coalesce(overflow, F.lit(False)).alias("_overflow"))
    return per_chunk.groupBy(*KEY).agg(
        F.max_by("_text", "_chunk").alias("value"), F.sum("_rej").cast("long").alias("rejected"),
        F.max("_overflow").alias("_overflow"))


def exact_fold(ops: DataFrame, fields: DataFrame) -> DataFrame:
    """Sequential fold of the commands of ``fields`` (a small set of (hkey, field) keys)."""
    named = fields.select(F.col("hkey").alias("_hkey"), F.col("field").alias("_field"))
    same = F.col("hkey").eqNullSafe(F.col("_hkey")) & F.col("field").eqNullSafe(F.col("_field"))
    return (ops.join(named, same, "left_semi").repartition(*KEY).sortWithinPartitions(*KEY, "seq")
            .select(*KEY, "op", "value").mapInArrow(fold_sorted, OUTPUT_SCHEMA))


def resolve_overflow(ops: DataFrame, folded: DataFrame) -> DataFrame:
    """Replace the results of fields flagged for overflow by their exact sequential fold."""
    folded = cut_lineage(folded)
    fast = folded.where(~F.col("_overflow")).select(*KEY, "value", "rejected")
    flagged = folded.where(F.col("_overflow")).select(*KEY)
    if flagged.limit(1).count() == 0:
        return fast
    return fast.unionByName(exact_fold(ops, flagged))


def apply_commands(ops: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """Final ``value`` and ``rejected`` count per (hkey, field) that received any command."""
    return resolve_overflow(ops, fold_summaries(chunk_summaries(with_chunks(ops, chunk))))


def get_hash(state: DataFrame, hkey: str) -> DataFrame:
    """All stored fields of one hash key."""
    return state.where((F.col("hkey") == F.lit(hkey)) & F.col("value").isNotNull()).select("field", "value")


def increment_batch(ops: DataFrame, cut: int, chunk: int = 1 << 20) -> DataFrame:
    """Apply the ``incr`` commands at or after ``cut`` to the state left by the commands before it.

    The stored values enter as ``set`` commands ahead of every delta, so the same scan applies;
    ``rejected`` counts this batch's deltas only.
    """
    base = apply_commands(ops.where(F.col("seq") < F.lit(cut)), chunk)
    deltas = ops.where((F.col("seq") >= F.lit(cut)) & (F.col("op") == "incr")).select("seq", *KEY, "op", "value")
    seeds = base.where(F.col("value").isNotNull()).select(
        F.lit(cut - 1).cast("long").alias("seq"), *KEY, F.lit("set").alias("op"), "value")
    applied = apply_commands(seeds.unionByName(deltas), chunk)
    untouched = (base.join(applied, KEY, "left_anti")
                 .select(*KEY, "value", F.lit(0).cast("long").alias("rejected")))
    return applied.unionByName(untouched)
