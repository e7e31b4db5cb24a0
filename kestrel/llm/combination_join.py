"""Groups of documents whose word n-grams nearly agree, by an exact Jaccard join.

Linked documents share most of their shingles, so they share one of the first few in any fixed
order. Rare shingles come first in that order and are looked up one by one. Documents that mostly
consist of frequent shingles are looked up by combinations among themselves: their shingles are cut
into more slices than two linked documents can have differences, so at least one slice agrees as a
whole. Candidates are then compared shingle by shingle.

Copies of a shingle set are one node from the start. A bucket of candidates is first compared with
a few leaders only; afterwards members that still lie in different groups are compared by short
outlines within blocks of bounded size. Only pairs whose outlines allow a link leave a block, so no
link is lost and versions that are just too different to link take no room.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import release_shuffles, run_folder, stored

#: A shingle is frequent when this many documents have it among their first ones by hash; at most
#: MAX_FREQUENT of them, the most frequent, are sent to the tasks. Neither changes the result.
FREQUENT, MAX_FREQUENT = 4, 1 << 21
#: Leaders that a member of a bucket may be compared with first.
LEADERS = 4
#: Bits of the parity map that rules out most unrelated pairs.
PARITY_BITS = 2048
#: Bits of its shorter form, the outline.
OUTLINE_BITS = 512
#: Members of a bucket that are compared with each other, or with as many others, at a time.
BLOCK = 4096
#: Up to so many documents are looked up by sending their ids to the tasks, so that the other texts stay where they are.
SENT_IDS = 1 << 20

_factors = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words; A-Z count as lower case.

    A text with fewer words is one run; without words there is none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(width, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i:len(words) - size + 1 + i]) * _factors[0]
        mixed ^= mixed >> np.uint64(29)
    mixed *= _factors[1]
    mixed ^= mixed >> np.uint64(32)
    mixed = np.sort(mixed.view(np.int64))
    return mixed[np.concatenate([[True], mixed[1:] != mixed[:-1]])]


def set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def parity_map(shingles: np.ndarray, bits: int = PARITY_BITS) -> bytes:
    """Whether an odd number of shingles falls on each bit. Two maps differ in no more bits than
    the sets have differences."""
    return np.packbits(np.bincount(shingles & (bits - 1), minlength=bits) & 1).tobytes()


def may_link(apart: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with ``sizes`` shingles in all and at least ``apart`` differences can be linked.

    Sets that differ in d of s shingles have the similarity (s - d) / (s + d).
    """
    return 100 * (sizes - apart) >= percent * (sizes + apart)


def first_needed(n: int, percent: int) -> int:
    """How many shingles a set of ``n`` has to offer to share one with every linked set."""
    return n + (-percent * n // 100) + 1


def describe_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``key``, ``n``, ``parity``, ``outline`` and the ``low`` shingles, twice as many as needed."""
    out = pa.schema([("doc_id", pa.int64()), ("key", pa.binary()), ("n", pa.int64()), ("parity", pa.binary()),
                     ("outline", pa.binary()), ("low", pa.list_(pa.int64()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [shingle_hashes(text.as_py(), width) for text in part["text"]]
                low = [s[:2 * first_needed(len(s), percent)] for s in sets]
                ends = np.cumsum([0, *map(len, low)])
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array([set_key(s) for s in sets], pa.binary()), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([parity_map(s) for s in sets], pa.binary()),
                    pa.array([parity_map(s, OUTLINE_BITS) for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(low), pa.int64()))], schema=out)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, key binary, n long, parity binary, outline binary, low array<long>")


def is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def combinations(shingles: np.ndarray, percent: int) -> list[int]:
    """Signatures of the slices of a set of shingles.

    Linked sets differ in size by the factor ``100 / percent`` at most, so they share a size class
    or are in neighbouring ones; every set is cut for its own class and for the next. Empty slices
    count only where every other slice might hold a difference.
    """
    ratio, differences = 100 / percent, len(shingles) * (100 - percent) // percent
    own, found = int(math.log(len(shingles)) / math.log(ratio)), []
    for size_class in (own, own + 1):
        most = ratio ** (size_class + 2)
        slices = int(most * (ratio - 1)) + 2
        part = (shingles.view(np.uint64) >> np.uint64(11)) % np.uint64(slices)
        order = np.argsort(part, kind="stable")
        cut = np.searchsorted(part[order], np.arange(1, slices, dtype=np.uint64))
        members_of = np.split(shingles[order], cut)
        with_empty = sum(map(bool, map(len, members_of))) <= differences
        for number, members in enumerate(members_of):
            if not len(members) and not with_empty:
                continue
            found.append(xxhash.xxh3_64_intdigest(members.tobytes() + b"%d/%d" % (size_class, number)) - (1 << 63))
    return found


def frequent_shingles(sets: DataFrame) -> np.ndarray:
    """The shingles that at least FREQUENT sets have among their ``low`` ones, in order."""
    counted = sets.select(F.explode("low").alias("shingle")).groupBy("shingle").count().where(F.col("count") >= FREQUENT)
    common = counted.orderBy(F.desc("count"), "shingle").limit(MAX_FREQUENT).select("shingle").toPandas()["shingle"]
    return np.sort(common.to_numpy(np.int64))


def signatures(sets: DataFrame, docs: DataFrame, folder: str, width: int, percent: int) -> DataFrame:
    """``sig``, ``key``, ``n`` and ``pairs``: linked sets have a ``sig`` in common for which at least one of
    them has ``pairs``. Single shingles of mostly frequent sets lack it: two such sets meet by their
    combinations."""
    spark = sets.sparkSession
    frequent = spark.sparkContext.broadcast(frequent_shingles(sets))
    release_shuffles(spark)
    schema = pa.schema([("sig", pa.int64()), ("key", pa.binary()), ("n", pa.int64()), ("doc_id", pa.int64()),
                        ("pairs", pa.bool_())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        lengths = [len(sigs) for sigs, *_ in found]
        at = np.repeat(np.arange(len(found)), lengths)
        columns = [pa.array([f[i] for f in found], schema[i].type).take(pa.array(at)) for i in (1, 2, 3, 4)]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([s for s, *_ in found]), pa.int64()), *columns], schema=schema)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per needed rare shingle; a set without enough of them gets one row with a null
        ``key`` and its document."""
        for batch in batches:
            found, heavy = [], []
            for key, n, low, doc_id in zip(batch["key"].to_pylist(), batch["n"].to_pylist(), batch["low"], batch["doc_id"].to_pylist()):
                low = low.values.to_numpy()
                rare, need = low[~is_in(low, frequent.value)], first_needed(n, percent)
                if len(rare) >= need:
                    found.append((rare[:need], key, n, None, True))
                else:
                    heavy.append((np.zeros(1, np.int64), None, n, doc_id, True))
            for start in range(0, len(found), 500):
                yield rows(found[start:start + 500])
            if heavy:
                yield rows(heavy)

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                found = []
                for text in batch["text"].slice(start, 200).to_pylist():
                    shingles = shingle_hashes(text, width)
                    n, often = len(shingles), is_in(shingles, frequent.value)
                    rare = shingles[~often][:first_needed(n, percent)]
                    key = set_key(shingles)
                    found.append((rare, key, n, None, False))
                    found.append((np.array(combinations(shingles, percent), np.int64), key, n, None, True))
                yield rows(found)

    names = "sig long, key binary, n long, doc_id long, pairs boolean"
    one_each = sets.where("n > 0 and doc_id is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    firsts = sets.join(stored(one_each, folder, "firsts"), ["key", "doc_id"]).select("key", "n", "low", "doc_id")
    singles = stored(firsts.mapInArrow(single, names), folder, "singles")
    release_shuffles(spark)
    heavy = singles.where("key is null").select("doc_id").distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(stored(heavy, folder, "heavy"), "doc_id")
    texts = texts.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("text")
    return singles.where("key is not null").drop("doc_id").unionByName(texts.mapInArrow(combined, names).drop("doc_id"))


def connected(links: DataFrame, folder: str, name: str) -> DataFrame:
    """``key`` and ``group``, the smallest key reachable over the links ``a``, ``b``."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = stored(both, folder, f"{name}_links")
    groups = stored(both.groupBy(F.col("a").alias("key")).agg(F.least("key", F.min("b")).alias("group")), folder, f"{name}_0")
    turn = 0
    while True:
        turn += 1
        heads = groups.select(F.col("key").alias("b"), F.col("group").alias("_next"))
        near = both.join(heads, "b").groupBy(F.col("a").alias("key")).agg(F.min("_next").alias("_near"))
        moved = groups.join(near, "key").withColumn("_near", F.least("group", "_near"))
        jumped = moved.join(heads.withColumnRenamed("b", "_near").withColumnRenamed("_next", "_far"), "_near")
        after = stored(jumped.select("key", F.least("_near", "_far").alias("group"), F.col("group").alias("_was")), folder, f"{name}_{turn}")
        groups = after.select("key", "group")
        if after.where("group <> _was").isEmpty():
            return groups


def linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, folder: str, name: str, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of set keys whose similarity reaches ``percent``, compared in full."""
    maps = sets.where("n > 0 and doc_id is not null").groupBy("key").agg(
        F.min(F.struct("doc_id", "n", "parity")).alias("s")).select("key", "s.*")
    maps = maps.select("key", "doc_id", "n", "parity")

    @F.pandas_udf("boolean")
    def possible(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series(dtype=bool)
        left, right = (np.frombuffer(b"".join(s), np.uint8).reshape(len(s), -1) for s in (a, b))
        apart = np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)
        return pd.Series(may_link(apart, (n_a + n_b).to_numpy(), percent))

    @F.pandas_udf("boolean")
    def similar(a: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        kept: dict[str, np.ndarray] = {}
        for left, right in a:
            found = []
            for pair in zip(left, right):
                x, y = (kept[text] if text in kept else kept.setdefault(text, shingle_hashes(text, width)) for text in pair)
                if len(kept) > 200:
                    kept.clear()
                shared = int(is_in(x, y).sum())
                found.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pd.Series(found, dtype=bool)

    def side(table: DataFrame, at: str) -> DataFrame:
        return table.select(*(F.col(c).alias(at if c == "key" else f"{at}_{c}") for c in table.columns))

    mapped = pairs.join(side(maps, "a"), "a").join(side(maps, "b"), "b")
    mapped = stored(mapped.where(possible("a_parity", "b_parity", "a_n", "b_n")).select("a", "b", "a_doc_id", "b_doc_id"), folder, f"{name}_possible")
    wanted = mapped.select(F.col("a").alias("key"), F.col("a_doc_id").alias("doc_id")).unionByName(
        mapped.select(F.col("b").alias("key"), F.col("b_doc_id").alias("doc_id"))).distinct()
    rows = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    wanted = stored(wanted, folder, f"{name}_wanted")
    if wanted.count() <= SENT_IDS:
        wanted = F.broadcast(wanted)
    texts = stored(rows.join(wanted, "doc_id").select("key", "text"), folder, f"{name}_texts")
    release_shuffles(docs.sparkSession)
    compared = mapped.select("a", "b").join(side(texts, "a"), "a").join(side(texts, "b"), "b")
    return stored(compared.where(similar("a_text", "b_text")).select("a", "b").distinct(), folder, f"{name}_linked")


def pairs_between_groups(members: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Pairs ``a``, ``b`` of one block and different groups that their sizes and outlines allow to link.

    Members of a block follow each other; each is compared with the next one, then with the one after
    that, and so on, for all blocks at once.
    """
    sig, first, second, part, n, pairs = (members[c].to_numpy(zero_copy_only=False) for c in (
        "sig", "first", "second", "part", "n", "pairs"))
    group, outline = (np.frombuffer(b"".join(members[c].to_pylist()), np.uint64).reshape(len(n), -1) for c in ("group", "outline"))
    starts = np.flatnonzero(np.concatenate([[True], (sig[1:] != sig[:-1]) | (first[1:] != first[:-1]) | (second[1:] != second[:-1])]))
    ends = np.repeat(np.append(starts[1:], len(n)), np.diff(np.append(starts, len(n))))
    x, found = np.arange(len(n)), []
    for shift in range(1, len(n)):
        x = x[x + shift < ends[x]]
        if not len(x):
            break
        y = x + shift
        wanted = (group[x] != group[y]).any(axis=1) & (pairs[x] | pairs[y]) & ((first[x] == second[x]) | (part[x] != part[y]))
        wanted &= 100 * np.minimum(n[x], n[y]) >= percent * np.maximum(n[x], n[y])
        a, b = x[wanted], y[wanted]
        apart = np.bitwise_count(outline[a] ^ outline[b]).sum(axis=1, dtype=np.int64)
        close = may_link(apart, n[a] + n[b], percent)
        found.append((a[close], b[close]))
    a, b = (np.concatenate([np.zeros(0, np.int64), *(pair[i] for pair in found)]) for i in (0, 1))
    return pa.RecordBatch.from_arrays([members["key"].take(pa.array(a)), members["key"].take(pa.array(b))], ["a", "b"])


def between_groups(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of set keys that share a bucket, lie in different groups and may be linked.

    Buckets are dealt into parts of about BLOCK members, and every two parts meet in a block of their own.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            batch = batch if held is None else pa.concat_batches([held, batch])
            if not batch.num_rows:
                continue
            same = np.ones(batch.num_rows, bool)
            for name in ("sig", "first", "second"):
                values = batch[name].to_numpy()
                same &= values == values[-1]
            last = int(np.argmax(same))
            if last:
                yield pairs_between_groups(batch.slice(0, last), percent)
            held = batch.slice(last)
        if held is not None and held.num_rows:
            yield pairs_between_groups(held, percent)

    mixed = placed.groupBy("sig").agg(F.count("*").alias("size"), F.min("group").alias("least"), F.max("group").alias("most"))
    mixed = mixed.where("least <> most").select("sig", F.ceil(F.col("size") / BLOCK).alias("parts"))
    members = placed.join(mixed, "sig").withColumn("part", F.pmod(F.xxhash64("key"), "parts"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    members = members.select("sig", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"),
                             "part", "key", "n", "pairs", "group", "outline")
    block = ["sig", "first", "second"]
    found = members.repartition(*block).sortWithinPartitions(*block).mapInArrow(compare, "a binary, b binary")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_copy_groups(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links.

    Null and empty texts have no shingles and are alone. Rows without a ``doc_id`` link with nothing
    and have a null component. A repeated ``doc_id`` should stand for one text.
    """
    folder = run_folder(docs.sparkSession, "near-copies")
    sets = stored(describe_sets(docs, width, percent), folder, "sets")
    sigs = signatures(sets, docs, folder, width, percent)
    bucket = Window.partitionBy("sig")
    turn = F.xxhash64("key", F.pmod("sig", F.lit(LEADERS)))
    shared = (sigs.withColumn("_least", F.min("key").over(bucket)).withColumn("_most", F.max("key").over(bucket))
              .withColumn("_pairs", F.max("pairs").over(bucket)).withColumn("size", F.count("*").over(bucket))
              .where("_least <> _most and _pairs").withColumn("leader", F.first("key").over(bucket.orderBy(turn))))
    shared = stored(shared.select("sig", "key", "n", "leader", "pairs", "size"), folder, "shared")
    release_shuffles(docs.sparkSession)
    first = shared.where("key <> leader").select(F.least("key", "leader").alias("a"), F.greatest("key", "leader").alias("b"))
    links = linked(first.distinct(), sets, docs, folder, "first", width, percent)
    groups = connected(links, folder, "early")
    release_shuffles(docs.sparkSession)

    outlines = sets.where("n > 0 and doc_id is not null").groupBy("key").agg(F.min("outline").alias("outline"))
    # The only pair of a bucket of two is that with its leader.
    placed = shared.where("size > 2").join(groups, "key", "left").join(outlines, "key").select(
        "sig", "key", "n", "pairs", F.coalesce("group", "key").alias("group"), "outline")
    rest = between_groups(stored(placed, folder, "placed"), percent)
    rest = stored(rest.join(first.distinct(), ["a", "b"], "left_anti"), folder, "rest")
    release_shuffles(docs.sparkSession)
    late = linked(rest, sets, docs, folder, "late", width, percent)
    groups = connected(links.unionByName(late), folder, "final")

    rows = sets.select("doc_id", "n", "key").join(groups, "key", "left").withColumn("group", F.coalesce("group", "key"))
    least = rows.where("n > 0").groupBy("group").agg(F.min("doc_id").alias("_least"))
    named = rows.join(stored(least, folder, "least"), "group", "left")
    return named.select("doc_id", F.col("n").alias("n_shingles"), F.when(
        F.col("n") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("_least")).alias("component_id"))


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` stay, and so do all rows of a ``doc_id`` that stays.
    """
    groups = near_copy_groups(docs, width, percent)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    copies = stored(copies, run_folder(docs.sparkSession, "copies"), "copies")
    return docs.join(copies, "doc_id", "left_anti")
