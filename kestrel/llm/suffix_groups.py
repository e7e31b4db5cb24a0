"""Removal of byte strings that an earlier document already has, by suffix order.

A document loses every byte covered by a string of ``width`` bytes that also starts in a document
with a smaller ``doc_id``. Such strings are found in the order of suffixes, where equal ones are
neighbours. Each window of ``width`` bytes is dealt by an anchor, the smallest hash of a few bytes
within it. Equal windows have equal anchors, so they meet in the same task, whatever surrounds them.
Consecutive windows with one anchor travel as one segment. Segments overlap and are several times as
large as the texts, so they travel in PASSES turns, each with the anchors of its own. A task reads its anchors in ``doc_id``
order and keeps only the distinct segments of the current anchor.

Copies of one segment need no order. What several different segments share does, and is ordered by
linear grouping: suffixes are grouped by their Lyndon prefixes, the highest group first, and the
groups then give the order in one pass.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import run_folder, stored

WIDTH = 50
#: Bytes hashed for an anchor.
ANCHOR = 12
#: Bytes handled at once by a task, few enough for its arrays to stay in the processor's cache.
BLOCK = 1 << 16
#: Turns in which the anchors are handled; only the segments of one turn are on disk at a time.
PASSES = 3
FACTOR = 0x9E3779B97F4A7C15


def suffix_order(symbols: list[int]) -> list[int]:
    """Starts of all suffixes in ascending order; the last symbol must be smaller than all others.

    ``start[i]`` is the first rank of suffix ``i``'s group. A group is handled when all higher ones
    are final: every member points to the nearest suffix before it in a lower group, whose prefix
    grows by the member's. Suffixes that grow by more members go to a higher new group.
    """
    n = len(symbols)
    order = sorted(range(n), key=symbols.__getitem__)
    rank, start, end, before = [0] * n, [0] * n, [0] * n, [-1] * n
    group = 0
    for place, suffix in enumerate(order):
        if symbols[suffix] != symbols[order[group]]:
            group = place
        rank[suffix], start[suffix], end[group] = place, group, place + 1
    high = n
    while high:
        low = start[order[high - 1]]
        grown = defaultdict(int)
        for suffix in sorted(order[low:high]):
            other = suffix - 1
            while other >= 0 and start[other] >= low:
                other = before[other]
            before[suffix] = other
            if other >= 0:
                grown[other] += 1
        high = low
        by_count = defaultdict(list)
        for suffix, count in grown.items():
            by_count[count].append(suffix)
        for count in sorted(by_count, reverse=True):
            old_ends = {}
            for suffix in by_count[count]:
                group = start[suffix]
                old_ends.setdefault(group, end[group])
                end[group] -= 1
                place, last = rank[suffix], order[end[group]]
                order[place], order[end[group]] = last, suffix
                rank[last], rank[suffix] = place, end[group]
            for suffix in by_count[count]:
                start[suffix] = end[start[suffix]]
            for group, old_end in old_ends.items():
                end[end[group]] = old_end
    free, placed, result = list(range(n)), [False] * n, [n - 1] * n
    placed[-1:] = [True]
    for place in range(n):
        suffix = result[place] - 1
        while suffix >= 0 and not placed[suffix]:
            group = start[suffix]
            result[free[group]], placed[suffix] = suffix, True
            free[group] += 1
            suffix = before[suffix]
    return result


def _hashes(octets: np.ndarray, width: int) -> np.ndarray:
    """A hash of ``width`` bytes from each place on, joined from hashes of doubled widths."""
    part, size, total, done = octets.astype(np.uint64) + np.uint64(1), 1, None, 0
    while size <= width:
        if width & size:
            if total is None:
                total = part
            else:
                total = total[:len(part) - done] * np.uint64(pow(FACTOR, size, 1 << 64)) + part[done:]
            done += size
        part = part[:-size] * np.uint64(pow(FACTOR, size, 1 << 64)) + part[size:]
        size *= 2
    total = total * np.uint64(FACTOR)
    return (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each place on."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def _layout(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column in one array, and where its values begin and end."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8), bounds


def _cut(octets: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary column of the given pieces."""
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    places = np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(octets[places])])


def _segments(width: int, turn: int = 0, turns: int = 1):
    """Cuts texts into segments and yields those whose anchors belong to the given one of ``turns``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            octets, bounds = _layout(batch["octets"])
            doc_ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for low in range(bounds[0], bounds[-1] - width + 1, BLOCK):
                high = min(low + BLOCK, bounds[-1] - width + 1)
                grams = _hashes(octets[low:high + width - 1], ANCHOR)
                grams = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
                anchors = _least(grams, width - ANCHOR + 1)
                texts = bounds[np.searchsorted(bounds, low):np.searchsorted(bounds, high)] - low
                starts = np.unique(np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, texts]))
                owners = np.searchsorted(bounds, starts + low, side="right") - 1
                ends = np.minimum(np.append(starts[1:], high - low), bounds[owners + 1] - width + 1 - low)
                whole = (ends > starts) & ((anchors[starts] >> np.uint64(32)) % np.uint64(turns) == turn)
                starts, ends, owners = starts[whole], ends[whole], owners[whole]
                yield pa.RecordBatch.from_arrays([
                    pa.array((anchors[starts] >> np.uint64(32)).astype(np.int64)), pa.array(doc_ids[owners]),
                    pa.array(starts + low - bounds[owners]), _cut(octets, starts + low, ends - starts + width - 1),
                ], names=["anchor", "doc_id", "place", "segment"])
    return cut


def _ordered_groups(octets: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ids: np.ndarray, width: int) -> np.ndarray:
    """The least id of all equal windows, for each window, by the order of suffixes."""
    lengths = np.diff(bounds)
    shift = np.repeat(np.arange(len(lengths)), lengths)
    symbols = np.ones(len(shift) + len(lengths) + 1, np.int64)
    symbols[np.arange(len(shift)) + shift] = octets[bounds[0]:bounds[-1]].astype(np.int64) + 2
    symbols[-1] = 0
    window = np.full(len(symbols), -1)
    window[starts - bounds[0] + shift[starts - bounds[0]]] = np.arange(len(starts))
    order = window[np.array(suffix_order(symbols.tolist()))]
    order = order[order >= 0]
    new = np.ones(len(order), bool)
    views = np.lib.stride_tricks.sliding_window_view(octets, width)
    for low in range(1, len(order), BLOCK // width):
        part = order[low - 1:low + BLOCK // width]
        rows = views[starts[part]]
        new[low:low + len(part) - 1] = (rows[1:] != rows[:-1]).any(axis=1)
    firsts = np.minimum.reduceat(ids[order], np.flatnonzero(new))
    found = np.empty_like(ids)
    found[order] = firsts[np.cumsum(new) - 1]
    return found


def least_ids(texts: pa.Array, ids: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """For each window of each text, the least id of the texts that have it.

    Equal texts are merged and windows found once are set aside, again and again, until only
    different texts made of shared windows are left; these are ordered by their suffixes.
    """
    coded = texts.dictionary_encode()
    codes, distinct = coded.indices.to_numpy(), coded.dictionary
    first = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(first, codes, ids)
    octets, bounds = _layout(distinct)
    counts = np.diff(bounds) - width + 1
    ends = np.cumsum(counts)
    owners = np.repeat(np.arange(len(distinct)), counts)
    starts = np.arange(ends[-1]) + (bounds[:-1] - ends + counts)[owners]
    found = first[owners]
    hashes = _hashes(octets, width)[starts]
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    shared = np.zeros(len(starts), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    if shared.all() and len(distinct) == len(texts):
        found = _ordered_groups(octets, bounds, starts, found, width)
    elif shared.any():
        kept = np.flatnonzero(shared)
        new = np.append(True, np.diff(starts[kept]) != 1) | np.append(True, np.diff(owners[kept]) != 0)
        runs = np.flatnonzero(new)
        pieces = _cut(octets, starts[kept[runs]], np.diff(np.append(runs, len(kept))) + width - 1)
        found[kept] = least_ids(pieces, found[kept[runs]], width)
    sizes = counts[codes]
    return found[np.repeat((ends - counts)[codes] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def _repeats(width: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, waiting, size = None, [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch["segment"].nbytes
            # What is known is read again each time, so the more it is, the more has to wait.
            if size >= max(4 * BLOCK, min(known["segment"].nbytes if known else 0, 64 * BLOCK)):
                result, known = judged(known, waiting)
                waiting, size = [], 0
                yield result
        if waiting:
            yield judged(known, waiting)[0]

    def judged(known, waiting):
        rows = pa.Table.from_batches(waiting).combine_chunks()
        seen = len(known) if known else 0
        if known:
            rows = pa.concat_tables([known, rows]).combine_chunks()
        segments = rows["segment"].chunk(0)
        ids, places = rows["doc_id"].to_numpy(), rows["place"].to_numpy()
        counts = np.diff(_layout(segments)[1]) - width + 1
        owners = np.repeat(np.arange(len(rows)), counts)
        hit = np.flatnonzero((least_ids(segments, ids, width) < ids[owners]) & (owners >= seen))
        edge = np.append(True, (np.diff(hit) != 1) | (np.diff(owners[hit]) != 0))[:len(hit)]
        first = np.flatnonzero(edge)
        begin = hit[first]
        of = owners[begin]
        place = places[of] + begin - (np.cumsum(counts) - counts)[of]
        spans = pa.RecordBatch.from_arrays([
            pa.array(ids[of]), pa.array(place), pa.array(place + np.diff(np.append(first, len(hit))) + width - 1),
        ], names=["doc_id", "begin", "end"])
        anchors = rows["anchor"].to_numpy()
        last = rows.slice(int(np.searchsorted(anchors, anchors[-1])))
        known = last.group_by(["anchor", "segment"]).aggregate([("doc_id", "min"), ("place", "min")])
        return spans, known.rename_columns(["anchor", "segment", "doc_id", "place"]).select(rows.column_names)
    return find


def _spans_of_turn(octets: DataFrame, width: int, turn: int, folder: str) -> DataFrame:
    segments = octets.mapInArrow(_segments(width, turn, PASSES), "anchor long, doc_id long, place long, segment binary")
    spans = (segments.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
             .mapInArrow(_repeats(width), "doc_id long, begin long, end long"))
    return stored(spans, folder, f"spans-{turn}")


def repeated_spans(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Byte spans (``doc_id, begin, end``) that an earlier document has; they may overlap."""
    octets = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("octets"))
    octets, folder = octets.where(F.length("octets") >= width), run_folder(docs.sparkSession, "passages")
    return reduce(DataFrame.unionByName, [_spans_of_turn(octets, width, turn, folder) for turn in range(PASSES)])


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, octets, begins, ends in zip(*(batch[c] for c in ("doc_id", "octets", "begins", "ends"))):
            text = octets.as_buffer() if octets.is_valid else b""
            removed = runs = 0
            if begins.is_valid:
                steps = np.zeros(len(text) + 1, np.int64)
                np.add.at(steps, np.minimum(begins.values.to_numpy(), len(text)), 1)
                np.add.at(steps, np.minimum(ends.values.to_numpy(), len(text)), -1)
                gone = np.cumsum(steps)[:-1] > 0
                removed, runs = int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                text = np.frombuffer(text, np.uint8)[~gone].tobytes()
            rows.append((doc_id.as_py(), removed, runs, bytes(text)))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["doc_id", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document: ``doc_id``, bytes and runs removed, and the remaining bytes as ``kept``.

    Null and empty texts keep nothing and lose nothing. Rows without a ``doc_id`` stay whole and
    count for no other document. Rows that share a ``doc_id`` are copies of one document and lose
    the same places. Other columns are ignored.
    """
    spans = repeated_spans(docs, width).groupBy("doc_id").agg(
        F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("octets"))
    return (texts.join(spans, "doc_id", "left").select("doc_id", "octets", "begins", "ends")
            .mapInArrow(_remaining, "doc_id long, n_removed long, n_spans long, kept binary"))


def removal_report(docs: DataFrame) -> DataFrame:
    """Per document: bytes, bytes and runs removed, and a digest of what remains."""
    return without_repeats(docs).select(
        "doc_id", (F.length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
