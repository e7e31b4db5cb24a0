"""Alignment of the tokens of two tokenizers over the same text.

Every token points to the farthest-right token of the other tokenizer that overlaps it. Doubling all
pointers at once leads each token to the last one of its group: the smallest stretch of text at
whose edges both tokenizers cut. Both tokenizers treat a text's units apart, so each distinct unit of
an Arrow batch is aligned once.

How often two ids are linked is counted over the whole corpus. Pairs of ids that are linked often are
looked up where the texts are aligned (at most ``FREQUENT_PAIRS`` of them, kept by each worker); links
of all other pairs meet their counts in a join. Which way a pair takes does not change the result.

Texts that are null or empty, or that one of the tokenizers does not give back byte for byte, have no
tokens. Special strings inside a text are plain text. Texts of any length are aligned whole.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.files import open_folder
from kestrel.llm.text_units import byte_view, cut_units, encode_units, slices, sums
from kestrel.llm.word_lexicon import WordMerges, most_frequent
from kestrel.session import run_folder, stored

#: Pairs of ids that each worker keeps with their counts.
FREQUENT_PAIRS = 1 << 20
SPACE_MARK = "▁"
#: A stretch of ordinary units without its first space; the model takes longer over long texts.
STRETCH = re.compile(r" (.{0,1100}[!-~À-ÿ])(?= |\Z)", re.DOTALL)


class PieceTokens:
    """Token ids of units by a piece model that puts a space in front of a text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE_MARK in piece[1:] and set(piece) != {SPACE_MARK} for piece in pieces):
            raise ValueError(f"pieces of {path} reach over spaces inside a text")
        self.space = [self.model.piece_to_id(SPACE_MARK)]
        self.token_bytes = pa.array(
            [bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()
             for i, piece in enumerate(pieces)], pa.large_binary())

        self._lengths = pc.binary_length(self.token_bytes).to_numpy()

    def _at_once(self, text: str) -> np.ndarray:
        ids = self.model.encode(STRETCH.findall(text), num_threads=1)
        return np.fromiter(itertools.chain.from_iterable(ids), np.uint32)

    def _apart(self, units: list[str]) -> list[list[int]]:
        texts = [unit[1:] for unit in units]
        return [ids if text else self.space for text, ids in zip(texts, self.model.encode(texts, num_threads=1))]

    def encode(self, units: pa.Array) -> pa.LargeListArray:
        return encode_units(units, self._at_once, self._apart, self._lengths)


def overlap_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of both sequences, counted from 0 in text order.

    Both sequences cover the same bytes without gaps; ``ends_*`` are the ascending ends of their tokens.
    """
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    last = np.arange(len(ends_a))
    reach = np.concatenate([np.where(ends_b[over_a] > ends_a, len(ends_a) + over_a, last), over_b])
    while True:
        farther = reach[reach]
        if np.array_equal(farther, reach):
            break
        reach = farther
    number = np.cumsum(reach[:len(ends_a)] == last) - 1
    groups = number[reach]
    return groups[:len(ends_a)], groups[len(ends_a):]


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, as positions in both sequences."""
    first = np.searchsorted(ends_b, np.concatenate([[0], ends_a[:-1]]), "right")
    count = np.searchsorted(ends_b, ends_a) - first + 1
    a = np.repeat(np.arange(len(ends_a)), count)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + first[a]


@dataclass
class AlignedUnits:
    """The distinct units of some texts: counts per unit, links of all units and group texts."""

    indices: np.ndarray        # unit of each place in the texts
    runs: np.ndarray           # first place of each text
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    links: np.ndarray          # id pairs, unit after unit
    link_unit: np.ndarray      # unit of each link
    groups: pa.Array           # "a1,a2|b1;" for each unit

    @property
    def n_links(self) -> np.ndarray:
        return np.bincount(self.link_unit, minlength=len(self.n_a))


def _group_texts(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> pa.Array:
    """One text per token, which joined in group order read ``a,a|b;a|b,b;``."""
    side = np.concatenate([np.zeros(len(a), np.int64), np.ones(len(b), np.int64)])
    place = np.concatenate([group_a, group_b]) * 2 + side
    order = np.argsort(place, kind="stable")
    last = np.append(np.diff(place[order]) > 0, True)
    marks = pa.array([",", "|", ";"]).take(pa.array(np.where(last, 1 + side[order], 0)))
    ids = pa.array(np.concatenate([a, b])[order]).cast(pa.string())
    return pc.binary_join_element_wise(ids, marks, "")


class Aligner:
    def __init__(self, byte_file: str, piece_file: str):
        self.sides = WordMerges(byte_file, special_as_text=True), PieceTokens(piece_file)

    def align(self, texts: pa.Array) -> AlignedUnits:
        """Align all texts. Those that a tokenizer does not give back whole keep no units."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts,
                                                                                pa.scalar("", pa.large_string())))
        units, runs = cut_units(spaced, b" ")
        words, indices = units.dictionary, units.indices.to_numpy()
        tokens = [side.encode(words) for side in self.sides]
        whole, ends = np.ones(len(words), bool), []
        for side, ids in zip(self.sides, tokens):
            data, offsets = byte_view(side.token_bytes.take(ids.flatten()))
            texts_back = pa.Array.from_buffers(pa.large_binary(), len(ids), [
                None, pa.py_buffer(np.ascontiguousarray(offsets[ids.offsets.to_numpy()])), pa.py_buffer(data)])
            whole &= pc.equal(texts_back, words).to_numpy(zero_copy_only=False)
        if not whole.all():
            spoiled = sums(~whole[indices], runs) > 0
            places = np.repeat(~spoiled, np.diff(runs))
            runs = np.concatenate([[0], np.cumsum(np.where(spoiled, 0, np.diff(runs)))])
            indices = indices[places]
            tokens = [pc.if_else(pa.array(whole), ids, pa.scalar([], ids.type)) for ids in tokens]
        counts = [pc.list_value_length(ids).to_numpy() for ids in tokens]
        flat = [ids.flatten() for ids in tokens]
        ends = [np.cumsum(np.diff(byte_view(side.token_bytes.take(ids))[1])) for side, ids in zip(self.sides, flat)]
        a, b = (ids.to_numpy().astype(np.int64) for ids in flat)
        if not len(a):
            none = np.zeros(len(words), np.int64)
            return AlignedUnits(indices, runs, none, none, none, none[:0], none[:0], pa.array([""] * len(words), pa.large_binary()))
        group_a, group_b = overlap_groups(*ends)
        unit = np.repeat(np.arange(len(words)), counts[0])
        last_of_group = np.append(np.diff(group_a) > 0, True)
        left, right = overlaps(*ends)
        data, offsets = byte_view(_group_texts(a, b, group_a, group_b))
        cuts = offsets[np.concatenate([[0], np.cumsum(counts[0] + counts[1])])]
        texts_of_groups = pa.Array.from_buffers(pa.large_binary(), len(words),
                                                [None, pa.py_buffer(np.ascontiguousarray(cuts)), pa.py_buffer(data)])
        return AlignedUnits(indices, runs, counts[0], counts[1], np.bincount(unit[last_of_group], minlength=len(words)),
                            a[left] << 32 | b[right], unit[left], texts_of_groups)


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligned(texts: pa.Array, files: tuple[str, str]) -> Iterator[AlignedUnits]:
    """The alignment of a batch, slice after slice."""
    if files not in _aligners:
        _aligners[files] = Aligner(*files)
    return map(_aligners[files].align, slices(texts))


def pair_counts(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """How many links each pair of ids has in all texts: ``pair`` (first id shifted left by 32 bits,
    or'ed with the second), ``n``, and whether no other first id has more links with the second."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for units in _aligned(batch.column(0), (byte_file, piece_file)):
                times = np.bincount(units.indices, minlength=len(units.n_a))
                pairs, place = np.unique(units.links, return_inverse=True)
                n = np.bincount(place, times[units.link_unit], len(pairs)).astype(np.int64)
                yield pa.record_batch({"pair": pairs[n > 0], "n": n[n > 0]})

    counts = (docs.select(text).mapInArrow(count, "pair long, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")).withColumn("_second", F.col("pair").bitwiseAND((1 << 32) - 1)))
    most = counts.groupBy("_second").agg(F.max("n").alias("_most"))
    return counts.join(most, "_second").select("pair", "n", (F.col("n") == F.col("_most")).alias("best"))


def _pair_lookup(folder: str) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Counts and best marks of pairs from a written table; the count is 0 for pairs it does not hold."""
    files, at = open_folder(folder)
    table = pq.read_table(at, filesystem=files, columns=["pair", "n", "best"]).sort_by("pair")
    pairs, n, best = (np.append(table[c].to_numpy(), last) for c, last in (("pair", -1), ("n", 0), ("best", False)))

    def look_up(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at_place = np.searchsorted(pairs[:-1], wanted)
        held = pairs[at_place] == wanted
        return np.where(held, n[at_place], 0), held & best[at_place].astype(bool)

    return look_up


_lookups: dict[str, Callable] = {}
_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _text_digests(units: AlignedUnits) -> list[str]:
    """SHA-256 of each text's groups, without the last semicolon; '' for texts without tokens."""
    data, offsets = byte_view(units.groups.take(pa.array(units.indices)))
    joined, cuts = memoryview(np.ascontiguousarray(data)).cast("B"), offsets[units.runs].tolist()
    return [hashlib.sha256(joined[start:end - 1]).hexdigest() if end > start else "" for start, end in zip(cuts, cuts[1:])]


def alignment_report(docs: DataFrame, byte_file: str, piece_file: str, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, tokens of both tokenizers (``n_a``, ``n_b``), groups, links
    (overlapping pairs of tokens), ``n_best``: links whose pair is the most frequent of its second id,
    ``count_sum``: the corpus counts of all links, and a digest of the groups."""
    folder = run_folder(docs.sparkSession, "alignment")
    pairs = stored(pair_counts(docs, byte_file, piece_file), folder, "pairs")
    stored(most_frequent(pairs, frequent), folder, "frequent")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up = _lookups.get(folder) or _lookups.setdefault(folder, _pair_lookup(f"{folder}/frequent"))
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            start = 0
            for units in _aligned(batch["text"], (byte_file, piece_file)):
                n, best = look_up(units.links)
                size = len(units.n_a)
                per_unit = [units.n_a, units.n_b, units.n_groups, units.n_links,
                            np.bincount(units.link_unit, best, size), np.bincount(units.link_unit, n, size)]
                counts = [sums(values.astype(np.int64)[units.indices], units.runs) for values in per_unit]
                rare = n == 0
                listed = np.concatenate([[0], np.cumsum(np.bincount(units.link_unit[rare], minlength=size))])
                rare_links = pa.LargeListArray.from_arrays(pa.array(listed), pa.array(units.links[rare])).take(pa.array(units.indices))
                cuts = rare_links.offsets.to_numpy()[units.runs] if len(rare_links) else units.runs * 0
                texts = len(cuts) - 1
                yield pa.record_batch({
                    "row": np.arange(row, row + texts), "doc_id": batch["doc_id"].slice(start, texts),
                    **dict(zip(_COUNTS, counts)), "groups_sha256": pa.array(_text_digests(units), pa.string()),
                    "rare": pa.LargeListArray.from_arrays(pa.array(cuts), rare_links.flatten()).cast(pa.list_(pa.int64()))})
                row, start = row + texts, start + texts

    columns = ", ".join(f"{name} long" for name in _COUNTS)
    found = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, f"row long, doc_id long, {columns}, groups_sha256 string, rare array<long>"), folder, "documents")
    links = found.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count(F.lit(1)).alias("_times"))
    rest = links.join(pairs, "pair").groupBy("row").agg(
        F.sum(F.col("_times") * F.col("best").cast("long")).alias("_best"), F.sum(F.col("_times") * F.col("n")).alias("_sum"))
    return found.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"), "groups_sha256")
