"""Documents drawn in proportion to how much they resemble a target collection.

Texts become bags of hashed word n-grams. Each hash bucket has a gain: the logarithm of how much more
frequent it is in the target than in the source. A document's weight is its mean gain; adding
Gumbel noise and keeping the highest scores draws documents without replacement with a probability
that grows with the weight.

All text work runs on Arrow columns: lower-casing, splitting and numbering of words are Arrow kernels,
n-grams are pairs of word numbers, and only distinct n-grams are hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text_units import sums
from kestrel.operators.relational import with_position
from kestrel.session import run_folder, stored

#: Everything between words once A-Z are lower case: ASCII that is neither a digit nor a letter.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts, numbered, and the first word of each text; null texts have none."""
    lower = pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    pieces = pc.split_pattern_regex(lower, pattern=SEPARATORS)
    words, offsets = pc.list_flatten(pieces), pieces.offsets.to_numpy()
    filled = pc.not_equal(words, "")
    kept = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return words.filter(filled).dictionary_encode(), kept[offsets - offsets[0]]


def hashed_ngrams(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1 to ``longest``: the bucket of every n-gram, and the first one of each text.

    A bucket is the CRC-32 of the words joined by one space, modulo ``buckets``.
    """
    words, runs = split_words(texts)
    number, names = words.indices.to_numpy().astype(np.int64), [name.encode() for name in words.dictionary.to_pylist()]
    sums_of_names = np.array([zlib.crc32(name) for name in names], np.int64)
    starts, ends = np.arange(len(number)), np.repeat(runs[1:], np.diff(runs))
    code, crc = number, sums_of_names
    yield crc[code] % buckets, runs
    for length in range(2, longest + 1):
        fits = starts + length <= ends[starts]
        starts = starts[fits]
        pairs, code = np.unique(code[fits] * len(names) + number[starts + length - 1], return_inverse=True)
        crc = np.array([zlib.crc32(b" " + names[pair % len(names)], int(crc[pair // len(names)])) for pair in pairs.tolist()],
                       np.int64)
        yield crc[code] % buckets, np.searchsorted(starts, runs)


def bucket_counts(docs: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """N-grams of all texts per ``bucket``, as ``n``; each task sends one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found, _ in hashed_ngrams(batch.column(0), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch({"bucket": held, "n": total[held]})

    return docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(source: DataFrame, target: DataFrame, text: str = "text", longest: int = 1,
                 buckets: int = BUCKETS) -> np.ndarray:
    """Gain of each bucket in thousandths, with one n-gram added to every bucket of both sides.

    The driver receives at most one row per bucket and side.
    """
    counts = []
    for docs in (source, target):
        rows = bucket_counts(docs, text, longest, buckets).toArrow()
        counts.append(np.zeros(buckets, np.int64))
        counts[-1][rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    s, t = (c.tolist() for c in counts)
    all_s, all_t = sum(s) + buckets, sum(t) + buckets
    return np.array([math.floor(1000 * math.log((b + 1) * all_s / ((a + 1) * all_t))) for a, b in zip(s, t)], np.int64)


def with_weight(docs: DataFrame, gains: np.ndarray, text: str = "text", longest: int = 1) -> DataFrame:
    """``docs`` with a struct ``_weighed`` of ``n_words``, ``n_features`` and ``weight``: the mean gain,
    rounded down, 0 for texts without words."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        n_features, total, n_words = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), None
        for found, runs in hashed_ngrams(texts, longest, len(gains)):
            n_words = np.diff(runs) if n_words is None else n_words
            n_features += np.diff(runs)
            total += sums(gains[found], runs)
        return pa.StructArray.from_arrays([pa.array(n_words), pa.array(n_features), pa.array(total // np.maximum(n_features, 1))],
                                          names=["n_words", "n_features", "weight"])

    return docs.withColumn("_weighed", weigh(text))


def ranked_draw(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
                seed: int = 2024, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` % (rounded down) of the documents with at least ``least_words`` words.

    Per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, which counts the
    drawn rows from the highest score and is null for all others. Ties go to the smaller ``doc_id``.
    The noise depends on ``seed`` and ``doc_id`` alone; rows without an id share one value. Texts of
    any length are weighed whole.
    """
    gains = bucket_gains(docs, target, longest=longest, buckets=buckets)
    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                                  1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    weighed = with_weight(docs.select("doc_id", "text"), gains, longest=longest).select(
        "doc_id", "_weighed.n_features", "_weighed.weight", (F.col("_weighed.n_words") >= least_words).alias("_enough"),
        (F.col("_weighed.weight") + F.floor(-1000 * F.log(-F.log(uniform)))).alias("score"))
    scored = stored(weighed, run_folder(docs.sparkSession, "draw"), "scores")
    size = scored.where("_enough").count() * percent // 100
    placed = with_position(scored, [F.desc("_enough"), F.desc("score"), F.asc("doc_id")])
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("pos") <= size, F.col("pos")).alias("rank"))


def drawn_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is drawn (see ``ranked_draw``), with all their columns."""
    drawn = ranked_draw(docs, target, **options).where("rank is not null").select(F.col("doc_id").alias("_drawn")).distinct()
    return docs.join(drawn, F.col("doc_id").eqNullSafe(F.col("_drawn")), "left_semi")
