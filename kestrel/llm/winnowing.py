"""Benchmark passages in training documents, found by winnowed fingerprints.

Every run of ``GRAM`` words has a hash, and of the hashes in each window of ``WINDOW`` neighbours
the smallest is kept. A span of ``SPAN`` words shared by a document and an item fills such a window
on both sides, so both keep the same hash. Hits are extended only in texts where kept hashes meet:
every span of such a text is looked up among the spans of the items by two 64-bit hashes, and
overlapping spans are counted once. The work grows with the words of a text, however often it repeats
them. All of it is in DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import run_folder, stored

SPAN, GRAM = 13, 6
WINDOW = SPAN - GRAM + 1
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` reads it inside a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """Lower-case words: runs of digits, letters and characters outside ASCII; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), LETTERS, LETTERS.lower())
    return F.array_remove(F.split(lower, GAP, -1), "")


def gram_hashes(words: Column, size: int) -> Column:
    """A hash per run of ``size`` words, by start."""
    runs = F.sequence(F.lit(1), F.size(words) - (size - 1))
    return F.when(F.size(words) >= size, F.transform(runs, lambda i: F.xxhash64(F.slice(words, i, size)))) \
        .otherwise(F.array().cast("array<bigint>"))


def least_of_windows(hashes: Column, size: int) -> Column:
    """The positions (from 0) whose hash is the smallest of some window of ``size`` neighbours.

    Equal hashes in a window are all kept, so a span keeps the same ones wherever it stands.
    """
    starts = F.sequence(F.lit(1), F.size(hashes) - (size - 1))
    least = F.transform(starts, lambda i: F.array_min(F.slice(hashes, i, size)))
    return F.when(F.size(hashes) >= size, F.array_distinct(least)).otherwise(F.array().cast("array<bigint>"))


def kept_hashes(text: Column, short: list[int]) -> Column:
    """The hashes under which a text is looked up; ``short`` lists run lengths looked up everywhere."""
    return let(words_of(text), lambda words: F.concat(
        let(gram_hashes(words, GRAM), lambda hashes: least_of_windows(hashes, WINDOW)),
        *(gram_hashes(words, n) for n in short)))


def spans(words: Column, n: Column) -> Column:
    """Every run of ``n`` words: ``n``, its first word ``at`` and two hashes."""
    starts = F.sequence(F.lit(1), F.size(words) - (n - 1))
    runs = F.transform(starts, lambda i: let(F.slice(words, i, n), lambda run: F.struct(
        n.alias("n"), i.alias("at"), F.xxhash64(run).alias("hash"), F.xxhash64(F.lit("again"), run).alias("check"))))
    return F.when(F.size(words) >= n, runs).otherwise(F.array().cast("array<struct<n:int,at:int,hash:bigint,check:bigint>>"))


def text_key(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def item_fingerprints(items: DataFrame) -> DataFrame:
    """The hashes that a text with a span of some item must keep too. Items too short for a full span
    are found by their first words instead."""
    words, grams = F.col("words"), gram_hashes(F.col("words"), GRAM)
    kept = (F.when(F.size(words) < GRAM, F.array(F.xxhash64(words))).when(F.size(words) < SPAN, F.slice(grams, 1, 1))
            .otherwise(least_of_windows(grams, WINDOW)))
    return items.select(F.explode(kept).alias("hash")).distinct()


def item_spans(items: DataFrame) -> DataFrame:
    """Each distinct span of the items with the ids of all items that hold it. An item shorter than a
    full span is one span."""
    found = spans(F.col("words"), F.least(F.size("words"), F.lit(SPAN)))
    return (items.select(F.col("item_id").cast("string").alias("item_id"), F.explode(found).alias("span"))
            .groupBy("span.n", "span.hash", "span.check").agg(F.collect_set("item_id").alias("items")))


def benchmark_hits(docs: DataFrame, items: DataFrame, folder: str) -> DataFrame:
    """Per distinct text with a shared span: ``_key``, ``n_hit`` words in such spans, ``item_ids``.

    Copies of a text are looked through once.
    """
    items = stored(items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0), folder, "items")
    # at most SPAN numbers
    sizes = sorted(row.n for row in items.select(F.least(F.size("words"), F.lit(SPAN)).alias("n")).distinct().collect())
    short = sorted({min(n, GRAM) for n in sizes if n < SPAN})
    keyed = docs.select(text_key(F.col("text")).alias("_key"), F.xxhash64("doc_id").alias("_copy"), "text")
    hashed = keyed.select("_key", "_copy", F.explode(kept_hashes(F.col("text"), short)).alias("hash"))
    met = hashed.join(stored(item_fingerprints(items), folder, "fingerprints"), "hash").groupBy("_key").agg(F.min("_copy").alias("_copy"))
    # a merge join at every size: the met texts grow with the documents
    texts = keyed.join(stored(met, folder, "met").hint("merge"), ["_key", "_copy"]).dropDuplicates(["_key"])
    found = F.concat(*[spans(F.col("words"), F.lit(n)) for n in sizes or [SPAN]])
    placed = texts.select("_key", words_of(F.col("text")).alias("words")).select("_key", F.inline(found))
    hits = placed.join(stored(item_spans(items), folder, "spans"), ["n", "hash", "check"])
    earlier = Window.partitionBy("_key").orderBy("at", "n").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("at") + F.col("n")
    covered = F.greatest(F.lit(0), end - F.greatest(F.col("at"), F.coalesce(F.max(end).over(earlier), F.lit(0))))
    hits = hits.select("_key", "items", covered.alias("_covered")).groupBy("_key").agg(
        F.sum("_covered").cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
    return stored(hits, folder, "hits")


def with_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` plus ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    A text is contaminated when at least one word in twenty lies in a shared span. Null and empty
    texts have no words and are clean; items without words match nothing; all rows stay.
    """
    folder = run_folder(docs.sparkSession, "contamination")
    added = ("n_words", "n_hit", "item_ids", "contaminated")
    hits = benchmark_hits(docs, items, folder)
    joined = (docs.drop(*added).withColumn("_key", text_key(F.col("text")))
              .withColumn("n_words", F.size(words_of(F.col("text"))).cast("long")).join(hits, "_key", "left"))
    return (joined.withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
            .withColumn("item_ids", F.coalesce("item_ids", F.array().cast("array<string>")))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).drop("_key"))


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: word counts, the number and digest of the items found in it, and the verdict."""
    found = with_contamination(docs.select("doc_id", "text"), items)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
