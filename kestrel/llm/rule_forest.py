"""Quality rules on documents: fixed limits, and an isolation forest on the rule statistics.

Every text is described by a few counts and shares. Texts that are very short or mostly repeat
themselves fail the fixed limits. The others are judged by an isolation forest: trees that split
the statistics of good documents at random places, in which an unusual document is alone after few
splits. How short a mean path has to be for a rejection is set on labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows the forest is fitted and calibrated on, taken in the order of a hash of their id.
MAX_LABELLED = 20_000
#: Share of good labelled documents that the calibrated limit may reject.
GOOD_LOSS = 0.002
N_TREES, TREE_ROWS = 128, 256
#: How far beyond the good rows splits are drawn at least.
LEAST_SPREAD = 0.001
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("symbol_share", "dup_line_share", "repeat_share", "capital_share", "digit_share", "mark_share",
          "echo_share", "bare_word_share", "word_length")


def _repeated_windows(ids: np.ndarray, n_distinct: int) -> np.ndarray:
    """Which windows of three word numbers occur more than once."""
    pairs = ids[:-2] * n_distinct + ids[1:-1]
    if n_distinct > 2_000_000:  # three numbers would not fit into 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    triples = pairs * n_distinct + ids[2:]
    order = np.argsort(triples)
    same = np.diff(triples[order]) == 0
    again = np.zeros(len(triples), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    return again


def describe(text: str | None) -> tuple:
    """``COUNTS`` and then ``SHARES`` of one text; a null or empty text has zeros.

    Words are runs of anything but ASCII white space. A repeated word lies in a window of three
    words that the text holds at least twice.
    """
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    if not n:
        return (0,) * len(COUNTS) + (0.0,) * len(SHARES)
    bytes_seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = int(len(data) - bytes_seen[128:192].sum() - bytes_seen[9:14].sum() - bytes_seen[32])
    symbols = int(bytes_seen[list(SYMBOLS)].sum())
    lines = [line for line in data.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, n)
    repeated = 0
    if n > 3:
        again = _repeated_windows(ids, len(numbers))
        covered = np.zeros(n, bool)
        for shift in range(3):
            covered[shift:n - 2 + shift] |= again
        repeated = int(covered.sum())
    letters = max(1, int(bytes_seen[65:91].sum() + bytes_seen[97:123].sum()))
    bare = sum(words.count(word) for word in numbers if len(word) == 1 and not word.isalnum())
    return (n, chars, symbols, dup_lines, repeated,
            symbols / chars, dup_lines / len(lines), repeated / n, float(bytes_seen[65:91].sum()) / letters,
            float(bytes_seen[48:58].sum()) / chars, float(bytes_seen[33] + bytes_seen[63]) / chars,
            float((ids[1:] == ids[:-1]).mean()) if n > 1 else 0.0,
            bare / n, chars / n)


@dataclass
class Forest:
    """Isolation trees in arrays: node ``i`` of a tree has the children ``2 i + 1`` and ``2 i + 2``."""

    feature: np.ndarray
    split: np.ndarray
    depth: np.ndarray
    limit: float = 0.0

    def paths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row; short paths mark unusual rows."""
        total = np.zeros(len(rows))
        at_row = np.arange(len(rows))
        for feature, split, depth in zip(self.feature, self.split, self.depth):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(len(feature) + 1)) - 1):
                inner = feature[node] >= 0
                right = rows[at_row, feature[node]] >= split[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += depth[node]
        return total / len(self.feature)


def _expected_depth(n: int) -> float:
    """Mean depth of an unsuccessful search among ``n`` rows, for leaves that still hold several."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def grow_forest(rows: np.ndarray, seed: int = 11, levels: int = 8) -> Forest:
    """Random isolation trees, each over ``TREE_ROWS`` of ``rows``. Splits are drawn a little beyond
    the range of the rows, so that values which no good document has are set apart early."""
    rng = np.random.default_rng(seed)
    size = 2 ** (levels + 1) - 1
    feature = np.full((N_TREES, size), -1)
    split, depth = np.zeros((N_TREES, size)), np.zeros((N_TREES, size))
    spread = np.maximum(rows.std(axis=0), LEAST_SPREAD)
    for tree in range(N_TREES):
        held = {0: rows[rng.choice(len(rows), min(TREE_ROWS, len(rows)), replace=False)]}
        for node in range(size):
            if node not in held:
                continue
            own, level = held.pop(node), int(np.log2(node + 1))
            if len(own) <= 1 or level == levels:
                depth[tree, node] = level + _expected_depth(len(own))
                continue
            column = rng.integers(rows.shape[1])
            low, high = own[:, column].min() - spread[column], own[:, column].max() + spread[column]
            feature[tree, node], split[tree, node] = column, rng.uniform(low, high)
            right = own[:, column] >= split[tree, node]
            held[2 * node + 1], held[2 * node + 2] = own[~right], own[right]
    return Forest(feature, split, depth)


def fit_forest(rows: np.ndarray, good: np.ndarray) -> Forest:
    """A forest over half of the good rows, with the limit set on all others.

    The limit is the path length under which the fewest labelled rows are judged wrongly, but
    never one that would reject more than ``GOOD_LOSS`` of the good rows.
    """
    clean, bad = rows[good], rows[~good]
    forest = grow_forest(clean[::2] if len(clean) > 1 else clean)
    held_out = np.sort(forest.paths(clean[1::2] if len(clean) > 1 else clean))
    forest.limit = float(held_out[int(GOOD_LOSS * len(held_out))])
    if len(bad):
        paths = np.sort(forest.paths(bad))
        cuts = np.concatenate([held_out[held_out <= forest.limit], paths[paths <= forest.limit]])
        if len(cuts):
            wrong = np.searchsorted(held_out, cuts) - np.searchsorted(paths, cuts)
            forest.limit = float(cuts[int(np.argmin(wrong))])
    return forest


def learn_forest(docs: DataFrame, labels: DataFrame) -> Forest | None:
    """A forest from the labelled documents, ``MAX_LABELLED`` of them at most; None if none is good.

    The labels taken are few and bounded, so they are sent to the documents.
    """
    taken = (labels.select("doc_id", "quality").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
             .limit(MAX_LABELLED))

    @F.pandas_udf("array<double>")
    def shares(texts: pd.Series) -> pd.Series:
        return pd.Series([describe(text)[len(COUNTS):] for text in texts], dtype=object)

    rows = (docs.select("doc_id", "text").join(F.broadcast(taken), "doc_id")
            .select("quality", shares("text").alias("shares")).toPandas())
    good = rows["quality"].to_numpy() == 1
    return fit_forest(np.array(rows["shares"].tolist()), good) if good.any() else None


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) plus the counts, ``path``, ``base_failed`` and ``kept``.

    ``labels`` gives ``quality`` 1 or 0 by ``doc_id``. Rows with null ids or texts are judged like
    any other; without a good labelled row only the fixed limits decide. Columns of these names
    that ``docs`` already has are replaced.
    """
    forest = learn_forest(docs, labels)
    fields = ", ".join([f"{c} long" for c in COUNTS] + ["path double"])

    @F.pandas_udf(fields)
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [describe(text) for text in texts]
            out = pd.DataFrame([row[:len(COUNTS)] for row in rows], columns=list(COUNTS), dtype="int64")
            out["path"] = forest.paths(np.array([row[len(COUNTS):] for row in rows])) if forest and rows else None
            yield out.astype({"path": "float64"})

    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    usual = F.col("path") >= forest.limit if forest else F.lit(True)
    plain = docs.drop(*COUNTS, "path", "base_failed", "kept").withColumn("_rules", judged("text"))
    return (plain.select(*(c for c in plain.columns if c != "_rules"), "_rules.*").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & usual))
