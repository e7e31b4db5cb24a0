"""Suffix order and removal of repeated strings against plain versions."""

import os
import random

import numpy as np
import pyarrow as pa
import reference

from kestrel.llm import suffix_groups

COLUMNS = ("n_bytes", "n_removed", "n_spans", "kept_sha256")


def test_suffix_order_of_random_and_periodic_texts():
    rng = random.Random(3)
    texts = [[rng.randint(1, letters) for _ in range(rng.randint(0, 30))] for letters in (1, 2, 3, 9) for _ in range(300)]
    for text in [*texts, [1, 2] * 200, [2, 1] * 200, [5] * 300]:
        symbols = [*text, 0]
        assert suffix_groups.suffix_order(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_least_id_of_every_window():
    rng = random.Random(4)
    for _ in range(500):
        width = rng.randint(2, 6)
        texts = [bytes(rng.choices(b"ab", k=rng.randint(width, 14))) for _ in range(rng.randint(1, 9))]
        ids = np.array([rng.randint(0, 20) for _ in texts])
        expected = [min(i for i, other in zip(ids, texts) if text[j:j + width] in other)
                    for text in texts for j in range(len(text) - width + 1)]
        assert suffix_groups.least_ids(pa.array(texts, pa.binary()), ids, width).tolist() == expected


def removed(docs):
    return {row.doc_id: tuple(row[c] for c in COLUMNS) for row in suffix_groups.removal_report(docs).collect()}


def test_repeats_in_all_small_documents(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    assert removed(docs) == reference.without_repeats((row.doc_id, row.text) for row in docs.collect())


def test_rows_without_id_stay_whole(spark):
    text = "the same long sentence stands in both of these rows, word for word"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (8, text)], "doc_id long, text string")
    rows = suffix_groups.removal_report(docs).select("doc_id", "n_removed").collect()
    assert sorted(map(tuple, rows), key=str) == [(7, 0), (7, 0), (8, len(text)), (None, 0)]
