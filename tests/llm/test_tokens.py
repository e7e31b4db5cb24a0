"""Lexicon encoding, token alignment and importance sampling against plain versions."""

import hashlib
import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import reference
from sentencepiece import SentencePieceProcessor

from kestrel.llm import importance_sampling, text_units, token_alignment, word_lexicon

# Made-up fragments that tokenizers treat in different ways when they meet.
FRAGMENTS = [" ", "  ", "\n", "\t", "ab", "'s", "é", " ", "　", "\x1c", "\x85", "日本", "12", "!", "<|endoftext|>", "\r",
             "▁", "x ", "́", "🎉", "\x00", "ﬁ", "</s>", "house ", " the"]
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def mixed_texts():
    pick = random.Random(5)
    return ["".join(pick.choice(FRAGMENTS) for _ in range(pick.randint(0, 12))) for _ in range(3000)]


def test_units_join_to_the_texts():
    texts = pa.array(["skipped", None, "one two\nthree", "", "a  b ", " x", "é à 日 本"]).slice(1)
    units, runs = text_units.cut_units(texts)
    words = [word.decode() for word in units.to_pylist()]
    assert [words[a:b] for a, b in zip(runs, runs[1:])] == [
        [], ["one", " two", "\nthree"], [], ["a", "  b", " "], [" x"], ["é", " à", " 日 本"]]


def test_lexicon_shares_beginnings_and_ends():
    words = sorted(f"{a}{b}ing".encode() for a in "bcdfgh" for b in "aeiou")
    table = word_lexicon.compile_lexicon(words, pa.array([[i] for i in range(len(words))], pa.large_list(pa.uint32())))
    lexicon = word_lexicon.WordLexicon(table)
    assert len(table["arcs"][0]) == 6 + 5 + 3
    assert lexicon.places(pa.array([*words, b"", b"ba", b"baings", b"zaing"])).tolist() == [*range(len(words)), -1, -1, -1, -1]
    empty = word_lexicon.WordLexicon(word_lexicon.compile_lexicon([], pa.array([], pa.large_list(pa.uint32()))))
    assert empty.places(pa.array([b"a", b""])).tolist() == [-1, -1]


def test_pointers_reach_the_end_of_each_group():
    ends_a, ends_b = np.array([2, 4, 6, 8, 9]), np.array([3, 5, 7, 8, 9])
    assert [g.tolist() for g in token_alignment.overlap_groups(ends_a, ends_b)] == [[0, 0, 0, 0, 1], [0, 0, 0, 0, 1]]
    pairs = np.stack(token_alignment.overlaps(ends_a, ends_b)).T.tolist()
    assert pairs == [[0, 0], [1, 0], [1, 1], [2, 1], [2, 2], [3, 2], [3, 3], [4, 4]]


def test_draw_from_odd_tables(spark):
    words = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, words), (1, words), (1, words), (2, None)] + [(3, words)] * 16, "doc_id long, text string")
    none = docs.limit(0).select("text")
    rows = importance_sampling.ranked_draw(docs, none).collect()
    assert len(rows) == 20 and sorted(r.rank for r in rows if r.rank) == [1]
    assert importance_sampling.ranked_draw(docs.limit(0), none).isEmpty()
