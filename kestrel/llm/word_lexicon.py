"""Byte-level BPE through a lexicon of frequent words.

The most frequent words of a corpus are compiled into a minimal acyclic transducer: words share
both their beginnings and their ends, and the numbers on the arcs of a word add up to its place in
the lexicon, where its token ids stand. The automaton is one Arrow file that every worker of an
executor maps into memory. A whole Arrow batch walks it at once, one byte of every distinct word at
a time; words that it does not hold go through the tokenizer's merges, so the ids are always those
of the tokenizer itself.

Null and empty texts have no tokens. Texts of any length are encoded whole. Special strings inside
a text become their special ids, as the ``tokenizers`` library has it by default.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.files import new_name, open_folder
from kestrel.llm.text_units import binary_array, byte_view, cut_units, encode_units, joined_units, slices
from kestrel.llm.unit_encoding import byte_letters
from kestrel.session import run_folder, stored

#: Words in a lexicon, and the longest word it takes, in bytes; all others are merged.
LEXICON_WORDS = 1 << 17
WORD_BYTES = 64


#: How a byte-level tokenizer cuts a text before it merges.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordMerges:
    """Token ids of words by the merges of a byte-level BPE tokenizer file; other kinds are refused.

    ``special_as_text`` treats special strings inside a word as plain text. Where ids follow the order
    of the merges, ordinary words go through an encoder that needs only those ranks.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text
        layout = json.loads(self.tokenizer.to_str())
        before = layout.get("pre_tokenizer") or {}
        plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
        apart = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or any(map(str.isspace, t["content"])))
                    for t in layout["added_tokens"])
        if not (plain and apart) or layout.get("normalizer"):
            raise ValueError(f"not a plain byte-level tokenizer: {path}")
        letters = {letter: byte for byte, letter in byte_letters().items()}
        added = {token["id"]: token["content"].encode() for token in layout["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in self.tokenizer.get_vocab().items() if i not in added}
        names = {i: name for name, i in ranks.items()} | added
        merges = (m if isinstance(m, list) else m.split(" ") for m in layout["model"]["merges"])
        results = [layout["model"]["vocab"]["".join(m)] for m in merges]
        #: The bytes behind each id.
        self.token_bytes = pa.array([names.get(i, b"") for i in range(max(names) + 1)], pa.large_binary())
        self._lengths = pc.binary_length(self.token_bytes).to_numpy()
        self._special = [] if special_as_text else [name.decode() for name in added.values()]
        self._ranked = None
        if results == sorted(results) and len(ranks) == len(results) + 256:
            self._ranked = Encoding(path, pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})

    def _by_library(self, words: list[str]) -> list[list[int]]:
        return [word.ids for word in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _at_once(self, text: str) -> np.ndarray:
        ids = self._ranked.encode_ordinary(text) if self._ranked else self._by_library([text])[0]
        return np.array(ids, np.uint32)

    def encode(self, words: pa.Array) -> pa.LargeListArray:
        return encode_units(words, self._at_once, self._by_library, self._lengths, self._special)

    def encode_texts(self, texts: pa.Array) -> pa.LargeListArray:
        """Token ids of whole texts, each distinct word merged once; null texts have an empty list."""
        units, runs = cut_units(texts)
        return joined_units(self.encode(units.dictionary), units, runs)


def compile_lexicon(words: list[bytes], ids: pa.Array) -> pa.Table:
    """The minimal transducer of ``words`` (ascending, distinct) with their token ``ids``.

    States are numbered as they are finished, so every arc leads to a smaller number and the last
    state is the start. ``arcs`` holds ``256 * state + byte`` in ascending order, ``targets`` where
    each arc leads and ``steps`` what it adds to the place of the word.
    """
    states: dict[tuple, int] = {}
    path: list[list] = [[False, ()]]
    previous = b""

    def finish(depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            target = states.setdefault((final, arcs), len(states))
            path[-1][1] += ((previous[len(path) - 1], target),)

    for word in words:
        shared = len(os.path.commonprefix([previous, word]))
        finish(shared)
        path.extend([False, ()] for _ in word[shared:])
        path[-1][0] = True
        previous = word
    finish(0)
    rows, below = [], []
    for state, (final, arcs) in enumerate([*states, (path[0][0], path[0][1])]):
        count = int(final)
        for byte, target in arcs:
            rows.append((state * 256 + byte, target, count))
            count += below[target]
        below.append(count)
    arcs, targets, steps = np.array(rows, np.int64).reshape(-1, 3).T
    final = np.array([state[0] for state in states] + [path[0][0]])
    return pa.table({"arcs": [arcs], "targets": [targets], "steps": [steps], "final": [final],
                     "ids": pa.array([ids.to_pylist()], pa.large_list(pa.large_list(pa.uint32())))})


class WordLexicon:
    """A compiled lexicon, used from a table or a memory-mapped file."""

    def __init__(self, table: pa.Table):
        column = {name: table[name].chunk(0).flatten() for name in table.column_names}
        self.ids = column.pop("ids")
        self.final = column.pop("final").to_numpy(zero_copy_only=False)
        self.arcs, self.targets, self.steps = (column[name].to_numpy() for name in ("arcs", "targets", "steps"))

    def places(self, words: pa.Array) -> np.ndarray:
        """The place of each word in the lexicon, -1 for words that it does not hold."""
        data, offsets = byte_view(words)
        at, ends = offsets[:-1].copy(), offsets[1:]
        state = np.full(len(at), len(self.final) - 1)
        place, found = np.zeros(len(at), np.int64), np.full(len(at), -1)
        walking = np.arange(len(at))
        while len(walking):
            ended = at[walking] == ends[walking]
            whole = walking[ended]
            whole = whole[self.final[state[whole]]]
            found[whole] = place[whole]
            walking = walking[~ended]
            if not len(self.arcs):
                break
            wanted = state[walking] * 256 + data[at[walking]]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            known = self.arcs[arc] == wanted
            walking, arc = walking[known], arc[known]
            state[walking] = self.targets[arc]
            place[walking] += self.steps[arc]
            at[walking] += 1
        return found


class LexiconCodec:
    """Encodes and decodes Arrow arrays of texts with one tokenizer and one lexicon."""

    def __init__(self, tokenizer_file: str, lexicon: WordLexicon):
        self.merges, self.lexicon = WordMerges(tokenizer_file), lexicon

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Token ids of every text; null texts have an empty list."""
        units, runs = cut_units(texts)
        places = self.lexicon.places(units.dictionary)
        unseen = places < 0
        places[unseen] = len(self.lexicon.ids) + np.arange(unseen.sum())
        words = pa.concat_arrays([self.lexicon.ids, self.merges.encode(units.dictionary.filter(pa.array(unseen)))])
        return joined_units(words.take(pa.array(places)), units, runs)

    def decode(self, ids: pa.Array) -> pa.LargeBinaryArray:
        """The UTF-8 bytes that each list of ids stands for."""
        data, offsets = byte_view(self.merges.token_bytes.take(ids.flatten()))
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        return binary_array(data, offsets[np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])])


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """All rows from a count ``n`` on that no more than ``limit`` rows reach.

    The count is found from the number of rows per eighth of a doubling, so rows are neither sorted
    nor brought together. ``counts`` is read twice and should be a written table.
    """
    power = F.floor(8 * F.log2("n"))
    sizes = counts.groupBy(power.alias("power")).agg(F.count(F.lit(1)).alias("rows"))
    reaching = sizes.select("power", F.sum("rows").over(Window.orderBy(F.desc("power"))).alias("reaching"))
    least = reaching.where(F.col("reaching") <= limit).agg(F.min("power")).first()[0]
    return counts.limit(0) if least is None else counts.where(power >= least)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each ``word`` of at most ``WORD_BYTES`` bytes stands in all texts, as ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, _ = cut_units(batch.column(0))
            if len(units):
                times = pa.array(np.bincount(units.indices.to_numpy()))
                counted = pa.table({"word": units.dictionary.cast(pa.binary()), "n": times})
                yield from counted.filter(pc.less_equal(pc.binary_length(counted["word"]), WORD_BYTES)).to_batches()

    return docs.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def write_lexicon(docs: DataFrame, tokenizer_file: str, folder: str, text: str = "text",
                  limit: int = LEXICON_WORDS) -> str:
    """Compile the most frequent words of ``docs`` into one file below ``folder``; returns its URI.

    At most ``limit`` words of ``WORD_BYTES`` bytes reach the driver, whatever the corpus holds.
    """
    counts = stored(word_counts(docs, text), folder, f"words-{uuid.uuid4().hex[:12]}")
    words = most_frequent(counts, limit).select("word").toArrow()["word"].combine_chunks()
    words = words.take(pc.sort_indices(words))
    table = compile_lexicon(words.to_pylist(), WordMerges(tokenizer_file).encode(words))
    files, at = open_folder(folder)
    name = new_name("lexicon", 0, "arrow")
    with files.open_output_stream(f"{at}/{name}") as out, pa.ipc.new_file(out, table.schema) as writer:
        writer.write_table(table)
    return f"{folder}/{name}"


_codecs: dict[tuple[str, str], LexiconCodec] = {}


def shared_codec(spark: SparkSession, tokenizer_file: str, lexicon_file: str):
    """A function that gives a task its codec. Spark copies the lexicon to each executor once, and
    all workers there map the same file."""
    spark.sparkContext.addFile(lexicon_file)
    name = os.path.basename(lexicon_file)

    def codec() -> LexiconCodec:
        if (tokenizer_file, name) not in _codecs:
            mapped = pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).read_all()
            _codecs[tokenizer_file, name] = LexiconCodec(tokenizer_file, WordLexicon(mapped))
        return _codecs[tokenizer_file, name]

    return codec


def with_token_ids(docs: DataFrame, tokenizer_file: str, lexicon_file: str, text: str = "text",
                   into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text; a column already called ``into`` is replaced."""
    codec = shared_codec(docs.sparkSession, tokenizer_file, lexicon_file)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())),
                                 *(codec().encode(part).cast(pa.list_(pa.int32())) for part in slices(texts))])

    return docs.withColumn(into, encode(text))


def with_decoded_text(docs: DataFrame, tokenizer_file: str, lexicon_file: str, token_ids: str = "token_ids",
                      into: str = "decoded") -> DataFrame:
    """``docs`` with the text of each list of ids. Bytes that are no UTF-8 become U+FFFD; null gives ''."""
    codec = shared_codec(docs.sparkSession, tokenizer_file, lexicon_file)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([text.decode("utf-8", "replace") for text in codec().decode(ids).to_pylist()], pa.string())

    return docs.withColumn(into, decode(token_ids))


def _hashes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    whole = memoryview(np.ascontiguousarray(data)).cast("B")
    cuts = offsets.tolist()
    return pa.array([hashlib.sha256(whole[start:end]).hexdigest() for start, end in zip(cuts, cuts[1:])], pa.string())


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every text with a lexicon of the corpus' own frequent words.

    Per row: ``doc_id``, ``n_tokens``, and SHA-256 digests of the ids as little-endian 32-bit
    integers (``ids_sha256``) and of the decoded text (``decoded_sha256``).
    """
    spark = docs.sparkSession
    lexicon = write_lexicon(docs, tokenizer_file, run_folder(spark, "lexicon"))
    codec = shared_codec(spark, tokenizer_file, lexicon)

    def digests(texts: pa.Array) -> pa.Array:
        ids = codec().encode(texts)
        offsets = ids.offsets.to_numpy()
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(offsets)), _hashes(ids.flatten().to_numpy().astype("<u4"), offsets * 4),
             _hashes(*byte_view(codec().decode(ids)))], names=["n_tokens", "ids_sha256", "decoded_sha256"])

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def all_digests(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([digests(part) for part in slices(texts)] or [digests(texts)])

    return docs.select("doc_id", all_digests("text").alias("_found")).select("doc_id", "_found.*")
