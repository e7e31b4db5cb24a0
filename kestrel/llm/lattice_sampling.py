"""Several distinct segmentations of each text, sampled without replacement.

All ways to cut a text into vocabulary pieces form a lattice. A segmentation's probability is the
product of its pieces' probabilities, scaled over the lattice. Adding independent Gumbel noise to
every log-probability and taking the ``k`` best gives ``k`` distinct samples; the best-first search
finds them without listing the lattice. A search node stands for all segmentations that share a
beginning and then take another piece than those found so far; its bound, the largest perturbed
value below it, is drawn from its total probability, and the node with the highest bound is opened
next. Draws are seeded by the row's key, so a row gives the same samples wherever it is processed.

The vocabulary file ranks its pieces but has no probabilities; they follow the ranks by Zipf's law.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.files import record_batch
from kestrel.llm.text_units import binary_array, byte_view, slices

SPACE = "▁"
#: Bytes of characters outside the vocabulary, as stand-in characters that no text can hold.
BYTE = 0xDC00
FACTOR = 0x9E3779B97F4A7C15
#: Bytes of text that share one lattice, unless one text alone is longer.
LATTICE_BYTES = 1 << 19


@dataclass
class Sample:
    ids: np.ndarray
    log_probability: float
    perturbed: float
    inclusion: float = 1.0


class Lattice:
    """Pieces that may come next, and how likely, at every place in a set of words.

    Pieces do not cross spaces, so equal words share their part of the lattice. A state is a place
    in one of the words; 0 stands behind the last character. The edges of state ``s`` begin at
    ``first[s]``, the likeliest first, and ``up_to`` sums their probabilities.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size, pieces = vocabulary.get_piece_size(), {}
        self.shown: list[bytes] = []
        for i in range(size):
            piece = vocabulary.id_to_piece(i)
            special = vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)
            byte = int(piece[3:5], 16) if vocabulary.is_byte(i) else None
            self.shown.append(b"" if special else piece.replace(SPACE, " ").encode() if byte is None else bytes([byte]))
            if not special and SPACE not in piece[1:]:
                pieces[piece if byte is None else chr(BYTE + byte)] = i, -math.log((i if byte is None else size) + 1)
        self.shown_bytes = pa.array(self.shown, pa.large_binary())
        self.letters = {piece for piece in pieces if len(piece) == 1} - {SPACE}
        self.plain = "".join(c for c in map(chr, range(128)) if c in self.letters or c in " \n").encode()
        self.longest = max(map(len, pieces))
        hashes = np.array([self._hash(piece) for piece in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.piece_ids, self.weights = (np.array([v[i] for v in pieces.values()])[order] for i in (0, 1))
        # the pieces whose hashes begin with the same 20 bits stand together, few at a time
        heads = (self.hashes >> np.uint64(44)).astype(np.int64)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[heads] = True
        self.nearby = np.searchsorted(heads, np.arange(1 << 20)).astype(np.int32)
        self.most_nearby = int(np.bincount(heads).max())

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for char in piece:
            value = (value + ord(char) + 1) * FACTOR % (1 << 64)
        return value

    def place(self, words: list[str]) -> np.ndarray:
        """Build the lattice of ``words`` and return the state at which each begins."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        left = np.repeat(ends, lengths) - np.arange(len(chars))
        hashes, at, parts = np.zeros(len(chars), np.uint64), np.arange(len(chars)), []
        for size in range(1, self.longest + 1):
            inside = left[at] >= size
            at, hashes = at[inside], hashes[inside]
            if not len(at):
                break
            hashes = (hashes + chars[at + (size - 1)] + np.uint64(1)) * np.uint64(FACTOR)
            likely = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
            wanted = hashes[likely]
            found = self.nearby[wanted >> np.uint64(44)]
            for _ in range(self.most_nearby - 1):
                found += (self.hashes[found] < wanted) & (found < len(self.hashes) - 1)
            hit = self.hashes[found] == wanted
            parts.append((at[likely[hit]], np.full(int(hit.sum()), size, np.int16), found[hit]))
        start, size, piece = (np.concatenate(column) for column in zip(*parts))
        # backwards from the word ends: the log of the summed probability of what follows each place
        order = np.argsort((left[start] * len(chars) + start) * (self.longest + 1) + size)
        start, size, piece = start[order], size[order], piece[order]
        total, scores = np.zeros(len(chars) + 1), self.weights[piece]
        heads = np.flatnonzero(np.diff(start, prepend=-1))
        behind = left[start]
        rounds = np.searchsorted(behind, np.arange(1, int(left.max(initial=0)) + 2))
        head_rounds = np.searchsorted(heads, rounds)
        closing = behind == size
        for first, last, h0, h1 in zip(rounds[:-1], rounds[1:], head_rounds[:-1], head_rounds[1:]):
            follow = np.where(closing[first:last], 0.0, total[np.minimum(start[first:last] + size[first:last], len(chars))])
            scores[first:last] += follow
            total[start[heads[h0:h1]]] = np.logaddexp.reduceat(scores[first:last], heads[h0:h1] - first)
        log_q = scores - total[start]
        # one number per edge sorts far faster than two columns; thousandths suffice for the likelihood
        unlikely = np.minimum(-1000 * log_q, 65535).astype(np.int64).clip(0)
        order = np.argsort(((start << 16) + unlikely) * (self.longest + 1) + size)
        start = start[order]
        self.log_q, self.ids = log_q[order], self.piece_ids[piece[order]].astype(np.uint32)
        self.next = np.where(closing[order], 0, start + size[order] + 1).astype(np.int32)
        heads = np.flatnonzero(np.diff(start, prepend=-1))
        self.first = np.zeros(len(chars) + 2, np.int32)
        self.first[1:] = np.searchsorted(start, np.arange(len(chars) + 1))
        reached = np.cumsum(np.exp(self.log_q))
        self.up_to = reached - np.repeat(np.concatenate([[0.0], reached[heads[1:] - 1]]), np.diff(np.append(heads, len(start))))
        self.up_to[np.append(heads[1:], len(start)) - 1] = 1.0
        self.start = start
        return ends - lengths + 1

    def walk(self, words: np.ndarray, runs: np.ndarray, rngs: list[np.random.Generator]) -> tuple[np.ndarray, np.ndarray]:
        """One random edge after the other for every word, in text order, and where each text's edges begin.

        Text ``i`` owns the words ``runs[i]`` to ``runs[i + 1]`` and draws from ``rngs[i]`` only.
        """
        at, live, found = words, np.arange(len(words)), []
        taken, heads = np.zeros(len(words) + 1, np.int64), runs[:-1]
        while len(live):
            edge, drawn = self.first[at], np.empty(len(at))
            # texts whose words have all ended are left out, so one long word does not hold up the others
            cuts = np.append(np.searchsorted(live, heads), len(live))
            going = cuts[:-1] < cuts[1:]
            if not going.all():
                heads, rngs, cuts = heads[going], list(compress(rngs, going)), np.append(cuts[:-1][going], len(live))
            cuts = cuts.tolist()
            for rng, start, end in zip(rngs, cuts, cuts[1:]):
                rng.random(out=drawn[start:end])
            later = np.flatnonzero(drawn >= self.up_to[edge])
            drawn, on = drawn[later], edge[later]
            while len(later):
                on += 1
                edge[later] = on
                more = drawn >= self.up_to[on]
                later, drawn, on = later[more], drawn[more], on[more]
            found.append((live, edge))
            taken[live + 1] = len(found)
            at = self.next[edge]
            on = np.flatnonzero(at)
            live, at = live[on], at[on]
        begins = np.cumsum(taken)
        path = np.empty(begins[-1], np.int64)
        for step, (live, edge) in enumerate(found):
            path[begins[live] + step] = edge
        return path, begins[runs]

    def edges_of(self, state: int) -> range:
        return range(int(self.first[state]), int(self.first[state + 1]))

    def sample(self, texts: list[np.ndarray], k: int, seeds: list[int]) -> list[list[Sample]]:
        """The ``k`` segmentations of each text with the largest perturbed log-probabilities, best first;
        fewer if its lattice has fewer. ``inclusion`` is the chance to be among them, given the next value.

        The searches are independent of each other. They take their steps together, since one pass over
        the words of many texts costs far less than a pass for each text.
        """
        searches = [Search(words, np.random.default_rng(seed)) for words, seed in zip(texts, seeds)]
        while opened := [search for search in searches if search.open(self, k)]:
            runs = np.cumsum([0, *(len(search.ahead) for search in opened)])
            rngs = [search.rng for search in opened]
            path, cuts = self.walk(np.concatenate([search.ahead for search in opened]), runs, rngs)
            # the edge that a search branched off with stands before those it walked
            branched = np.array([search.edge is not None for search in opened])
            path = np.insert(path, cuts[:-1][branched], [search.edge for search in opened if search.edge is not None])
            cuts += np.concatenate([[0], np.cumsum(branched)])
            steps, ids, waits = self.log_q[path], self.ids[path], np.empty(len(path))
            rest = -np.expm1(np.minimum(steps, 0.0))
            cuts = cuts.tolist()
            for search, start, end in zip(opened, cuts, cuts[1:]):
                search.rng.standard_exponential(out=waits[start:end])
                if search.ruled_out:
                    rest[start] -= float(np.exp(self.log_q[list(search.ruled_out)]).sum())
            with np.errstate(divide="ignore", invalid="ignore"):
                hurdles = np.log(waits / np.where(rest > 1e-12, rest, 0.0))
            for search, start, end in zip(opened, cuts, cuts[1:]):
                own = slice(start, end)
                search.close(self, k, path[own], ids[own], steps[own], rest[own], waits[own], hurdles[own])
        return [search.found for search in searches]

    def _marked(self, text: str) -> str:
        """The text's units with spaces between them: space-led words. No piece holds a line end with
        other text, so words end there too. Characters outside the vocabulary are written in bytes, and
        so is the mark for a space."""
        strange = set(text.encode().translate(None, self.plain).decode()) - self.letters
        if strange:
            text = text.translate({ord(c): "".join(chr(BYTE + byte) for byte in c.encode()) for c in strange})
        return SPACE + text.replace(" ", " " + SPACE).replace("\n", " " + chr(BYTE + 10))

    def encode(self, texts: list[str], k: int, seeds: list[int]) -> list[list[Sample]]:
        """``k`` distinct samples of each text; the texts share one lattice."""
        marked = [self._marked(text) + " " if text else "" for text in texts]
        data = np.frombuffer("".join(marked).encode("utf-8", "surrogatepass"), np.uint8)
        units = binary_array(data, np.append(0, np.flatnonzero(data == ord(" ")) + 1)).dictionary_encode()
        distinct = byte_view(units.dictionary)[0].tobytes().decode("utf-8", "surrogatepass").split(" ")[:-1]
        words = self.place(distinct or [SPACE])[units.indices.to_numpy()]
        ends = np.cumsum([text.count(" ") for text in marked])
        return self.sample(np.split(words, ends[:-1]), k, seeds)

    def exact(self, samples: list[Sample], texts: list[str]) -> list[bool]:
        """Whether each sample's pieces join to its text."""
        pieces = self.shown_bytes.take(pa.array(np.concatenate([s.ids for s in samples])))
        data, offsets = byte_view(pieces)
        joined, cuts = data.tobytes(), offsets[np.cumsum([0, *(len(s.ids) for s in samples)])].tolist()
        return [joined[start + 1:end] == text.encode() for start, end, text in zip(cuts, cuts[1:], texts)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation; the space before its first word is not part of it."""
        return b"".join(map(self.shown.__getitem__, ids.tolist())).decode()[1:]


class Search:
    """The best-first search for the samples of one text.

    A node holds its bound, the edges before its branch, their log-probability, the state it branches
    at, the edges ruled out there and the words behind it.
    """

    def __init__(self, words: np.ndarray, rng: np.random.Generator):
        self.words, self.rng, self.found = words, rng, []
        self.nodes: list[tuple] = [(-float(rng.gumbel()), 0, np.zeros(0, np.int64), 0.0, 0, (), words)]
        self.serial = 1

    def open(self, lattice: Lattice, k: int) -> bool:
        """Take the node with the highest bound; False once the samples are complete."""
        if not self.nodes:
            return False
        bound, _, self.before, self.given, state, self.ruled_out, self.ahead = heapq.heappop(self.nodes)
        self.bound, self.edge = -bound, None
        if len(self.found) == k:
            for sample in self.found:
                sample.inclusion = -math.expm1(-math.exp(min(700.0, sample.log_probability - self.bound)))
            self.nodes = []
            return False
        if self.ruled_out:
            other = [edge for edge in lattice.edges_of(state) if edge not in self.ruled_out]
            chances = np.exp(lattice.log_q[other])
            drawn = self.rng.random() * chances.sum()
            self.edge = other[int(np.searchsorted(np.cumsum(chances), drawn).clip(0, len(other) - 1))]
            inside = int(lattice.next[self.edge])
            if inside:
                self.ahead = np.append(inside, self.ahead)
        return True

    def close(self, lattice: Lattice, k: int, path: np.ndarray, ids: np.ndarray, steps: np.ndarray,
              rest: np.ndarray, waits: np.ndarray, hurdles: np.ndarray) -> None:
        """Note the segmentation that takes ``path`` from the branch on, and the nodes left beside it.

        At each step the other edges, of probability ``rest``, make a node. The lower its hurdle less
        the log-probability of reaching it, the higher its bound.
        """
        reach = self.given + np.concatenate([[0.0], np.cumsum(steps)[:-1]]) if len(steps) else steps
        start = len(self.before)
        if start:
            path = np.concatenate([self.before, path])
            ids, steps = lattice.ids[path], lattice.log_q[path]
        self.found.append(Sample(ids, float(steps.sum()), self.bound))
        want = k + 1 - len(self.found)
        if not len(reach):
            return
        behind = hurdles - reach
        nearest = np.argpartition(behind, min(want, len(behind)) - 1)[:want]
        for i in nearest.tolist():
            if not np.isfinite(behind[i]):
                continue
            at, place = start + i, float(reach[i]) + math.log(rest[i])
            bound = place - float(np.logaddexp(place - self.bound, math.log(waits[i])))
            edge = int(path[at])
            gone = (*self.ruled_out, edge) if i == 0 else (edge,)
            word = int(np.count_nonzero(lattice.next[path[:at]] == 0))
            heapq.heappush(self.nodes, (-bound, self.serial, path[:at], float(reach[i]), int(lattice.start[edge]) + 1, gone,
                                        self.words[word + 1:]))
            self.serial += 1


_loaded: dict[str, Lattice] = {}


def worker_lattice(model_file: str) -> Lattice:
    if model_file not in _loaded:
        _loaded[model_file] = Lattice(model_file)
    return _loaded[model_file]


def sampled_segmentations(docs: DataFrame, model_file: str, k: int = 2, seed: int = 0) -> DataFrame:
    """Per row and sample: ``doc_id``, ``rank`` (from 0), ``ids`` (16-bit little-endian piece ids),
    ``n_pieces``, ``log_probability``, ``inclusion`` and ``exact``, whether the ids decode to the text.

    Null and empty texts have one segmentation, without pieces. Rows that repeat a ``doc_id`` are
    sampled alike; a text with fewer than ``k`` segmentations gives all it has.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("rank", pa.int32()), ("ids", pa.binary()), ("n_pieces", pa.int64()),
                        ("log_probability", pa.float64()), ("inclusion", pa.float64()), ("exact", pa.bool_())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = worker_lattice(model_file)
        for batch in batches:
            keys = iter(batch["doc_id"].to_pylist())
            for part in slices(batch["text"], LATTICE_BYTES):
                texts = [text or "" for text in part.to_pylist()]
                own = list(islice(keys, len(texts)))
                drawn = lattice.encode(texts, k, [xxhash.xxh3_64_intdigest(f"{seed}/{key}") for key in own])
                samples = [(key, rank, text, sample) for key, text, found in zip(own, texts, drawn) for rank, sample in enumerate(found)]
                exact = lattice.exact([row[3] for row in samples], [row[2] for row in samples])
                rows = [(key, rank, s.ids.astype("<u2").tobytes(), len(s.ids), s.log_probability, s.inclusion, same)
                        for (key, rank, _, s), same in zip(samples, exact)]
                yield record_batch(rows, schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, rank int, ids binary, n_pieces long, log_probability double, inclusion double, exact boolean")
