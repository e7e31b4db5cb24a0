"""Token ids in compressed shards that answer queries without being unpacked.

A shard is one file: the documents it holds, and its tokens as a wavelet matrix. The matrix keeps
one bit plane per bit of the ids, highest first; after each plane the tokens are regrouped, zeros
before ones, in their old order. With a count of ones before every block of a plane, reading the
token at a position, counting a token up to a position and finding its n-th occurrence take one
step per plane.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.files import new_name, open_folder, record_batch
from kestrel.llm.text_units import slices
from kestrel.llm.word_lexicon import WordMerges
from kestrel.session import run_folder, stored

MAGIC = b"WVLT0001"
#: A shard is closed once it holds this many tokens; a document is never divided.
SHARD_TOKENS = 1 << 20
BLOCK_BITS = 512


class WaveletMatrix:
    """Bit planes of a token sequence with rank and select support."""

    def __init__(self, size: int, planes: list[np.ndarray], ranks: list[np.ndarray] | None = None):
        self.size, self.planes = size, planes
        self.ranks = ranks or [self._block_ranks(plane) for plane in planes]
        self.zeros = [size - int(rank[-1]) for rank in self.ranks]

    @staticmethod
    def _block_ranks(plane: np.ndarray) -> np.ndarray:
        """Ones before each block, and in all, of a packed plane."""
        padded = np.zeros(-(-len(plane) * 8 // BLOCK_BITS) * BLOCK_BITS // 8, np.uint8)
        padded[:len(plane)] = plane
        ones = np.bitwise_count(padded.reshape(-1, BLOCK_BITS // 8)).sum(axis=1, dtype=np.uint32)
        return np.concatenate([np.zeros(1, np.uint32), np.cumsum(ones, dtype=np.uint32)])

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        planes, left = [], tokens
        for bit in reversed(range(max(1, int(tokens.max(initial=0)).bit_length()))):
            ones = (left & left.dtype.type(1 << bit)) != 0
            planes.append(np.packbits(ones))
            left = np.concatenate([left[np.flatnonzero(~ones)], left[np.flatnonzero(ones)]])
        return cls(len(tokens), planes)

    def tokens(self) -> np.ndarray:
        """The whole sequence, undoing the regrouping from the last plane up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        below = np.zeros(self.size, kind)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.size).view(bool)
            here = np.empty_like(below)
            here[np.flatnonzero(~ones)] = below[:zeros]
            here[np.flatnonzero(ones)] = below[zeros:] | kind(1 << bit)
            below = here
        return below.astype(np.uint32)

    def _ones_before(self, level: int, at: int) -> int:
        block, plane = at // BLOCK_BITS, self.planes[level]
        first = block * BLOCK_BITS // 8
        count = int(self.ranks[level][block]) + int(np.bitwise_count(plane[first:at // 8]).sum())
        return count + (int(plane[at // 8]) >> (8 - at % 8)).bit_count() if at % 8 else count

    def access(self, at: int) -> int:
        """The token at position ``at``."""
        token = 0
        for level, plane in enumerate(self.planes):
            bit, ones = int(plane[at // 8]) >> (7 - at % 8) & 1, self._ones_before(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before position ``end`` lie after the last plane."""
        start = 0
        for level in range(len(self.planes)):
            ones = self._ones_before(level, start), self._ones_before(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = (self.zeros[level] + n for n in ones)
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end``."""
        if token >> len(self.planes):
            return 0
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def find(self, token: int, nth: int) -> int:
        """The position of the ``nth`` occurrence of ``token``, counted from 0."""
        if not 0 <= nth < self.count(token):
            raise IndexError(f"token {token} has no occurrence {nth}")
        at = self._range(token, self.size)[0] + nth
        for level in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - level) & 1
            nth = at - self.zeros[level] if one else at
            low, high = 0, self.size
            while low < high:  # the last position with nth such bits before it
                middle = (low + high + 1) // 2
                ones = self._ones_before(level, middle)
                low, high = (middle, high) if (ones if one else middle - ones) <= nth else (low, middle - 1)
            at = low
        return at


def write_shard(matrix: WaveletMatrix, documents: pa.RecordBatch) -> bytes:
    """A shard's file: magic, sizes, the documents as an Arrow stream, then ranks and planes."""
    listed = io.BytesIO()
    with pa.ipc.new_stream(listed, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(documents)
    parts = [MAGIC, struct.pack("<QQQ", matrix.size, len(matrix.planes), listed.tell()), listed.getvalue()]
    parts += [rank.astype("<u4").tobytes() + plane.tobytes() for rank, plane in zip(matrix.ranks, matrix.planes)]
    return b"".join(parts)


def read_shard(data: bytes) -> tuple[WaveletMatrix, pa.Table]:
    """The matrix and the documents (``doc_id``, ``n_tokens``) of a shard's file."""
    if data[:8] != MAGIC:
        raise ValueError("not a token shard")
    size, levels, listed = struct.unpack_from("<QQQ", data, 8)
    documents = pa.ipc.open_stream(data[32:32 + listed]).read_all()
    at, planes, ranks = 32 + listed, [], []
    n_bytes = -(-size // 8)
    n_ranks = -(-n_bytes * 8 // BLOCK_BITS) + 1
    for _ in range(levels):
        ranks.append(np.frombuffer(data, "<u4", n_ranks, at))
        planes.append(np.frombuffer(data, np.uint8, n_bytes, at + 4 * n_ranks))
        at += 4 * n_ranks + n_bytes
    return WaveletMatrix(size, planes, ranks), documents


_merges: dict[str, WordMerges] = {}


def write_token_shards(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0,
                       shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode every whole text, close it with ``end_id`` and write the ids in ``doc_id`` order.

    Returns the list of shards: ``partition``, ``shard`` (both ascending with ``doc_id``),
    ``file`` and ``n_tokens``. Null texts hold the end id alone; rows without a ``doc_id`` come
    first; repeated rows are kept. A text is encoded whole by one task.
    """
    listed = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
    shards = pa.schema([("partition", pa.int32()), ("shard", pa.int32()), ("file", pa.string()),
                        ("n_tokens", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, at = open_folder(folder)
        partition = TaskContext.get().partitionId()
        merges = _merges.get(tokenizer_file) or _merges.setdefault(tokenizer_file, WordMerges(tokenizer_file))
        kind = np.uint32 if len(merges.token_bytes) > 1 << 16 else np.uint16
        end = np.array([end_id], kind).tobytes()
        ids, parts, size, number = [], [], 0, 0

        def close() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(parts), kind)
            lengths = [len(part) // tokens.itemsize for part in parts]
            name = new_name("tokens", partition, "wm")
            with files.open_output_stream(f"{at}/{name}", compression=None) as out:
                out.write(write_shard(WaveletMatrix.build(tokens), record_batch(list(zip(ids, lengths)), listed)))
            return record_batch([(partition, number, name, len(tokens))], shards)

        for batch in batches:
            keys = iter(batch["doc_id"].to_pylist())
            for texts in slices(batch["text"]):
                encoded = merges.encode_texts(texts)
                tokens, cuts = encoded.flatten().to_numpy().astype(kind), encoded.offsets.to_pylist()
                for first, last in zip(cuts, cuts[1:]):
                    ids.append(next(keys))
                    parts.append(tokens[first:last].tobytes() + end)
                    size += len(parts[-1])
                    if size >= shard_tokens * kind().itemsize:
                        yield close()
                        ids, parts, size, number = [], [], 0, number + 1
        if parts:
            yield close()

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id"))
    return ordered.mapInArrow(write, "partition int, shard int, file string, n_tokens long")


def shard_starts(shards: DataFrame) -> DataFrame:
    """``shards`` with ``start``: the number of ids in all earlier shards.

    Totals are summed per partition first, so only one row per partition meets in one task.
    """
    totals = shards.groupBy("partition").agg(F.sum("n_tokens").alias("_all"))
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("partition", F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("partition").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (shards.join(bases, "partition")
            .withColumn("start", F.col("_base") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .drop("_base"))


def read_documents(shards: DataFrame, folder: str) -> DataFrame:
    """One row per document of the listed shards, from the files alone: ``doc_id``, ``start``,
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers."""
    out = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, at = open_folder(folder)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                with files.open_input_file(f"{at}/{name}") as source:
                    matrix, documents = read_shard(source.read())
                tokens = memoryview(matrix.tokens().astype("<u4").tobytes())
                lengths = documents["n_tokens"].to_numpy()
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(tokens[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [documents["doc_id"].combine_chunks(), pa.array(start + ends - lengths, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())], schema=out)

    tasks = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (shards.select("file", "start").repartition(tasks)
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_shards(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Write ``docs`` as token shards below the shared folder and describe every document from them."""
    spark = docs.sparkSession
    folder = run_folder(spark, "token-shards")
    shards = stored(write_token_shards(docs, tokenizer_file, folder, end_id), folder, "shards")
    return read_documents(shard_starts(shards), folder)
