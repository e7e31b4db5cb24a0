"""Texts of an Arrow batch cut into units that tokenizers treat independently.

Pre-tokenizers and piece vocabularies never join a visible character with the space or line end
behind it. A text can therefore be cut in front of each such space, every distinct unit of a batch
be encoded once, and the results be put together again by taking them in the order of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are handled at a time, unless one text alone is longer.
SLICE_BYTES = 4 << 20

#: A unit led by a space or line end, of ASCII and Latin letters only, that ends visibly. Such units
#: keep their tokens when they follow each other in one text.
ORDINARY = r"^[ \n][\x00-\x7FÀ-ÿ]{0,999}[!-~À-ÿ]$"

_BYTES = np.arange(256)
_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
# First bytes of two-byte characters from U+00C0 on, none of which is white space.
_LEAD = (_BYTES >= 0xC3) & (_BYTES < 0xE0)


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array in one piece, and the offsets of its values; nulls are empty."""
    if strings.null_count:
        strings = pc.fill_null(strings, pa.scalar("", pa.string()).cast(strings.type))
    wide = strings.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[wide.offset:wide.offset + len(wide) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)])


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in order, in pieces of at most ``size`` bytes or one text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(start, end - start)
        start = end


def cut_units(texts: pa.Array, before: bytes = b" \n") -> tuple[pa.DictionaryArray, np.ndarray]:
    """All units of the texts in order, and the number of the first unit of each text.

    A text is cut in front of every byte of ``before`` that stands behind a visible character
    (ASCII, or a letter of two bytes). Text ``i`` owns the units ``runs[i]`` to ``runs[i + 1]``;
    null and empty texts own none.
    """
    data, offsets = byte_view(texts)
    if not len(data):
        return pa.array([], pa.large_binary()).dictionary_encode(), np.zeros(len(offsets), np.int64)
    visible = _VISIBLE[data]
    visible[1:] |= _LEAD[data[:-1]]
    starts = np.isin(data, list(before))
    starts[1:] &= visible[:-1]
    firsts = offsets[:-1]
    starts[0] = False
    starts[firsts[firsts < offsets[1:]]] = True
    cuts = np.flatnonzero(starts)
    units = binary_array(data, np.append(cuts, len(data)))
    return units.dictionary_encode(), np.searchsorted(cuts, offsets)


def encode_units(units: pa.Array, at_once: Callable[[str], np.ndarray], apart: Callable[[list[str]], list[list[int]]],
                 token_lengths: np.ndarray, special: Sequence[str] = ()) -> pa.LargeListArray:
    """Token ids of each unit.

    Ordinary units without ``special`` strings are joined and encoded by one call of ``at_once``; the
    lengths of the tokens in bytes tell where each unit ends. ``apart`` encodes all others one by one.
    """
    texts = units.cast(pa.large_string())
    ordinary = pc.match_substring_regex(texts, ORDINARY)
    for content in special:
        ordinary = pc.and_(ordinary, pc.invert(pc.match_substring(texts, content)))
    data, offsets = byte_view(texts.filter(ordinary))
    ids = at_once(data.tobytes().decode()) if len(data) else np.empty(0, np.uint32)
    ends = np.searchsorted(np.cumsum(token_lengths[ids]), offsets, "right")
    others = pa.array(apart(texts.filter(pc.invert(ordinary)).to_pylist()), pa.large_list(pa.uint32()))
    joined = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(ids, pa.uint32()))
    first = ordinary.to_numpy(zero_copy_only=False)
    place = np.where(first, np.cumsum(first) - 1, len(joined) + np.cumsum(~first) - 1)
    return pa.concat_arrays([joined, others]).take(pa.array(place))


def joined_units(ids: pa.Array, units: pa.DictionaryArray, runs: np.ndarray) -> pa.LargeListArray:
    """The ids of each text from the ``ids`` of its distinct units (see ``cut_units``)."""
    tokens = ids.take(units.indices)
    starts = tokens.offsets.to_numpy()[runs] if len(tokens) else np.zeros(len(runs), np.int64)
    return pa.LargeListArray.from_arrays(pa.array(starts - starts[0]), tokens.flatten())


def sums(values: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each run; an empty run has 0."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[runs[1:]] - total[runs[:-1]]
