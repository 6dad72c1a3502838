"""Words, lines and rolling hashes of whole text columns, computed a block at a time.

Spark hands each task Arrow batches of documents. The functions here cut a batch
into blocks of about a megabyte, find every word of a block with array operations
on its UTF-8 bytes, and give each word a 64-bit code. Memory is bounded by the
block size, or by the longest single document where that is larger.

Codes are polynomial (Rabin-Karp) hashes taken from prefix sums modulo 2**64 over
randomly drawn byte values, so equal words have equal codes in every task. Two
different words or windows share a code with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_BYTE_VALUES = np.random.default_rng(20250101).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _classes(separators: list[int]) -> np.ndarray:
    table = np.ones(256, bool)
    table[separators] = False
    return table


#: Words are runs of anything but ASCII white space; bytes stay as they are.
PLAIN = (_classes([0x20, *range(0x09, 0x0E)]), np.arange(256, dtype=np.uint8))
#: Words are runs of ASCII letters and digits and all non-ASCII characters; A-Z count as a-z.
FOLDED = (
    _classes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]),
    np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8),
)


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 8 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _ranges(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The polynomial hash of ``values[start:end]`` for each pair."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(base, len(values)), out=total[1:])
    inverse = pow(base, -1, 2**64)
    return mix((total[ends] - total[starts]) * _powers_of(inverse, len(values) + 1)[starts])


@dataclass
class Block:
    """Some consecutive rows of a batch with their bytes and words.

    ``bounds`` holds the byte offset of each document (and the end), ``first`` the
    number of its first word (and the end); ``starts``, ``ends`` and ``codes``
    describe the words.
    """

    rows: slice
    raw: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    first: np.ndarray

    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def documents(self, words: np.ndarray) -> np.ndarray:
        """The row (within the block) that each given word number belongs to."""
        return np.searchsorted(self.first, words, side="right") - 1

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word number and code of every run of ``size`` words inside one document."""
        counts = np.maximum(self.n_words() - size + 1, 0)
        skipped = np.cumsum(counts) - counts
        at = np.arange(counts.sum()) + np.repeat(self.first[:-1] - skipped, counts)
        return at, _ranges(self.codes, _WORD_BASE, at, at + size)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each document has."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.bounds])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document row, number of words and code of every line (split at line feeds)."""
        feeds = np.flatnonzero(self.raw == 10)
        begins = np.sort(np.concatenate([feeds + 1, self.bounds[:-1]]), kind="stable")
        row = np.zeros(0, np.int64)
        if len(begins):
            ends = np.sort(np.concatenate([feeds, self.bounds[1:]]), kind="stable")
            per_row = np.searchsorted(feeds, self.bounds[1:]) - np.searchsorted(feeds, self.bounds[:-1]) + 1
            row = np.repeat(np.arange(len(per_row)), per_row)
            words = np.searchsorted(self.starts, ends) - np.searchsorted(self.starts, begins)
            return row, words, _ranges(_BYTE_VALUES[self.raw], _BYTE_BASE, begins, ends)
        return row, row, row.astype(np.uint64)


def blocks(texts: pa.Array, kind=PLAIN, block_bytes: int = BLOCK_BYTES, cuts: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[Block]:
    """Cut a text column into blocks and find their words; null texts are empty.

    ``cuts`` can name further byte offsets at which a word is cut in two.
    """
    word_bytes, folded = kind
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    everything = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + block_bytes, side="right")) - 1)
        high = min(high, len(texts))
        bounds = offsets[low : high + 1] - offsets[low]
        raw = everything[offsets[low] : offsets[high]]
        inside = np.zeros(len(raw) + 2, bool)
        inside[1:-1] = word_bytes[raw]
        begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        joints = bounds[inside[bounds] & inside[bounds + 1]]  # documents that touch inside a word
        begins[joints] = stops[joints] = True
        if cuts:
            inner = cuts(raw)
            inner = inner[inside[inner] & inside[inner + 1]]
            begins[inner] = stops[inner] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        codes = _ranges(_BYTE_VALUES[folded[raw]], _BYTE_BASE, starts, ends)
        yield Block(slice(low, high), raw, bounds, starts, ends, codes, np.searchsorted(starts, bounds))
        low = high


def codes_of(text: str, kind=PLAIN) -> np.ndarray:
    """The word codes of one short text."""
    return np.concatenate([b.codes for b in blocks(pa.array([text]), kind)])


def covered(n: int, starts: np.ndarray, size: int) -> np.ndarray:
    """Flags for the words that lie in any of the runs of ``size`` words beginning at ``starts``."""
    change = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(starts + size, minlength=n + 1)[: n + 1]
    return np.cumsum(change[:n]) > 0


def pack(values: np.ndarray) -> bytes:
    """Compress an array of whole numbers, with equal bytes of all numbers side by side."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T) if len(values) else values
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def unpack(data: bytes, n: int, dtype) -> np.ndarray:
    """What :func:`pack` was given; ``n`` is the number of values."""
    width = np.dtype(dtype).itemsize
    if not n:
        return np.zeros(0, dtype)
    planes = np.frombuffer(pa.decompress(data, decompressed_size=n * width, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).reshape(-1).view(dtype)
