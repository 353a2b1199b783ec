"""Word positions and hashes of whole Arrow string columns, computed with NumPy.

Texts arrive as Arrow buffers, so the bytes of many documents lie side by side
and one NumPy pass finds every word. Hashes are polynomial: the hash of any run
of words is a difference of two prefix sums, so windows of any length cost the
same. They are 64 bits wide; callers that need certainty compare the words too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# bytes that belong to a word, once letters are lower case; bytes from 0x80 on
# are parts of letters outside ASCII
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LETTER_OR_DIGIT = np.zeros(256, dtype=bool)
LETTER_OR_DIGIT[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every bit depends on all of them (the splitmix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b, dtype=np.uint64)]),
                                             dtype=np.uint64) for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]


_BYTES, _WORDS = _Powers(0x100000001B3), _Powers(0x9E3779B97F4A7C55)


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """The polynomial hash of values[start:end] for each range."""
    up, down = powers.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 19) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Splits a batch into runs of rows with about ``max_bytes`` of text, a row at least.

    Yields the rows, their text bytes and the offset of each row's text in
    them. A null text counts as empty. Python workers live on between tasks, so
    the memory freed since is handed back to the system after each batch.
    """
    texts = batch.column(batch.schema.get_field_index(column)).fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, at, data = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(at, dtype=np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + max_bytes, side="right")) - 1)
        end = min(end, len(texts))
        yield batch.slice(begin, end - begin), data[offsets[begin]:offsets[end]], offsets[begin:end + 1] - offsets[begin]
        begin = end
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each byte range."""
    return _ranges(_BYTE_VALUES[data], starts, ends, _BYTES)


class Words:
    """The words of several texts: their byte ranges, and the first word of each text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, member: np.ndarray, lower: bool = True):
        self.data = LOWER[data] if lower else data
        inside = member[self.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        begins[edges] = inside[edges]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:]
        edges = offsets[1:][offsets[1:] > 0] - 1
        stops[edges] = inside[edges]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self.document = np.repeat(np.arange(len(offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word."""
        return range_hashes(self.data, self.starts, self.ends)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        n = len(hashes) - size + 1
        if n <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        starts = np.flatnonzero(self.document[:n] == self.document[size - 1:])
        return starts, _ranges(hashes, starts, starts + size, _WORDS)

    def ranges(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of words start..end-1 for each range."""
        return _ranges(hashes, starts, ends, _WORDS)

    def joined(self, begin: int, end: int) -> bytes:
        """The words begin..end-1 with one space between them."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[begin:end], self.ends[begin:end]))


def content_cuts(data: np.ndarray, mask_bits: int, width: int = 16) -> np.ndarray:
    """Positions after which a rolling hash of the last ``width`` bytes ends in ``mask_bits`` zeros."""
    if len(data) <= width:
        return np.zeros(0, dtype=np.int64)
    starts = np.arange(len(data) - width)
    return np.flatnonzero(range_hashes(data, starts, starts + width) & np.uint64((1 << mask_bits) - 1) == 0) + width
