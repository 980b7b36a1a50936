"""Words of many texts at once: vectorised splitting and hashing for operators that run on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20
LONG_WORD = 256
_BASE, _WINDOW_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _table(excluded: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for first, last in excluded:
        table[first:last + 1] = False
    return table


@dataclass(frozen=True)
class Alphabet:
    """Which bytes of UTF-8 text belong to words, and whether A-Z count as a-z."""

    inside: np.ndarray
    lower: bool

    def words(self, text: bytes) -> list[bytes]:
        return words_of(np.frombuffer(text, np.uint8), np.array([0, len(text)]), self).strings()


#: Words are runs of anything but the six ASCII white-space characters.
SPACED = Alphabet(_table([(0x20, 0x20), (0x09, 0x0D)]), lower=False)
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
LETTERS = Alphabet(_table([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)]), lower=True)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if n <= 8 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all its bits (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(32))


def _range_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Rabin-Karp hash of values[start:end] for each pair, from one running sum modulo 2**64."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, len(values)), out=total[1:])
    back = powers(pow(base, -1, 1 << 64), len(values) + 1)
    return mix((total[ends] - total[starts]) * back[starts])


@dataclass
class Words:
    """Words of consecutive texts. Text i is data[offsets[i]:offsets[i + 1]] and has the words first[i] to first[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    lower: bool

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def string(self, i: int) -> bytes:
        found = self.data[self.starts[i]:self.ends[i]].tobytes()
        return found.translate(_LOWER) if self.lower else found

    def strings(self) -> list[bytes]:
        return [self.string(i) for i in range(len(self))]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        codes = _CODES[np.frombuffer(_LOWER, np.uint8)] if self.lower else _CODES
        found = _range_hash(codes[self.data], self.starts, self.ends, _BASE)
        for i in np.flatnonzero(self.ends - self.starts > LONG_WORD):
            found[i] = xxhash.xxh3_64_intdigest(self.string(i))
        return found


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every n consecutive values; windows that cross two texts are for the caller to leave out."""
    if len(hashes) < n:
        return np.empty(0, dtype=np.uint64)
    starts = np.arange(len(hashes) - n + 1)
    return _range_hash(hashes, starts, starts + n, _WINDOW_BASE)


def whole_windows(words: Words, n: int) -> np.ndarray:
    """Marks, for every start of n consecutive words, whether they lie in one text."""
    text = words.text_of_word()
    return text[n - 1:] == text[:len(text) - n + 1] if len(text) >= n else np.empty(0, dtype=bool)


def words_of(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet) -> Words:
    """Split the texts data[offsets[i]:offsets[i + 1]] into words."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = alphabet.inside[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    starts[inner] = inside[inner + 1]
    ends[inner - 1] = inside[inner]
    starts = np.flatnonzero(starts)
    return Words(data, offsets, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets), alphabet.lower)


def text_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into slices of about a megabyte of text; yields each slice, its text bytes and the texts' offsets.

    A null counts as an empty text. A text longer than a slice stays whole, in a slice of its own.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        if not len(texts):
            continue
        _, places, data = texts.buffers()
        offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
            end = min(end, len(texts))
            yield batch.slice(at, end - at), data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
            at = end


def map_words(alphabet: Alphabet, column: str, make: Callable[[pa.RecordBatch, Words], pa.RecordBatch]):
    """A function for mapInArrow that hands each slice of a batch and its words to ``make``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, column):
            yield make(batch, words_of(data, offsets, alphabet))
    return run


def lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """An Arrow list column: the first counts[0] values, the next counts[1], and so on."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))


def with_columns(df: DataFrame, ddl: str) -> T.StructType:
    """The schema of ``df`` with more columns behind it."""
    return T.StructType(df.schema.fields + T.StructType.fromDDL(ddl).fields)
