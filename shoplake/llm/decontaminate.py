"""Find benchmark text inside documents with a Wu-Manber search over words.

All patterns of one length (windows of consecutive benchmark words) share a shift table: it tells, from the
last words of the window being looked at, how far the next possible match is. Positions it skips are never
hashed or compared. Where the shift is zero, the bucket of the same suffix gives the patterns to compare.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.words import LETTERS, Words, lists, map_words, with_columns, words_of

SHIFT_BITS = 18
LANE_WORDS = 64
_SUFFIX = np.uint64(0x9E3779B97F4A7C15)


def _suffixes(hashes: np.ndarray, last: np.ndarray, block: int) -> np.ndarray:
    """Hash of the ``block`` words that end at each position ``last``."""
    found = hashes[last]
    if block == 2:
        found = (found ^ (hashes[last - 1] >> np.uint64(1))) * _SUFFIX
    return found


def _slots(suffixes: np.ndarray) -> np.ndarray:
    return (suffixes >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)


class Patterns:
    """Word sequences of one length, ready to be searched for; items holds the ids that own each of them."""

    def __init__(self, owners: dict[tuple[bytes, ...], set[str]]):
        self.strings = list(owners)
        self.items = [sorted(owners[p]) for p in self.strings]
        self.length = len(self.strings[0])
        self.block = min(2, self.length)
        codes = {w: h for w, h in _hashed({w for p in self.strings for w in p})}
        self.words = np.array([[codes[w] for w in p] for p in self.strings], dtype=np.uint64)
        self.shift = np.full(1 << SHIFT_BITS, self.length - self.block + 1, dtype=np.int16)
        flat = self.words.ravel()
        for end in range(self.block - 1, self.length):  # later ends leave smaller shifts, so they come last
            last = np.arange(len(self.strings)) * self.length + end
            self.shift[_slots(_suffixes(flat, last, self.block))] = self.length - 1 - end
        suffixes = _suffixes(flat, np.arange(1, len(self.strings) + 1) * self.length - 1, self.block)
        self.order = np.argsort(suffixes)
        self.suffixes = suffixes[self.order]

    def find(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all occurrences, as word numbers, and the pattern found at each."""
        ends = self._stops(hashes)
        keys = _suffixes(hashes, ends, self.block)
        low, high = (np.searchsorted(self.suffixes, keys, side) for side in ("left", "right"))
        many = high - low
        starts = np.repeat(ends, many) - self.length + 1
        within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        found = self.order[np.repeat(low, many) + within]
        for k in range(self.length):
            same = hashes[starts + k] == self.words[found, k]
            starts, found = starts[same], found[same]
        text = np.searchsorted(words.first, starts, "right")
        inside = starts + self.length <= words.first[np.minimum(text, len(words.first) - 1)]
        starts, found = starts[inside], found[inside]
        equal = np.array([all(words.string(s + k) == w for k, w in enumerate(self.strings[p]))
                          for s, p in zip(starts.tolist(), found.tolist())], dtype=bool)
        return starts[equal], found[equal]

    def _stops(self, hashes: np.ndarray) -> np.ndarray:
        """Positions with shift zero. The words are cut into lanes, and all lanes advance by their own shifts."""
        at = np.arange(self.length - 1, len(hashes), LANE_WORDS)
        until = np.minimum(at + LANE_WORDS, len(hashes))
        stops = []
        while len(at):
            shift = self.shift[_slots(_suffixes(hashes, at, self.block))]
            stops.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            open_ = at < until
            at, until = at[open_], until[open_]
        return np.concatenate(stops) if stops else np.empty(0, dtype=np.int64)


def _hashed(strings: set[bytes]) -> Iterator[tuple[bytes, int]]:
    ordered = sorted(strings)
    offsets = np.cumsum([0, *map(len, ordered)])
    words = words_of(np.frombuffer(b"".join(ordered), np.uint8), offsets, LETTERS)
    return zip(ordered, words.hashes().tolist())


def compile_patterns(items: list[tuple[object, str | None]], window: int) -> list[Patterns]:
    """One searcher for each pattern length. Items of fewer words than ``window`` are one pattern."""
    owners: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = LETTERS.words((text or "").encode())
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            owners[n][tuple(words[i:i + n])].add(str(item))
    return [Patterns(owners[n]) for n in sorted(owners)]


def _search(patterns: list[Patterns], last: bool):
    """Adds what the patterns hit to the hits and items that a batch may already have; the last search drops the text."""
    def make(batch: pa.RecordBatch, words: Words) -> pa.RecordBatch:
        hashes, edges = words.hashes(), np.zeros(len(words) + 1, dtype=np.int64)
        items: list[set[str]] = [set() for _ in range(batch.num_rows)]
        if "hits" in batch.schema.names:
            before = batch.column("hits")
            known = before.flatten().to_numpy() + np.repeat(words.first[:-1], before.value_lengths().to_numpy())
            edges[known] += 1
            edges[known + 1] -= 1
            items = [set(x) for x in batch.column("items").to_pylist()]
        for p in patterns:
            starts, found = p.find(words, hashes)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + p.length, -1)
            for text, k in set(zip((np.searchsorted(words.first, starts, "right") - 1).tolist(), found.tolist())):
                items[text].update(p.items[k])
        hit = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
        text = np.searchsorted(words.first, hit, "right") - 1
        columns = {"doc_id": batch.column("doc_id")} | ({} if last else {"text": batch.column("text")})
        return pa.record_batch(columns | {
            "n_words": pa.array(words.counts, pa.int64()),
            "hits": lists(pa.array(hit - words.first[text], pa.int32()), np.bincount(text, minlength=batch.num_rows)),
            "items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))})
    return map_words(LETTERS, "text", make)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_items: int = 5_000) -> DataFrame:
    """Words of ``docs`` (doc_id, text) that lie in an occurrence of ``window`` consecutive words of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, A-Z as a-z. An item of fewer words, but not
    none, must occur whole. Returns one row per row of ``docs``: doc_id, n_words, hits (numbers of the words
    hit, from 0) and items (ids of the items found, as sorted strings). Null and empty texts have no words; an
    item with a null id counts as 'None'; repeated rows are judged alike; other columns are left out.

    Test strings go to the tasks in blocks of about ``block_items`` items, and the documents are searched for
    one block after the other, so a benchmark of any size takes bounded memory and no shuffle.
    """
    items, found = benchmark.select("item_id", "text"), docs.select("doc_id", "text")
    blocks = max(1, -(-items.count() // block_items))
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        schema = with_columns(docs.select("doc_id", *["text"] * (k < blocks - 1)), "n_words long, hits array<int>, items array<string>")
        found = found.mapInArrow(_search(compile_patterns([tuple(r) for r in rows], window), k == blocks - 1), schema)
    return found
