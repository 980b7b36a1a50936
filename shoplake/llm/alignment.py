"""Align two tokenizers over the bytes of the same texts.

Which bytes a token covers is a sparse matrix, a row for each token and a column for each byte. The product of one
tokenizer's matrix with the other's transpose links the tokens that share bytes. Where tokens of both end at the same
byte, the text falls into groups; the matrices of groups and tokens link all tokens of a group. That second product is
kept as its two factors, because a long group has far more pairs than tokens.

How common a link is, is counted over all documents. Documents are dealt with in blocks: a block knows its different
links once, so that only these are counted over the corpus and sent back, not every place where they occur.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.ranges import open_file
from shoplake.llm.tokens import PATTERN
from shoplake.llm.words import lists, text_slices, with_columns
from shoplake.session import written

BLOCK_BYTES = 1 << 23
PRODUCT_BYTES = 1 << 17
#: The fast encoder can't split runs of white space that are longer.
LONG_SPACE = re.compile(r"\s{50000}")


class Rows(NamedTuple):
    """A sparse matrix of ones in compressed rows: row i has the columns columns[starts[i]:starts[i + 1]]."""

    starts: np.ndarray
    columns: np.ndarray

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self, width: int) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        return Rows(np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=width))]), self.row_of()[order])


def incidence(starts: np.ndarray) -> Rows:
    """The matrix of consecutive tokens and their bytes; token i covers the bytes from starts[i] to starts[i + 1]."""
    return Rows(starts, np.arange(starts[-1]))


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every place of left x right that isn't zero, by Gustavson's method: each row merges the rows
    of ``right`` that the columns of ``left`` name."""
    lengths = np.diff(right.starts)[left.columns]
    ends = np.cumsum(lengths)
    places = np.repeat(right.starts[left.columns] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
    rows, columns = np.repeat(left.row_of(), lengths), right.columns[places]
    same_row = rows[1:] == rows[:-1]
    if (same_row & (columns[1:] < columns[:-1])).any():
        order = np.lexsort((columns, rows))
        rows, columns = rows[order], columns[order]
        same_row = rows[1:] == rows[:-1]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = ~same_row | (columns[1:] != columns[:-1])
    return rows[new], columns[new]


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a token of each side that share a byte. Rows are multiplied in runs, which bounds memory."""
    found, at = [(np.empty(0, np.int64),) * 2], 0
    while at < len(a_ends):
        first = int(a_ends[at - 1]) if at else 0
        end = max(at + 1, int(np.searchsorted(a_ends, first + PRODUCT_BYTES, "right")))
        last = int(a_ends[end - 1])
        lo, hi = np.searchsorted(b_ends, first, "right"), np.searchsorted(b_ends, last, "left") + 1
        a = incidence(np.concatenate([[0], a_ends[at:end] - first]))
        b = incidence(np.concatenate([[0], np.minimum(b_ends[lo:hi], last) - first]))
        i, j = product(a, b.transposed(last - first))
        found.append((i + at, j + lo))
        at = end
    return tuple(np.concatenate(x) for x in zip(*found))


class Tokenizer(NamedTuple):
    """What the tokens of a vocabulary stand for, and how texts are encoded: as tokens that join to a space and the text, or none."""

    lengths: np.ndarray
    encode: Callable[[str], list[int]]

    @property
    def width(self) -> np.dtype:
        """The type that tokens are stored in."""
        return np.min_scalar_type(len(self.lengths) - 1)


@lru_cache
def byte_level(data: bytes) -> Tokenizer:
    """A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""
    import tiktoken
    import tokenizers

    # The format writes printable bytes as themselves and the others as the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    rules = json.loads(data)
    special = {t["id"] for t in rules["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in rules["model"]["vocab"].items() if i not in special}
    fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    slow = tokenizers.Tokenizer.from_str(data.decode())
    slow.encode_special_tokens = True
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(t) for t in ranks]

    def encode(text: str) -> list[int]:
        text = " " + text
        ids = slow.encode(text, add_special_tokens=False).ids if LONG_SPACE.search(text) else fast.encode_ordinary(text)
        return ids if fast.decode_bytes(ids) == text.encode() else []
    return Tokenizer(lengths, encode)


@lru_cache
def pieces(data: bytes) -> Tokenizer:
    """A SentencePiece model, which puts a space before the text by itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=data)
    piece = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    tokens = [piece(i) for i in range(model.get_piece_size())]

    def encode(text: str) -> list[int]:
        ids = model.encode(text)
        return ids if b"".join([tokens[i] for i in ids]) == b" " + text.encode() else []
    return Tokenizer(np.array([len(t) for t in tokens]), encode)


def _codes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.int64) << 32 | b


def _starts(rows: list[np.ndarray]) -> np.ndarray:
    return np.cumsum([0, *map(len, rows)])


def _encoded(vocabularies) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document its tokens; per block its different links, each with the number of the block's documents that have it."""
    long_list = pa.list_(pa.int64())
    names = ["doc_id", "block", "a", "b", "links", "documents"]

    def block_links(block: int, found: list[np.ndarray], like: pa.DataType) -> pa.RecordBatch:
        links, counts = np.unique(np.concatenate(found), return_counts=True)
        nothing = pa.nulls(1, pa.binary())
        return pa.record_batch([pa.nulls(1, like), pa.array([block]), nothing, nothing, lists(links, [len(links)]), lists(counts, [len(links)])], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = byte_level(vocabularies.value[0]), pieces(vocabularies.value[1])
        block, size, found, like = TaskContext.get().partitionId() << 32, 0, [], None
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch, data, offsets in text_slices(batches, "text"):
            like, rows = batch.column("doc_id").type, []
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                text = data[start:end].tobytes().decode()
                own = [side.encode(text) for side in sides] if text else [[], []]
                rows.append([np.array(x if all(own) else [], side.width) for side, x in zip(sides, own)])
            a, b = zip(*rows)
            flat = np.concatenate(a), np.concatenate(b)
            i, j = overlaps(*(np.cumsum(side.lengths[x]) for side, x in zip(sides, flat)))
            # Links are in the order of a's tokens, so each document has a run of them.
            found += map(np.unique, np.split(_codes(flat[0][i], flat[1][j]), np.searchsorted(i, _starts(a)[1:-1])))
            tokens = [pa.array([pack(x.tobytes()) for x in side], pa.binary()) for side in (a, b)]
            none = pa.nulls(len(rows), long_list)
            yield pa.record_batch([batch.column("doc_id"), pa.array([block] * len(rows)), *tokens, none, none], names)
            size += len(data)
            if size >= BLOCK_BYTES:
                yield block_links(block, found, like)
                block, size, found = block + 1, 0, []
        if found:
            yield block_links(block, found, like)
    return run


@lru_cache
def _names(count: int, marks: str) -> np.ndarray:
    """The numbers below ``count``, each once with the first and once with the second mark behind it."""
    return np.array([f"{i}{m}" for i in range(count) for m in marks], dtype=object)


def _grouped(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, sizes: tuple[int, int]) -> list[str]:
    """The tokens of all groups in order: in each group those of a, joined by "," and ended by "|", then those of b, ended by ";"."""
    out = np.empty(len(a) + len(b), dtype=object)
    before = np.searchsorted(b_group, a_group, "left"), np.searchsorted(a_group, b_group, "right")
    for ids, group, earlier, size, marks in zip((a, b), (a_group, b_group), before, sizes, (",|", ",;")):
        last = np.diff(group, append=-1) != 0
        out[np.arange(len(ids)) + earlier] = _names(size, marks)[2 * ids.astype(np.int64) + last]
    return out.tolist()


def _aligned(vocabularies, schema: T.StructType) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Measure the documents of one block by how common its links are."""
    names = [f.name for f in schema]

    def run(docs: pa.Table, rated: pa.Table) -> pa.Table:
        sides = byte_level(vocabularies.value[0]), pieces(vocabularies.value[1])
        unpack = zstandard.ZstdDecompressor().decompress
        order = np.argsort(links := rated.column("link").to_numpy())
        links, counts, best = links[order], rated.column("count").to_numpy()[order], rated.column("best").to_numpy()[order]
        found = []
        for part in docs.to_batches(max_chunksize=500):
            rows = [[np.frombuffer(unpack(x), side.width) for x in part.column(c).to_pylist()] for side, c in zip(sides, "ab")]
            a, b = map(np.concatenate, rows)
            a_ends, b_ends = (np.cumsum(side.lengths[x]) for side, x in zip(sides, (a, b)))
            a_starts, b_starts = map(_starts, rows)
            i, j = overlaps(a_ends, b_ends)
            at, of_link = np.searchsorted(links, _codes(a[i], b[j])), np.searchsorted(i, a_starts)
            shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
            a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
            of_group = np.append(a_group, len(shared))[a_starts]
            pairs = np.bincount(a_group, minlength=len(shared)) * np.bincount(b_group, minlength=len(shared))
            between = lambda values, edges: np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[edges])
            texts, places = _grouped(a, b, a_group, b_group, tuple(len(s.lengths) for s in sides)), (a_starts + b_starts).tolist()
            found.append(pa.record_batch([
                part.column("doc_id"), *map(pa.array, (np.diff(a_starts), np.diff(b_starts), np.diff(of_group), np.diff(of_link), between(
                    pairs, of_group), between(best[at], of_link), between(counts[at], of_link))),
                pa.array(["".join(texts[x:y])[:-1] for x, y in zip(places, places[1:])], pa.string())], names))
        return pa.Table.from_batches(found)
    return run


def align_tokenizers(docs: DataFrame, byte_bpe: str, piece_model: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each text of ``docs`` (doc_id, text).

    ``byte_bpe`` is the path of a byte-level BPE vocabulary (JSON; its side is called a), ``piece_model`` that of a
    SentencePiece model (b). Both read the text with a space before it, and special tokens in it are plain text.

    Returns doc_id; n_a and n_b, the tokens; n_groups; n_links, the pairs of tokens that share bytes; n_shared, the pairs
    that share a group; n_best, the links that no other link of the same a is ahead of in documents; count_sum, the
    documents of each link summed over links; groups, as "a1,a2|b1;a3|b2,b3" in ids. Texts that are null, empty or not
    kept whole by both vocabularies have no tokens: zeros and an empty text. Repeated rows are documents of their own;
    other columns are left out. A text is aligned in one task, which also holds some megabytes of others.
    """
    spark, data = docs.sparkSession, []
    for path in (byte_bpe, piece_model):
        with open_file(path if ":" in path else f"file://{path}") as file:
            data.append(bytes(file.read()))
    vocabularies = spark.sparkContext.broadcast(tuple(data))
    docs = docs.select("doc_id", "text")
    stored = written(spark, docs.mapInArrow(_encoded(vocabularies), with_columns(
        docs.select("doc_id"), "block long, a binary, b binary, links array<bigint>, documents array<bigint>")), "alignment")
    links = stored.where("links is not null").select("block", F.explode(F.arrays_zip("links", "documents")).alias("own")).select(
        "block", F.col("own.links").alias("link"), F.col("own.documents").alias("documents"))
    # An a has at most as many links as the other vocabulary has tokens.
    same_a = Window.partitionBy(F.shiftright("link", 32))
    counts = links.groupBy("link").agg(F.sum("documents").alias("count")).withColumn("best", F.col("count") == F.max("count").over(same_a))
    rated = links.select(F.col("block").alias("of_block"), "link").join(counts, "link")
    schema = with_columns(docs.select("doc_id"), "n_a long, n_b long, n_groups long, n_links long, n_shared long, n_best long, count_sum long, groups string")
    return stored.where("links is null").select("block", "doc_id", "a", "b").groupBy("block").cogroup(rated.groupBy("of_block")).applyInArrow(
        _aligned(vocabularies, schema), schema)
