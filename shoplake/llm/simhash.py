"""SimHash fingerprints of texts, and the groups of documents whose fingerprints differ in a few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import connected_components
from shoplake.llm.words import text_slices, with_columns

SEED = 42
CROWDED = 64
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _shingle_hashes(text: bytes, shingle: int) -> list[int]:
    words = text.translate(_LOWER).split()
    if not words:
        return []
    joined, at, starts, ends = b" ".join(words), 0, [], []
    for w in words:
        starts.append(at)
        at += len(w) + 1
        ends.append(at - 1)
    hashed = xxhash.xxh64_intdigest
    return [hashed(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:] or ends[-1:])]


def _fingerprints(shingle: int):
    def run(batches):
        for batch, data, offsets in text_slices(batches, "text"):
            hashes = [_shingle_hashes(data[a:b].tobytes(), shingle) for a, b in zip(offsets[:-1], offsets[1:])]
            counts = np.array([len(h) for h in hashes])
            full, found = np.flatnonzero(counts), np.zeros(len(hashes), dtype=np.uint64)
            if len(full):
                flat = np.array([x for h in hashes for x in h], dtype=">u8")
                bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1)
                starts = (np.cumsum(counts) - counts)[full]
                ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
                most = np.packbits(2 * ones > counts[full, None], axis=1)
                found[full] = np.ascontiguousarray(most).view(">u8").ravel()
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(found.view(np.int64))})
    return run


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of each row of ``docs``. A bit is set if more than half of the hashes of the text's
    shingles have it; a text of fewer words has one shingle, a null or empty text the fingerprint 0."""
    return docs.select("doc_id", "text").mapInArrow(
        _fingerprints(shingle), with_columns(docs.select("doc_id"), "fingerprint long"))


def _block_keys(bits: int) -> list:
    """Keys of which two fingerprints share at least one if they differ in up to ``bits`` bits.

    Of bits + 2 blocks at least two are then equal, so each pair of blocks gives a key.
    """
    edges = [64 * k // (bits + 2) for k in range(bits + 3)]
    block = [F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    return [F.struct(F.lit(k).alias("blocks"), block[i].alias("a"), block[j].alias("b"))
            for k, (i, j) in enumerate(combinations(range(bits + 2), 2))]


def _flips(bits: int) -> list[int]:
    """All 64-bit masks with up to bits // 2 bits set, as signed numbers."""
    masks = [sum(1 << i for i in c) for n in range(bits // 2 + 1) for c in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Links (a, b) that join all rows of ``prints`` (node, fingerprint; distinct) within ``bits`` differing bits.

    Fingerprints that share a block key are compared in pairs. A key that more than CROWDED fingerprints share
    would give too many pairs; its members are linked through the points half way between them instead: two
    fingerprints have a point within bits / 2 of both exactly if they differ in up to ``bits`` bits, and a point
    has few such neighbours. The links of both ways connect the same groups as all pairs would.
    """
    if bits % 2:
        raise ValueError("bits must be even")
    keyed = prints.select("node", "fingerprint", F.explode(F.array(*_block_keys(bits))).alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1")
    shared = keyed.join(sizes, "key")
    few = shared.where(F.col("count") <= CROWDED).select("key", "node", "fingerprint")
    other = few.select("key", F.col("node").alias("other"), F.col("fingerprint").alias("theirs"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("theirs"))) <= bits
    pairs = few.join(other, "key").where((F.col("node") < F.col("other")) & near).select(
        F.col("node").alias("a"), F.col("other").alias("b"))
    crowded = shared.where(F.col("count") > CROWDED).select("node", "fingerprint").distinct()
    points = crowded.select("node", F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(m)) for m in _flips(bits)])).alias("point"))
    stars = points.groupBy("point").agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1).select(
        F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).where("a < b")
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """Groups the rows of ``docs`` (doc_id, text) whose SimHash fingerprints are linked by up to ``bits`` differing bits.

    Returns doc_id, fingerprint and component_id, the smallest doc_id reachable over links. Equal fingerprints
    are one point, so copies never meet in pairs. Texts without words share the fingerprint 0 and link like any
    other. Rows that repeat a doc_id each get a row; a null doc_id never names a group that has another one.
    """
    found = fingerprints(docs, shingle).checkpoint()
    prints = found.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = connected_components(link(prints.where("node is not null"), bits))
    named = prints.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
