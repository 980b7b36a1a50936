"""Fingerprint texts by content-defined chunks, so that an edit changes only the chunks around it.

A rolling gear hash over the last 32 bytes marks possible boundaries. Up to the normal size a boundary needs more zero
bits than after it, which keeps chunk sizes close to the normal one. A fingerprint is the set of a text's chunks, each
with its digest and length; how much of a text another one holds is the share of its length in common chunks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.words import with_columns

LEAST, NORMAL, MOST = 16, 64, 256
STRICT, LOOSE = np.uint32(0b1111111 << 25), np.uint32(0b11111 << 25)
_GEAR = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hashes(text: bytes) -> np.ndarray:
    """At each byte the sum of gear[b] << age over the last 32 bytes, by doubling the length summed."""
    found = _GEAR[np.frombuffer(text, np.uint8)]
    for age in (1, 2, 4, 8, 16):
        older = found[:-age] << np.uint32(age)
        found = found.copy()
        found[age:] += older
    return found


def boundaries(text: bytes) -> list[int]:
    """The ends of a text's chunks."""
    hashes, size, ends, start = gear_hashes(text), len(text), [], 0
    loose = np.flatnonzero(hashes & LOOSE == 0) + 1
    strict = loose[hashes[loose - 1] & STRICT == 0].tolist()
    loose = loose.tolist()
    while size - start > LEAST:
        k = bisect_left(strict, start + LEAST)
        end = strict[k] if k < len(strict) else size
        if end > start + NORMAL:
            k = bisect_left(loose, start + NORMAL)
            end = min(loose[k] if k < len(loose) else size, start + MOST, size)
        ends.append(end)
        start = end
    return ends + [size] if start < size else ends


def chunks(text: bytes) -> dict[int, int]:
    """Digest and length of each different chunk."""
    ends, digest = boundaries(text), xxhash.xxh3_64_intdigest
    return {digest(text[a:b]): b - a for a, b in zip([0, *ends], ends)}


def containment(own: dict[int, int], other: dict[int, int]) -> float:
    """The share of a text's chunk length that another text has too. Two empty texts are alike, 1."""
    total = sum(own.values())
    return sum(n for d, n in own.items() if d in other) / total if total else float(not other)


def as_text(own: dict[int, int]) -> str:
    """Sorted chunks, each as 16 hex digits of digest and 3 of length."""
    return "".join([f"{d:016x}{own[d]:03x}" for d in sorted(own)])


def _in_ranges(docs: DataFrame, partitions: int) -> DataFrame:
    """Deal rows into ranges of doc_id; each range also holds, as a guest, the first row of the next one, the last that of the first.

    Texts are shuffled once. Only the ranges' limits and first ids come to the driver.
    """
    shares = [k / partitions for k in range(1, partitions)]
    limits = docs.agg(F.percentile_approx("doc_id", shares).alias("limits")).first().limits if shares else []
    limits = F.array(*[F.lit(x) for x in sorted(set(limits or []))]).cast("array<bigint>")
    placed = docs.withColumn("range", F.size(F.filter(limits, lambda x: x < F.coalesce("doc_id", F.lit(-(1 << 63))))))
    firsts = {r.range: r.first for r in placed.groupBy("range").agg(F.min(F.struct("doc_id")).alias("first")).orderBy("range").collect()}
    before = dict(zip(firsts, [list(firsts)[-1], *firsts])) if firsts else {}
    guests = F.array(*[F.struct(F.lit(before[r]).alias("range"), F.lit(True).alias("guest"), F.lit(r).alias("of"), F.lit(
        first.doc_id).cast("bigint").alias("id")) for r, first in firsts.items()])
    own = F.array(F.struct("range", F.lit(False).alias("guest")))
    as_guest = F.transform(F.filter(guests, lambda g: (g["of"] == F.col("range")) & g["id"].eqNullSafe(F.col("doc_id"))),
                           lambda g: F.struct(g["range"].alias("range"), g["guest"].alias("guest")))
    dealt = placed.select("doc_id", "text", F.explode(F.concat(own, as_guest) if firsts else own).alias("at")).select("at.*", "doc_id", "text")
    return dealt.repartitionById(partitions, "range").sortWithinPartitions("range", "guest", "doc_id", "text")


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the row behind it in its range; guests only serve as the row behind."""
    names = ("doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
    last = None
    for batch in batches:
        rows = []
        for place, guest, doc, text in zip(*(batch.column(c).to_pylist() for c in ("range", "guest", "doc_id", "text"))):
            text = text or ""
            row = (place, guest, doc, text, chunks(text.encode()))
            if last and last[0] == place and not last[1]:
                _, _, own_id, own, own_chunks = last
                cut = len(own) // 2
                edited = own[:len(own) - cut] + text[:cut]
                new = chunks(edited.encode())
                rows.append((own_id, len(own), edited, as_text(own_chunks), as_text(new), containment(own_chunks, new), containment(own_chunks, row[4])))
            last = row
        columns = zip(*rows) if rows else [[]] * len(names)
        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)


def fingerprint_edits(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fingerprints of every text of ``docs`` (doc_id bigint, text) and of its edited text, whose second half is the start of the next text.

    The next text is that of the next greater doc_id; rows that repeat a doc_id follow each other by text, a null doc_id
    comes first, and the last row is followed by the first. Returns doc_id, n_chars (code points), edited, fingerprint,
    edited_fingerprint, near_edited and near_next: how much of the text the edited and the next text contain. Null counts
    as an empty text, with an empty fingerprint. Other columns are left out.
    """
    spark = docs.sparkSession
    ranges = _in_ranges(docs.select("doc_id", "text"), partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return ranges.mapInArrow(_edits, with_columns(
        docs.select("doc_id"), "n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"))
