"""Checkable digests of groups that are too large to be gathered."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1000


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the pieces of each key, which come one after the other."""
    last, digest, done = None, None, []
    for batch in batches:
        for key, text in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if key == last:
                digest.update(b",")
            else:
                if digest:
                    done.append((last, digest.hexdigest()))
                last, digest = key, hashlib.sha256()
            digest.update(text.encode())
        yield pa.record_batch([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["key", "sha256"])
        done = []
    if digest:
        yield pa.record_batch([pa.array([last], pa.binary()), pa.array([digest.hexdigest()], pa.string())], ["key", "sha256"])


def sha256_of_ids(rows: DataFrame) -> DataFrame:
    """(key, sha256) for ``rows`` (key binary, id long): the hash of a key's ids in ascending order, in decimal and comma-joined.

    Ids are joined in blocks of neighbours and hashed as a stream, so no task holds all ids of a key. Null ids are left out.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("id")), lambda i: i.cast("string")), ",")
    blocks = rows.where("id is not null").groupBy("key", F.expr(f"id div {BLOCK}").alias("block")).agg(ids.alias("ids"))
    return blocks.repartition("key").sortWithinPartitions("key", "block").select("key", "ids").mapInArrow(_hashed, "key binary, sha256 string")
