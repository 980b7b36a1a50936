"""Write texts as flat token files and count tokens per document from the files alone.

A flat file is nothing but token identifiers, two bytes each, with an end-of-document identifier behind every text. It
has no index: tasks look for that identifier in blocks of the file, and a scan over the blocks' last finds stitches
the documents that cross them.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.ranges import file_blocks, open_file

#: The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 50256
WIDTH = np.dtype("<u2")


@lru_cache
def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("flat", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def write_tokens(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Write the texts of ``docs`` to flat token files under ``path``, with the ranks in the file ``vocabulary``.

    Null and empty texts are documents without tokens. The order of documents is that of the rows.
    """
    with open_file(vocabulary if ":" in vocabulary else f"file://{vocabulary}") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches):
        encoding = _encoding(ranks.value)
        for batch in batches:
            tokens = [np.array(encoding.encode_ordinary(t or ""), WIDTH).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"value": pa.array(tokens, pa.binary())})

    end = np.array([END], WIDTH).tobytes().decode("latin-1")
    # As text in Latin-1 the separator is exactly the identifier's bytes; values are written as they are.
    docs.select("text").mapInArrow(encode, "value binary").select(F.col("value").cast("string")).write.options(
        lineSep=end, encoding="ISO-8859-1").text(path)


def _ends(batches):
    """Places of end-of-document identifiers in each block, counted in tokens from the file's start."""
    for batch in batches:
        found = []
        for block in batch.to_pylist():
            with open_file(block["path"]) as file:
                file.seek(block["start"])
                tokens = np.frombuffer(file.read(block["end"] - block["start"]), WIDTH)
            found.append(np.flatnonzero(tokens == END) + block["start"] // WIDTH.itemsize)
        yield pa.record_batch({"path": batch.column("path"), "start": batch.column("start"), "ends": pa.array(found, pa.list_(pa.int64()))})


def count_tokens(spark: SparkSession, path: str, block_bytes: int = 1 << 23) -> DataFrame:
    """One row for every document in the flat token files under ``path``: path, document (its number in the file, from 0),
    first_token (its place) and n_tokens, without the end-of-document identifier.

    Tokens behind a file's last identifier belong to no whole document and are left out. Empty files have no documents.
    """
    blocks = file_blocks(spark, path, block_bytes // WIDTH.itemsize * WIDTH.itemsize)
    ends = blocks.select("path", "start", "end").mapInArrow(_ends, "path string, start long, ends array<bigint>")
    # Per block one row with its last end and number of ends: the scan passes on the end before, and the documents before.
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    stitched = ends.withColumn("before", F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1).cast("long"))).withColumn(
        "documents", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)))
    starts = F.concat(F.array("before"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))))
    rows = stitched.select("path", "documents", F.posexplode(F.arrays_zip(starts.alias("last"), F.col("ends").alias("end")))).where("col.end is not null")
    return rows.select("path", (F.col("documents") + F.col("pos")).alias("document"), (F.col("col.last") + 1).alias("first_token"),
                       (F.col("col.end") - F.col("col.last") - 1).alias("n_tokens"))
