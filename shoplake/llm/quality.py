"""Score the quality of documents with boosted trees over statistics of their text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.boosting import Trees, train
from shoplake.llm.words import SPACED, Words, lists, map_words, with_columns

#: Bytes whose share of the text is a feature.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b".!?", b",;:", b"|", b"<>{}[]()=/\\_\"'`", b"#$%&*+@^~-"]
_TABLES = [np.isin(np.arange(256), np.frombuffer(k, np.uint8)) for k in KINDS] + [np.arange(256) >= 0x80]


def statistics(words: Words) -> np.ndarray:
    """Features of each text: its length, the share of each kind of byte, and how words vary, repeat and follow each other."""
    offsets, many = words.offsets, words.counts
    size = np.diff(offsets)
    hashes = words.hashes()
    columns = [np.log1p(size), np.log1p(many), size / np.maximum(many, 1)]
    for table in _TABLES:
        sums = np.concatenate([[0], np.cumsum(table[words.data], dtype=np.int64)])
        columns.append(np.diff(sums[offsets]) / np.maximum(size, 1))
    same = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum(np.concatenate([[False], hashes[1:] == hashes[:-1]])[:len(words)], out=same[1:])
    columns.append((same[words.first[1:]] - same[words.first[:-1]]) / np.maximum(many, 1))
    distinct, most = np.ones(len(size)), np.zeros(len(size))
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        if b > a:
            ordered = np.sort(hashes[a:b])
            edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
            distinct[i], most[i] = (len(edges) - 1) / (b - a), np.diff(edges).max() / (b - a)
    lengths = np.concatenate([[0], np.cumsum((words.ends - words.starts).astype(float) ** 2)])
    spread = (lengths[words.first[1:]] - lengths[words.first[:-1]]) / np.maximum(many, 1)
    return np.column_stack([*columns, distinct, most, np.sqrt(spread)])


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, features) of each row of ``docs`` (doc_id, text)."""
    def make(batch: pa.RecordBatch, words: Words) -> pa.RecordBatch:
        found = statistics(words)
        return pa.record_batch({"doc_id": batch.column("doc_id"), "features": lists(
            found.ravel(), np.full(len(found), found.shape[1]))})
    return docs.select("doc_id", "text").mapInArrow(
        map_words(SPACED, "text", make), with_columns(docs.select("doc_id"), "features array<double>"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.empty((0, 1))


def fit(features: DataFrame, labels: DataFrame, sample: int = 20_000) -> Trees:
    """Learn from ``features`` (doc_id, features) and ``labels`` (doc_id, label 0 or 1).

    At most ``sample`` labelled rows, drawn by a hash of doc_id, come to the driver; null labels are left out.
    """
    labelled = features.join(labels.where("label is not null"), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "label")
    table = labelled.select("features", F.col("label").cast("double").alias("label")).limit(sample).toArrow()
    return train(_matrix(table.column("features").combine_chunks()), table.column("label").to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """(doc_id, score) of each row of ``docs`` (doc_id, text): the probability that its label is 1.

    Trees are fitted to the statistics of texts with ``labels`` (doc_id, label), at most ``sample`` of them. Null and
    empty texts have the statistics of an empty text and are scored like any other; without labels every score is 0.5.
    Repeated rows get equal scores; other columns are left out.
    """
    features = text_statistics(docs).checkpoint()
    model = fit(features, labels, sample)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": model.score(_matrix(batch.column("features")))})
    return features.mapInArrow(run, with_columns(docs.select("doc_id"), "score double"))
