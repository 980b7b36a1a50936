"""Remove passages that occur more than once: every window of n words is hashed, hashes are counted over the
whole corpus, and repeated windows merge into the longest spans to remove.

Most windows of a corpus occur once. To find these cheaply, each window is first known by an anchor, the smallest
hash among its runs of a few words. Equal windows have equal anchors, and neighbouring windows mostly share one, so
far fewer anchors than windows are counted. Only windows with a repeated anchor are then counted themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.words import SPACED, Words, lists, map_words, whole_windows, window_hashes, with_columns

ANCHOR_WORDS = 8


def _sliding(values: np.ndarray, n: int, pick) -> np.ndarray:
    """pick (np.minimum or np.maximum) over every n consecutive values, by doubling."""
    size = 1
    while size < n:
        step = min(size, n - size)
        values = pick(values[:-step], values[step:])
        size += step
    return values


def _windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all windows of n words: start and anchor; and the hashes of all anchor-sized runs and of all words."""
    hashes = words.hashes()
    runs = window_hashes(hashes, min(ANCHOR_WORDS, n))
    starts = np.flatnonzero(whole_windows(words, n))
    anchors = _sliding(runs, n - min(ANCHOR_WORDS, n) + 1, np.minimum)[starts] if len(starts) else np.empty(0, np.uint64)
    return starts, anchors, runs, hashes


def _anchors(n: int):
    """Of each text, the anchors at all places where they occur."""
    def make(batch: pa.RecordBatch, words: Words) -> pa.RecordBatch:
        starts, anchors, runs, _ = _windows(words, n)
        width = n - min(ANCHOR_WORDS, n) + 1
        of_window = np.zeros(len(runs) + width - 1, dtype=np.uint64)  # padded so that every run has `width` windows
        of_window[starts + width - 1] = anchors
        places = np.flatnonzero(_sliding(of_window, width, np.maximum)[:len(runs)] == runs) if len(starts) else starts
        text = np.searchsorted(words.first, places, "right") - 1
        return pa.record_batch({"key": batch.column("key"), "anchors": lists(
            runs[places].view(np.int64), np.bincount(text, minlength=batch.num_rows))})
    return map_words(SPACED, "text", make)


def _candidates(n: int):
    """Hash and start of each window whose anchor is among the repeated ones of its text."""
    def make(batch: pa.RecordBatch, words: Words) -> pa.RecordBatch:
        starts, anchors, _, hashes = _windows(words, n)
        repeated = batch.column("anchors")
        edges = np.concatenate([[0], np.cumsum(repeated.value_lengths().to_numpy())])
        values = repeated.flatten().to_numpy().view(np.uint64)
        cuts = np.searchsorted(starts, words.first)
        kept = [cuts[i] + np.flatnonzero(np.isin(anchors[cuts[i]:cuts[i + 1]], values[edges[i]:edges[i + 1]]))
                for i in range(batch.num_rows)]
        counts = np.array([len(k) for k in kept])
        found = starts[np.concatenate(kept).astype(np.int64)]
        whole = window_hashes(hashes, n)
        return pa.record_batch({
            "key": batch.column("key"), "hashes": lists(whole[found].view(np.int64), counts),
            "starts": lists(pa.array(found - np.repeat(words.first[:-1], counts), pa.int32()), counts)})
    return map_words(SPACED, "text", make)


def _kept(n: int):
    """Texts without the words that the windows at ``starts`` cover, or that any window covers if the text is copied."""
    def make(batch: pa.RecordBatch, words: Words) -> pa.RecordBatch:
        starts = batch.column("starts")
        many = starts.value_lengths().fill_null(0).to_numpy()
        places = starts.flatten().to_numpy() + np.repeat(words.first[:-1], many)
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edges, places, 1)
        np.add.at(edges, places + n, -1)
        copied = batch.column("copied").fill_null(False).to_numpy(zero_copy_only=False) & (words.counts >= n)
        covered = (np.cumsum(edges[:-1]) > 0) | copied[words.text_of_word()]
        spans, texts = [], []
        for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
            edge = np.flatnonzero(np.diff(np.concatenate([[False], covered[a:b], [False]]).astype(np.int8))).tolist()
            spans.append([{"start": s, "end": e} for s, e in zip(edge[::2], edge[1::2])])
            own = words.data[words.starts[a]:words.ends[b - 1]].tobytes().split() if b > a else []
            texts.append(b" ".join(w for s, e in zip([0, *edge[1::2]], [*edge[::2], b - a]) for w in own[s:e]))
        return pa.record_batch({
            "doc_id": batch.column("key").field("doc_id"), "text_hash": batch.column("key").field("text"), "n_words": pa.array(words.counts, pa.int64()),
            "removed": pa.array(spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))),
            "kept": pa.array(texts, pa.binary()).cast(pa.string())})
    return map_words(SPACED, "text", make)


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Removes from every text of ``docs`` (doc_id, text) the words in windows that also start anywhere else.

    A window is ``window`` consecutive words between white space, compared as they are; the other start may lie in
    the same text. All windows are judged on the input, so of a repeated passage no copy stays. Returns one row per
    row of ``docs``: doc_id, text_hash (xxhash64 of the text), n_words, removed (spans of word numbers, from 0, end excluded) and kept (the words that
    stay, joined by single spaces). Null, empty and short texts lose nothing. Rows that repeat a doc_id are texts of
    their own, and equal rows are copies of each other. Other columns are left out.
    """
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text")).alias("key"), "text")
    key = texts.select("key")
    # Equal texts are counted once, by their first row; all windows of a text that has copies are repeated anyway.
    groups = key.groupBy("key.text").agg(F.min("key").alias("key"), F.count("*").alias("copies"))
    firsts = texts.join(groups.select("key").withColumn("first", F.lit(True)), "key").select("key", "text")
    anchors = firsts.mapInArrow(_anchors(window), with_columns(key, "anchors array<bigint>")).select(
        "key", F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    doubtful = anchors.join(shared, "anchor", "left_semi").groupBy("key").agg(F.collect_set("anchor").alias("anchors"))
    windows = texts.join(doubtful, "key").mapInArrow(
        _candidates(window), with_columns(key, "hashes array<bigint>, starts array<int>"))
    windows = windows.select("key", F.explode(F.arrays_zip("hashes", "starts")).alias("w")).select("key", "w.hashes", "w.starts")
    repeated = windows.groupBy("hashes").count().where("count > 1").select("hashes")
    starts = windows.join(repeated, "hashes", "left_semi").groupBy("key").agg(F.collect_set("starts").alias("starts"))
    copied = groups.where("copies > 1").select(F.col("key.text").alias("hash"))
    copies = key.join(copied, F.col("key.text") == F.col("hash")).select("key", F.lit(True).alias("copied")).distinct()
    found = starts.join(copies, "key", "full")
    schema = with_columns(docs.select("doc_id"), "text_hash long, n_words long, removed array<struct<start: int, end: int>>, kept string")
    return texts.join(found, "key", "left").mapInArrow(_kept(window), schema)
