"""Turn raw documents into a training mix: five stages, each written as Parquet before the next reads it.

A document is known by its doc_id and its text as it was landed, so rows that share a doc_id, or have none, are judged
each by its own text; of equal ones a stage keeps all or none, but for near_duplicates, which keeps one. The first stage
adds this key as the column ``corpus_row`` and the last one puts ``mix_size`` and ``mix_taken`` in its place. Documents keep
all their other columns. Null and empty texts are documents like any other, though the mix takes no words from them.
Without documents every stage returns none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.decontaminate import find_benchmark
from shoplake.llm.mixing import mix_sources
from shoplake.llm.quality import score_quality
from shoplake.llm.queries import one_two_three, sized
from shoplake.llm.simhash import near_duplicates
from shoplake.llm.substrings import remove_repeats
from shoplake.session import run_dir


KEY = "corpus_row"


def by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the key of each row in place of its doc_id, for operators that name their results by doc_id."""
    return docs.withColumn("doc_id", F.col(KEY))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted to the labelled ones, gives a quality of at least 0.3."""
    # Rows without an id come last in the order of keys.
    docs = docs.withColumn(KEY, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash")))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    labels = docs.select("doc_id", KEY).distinct().join(labels, "doc_id").select(F.col(KEY).alias("doc_id"), "label")
    poor = score_quality(by_row(docs), labels).where("score < 0.3")
    return docs.join(poor.select(F.col("doc_id").alias(KEY)), KEY, "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates one row: that with the smallest id, and of equal rows only one."""
    copies = near_duplicates(by_row(docs), shingle=3, bits=2).where("doc_id != component_id")
    single = docs.groupBy(KEY).agg(F.min(F.struct(*[c for c in docs.columns if c != KEY])).alias("doc")).select(KEY, "doc.*")
    return single.join(copies.select(F.col("doc_id").alias(KEY)), KEY, "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 35 or more words that occur elsewhere; other texts stay as they are."""
    cut = remove_repeats(docs, window=35).where(F.size("removed") > 0).select("doc_id", "text_hash", "kept").distinct()
    same = (docs["doc_id"].eqNullSafe(cut["doc_id"])) & (F.xxhash64(docs["text"]) == cut["text_hash"])
    text = F.coalesce(cut["kept"], docs["text"])
    return docs.join(cut, same, "left").select(*[
        text.alias(c) if c == "text" else F.char_length(text).cast("long").alias(c) if c == "n_chars" else docs[c] for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no 10-word window of a benchmark item."""
    leaks = find_benchmark(by_row(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10).where(F.size("items") > 0)
    return docs.join(leaks.select(F.col("doc_id").alias(KEY)), KEY, "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes words from, with their size and how many words it takes, repeats counted."""
    taken = mix_sources(sized(by_row(docs)), one_two_three, most=3).where("taken > 0")
    taken = taken.select(F.col("doc_id").alias(KEY), F.col("size").alias("mix_size"), F.col("taken").alias("mix_taken"))
    return docs.drop("mix_size", "mix_taken").join(taken, KEY).drop(KEY)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    folder, docs = run_dir(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
