"""Each operator applied to whole tables under a folder, with production parameters and checkable digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.alignment import align_tokenizers
from shoplake.llm.chunks import fingerprint_edits
from shoplake.llm.decontaminate import find_benchmark
from shoplake.llm.digests import sha256_of_ids
from shoplake.llm.licenses import scan_licenses
from shoplake.llm.mixing import mix_sources
from shoplake.llm.prefix_trie import prefix_trie, with_path
from shoplake.llm.quality import score_quality
from shoplake.llm.sharding import balance_shards
from shoplake.llm.simhash import near_duplicates
from shoplake.llm.substrings import remove_repeats
from shoplake.llm.tokens import count_tokens, write_tokens
from shoplake.llm.toxicity import score_toxicity
from shoplake.llm.warc import read_archives, write_archives
from shoplake.session import run_dir, shared_dir


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    shared_dir(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint over 3-word shingles and its group at up to 2 differing bits."""
    found = near_duplicates(_read(spark, root, "documents"), shingle=3, bits=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the passages of 35 or more words that occur elsewhere."""
    found = remove_repeats(_read(spark, root, "documents"), window=35)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each document's words that lie in a 10-word window of a benchmark item."""
    found = find_benchmark(_read(spark, root, "documents"), _read(spark, root, "benchmark"), window=10)
    n_hit = F.size("hits").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Each document's licence phrases, and the labels of its phrases and notices."""
    found = scan_licenses(_read(spark, root, "documents"))
    labels = lambda places: F.transform(places, lambda p: p["label"])
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    starts = F.transform("phrases", lambda p: p["start"])
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(labels("phrases")).alias("base_labels"),
        joined(F.concat(labels("phrases"), labels("notices"))).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda p: p["sure"])), F.lit(0.0)).alias("score"))


def sized(docs: DataFrame) -> DataFrame:
    """(doc_id, size in words, sources) of documents that each have one source."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select("doc_id", size.cast("long").alias("size"), F.array("source").alias("sources"))


def one_two_three(names: list) -> dict:
    """Weights 1, 2, 3, 1, 2, 3 and so on, in the order of the names."""
    return {s: k % 3 + 1 for k, s in enumerate(names)}


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 1, 2, 3, repeating."""
    found = mix_sources(sized(_read(spark, root, "documents")), one_two_three, most=3)
    share = F.col("shares")[0]
    return found.select("doc_id", "size", share["size"].alias("source_size"), share["target"].alias("target"), "taken")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: CRC-32 of its id as text, modulo ``parts``, is ``part``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality; one in five documents is held out of training."""
    held_out = _held_out(5, 0)
    labels = _read(spark, root, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out)
    found = score_quality(_read(spark, root, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity; one in three documents is held out of training."""
    held_out = _held_out(3, 1)
    labels = _read(spark, root, "labels").select("doc_id", F.col("toxic").alias("label")).where(~held_out)
    found = score_toxicity(_read(spark, root, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Each document's chunk fingerprint, and how it compares with an edited text and with the next document."""
    found = fingerprint_edits(_read(spark, root, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                        "near_edited", "near_next")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each page as it reads from WARC archives that were just written."""
    path = f"{run_dir(spark, 'warc')}/archives"
    write_archives(_read(spark, root, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, counted from flat token files that were just written."""
    path = f"{run_dir(spark, 'tokens')}/flat"
    write_tokens(_read(spark, root, "documents"), path, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return count_tokens(spark, path)


def token_alignment(spark: SparkSession, root: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary lie over each document."""
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    found = align_tokenizers(_read(spark, root, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", groups).drop("groups")


def conversation_prefixes(conversations: DataFrame) -> DataFrame:
    """The prefix trie of conversations (conv_id, turns), with a digest of the conversations that end at each node."""
    paths = with_path(conversations).checkpoint()
    ends = sha256_of_ids(paths.select(F.col("sequence").alias("key"), F.col("conv_id").alias("id"))).withColumnRenamed("key", "sequence")
    return prefix_trie(paths).withColumnRenamed("saved_bytes", "saved_tokens").join(ends, "sequence", "left").drop("sequence").withColumn(
        "ends_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))).drop("sha256")


def text_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of equal numbers, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text).alias("digest"))
    return balance_shards(docs, F.col("digest"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
