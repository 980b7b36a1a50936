"""Keyed writes to date-partitioned Parquet tables.

Plain Parquet has no MERGE, so a keyed write touches only the partitions its rows fall in:
it reads those partitions, merges the new rows by key, writes the merged partitions to a
staging folder, and then overwrites exactly those partitions from the staging copy (dynamic
partition overwrite). Writing the same rows twice gives the same table, so a retried batch,
or a restarted stream that replays its last batch, changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# keys of written rows are kept in folders of so many consecutive keys, unless the keys of a source lie further apart
KEY_BLOCK = 1_000_000


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right under ``path``; none if it does not exist."""
    fs, hpath = _fs_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this module created earlier in the same call."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with its declared schema, so partition values stay text."""
    return spark.read.schema(schema).parquet(path)


def in_partitions(rows: DataFrame, parts: list[str]) -> Column:
    """The partitions that ``rows`` fall in, as a literal condition, so that a scan lists and reads only these."""
    touched = rows.select(*parts).distinct().collect()
    return reduce(lambda a, b: a | b, [
        reduce(lambda a, b: a & b, [F.col(c).isNull() if r[c] is None else F.col(c) == F.lit(r[c]) for c in parts])
        for r in touched], F.lit(False))


def _replace(spark: SparkSession, rows: DataFrame, path: str, parts: list[str]) -> None:
    """Overwrite the partitions of ``rows``, which may be read from these very partitions: a staging copy comes between."""
    staging = f"{path}/_staging/{uuid.uuid4().hex}"
    rows.write.mode("overwrite").partitionBy(*parts).parquet(staging)
    read_partitioned(spark, staging, rows.schema).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
    remove_own(spark, staging)


@contextmanager
def staged(spark: SparkSession, rows: DataFrame, path: str) -> Iterator[DataFrame]:
    """``rows`` as files under ``path``, removed at the end: what reads them several times computes them once.

    Unlike a cached frame they take no memory from the sorts and joins that read them, however large they are.
    """
    staging = f"{path}/_staging/{uuid.uuid4().hex}"
    try:
        rows.write.parquet(staging)
        yield read_partitioned(spark, staging, rows.schema)
    finally:
        remove_own(spark, staging)


def merge_partitions(spark: SparkSession, rows: DataFrame, path: str, parts: list[str],
                     merge: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the partitions that ``rows`` fall in by ``merge`` of their stored and new rows.

    ``merge`` keeps the columns. If it gives the same rows whatever the order, and however often a row is given, then
    rows may be merged late, out of order or again.
    """
    if exists(spark, path):
        stored = read_partitioned(spark, path, rows.schema).where(in_partitions(rows, parts))
        _replace(spark, merge(stored.unionByName(rows)), path, parts)
    else:
        merge(rows).write.mode("overwrite").partitionBy(*parts).parquet(path)


def largest_version(rows: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Of each key the row with the largest ``version``."""
    newest = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return rows.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank")


def upsert_partitions(spark: SparkSession, rows: DataFrame, path: str, partition_col: str | list[str],
                      keys: list[str], keep: str = "new", version: str | None = None, unique: bool = False) -> None:
    """Merge ``rows`` into the table at ``path`` by ``keys`` within their partitions.

    ``keep='new'`` replaces stored rows that share a key (an upsert) by rewriting the touched
    partitions; ``keep='old'`` only appends keys the table does not have yet (first write wins),
    leaving stored files untouched. With ``version`` an upsert keeps, of all stored and new rows of a
    key, the one with the largest value in that column, so rows may come in any order. Without it new rows
    are de-duplicated by key first; ``unique`` says that they have no repeated keys, which saves that shuffle.
    """
    if keep not in ("new", "old"):
        raise ValueError("keep must be 'new' or 'old'")
    parts = [partition_col] if isinstance(partition_col, str) else list(partition_col)
    if not unique:
        rows = largest_version(rows, keys, version) if version else rows.dropDuplicates(keys)
    if not exists(spark, path):
        rows.write.mode("overwrite").partitionBy(*parts).parquet(path)
        return
    stored = read_partitioned(spark, path, rows.schema).where(in_partitions(rows, parts))
    if keep == "old":
        # first write wins: only keys the table lacks are appended; stored files stay as they are,
        # and a re-run finds its rows already stored and appends nothing
        rows.join(stored.select(*keys), keys, "left_anti").write.mode("append").partitionBy(*parts).parquet(path)
    elif version:
        _replace(spark, largest_version(stored.unionByName(rows), keys, version), path, parts)
    else:
        _replace(spark, stored.join(rows.select(*keys), keys, "left_anti").unionByName(rows), path, parts)


def append_rows(rows: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Plain insert: repeating it adds the rows again."""
    w = rows.write.mode("append")
    if partition_col:
        w = w.partitionBy(partition_col)
    w.parquet(path)


def write_batch(rows: DataFrame, path: str, batch_id: int, partition_col: str | None = None) -> None:
    """Write one micro-batch's rows under ``path/batch=<id>``, replacing an earlier attempt of the
    same batch, so a re-run batch never adds rows twice."""
    w = rows.write.mode("overwrite")
    if partition_col:
        w = w.partitionBy(partition_col)
    w.parquet(f"{path}/batch={batch_id:012d}")


def read_folders(spark: SparkSession, path: str, schema: str | T.StructType, part: str, values: list) -> DataFrame:
    """The partitions of ``values`` only: no others are listed, so the cost does not grow with the table."""
    found = [p for p in (f"{path}/{part}={v}" for v in values) if exists(spark, p)]
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(empty.schema).option("basePath", path).parquet(*found).select(*empty.columns) if found else empty


def insert_batch(spark: SparkSession, rows: DataFrame, path: str, part: str, keys: list[str], batch_id: int) -> DataFrame:
    """Add those of a batch's ``rows`` whose ``keys`` no other batch has stored in their partition; returns them, read back.

    ``rows`` are unique by ``keys``. They go to folders of their batch, which a re-run replaces, so it finds the same rows new.
    """
    values = [r[0] for r in rows.select(part).distinct().collect()]
    schema = T.StructType([*rows.schema.fields, T.StructField("batch", T.LongType())])
    stored = read_folders(spark, path, schema, part, values).where(F.col("batch") != batch_id)
    fresh = rows.join(stored.select(part, *keys), [part, *keys], "left_anti").select(*rows.columns).withColumn("batch", F.lit(batch_id))
    fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part, "batch").parquet(path)
    return read_folders(spark, path, schema, part, [f"{v}/batch={batch_id}" for v in values])


def unseen(spark: SparkSession, rows: DataFrame, key: str, path: str, batch_id: int, block: int = KEY_BLOCK) -> DataFrame:
    """Rows, one per ``key``, whose key no other batch has recorded under ``path``, however late they come.

    Keys are whole numbers that grow over time; only the blocks of ``block`` numbers that the batch's keys fall in are read.
    """
    blocks = [r[0] for r in rows.select(F.expr(f"{key} div {block}")).distinct().collect()]
    seen = read_folders(spark, path, f"{key} BIGINT, block BIGINT, batch BIGINT", "block", blocks)
    return rows.dropDuplicates([key]).join(seen.where(F.col("batch") != batch_id).select(key), key, "left_anti")


def record_keys(rows: DataFrame, key: str, path: str, batch_id: int, block: int = KEY_BLOCK) -> None:
    """Record the keys of a batch once its rows are written; a re-run batch replaces what it recorded."""
    (rows.select(key, F.expr(f"{key} div {block}").alias("block"), F.lit(batch_id).alias("batch"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("block", "batch").parquet(path))


def write_keyed(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Write a whole table keyed by ``keys``, one row per key; replaces what was there."""
    rows.dropDuplicates(keys).write.mode("overwrite").parquet(path)


def read_day(spark: SparkSession, path: str, schema: T.StructType, date_col: str, date: str) -> DataFrame:
    """One day of a day-partitioned table; an absent table gives an empty frame, not an error."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_partitioned(spark, path, schema).where(F.col(date_col) == date)
