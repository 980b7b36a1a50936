"""Read large files in blocks of bytes: Spark lists the files and deals out the blocks, tasks read only their ranges."""

from __future__ import annotations

import re
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_blocks(spark: SparkSession, path: str, size: int) -> DataFrame:
    """(path, start, end, length) of every block of up to ``size`` bytes of the files under ``path``; empty files have none."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where("length > 0").select("path", "length")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(size).cast("long")))
    blocks = files.select("path", starts.alias("start"), "length")
    return blocks.select("path", "start", F.least(F.col("start") + size, "length").alias("end"), "length").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "path", "start")


def open_file(path: str) -> BinaryIO:
    """Open a file by the path that Spark gives for it, in any store that Arrow can reach."""
    store, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return store.open_input_file(name)
