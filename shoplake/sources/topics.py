"""Message-topic sources and sinks.

In production the app log and the change stream arrive on Kafka topics, and the split outputs
are published back to topics. These functions map a Kafka stream onto the landed ``app_log``
and ``db_changes`` shapes, so every job above runs unchanged on either source, and publish
(topic, value) rows. They need Spark's Kafka connector on the classpath; the file-backed path
(``tables.stream_table``) is the one exercised without it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.sources.sinks import KEY_BLOCK
from shoplake.sources.tables import SCHEMAS


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str | None = None) -> DataFrame:
    """A Kafka topic as a stream of raw records: key, value, topic, partition, offset, timestamp.

    ``starting_offsets`` is Kafka's JSON of per-partition offsets, or 'earliest' / 'latest';
    once the query has a checkpoint, the checkpoint decides where it resumes.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic))
    if starting_offsets:
        reader = reader.option("startingOffsets", starting_offsets)
    return reader.load()


# offsets count up in each partition; together with the partition's number they are unique in the topic
PARTITIONS = 1 << 12
# positions are that much further apart than offsets, and so are the blocks in which streams keep the positions they have written
TOPIC_KEY_BLOCK = KEY_BLOCK * PARTITIONS


def _position() -> Column:
    """A number of its own for every record of a topic, growing with the offset: offset * PARTITIONS + partition."""
    return F.col("offset").cast("bigint") * PARTITIONS + F.col("partition").cast("bigint")


def as_app_log(records: DataFrame) -> DataFrame:
    """Kafka records of the app-log topic in the landed ``app_log`` shape; ``log_offset`` is unique over partitions."""
    return records.select(
        _position().alias("log_offset"),
        F.col("partition").cast("int").alias("topic_part"),
        F.col("timestamp").cast("timestamp").alias("recv_time"),
        F.col("value").cast("string").alias("value"),
    )


CHANGE_ENVELOPE = T.StructType([
    T.StructField("database", T.StringType()), T.StructField("table", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("ts", T.LongType()),
    T.StructField("xid", T.LongType()), T.StructField("data", T.StringType()),
    T.StructField("old", T.StringType()),
])


def as_db_changes(records: DataFrame) -> DataFrame:
    """Kafka records of a binlog change topic (database, table, type, ts, xid, data, old) in the
    landed ``db_changes`` shape.

    The change sequence orders the changes of one partition. Changes of one row keep their order if the topic is
    keyed by the row's table and id, as ``keyed_messages`` does.
    """
    env = F.from_json(F.col("value").cast("string"), CHANGE_ENVELOPE)
    parsed = records.select(_position().alias("change_seq"), env.alias("e"))
    out = parsed.select(
        "change_seq", F.col("e.xid").alias("xid"), F.col("e.database").alias("db_name"),
        F.col("e.table").alias("table_name"), F.col("e.type").alias("op_type"), F.col("e.ts").alias("ts"),
        F.col("e.data").alias("data"), F.col("e.old").alias("old"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["db_changes"].fields])


def keyed_messages(routed: DataFrame, partitions: int = 4) -> DataFrame:
    """(change_seq, topic, msg_key, partition, value) of every routed fact change, replays once.

    The key is the id of the changed row. All messages of a key go to one partition of their topic; those without one are spread.
    """
    changes = routed.where(F.col("kind") == "fact").select(
        "change_seq", F.col("target").alias("topic"), F.col("id").cast("string").alias("msg_key"), F.col("data").alias("value")).dropDuplicates(["change_seq"])
    drawn = F.pmod(F.xxhash64(F.coalesce("msg_key", F.col("change_seq").cast("string"))), F.lit(partitions)).cast("int")
    return changes.select("change_seq", "topic", "msg_key", drawn.alias("partition"), "value")


def write_messages(messages: DataFrame, path: str) -> None:
    """Write keyed messages to files, a folder for each topic and partition in which files and their rows follow change_seq.

    Ranges of changes, not whole partitions, are sorted in a task each.
    """
    place = ["topic", "partition", "change_seq"]
    messages.repartitionByRange(*place).sortWithinPartitions(*place).write.mode("overwrite").partitionBy("topic", "partition").parquet(path)


def publish_topics(messages: DataFrame, servers: str) -> None:
    """Publish keyed messages to Kafka, each to the topic and partition it names; one task sends all messages of a key, in order."""
    ordered = messages.repartition("topic", "msg_key").sortWithinPartitions("topic", "msg_key", "change_seq")
    (ordered.select("topic", "partition", F.col("msg_key").alias("key"), "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).save())
