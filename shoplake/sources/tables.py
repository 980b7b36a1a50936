"""Declared schemas of the landed tables, and readers that never infer a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACTOR = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    # app messages as they land from the log topic, in arrival order
    "app_log": T.StructType([
        T.StructField("log_offset", T.LongType()),
        T.StructField("topic_part", T.IntegerType()),
        T.StructField("recv_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]),
    # row changes of the shop database, in commit order
    "db_changes": T.StructType([
        T.StructField("change_seq", T.LongType()),
        T.StructField("xid", T.LongType()),
        T.StructField("db_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("op_type", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("data", T.StringType()),
        T.StructField("old", T.StringType()),
    ]),
    "route_tables": T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("since_time", T.TimestampType()),
    ]),
    "provinces": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("iso_code", T.StringType()),
        T.StructField("iso_3166_2", T.StringType()),
    ]),
    "sku_info": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("spu_id", T.LongType()),
        T.StructField("spu_name", T.StringType()),
        T.StructField("tm_id", T.LongType()),
        T.StructField("tm_name", T.StringType()),
        T.StructField("category3_id", T.LongType()),
        T.StructField("category3_name", T.StringType()),
        T.StructField("sku_name", T.StringType()),
        T.StructField("sku_desc", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("weight", T.DoubleType()),
        T.StructField("is_sale", T.IntegerType()),
        T.StructField("create_time", T.StringType()),
    ]),
    "movie_docs": T.StructType([
        T.StructField("doc_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("actor_list", T.ArrayType(ACTOR)),
    ]),
    "doc_edits": T.StructType([
        T.StructField("edit_id", T.LongType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("actor_list", T.ArrayType(ACTOR)),
        T.StructField("edit_time", T.TimestampType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream: every new Parquet file under ``root`` that is named ``name*.parquet``, or that
    lies in a folder of such a name, as Spark writes a table."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reader.parquet(root)  # fails if there is no such folder, while a pattern may match nothing yet
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Align ``df`` to ``schema`` by column name: matching columns are cast to the target type,
    missing ones become typed nulls, and columns the schema does not name are dropped."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])
