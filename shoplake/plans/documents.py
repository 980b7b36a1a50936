"""Jobs over the searchable document set and its edit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import documents, search
from shoplake.session import run_dir
from shoplake.sources.tables import read_table


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movie_docs")


def _edits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "doc_edits")


def search_documents(spark: SparkSession, root: str, text: str = "red sea", min_score: float = 5.0,
                     page_no: int = 1, page_size: int = 1) -> DataFrame:
    return search.search_documents(_docs(spark, root), text, min_score, page_no, page_size)


def avg_score_by_actor(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return search.avg_score_by_actor(_docs(spark, root), k)


def doc_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Documents for every id the edit log names."""
    return documents.docs_by_ids(_docs(spark, root), _edits(spark, root))


def docs_by_actor_name(spark: SparkSession, root: str, actor_name: str = "Peca Tayano") -> DataFrame:
    return search.docs_by_actor_name(_docs(spark, root), actor_name)


def _written(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    out = run_dir(spark, name)
    rows.write.mode("overwrite").parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


def doc_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Documents after the index edits, written as a keyed table and read back."""
    return _written(spark, "doc_upsert", documents.upsert(_docs(spark, root), _edits(spark, root)))


def doc_append(spark: SparkSession, root: str) -> DataFrame:
    return documents.append_created(_docs(spark, root), _edits(spark, root))


def doc_partial_update(spark: SparkSession, root: str) -> DataFrame:
    """Documents after the update edits; edits for unknown ids are written to a failure report."""
    patched, unknown = documents.partial_update(_docs(spark, root), _edits(spark, root))
    unknown.write.mode("overwrite").parquet(run_dir(spark, "doc_update_failures"))
    return patched


def doc_update_where(spark: SparkSession, root: str, old_name: str = "红海", new_name: str = "赤色海湾") -> DataFrame:
    return documents.update_where_name(_docs(spark, root), old_name, new_name)


def doc_delete_by_id(spark: SparkSession, root: str) -> DataFrame:
    return documents.delete_by_ids(_docs(spark, root), _edits(spark, root))


def doc_index_state(spark: SparkSession, root: str) -> DataFrame:
    """The document set after replaying the whole edit log, written as a keyed table and read back."""
    return _written(spark, "doc_index_state", documents.replay(_docs(spark, root), _edits(spark, root)))
