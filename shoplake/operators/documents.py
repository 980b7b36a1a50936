"""Keyed writes to a document set: fetch, upsert, append, partial update, conditional update,
delete, and a replay of a whole edit log.

Edits apply in order of ``edit_time`` then ``edit_id``. Every rule is a set operation over
the document and edit tables (joins and per-key aggregation), so an edit log of any length is
applied in one pass; "the last edit wins" becomes a max over an ordering struct, which Spark
combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_COLUMNS = ["doc_id", "name", "score", "actor_list"]
FIELDS = ["name", "score", "actor_list"]


def _order() -> Column:
    return F.struct("edit_time", "edit_id")


def generated_doc_id(edit_id: Column) -> Column:
    """A deterministic id for a created document: the same edit always gets the same id, so a
    retried task never invents a second one. A SHA-256 digest cannot meet an existing id in practice."""
    return F.concat(F.lit("gen-"), F.sha2(F.concat(F.lit("create:"), edit_id.cast("string")), 256))


def docs_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose doc_id is one of ``ids.doc_id`` (exact text); unknown ids give nothing."""
    return docs.join(ids.where(F.col("doc_id").isNotNull()).select("doc_id"), "doc_id", "left_semi")


def latest_edit(edits: DataFrame) -> DataFrame:
    """The last edit per doc_id, by (edit_time, edit_id)."""
    agg = edits.groupBy("doc_id").agg(F.max(F.struct(_order().alias("o"), *FIELDS)).alias("_last"))
    return agg.select("doc_id", *[F.col(f"_last.{f}").alias(f) for f in FIELDS])


def upsert(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Replace or insert whole documents from 'index' edits; the last one per id wins, nulls included."""
    index = latest_edit(edits.where((F.col("op") == "index") & F.col("doc_id").isNotNull()))
    return docs.join(index.select("doc_id"), "doc_id", "left_anti").select(*DOC_COLUMNS).unionByName(
        index.select(*DOC_COLUMNS))


def created_docs(edits: DataFrame) -> DataFrame:
    """New documents of the 'create' edits, each under a generated id, with its source edit."""
    return edits.where(F.col("op") == "create").select(
        generated_doc_id(F.col("edit_id")).alias("doc_id"), *FIELDS, F.col("edit_id").alias("source_edit_id"))


def append_created(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Add a new document under a generated id for every 'create' edit; not idempotent by design."""
    return docs.select(*DOC_COLUMNS, F.lit(None).cast("bigint").alias("source_edit_id")).unionByName(
        created_docs(edits))


def field_updates(updates: DataFrame) -> DataFrame:
    """Per doc_id, the last non-null value of each field among ``updates`` (null when none set it)."""
    aggs = [F.max(F.when(F.col(f).isNotNull(), F.struct(_order().alias("o"), F.col(f).alias("v")))).alias(f"_{f}")
            for f in FIELDS]
    return updates.groupBy("doc_id").agg(*aggs).select(
        "doc_id", *[F.col(f"_{f}.v").alias(f"new_{f}") for f in FIELDS])


def _apply_fields(base: DataFrame, patch: DataFrame) -> DataFrame:
    j = base.join(patch, "doc_id", "left")
    return j.select("doc_id", *[F.coalesce(F.col(f"new_{f}"), F.col(f)).alias(f) for f in FIELDS])


def partial_update(docs: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply 'update' edits field by field to existing documents.

    Returns the updated documents and the update edits whose doc_id no document has.
    """
    updates = edits.where(F.col("op") == "update")
    patched = _apply_fields(docs.select(*DOC_COLUMNS), field_updates(updates))
    unknown = updates.join(docs.select("doc_id"), "doc_id", "left_anti")
    return patched.select(*DOC_COLUMNS), unknown


def update_where_name(docs: DataFrame, old_name: str, new_name: str) -> DataFrame:
    """Set ``name`` to ``new_name`` on every document whose name is exactly ``old_name``."""
    return docs.withColumn("name", F.when(F.col("name") == old_name, F.lit(new_name)).otherwise(F.col("name")))


def delete_by_ids(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Remove documents named by 'delete' edits; unknown ids change nothing."""
    deleted = edits.where((F.col("op") == "delete") & F.col("doc_id").isNotNull()).select("doc_id")
    return docs.join(deleted, "doc_id", "left_anti")


def replay(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """The document set after applying the whole edit log in order.

    Per id, the last 'index' or 'delete' edit resets the document (to the indexed one, or to
    absent); only 'update' edits after that reset still apply, and only if the document exists
    then. Without a reset, updates apply to the original document. 'create' edits add new
    documents under generated ids.
    """
    keyed = edits.where(F.col("doc_id").isNotNull())
    resets = keyed.where(F.col("op").isin("index", "delete")).groupBy("doc_id").agg(
        F.max(F.struct(_order().alias("o"), F.col("op"), *FIELDS)).alias("_r"))
    resets = resets.select("doc_id", F.col("_r.o").alias("_reset_o"), F.col("_r.op").alias("_reset_op"),
                           *[F.col(f"_r.{f}").alias(f"_reset_{f}") for f in FIELDS])

    base = docs.select(*DOC_COLUMNS).join(resets, "doc_id", "full_outer")
    base = base.where(F.col("_reset_op").isNull() | (F.col("_reset_op") == "index")).select(
        "doc_id", "_reset_o",
        *[F.when(F.col("_reset_op") == "index", F.col(f"_reset_{f}")).otherwise(F.col(f)).alias(f) for f in FIELDS])

    updates = keyed.where(F.col("op") == "update").withColumn("_o", _order())
    late = updates.join(base.select("doc_id", "_reset_o"), "doc_id", "inner").where(
        F.col("_reset_o").isNull() | (F.col("_o") > F.col("_reset_o")))
    current = _apply_fields(base.drop("_reset_o"), field_updates(late.drop("_o", "_reset_o")))
    current = current.select(*DOC_COLUMNS, F.lit(None).cast("bigint").alias("source_edit_id"))
    return current.unionByName(created_docs(edits))
