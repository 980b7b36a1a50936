"""Jobs over the landed change stream: validation, routing, snapshots and the order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import cdc, history, lifecycle, orders
from shoplake.session import ensure_utc, run_dir
from shoplake.sources.sinks import merge_partitions, read_partitioned, upsert_partitions
from shoplake.sources.db_changes import change_status, normalize_changes, route_changes
from shoplake.sources.tables import read_table
from shoplake.sources.topics import keyed_messages, write_messages


def normalized_changes(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return normalize_changes(read_table(spark, root, "db_changes"))


def routed_changes(spark: SparkSession, root: str) -> DataFrame:
    return route_changes(normalized_changes(spark, root), read_table(spark, root, "route_tables"))


def ingest_db_changes(spark: SparkSession, root: str) -> DataFrame:
    """Classify every distinct change as ok, skip or reject; rejects go whole to a quarantine folder."""
    out = run_dir(spark, "ingest_db_changes")
    norm = normalized_changes(spark, root)
    status = change_status(norm)
    status.write.mode("overwrite").parquet(f"{out}/status")
    rejected = status.where(F.col("status") == "reject").select("change_seq", "reason")
    (norm.drop("op", "is_object", "id_text", "id", "event_time").dropDuplicates(["change_seq"])
     .join(rejected, "change_seq")
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    return spark.read.schema(status.schema).parquet(f"{out}/status")


def cdc_routes(spark: SparkSession, root: str) -> DataFrame:
    """(kind, change_seq, op, id, target) of every routed change, replays once."""
    return (routed_changes(spark, root).select("kind", "change_seq", "op", "id", "target")
            .dropDuplicates(["kind", "change_seq"]))


def dim_snapshot(spark: SparkSession, root: str, deletes: str = "apply") -> DataFrame:
    """Current row of every dimension, written as a keyed table and read back."""
    out = f"{run_dir(spark, 'dim_snapshot')}/{deletes}"
    rows = cdc.dim_snapshot(routed_changes(spark, root), deletes)
    upsert_partitions(spark, rows, out, "dim_table", ["dim_table", "id"], version="change_seq", unique=True)
    return read_partitioned(spark, out, rows.schema).select("dim_table", "id", "data", "op", "change_seq")


def user_dim_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return cdc.user_dimension(cdc.dim_snapshot(routed_changes(spark, root), "apply"))


def order_header_facts(spark: SparkSession, root: str) -> DataFrame:
    return cdc.order_header_facts(routed_changes(spark, root))


def order_line_facts(spark: SparkSession, root: str) -> DataFrame:
    return cdc.order_line_facts(routed_changes(spark, root))


def order_sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Headers and lines, one row per id (the original insert), from one routing pass."""
    headers, lines, _ = cdc.order_inputs(routed_changes(spark, root))
    return headers, lines


def order_wide_frame(spark: SparkSession, root: str) -> DataFrame:
    """The order-wide rows, not yet written; the change log is read once for all its inputs."""
    headers, lines, users = cdc.order_inputs(routed_changes(spark, root))
    return orders.order_wide(headers, lines, users, read_table(spark, root, "provinces"))


def order_wide_batch(spark: SparkSession, root: str) -> DataFrame:
    """Order-wide table written partitioned by create_date and keyed by detail_id, read back."""
    out = run_dir(spark, "order_wide")
    wide = order_wide_frame(spark, root)
    upsert_partitions(spark, wide, out, "create_date", ["detail_id"], unique=True)
    return read_partitioned(spark, out, wide.schema).select(*orders.WIDE_COLUMNS)


def order_pairing(spark: SparkSession, root: str) -> DataFrame:
    headers, lines = order_sides(spark, root)
    return orders.order_pairing(headers, lines)


def order_join_misses(spark: SparkSession, root: str) -> DataFrame:
    return orders.join_misses(order_pairing(spark, root))


def order_status_flow(spark: SparkSession, root: str) -> DataFrame:
    """Daily order status moves (unpaid to paid, paid to finished, unpaid to cancelled, ...)
    from the routed order-header updates, for the operations dashboard."""
    return orders.status_transitions(routed_changes(spark, root))


def payment_latency(spark: SparkSession, root: str) -> DataFrame:
    """Minutes from order creation to payment, per payment day and order province."""
    headers, payments = cdc.headers_and_payments(routed_changes(spark, root))
    return orders.payment_latency(headers, payments, read_table(spark, root, "provinces"))


def status_dwell_time(spark: SparkSession, root: str) -> DataFrame:
    """How long orders stay in each status before their next move, per day."""
    headers = routed_changes(spark, root).where(
        (F.col("kind") == "fact") & (F.col("table_name") == "order_info") & F.col("op").isin("I", "U"))
    return orders.status_dwell_time(headers)


def merge_orders(spark: SparkSession, routed: DataFrame, table: str) -> DataFrame:
    """Merge landed changes into the stored order states at ``table``; returns the current state of every order."""
    states = lifecycle.order_states(lifecycle.order_changes(routed))
    merge_partitions(spark, states, table, ["block"], lifecycle.merge_states)
    return lifecycle.lifecycle(read_partitioned(spark, table, states.schema))


def order_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Status, amount and payment, cancellation and finishing times of every order, from all its changes."""
    return merge_orders(spark, routed_changes(spark, root), f"{run_dir(spark, 'order_lifecycle')}/orders")


def merge_user_history(spark: SparkSession, routed: DataFrame, table: str) -> DataFrame:
    """Merge landed changes into the stored history at ``table``; returns all versions of all users."""
    changes = history.user_changes(routed)
    merge_partitions(spark, changes, table, ["block"], history.with_periods)
    return history.user_history(read_partitioned(spark, table, changes.schema))


def user_dim_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per version of a user with its period of validity, for reports as of a past time."""
    return merge_user_history(spark, routed_changes(spark, root), f"{run_dir(spark, 'user_dim_history')}/users")


def publish_changes(spark: SparkSession, root: str, partitions: int = 4) -> DataFrame:
    """Every routed fact change as a message keyed by its row's id, written to one output per topic and read back."""
    path = f"{run_dir(spark, 'publish_changes')}/topics"
    messages = keyed_messages(routed_changes(spark, root), partitions)
    write_messages(messages, path)
    return spark.read.schema(messages.schema).parquet(path).select(*messages.columns)
