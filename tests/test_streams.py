"""Streams against batch: the same rows whether the data arrives at once, in several
micro-batches, with replayed blocks, or across a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplake.operators import logsplit
from shoplake.operators.dau import DAU_COLUMNS
from shoplake.plans import  dau as dau_jobs
from shoplake.sources import sinks
from shoplake.sources.app_log import parse_messages
from shoplake.sources.tables import SCHEMAS, read_table
from shoplake.streaming import dau as dau_stream

ONE_PASS = {"availableNow": True}


def split_files(src: Path, name: str, folder: Path, key: str, parts: int, replay: bool) -> list[Path]:
    """Cut a landed table into ``parts`` files in key order, plus a replay of the first block."""
    table = pq.read_table(src / f"{name}.parquet").sort_by(key)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = folder / f"{name}-{i:03d}.parquet"
        pq.write_table(chunk, p)
        paths.append(p)
    if replay:
        p = folder / f"{name}-{parts:03d}.parquet"
        pq.write_table(table.slice(0, n // (2 * parts)), p)
        paths.append(p)
    return paths


@pytest.fixture(scope="module")
def part_files(data_root) -> str:
    """The landed tables as Spark writes them: a folder of part files each."""
    root = Path(tempfile.mkdtemp(prefix="parts-"))
    for name in ("app_log", "db_changes", "route_tables", "provinces"):
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        (root / f"{name}.parquet").mkdir()
        half = table.num_rows // 2
        for i, part in enumerate((table.slice(0, half), table.slice(half))):
            pq.write_table(part, root / f"{name}.parquet" / f"part-{i:05d}.parquet")
    return str(root)


def keys(df, cols):
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return rows


def brute_force_dau(spark, root, lateness_ms=48 * 3_600_000):
    parsed = parse_messages(read_table(spark, root, "app_log"))
    stamps = sorted({(r.log_offset, r.ts) for r in parsed.where(F.col("ts").isNotNull())
                     .select("log_offset", "ts").collect()})
    max_before, running = {}, None
    for off, ts in stamps:
        max_before[off] = running
        running = ts if running is None else max(running, ts)
    views = logsplit.entry_pages(logsplit.page_view_log(parsed)).where(F.col("mid").isNotNull()).collect()
    first = {}
    for v in sorted(views, key=lambda v: v.log_offset):
        m = max_before.get(v.log_offset)
        if m is not None and v.ts < m - lateness_ms:
            continue
        day = dt.datetime.fromtimestamp(v.ts / 1000, dt.timezone.utc)
        key = (v.mid, day.strftime("%Y-%m-%d"))
        if key not in first:
            first[key] = (v.ts, day.strftime("%H"))
    return first


def applog_stage_counts(spark, root):
    return dau_jobs.dau_stage_counts(spark, root).collect()


def landed(spark, *values):
    """App messages made up for a test, in arrival order."""
    rows = [(i, 0, dt.datetime(2026, 3, 2, 12), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMAS["app_log"])


MADE_UP = ('{"common":{"mid":"m1"},"page":{"page_id":"home"},"ts":1772409630687}',
           '{"common":{"mid":"m2"},"page":{"page_id":"home"},"ts":1772409630688}', "no json")


def memory_use(monkeypatch, module, name):
    """Whether the messages that a step of ``module`` is given are held in memory, noted per call."""
    step, held = getattr(module, name), []
    monkeypatch.setattr(module, name, lambda parsed, *args: held.append(parsed.storageLevel.useMemory) or step(parsed, *args))
    return held


def test_dau_batch_leaves_memory_to_its_sorts(spark, sf001, monkeypatch):
    out = tempfile.mkdtemp(prefix="dau-")
    held = memory_use(monkeypatch, dau_stream, "on_time_entries")
    users = spark.createDataFrame([], "id BIGINT, gender STRING, birthday DATE")
    dau_stream.process_batch(spark, landed(spark, *MADE_UP), 0, out, lambda: users, lambda: read_table(spark, sf001, "provinces"))
    assert held == [False]
    assert [tuple(r) for r in dau_stream.hourly_devices(spark, out).collect()] == [("2026-03-02", "00", 2)]
    assert not list(Path(out).glob("_staging/*"))


def test_dau_batch_broadcasts_no_rows_per_message(spark, tmp_path):
    with sinks.staged(spark, parse_messages(landed(spark, *MADE_UP)), str(tmp_path)) as parsed:
        entries = dau_stream.on_time_entries(parsed, None)
        plan = dau_stream.batch_stage_counts(parsed, entries)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"(\w+Join) \[log_offset", plan) == ["SortMergeJoin"] * 2
