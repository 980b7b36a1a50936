"""Document writes against a sequential replay of the edit log in plain Python."""

from __future__ import annotations

import datetime as dt

from shoplake.operators import documents
from shoplake.plans import documents as jobs
from shoplake.sources.tables import SCHEMAS, read_table


def replay_in_python(docs, edits):
    state = {d.doc_id: {"name": d.name, "score": d.score, "actor_list": d.actor_list, "src": None} for d in docs}
    created = []
    for e in sorted(edits, key=lambda e: (e.edit_time, e.edit_id)):
        if e.op == "index" and e.doc_id is not None:
            state[e.doc_id] = {"name": e.name, "score": e.score, "actor_list": e.actor_list, "src": None}
        elif e.op == "update" and e.doc_id in state:
            for f in ("name", "score", "actor_list"):
                if getattr(e, f) is not None:
                    state[e.doc_id][f] = getattr(e, f)
        elif e.op == "delete":
            state.pop(e.doc_id, None)
        elif e.op == "create":
            created.append(e.edit_id)
    return state, created


def as_docs(rows):
    return {r.doc_id: (r.name, r.score, [tuple(a) for a in r.actor_list] if r.actor_list is not None else None)
            for r in rows}


def test_replay_matches_python(spark, data_root):
    for folder in ("sf0.01", "odd"):
        root = str(data_root / folder)
        docs = read_table(spark, root, "movie_docs").collect()
        edits = read_table(spark, root, "doc_edits").collect()
        state, created = replay_in_python(docs, edits)
        got = jobs.doc_index_state(spark, root).collect()
        kept = [r for r in got if r.source_edit_id is None]
        assert as_docs(kept) == {k: (v["name"], v["score"],
                                     [tuple(a) for a in v["actor_list"]] if v["actor_list"] is not None else None)
                                 for k, v in state.items()}
        new = [r for r in got if r.source_edit_id is not None]
        assert sorted(r.source_edit_id for r in new) == sorted(created)
        assert len({r.doc_id for r in got}) == len(got)


def test_append_is_unique_and_not_idempotent(spark, sf001):
    once = jobs.doc_append(spark, sf001)
    rows = once.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    edits = read_table(spark, sf001, "doc_edits")
    twice = documents.append_created(once.drop("source_edit_id"), edits).collect()
    assert len(twice) == len(rows) + edits.where("op = 'create'").count()


def test_upsert_twice_changes_nothing(spark, sf001):
    docs = read_table(spark, sf001, "movie_docs")
    edits = read_table(spark, sf001, "doc_edits")
    once = documents.upsert(docs, edits)
    twice = documents.upsert(once, edits)
    assert as_docs(once.collect()) == as_docs(twice.collect())


def test_partial_update_reports_unknown_ids(spark):
    # documents and edits made up for the test
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    docs = spark.createDataFrame([("a", "Red", 5.0, [(1, "X")]), ("b", None, None, None)], SCHEMAS["movie_docs"])
    edits = spark.createDataFrame([
        (1, "a", "update", None, 7.0, None, t0),
        (2, "a", "update", "Blue", None, None, t0),
        (3, "zz", "update", "Ghost", 1.0, None, t0),
        (0, "a", "update", "Green", 2.0, None, t0 + dt.timedelta(seconds=1)),
    ], SCHEMAS["doc_edits"])
    patched, unknown = documents.partial_update(docs, edits)
    assert as_docs(patched.collect()) == {"a": ("Green", 2.0, [(1, "X")]), "b": (None, None, None)}
    assert [r.edit_id for r in unknown.collect()] == [3]
