"""Text preparation operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from shoplake.llm.license_texts import signatures
from shoplake.llm import boosting, chunks, components, decontaminate, licenses, mixing, quality, simhash, substrings, tokens, toxicity, warc, words

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})
#: Columns whose names the operators use inside; they must not get in the way.
CLASHES = "key string, anchor string, hits string, count string, label string"


def made_up(seed: int = 3, rows: int = 60) -> list[tuple[int, str | None]]:
    """Invented texts over a small vocabulary, with copies, shared passages, nulls, an empty and a very long text."""
    draw = random.Random(seed)
    word = lambda: draw.choice(["a", "Bee", "sea", "dée", "e1", "f-g", "x" * 300, " z"])
    passage = " ".join(word() for _ in range(12))
    texts = [" ".join(word() for _ in range(draw.randrange(40))) for _ in range(rows)]
    texts[5], texts[6], texts[7] = texts[8], texts[8] + "\n" + passage, passage + "\t " + texts[9]
    return [*enumerate([*texts, None, "", " \n", " ".join(word() for _ in range(4000))])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, *["odd"] * 5) for i, t in made_up()]
    return spark.createDataFrame(rows + rows[3:4], f"doc_id long, text string, {CLASHES}")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_words_match_the_expressions():
    for alphabet, pattern, lower in ((words.SPACED, r"[^\x20\x09-\x0D]+", False), (words.LETTERS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", True)):
        for _, text in made_up():
            text = text or ""
            assert [w.decode() for w in alphabet.words(text.encode())] == re.findall(pattern, text.translate(LOWER) if lower else text)


def test_repeated_passages(docs, none):
    n, rows = 10, [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    seen = Counter(tuple(w[i:i + n]) for _, w in rows for i in range(len(w) - n + 1))
    expected = []
    for doc, w in rows:
        gone = {k for i in range(len(w) - n + 1) if seen[tuple(w[i:i + n])] > 1 for k in range(i, i + n)}
        expected.append((doc, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    found = [(r.doc_id, r.n_words, sum(s.end - s.start for s in r.removed), r.kept) for r in substrings.remove_repeats(docs, n).collect()]
    assert sorted(found) == sorted(expected)
    assert any(r[2] for r in expected)
    assert substrings.remove_repeats(none, n).count() == 0


@pytest.mark.parametrize("block_items", [2, 5000])
def test_benchmark_search(spark, docs, none, block_items):
    n, split = 5, lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    texts = dict(made_up())
    items = [(1, " ".join(split(texts[8])[:9])), (2, "BEE sea"), (3, None), (4, "..."), (None, texts[9]), (1, "not there at all")]
    patterns = {}
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - n + 1) if w else 0):
            patterns.setdefault(tuple(w[i:i + n]), set()).add(str(item))
    found = decontaminate.find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"), n, block_items).collect()
    assert len(found) == docs.count()
    for r in found:
        w, hits, owners = split(texts[r.doc_id]), set(), set()
        for p, own in patterns.items():
            for i in range(len(w) - len(p) + 1):
                if tuple(w[i:i + len(p)]) == p:
                    hits.update(range(i, i + len(p)))
                    owners |= own
        assert (r.n_words, r.hits, r["items"]) == (len(w), sorted(hits), sorted(owners))
    assert decontaminate.find_benchmark(none, spark.createDataFrame(items, "item_id long, text string"), n).count() == 0


def test_fingerprints_by_definition(docs, none):
    for r in simhash.fingerprints(docs).collect():
        w = (dict(made_up())[r.doc_id] or "").translate(LOWER).encode().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        assert r.fingerprint % (1 << 64) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("crowded", [0, 64])
def test_links_connect_what_all_pairs_would(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(6)}
    while len(prints) < 150:
        flipped = draw.choice(sorted(prints))
        for _ in range(draw.choice([1, 2, 3, 4])):
            flipped ^= 1 << draw.randrange(64)
        prints.add(flipped)
    prints = sorted(prints)
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    found = components.connected_components(simhash.link(spark.createDataFrame(rows, "node long, fingerprint long")))
    named = {r.node: r.component for r in found.collect()}
    assert [named.get(i, i) for i in range(len(prints))] == group
    assert len(set(group)) > 6


def test_chain_is_one_component(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.component for r in components.connected_components(links).collect()} == {0}


def test_edits_keep_their_chunks(docs, none):
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()))
    found = sorted((r.doc_id, r.n_chars, r.edited) for r in chunks.fingerprint_edits(docs, 4).collect())
    expected = [(d, len(t), t[:len(t) - len(t) // 2] + u[:len(t) // 2]) for (d, t), (_, u) in zip(rows, rows[1:] + rows[:1])]
    assert found == sorted(expected)
    text = " ".join(str(random.Random(1).random()) for _ in range(300)).encode() + bytes(random.Random(2).choices(range(97, 123), k=9000))
    assert sum(len(text[a:b]) for a, b in zip([0, *chunks.boundaries(text)], chunks.boundaries(text))) == len(text)
    assert chunks.containment(chunks.chunks(text), chunks.chunks(b"inserted" + text)) > 0.9
    assert (chunks.containment({}, {}), chunks.containment({}, {1: 2}), chunks.containment({1: 2}, {})) == (1, 0, 0)
    assert chunks.fingerprint_edits(none, 4).count() == 0


def test_licences(spark, none):
    texts = ["Released under the MIT License.", "mit license MIT-license", "the General Public License, version 3", "permit license", None, "",
             "SPDX-License-Identifier: CC-BY-NC-4.0", "Apache License, Version 2.0 applies"]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [[p.start for p in found[i].phrases] for i in range(8)] == [[3], [0, 2], [1], [], [], [], [], [0]]
    assert [sorted({p.label for p in found[i].notices}) for i in range(8)] == [["mit"], ["mit"], ["gpl-3.0"], [], [], [], ["cc-by-nc"], ["apache-2.0"]]
    assert [found[i].n_words for i in (0, 3, 4, 5)] == [5, 2, 0, 0]
    assert len(licenses.rules()) > 200
    assert licenses.scan_licenses(none).count() == 0


def test_licences_across_lines_and_signs(spark):
    texts = {"All rights\nreserved": "proprietary", "in the public-domain": "public-domain", "Creative\nCommons  Attribution": "cc-by", "0BSD": "0bsd",
             "_CC-BY-SA_": "cc-by-sa", "the Expat License": "mit"}
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [[p.label for p in r.notices] for r in sorted(found, key=lambda r: r.doc_id)] == [[label] for label in texts.values()]


#: Opening sentences of licences, as files quote them without a name.
QUOTED = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files": "mit",
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions are met:": "bsd",
    "you may not use this file except in compliance with the License.": "apache-2.0",
    "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
    "This is free and unencumbered software released into the public domain.": "public-domain",
    "You must give appropriate credit, provide a link to the license, and indicate if changes were made": "cc-by",
}


def test_licences_known_by_their_sentences(spark):
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(QUOTED)), "doc_id long, text string")).collect()
    assert [{p.label for p in r.notices} for r in sorted(found, key=lambda r: r.doc_id)] == [{label} for label in QUOTED.values()]
    for label, keyword, pattern in signatures():
        assert re.compile(pattern) and keyword in pattern, label


def test_licences_against_plain_patterns(spark):
    """Every rule tried on every text by a plain search, with suppression by comparing all pairs."""
    draw, parts = random.Random(6), [*QUOTED, "MIT License", "released under the MIT license", "SPDX-License-Identifier: MIT", "GNU general public license version 3",
                                     "and", "the license", "all rights reserved", "é"]
    rows = [(i, " ".join(draw.choice(parts) for _ in range(draw.randrange(7))), 1, "odd") for i in range(60)] + [(7, None, 1, ""), (7, " word " * 30000 + "mit license", 1, "")]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, priority int, words string")
    expected = []
    for doc, text, *_ in rows + rows[:1]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        joined, places = " ".join(words), set()
        for label, _, pattern, priority, _, _ in licenses.rules():
            for m in re.finditer(pattern, joined):
                start = joined.count(" ", 0, m.start())
                places.add((start, start + m.group().count(" ") + 1, priority, label))
        inside = lambda p, q: q[0] <= p[0] and p[1] <= q[1] and q[2] <= p[2]
        standing = {p for p in places if not any(inside(p, q) and (q[:3] != p[:3] or q[3] < p[3]) for q in places)}
        expected.append((doc, len(words), tuple(sorted(standing))))
    found = [(r.doc_id, r.n_words, tuple(sorted((p.start, p.end, p.priority, p.label) for p in r.notices))) for r in licenses.scan_licenses(docs).collect()]
    assert sorted(found) == sorted(expected)


def test_archives_round_trip(spark, tmp_path):
    fake = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\nno length\r\n\r\n"  # made up: looks like records
    html = ["<p>é</p>", fake * 40, None, "", fake * 40, "a\r\n\r\nb", "x" * 5000]
    pages = spark.createDataFrame([(i, f"http://{i}/\nx", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{tmp_path}/w")
    for block in (1000, 1 << 20):
        found = {r.record_id: r for r in warc.read_archives(spark, f"{tmp_path}/w", block).collect()}
        assert len(found) == len(html)
        for i, h in enumerate(html):
            r, payload = found[f"<urn:page:{i}>"], (h or "").encode()
            assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
            assert (r.type, r.refers_to) == (("revisit", f"<urn:page:{html.index(h) if h else 2}>") if i in (3, 4) else ("response", None))
            assert bytes(r.payload) == (b"" if i in (3, 4) else payload)
    warc.write_archives(pages.where("false"), f"{tmp_path}/empty")
    assert warc.read_archives(spark, f"{tmp_path}/empty").count() == 0


def test_archives_with_long_headers_and_broken_ends(spark, tmp_path):
    pages = spark.createDataFrame([(i, "http://" + "u" * (200_000 * (i == 1)), f"page {i}") for i in range(4)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{tmp_path}/w")
    for block in (90_000, 1 << 20):
        assert sorted(len(r.uri) for r in warc.read_archives(spark, f"{tmp_path}/w", block).collect()) == [7, 7, 7, 200_007]
    (tmp_path / "broken").write_bytes(b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nno record")  # made up: damaged on purpose
    with pytest.raises(Exception, match="no record starts at byte 38"):
        warc.read_archives(spark, f"{tmp_path}/broken").collect()


def test_token_counts(spark, docs, tmp_path):
    (tmp_path / "ranks").write_bytes(b"\n".join(base64.b64encode(bytes([b])) + b" %d" % b for b in range(256)))
    tokens.write_tokens(docs.coalesce(2), f"{tmp_path}/flat", f"{tmp_path}/ranks")
    expected = sorted(len((r.text or "").encode()) for r in docs.collect())
    for block in (64, 1 << 20):
        found = tokens.count_tokens(spark, f"{tmp_path}/flat", block).collect()
        assert sorted(r.n_tokens for r in found) == expected
        assert len({(r.path, r.document) for r in found}) == len(expected)


def test_mix_meets_quotas(spark, none):
    draw = random.Random(4)
    rows = [(i, draw.randrange(50), draw.choice([["a"], ["b"], ["a", "b"], ["c"], [None]])) for i in range(300)] + [(7, None, ["a"]), (8, 5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    weigh = lambda names: {s: 1 + 4 * (s == "b") for s in names}
    found = mixing.mix_sources(docs, weigh).collect()
    targets = {s.source: s.target for r in found for s in r.shares}
    assert abs(sum(r.taken for r in found) - sum(targets.values())) < len(targets)
    assert all(0 <= r.taken <= 3 * r.size for r in found) and len(found) == len(rows)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs, weigh).collect()))
    assert mixing.mix_sources(docs.where("false"), weigh).count() == 0


def test_quotas_stop_at_three_times_the_size():
    found = mixing.quotas({"a": 10, "b": 100, "c": 100}, {"a": 10, "b": 1, "c": 1})
    assert found == {"a": 30, "b": 90, "c": 90}


def test_flow_prefers_first_uses():
    assert mixing.route([("a",), ("a", "b")], [10, 10], {"a": 10, "b": 10}) == [10, 10]
    assert mixing.route([("a",), ("b",)], [10, 10], {"a": 0, "b": 25}) == [0, 25]


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(1).random((4000, 4))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    assert ((boosting.train(rows[:3000], labels[:3000]).score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95
    assert (boosting.train(rows[:0], labels[:0]).score(rows) == 0.5).all()


def test_context_changes_an_insult():
    weigh = lambda text: toxicity.clause_weight(*zip(*[
        next(((c, 1.0 * (c == toxicity.INSULT)) for c, known in toxicity.KNOWN.items() if w in known.split()), (toxicity.OTHER, 0.0)) for w in text.split()]))
    assert weigh("you idiot") > weigh("an idiot") > weigh("he said you idiot") * 0.99 > weigh("you are not an idiot")


@pytest.mark.parametrize("score, column, least", [(quality.score_quality, "quality", 0.95), (toxicity.score_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, data_root, none, score, column, least):
    root = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col(column).alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    found = score(spark.read.parquet(f"{root}/documents.parquet"), labels.where(~held_out)).join(labels.where(held_out), "doc_id")
    assert found.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("label")).cast("int"))).first()[0] > least
    assert score(none, labels.where("false")).count() == 0


def test_pipeline_handles_odd_documents(spark, docs, tmp_path):
    odd = docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("source"), F.lit(0).cast("long").alias("n_chars"))
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, None)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "text", "source", "mix_taken"} <= set(found.columns)
    assert found.count() > 0


def test_near_duplicates_leave_one_row(spark):
    rows = [(1, "landed twice and clean"), (1, "landed twice and clean"), (None, "landed twice and clean"), (None, "another text with no id at all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        corpus_pipeline.KEY, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash")))
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == [rows[0], rows[3]]


def test_pipeline_judges_rows_by_their_own_text(spark, tmp_path):
    # Texts made up for the test: random words, so that none resembles another.
    draw = random.Random(8)
    text = lambda n: " ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(n))
    twice, leaked, short, long, unnamed, other, copied = (text(n) for n in (60, 50, 20, 200, 70, 45, 80))
    rows = [(1, twice), (1, twice), (2, leaked), (2, short), (2, long), (None, unnamed), (None, unnamed), (None, other), (3, copied), (None, copied)]
    own = "row string, size string, taken string, target int, label string"  # the stages use these names inside
    spark.createDataFrame([(d, t, "en", "web", len(t), "r", "s", "t", 5, "l") for d, t in rows],
                          f"doc_id long, text string, lang string, source string, n_chars long, {own}").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(9, None)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = [(1, twice), (2, short), (2, long), (None, unnamed), (None, other), (3, copied)]
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted(expected, key=str)
    assert all(r.mix_size == r.mix_taken == len(r.text.split()) for r in found)
    assert {(r.row, r["size"], r.taken, r.target, r.label) for r in found} == {("r", "s", "t", 5, "l")}


def context_weight(words: list[str]) -> float:
    """What a clause's known insults and threats weigh, word by word from the rules in plain terms."""
    known = {w: c for c, own in toxicity.KNOWN.items() for w in own.split()}
    classes, total = [known.get(w, toxicity.OTHER) for w in words], 0.0
    for i, c in enumerate(classes):
        before, near, behind = classes[:i], classes[max(0, i - 3):i], classes[i + 1:i + 4]
        if c in (toxicity.INSULT, toxicity.THREAT):
            factor = 0.2 if toxicity.NEGATION in near else 1.0
            factor *= 0.5 if toxicity.REPORT in before else 1.0
            if c == toxicity.INSULT:
                factor *= 3.0 * (1.5 if toxicity.TARGET in before else 1.0)
            else:
                factor *= 1.5 if toxicity.TARGET in behind else 0.3
            total += factor
    return total


def clause_weights(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.mapInArrow(toxicity._signals(toxicity.Lexicon({})), "doc_id long, signals array<double>").collect()
    return {r.doc_id: r.signals for r in found}


def test_insults_and_threats_in_context(spark):
    """Made-up clauses over the known words, against the rules applied word by word."""
    draw = random.Random(9)
    vocabulary = ["idiot", "kill", "hurt", "you", "people", "not", "never", "said", "weeds", "the", "très"]
    clauses = [[[draw.choice(vocabulary) for _ in range(draw.randrange(1, 9))] for _ in range(draw.randrange(1, 4))] for _ in range(150)]
    texts = [". ".join(" ".join(c) for c in text) for text in clauses] + ["", None]
    found = clause_weights(spark, texts)
    for i, text in enumerate(clauses):
        weights = [context_weight(c) for c in text]
        assert found[i][:2] == pytest.approx([sum(weights), max(weights)]), texts[i]
    assert found[150] == found[151] == [0.0] * toxicity.SIGNALS


def test_threats_need_an_object_and_phrases_count_whole(spark):
    texts = ["I will kill you", "people kill weeds", "kill weeds. You", "a waste of space", "a waste. Of space", "I will make you pay", "you pay"]
    found = clause_weights(spark, texts)
    total = [found[i][0] for i in range(len(texts))]
    assert total[0] > 3 * total[1] and total[1] == total[2] > 0
    assert total[3] > 0 == total[4] and total[5] > 0 == total[6]


def test_toxicity_of_odd_tables(spark, none):
    """Labels and texts made up for the test: one learned insult, repeated rows, nulls, a very long text, clashing columns."""
    rows = [(i, f"some words {i} " + ("you zorgle" if i % 4 == 0 else "and more"), i % 4 == 0) for i in range(400)]
    odd = [(1000, None), (1001, ""), (1002, "calm " * 200_000), (1003, "you zorgle"), (1003, "you zorgle"), (None, "you zorgle")]
    docs = spark.createDataFrame([(i, t, "odd", 1) for i, t, _ in rows] + [(i, t, "odd", 1) for i, t in odd], "doc_id long, text string, signals string, label int")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows] + [(1, None)], "doc_id long, label int")
    scores = {(r.doc_id, r.score) for r in toxicity.score_toxicity(docs, labels).collect()}
    by_id = dict(scores)
    assert len(scores) == len(by_id) == 405
    assert min(by_id[i] for i in (0, 4, 1003, None)) > 0.7 > 0.3 > max(by_id[i] for i in (1, 2, 1000, 1001, 1002))
    assert toxicity.score_toxicity(docs.where("false"), labels).count() == 0
    assert {r.score for r in toxicity.score_toxicity(docs, labels.where("false")).collect()} == {0.5}
