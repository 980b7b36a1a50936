"""Mix overlapping sources to target weights: a small min-cost flow over membership patterns decides how many words
each pattern gives to each source, and a seeded order decides which documents give them."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096
#: A plan of up to so many membership patterns is sent to every task, so that a pattern that most documents have stays spread.
SENT = 100_000


def quotas(sizes: dict, weights: dict, most: int = 3) -> dict:
    """Share the total of ``sizes`` by weight. No source gets more than ``most`` times its size; the others share the excess."""
    total, open_, given = sum(sizes.values()), set(sizes), {}
    while open_:
        rest, weight = total - sum(given.values()), sum(weights[s] for s in open_)
        full = {s for s in open_ if rest * weights[s] / weight > most * sizes[s]}
        given |= {s: float(most * sizes[s]) for s in full} if full else {s: rest * weights[s] / weight for s in open_}
        open_ = open_ - full if full else set()
    return given


def route(patterns: Sequence[tuple], capacity: Sequence[int], quota: dict, most: int = 3) -> list[int]:
    """Words taken of each pattern so that the sources reach their quotas with as little repetition as possible.

    The first use of a word costs 1, the second 2, and so on, up to ``most`` uses. Words flow from a pattern to any
    source that it belongs to. Cheapest paths are filled one after the other (Dijkstra with potentials).
    """
    sources = sorted(quota, key=lambda s: (s is None, s or ""))
    number = {s: 1 + len(patterns) + k for k, s in enumerate(sources)}
    sink = 1 + len(patterns) + len(sources)
    edges: list[list[int]] = []
    at: list[list[int]] = [[] for _ in range(sink + 1)]

    def edge(a: int, b: int, room: int, cost: int) -> None:
        for start, *rest in ((a, b, room, cost), (b, a, 0, -cost)):
            at[start].append(len(edges))
            edges.append(rest)

    for p, (members, room) in enumerate(zip(patterns, capacity)):
        for use in range(1, most + 1):
            edge(0, 1 + p, room, use)
        for s in members:
            edge(1 + p, number[s], most * room, 0)
    for s in sources:
        edge(number[s], sink, round(quota[s]), 0)
    height = [0] * (sink + 1)
    while True:
        far, by, heap = [float("inf")] * (sink + 1), [-1] * (sink + 1), [(0, 0)]
        far[0] = 0
        while heap:
            d, a = heapq.heappop(heap)
            for e in at[a] if d == far[a] else ():
                b, room, cost = edges[e]
                if room and (new := d + cost + height[a] - height[b]) < far[b]:
                    far[b], by[b] = new, e
                    heapq.heappush(heap, (new, b))
        if by[sink] < 0:
            return [sum(edges[e ^ 1][1] for e in at[0] if edges[e][0] == 1 + p) for p in range(len(patterns))]
        height = [h + min(f, far[sink]) for h, f in zip(height, far)]
        path, b = [], sink
        while b:
            path.append(by[b])
            b = edges[by[b] ^ 1][0]
        flow = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= flow
            edges[e ^ 1][1] += flow


def mix_sources(docs: DataFrame, weigh: Callable[[list], dict], most: int = 3, seed: int = 1) -> DataFrame:
    """Decide how many words of every document of ``docs`` (doc_id, size, sources: a list of names) a mix takes.

    ``weigh`` gets all source names in order of code points, null last, and returns their weights. Quotas share the
    total size by weight, up to ``most`` times a source's own size. Every document is used whole as often as its
    membership pattern is; what remains goes to documents in an order drawn from ``seed``, the last one in part, so a
    pattern gives exactly the words it should. Returns doc_id, size, taken and shares (of each of its sources: name,
    size, target). Documents without words or sources give none. Equal rows are separate documents; reruns agree.

    One row for each membership pattern comes to the driver, never documents.
    """
    own = docs.select("doc_id", F.coalesce("size", F.lit(0)).cast("long").alias("size"), F.array_sort(F.array_distinct(
        F.coalesce("sources", F.array().cast("array<string>")))).alias("pattern"))
    own = own.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size")).withColumn(
        "bucket", F.shiftrightunsigned("draw", 64 - (BUCKETS - 1).bit_length()).cast("int")).checkpoint()
    groups = [(tuple(r.pattern), r.words) for r in own.groupBy("pattern").agg(F.sum("size").alias("words")).collect()]
    groups.sort(key=lambda g: [(s is None, s or "") for s in g[0]])
    sizes = {s: sum(words for p, words in groups if s in p) for s in {s for p, _ in groups for s in p}}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    quota = quotas(sizes, weigh(names), most)
    taken = route([p for p, _ in groups], [w for _, w in groups], quota, most)
    plan = docs.sparkSession.createDataFrame(
        [(list(p), *(divmod(t, w) if w else (0, 0)), [(s, sizes[s], quota[s]) for s in p]) for (p, w), t in zip(groups, taken)],
        "pattern array<string>, passes long, rest long, shares array<struct<source: string, size: long, target: double>>")
    in_order = Window.partitionBy("pattern").orderBy("bucket")
    sums = own.groupBy("pattern", "bucket").agg(F.sum("size").alias("words")).withColumn(
        "before", F.sum("words").over(in_order) - F.col("words"))
    cut = sums.join(plan.select("pattern", "rest"), "pattern").where(
        (F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest"))).select("pattern", F.col("bucket").alias("cut"), "before")
    by_pattern = plan.join(cut, "pattern", "left")
    planned = own.join(F.broadcast(by_pattern) if len(groups) <= SENT else by_pattern, "pattern")
    at_cut = F.col("bucket") == F.col("cut")
    inside = Window.partitionBy("pattern").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    last = planned.where(at_cut).withColumn(
        "more", F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(inside), F.lit(0)))))
    others = planned.where(~F.coalesce(at_cut, F.lit(False))).withColumn(
        "more", F.when(F.col("bucket") < F.col("cut"), F.col("size")).otherwise(0))
    return others.union(last).select("doc_id", "size", (F.col("passes") * F.col("size") + F.col("more")).alias("taken"), "shares")
