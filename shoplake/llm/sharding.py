"""Deal documents into shards of equal numbers, with linked documents together: balanced label propagation.

Documents that share a link value are neighbours. They start in scattered shards; in each round, those of a link move to
the shards where most of their neighbours are, as far as these shards' quotas have room. Neighbours of one link are alike
for this, so a round only joins and moves counts by link and shard, never documents or pairs of them. Documents without
neighbours fill the gaps at the end.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import written

#: A link's documents are counted in up to so many cells, which bounds what one task reads of a very common link.
CELLS = 4096


def running_sum(rows: DataFrame, by: str, cell: str, order: str, weight: str, name: str) -> DataFrame:
    """Add ``name``: the weights of all rows before this one among those with the same ``by``, in the order of ``cell`` and ``order``.

    Each cell is summed by itself; only the cells' sums are brought together.
    """
    earlier = lambda w: F.coalesce(F.sum(weight).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cells = rows.groupBy(by, cell).agg(F.sum(weight).alias(weight))
    cells = cells.select(by, cell, earlier(Window.partitionBy(by).orderBy(cell)).alias("_before"))
    inside = rows.withColumn(name, earlier(Window.partitionBy(by, cell).orderBy(order)))
    return inside.join(cells, [by, cell]).withColumn(name, F.col(name) + F.col("_before")).drop("_before")


def _at(values: list[int], place: Column) -> Column:
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), place)


def _moved(tally: DataFrame, room: list[int], quota: int) -> DataFrame:
    """``tally`` (link, shard, n) after one round. A link's homes are the shards that hold most of it, as many as it needs
    by its size; what is elsewhere moves there, large links first, until a shard's ``room`` is used up."""
    free = (_at(room, F.col("shard")) > 0).alias("free")
    place = F.struct("n", free, F.xxhash64("link", "shard").alias("draw"), "shard")
    links = tally.groupBy("link").agg(F.sort_array(F.collect_list(place), asc=False).alias("places"), F.sum("n").alias("size"))
    homes = F.ceil(F.col("size") / quota).cast("int")
    places = links.select("link", "size", "places", homes.alias("homes"), F.posexplode("places").alias("pos", "own"))
    to = F.when(F.col("pos") >= F.col("homes"), F.get("places", F.col("pos") % F.col("homes"))["shard"])
    # Cells in the order of sizes: all links of one power of two before the smaller ones.
    cell = (64 - F.floor(F.log2("size"))) * 64 + F.pmod(F.xxhash64("link"), F.lit(64))
    wants = places.select("link", F.col("own.shard").alias("shard"), F.col("own.n").alias("n"), to.alias("to"), cell.alias("cell"),
                          F.xxhash64("link", "own.shard").alias("draw")).checkpoint()
    asked = running_sum(wants.where("to is not null"), "to", "cell", "draw", "n", "before")
    asked = asked.withColumn("moved", F.greatest(F.lit(0), F.least("n", _at(room, F.col("to")) - F.col("before"))))
    stay = wants.where("to is null").select("link", "shard", "n")
    both = asked.select("link", F.explode(F.array(
        F.struct("shard", (F.col("n") - F.col("moved")).alias("n")), F.struct(F.col("to").alias("shard"), F.col("moved").alias("n")))).alias("part"))
    return stay.union(both.select("link", "part.*")).groupBy("link", "shard").agg(F.sum("n").alias("n")).where("n > 0").checkpoint()


def _loads(tally: DataFrame, shards: int) -> list[tuple[int, int]]:
    """What each shard holds, and a sum that grows as links gather."""
    held = {r.shard: (r.n, r.gathered) for r in tally.groupBy("shard").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("gathered")).collect()}
    return [held.get(s, (0, 0)) for s in range(shards)]


def propagate(tally: DataFrame, quotas: list[int], rounds: int) -> DataFrame:
    """Move counts (link, shard, n) until nothing moves or ``rounds`` are over; no shard then holds more than its quota.

    What a shard has over its quota from the start, and can't give to others of its link, is left out.
    """
    loads, before = _loads(tally, len(quotas)), None
    for _ in range(rounds):
        if loads == before:
            break
        tally, before = _moved(tally, [max(0, q - n) for q, (n, _) in zip(quotas, loads)], max(1, quotas[-1])), loads
        loads = _loads(tally, len(quotas))
    kept = running_sum(tally.withColumn("cell", F.pmod(F.xxhash64("link"), F.lit(CELLS))), "shard", "cell", "link", "n", "before")
    kept = kept.withColumn("n", F.least("n", _at(quotas, F.col("shard")) - F.col("before"))).where("n > 0")
    return kept.select("link", "shard", "n").checkpoint()


def balance_shards(docs: DataFrame, link: Column, shards: int, rounds: int = 12) -> DataFrame:
    """Deal the rows of ``docs`` into ``shards`` whose numbers of rows differ by one at most; rows with equal ``link`` (a
    string) stay together where quotas allow.

    Returns the columns of ``docs`` with shard (from 0) and slot (the row's place in its shard, from 0, without gaps); own
    columns of these names are replaced. A null link links nothing. Repeated rows are rows of their own. A link with more
    rows than a shard holds takes several shards. The driver only sees the shards' numbers of rows.
    """
    row = F.monotonically_increasing_id()
    rows = written(docs.sparkSession, docs.select(F.struct("*").alias("doc"), link.alias("link"), row.alias("row")), "shards")
    rows = rows.withColumn("link", F.coalesce(F.concat(F.lit("="), "link"), F.col("row").cast("string"))).withColumn(
        "cell", F.pmod(F.xxhash64("row"), F.lit(CELLS)))
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]

    whole = Window.partitionBy("link")
    cells = rows.groupBy("link", "cell").agg(F.count("*").alias("n")).select(
        "link", "cell", "n", F.sum("n").over(whole).alias("size"),
        F.coalesce(F.sum("n").over(whole.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    cells = cells.where("size > 1").checkpoint()
    start = F.pmod(F.xxhash64("link", "cell"), F.lit(shards)).cast("int")
    tally = propagate(cells.groupBy("link", start.alias("shard")).agg(F.sum("n").alias("n")), quotas, rounds)

    # A link's rows are numbered, and its shards take them by ranges of these numbers.
    ranges = tally.withColumn("end", F.sum("n").over(whole.orderBy("shard"))).groupBy("link").agg(
        F.array_sort(F.collect_list(F.struct("end", "shard"))).alias("ranges"))
    dealt = rows.join(cells.join(ranges, "link").select("link", "cell", "before", "ranges"), ["link", "cell"], "left")
    number = F.col("before") + F.row_number().over(Window.partitionBy("link", "cell").orderBy("row")) - 1
    dealt = dealt.withColumn("number", number).select(
        "row", "cell", F.lit(1).alias("one"), F.get(F.filter("ranges", lambda r: r["end"] > F.col("number")), F.lit(0))["shard"].alias("shard")).checkpoint()

    filled = list(accumulate(q - n for q, (n, _) in zip(quotas, _loads(tally, shards))))
    alone = running_sum(dealt.where("shard is null").withColumn("all", F.lit(0)), "all", "cell", "row", "one", "number")
    ends = F.array(*[F.lit(e).cast("long") for e in filled])
    alone = alone.withColumn("shard", F.size(F.filter(ends, lambda e: e <= F.col("number"))))
    placed = dealt.where("shard is not null").unionByName(alone.select(*dealt.columns)).checkpoint()
    slots = running_sum(placed, "shard", "cell", "row", "one", "slot").select("row", "shard", "slot")
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return rows.join(slots, "row").select(*own, "shard", "slot")
