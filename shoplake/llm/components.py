"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node that it reaches.

    In each round every node takes the smallest label among its neighbours and then its label's own label, so
    the number of rounds grows with the logarithm of a component's diameter. Labels are checkpointed each round.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).select(
        "node", F.least("node", "label").alias("label")).checkpoint()
    while True:
        heard = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("heard"))
        lower = labels.join(heard, labels.node == heard.a).select("node", F.least("label", "heard").alias("next"), "label")
        parents = lower.select(F.col("node").alias("next"), F.col("next").alias("root"))
        moved = lower.join(parents, "next").select("node", F.col("root").alias("label"), (F.col("root") < F.col("label")).alias("moved")).checkpoint()
        labels = moved.select("node", "label")
        if moved.where("moved").isEmpty():
            return labels.withColumnRenamed("label", "component")
