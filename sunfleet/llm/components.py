"""Connected components of a link table, by local contraction and star rounds."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunfleet.llm.text import stored

# Links that one task contracts at a time.
TASK_LINKS = 200_000


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link each node of the task's links to the smallest node they lead to."""
    root: dict[int, int] = {}

    def find(node: int) -> int:
        while (up := root.setdefault(node, node)) != node:
            root[node] = root[up]
            node = root[node]
        return node

    for batch in batches:
        for a, b in zip(batch["node"].tolist(), batch["other"].tolist(), strict=True):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    links = [(node, find(node)) for node in list(root)]
    yield pd.DataFrame([link for link in links if link[0] != link[1]], columns=["node", "other"], dtype="int64")


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link, and none leads to a node that has one."""
    ends = links.select("node", F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        links.select("other", F.lit(0), F.lit(1))
    )
    ends = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return not ends.where("out > 1 or (out = 1 and into = 1)").limit(1).count()


def _star_round(links: DataFrame) -> DataFrame:
    """Link the larger, then the smaller neighbours of each node to the smallest it knows."""
    both = links.union(links.select("other", "node"))
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    larger = both.where("other > node").join(least, "node")
    larger = larger.select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
    least = larger.groupBy("node").agg(F.min("other").alias("least"))
    smaller = larger.join(least, "node").where("other <> least")
    return smaller.select("other", "least").union(least).toDF("node", "other").distinct()


def connected_components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """``(node, component)`` for every linked node of ``links (node, other)``.

    The component is its smallest node.  Tasks of at most ``task_links`` links on
    average contract their own first.  What they share is joined by rounds whose
    number grows with the logarithm of the longest chain; their steps are joins
    and grouped minima, so no component is gathered anywhere.
    """
    links = stored(links.where("node <> other").select("node", "other"), "links")
    tasks = max(1, math.ceil(links.count() / task_links))
    links = stored(links.repartition(tasks).mapInPandas(_contract, "node long, other long"), "links")
    while not _settled(links):
        links = stored(_star_round(links), "links")
    stars = links.select("node", F.col("other").alias("component"))
    return stars.union(links.select("other", "other").distinct())
