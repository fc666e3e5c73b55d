"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored


def _towards_smallest(links: DataFrame, from_larger: bool) -> DataFrame:
    """Reconnect each node's neighbours to the smallest node among them and itself.

    ``links`` has ``a`` > ``b``.  With ``from_larger`` every node moves its larger neighbours,
    otherwise its smaller ones and itself.  Neither step joins or splits a component.
    """
    if from_larger:
        around = links.select(F.col("a").alias("node"), F.col("b").alias("near")).unionByName(
            links.select(F.col("b").alias("node"), F.col("a").alias("near")))
        moved = F.col("near") > F.col("node")
    else:
        around, moved = links.select(F.col("a").alias("node"), F.col("b").alias("near")), F.lit(True)
    lowest = stored(around.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("lowest")),
                    "component-lowest")
    out = around.join(lowest, "node").where(moved).select(F.col("near").alias("a"), F.col("lowest").alias("b"))
    if not from_larger:
        out = out.unionByName(lowest.select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    return out.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; direction, repeats and links of
    a node to itself don't matter.  Nodes without links are left out.  Two steps alternate until
    nothing moves, each reconnecting neighbours to the smallest node nearby; the number of rounds
    grows with the logarithm of the longest chain.  Every step's links lie in the shared folder, and
    only their number and a checksum reach the driver.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "component-links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = stored(_towards_smallest(_towards_smallest(links, True), False), "component-links")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
