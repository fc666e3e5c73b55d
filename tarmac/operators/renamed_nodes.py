"""Finding out which node of one network is which node of another, from the lengths of their links.

Links of equal length may be the same link.  At first, every pair of nodes that
such links suggest is as likely as any other.  In each step a pair gets the
support of all links that its two nodes may share, as much as the nodes at
their other ends are believed to match, and is weighed against its rivals.
All steps work on links, so their work grows with the networks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.store import cut_lineage


def _both_ways(links: DataFrame, near: str, far: str) -> DataFrame:
    ends = F.array(F.struct(F.col("a").alias(near), F.col("b").alias(far)),
                   F.struct(F.col("b").alias(near), F.col("a").alias(far)))
    return links.where("a != b").select("length", F.explode(ends).alias("ends")).select("length", "ends.*").distinct()


def match_nodes(unknown: DataFrame, known: DataFrame, steps: int = 6, rounds: int = 3) -> DataFrame:
    """The ``known`` node that each ``unknown`` one most likely is, both from links (a, b, length).

    No known node is given twice.  Nodes without a link of a known length, and those whose matches all suit
    others better, are left out.
    """
    alike = cut_lineage(_both_ways(unknown, "node", "far").join(_both_ways(known, "match", "far_match"), "length")
                        .drop("length"))
    node, match = Window.partitionBy("node"), Window.partitionBy("match")
    belief = alike.select("node", "match").distinct().withColumn("belief", F.lit(1.0))
    for _ in range(steps):
        ends = belief.select(F.col("node").alias("far"), F.col("match").alias("far_match"), "belief")
        belief = (alike.join(ends, ["far", "far_match"]).groupBy("node", "match").agg(F.sum("belief").alias("belief"))
                  .withColumn("belief", F.col("belief") / F.sum("belief").over(node))
                  .withColumn("belief", F.col("belief") / F.greatest(F.lit(1.0), F.sum("belief").over(match))))

    # Pairs that are the best for both sides are settled, which frees the others to look at what is left.
    pairs = cut_lineage(belief.select("node", "match", F.round(-F.col("belief"), 9).alias("doubt"), F.lit(False).alias("settled")))
    for _ in range(rounds):
        order = F.struct(~F.col("settled"), "doubt", "node", "match")
        pairs = (pairs.withColumn("settled", (order == F.min(order).over(node)) & (order == F.min(order).over(match)))
                 .withColumn("gone", ~F.col("settled") & (F.max("settled").over(node) | F.max("settled").over(match)))
                 .where("NOT gone").drop("gone"))
    return pairs.where("settled").select("node", "match")
