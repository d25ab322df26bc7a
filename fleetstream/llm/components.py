"""Connected components of a graph that is far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (``a, b``); a component is named by its smallest node.

    In each round every node joins the neighbour with the lowest random
    rank, or stays if that is itself, and links between joined nodes vanish.
    At least about half of the nodes go each time, whatever the graph's
    shape.  Each round is written to the shared folder, so a lost executor
    costs no earlier round.
    """
    links = materialize(links.where("a != b").selectExpr("least(a, b) a", "greatest(a, b) b").distinct(), "links")
    roots, turn = None, 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select("b", "a")).toDF("node", "other")
        rank = F.struct(F.xxhash64("other", F.lit(turn)), "other")
        lowest = both.groupBy("node").agg(F.min(rank).alias("lowest"))
        own = F.struct(F.xxhash64("node", F.lit(turn)), F.col("node").alias("other"))
        joined = materialize(lowest.select("node", F.least("lowest", own)["other"].alias("root")), "joined")
        a, b = joined.toDF("a", "root_a"), joined.toDF("b", "root_b")
        left = links.join(a, "a").join(b, "b").where("root_a != root_b")
        links = materialize(left.selectExpr("least(root_a, root_b) a", "greatest(root_a, root_b) b").distinct(), "links")
        if roots is None:
            roots = joined
        else:
            moved = joined.toDF("root", "next")
            roots = materialize(roots.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "roots")
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    names = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(names, "root").select("node", "component")
