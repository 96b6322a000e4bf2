"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Per node, the smallest node among its neighbours and itself."""
    return stored(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("root")), "component-roots")


def connected_components(links: DataFrame) -> DataFrame:
    """Map linked nodes to the smallest node they can reach.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats and
    self-links do not matter.  Returns ``node, component`` for every linked node
    that isn't the smallest of its own component.  Each pass hangs the larger neighbours of a node,
    then its smaller ones, on its smallest neighbour; the graph ends as stars
    after a number of passes that grows with the logarithm of the longest path.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                   .distinct(), "component-edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = stored(both.join(_smallest_neighbour(both), "node").where("other > node")
                        .select(F.col("other").alias("node"), F.col("root").alias("other")).distinct(),
                        "component-edges")
        roots = _smallest_neighbour(larger)
        edges = stored(larger.join(roots, "node").where("other <> root")
                       .select(F.col("other").alias("node"), F.col("root").alias("other"))
                       .union(roots.select("node", "root")).distinct(), "component-edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("node", F.col("other").alias("component"))
        state = now
