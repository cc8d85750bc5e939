"""Connected components of a link table, by alternating large-star and small-star steps.

Both steps replace links by links to the smallest neighbour, so the graph
shrinks to one star per component in a logarithmic number of rounds. A round
uses minimum aggregations, which combine before the shuffle, and joins, which
adaptive execution splits when one document has very many links. No node's
neighbours are ever gathered into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.files import materialize


def _point_to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Links (node, other) towards the smallest neighbour; ``links`` has node > other."""
    if both_ways:
        links = links.union(links.select("other", "node"))
    smallest = links.groupBy("node").agg(F.min("other").alias("low")).select(
        F.col("node").alias("centre"), F.least("node", "low").alias("low")
    )
    moved = links.join(smallest, links["node"] == smallest["centre"]).select("node", "other", "low")
    if both_ways:
        return moved.where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
    return (
        moved.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
        .where("node > other")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) per linked node; component is the smallest node reachable.

    ``links`` has two id columns, in any order and direction; links with a null
    or equal ends are ignored. Nodes without links have no row.
    """
    a, b = links.columns[:2]
    current = materialize(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .where("node > other")
        .distinct(),
        "links",
    )
    while True:
        # Done when every node points to one other, which points nowhere: each component is a star.
        ends = current.select(F.col("other").alias("node")).distinct()
        several = current.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node")
        if current.join(ends, "node", "left_semi").select("node").union(several).isEmpty():
            break
        current = materialize(_point_to_smallest(_point_to_smallest(current, True), False).distinct(), "links")
    roots = current.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return current.select("node", F.col("other").alias("component")).union(roots)
