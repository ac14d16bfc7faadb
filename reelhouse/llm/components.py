"""Connected components of a link table, computed with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.texts import saved


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)`` for every node that is linked to a smaller one.

    ``root`` is the smallest node of the component; roots themselves and
    nodes without links have no row. Links may repeat, run either way or join
    a node to itself. Each round points every node's larger neighbours, then
    its smaller ones, at the smallest neighbour, until only stars are left;
    the rounds grow with the logarithm of the longest chain, and every round
    is written to the shared checkpoint folder.
    """
    edges = saved(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where("node > root")
        .distinct()
    )
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("smallest"))
        turned = (
            both.where("root > node")
            .join(smallest, "node")
            .select(F.col("root").alias("node"), F.col("smallest").alias("root"))
            .distinct()
        )
        smallest = turned.groupBy("node").agg(F.min("root").alias("smallest"))
        edges = saved(
            turned.join(smallest, "node")
            .select(F.explode(F.array(F.struct("node", F.col("smallest").alias("root")),
                                      F.struct(F.col("root").alias("node"), F.col("smallest").alias("root")))))
            .select("col.*")
            .where("node > root")
            .distinct()
        )
        before, state = state, _state(edges)
        if state == before:
            break
    return edges


def _state(edges: DataFrame) -> tuple:
    return tuple(
        edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
    )
