"""Connected components of a link table, by alternating star steps.

Each round hangs every node's larger neighbours on its smallest one, then
does the same among its smaller ones, until only stars are left.  A round is
two map-side combined minimums and two joins, so a node with very many links
is split like any other skewed join key, and the number of rounds grows with
the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import store


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node of `links` (two columns of one type) but the roots.

    `root` is the smallest node that links lead to.  Links may repeat, run in
    either direction or join a node with itself; those with a null are ignored.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = store(_tidy(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where(a.isNotNull() & b.isNotNull())), "components")
    seen = _signature(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = _tidy(both.join(low, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")))
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = store(_tidy(small.unionByName(low.withColumnRenamed("low", "root"))), "components")
        now = _signature(edges)
        if now == seen:
            break
        seen = now
    return edges


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("node != root").distinct()


def _signature(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the rows."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
