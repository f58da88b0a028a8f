"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow import session


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``u, v``): the smallest node it is joined to.

    Each round hangs every neighbour of a node on the smallest one, first the larger neighbours and
    then the smaller ones; the number of rounds grows with the logarithm of the longest path.  A
    round's result is checkpointed, so a lost executor costs no more than that round.  Only one
    number, how much has changed, comes to the driver.
    """
    session.shared_dir(links.sparkSession)
    edges = _downward(links).checkpoint()
    before = None
    while True:
        larger = _hang(edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))), upward=True)
        edges = _hang(_downward(larger), upward=False).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select(F.col("v"), F.col("v")).distinct())


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node ``u`` to the smaller ``v``."""
    return (links.filter("u <> v")
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def _hang(edges: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or all and the node itself) to its smallest one."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    joined = edges.join(smallest, "u")
    if upward:
        return joined.filter("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
    return (joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(smallest.select("u", F.col("m").alias("v"))).filter("u <> v").distinct())
