"""Connected components of a graph given as links between 64-bit nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.sources.storage import ensure_checkpoint_dir


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Each link with the least node among ``a`` and all its neighbours."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected to, for every node that has a link to another.

    ``links`` has columns ``a`` and ``b``.  Rounds of two steps hang every
    node's neighbours on the least node near it, first the larger ones, then
    the smaller, until nothing changes; the number of rounds grows with the
    logarithm of the graph.  Each round is checkpointed in the shared folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = now.union(now.select("b", "a"))
        larger = (_least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .where("a <> b").distinct())
        near = _least_neighbour(larger)
        now = (near.select(F.col("b").alias("a"), F.col("least").alias("b"))
               .union(near.select("a", "least")).where("a <> b").distinct().checkpoint())
