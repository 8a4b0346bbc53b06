"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnscope.sources.staging import materialize


def _toward_least(links: DataFrame, every_side: bool) -> DataFrame:
    """Links each node's neighbours to the least of them.

    With ``every_side`` a node moves its greater neighbours, else itself and
    its lesser ones.  Applied in turns, the two make every component a star.
    """
    pairs = links.select("id", "to")
    if every_side:
        pairs = pairs.union(links.select(F.col("to").alias("id"), F.col("id").alias("to")))
    least = pairs.groupBy("id").agg(F.min("to").alias("least"))
    moved = pairs.join(least.hint("merge"), "id")  # grows with the links: never broadcast
    if every_side:
        moved = moved.where("to > id").select(F.col("to").alias("id"), F.least("id", "least").alias("to"))
    else:
        own = least.select("id", F.col("least").alias("to"))
        moved = moved.where("to > least").select(F.col("to").alias("id"), F.col("least").alias("to")).union(own)
    return moved.distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has one link at most and none leads on."""
    ends = links.select("id", F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        links.select("to", F.lit(0), F.lit(1))
    )
    return ends.groupBy("id").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where("out + into > 1 and out > 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, its least reachable id, for every linked node.

    ``links`` has ``id`` and ``to`` with ``id > to``, each pair once.  Nodes that
    are the least of their component have a row too.  Each round is written to
    the shared checkpoint folder; the number of rounds grows with the logarithm
    of the longest path.
    """
    links = materialize(links)
    while not _all_stars(links):
        for every_side in (True, False):  # written in between, to keep plans small
            links = materialize(_toward_least(links, every_side))
    stars = links.select("id", F.col("to").alias("component"))
    return stars.union(links.select(F.col("to").alias("id"), F.col("to").alias("component")).distinct())
