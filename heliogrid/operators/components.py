"""Connected components of graphs too large for one machine.

Links are rewired in turn around the smallest neighbour of each node: first the
larger neighbours of a node move to its smallest one, then the smaller ones do. Both
keep every component connected and shorten its paths, until each
component is a star around its smallest node. The number of rounds grows with the
logarithm of the longest path, so there is no limit on rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliogrid.operators.sizing import cut_lineage


def link_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node it is connected with.

    ``links`` has two columns of node ids, in any direction, repeated or not. Returns
    (node, component) for every node that has a link to another one.
    """
    first, second = links.columns
    pairs = cut_lineage(
        links.where(F.col(first) != F.col(second))
        .select(F.greatest(first, second).alias("node"), F.least(first, second).alias("to")).distinct()
    )
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.col("node"), F.min("to")).alias("least"))
        larger = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").where("to != least").select(F.col("to").alias("node"), "least")
        pairs = cut_lineage(smaller.unionByName(least).distinct().withColumnRenamed("least", "to"))
        # links come out in no fixed order; their count and combined hash tell whether any has changed
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if now == state:
            break
        state = now
    centres = pairs.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return pairs.withColumnRenamed("to", "component").unionByName(centres)


def components(members: DataFrame, memberships: DataFrame, member: str, hub: str) -> DataFrame:
    """Label every member with the smallest member id of its connected component.

    ``members`` has one row per member id in column ``member``;
    ``memberships`` has (``member``, ``hub``) rows; members of one hub are connected. Returns
    (``member``, ``group_id``). Each member of a hub is linked to the hub's
    smallest one only, so a hub costs as many links as it has members.
    """
    rows = cut_lineage(memberships.select(member, hub).distinct())
    smallest = rows.groupBy(hub).agg(F.min(member).alias("smallest"))
    found = link_components(rows.join(smallest, hub).select(member, "smallest"))
    return members.select(member).distinct().join(found.withColumnRenamed("node", member), member, "left").select(
        member, F.coalesce("component", member).alias("group_id")
    )
