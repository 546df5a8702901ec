"""Connected components of links between ids, for families of any shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.storage import checkpointed


def components(links: DataFrame) -> DataFrame:
    """(member, component): the smallest id that each end of the links (a, b) can reach.

    Ids are put in one random order. In each round every node moves to its first neighbour
    in that order, and on to where that one moves, and links between different places
    remain. A family around one member takes two rounds, and a chain loses more than half of
    its nodes in a usual round, however its ids run, so a thousand links take about ten. The
    smallest id of each place is looked up at the end.
    """
    links = checkpointed(links.where("a != b").distinct())
    places = links.select(F.explode(F.array("a", "b")).alias("member")).distinct().withColumn("place", F.col("member"))
    ordered = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
    while not links.isEmpty():
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
        first = checkpointed(both.groupBy("node").agg(F.least(ordered("node"), F.min(ordered("other")))["id"].alias("to")))
        ahead = first.select(F.col("node").alias("to"), F.col("to").alias("end"))
        moves = checkpointed(first.join(ahead, "to").select("node", "end"))
        moved = places.join(moves, places["place"] == moves["node"], "left")
        places = checkpointed(moved.select("member", F.coalesce("end", "place").alias("place")))
        a, b = moves.toDF("a", "end_a"), moves.toDF("b", "end_b")
        rest = links.join(a, "a").join(b, "b").where("end_a != end_b")
        links = checkpointed(rest.select(F.least("end_a", "end_b").alias("a"), F.greatest("end_a", "end_b").alias("b")).distinct())
    lowest = places.groupBy("place").agg(F.min("member").alias("component"))
    return places.join(lowest, "place").select("member", "component")
