"""Groups of rows tied by links, and links between owners that share enough items.

Both work on tables of numbers and never hold a group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..storage import run_folder, write_table


def connected_groups(links: DataFrame) -> DataFrame:
    """``id``, ``group_id`` (the smallest id it reaches) and ``members`` for each end of ``links`` (``a``, ``b``).

    Each round moves every node to whichever of itself and its neighbours comes
    first in a random order, new in each round. That leaves a smaller graph, and
    about the logarithm of the number of nodes as rounds. Links of a node with itself are ignored.
    """
    folder = run_folder(links.sparkSession, "groups")
    edges = write_table(links.select("a", "b").where("a <> b").distinct(), f"{folder}/links-0")
    places = write_table(edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("at", F.col("id")), f"{folder}/places-0")
    turn = 0
    while not edges.isEmpty():
        turn += 1

        def ranked(node: str, salt: int = turn) -> Column:
            return F.struct(F.xxhash64(F.col(node), F.lit(salt)).alias("rank"), F.col(node).alias("node"))

        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(ranked("b")).alias("first"))
        moves = write_table(first.select(F.col("a").alias("at"), F.least("first", ranked("a"))["node"].alias("to")), f"{folder}/moves-{turn}")
        for end in ("a", "b"):
            edges = edges.join(moves.withColumnRenamed("at", end), end).drop(end).withColumnRenamed("to", end)
        edges = write_table(edges.where("a <> b").distinct(), f"{folder}/links-{turn}")
        places = write_table(places.join(moves, "at", "left").select("id", F.coalesce("to", "at").alias("at")), f"{folder}/places-{turn}")
    groups = places.groupBy("at").agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("members"))
    return places.join(groups, "at").select("id", "group_id", "members")


def link_by_shared_items(owned: DataFrame, shared: int = 2, budget: int = 1000) -> DataFrame:
    """Links ``a``, ``b`` that tie all owners with at least ``shared`` common items, directly or through such owners.

    ``owned`` has distinct rows of ``owner`` and ``item`` (long). An item that
    everybody has would link everybody with everybody, so owners are not paired item by item:

    * an owner of few items lists its combinations of ``shared`` items, and
      all who list one combination are tied to the first of them;
    * an owner of more is compared with those who have its items by counting.
      There can't be many such owners.

    ``budget`` bounds the combinations an owner lists for each of its items.
    """
    folder = run_folder(owned.sparkSession, "shared-items")
    few = max(shared, int(budget ** (1 / max(1, shared - 1))))
    # Items of one owner, then owners of too few items, can't make a link.
    common = owned.groupBy("item").agg(F.count(F.lit(1)).alias("owners")).where("owners > 1").select("item")
    useful = owned.join(common, "item")
    sizes = useful.groupBy("owner").agg(F.count(F.lit(1)).alias("items")).where(F.col("items") >= shared)
    useful = write_table(useful.join(sizes, "owner").select("owner", "item", "items"), f"{folder}/owned")

    listed = useful.where(F.col("items") <= few).groupBy("owner").agg(F.array_sort(F.collect_list("item")).alias("left"))
    listed = listed.withColumn("combination", F.array().cast("array<bigint>"))
    for _ in range(shared):
        listed = listed.select("owner", "left", "combination", F.posexplode("left").alias("place", "item")).select(
            "owner", F.expr("slice(left, place + 2, size(left))").alias("left"), F.array_append("combination", F.col("item")).alias("combination"))
    listed = write_table(listed.select("owner", "combination"), f"{folder}/combinations")
    first = listed.groupBy("combination").agg(F.min("owner").alias("a"), F.count(F.lit(1)).alias("owners")).where("owners > 1").select("combination", "a")
    tied = listed.join(first, "combination").select("a", F.col("owner").alias("b"))

    many = useful.where(F.col("items") > few).select(F.col("owner").alias("a"), "item")
    counted = many.join(useful.select("item", F.col("owner").alias("b")), "item").where("a <> b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))
    return tied.where("a <> b").unionByName(counted.where(F.col("common") >= shared).select("a", "b")).distinct()
