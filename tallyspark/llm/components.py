"""Connected components of an edge table, in a logarithmic number of joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (a, b): node, component_id (its smallest node).

    Each round every node moves to the neighbour (or itself) that a fresh random
    order puts first, and edges follow their ends. Edges inside one place vanish, so
    the table shrinks by a constant factor a round, whatever the shape of the graph.
    """
    moves: list[DataFrame] = []
    while True:
        links = staged(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        if links.isEmpty():
            break
        order = lambda c, r=len(moves): F.struct(F.xxhash64(c, F.lit(r)).alias("h"), F.col(c).alias("to"))
        ends = links.select(F.col("a").alias("node"), order("b").alias("o")).unionByName(links.select(F.col("b").alias("node"), order("a").alias("o")))
        near = ends.groupBy("node").agg(F.min("o").alias("o"))
        move = staged(near.select("node", F.least("o", order("node"))["to"].alias("to")), "moves")
        moves.append(move)
        edges = (
            links.join(move.toDF("a", "ma"), "a").join(move.toDF("b", "mb"), "b").select(F.col("ma").alias("a"), F.col("mb").alias("b"))
        )
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    follow = lambda at, move: at.join(move.toDF("to", "next"), "to", "left").select("node", F.coalesce("next", "to").alias("to"))
    last = reduce(follow, moves[1:], moves[0])
    # a component's last place is one of its nodes; name it by its smallest
    last = staged(last, "places")
    names = last.groupBy("to").agg(F.min("node").alias("component_id"))
    return staged(last.join(names, "to").select("node", "component_id"), "components")
