"""Connected components of large graphs with DataFrame joins (large-star / small-star).

The alternating large-star and small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), converge in
O(log^2 n) rounds whatever the graph's diameter. Each round is an
aggregation plus a join; no node's neighbourhood is ever gathered in one
place, so a hub with millions of edges only skews a join that adaptive
execution splits. Each round's edges are stored in the shared folder, which
cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _canonical(edges: DataFrame) -> DataFrame:
    return (edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .filter(F.col("a") != F.col("b")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = both.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(out)


def _small_star(edges: DataFrame) -> DataFrame:
    lower = _both_ways(edges).filter(F.col("v") < F.col("u"))
    m = lower.groupBy("u").agg(F.min("v").alias("m"))
    spokes = lower.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    hubs = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _canonical(spokes.unionByName(hubs))


def _is_star_forest(edges: DataFrame) -> bool:
    """Every larger endpoint appears once and never as a smaller endpoint."""
    leaves = edges.groupBy("b").agg(F.count(F.lit(1)).alias("_n"))
    multi = leaves.filter(F.col("_n") > 1).limit(1).count()
    if multi:
        return False
    centers = edges.select(F.col("a").alias("b")).distinct()
    return leaves.join(centers, "b", "left_semi").limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge; the component is its smallest node.

    ``edges`` has columns ``a`` and ``b`` (any orderable type), read as
    undirected.
    """
    current = materialize(_canonical(edges), "components")
    while not _is_star_forest(current):
        current = materialize(_small_star(_large_star(current)), "components")
    leaves = current.select(F.col("b").alias("node"), F.col("a").alias("component"))
    centers = current.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return leaves.unionByName(centers)


def components_within_groups(rows: DataFrame, alike: Callable[[DataFrame], DataFrame], least: float) -> DataFrame:
    """``(node, component)`` as if ``alike`` had seen every pair of nodes that share a group.

    ``rows`` has the columns key (the group), id and size, and is read several times; ``alike`` keeps those of
    the pairs ``(a, b)`` that are linked, which only nodes can be whose sizes have a ratio of at least ``least``.
    In each round, the members with the most links so far represent their group and are compared with all
    members that are not yet connected to them. A representative then leaves the group, since none of its pairs is
    open. A group is done when its other members are all connected. Groups that stay apart get four times
    as many representatives in each round, and as soon as all open pairs are no more than the rows were at first, they are
    compared at once.
    """
    members = rows.select("key", "id", "size", F.col("id").alias("component"), F.lit(0).cast("bigint").alias("links"))
    forest, parts, most = None, 1, 0
    while True:
        split = members.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).filter("_low != _high")
        members = materialize(members.join(split.select("key"), "key", "left_semi"), "open-groups")
        count, open_pairs = members.groupBy("key").count().agg(F.sum("count"), F.sum(F.col("count") * F.col("count") / 2)).first()
        most = most or count or 0
        last = (open_pairs or 0) <= most
        own = F.struct("links", "id", "size", "component")
        if last:
            chosen = members.select("key", own.alias("r"))
        else:
            chosen = members.groupBy("key", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("_part")).agg(F.max(own).alias("r"))
            chosen = materialize(chosen.select("key", "r"), "representatives")
        near = F.least("size", "r.size") >= F.greatest("size", "r.size") * least - 1e-6
        pairs = members.join(chosen, "key").filter((F.col("component") != F.col("r.component")) & near)
        pairs = materialize(pairs.select(F.least("id", "r.id").alias("a"), F.greatest("id", "r.id").alias("b")).distinct(), "candidates")
        found = materialize(alike(pairs).select("a", "b"), "links")
        components = connected_components(found if forest is None else forest.unionByName(found))
        if last:
            return components
        forest = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        new = _both_ways(found).groupBy(F.col("u").alias("id")).agg(F.count(F.lit(1)).alias("_new"))
        rest = members.select("key", "id", "size", "links").join(chosen.select("key", F.col("r.id").alias("id")), ["key", "id"], "left_anti")
        members = rest.join(components.withColumnRenamed("node", "id"), "id", "left").join(new, "id", "left").select(
            "key", "id", "size", F.coalesce("component", "id").alias("component"), (F.col("links") + F.coalesce("_new", F.lit(0))).alias("links"))
        parts *= 4
