"""Connected components of large graphs by repeated contraction.

Each round every node adopts, among itself and its neighbours, the node with
the smallest hash, then follows that choice one step further. Nodes with the
same choice merge, and only the links between different merged nodes go on to
the next round. The hash changes per round, so no order of ids makes long
chains slow: the graph shrinks by a constant factor on average, whatever its
shape, and rounds grow with the log of its size.

A round is a pre-aggregated minimum and plain joins, which Spark splits where
one node has very many links. Rounds are written to the shared checkpoint
folder and removed when the result is written.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ordermart.session import materialize, scratch_scope


def _chosen_neighbours(links: DataFrame, round_number: int) -> DataFrame:
    """(node, target): each linked node's target, always in its own component."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
        links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    rank = lambda c: F.struct(F.xxhash64(F.lit(round_number), c).alias("h"), F.col(c).alias("id"))
    first = both.groupBy("node").agg(F.min(rank("other")).alias("_o")).select(
        "node", F.least(rank("node"), F.col("_o"))["id"].alias("_first"))
    return first


def component_labels(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that occurs in ``links``.

    ``links`` holds undirected links between long ids in columns ``left`` and
    ``right``; repeated links and links of a node to itself are allowed, rows
    with a null end are ignored. ``component`` is the smallest id reachable.
    An empty ``links`` gives an empty result.
    """
    spark = links.sparkSession
    with scratch_scope(spark):
        ends = links.select(F.col(left).cast("long").alias("a"), F.col(right).cast("long").alias("b")) \
            .where("a is not null and b is not null")
        loops = materialize(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        edges = loops.where("a <> b")
        rounds: list[DataFrame] = []
        while True:
            chosen = materialize(_chosen_neighbours(edges, len(rounds)), "chosen")
            further = chosen.select(F.col("node").alias("_first"), F.col("_first").alias("_second"))
            target = materialize(
                chosen.join(further, "_first", "left").select("node", F.coalesce("_second", "_first").alias("target")),
                "merged")
            rounds.append(target)
            ends_a = target.select(F.col("node").alias("a"), F.col("target").alias("ta"))
            ends_b = target.select(F.col("node").alias("b"), F.col("target").alias("tb"))
            left_over = Observation()
            edges = materialize(
                edges.join(ends_a, "a").join(ends_b, "b").where("ta <> tb")
                .select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b")).distinct()
                .observe(left_over, F.count(F.lit(1)).alias("n")), "links")
            if left_over.get["n"] == 0:
                break
        # From the last, smallest round back to the first.
        labels = rounds[-1]
        for earlier in reversed(rounds[:-1]):
            later = labels.select(F.col("node").alias("target"), F.col("target").alias("_final"))
            labels = earlier.join(later, "target", "left").select("node", F.coalesce("_final", "target").alias("target"))
        single = loops.where("a = b").select(F.col("a").alias("node"))
        labels = materialize(labels.unionByName(
            single.join(labels, "node", "left_anti").withColumn("target", F.col("node"))), "labels")
        smallest = labels.groupBy("target").agg(F.min("node").alias("component"))
        return materialize(labels.join(smallest, "target").select("node", "component"), "components", keep=True)


def connected_components(nodes: DataFrame, node_id: str, link_cols: Sequence[str]) -> DataFrame:
    """Add ``component`` = the smallest ``node_id`` in each node's component.

    Two nodes are linked when they share a non-null value of the same link
    column. ``node_id`` must be a unique, non-null long. Each group of equal
    values is linked through its smallest member, so links grow with the rows.
    """
    links = []
    for attr in link_cols:
        members = nodes.where(F.col(attr).isNotNull()).select(F.col(node_id).alias("a"), F.col(attr).alias("_value"))
        # Written before the join, so that Spark can split the members of a very common value.
        first = materialize(members.groupBy("_value").agg(F.min("a").alias("b")), "first-members")
        links.append(members.join(first, "_value").select("a", "b"))
    labels = component_labels(reduce(lambda x, y: x.unionByName(y), links), "a", "b")
    return nodes.join(labels.withColumnRenamed("node", node_id), node_id, "left").withColumn(
        "component", F.coalesce("component", node_id))
