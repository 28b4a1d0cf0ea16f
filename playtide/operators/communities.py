"""Community detection in a bipartite graph of members and items, using bipartite modularity (Barber, 2007).

Each node is assigned to the community where its edge count most exceeds the count expected by chance. This
correction stops a very popular item from pulling all nodes into one community. No item-item pairs are generated.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.operators.joins import lookup_join, force_shuffle_join, salt_hot_keys
from playtide.session import cached, materialize, materialize_with_aggregate, stored

_EDGES_PER_TASK = 200_000


class Communities(NamedTuple):
    """Member and item nodes with their `degree` and `community`, which is null if no label propagated to the node."""

    members: DataFrame
    items: DataFrame


def bipartite_communities(
    edges: DataFrame, member_col: str, item_col: str
) -> Communities:
    """Detect communities without fixing their number in advance. Each is labelled with an item ID.

    Every item starts with its own label. Labels then propagate alternately to members and items, and communities
    merge where that increases modularity, until no label changes (Liu and Murata, 2010). This converges because
    propagation never lowers modularity and merges reduce the number of labels. `edges` must be distinct and is
    read in every iteration.
    """
    degrees, n_edges = materialize_with_aggregate(
        edges.groupBy(item_col).agg(F.count("*").alias("degree")), F.sum("degree")
    )
    items = degrees.withColumn("community", F.col(item_col))
    with _community_edge_counter(
        edges, member_col, item_col, n_edges
    ) as count_member_edges, _community_edge_counter(
        edges, item_col, member_col, n_edges
    ) as count_item_edges:
        while True:
            members = stored(
                _select_best_communities(count_member_edges(items), member_col)
            )
            edge_counts = stored(count_item_edges(members).drop("volume"))
            merged = lookup_join(
                _select_best_communities(edge_counts, item_col),
                force_shuffle_join(_find_community_merges(edge_counts, n_edges)),
                ["community"],
            )
            community = F.coalesce("other", "community").alias("community")
            previous_items, items = items, stored(
                merged.select(item_col, "degree", community)
            )
            if items.join(
                force_shuffle_join(previous_items), [item_col, "community"], "left_anti"
            ).isEmpty():
                return Communities(members, items)


def seeded_communities(
    edges: DataFrame, member_col: str, item_col: str, k: int, iterations: int = 3
) -> Communities:
    """Split the graph into at most `k` communities, seeded from and labelled with the highest-degree items.

    This suits models that need a fixed number of large groups. `edges` must be distinct and is read in every iteration.
    """
    degrees, n_edges = materialize_with_aggregate(
        edges.groupBy(item_col).agg(F.count("*").alias("degree")), F.sum("degree")
    )
    seeds = materialize(degrees.orderBy(F.desc("degree"), item_col).limit(k))
    members = None
    items = seeds.withColumn("community", F.col(item_col))
    with _community_edge_counter(
        edges, member_col, item_col, n_edges
    ) as count_member_edges, _community_edge_counter(
        edges, item_col, member_col, n_edges
    ) as count_item_edges:
        for _ in range(iterations):
            members = stored(
                _select_best_communities(count_member_edges(items), member_col)
            )
            items = stored(
                _select_best_communities(count_item_edges(members), item_col)
            )
    return Communities(members, items)


@contextmanager
def _community_edge_counter(
    edges: DataFrame, node: str, other: str, n_edges: int | None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that takes the other side's nodes and returns each node's edge `count` per `community`.

    The result also includes the node's `degree` and `best` community. Edges are partitioned and cached once. Labels
    are shuffled in each iteration because they grow with the graph, and their broadcasts would accumulate.
    """
    n_edges = n_edges or 1
    salt = salt_hot_keys(edges, [other], by=[node])
    join_keys = [other, "_salt"]
    node_window = Window.partitionBy(node)
    partitioned_edges = (
        salt.spread(edges)
        .repartition(n_edges // _EDGES_PER_TASK + 1, *join_keys)
        .sortWithinPartitions(*join_keys)
    )
    gain = F.col("count") - F.col("degree") * (F.col("volume") / n_edges)

    def count_edges(other_nodes: DataFrame) -> DataFrame:
        labelled_nodes = other_nodes.filter(F.isnotnull("community"))
        volumes = labelled_nodes.groupBy("community").agg(
            F.sum("degree").alias("volume")
        )
        labels = lookup_join(
            labelled_nodes.select(other, "community"),
            force_shuffle_join(volumes),
            ["community"],
        )
        return (
            partitioned_edges.join(
                force_shuffle_join(salt.replicate(labels)), join_keys, "left"
            )
            .groupBy(node, "community", "volume")
            .count()
            .withColumn("degree", F.sum("count").over(node_window))
            .withColumn(
                "best",
                F.max(F.struct(gain, "community")).over(node_window)["community"],
            )
        )

    with cached(partitioned_edges):
        yield count_edges


def _select_best_communities(edge_counts: DataFrame, node: str) -> DataFrame:
    """Return each node with its `degree` and the `community` with the highest modularity gain."""
    return edge_counts.filter(F.col("community").eqNullSafe(F.col("best"))).select(
        node, "degree", "community"
    )


def _find_community_merges(
    item_edge_counts: DataFrame, n_edges: int | None
) -> DataFrame:
    """Map each `community` to its best merge target, `other`, if the target is larger and not merging elsewhere."""
    both_directions = F.expr(
        "stack(2, community, other, count, 0L, other, community, 0L, count)"
    )
    counts = item_edge_counts.groupBy("community", F.col("best").alias("other")).agg(
        F.sum("count").alias("count")
    )
    links = stored(
        counts.select(both_directions.alias("community", "other", "sent", "received"))
    )
    sums = [F.sum(name).cast("double").alias(name) for name in ("sent", "received")]
    volumes = links.groupBy("community").agg(*sums)
    edge_counts = links.groupBy("community", "other").agg(
        F.sum(F.col("sent") + F.col("received")).alias("edges")
    )
    other_volumes = force_shuffle_join(
        volumes.toDF("other", "other_sent", "other_received")
    )
    with_volumes = lookup_join(
        edge_counts.filter("community != other"),
        force_shuffle_join(volumes),
        ["community"],
    )
    pairs = lookup_join(with_volumes, other_volumes, ["other"])
    gain = F.col("edges") - F.expr("sent * other_received + other_sent * received") / (
        n_edges or 1
    )
    is_larger = F.expr(
        "(other_sent + other_received, other) > (sent + received, community)"
    ).alias("larger")
    best_targets = (
        pairs.filter(gain > 0)
        .groupBy("community")
        .agg(F.max(F.struct(gain, "other", is_larger)).alias("best"))
    )
    merges = best_targets.filter("best.larger").select("community", "best.other")
    return merges.join(
        force_shuffle_join(merges.select(F.col("community").alias("other"))),
        "other",
        "left_anti",
    )
