"""Graph algorithms implemented as joins and aggregations over edge tables, without collecting adjacency lists."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.operators.joins import is_broadcastable, lookup_join, salt_hot_keys
from playtide.session import cached, materialize, materialize_with_aggregate, staged

_LINKS_PER_TASK = 200_000


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label every `node` of an undirected graph with its `component`, identified by one of the component's nodes.

    Each iteration merges every node into the one with the lowest hash within two hops (local contraction: Lacki,
    Mirrokni and Wlodarczyk, 2018). The graph shrinks geometrically, so a path graph takes O(log n) iterations
    and a star graph only one.
    """
    edges = edges.select(F.col(src_col).alias("node"), F.col(dst_col).alias("other"))
    node_mappings = []
    with ExitStack() as stack:
        while not node_mappings or not edges.isEmpty():
            node_mappings.append(
                materialize(_lowest_within_two_hops(edges, seed=len(node_mappings)))
            )
            # A checkpoint would keep the size estimate, whose digit count multiplies per iteration and stalls planning.
            edges = stack.enter_context(
                staged(_contract_edges(edges, node_mappings[-1]))
            )
    labels = node_mappings.pop()
    for node_mapping in reversed(node_mappings):
        final_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        component = F.coalesce("final", "component").alias("component")
        labels = lookup_join(node_mapping, final_labels, ["component"]).select(
            "node", component
        )
    return labels


def _lowest_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    def min_by_hash(column: str) -> Column:
        return F.min_by(column, F.xxhash64(F.lit(seed), column)).alias("component")

    def make_edge(src_col: str, dst_col: str) -> Column:
        return F.struct(F.col(src_col).alias("node"), F.col(dst_col).alias("other"))

    symmetric_edges = edges.select(
        F.inline(F.array(make_edge("node", "other"), make_edge("other", "node")))
    )
    neighbours = symmetric_edges.select(
        "other", F.explode(F.array("node", "other")).alias("near")
    )
    one_hop_min = neighbours.groupBy("other").agg(min_by_hash("near"))
    return (
        lookup_join(symmetric_edges, one_hop_min, ["other"], "inner")
        .groupBy("node")
        .agg(min_by_hash("component"))
    )


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    """Map both endpoints of each edge to their merged nodes, dropping self-loops and duplicates."""
    for _ in ("node", "other"):
        relabelled = lookup_join(edges, node_mapping, ["node"], "inner")
        edges = relabelled.select(
            F.col("other").alias("node"), F.col("component").alias("other")
        )
    canonical_edges = edges.select(
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    )
    return canonical_edges.filter(F.col("node") != F.col("other")).distinct()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of every `node` over a fixed number of iterations. Scores sum to 1.

    `edges` has one row per `source` and `target`, both of the same type as `node`, with a positive `weight`.
    A dangling node (one without outgoing edges) distributes its score evenly over all nodes.
    """
    inflow, n_nodes = materialize_with_aggregate(
        nodes.select("node", F.lit(0.0).alias("received")), F.count("*")
    )
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = lookup_join(edges, out_weights, ["source"], "inner").select(
        "source",
        F.col("target").alias("node"),
        (F.col("weight") / F.col("total")).alias("share"),
    )
    # Zero-weight self-loops keep nodes without incoming edges in the result.
    self_loops = inflow.select(
        F.col("node").alias("source"), "node", F.lit(0.0).alias("share")
    )
    all_links, n_links = materialize_with_aggregate(
        transitions.unionByName(self_loops), F.count("*")
    )
    total_inflow = 0.0
    with _prepartitioned_link_joiner(
        all_links, n_links // _LINKS_PER_TASK + 1, is_broadcastable(inflow)
    ) as join_links:
        for _ in range(iterations if n_nodes else 0):
            contribs = join_links(
                inflow.select(
                    F.col("node").alias("source"),
                    _page_rank_score(total_inflow, n_nodes, damping),
                )
            )
            next_inflow = contribs.groupBy("node").agg(
                F.sum(F.col("share") * F.col("score")).alias("received")
            )
            inflow, total_inflow = materialize_with_aggregate(
                next_inflow, F.sum("received")
            )
    return inflow.select("node", _page_rank_score(total_inflow, n_nodes or 1, damping))


@contextmanager
def _prepartitioned_link_joiner(
    links: DataFrame, tasks: int, few_nodes: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins scores to the links on `source` without reshuffling the links."""
    if few_nodes:
        with cached(links.repartition(tasks, "node")) as links_by_target:
            yield lambda scores: links_by_target.join(F.broadcast(scores), "source")
    else:
        salt = salt_hot_keys(links, ["source"], by=["node"])
        join_keys = ["source", "_salt"]
        with cached(
            salt.spread(links).repartition(tasks, *join_keys)
        ) as links_by_source:
            yield lambda scores: links_by_source.join(salt.replicate(scores), join_keys)


def _page_rank_score(total_inflow: float, n_nodes: int, damping: float) -> Column:
    """Compute `score`, distributing unpropagated rank evenly to account for teleportation and dangling nodes."""
    return (F.col("received") * damping + (1 - damping * total_inflow) / n_nodes).alias(
        "score"
    )
