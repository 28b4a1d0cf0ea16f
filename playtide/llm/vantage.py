"""An exact Hamming-distance self-join of 64-bit fingerprints with vantage-point trees (Yianilos, 1993).

Each node partitions its points by distance from a vantage point. Every point has one primary leaf and is replicated
to another branch only if the triangle inequality allows a neighbour there. The top of the tree is fitted on a
sample and routes points to shards that overlap at their boundaries. Each shard builds its subtree in a task.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Split = tuple[np.uint64, int]
Leaf = tuple[int, np.ndarray, np.ndarray]

_LEAF_POINTS = 128
_REPLICAS_PER_BLOCK = 4096
_SAMPLE_PER_SHARD = 64
_MAX_SAMPLE = 2_000_000


def hamming_links(
    fingerprints: DataFrame, radius: int, points_per_shard: int = 30_000
) -> DataFrame:
    """Return edges `(left, right)` with the same connected components as all pairs within Hamming distance `radius`.

    `fingerprints` must have one column of distinct longs and is scanned three times. Each shard finds all its pairs
    and returns a spanning forest, so the edge count of a dense cluster is linear in its number of points.
    """
    splits = _fit_shards(fingerprints, points_per_shard)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            signed_points = batch.column(0).to_numpy()
            all_rows = np.arange(len(signed_points))
            no_replicas = np.arange(0)
            leaves = _partition_into_leaves(
                signed_points.view(np.uint64),
                all_rows,
                no_replicas,
                radius,
                lambda node, _: splits.get(node),
            )
            assignments = [
                (node, rows, rows is primaries)
                for node, primaries, replicas in leaves
                for rows in (primaries, replicas)
            ]
            nodes, rows, is_primary = zip(*assignments, strict=True)
            sizes = [len(group) for group in rows]
            columns = [
                np.repeat(nodes, sizes),
                signed_points[np.concatenate(rows)],
                np.repeat(is_primary, sizes),
            ]
            yield pa.record_batch(columns, names=["shard", "point", "home"])

    def build_edges(shard: pa.Table) -> pa.Table:
        signed_points = shard["point"].to_numpy()
        roots = _cluster_shard(
            signed_points.view(np.uint64), shard["home"].to_numpy(), radius
        )
        is_non_root = roots != np.arange(len(roots))
        return pa.table(
            {
                "left": signed_points[is_non_root],
                "right": signed_points[roots[is_non_root]],
            }
        )

    shards = fingerprints.mapInArrow(
        assign_shards, "shard long, point long, home boolean"
    )
    return shards.groupBy("shard").applyInArrow(build_edges, "left long, right long")


def _fit_shards(fingerprints: DataFrame, points_per_shard: int) -> dict[int, Split]:
    """Fit the top-level splits, keyed by node, on a bounded sample. Sampling affects shard balance, not correctness."""
    n_points = fingerprints.count()
    if n_points <= points_per_shard:
        return {}
    fraction = min(_SAMPLE_PER_SHARD / points_per_shard, _MAX_SAMPLE / n_points, 0.5)
    sample = (
        fingerprints.sample(fraction, seed=0)
        .toArrow()
        .column(0)
        .to_numpy()
        .view(np.uint64)
    )
    splits = {}

    def fit_split(node: int, points: np.ndarray) -> Split | None:
        if len(points) > max(1, points_per_shard * fraction) and node.bit_length() < 62:
            splits[node] = _choose_split(points)
        return splits.get(node)

    list(
        _partition_into_leaves(
            sample, np.arange(len(sample)), np.arange(0), 0, fit_split
        )
    )
    return splits


def _choose_split(points: np.ndarray) -> Split:
    """Choose the sampled vantage point with the highest distance variance, and a median distance threshold.

    `points` must be distinct. The threshold is capped so that neither branch is empty.
    """
    sample = points[:: len(points) // 256 + 1]
    candidates = sample[:: len(sample) // 16 + 1]
    distances = np.bitwise_count(candidates[:, None] ^ sample)
    best = distances.var(axis=1).argmax()
    return candidates[best], min(
        int(np.median(distances[best])), int(distances[best].max()) - 1
    )


def _partition_into_leaves(
    points: np.ndarray,
    primaries: np.ndarray,
    replicas: np.ndarray,
    radius: int,
    get_split: Callable[[int, np.ndarray], Split | None],
) -> Iterator[Leaf]:
    """Yield the node ID, primary rows and replica rows of each leaf.

    A pair spanning a boundary is compared once, by replicating the outer point to the inner branch.
    """
    stack = [(1, primaries, replicas)]
    while stack:
        node, primaries, replicas = stack.pop()
        if not len(primaries) + len(replicas):
            continue
        if (split := get_split(node, points[primaries])) is None:
            yield node, primaries, replicas
            continue
        vantage, threshold = split
        primary_dist, replica_dist = (
            np.bitwise_count(points[rows] ^ vantage).astype(np.int16)
            for rows in (primaries, replicas)
        )
        new_replicas = primaries[
            (primary_dist > threshold) & (primary_dist <= threshold + radius)
        ]
        stack.append(
            (
                2 * node,
                primaries[primary_dist <= threshold],
                np.append(replicas[replica_dist <= threshold + radius], new_replicas),
            )
        )
        stack.append(
            (
                2 * node + 1,
                primaries[primary_dist > threshold],
                replicas[replica_dist > threshold - radius],
            )
        )


def _cluster_shard(
    points: np.ndarray, is_primary: np.ndarray, radius: int
) -> np.ndarray:
    """Label each point with the smallest row index in its connected component within the shard."""

    def fit_split(_: int, primary_points: np.ndarray) -> Split | None:
        return (
            _choose_split(primary_points)
            if len(primary_points) > _LEAF_POINTS
            else None
        )

    parents = np.arange(len(points))
    for _, primaries, replicas in _partition_into_leaves(
        points,
        np.flatnonzero(is_primary),
        np.flatnonzero(~is_primary),
        radius,
        fit_split,
    ):
        query_rows = np.append(primaries, replicas)
        for start in range(0, len(query_rows), _REPLICAS_PER_BLOCK):
            block = query_rows[start : start + _REPLICAS_PER_BLOCK]
            matches = np.flatnonzero(
                np.bitwise_count(points[primaries, None] ^ points[block]) <= radius
            )
            _union_sets(
                parents, primaries[matches // len(block)], block[matches % len(block)]
            )
    return _find_roots(parents, np.arange(len(points)))


def _find_roots(parents: np.ndarray, rows: np.ndarray) -> np.ndarray:
    roots = parents[rows]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[rows] = roots = ancestors
    return roots


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
