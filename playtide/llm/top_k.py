"""Exact top-k inner-product search with norm and partial-sum pruning (Li, Chan, Yiu and Mamoulis, 2017).

Each query block is paired with each vector shard in a task of bounded size. A task scans vectors by descending
norm, and a query terminates early once no remaining vector can reach its k-th best score. Vectors are rotated onto
their right singular vectors so that the leading coordinates dominate the inner product. Cauchy-Schwarz bounds the
residual, and exact scores are computed only for pairs whose upper bound reaches the k-th best score.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from playtide.session import stored

_QUERIES_PER_TILE = 256
_VECTORS_PER_TILE = 2048
_VALUES_PER_CHECK = 1 << 20
# Fraction of the sum of squared singular values covered by the leading coordinates.
_HEAD_ENERGY = 0.85
# Bounds are widened by this fraction of the product of the norms, which far exceeds any rounding error.
_TOLERANCE = 1e-9


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
    values_per_task: int = 2_000_000,
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, 1-based `rank`, the vector's ID and `score`.

    IDs are integers, and ties are broken by smallest ID. With `exclude_self`, a query skips the vector with its ID.
    Integer vectors produce exact long scores, or raise OverflowError if scores could exceed 64 bits. Other types
    produce doubles. Each task holds about `values_per_task` components from each of the two inputs.

    Rows with a null ID, a null vector, or a null or non-finite component are dropped. Shorter vectors, including
    empty ones, are zero-padded. Rows are deduplicated by ID, keeping the maximum vector. A query with fewer than
    `k` candidates returns all of them. Other columns are ignored, and the result is empty if either input is.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_integral = all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in (queries, vectors)
    )
    dtype = "long" if is_integral else "double"
    queries, vectors = (
        stored(_get_valid_vectors(df, id_col, vector_col, dtype))
        for df in (queries, vectors)
    )
    query_stats = _collect_vector_stats(queries)
    vector_stats = _collect_vector_stats(vectors)
    if is_integral and query_stats["length"] * vector_stats["length"] >= 2.0**63 * (
        1 - _TOLERANCE
    ):
        raise OverflowError(
            "inner products of these vectors may not fit 64 bits; cast them to double"
        )
    dims = max(query_stats["dims"], vector_stats["dims"], 1)
    basis = _top_singular_vectors(vectors, dims)
    n_blocks = max(1, math.ceil(query_stats["rows"] * dims / values_per_task))
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(vector_stats["rows"] * dims / values_per_task),
        math.ceil(parallelism / n_blocks),
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        query_ids = block["id"].to_numpy()
        ids = shard["id"].to_numpy()
        query_matrix = _to_matrix(block["vector"], dims)
        index = _Shard(ids, _to_matrix(shard["vector"], dims), basis, k + 1)
        tiles = [
            slice(start, start + _QUERIES_PER_TILE)
            for start in range(0, len(query_matrix) or 1, _QUERIES_PER_TILE)
        ]
        return pa.concat_tables(
            index.search(query_ids[tile], query_matrix[tile], k, exclude_self)
            for tile in tiles
        )

    candidates = (
        _partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .groupBy("block", "shard")
        .cogroup(
            _partition_and_replicate(
                vectors, "shard", n_shards, "block", n_blocks
            ).groupBy("block", "shard")
        )
        .applyInArrow(search_shard, f"query_id long, id long, score {dtype}")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_col), "score"
    ).filter(F.col("rank") <= k)


def is_finite(component: Column) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(component.cast("double")) < math.inf, F.lit(False))


def _get_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, dtype: str
) -> DataFrame:
    projected = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast(f"array<{dtype}>").alias("raw"),
    )
    return (
        projected.filter(F.isnotnull("id") & F.forall("raw", is_finite))
        .groupBy("id")
        .agg(F.max("raw").alias("vector"))
    )


def _collect_vector_stats(df: DataFrame) -> dict:
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    aggs = (
        F.count("*").alias("rows"),
        F.max(F.size("vector")).alias("dims"),
        F.sqrt(F.max(squared_norm)).alias("length"),
    )
    return df.agg(*aggs).fillna(0).first().asDict()


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Assign each row a partition by ID hash and replicate it for every partition of the other input."""
    replica_ids = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    return df.withColumn(
        partition_col, F.pmod(F.xxhash64("id"), n_partitions).cast("int")
    ).withColumn(replica_col, replica_ids)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dims), values.dtype)
    matrix[np.arange(dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = values
    return matrix


def _top_singular_vectors(vectors: DataFrame, dims: int) -> np.ndarray:
    """Return the leading right singular vectors as columns, computed from the Gram matrix of all rows."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dims, dims))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dims).astype(float)
            gram += matrix.T @ matrix
        flat_indices = np.flatnonzero(np.tril(gram))
        yield pa.record_batch(
            [flat_indices, gram.flat[flat_indices]], names=["cell", "value"]
        )

    sums = (
        vectors.mapInArrow(compute_partial_gram, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    lower_triangle = np.zeros((dims, dims))
    lower_triangle.flat[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.nan_to_num(lower_triangle, posinf=0, neginf=0)
    )
    cumulative_energy = np.cumsum(eigenvalues[::-1])
    return eigenvectors[:, ::-1][
        :,
        : np.searchsorted(cumulative_energy, _HEAD_ENERGY * cumulative_energy[-1]) + 1,
    ].copy()


class _Shard:
    """Vectors sorted by descending norm. Duplicates keep only the `max_copies` smallest IDs, as no others can rank."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, head: np.ndarray, max_copies: int
    ):
        vector_bytes = vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
        group_ids = np.unique(vector_bytes, return_inverse=True)[1]
        group_order = np.lexsort((ids, group_ids))
        retained_rows = group_order[
            _positions_within_groups(group_ids[group_order]) < max_copies
        ]
        norms = np.linalg.norm(vectors, axis=1)
        order = retained_rows[np.argsort(-norms[retained_rows])]
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.lengths = norms[order]
        self.head = head
        self.bounding = self._bounding(self.vectors, self.lengths)

    def _bounding(self, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return rows of leading coordinates, residual norm and slack, whose inner products upper-bound the scores."""
        leading = vectors @ self.head
        residual_norms = np.linalg.norm(vectors - leading @ self.head.T, axis=1)
        return np.column_stack([leading, residual_norms, norms * math.sqrt(_TOLERANCE)])

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, exclude_self: bool
    ) -> pa.Table:
        norms = np.linalg.norm(queries, axis=1)
        bound_vectors = self._bounding(queries, norms)
        thresholds = np.full(len(queries), -np.inf)
        query_rows = np.arange(0)
        vector_rows = np.arange(0)
        scores = np.zeros(0, queries.dtype)
        start = 0
        while start < len(self.ids):
            active = np.flatnonzero(
                norms * self.lengths[start] * (1 + _TOLERANCE) >= thresholds
            )
            if not len(active):
                break
            # Start with small tiles, because nothing can be pruned until the score thresholds are set.
            end = start + min(max(start, 2 * k), _VECTORS_PER_TILE)
            new_query_rows, new_vector_rows = np.nonzero(
                bound_vectors[active] @ self.bounding[start:end].T
                >= thresholds[active, None]
            )
            new_query_rows = active[new_query_rows]
            new_vector_rows = new_vector_rows + start
            start = end
            if exclude_self:
                is_not_self = query_ids[new_query_rows] != self.ids[new_vector_rows]
                new_query_rows = new_query_rows[is_not_self]
                new_vector_rows = new_vector_rows[is_not_self]
            query_rows = np.append(query_rows, new_query_rows)
            vector_rows = np.append(vector_rows, new_vector_rows)
            scores = np.concatenate(
                [scores, *self._products(queries, new_query_rows, new_vector_rows)]
            )
            order = np.lexsort((self.ids[vector_rows], -scores, query_rows))
            ranks = _positions_within_groups(query_rows[order])
            kth_best = order[ranks == k - 1]
            top_k = order[ranks < k]
            thresholds[query_rows[kth_best]] = scores[kth_best]
            query_rows = query_rows[top_k]
            vector_rows = vector_rows[top_k]
            scores = scores[top_k]
        return pa.table(
            {
                "query_id": query_ids[query_rows],
                "id": self.ids[vector_rows],
                "score": scores,
            }
        )

    def _products(
        self, queries: np.ndarray, query_rows: np.ndarray, vector_rows: np.ndarray
    ) -> Iterator[np.ndarray]:
        step = max(1, _VALUES_PER_CHECK // queries.shape[1])
        for i in range(0, len(vector_rows), step):
            yield np.einsum(
                "ij,ij->i",
                queries[query_rows[i : i + step]],
                self.vectors[vector_rows[i : i + step]],
            )


def _positions_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run of equal values. `groups` must be sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)
