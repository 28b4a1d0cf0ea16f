import math

import numpy as np
import pyarrow as pa
import pytest

from playtide.llm import top_k
from playtide.llm.queries import nearest_vectors
from playtide.llm.top_k import top_k_inner_products
from tests.comparing import rows
from tests.llm.corpora import with_clashing_columns


def make_vectors_df(spark, pairs: list[tuple], element_type: pa.DataType):
    ids = [pair[0] for pair in pairs]
    vectors = [pair[1] for pair in pairs]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(element_type)),
    }
    return spark.createDataFrame(pa.table(columns))


def make_skewed_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(4)
    return (
        rng.normal(size=(count, 16))
        * 40
        / np.arange(1, 17)
        * rng.lognormal(size=(count, 1))
    ).astype(int)


def test_sharded_search_matches_brute_force_with_ties(spark):
    vectors = make_skewed_vectors(1500)
    vectors[::3], vectors[10] = vectors[np.abs(vectors).sum(axis=1).argmax()], 0
    vectors_df = with_clashing_columns(
        make_vectors_df(spark, list(enumerate(vectors.tolist())), pa.int64())
    )
    expected = []
    for query in range(0, 1500, 10):
        scores = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(vectors @ vectors[query])
            if vec_id != query
        )
        expected += [
            (query, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:5], 1)
        ]
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    assert (
        rows(top_k_inner_products(queries_df, vectors_df, values_per_task=1500))
        == expected
    )


def test_search_prunes_most_inner_products(monkeypatch):
    vectors = make_skewed_vectors(5000)
    product_counts = []
    shard = top_k._Shard(
        np.arange(5000),
        vectors,
        np.linalg.svd(vectors, full_matrices=False)[2][:3].T,
        6,
    )
    original = shard._products
    monkeypatch.setattr(
        shard,
        "_products",
        lambda *args: product_counts.append(len(args[-1])) or original(*args),
    )
    shard.search(np.arange(100), vectors[:100], 5, True)
    assert sum(product_counts) < 0.05 * 100 * 5000


def test_handles_duplicate_ragged_null_and_non_finite_vectors(spark):
    edge_cases = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, []),
        (4, None),
        (None, [9.0, 9.0]),
    ]
    edge_cases += [
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (8, [-1.0, -0.5]),
    ]
    vectors_df = make_vectors_df(spark, edge_cases, pa.float32())
    result_df = top_k_inner_products(
        vectors_df.filter("vec_id in (1, 4, 6)"), vectors_df
    )
    assert rows(result_df) == [(1, 1, 2, 3.0), (1, 2, 3, 0.0), (1, 3, 8, -2.0)]


def test_raises_on_int64_score_overflow(spark):
    vectors_df = make_vectors_df(spark, [(1, [2**32]), (2, [2**32])], pa.int64())
    with pytest.raises(OverflowError):
        top_k_inner_products(vectors_df, vectors_df)
