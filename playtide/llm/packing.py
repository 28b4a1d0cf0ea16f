"""Length-bucketed training batches with a fixed token budget and bucket lengths chosen to minimize padding."""

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtide.llm.frames import shuffle_partitions
from playtide.session import stored

_SEQUENCES_PER_SLICE = 5_000_000


def pack_batches(
    docs: DataFrame,
    max_length: int = 2048,
    token_budget: int = 65_536,
    buckets: int = 16,
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
) -> DataFrame:
    """Assign documents with known token counts to batches, returning one row per sequence.

    Documents are split into sequences of at most `max_length` tokens, without truncation. Each row has the document
    id, a zero-based `part`, `token_start` and `n_tokens`. Each sequence needs `padding` extra tokens to reach its
    `bucket_length`. Up to `buckets` lengths are chosen to minimize total padding. A batch holds as many sequences
    from one bucket as fit in `token_budget`, and only the last batch of each bucket may be partial. `batch_id` is
    zero-based and contiguous, and `slot` is the sequence's index within its batch.

    A document with a null or non-positive length yields one row with no tokens and no batch. Duplicate rows and null
    ids are packed normally. Within a bucket, sequences are assigned by a hash of id and part, independent of input
    order. Other columns are ignored. Empty input returns no rows.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "there must be a bucket, and token_budget must hold a sequence of max_length"
        )
    total_tokens = F.greatest(F.col(length_col).cast("long"), F.lit(0))
    sequences = _split_into_sequences(
        stored(docs.select(F.col(id_col).alias("id"), total_tokens.alias("total"))),
        max_length,
    )
    non_empty = sequences.filter(F.col("n_tokens") > 0)
    histogram = np.array(
        sorted(non_empty.groupBy("n_tokens").count().collect()), np.int64
    ).reshape(-1, 2)
    lengths, counts = histogram.T
    bounds = optimal_bucket_lengths(lengths, counts, buckets) or [max_length]
    sequences_per_bucket = (
        np.bincount(np.searchsorted(bounds, lengths), counts, len(bounds))
        .astype(np.int64)
        .tolist()
    )
    batches_per_bucket = [
        -(-size // (token_budget // bound))
        for bound, size in zip(bounds, sequences_per_bucket, strict=True)
    ]
    batch_offsets = F.array(
        *(
            F.lit(offset).cast("long")
            for offset in accumulate(batches_per_bucket, initial=0)
        )
    )

    bucket_index = sum((F.col("n_tokens") > bound).cast("int") for bound in bounds)
    num_slices = max(
        shuffle_partitions(docs.sparkSession),
        max(sequences_per_bucket) // _SEQUENCES_PER_SLICE,
    )
    numbered = _number_within_buckets(
        non_empty.withColumn("bucket", bucket_index), num_slices
    )
    batch_size = F.floor(token_budget / F.col("bucket_length"))
    batched = numbered.withColumn(
        "bucket_length", F.get(F.lit(bounds), "bucket")
    ).select(
        *sequences.columns,
        "bucket_length",
        (F.col("bucket_length") - F.col("n_tokens")).alias("padding"),
        (F.get(batch_offsets, "bucket") + _int_div(F.col("number"), batch_size)).alias(
            "batch_id"
        ),
        (F.col("number") % batch_size).cast("int").alias("slot"),
    )
    empty = sequences.filter(F.col("n_tokens") == 0).withColumns(
        {"bucket_length": F.lit(0), "padding": F.lit(0)}
    )
    return batched.unionByName(empty, allowMissingColumns=True).withColumnRenamed(
        "id", id_col
    )


def optimal_bucket_lengths(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> list[int]:
    """Return up to `buckets` lengths that minimize padding for a histogram sorted by ascending length.

    Uses dynamic programming, where `cost[j]` is the padded size of the first j lengths. The optimal start of the last
    bucket is non-decreasing in j, so each additional bucket takes O(n log n) by divide and conquer.
    """
    cumulative_counts = np.append(0, np.cumsum(counts))
    num_lengths = len(lengths)
    cost = cumulative_counts * np.append(0, lengths)
    backpointers = [np.zeros(num_lengths + 1, int)]
    for _ in range(min(buckets, num_lengths) - 1):
        next_cost = cost.copy()
        best_start = np.zeros(num_lengths + 1, int)
        stack = [(1, num_lengths, 0, num_lengths - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start, end - 1) + 1)
                candidate_costs = (
                    cost[candidates]
                    + (cumulative_counts[end] - cumulative_counts[candidates])
                    * lengths[end - 1]
                )
                next_cost[end], best_start[end] = (
                    candidate_costs.min(),
                    min_start + candidate_costs.argmin(),
                )
                stack += [
                    (low, end - 1, min_start, best_start[end]),
                    (end + 1, high, best_start[end], max_start),
                ]
        cost = next_cost
        backpointers.append(best_start)
    bounds, end = [], num_lengths
    while end:
        bounds.append(int(lengths[end - 1]))
        end = backpointers.pop()[end]
    return bounds[::-1]


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _split_into_sequences(doc_lengths: DataFrame, max_length: int) -> DataFrame:
    last_part = _int_div(
        F.greatest(F.col("total") - 1, F.lit(0)), F.lit(max_length)
    ).cast("int")
    start = F.col("part").cast("long") * max_length
    size = F.least(F.col("total") - start, F.lit(max_length)).cast("int")
    parts = doc_lengths.withColumn("part", F.explode(F.sequence(F.lit(0), last_part)))
    return parts.select(
        "id", "part", start.alias("token_start"), size.alias("n_tokens")
    )


def _number_within_buckets(sequences: DataFrame, num_slices: int) -> DataFrame:
    """Assign zero-based row numbers within each bucket, in parallel across hash slices.

    Each slice is offset by the row count of the preceding slices. The offsets table has one row per bucket and slice.
    """
    hashed = sequences.withColumn("draw", F.xxhash64("id", "part", "n_tokens"))
    sliced = hashed.withColumn("slice", F.pmod("draw", F.lit(num_slices)))
    preceding_count = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("slice")
    ) - F.col("count")
    offsets = (
        sliced.groupBy("bucket", "slice")
        .count()
        .select("bucket", "slice", preceding_count.alias("offset"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("bucket", "slice").orderBy("draw", "id", "part")
    )
    return sliced.join(F.broadcast(offsets), ["bucket", "slice"]).withColumn(
        "number", F.col("offset") + row_number - 1
    )
