import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from playtide.llm.packing import optimal_bucket_lengths, pack_batches
from tests.comparing import rows
from tests.llm.corpora import with_clashing_columns

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint"


def test_bucket_lengths_minimize_padding():
    rng = random.Random(6)
    for _ in range(200):
        lengths = np.array(sorted(rng.sample(range(1, 60), rng.randint(1, 10))))
        counts, n_buckets = np.array(
            rng.choices([1, 1, 2, 50], k=len(lengths))
        ), rng.randint(1, 5)
        candidates = [
            [*subset, lengths[-1]]
            for subset in combinations(lengths[:-1], min(n_buckets, len(lengths)) - 1)
        ]
        actual = optimal_bucket_lengths(lengths, counts, n_buckets)
        padded_totals = [
            np.array(bounds)[np.searchsorted(bounds, lengths)] @ counts
            for bounds in [actual, *candidates]
        ]
        assert len(actual) <= n_buckets and padded_totals[0] == min(padded_totals)


def test_packs_all_tokens_and_fills_batches(frame):
    rng = random.Random(7)
    docs = [
        (doc_id, rng.choice([17, rng.randint(1, 64), rng.randint(1, 300)]))
        for doc_id in range(900)
    ]
    packed = rows(
        pack_batches(
            frame(LENGTHS_SCHEMA, docs), max_length=64, token_budget=200, buckets=4
        )
    )
    token_counts = Counter()
    batches = defaultdict(list)
    for doc_id, part, start, size, bucket_length, padding, batch_id, slot in packed:
        assert (
            start == token_counts[doc_id] == part * 64
            and padding == bucket_length - size >= 0
        )
        token_counts[doc_id] += size
        batches[batch_id, bucket_length].append(slot)
    assert token_counts == dict(docs)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, bucket_length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) <= 200 // bucket_length
        )
        assert (
            len(slots) == 200 // bucket_length
            or (batch_id + 1, bucket_length) not in batches
        )
    assert (
        rows(pack_batches(frame(LENGTHS_SCHEMA, docs[::-1]).repartition(3), 64, 200, 4))
        == packed
    )


def test_handles_edge_cases(frame):
    docs = with_clashing_columns(
        frame(LENGTHS_SCHEMA, [(1, None), (2, 0), (3, -5), (4, 3), (4, 3), (None, 8)])
    )
    assert rows(pack_batches(docs, max_length=8, token_budget=8)) == [
        (1, 0, 0, 0, 0, 0, None, None),
        (2, 0, 0, 0, 0, 0, None, None),
        (3, 0, 0, 0, 0, 0, None, None),
        (4, 0, 0, 3, 3, 0, 0, 0),
        (4, 0, 0, 3, 3, 0, 0, 1),
        (None, 0, 0, 8, 8, 0, 1, 0),
    ]
