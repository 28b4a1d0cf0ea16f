"""Test skew-resistant operators against brute-force references on data dominated by one hot key."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtide.functions.time import MINUTE, SECOND
from playtide.operators.communities import bipartite_communities, seeded_communities
from playtide.operators.graph import connected_components, page_rank
from playtide.operators.joins import join_null_safe, lookup_join
from playtide.operators.quantiles import exact_median, percentile_rank, values_at_ranks
from playtide.operators.ranking import number_rows, deduplicate_by_key
from playtide.operators.runs import StateRuns
from playtide.operators.sessions import build_partial_sessions, sessionize
from playtide.operators.timeline import (
    asof_join,
    with_rolling_aggregates,
    running_max,
    with_previous,
)
from tests.comparing import rows
from tests.tables import utc_ts

SCHEMA = "key int, ts timestamp, x int"


def make_time_series(seed: int, size: int = 300) -> list[tuple]:
    """Generate sorted rows with unique (key, ts) pairs, on a coarse grid so many fall exactly on boundaries."""
    rng = random.Random(seed)
    grid = [utc_ts("00:00") + step * 10 * SECOND for step in range(-200, 200)]
    key_ts_pairs = {
        (rng.choice([1, 1, 1, 1, 2, 3]), rng.choice(grid)) for _ in range(size)
    }
    return [
        (key, ts, rng.choice([None, rng.randrange(1000)]))
        for key, ts in sorted(key_ts_pairs)
    ]


def test_with_previous(frame):
    data = make_time_series(1)
    actual = with_previous(
        frame(SCHEMA, data), ["key"], ["ts"], ["ts", "x"], width=2 * MINUTE
    )
    previous_by_row = {
        row: prev_row[1:] for prev_row, row in pairwise(data) if prev_row[0] == row[0]
    }
    expected = [(*row[:2], *previous_by_row.get(row, (None, None))) for row in data]
    assert (
        rows(actual, "key", "ts", F.col("previous.ts").alias("before"), "previous.x")
        == expected
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_max(frame, inclusive):
    data = make_time_series(2)

    def compute_expected_max(key, ts):
        seen = [
            x
            for k, t, x in data
            if k == key and x is not None and (t <= ts if inclusive else t < ts)
        ]
        return max(seen, default=None)

    actual = running_max(frame(SCHEMA, data), ["key"], "ts", ["x"], MINUTE, inclusive)
    assert rows(actual) == [
        (key, ts, compute_expected_max(key, ts)) for key, ts, _ in data
    ]


@pytest.mark.parametrize("tolerance", [None, 30 * SECOND])
def test_asof_join(frame, tolerance):
    probes = [(key, ts) for key, ts, _ in make_time_series(3)] * 2 + [
        (None, utc_ts("00:00")),
        (9, utc_ts("00:00")),
    ]
    left = [(row_id, *probe) for row_id, probe in enumerate(probes)]
    right = [
        (key, ts, x or 0)
        for key, ts, x in make_time_series(4, 100) + make_time_series(5, 100)
    ] + [(None, utc_ts("00:00"), 1)]

    def find_match(key, left_ts):
        candidates = [
            (ts, x) for k, ts, x in right if key and k == key and ts <= left_ts
        ]
        within_tolerance = [
            (ts, x)
            for ts, x in candidates
            if left_ts - ts <= (tolerance or timedelta.max)
        ]
        return max(
            within_tolerance, key=lambda pair: (pair[0], -pair[1]), default=(None, None)
        )

    join_inputs = frame("n int, key int, at timestamp", left), frame(SCHEMA, right)
    joined = asof_join(*join_inputs, ["key"], "at", "ts", tolerance, MINUTE)
    assert rows(joined) == [
        (row_id, key, left_ts, *find_match(key, left_ts))
        for row_id, key, left_ts in left
    ]


@pytest.mark.parametrize("ahead", [False, True])
def test_rolling_aggregates(frame, ahead):
    data = make_time_series(6)

    def aggregate_window(key, ts):
        start, end = (ts, ts + MINUTE) if ahead else (ts - MINUTE, ts)
        window_values = [
            x for k, t, x in data if k == key and start <= t <= end and x is not None
        ]
        return sum(window_values), max(window_values, default=None)

    actual = with_rolling_aggregates(
        frame(SCHEMA, data),
        ["key"],
        "ts",
        MINUTE,
        {"total": F.col("x")},
        {"peak": F.col("x")},
        ahead,
    )
    assert rows(actual) == [
        (key, ts, x, *aggregate_window(key, ts)) for key, ts, x in data
    ]


def split_runs(data: list[tuple], is_boundary) -> list[list[tuple]]:
    runs = [[data[0]]]
    for prev_row, row in pairwise(data):
        if prev_row[0] != row[0] or is_boundary(prev_row, row):
            runs.append([])
        runs[-1].append(row)
    return runs


def test_sessionize(frame):
    data, gap = make_time_series(7), 30 * SECOND
    partial_sessions = build_partial_sessions(
        frame(SCHEMA, data * 2), ["key"], "ts", gap, F.count("*").alias("n")
    )
    sessions = (
        sessionize(partial_sessions, ["key"], gap)
        .groupBy("key", "start_ts", "end_ts")
        .sum("n")
    )
    expected = split_runs(data, lambda prev_row, row: row[1] - prev_row[1] > gap)
    assert rows(sessions) == [
        (run[0][0], run[0][1], run[-1][1], 2 * len(run)) for run in expected
    ]


def test_sessionize_merges_nested_and_adjacent_partial_sessions(frame):
    intervals = [
        (1, utc_ts("01:00"), utc_ts("05:00")),
        (1, utc_ts("02:00"), utc_ts("02:00")),
        (1, utc_ts("05:01"), utc_ts("05:01")),
    ]
    sessions = sessionize(
        frame("key int, start_ts timestamp, end_ts timestamp", intervals),
        ["key"],
        MINUTE,
    )
    assert rows(sessions.distinct()) == [(1, utc_ts("01:00"), utc_ts("05:01"))]


@pytest.mark.parametrize("width", [10 * SECOND, 2 * MINUTE, 600 * MINUTE])
def test_state_runs_are_independent_of_bucket_width(frame, width):
    data = [
        (key, ts, x, None if (x or 0) < 700 else "high")
        for key, ts, x in make_time_series(8, 600)
    ]
    gap = 30 * SECOND
    next_ts_by_row = {
        row[:2]: next_row[1]
        for row, next_row in pairwise(data)
        if row[0] == next_row[0]
    }
    expected = []
    for run in split_runs(
        data, lambda prev_row, row: row[3] != prev_row[3] or row[1] - prev_row[1] > gap
    ):
        keys, times, xs, states = zip(*run, strict=True)
        peak = max((x for x in xs if x is not None), default=None)
        next_ts = next_ts_by_row.get(run[-1][:2])
        expected.append(
            (
                keys[0],
                times[0],
                times[-1],
                states[0],
                len(run),
                peak,
                list(times[:3]),
                next_ts,
            )
        )
    actual = StateRuns(["key"], "state", gap, maxima=["x"], head=3).find(
        frame(f"{SCHEMA}, state string", data), "ts", width
    )
    assert (
        rows(
            actual,
            "key",
            "start_ts",
            "end_ts",
            "state",
            "n_readings",
            "x",
            "head",
            "next_ts",
        )
        == expected
    )


def test_order_statistics(frame):
    rng = random.Random(9)
    samples = [
        rng.choice([-1, 0, 1]) * round(rng.lognormvariate(0, 3), 1) for _ in range(1000)
    ]
    groups = {1: samples, 2: [5.0], None: [1.0, 1.001]}
    numbers = frame(
        "key int, x double", [(key, x) for key, xs in groups.items() for x in xs]
    )
    histogram = numbers.groupBy("key", "x").count()
    actual = values_at_ranks(
        histogram, ["key"], "x", {f"p{n}": percentile_rank(n) for n in (1, 50, 95, 100)}
    )
    assert rows(actual) == [
        (key, *np.percentile(xs, [1, 50, 95, 100], method="inverted_cdf"))
        for key, xs in groups.items()
    ]
    assert rows(exact_median(histogram, ["key"], "x")) == [
        (key, np.median(xs)) for key, xs in groups.items()
    ]


def test_deduplicate_by_key_preserves_nulls_in_selected_row(frame):
    versions = frame(
        "key int, version int, x string",
        [(1, 1, "old"), (1, 2, None), (None, 3, "keyless")],
    )
    assert rows(deduplicate_by_key(versions, ["key"], "version")) == [
        (1, 2, None),
        (None, 3, "keyless"),
    ]
    assert rows(deduplicate_by_key(versions, ["key"], "version", lowest=True))[0] == (
        1,
        1,
        "old",
    )


def test_number_rows_across_partitions(frame, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    data = make_time_series(10)
    actual = number_rows(
        frame(SCHEMA, data[::-1]), ["ts"], "n", groups=["key"], after=100
    )
    assert rows(actual, "key", "ts", "x", "n") == [
        (*row, number)
        for _, group in groupby(data, lambda row: row[0])
        for number, row in enumerate(group, 101)
    ]


def test_null_keys_match_only_in_null_safe_join(frame):
    left = frame("key int", [(1,), (2,), (None,)])
    right = frame("key int, x int", [(1, 10), (None, 20)])
    assert rows(lookup_join(left, right, ["key"])) == [(1, 10), (2, None), (None, None)]
    assert rows(join_null_safe(left, right, ["key"])) == [(1, 10), (None, 20)]


def test_connected_components_with_long_chain_hub_and_isolated_nodes(frame):
    chain = random.Random(11).sample(range(1000), 1000)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(2000, 2500)),
        (7000, 7000),
        (-1, 2**62),
        (2**62, -1),
    ]
    members = defaultdict(set)
    for node, component in rows(
        connected_components(frame("a bigint, b bigint", edges), "a", "b")
    ):
        members[component].add(node)
    assert sorted(members.values(), key=len) == [
        {7000},
        {-1, 2**62},
        {5000, *range(2000, 2500)},
        set(chain),
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_very_long_chain_forms_single_component(spark):
    chain = spark.range(50_000).withColumn("next", F.col("id") + 1)
    assert rows(
        connected_components(chain, "id", "next").groupBy("component").count(), "count"
    ) == [(50_001,)]


def brute_force_page_rank(
    nodes: list, transitions: Counter, iterations: int
) -> np.ndarray:
    weights = np.array(
        [[transitions[source, target] for target in nodes] for source in nodes],
        dtype=float,
    )
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = 0.15 / len(nodes) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    return scores


@pytest.mark.parametrize(
    ("iterations", "broadcast_limit"), [(1, "10m"), (7, "10m"), (7, "-1")]
)
def test_page_rank_with_dangling_and_isolated_nodes(
    frame, settings, iterations, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng, nodes = random.Random(12), list(range(12))
    transitions = Counter((rng.randrange(7), rng.randrange(1, 10)) for _ in range(40))
    edges = frame(
        "source bigint, target bigint, weight bigint",
        [(*pair, weight) for pair, weight in transitions.items()],
    )
    actual = page_rank(
        frame("node bigint", [(node,) for node in nodes]), edges, iterations
    )
    expected = brute_force_page_rank(nodes, transitions, iterations)
    assert [score for _, score in rows(actual)] == pytest.approx(expected, abs=1e-12)


def test_seeded_communities_recover_planted_groups_despite_popular_item(frame):
    rng = random.Random(13)
    group_edges = {
        (user, user % 3 * 10 + item)
        for user in range(150)
        for item in (0, *rng.sample(range(1, 8), 2))
    }
    hub_and_isolated_edges = {(user, 99) for user in range(0, 150, 2)} | {(500, 500)}
    actual = seeded_communities(
        frame("user int, item int", group_edges | hub_and_isolated_edges),
        "user",
        "item",
        k=4,
    )
    communities = dict(rows(actual.items, "item", "community"))
    assert communities.pop(500) is None
    assert all(
        community == item // 10 * 10
        for item, community in communities.items()
        if item != 99
    )


def test_bipartite_communities_finds_one_community_per_disconnected_group(frame):
    rng = random.Random(14)
    edges = {
        (user, user % 40 * 10 + item)
        for user in range(800)
        for item in rng.sample(range(4), 2)
    }
    actual = rows(
        bipartite_communities(frame("user int, item int", edges), "user", "item").items,
        "item",
        "community",
    )
    assert len(actual) == 160 and len({community for _, community in actual}) == 40
    assert all(community // 10 == item // 10 for item, community in actual)
