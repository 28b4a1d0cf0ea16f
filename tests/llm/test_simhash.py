import random
import re

import numpy as np
import pytest
import xxhash

from playtide.llm.simhash import drop_near_duplicates, near_duplicate_groups
from playtide.llm.vantage import hamming_links
from tests.comparing import rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    apply_random_edits,
    make_vocabulary,
    with_clashing_columns,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def component_labels(adjacency: np.ndarray) -> list[int]:
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = min_labels
    return labels.tolist()


def hamming_adjacency(points: np.ndarray, radius: int) -> np.ndarray:
    return np.bitwise_count(points[:, None] ^ points) <= radius


def test_fingerprints_and_groups_match_brute_force(frame, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng, vocabulary, texts = random.Random(2), make_vocabulary(900), []
    for _ in range(25):
        text = rng.choices(vocabulary, k=rng.choice([4, 40, 400]))
        for _ in range(8):
            texts.append(
                " ".join(
                    text := apply_random_edits(text, rng.randint(0, 2), rng, vocabulary)
                )
            )
    texts += [
        None,
        "",
        " \t\r\n",
        "One",
        "one  TWO",
        "ONE\vtwo",
        "É é\u00a0İ x y",
        "a a a a b",
    ]
    texts.append(" ".join(rng.choices(vocabulary, k=20_000)))
    fingerprints = np.array([fingerprint(text) for text in texts], np.uint64)
    docs = with_clashing_columns(frame(DOCS_SCHEMA, [*enumerate(texts), (0, texts[0])]))
    expected = list(
        zip(
            range(len(texts)),
            fingerprints.view(np.int64).tolist(),
            component_labels(hamming_adjacency(fingerprints, 3)),
        )
    )
    assert rows(near_duplicate_groups(docs, shard_points=20)) == expected
    assert len({component for *_, component in expected}) < len(set(fingerprints))


@pytest.mark.parametrize("shard_points", [100, 100_000])
def test_hamming_links_yield_same_connected_components_as_brute_force(
    frame, shard_points
):
    rng, unique_points = random.Random(3), set()
    for steps in [600, *[4] * 300]:
        point = centre = rng.getrandbits(64)
        for _ in range(steps):
            point = (centre if steps > 4 else point) ^ sum(
                1 << bit for bit in rng.sample(range(64), 3)
            )
            unique_points.add(point ^ rng.choice([0, 0, 1 << rng.randrange(64)]))
    points = np.array(sorted(unique_points), np.uint64)
    point_index = {point: i for i, point in enumerate(points.view(np.int64).tolist())}
    adjacency = np.eye(len(points), dtype=bool)
    for left, right in rows(
        hamming_links(
            frame("point bigint", [(point,) for point in point_index]), 3, shard_points
        )
    ):
        adjacency[point_index[left], point_index[right]] = adjacency[
            point_index[right], point_index[left]
        ] = True
    assert component_labels(adjacency) == component_labels(hamming_adjacency(points, 3))


def test_keeps_exactly_one_row_per_near_duplicate_group(frame):
    docs = [
        (3, "a b c d"),
        (2, "A B c  d"),
        (2, "A B c  d"),
        (None, "a b c d"),
        (None, "x y z"),
        (7, None),
        (8, ""),
    ]
    input_df = with_clashing_columns(frame(DOCS_SCHEMA, docs))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert rows(deduplicated_df, "doc_id", "text", "key") == [
        (2, "A B c  d", "own key"),
        (7, None, "own key"),
        (None, "x y z", "own key"),
    ]
