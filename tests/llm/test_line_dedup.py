import random
from fractions import Fraction

import pytest

from playtide.llm import line_dedup
from playtide.llm.line_dedup import dedup_lines
from playtide.llm.queries import deduplicated_lines
from tests.comparing import rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    DOCS_SCHEMA,
    apply_random_edits,
    make_vocabulary,
    with_clashing_columns,
)


def brute_force_line_dedup(docs: list[tuple], threshold: Fraction) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(docs):
        retained_lines, counts = [], [0, 0]
        for line in text.split("\n"):
            words = frozenset(line.split())
            is_duplicate = bool(words) and any(
                len(words & other) >= threshold * len(words | other) for other in seen
            )
            counts[is_duplicate] += bool(words)
            retained_lines += [] if is_duplicate else [line]
            seen.add(words)
        result.append((doc_id, "\n".join(retained_lines), *counts))
    return result


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_line_dedup_matches_brute_force(frame, settings, monkeypatch, threshold):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    vocabulary = make_vocabulary(600)
    originals = [
        rng.sample(vocabulary, rng.choice([1, 4, 5, 9, 10, 20, 79, 90, 200]))
        for _ in range(60)
    ]
    originals += originals[:3] * 20

    def make_line() -> str:
        original = rng.choice(originals)
        return rng.choice([" ", " ", "\t", "  "]).join(
            apply_random_edits(
                original, rng.randint(0, 1 + len(original) // 4), rng, vocabulary
            )
        )

    def sample_hot_tokens(token_sets) -> list[int]:
        return [
            token
            for (token,) in rows(
                line_dedup._postings(token_sets).select("token").distinct()
            )[::25]
        ]

    monkeypatch.setattr(line_dedup, "_hot_tokens", sample_hot_tokens)
    docs = [
        (doc_id, "\n".join(make_line() for _ in range(rng.randint(1, 6))))
        for doc_id in range(200, 0, -1)
    ]
    assert rows(
        dedup_lines(frame(DOCS_SCHEMA, docs), float(threshold), rarity_bits=7)
    ) == brute_force_line_dedup(docs, threshold)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 3)])
def test_pairs_at_threshold_match_across_all_length_bands(frame, threshold):
    docs = []
    for size in range(1, 150):
        words = [f"w{size}_{i}" for i in range(int(size / threshold))]
        pair = [" ".join(words[:size]), " ".join(words)]
        docs.append((size, "\n".join(pair if size % 2 else pair[::-1])))
    result = dedup_lines(frame(DOCS_SCHEMA, docs), float(threshold), rarity_bits=18)
    assert rows(result) == [
        (doc_id, text.split("\n")[0], 1, 1) for doc_id, text in docs
    ]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(frame, monkeypatch):
    shared_text = " ".join(make_vocabulary(30))
    pair_counts = []
    original_matched = line_dedup._matched

    def spy_on_matched(pairs, *args):
        pair_counts.append(pairs.count())
        return original_matched(pairs, *args)

    monkeypatch.setattr(line_dedup, "_matched", spy_on_matched)
    result = dedup_lines(
        frame(
            DOCS_SCHEMA,
            [(doc_id, f"{shared_text} own{doc_id}") for doc_id in range(3000)],
        )
    )
    assert rows(result.filter("lines_kept = 1"), "doc_id") == [(0,)]
    assert sum(pair_counts) < 2 * 3000


def test_handles_edge_cases(frame):
    long_line = " ".join(f"w{i}" for i in range(20_000))
    docs = [
        (1, None),
        (2, ""),
        (3, " \n\na b\n\nb a a\r\n"),
        (None, "a b"),
        (4, "c d"),
        (4, "c d"),
        (5, "a b"),
    ]
    docs += [
        (6, long_line),
        (7, f"{long_line} more\nend"),
        (8, "p q r s\np q r s t\np q r u"),
    ]
    result = dedup_lines(with_clashing_columns(frame(DOCS_SCHEMA, docs)), rarity_bits=7)
    assert rows(result) == [
        (*row, *(f"own {name}" for name in CLASHING_COLUMNS), *counts)
        for *row, counts in [
            (1, None, (0, 0)),
            (2, "", (0, 0)),
            (3, " \n\na b\n\n", (1, 1)),
            (4, "c d", (1, 0)),
            (4, "c d", (1, 0)),
            (5, "", (0, 1)),
            (6, long_line, (1, 0)),
            (7, "end", (1, 1)),
            (8, "p q r s\np q r u", (2, 1)),
            (None, "a b", (1, 0)),
        ]
    ]
