import random

import pyarrow as pa

from playtide.llm.cgk import find_best_match_end
from playtide.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    apply_random_edits,
    make_vocabulary,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_best_match(item: list, text: list) -> tuple[int, int]:
    column = list(range(len(item) + 1))
    best = (len(item), 0)
    for end, word in enumerate(text, 1):
        prev_column, column = column, [0]
        for i, item_word in enumerate(item):
            column.append(
                min(
                    prev_column[i] + (item_word != word),
                    prev_column[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def test_bit_parallel_edit_distance_matches_dynamic_programming():
    rng = random.Random(12)
    for _ in range(400):
        item, text = (
            rng.choices(range(4), k=rng.randint(min_length, 70))
            for min_length in (1, 0)
        )
        assert find_best_match_end(item, text) == reference_best_match(item, text)


def test_finds_edited_items_at_target_recall_without_false_positives():
    rng = random.Random(13)
    vocabulary = make_vocabulary(400)
    items = [rng.choices(vocabulary, k=rng.randint(8, 64)) for _ in range(60)]
    texts, expected = [], {}
    for doc_id in range(600):
        item = items[item_id := rng.randrange(len(items))]
        n_edits = rng.choice([0, 1, len(item) // 5, len(item) // 5, len(item) // 3])
        text = (
            rng.choices(vocabulary, k=doc_id % 20)
            + apply_random_edits(item, n_edits, rng, vocabulary)
            + vocabulary[: doc_id % 3]
        )
        texts.append(" ".join(text))
        distance, end = reference_best_match(item, text)
        if distance <= len(item) // 5:
            expected[doc_id, item_id] = distance, end
    index = BenchmarkIndex(
        pa.table({"item_id": range(60), "text": [" ".join(item) for item in items]}),
        0.2,
        0.99,
    )
    actual = {
        (doc_id, match["item_id"]): (match["distance"], match["end_word"])
        for doc_id, matches in enumerate(index.search(pa.array(texts)).to_pylist())
        for match in matches
    }
    assert (
        actual.items() <= expected.items() and len(actual) >= 0.99 * len(expected) > 400
    )
    assert all(
        pair in actual for pair, (distance, _) in expected.items() if distance == 0
    )


def test_handles_edge_cases_across_multiple_passes(frame):
    question = "Which river runs past the old mill, and why?"
    essay = make_vocabulary(150)
    items = [(1, question), (1, question), (2, question.upper()), (3, " ".join(essay))]
    items += [(4, None), (5, "?"), (None, "x")]
    docs = [(1, None), (2, ""), (3, "x " * 50_000 + question)]
    docs += [(4, "Which river runs past"), (5, "the old mill and why")]
    docs += [(6, "which - river ran past the\nold mill and why")] * 2 + [
        (None, " ".join(essay[:60])),
        (None, "x y"),
    ]
    input_df = with_clashing_columns(frame(DOCS_SCHEMA, docs))
    benchmark_df = with_clashing_columns(frame(ITEMS_SCHEMA, items))
    result = find_contamination(input_df, benchmark_df, bytes_per_pass=600)
    assert rows(
        result,
        "doc_id",
        "contaminated",
        "item_ids",
        "matches.distance",
        "matches.first_word",
    ) == [
        (1, False, [], [], []),
        (2, False, [], [], []),
        (3, True, [1, 2], [0, 0], [50_000, 50_000]),
        (4, False, [], [], []),
        (5, False, [], [], []),
        (6, True, [1, 2], [1, 1], [0, 0]),
        (6, True, [1, 2], [1, 1], [0, 0]),
        (None, False, [], [], []),
        (None, True, [3], [0], [0]),
    ]
    clean_df = drop_contaminated(input_df, benchmark_df)
    assert clean_df.columns == input_df.columns
    assert rows(clean_df, "doc_id") == [(1,), (2,), (4,), (5,), (None,)]
    assert drop_contaminated(input_df, frame(ITEMS_SCHEMA, [])).count() == len(docs)
