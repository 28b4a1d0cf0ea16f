import random
import zlib
from collections.abc import Iterator
from unittest.mock import ANY

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playtide.llm.language import (
    Lattice,
    PieceTrie,
    fit_language_model,
    identify_language,
    filter_identified,
)
from playtide.llm.queries import document_languages
from tests.comparing import rows
from tests.llm.corpora import DOCS_SCHEMA, make_vocabulary, with_clashing_columns

PIECES = ["▁", "a", "b", "▁a", "ab", "ba", "aba", "▁ab"]


def segmentations(text: str) -> Iterator[list[int]]:
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if text[:end] in PIECES or end == 1:
            piece_id = PIECES.index(text[:end]) + 1 if text[:end] in PIECES else 0
            yield from ([piece_id, *rest] for rest in segmentations(text[end:]))


def test_lattice_sums_over_all_segmentations():
    words = ["a", "abab", "bab", "abxaba"]
    counts = np.array([1, 2, 3, 4])
    piece_probs = np.random.default_rng(8).dirichlet(np.ones(len(PIECES) + 1))
    lattice = Lattice(
        PieceTrie(PIECES),
        pa.array(words),
        lambda _, piece_ids: piece_probs[piece_ids, None],
    )
    expected = np.zeros(len(piece_probs))
    actual = np.zeros(len(piece_probs))
    for word, count, (word_prob,) in zip(
        words, counts, lattice.probabilities, strict=True
    ):
        assert word_prob == pytest.approx(
            sum(piece_probs[path].prod() for path in segmentations(f"▁{word}"))
        )
        for path in segmentations(f"▁{word}"):
            np.add.at(expected, path, count * piece_probs[path].prod() / word_prob)
    for _, piece_ids, piece_counts in lattice.expected_uses(counts):
        np.add.at(actual, piece_ids, piece_counts[:, 0])
    assert actual == pytest.approx(expected)


def test_identifies_language_of_held_out_documents(spark, data_root):
    labels = dict(
        rows(
            pq.read_table(
                data_root / "sf0.01/documents.parquet", columns=["doc_id", "lang"]
            )
        )
    )
    predictions = rows(document_languages(spark, str(data_root / "sf0.01")))
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels
    ]
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, is_held_out, lang, _ in predictions
                if is_held_out
            ]
        )
        > 0.97
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_handles_edge_cases(frame):
    # Two synthetic languages, plus a third that duplicates the first under a different label.
    vocab_a = make_vocabulary(200, 1, "aeklmn")
    vocab_b = make_vocabulary(200, 2, "ioprst")
    training_rows = [
        (" ".join(vocab_a), "aa"),
        (" ".join(vocab_b), "bb"),
        (" ".join(vocab_a), "cc"),
    ]
    training_rows += [(None, "dd"), ("12 ?", "ee"), ("zzz", None)]
    model = fit_language_model(frame("text string, lang string", training_rows))
    assert model.languages == ["aa", "bb", "cc"]

    mixed_language_text = " ".join(
        vocab_a + random.Random(9).choices(vocab_b, k=40_000)
    )
    docs = [
        (1, None),
        (2, ""),
        (3, "12 + \u0301 3!"),
        (4, " ".join(vocab_a[:9]).upper()),
    ]
    docs += [(5, " ".join(vocab_b[:9]))] * 2 + [(6, mixed_language_text)]
    docs = with_clashing_columns(
        frame(DOCS_SCHEMA, [*docs, (7, "".join(vocab_b * 20)), (None, "ᚠᚢᚦᚨᚱᚲ" * 3)])
    )
    result = identify_language(docs, model)
    assert [
        (doc_id, lang, round(score, 2))
        for doc_id, lang, score in rows(result, "doc_id", "lang_pred", "score")
    ] == [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "aa", 0.5),
        (5, "bb", 1),
        (5, "bb", 1),
        (6, "bb", 1),
        (7, "bb", 1),
        (None, ANY, 0),
    ]
    assert rows(filter_identified(docs, model, 0.6), "doc_id", "score") == [
        (n, "own score") for n in (5, 5, 6, 7)
    ]


def test_model_trained_on_few_sentences_retains_unseen_documents(frame):
    training_rows = [
        ("the dog sleeps in the garden of the house", "en"),
        ("el perro duerme en el jardín de la casa", "es"),
    ]
    model = fit_language_model(frame("text string, lang string", training_rows))
    docs = frame(
        DOCS_SCHEMA,
        [
            (1, "seven pilots landed in the middle of a storm"),
            (2, "la nieve cubre el techo de zinc"),
        ],
    )
    assert rows(
        identify_language(filter_identified(docs, model), model), "doc_id", "lang_pred"
    ) == [(1, "en"), (2, "es")]


def test_language_is_undetermined_without_training_data(frame):
    model = fit_language_model(frame("text string, lang string", []), iterations=1)
    assert rows(identify_language(frame(DOCS_SCHEMA, [(1, "word")]), model)) == [
        (1, "word", "und", 0.0)
    ]
