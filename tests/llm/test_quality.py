import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playtide.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    fit_quality_model,
    score_quality,
)
from playtide.llm.text_profile import TextProfile
from tests.comparing import rows
from tests.llm.corpora import DOCS_SCHEMA, with_clashing_columns


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return spark.read.parquet(str(data_root / "sf0.01/documents.parquet"))


@pytest.fixture(scope="module")
def model(docs):
    return fit_quality_model(docs, training_rows=600)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(10)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    is_good = rng.random(40_000) < 0.7
    votes = np.where(
        (rng.random((len(is_good), 5)) < accuracies) == is_good[:, None], GOOD, BAD
    )
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)


def test_computes_profile_metrics_for_short_text():
    measures = TextProfile(pa.array(["", " Él va va\nlejos. ## "])).measures
    assert {name: values[1] for name, values in measures.items()} == pytest.approx(
        {
            "n_words": 5,
            "word_length": 14 / 5,
            "letter_share": 11 / 14,
            "capital_share": 1 / 11,
            "symbols_per_word": 2 / 5,
            "plain_word_share": 4 / 5,
            "short_word_share": 3 / 5,
            "sentence_length": 5,
            "vocabulary_growth": np.log(4) / np.log(5),
            "stutter_share": 1 / 5,
        }
    )


def test_predictions_agree_with_unseen_labels(docs, model, data_root):
    predictions = dict(rows(score_quality(docs, model), "doc_id", "keep"))
    labels = rows(
        pq.read_table(
            data_root / "sf0.01/labels.parquet", columns=["doc_id", "quality"]
        )
    )
    assert (
        np.mean([predictions[doc_id] for doc_id, is_good in labels if is_good]) > 0.97
    )
    assert (
        np.mean([not predictions[doc_id] for doc_id, is_good in labels if not is_good])
        > 0.9
    )


def test_handles_edge_cases(frame, docs, model):
    best_text = (
        docs.join(score_quality(docs, model), "doc_id").orderBy("score").tail(1)[0].text
    )
    # Synthetic spam after a high-quality prefix is only detected if the full text is scored.
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, best_text),
        (4, best_text),
        (5, best_text + " BUY!! $$$" * 50_000),
        (None, best_text),
    ]
    actual = rows(
        score_quality(with_clashing_columns(frame(DOCS_SCHEMA, edge_cases)), model)
    )
    assert actual[:3] == [(doc_id, 0.0, 0.0, False) for doc_id in (1, 2, 3)]
    assert [(doc_id, keep) for doc_id, *_, keep in actual[3:]] == [
        (4, True),
        (4, True),
        (5, False),
        (None, True),
    ]


def test_score_is_neutral_without_training_data(frame):
    model = fit_quality_model(frame(DOCS_SCHEMA, [(1, None)]))
    assert rows(
        score_quality(frame(DOCS_SCHEMA, [(1, "some words")]), model), "score", "keep"
    ) == [(0.5, True)]
