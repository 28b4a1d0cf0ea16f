"""A weakly supervised quality classifier that needs no labelled documents.

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation estimates each function's
confusion matrix from their agreement (Dawid and Skene, 1979), which turns a document's votes into a probability. These
soft labels train a logistic regression over hashed features, which also captures signals the heuristics do not cover.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.llm.frames import clean_text
from playtide.llm.tasks import apply_in_slices, segment_sums
from playtide.llm.text_profile import FEATURES, TextProfile
from playtide.session import stored

BAD, ABSTAIN, GOOD = range(3)

_BYTES_PER_SLICE = 8_000_000


class MeasureLimits(NamedTuple):
    usual: tuple[float, float]
    tolerated: tuple[float, float]


# Expected ranges for prose in languages with space-delimited words.
MEASURE_LIMITS = {
    "n_words": MeasureLimits(usual=(30, math.inf), tolerated=(3, math.inf)),
    "word_length": MeasureLimits(usual=(3.5, 7), tolerated=(2, 10)),
    "letter_share": MeasureLimits(usual=(0.9, 1), tolerated=(0.78, 1)),
    "capital_share": MeasureLimits(usual=(0, 0.1), tolerated=(0, 0.3)),
    "symbols_per_word": MeasureLimits(usual=(0, 0.05), tolerated=(0, 0.25)),
    "plain_word_share": MeasureLimits(usual=(0.9, 1), tolerated=(0.7, 1)),
    "short_word_share": MeasureLimits(usual=(0.2, 0.65), tolerated=(0.08, 0.85)),
    "sentence_length": MeasureLimits(usual=(4, 40), tolerated=(2, 80)),
    "vocabulary_growth": MeasureLimits(usual=(0.85, 1), tolerated=(0.78, 1)),
    "stutter_share": MeasureLimits(usual=(0, 0.05), tolerated=(0, 0.2)),
}

# Measures used by each labeller. It votes GOOD if all are within `usual`, and BAD if any is outside `tolerated`.
LABELLERS = {
    "characters": ("letter_share", "capital_share", "symbols_per_word"),
    "words": ("word_length", "plain_word_share", "vocabulary_growth"),
    "sentences": ("sentence_length", "short_word_share", "stutter_share"),
    "repetition": ("vocabulary_growth", "stutter_share"),
    "spam": ("symbols_per_word", "capital_share", "stutter_share"),
    "substance": ("n_words", "plain_word_share", "vocabulary_growth"),
}


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model. `behaviour[labeller, label, vote]` is P(vote | label) for bad (0) and good (1) text."""

    good_share: float
    behaviour: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """Each labeller's accuracy, excluding abstentions."""
        joint_probs = (
            self.behaviour * np.array([1 - self.good_share, self.good_share])[:, None]
        )
        return (joint_probs[:, 0, BAD] + joint_probs[:, 1, GOOD]) / joint_probs[
            :, :, [BAD, GOOD]
        ].sum(axis=(1, 2))

    @property
    def log_odds(self) -> tuple[float, np.ndarray]:
        """The prior log-odds of good text, and the log-likelihood ratio for each labeller and vote."""
        return math.log(self.good_share / (1 - self.good_share)), np.log(
            self.behaviour[:, 1] / self.behaviour[:, 0]
        )


@dataclass(frozen=True)
class QualityModel:
    """A label model and a linear scorer with one weight per hashed feature."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 100
) -> LabelModel:
    """Fit the label model to the distinct vote patterns in `votes`, weighted by `counts`.

    Pseudocounts encode a prior that labellers are better than chance. This breaks the symmetry between the two
    classes and prevents degenerate fits on a tiny or uniform corpus.
    """
    one_hot_votes = np.eye(3)[votes]
    pseudocounts = np.array([[4.0, 2.0, 2.0], [0.2, 2.0, 6.0]])
    prob_good = 0.5 ** ((votes == BAD).sum(axis=1) ** 2.0)
    for _ in range(iterations):
        weights = np.array([1 - prob_good, prob_good]) * counts
        smoothed_counts = (
            np.einsum("tp,plv->ltv", weights, one_hot_votes) + pseudocounts
        )
        model = LabelModel(
            float((weights[1].sum() + 1) / (counts.sum() + 2)),
            smoothed_counts / smoothed_counts.sum(axis=2, keepdims=True),
        )
        prior, log_ratios = model.log_odds
        prob_good = 1 / (
            1 + np.exp(-prior - np.einsum("plv,lv->p", one_hot_votes, log_ratios))
        )
    return model


def fit_quality_model(
    docs: DataFrame, text_col: str = "text", training_rows: int = 5000
) -> QualityModel:
    """Fit the label model on all documents, then train the scorer on about `training_rows` soft-labelled samples.

    Only distinct vote patterns are collected to the driver, at most `3 ** len(LABELLERS)`. Texts with no words are
    excluded from training. The scorer's training set is sampled by text hash and deduplicated.
    """
    texts = docs.select(clean_text(text_col).alias("text")).where(
        F.col("text").rlike(r"\S")
    )
    measures = texts.select(_profile_struct("", lambda profile: {})).select(
        "described.*"
    )
    pattern_counts = np.array(
        measures.groupBy(*_vote_columns()).count().collect(), np.int64
    ).reshape(-1, len(LABELLERS) + 1)
    label_model = fit_label_model(pattern_counts[:, :-1], pattern_counts[:, -1])
    num_docs = int(pattern_counts[:, -1].sum())

    def extract_features(profile: TextProfile) -> dict[str, pa.Array]:
        offsets, *flat_arrays = profile.hashed_features()
        return dict(
            zip(
                ("indices", "values"),
                (pa.ListArray.from_arrays(offsets, array) for array in flat_arrays),
                strict=True,
            )
        )

    sample = texts.where(
        F.pmod(F.xxhash64("text"), max(num_docs, 1)) < training_rows
    ).distinct()
    featurized = sample.select(
        _profile_struct(", indices array<int>, values array<float>", extract_features)
    ).select("described.*")
    examples = stored(
        featurized.select("indices", "values", _posterior(label_model).alias("good"))
    )
    return QualityModel(label_model, *_fit_scorer(examples.toArrow()))


def _fit_scorer(
    examples: pa.Table, steps: int = 80, l2_penalty: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression to soft labels using gradient descent with momentum."""
    indices, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("indices", "values")
    )
    row_lengths = pc.list_value_length(examples["indices"]).to_numpy()
    soft_labels = examples["good"].to_numpy()
    offsets = np.append(0, np.cumsum(row_lengths))
    indices = indices.astype(np.intp)
    weights = np.zeros(FEATURES + 1)
    velocity = np.zeros(FEATURES + 1)
    for _ in range(steps if len(soft_labels) else 0):
        margins = segment_sums(weights.take(indices) * values, offsets) + weights[-1]
        errors = (0.5 + 0.5 * np.tanh(margins / 2) - soft_labels) / len(soft_labels)
        gradient = np.append(
            np.bincount(indices, np.repeat(errors, row_lengths) * values, FEATURES),
            errors.sum(),
        )
        velocity = 0.9 * velocity - gradient - l2_penalty * weights
        weights += velocity
    return weights[:-1], float(weights[-1])


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, the label model's `weak_label`, the scorer's `score` and a `keep` flag, without a shuffle.

    `weak_label` and `score` are probabilities that the text is good, computed from the full text. `keep` is true when
    `score >= threshold`. Null, empty and blank texts get 0, and a model fitted on no data scores all other texts 0.5.
    Duplicate rows and null ids are scored normally. Other columns are ignored. Empty input returns no rows.
    """

    def compute_margin(profile: TextProfile) -> dict[str, pa.Array]:
        offsets, indices, values = profile.hashed_features()
        return {
            "margin": pa.array(
                segment_sums(model.weights[indices] * values, offsets) + model.intercept
            )
        }

    texts = docs.select(F.col(id_col).alias("id"), clean_text(text_col).alias("text"))
    profiled = texts.select(
        "id", _profile_struct(", margin double", compute_margin)
    ).select("id", "described.*")
    probabilities = _posterior(model.labels), _sigmoid(F.col("margin"))
    weak_label, score = (
        F.when(F.col("n_words") > 0, probability).otherwise(0.0)
        for probability in probabilities
    )
    scored = profiled.select(
        F.col("id").alias(id_col), weak_label.alias("weak_label"), score.alias("score")
    )
    return scored.withColumn("keep", F.col("score") >= threshold)


def _profile_struct(
    extra_schema: str, get_extra_fields: Callable[[TextProfile], dict[str, pa.Array]]
) -> Column:
    """Build a struct of the labellers' measures for `text`, followed by extra fields from the same profile."""

    def profile_texts(texts: pa.Array) -> pa.Array:
        profile = TextProfile(texts)
        fields = {
            name: pa.array(profile.measures[name], from_pandas=True)
            for name in MEASURE_LIMITS
        } | get_extra_fields(profile)
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    @F.arrow_udf(", ".join(f"{name} double" for name in MEASURE_LIMITS) + extra_schema)
    def profile_udf(texts: pa.Array) -> pa.Array:
        return apply_in_slices(
            profile_texts, texts, pc.binary_length(texts), _BYTES_PER_SLICE
        )

    return profile_udf("text").alias("described")


def _vote_columns() -> list[Column]:
    def vote(measures: tuple[str, ...]) -> Column:
        all_usual = F.least(
            *(F.col(name).between(*MEASURE_LIMITS[name].usual) for name in measures)
        )
        all_tolerated = F.least(
            *(F.col(name).between(*MEASURE_LIMITS[name].tolerated) for name in measures)
        )
        return F.when(all_usual, GOOD).when(~all_tolerated, BAD).otherwise(ABSTAIN)

    return [
        vote(measures).alias(f"{name}_vote") for name, measures in LABELLERS.items()
    ]


def _posterior(label_model: LabelModel) -> Column:
    prior, log_ratios = label_model.log_odds
    contributions = (
        F.get(F.lit(ratios.tolist()), vote)
        for vote, ratios in zip(_vote_columns(), log_ratios, strict=True)
    )
    return _sigmoid(sum(contributions, F.lit(prior)))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
