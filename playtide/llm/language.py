"""Language identification with one unigram model per language over a fixed public vocabulary (Kudo, 2018).

A word's probability is the sum, over all its segmentations into vocabulary pieces, of the product of the piece
probabilities. The forward algorithm computes that sum, and forward-backward gives the expected piece counts used
to estimate each language's probabilities. The vocabulary itself is never changed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from playtide.llm.frames import clean_text, temp_column_name
from playtide.llm.tasks import apply_in_slices, split_words, segment_sums
from playtide.llm.vocabularies import resolve_vocabulary_path
from playtide.session import staged

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Longer runs of letters are split into several words so that a word's probability does not underflow a double.
_MAX_LETTERS = 30
_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_PIECE = 0
_CODE_POINTS = 0x110000
# Additive smoothing: the total pseudo-count and minimum probability mass spread uniformly over a language's pieces.
_PSEUDO_COUNT = 200
_MIN_SPREAD = 1e-3
_CELLS_PER_LATTICE = 1 << 16
_BYTES_PER_SLICE = 12_000_000

Edges = tuple[int, int, np.ndarray, np.ndarray]


class PieceTrie:
    """A trie of vocabulary pieces. Out-of-vocabulary characters map to piece 0."""

    def __init__(self, pieces: list[str]):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)} | {""}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self.size = len(pieces) + 1
        self._steps = pd.Index(
            [
                nodes[prefix[:-1]] * _CODE_POINTS + ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        self._piece_at = np.full(len(prefixes), -1, np.int32)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(1, self.size)

    def edges(self, code_points: np.ndarray) -> Iterator[Edges]:
        """Yield `(start, end, word_indices, piece_ids)` for the words in which each span is a piece, ordered by start."""
        for start in range(len(code_points)):
            word_indices = np.flatnonzero(code_points[start])
            nodes = np.zeros(len(word_indices), np.int64)
            for end in range(start + 1, len(code_points) + 1):
                nodes = (
                    self._steps.get_indexer(
                        nodes * _CODE_POINTS + code_points[end - 1, word_indices]
                    )
                    + 1
                )
                piece_ids = np.maximum(
                    self._piece_at[nodes], _UNKNOWN_PIECE if end == start + 1 else -1
                )
                yield start, end, word_indices[piece_ids >= 0], piece_ids[
                    piece_ids >= 0
                ]
                word_indices = word_indices[nodes > 0]
                nodes = nodes[nodes > 0]
                if not len(word_indices):
                    break


class Lattice:
    """The segmentation lattice for a batch of words.

    `weight_fn(word_indices, piece_ids)` must return a row of probabilities for each edge.
    """

    def __init__(
        self,
        trie: PieceTrie,
        words: pa.Array,
        weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ):
        prefixed_words = np.strings.add(
            _WORD_START, words.to_numpy(zero_copy_only=False).astype(str)
        )
        code_points = np.ascontiguousarray(
            prefixed_words.view(np.uint32).reshape(len(prefixed_words), -1).T
        )
        self._ends = np.strings.str_len(prefixed_words), np.arange(len(prefixed_words))
        self._edges = [
            (*edge, weight_fn(*edge[2:])) for edge in trie.edges(code_points)
        ]
        self._forward = np.zeros(
            (len(code_points) + 1, len(prefixed_words), self._edges[0][-1].shape[1])
        )
        self._forward[0] = 1
        for start, end, rows, _, weights in self._edges:
            self._forward[end][rows] += (
                self._forward[start].take(rows, axis=0) * weights
            )
        self.probabilities = self._forward[self._ends]

    def expected_uses(
        self, word_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run the backward pass, yielding word indices, piece IDs and expected piece counts weighted by `word_counts`."""
        backward = np.zeros_like(self._forward)
        backward[self._ends] = word_counts[:, None] / self.probabilities
        for start, end, rows, piece_ids, weights in reversed(self._edges):
            suffix_weights = weights * backward[end][rows]
            backward[start][rows] += suffix_weights
            yield rows, piece_ids, self._forward[start][rows] * suffix_weights


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. `probabilities` has one row per piece and one column per language."""

    trie: PieceTrie
    languages: list[str]
    probabilities: np.ndarray

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per word and one column per language.

        An extra final column models an unknown language with a uniform distribution over pieces.
        """
        piece_probs = np.column_stack(
            [self.probabilities, np.full(self.trie.size, 1 / self.trie.size)]
        )
        chunk_size = _CELLS_PER_LATTICE // piece_probs.shape[1]
        lattices = (
            Lattice(
                self.trie,
                words[start : start + chunk_size],
                lambda _, piece_ids: piece_probs.take(piece_ids, axis=0),
            )
            for start in range(0, len(words), chunk_size)
        )
        return np.log(np.concatenate([lattice.probabilities for lattice in lattices]))

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its posterior probability. Each distinct word is scored once."""
        tokens, codes, offsets = split_words(texts)
        words, word_codes, word_offsets = _split_letter_runs(tokens)
        lang_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if len(word_codes) and self.languages:
            has_words = segment_sums(np.diff(word_offsets).take(codes), offsets) > 0
            token_log_probs = segment_sums(
                self.log_likelihoods(words)[word_codes], word_offsets
            ).T.copy()
            totals = np.array(
                [
                    segment_sums(log_probs.take(codes), offsets)[has_words]
                    for log_probs in token_log_probs
                ]
            )
            odds = np.exp(totals - totals.max(axis=0))
            lang_ids[has_words], scores[has_words] = totals[:-1].argmax(axis=0), odds[
                :-1
            ].max(axis=0) / odds.sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def lower_case_pieces(vocabulary: str) -> list[str]:
    """Return the pieces of a SentencePiece model that can occur in lowercase words."""
    model = SentencePieceProcessor(model_file=resolve_vocabulary_path(vocabulary))
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return [
        piece
        for piece in pieces
        if piece == piece.lower() and not piece.startswith("<")
    ]


def fit_language_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    vocabulary: str = "piece_bpe_32k.model",
    iterations: int = 3,
) -> LanguageModel:
    """Fit per-language unigram models on all words in the labelled rows using expectation-maximisation.

    Word counts are computed once; each iteration reads them and collects one expected count per piece and language.
    Rows with a null language or no letters are ignored, and duplicate rows are each counted. With no usable
    training rows, the model has no languages.
    """
    trie = PieceTrie(lower_case_pieces(vocabulary))
    train_df = labelled_df.where(F.isnotnull(lang_col))
    token = F.explode(F.split(clean_text(text_col), " ")).alias("written")
    tokens_df = train_df.select(F.col(lang_col).cast("string").alias("lang"), token)
    with staged(tokens_df.groupBy("lang", "written").count()) as token_counts:
        languages = sorted(
            row.lang
            for row in token_counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"{lang_col} has more than {MAX_LANGUAGES} different values"
            )
        model = LanguageModel(
            trie, languages, np.full((trie.size, len(languages)), 1 / trie.size)
        )
        for _ in range(iterations):
            counts = _expected_piece_counts(token_counts, model)
            languages, counts = (
                list(compress(languages, counts.any(axis=0))),
                counts[:, counts.any(axis=0)],
            )
            smoothing = np.maximum(
                _PSEUDO_COUNT / (counts.sum(axis=0) + _PSEUDO_COUNT), _MIN_SPREAD
            )
            model = LanguageModel(
                trie,
                languages,
                (1 - smoothing) * counts / counts.sum(axis=0) + smoothing / trie.size,
            )
    return model


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and its posterior `score`, assuming a uniform prior over languages. Does not shuffle.

    Text unlike any trained language, such as another script, scores near 0. Prediction uses only the text, without
    truncation. If it is null or has no letters, or the model has no languages, the result is `und` with score 0. Ties
    are broken by language name. All rows are preserved, including duplicates, and existing output columns are overwritten.
    """
    prediction_col = temp_column_name("language")
    predictions = docs.withColumn(prediction_col, _prediction_column(model, text_col))
    return predictions.withColumns(
        {name: F.col(prediction_col)[name] for name in ("lang_pred", "score")}
    ).drop(prediction_col)


def filter_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, that `identify_language` assigns a trained language with a score above `min_score`."""
    return docs.where(_prediction_column(model, text_col)["score"] > min_score)


def _split_letter_runs(tokens: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split each token into lowercase runs of letters and their combining marks, in the `split_words` output format."""
    runs = pc.replace_substring_regex(
        pc.utf8_lower(tokens), r"^\PL+|[^\pL\pM]\PL*", " "
    )
    if pc.any(pc.greater(pc.utf8_length(runs), _MAX_LETTERS)).as_py():
        runs = pc.replace_substring_regex(runs, f"([^ ]{{{_MAX_LETTERS}}})", r"\1 ")
    return split_words(runs)


def _prediction_column(model: LanguageModel, text_col: str) -> Column:
    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return apply_in_slices(
            model.predict, texts, pc.binary_length(texts), _BYTES_PER_SLICE
        )

    return predict_language(clean_text(text_col))


def _expected_piece_counts(token_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    def accumulate_counts(
        words: pa.Array,
        lang_ids: np.ndarray,
        word_counts: np.ndarray,
        totals: np.ndarray,
    ) -> None:
        lattice = Lattice(
            model.trie,
            words,
            lambda rows, piece_ids: model.probabilities[
                piece_ids, lang_ids[rows], None
            ],
        )
        for rows, piece_ids, expected_counts in lattice.expected_uses(word_counts):
            np.add.at(
                totals,
                piece_ids * len(model.languages) + lang_ids[rows],
                expected_counts[:, 0],
            )

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(model.probabilities.size)
        for batch in batches:
            words, codes, offsets = _split_letter_runs(batch["written"])
            rows = batch.select(["lang", "count"]).take(
                np.repeat(np.arange(len(batch)), np.diff(offsets))
            )
            lang_ids = pc.index_in(
                rows["lang"], pa.array(model.languages, pa.string())
            ).to_numpy()
            for start in range(0, len(codes), _CELLS_PER_LATTICE):
                chunk = slice(start, start + _CELLS_PER_LATTICE)
                accumulate_counts(
                    words.take(codes[chunk]),
                    lang_ids[chunk],
                    rows["count"].to_numpy()[chunk],
                    totals,
                )
        cells = np.flatnonzero(totals)
        yield pa.record_batch([cells, totals[cells]], names=["cell", "uses"])

    sums = (
        token_counts.mapInArrow(compute_partition_counts, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    piece_counts = np.zeros(model.probabilities.shape)
    piece_counts.flat[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    return piece_counts
