"""Surface statistics and hashed features for a batch of texts."""

import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from playtide.llm.tasks import split_words, segment_sums

_WORD_FEATURES = 1 << 16
_BINS_PER_SCALE = 32
FEATURES = _WORD_FEATURES + (1 << 10)

_SHORT_WORD_LETTERS = 3
# Symbols that are rare in prose, standard punctuation, and sentence terminators.
_SYMBOLS, _PUNCTUATION, _SENTENCE_ENDS = (
    "#$%&*+<=>@\\^_{|}~!",
    ".,;:?'\"()-‘’“”„«»–—¿",
    ".!?",
)


def _classify_character(character: str) -> tuple[bool, ...]:
    is_letter = unicodedata.category(character)[0] in "LM"
    is_unusual = not is_letter and character not in _PUNCTUATION
    return (
        is_letter,
        character.isupper(),
        character in _SYMBOLS,
        is_unusual,
        character in _SENTENCE_ENDS,
    )


class TextProfile:
    """Per-text statistics. `measures` maps each metric name to an array, with NaN where a text is too short."""

    def __init__(self, texts: pa.Array):
        words, word_ids, offsets = split_words(texts)
        self._words = words.to_numpy(zero_copy_only=False)
        n_words = np.diff(offsets)
        lengths = pc.utf8_length(words).to_numpy()
        char_ids, alphabet = pd.factorize(
            np.frombuffer("".join(self._words).encode("utf-32-le"), np.uint32)
        )
        char_flags = (
            np.array(
                [_classify_character(chr(code_point)) for code_point in alphabet],
                np.int32,
            )
            .reshape(-1, 5)
            .T.copy()
        )
        char_offsets = np.append(0, np.cumsum(lengths))
        letters, capitals, symbols, unusual, terminators = (
            segment_sums(flag.take(char_ids), char_offsets) for flag in char_flags
        )
        word_ids = word_ids.astype(np.intp)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return segment_sums(word_values.astype(np.int32).take(word_ids), offsets)

        text_word_keys = np.repeat(np.arange(len(texts)) << 32, n_words) | word_ids
        n_consecutive_repeats = segment_sums(
            (np.diff(text_word_keys, prepend=-1) == 0).astype(np.int32), offsets
        )
        text_word_keys.sort()
        self._distinct_uses = text_word_keys[np.diff(text_word_keys, prepend=-1) != 0]
        self._n_distinct = np.bincount(self._distinct_uses >> 32, minlength=len(texts))
        n_characters = sum_per_text(lengths)
        n_letters = sum_per_text(letters)
        with np.errstate(divide="ignore", invalid="ignore"):
            self.measures = {
                "n_words": n_words.astype(float),
                "word_length": n_characters / n_words,
                "letter_share": n_letters / n_characters,
                "capital_share": sum_per_text(capitals) / n_letters,
                "symbols_per_word": sum_per_text(symbols) / n_words,
                "plain_word_share": sum_per_text(unusual == 0) / n_words,
                "short_word_share": sum_per_text(
                    (unusual == 0) & (letters > 0) & (letters <= _SHORT_WORD_LETTERS)
                )
                / n_words,
                "sentence_length": n_words
                / np.maximum(sum_per_text(terminators > 0), 1),
                "vocabulary_growth": np.log(self._n_distinct) / np.log(n_words),
                "stutter_share": n_consecutive_repeats / n_words,
            }

    def hashed_features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's hashed words and binned metrics in CSR format (offsets, indices, values).

        Word features are normalized so their combined weight is about that of one bin, regardless of text length.
        """
        word_hashes = (
            pd.util.hash_array(self._words, categorize=False) % _WORD_FEATURES
        ).astype(np.int64)
        word_keys = self._distinct_uses >> 32 << 32 | word_hashes.take(
            self._distinct_uses & 0xFFFFFFFF
        )
        measures = np.nan_to_num(np.array(list(self.measures.values())))
        bins = np.vstack(
            [np.log2(measures.clip(2.0**-8, 2.0**23)) + 8, measures.clip(0, 1) * 10]
        ).astype(np.int64)
        bins += _WORD_FEATURES + _BINS_PER_SCALE * np.arange(len(bins))[:, None]
        row_keys = np.arange(len(self._n_distinct) + 1) << 32
        entry_keys = np.sort(np.append(word_keys, row_keys[:-1] | bins))
        entry_keys = entry_keys[np.diff(entry_keys, prepend=-1) != 0]
        offsets = np.searchsorted(entry_keys, row_keys)
        indices = entry_keys.astype(np.int32)
        word_weights = np.repeat(
            np.maximum(self._n_distinct, 1) ** -0.5, np.diff(offsets)
        )
        return (
            offsets,
            indices,
            np.where(indices < _WORD_FEATURES, word_weights, 1).astype(np.float32),
        )
