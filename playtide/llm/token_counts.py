"""Exact token counts from a tokenizer compiled to finite-state transducers, without materializing tokens."""

import json
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from playtide.llm import transducers
from playtide.llm.frames import clean_text
from playtide.llm.tasks import apply_in_slices, cache_per_worker
from playtide.llm.transducers import (
    BLANK,
    CLITIC_CLASSES,
    DIGIT,
    END_MARKER,
    GAP,
    LETTER,
    SPACE,
    SYMBOL,
    TokenCounter,
    Splitter,
)
from playtide.llm.vocabularies import resolve_vocabulary_path

_BYTES_PER_SLICE = 3_000_000
_UNSEEN = 255
# Text with only code points below the combining marks is already NFC, and Python lowercases it as the tokenizer does.
_NON_LATIN_PATTERN = re.compile("[^\x00-\N{MODIFIER LETTER LOW LEFT ARROW}]")

# Normalization and pre-tokenization steps of the two supported tokenizer types, as written in a tokenizer file.
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_WORD_END_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": transducers.WORDS_ONLY_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]


class TokenizerSpec(NamedTuple):
    """A tokenizer's merges in rank order, its special tokens, and whether it lowercases and marks word ends."""

    merges: list[tuple[bytes, bytes]]
    specials: list[str]
    word_ends: bool


def count_tokens(
    docs: DataFrame, tokenizer: str = "word_bpe_49k.json", text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the token count of each full text, excluding BOS and EOS tokens.

    `tokenizer` is the JSON file of a byte-level BPE tokenizer, either plain or lowercasing with an end-of-word suffix.
    Other types raise ValueError. A special token in the text counts as one token. Null and empty texts count as zero.
    All rows are kept, including duplicates, and an existing `n_tokens` column is overwritten. Does not shuffle.
    """
    spec = read_tokenizer(tokenizer)
    get_tokenizer = cache_per_worker(docs.sparkSession, lambda: CompiledTokenizer(spec))

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return apply_in_slices(
            get_tokenizer().count, texts, pc.binary_length(texts), _BYTES_PER_SLICE
        )

    return docs.withColumn("n_tokens", token_count(clean_text(text_col)))


def read_tokenizer(tokenizer: str) -> TokenizerSpec:
    config = json.loads(Path(resolve_vocabulary_path(tokenizer)).read_text("utf-8"))
    suffix = config["model"].get("end_of_word_suffix") or ""
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizer_steps = (
        config["normalizer"].get("normalizers", [config["normalizer"]])
        if config["normalizer"]
        else []
    )
    steps = normalizer_steps + pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    is_standard_bpe = config["model"]["type"] == "BPE" and not config["model"].get(
        "ignore_merges"
    )
    if not is_standard_bpe or steps != (
        _WORD_END_NORMALIZERS if suffix else [_BYTE_LEVEL]
    ):
        raise ValueError(f"{tokenizer} is not a kind of tokenizer that can be compiled")
    # Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
    char_to_byte = {
        character: ord(character)
        for character in pre_tokenizers.ByteLevel.alphabet()
        if ord(character) < 256
    }
    char_to_byte |= {
        chr(256 + index): byte
        for index, byte in enumerate(
            sorted(set(range(256)) - set(char_to_byte.values()))
        )
    }

    def token_to_bytes(token: str) -> bytes:
        return bytes(
            map(char_to_byte.get, token.removesuffix(suffix))
        ) + END_MARKER * bool(suffix and token.endswith(suffix))

    merges = [
        (token_to_bytes(left), token_to_bytes(right))
        for left, right in config["model"]["merges"]
    ]
    return TokenizerSpec(
        merges,
        [token["content"] for token in config["added_tokens"]],
        word_ends=bool(suffix),
    )


class CompiledTokenizer:
    """Counts tokens in batches of texts using a `Splitter` and a `TokenCounter`."""

    def __init__(self, spec: TokenizerSpec):
        self._splitter = Splitter(
            transducers.WORDS_ONLY_PATTERN
            if spec.word_ends
            else transducers.WITH_SPACES_PATTERN
        )
        self._counter = TokenCounter(spec.merges, spec.word_ends)
        self._word_ends = spec.word_ends
        self._special = re.compile(
            "|".join(map(re.escape, sorted(spec.specials, key=len, reverse=True)))
            or "(?!)"
        )
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._probe = pre_tokenizers.Split(
            Regex(transducers.WORDS_ONLY_PATTERN), "removed", invert=True
        )
        fixed_classes = CLITIC_CLASSES | {" ": GAP if spec.word_ends else BLANK}
        self._class_of = np.full(0x110000, _UNSEEN, np.uint8)
        self._class_of[list(map(ord, fixed_classes))] = list(fixed_classes.values())

    def count(self, texts: pa.Array) -> pa.Array:
        parts_by_text = [self._special.split(text) for text in texts.to_pylist()]
        parts = [
            self._normalize(part) for text_parts in parts_by_text for part in text_parts
        ]
        stream = " ".join([*parts, ""])
        part_starts = np.cumsum([0, *(len(part) + 1 for part in parts)])
        classes = self._classify(np.frombuffer(stream.encode("utf-32-le"), np.uint32))
        classes[part_starts[1:] - 1] = GAP
        starts = self._splitter.piece_starts(classes)
        is_content = classes[starts] != GAP
        pieces = (
            _split_at_offsets(stream, starts).filter(is_content).dictionary_encode()
        )
        # The counter returns to its start state after each piece, so per-piece counts can be summed.
        cumulative_counts = np.append(
            0,
            np.cumsum(
                self._counter.count(pieces.dictionary).take(pieces.indices.to_numpy())
            ),
        )
        text_offsets = np.cumsum([0, *map(len, parts_by_text)])
        non_special_counts = np.diff(
            cumulative_counts[
                np.searchsorted(starts[is_content], part_starts[text_offsets])
            ]
        )
        return pa.array(non_special_counts + np.diff(text_offsets) - 1)

    def _normalize(self, text: str) -> str:
        if not self._word_ends:
            return text
        is_latin = text.isascii() or not _NON_LATIN_PATTERN.search(text)
        return text.lower() if is_latin else self._normalizer.normalize_str(text)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing unseen ones with the tokenizer's regex engine to match its Unicode version."""
        classes = self._class_of.take(code_points)
        space_class = GAP if self._word_ends else SPACE
        unseen = np.unique(code_points[classes == _UNSEEN])
        for code_point in unseen:
            n_doubled, n_after_letter = (
                len(self._probe.pre_tokenize_str(x + chr(code_point)))
                for x in (chr(code_point), "a")
            )
            self._class_of[code_point] = (
                space_class,
                LETTER if n_after_letter == 1 else SYMBOL,
                DIGIT,
            )[n_doubled]
        return self._class_of.take(code_points) if len(unseen) else classes


def _split_at_offsets(text: str, starts: np.ndarray) -> pa.Array:
    """Split `text` at the character offsets in `starts` and return the pieces as UTF-8 bytes."""
    data = np.frombuffer(text.encode(), np.uint8)
    offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80)[starts], len(data))
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
