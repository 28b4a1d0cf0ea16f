"""The two deterministic transducers that a BPE tokenizer compiles to.

`Splitter` reads character classes and marks where pieces (pre-tokens) start. `TokenCounter` reads the bytes of a
piece, and each transition emits the number of tokens it finalizes.
"""

from functools import lru_cache, partial
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

# Pre-tokenization patterns implemented by the splitter. The first drops whitespace, and the second keeps it.
WORDS_ONLY_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WITH_SPACES_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# GAP marks positions that are not tokenized: the end of a text, or dropped whitespace.
GAP, SPACE, BLANK, DIGIT, SYMBOL, APOSTROPHE, LETTER, _ENDS_CLITIC, _R_OR_V, _E, _L = (
    _CLASSES
) = range(11)
CLITIC_CLASSES = {
    "'": APOSTROPHE,
    "r": _R_OR_V,
    "v": _R_OR_V,
    "e": _E,
    "l": _L,
} | dict.fromkeys("stmd", _ENDS_CLITIC)
_STATES = range(9)
(
    _BETWEEN,
    _IN_WORD,
    _IN_NUMBER,
    _IN_SYMBOLS,
    _AFTER_SPACE,
    _AFTER_BLANK,
    _AFTER_APOSTROPHE,
    _WANTS_E,
    _WANTS_L,
) = _STATES
_CUT_HERE, _CUT_ONE_BACK = 1, 2

# Marks the end of a piece; UTF-8 never uses this byte.
END_MARKER = b"\xff"
_EMITTED = 0xFFFF
_FEW_PIECES = 50


def _split_step(state: int, kind: int, whole_numbers: bool) -> tuple[int, int]:
    """Return the splitter's next state and split flags for the character class `kind`."""
    if state in (_WANTS_E, _WANTS_L):
        if kind == (_E if state == _WANTS_E else _L):
            return _BETWEEN, 0
        next_state, split_flags = _split_step(_IN_WORD, kind, whole_numbers)
        return next_state, split_flags | _CUT_ONE_BACK
    if state == _AFTER_APOSTROPHE:
        if kind in (_ENDS_CLITIC, _R_OR_V, _L):
            return {_ENDS_CLITIC: _BETWEEN, _R_OR_V: _WANTS_E, _L: _WANTS_L}[kind], 0
        state = _IN_SYMBOLS
    in_whitespace = state in (_AFTER_SPACE, _AFTER_BLANK)
    if kind == GAP or (kind == DIGIT and not whole_numbers):
        return _BETWEEN, _CUT_HERE
    if kind in (SPACE, BLANK):
        return _AFTER_BLANK if kind == BLANK else _AFTER_SPACE, (
            0 if in_whitespace else _CUT_HERE
        )
    run_state = (
        _IN_WORD if kind >= LETTER else _IN_NUMBER if kind == DIGIT else _IN_SYMBOLS
    )
    # Split off the last character of a whitespace run. If it is a literal space, it joins the next piece.
    if state in (run_state, _AFTER_BLANK):
        return run_state, _CUT_ONE_BACK * in_whitespace
    return (
        _AFTER_APOSTROPHE if kind == APOSTROPHE else run_state
    ), _CUT_HERE | _CUT_ONE_BACK * in_whitespace


def _compose_transitions(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


class Splitter:
    """Pre-tokenizer that avoids a per-character loop with a work-efficient parallel prefix scan (Blelloch, 1990).

    Each chunk of text defines a map from start state to end state. There are few such maps, so they are indexed and
    their compositions precomputed. The up-sweep composes the maps, and the down-sweep propagates the states.
    """

    def __init__(self, pattern: str):
        step = partial(_split_step, whole_numbers=pattern == WITH_SPACES_PATTERN)
        transitions = np.array(
            [[step(state, kind) for state in _STATES] for kind in _CLASSES], np.uint8
        )
        class_maps = [tuple(row) for row in transitions[:, :, 0].tolist()]
        maps = [tuple(_STATES)]
        for known_map in maps:
            maps.extend(
                sorted(
                    {
                        _compose_transitions(known_map, class_map)
                        for class_map in class_maps
                    }
                    - set(maps)
                )
            )
        map_ids = {state_map: index for index, state_map in enumerate(maps)}
        self._cuts = transitions[:, :, 1].copy()
        self._apply = np.array(maps, np.uint16)
        self._map_of_class = np.array(
            [map_ids[class_map] for class_map in class_maps], np.uint16
        )
        self._compose = np.array(
            [
                [map_ids[_compose_transitions(first, second)] for second in maps]
                for first in maps
            ],
            np.uint16,
        )

    def _states_before(self, maps: np.ndarray) -> np.ndarray:
        if len(maps) <= 1:
            return np.full(len(maps), _BETWEEN, np.uint16)
        left, right = maps[0::2], maps[1::2]
        pairs = left * len(self._compose)
        pairs[: len(right)] += right
        states = np.empty(len(maps), np.uint16)
        states[0::2] = pair_states = self._states_before(self._compose.take(pairs))
        states[1::2] = self._apply.take(
            (left * len(_STATES) + pair_states)[: len(right)]
        )
        return states

    def piece_starts(self, classes: np.ndarray) -> np.ndarray:
        """Return the start offset of each piece, treating every gap as a separate piece."""
        split_flags = self._cuts.take(
            classes * len(_STATES)
            + self._states_before(self._map_of_class.take(classes))
        )
        is_start = (split_flags & _CUT_HERE).view(bool)
        is_start[:-1] |= split_flags[1:] >= _CUT_ONE_BACK
        return np.flatnonzero(is_start)


class TokenCounter:
    """Counts BPE tokens with a subsequential transducer. A state is the text after the last finalized boundary.

    For any continuation, the next token to end starts at a suffix of the state that is a token prefix, and the text
    before that suffix is tokenized independently. A boundary shared by all such tokenizations is final.
    A corpus visits only a small part of the full transducer, so transitions are compiled lazily, and the cache
    is reset once it exceeds `max_transitions`. With `word_ends`, the last byte of a piece is a distinct symbol,
    represented by that byte followed by `END_MARKER`.
    """

    def __init__(
        self,
        merges: list[tuple[bytes, bytes]],
        word_ends: bool,
        max_transitions: int = 600_000,
    ):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [left + right for left, right in merges]
        self._token_prefixes = {
            token[:end] for token in tokens for end in range(2, len(token))
        }
        self._word_ends = word_ends
        self._max_transitions = max_transitions
        self._boundaries = lru_cache(1 << 16)(self._merge)
        self._reset()

    def _reset(self) -> None:
        # Bits 16 and up hold the state ID. The low bits hold a key's input byte or a transition's emitted token count.
        self._pending, self._numbers, self._transitions = [b""], {b"": 0}, {}
        self._tabulate()

    def _tabulate(self) -> None:
        self._keys = pd.Index(np.fromiter(self._transitions, np.int64))
        self._moves = np.append(np.fromiter(self._transitions.values(), np.int64), -1)

    def count(self, pieces: pa.Array) -> np.ndarray:
        """Count the tokens in each binary piece. Steps are vectorized across pieces until only a few remain."""
        if len(self._transitions) > self._max_transitions:
            self._reset()
        elif len(self._transitions) > 1.03 * len(self._keys):
            self._tabulate()
        stream = END_MARKER.join([*pieces.to_numpy(zero_copy_only=False), b""])
        data = np.frombuffer(stream, np.uint8)
        offsets = np.append(0, np.flatnonzero(data == END_MARKER[0]) + 1)[:-1]
        rows = np.arange(len(offsets))
        states = np.zeros(len(offsets), np.int64)
        counts = np.zeros(len(offsets), np.int64)
        while len(rows) > _FEW_PIECES:
            input_bytes = data[offsets]
            transitions = self._moves[
                self._keys.get_indexer(keys := states + input_bytes)
            ]
            cache_misses = np.flatnonzero(transitions < 0)
            transitions[cache_misses] = list(
                map(self._move, keys[cache_misses].tolist())
            )
            counts[rows] += transitions & _EMITTED
            is_active = input_bytes != END_MARKER[0]
            rows = rows[is_active]
            states = transitions[is_active] & ~_EMITTED
            offsets = offsets[is_active] + 1
        for row, state, start in zip(
            rows.tolist(), states.tolist(), offsets.tolist(), strict=True
        ):
            for byte in stream[start : stream.index(END_MARKER, start) + 1]:
                transition = self._move(state + byte)
                state = transition & ~_EMITTED
                counts[row] += transition - state
        return counts

    def _move(self, key: int) -> int:
        return self._transitions.get(key) or self._compile(
            key & ~_EMITTED, key & _EMITTED
        )

    def _compile(self, state: int, byte: int) -> int:
        text = self._pending[state >> 16] + bytes([byte]) * (
            self._word_ends or byte != END_MARKER[0]
        )
        final_boundaries = self._boundaries(text)
        if byte != END_MARKER[0]:
            for start in range(len(text)):
                if start == len(text) - 1 or text[start:] in self._token_prefixes:
                    final_boundaries &= self._boundaries(text[:start])
        remainder = text[final_boundaries.bit_length() - 1 :]
        if remainder not in self._numbers:
            self._numbers[remainder] = len(self._pending) << 16
            self._pending.append(remainder)
        transition = self._transitions[state + byte] = (
            self._numbers[remainder] + final_boundaries.bit_count() - 1
        )
        return transition

    def _merge(self, text: bytes) -> int:
        """Apply the BPE merges to `text` and return its token boundaries as a bitmask, including both ends."""
        parts = [text[i : i + 1] for i in range(len(text))]
        no_merge_rank = len(self._ranks)
        if text.endswith(END_MARKER):
            parts[-2:] = [text[-2:]]
        while len(parts) > 1:
            ranks = [self._ranks.get(pair, no_merge_rank) for pair in pairwise(parts)]
            if (min_rank := min(ranks)) == no_merge_rank:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return sum(1 << end for end in accumulate(map(len, parts), initial=0))
