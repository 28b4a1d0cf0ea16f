"""Approximate search by edit distance over sequences of integer symbols.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence: each step emits the
current symbol, and a random bit derived from the step and the symbol decides whether to advance. After an edit, two
walks diverge until they resynchronize, so few edits give a small Hamming distance. Sampling a few coordinates of the
embedding yields a locality-sensitive hash (Zhang and Zhang, 2017), repeated until the target recall is reached.
"""

from collections.abc import Sequence

import numpy as np

from playtide.llm.tasks import concat_ranges

# Represents out-of-vocabulary words and the padding after the end of a text.
UNKNOWN_SYMBOL = 0

_SAMPLED_STEPS = 3
_MAX_REPETITIONS = 1024
_TRIALS = 400
_WALKS_PER_BLOCK = 1 << 16


class CgkIndex:
    """LSH index over the first `width` symbols of passages of roughly that length.

    The number of repetitions is calibrated empirically: sampled passages get their maximum allowed number of random
    edits, and enough repetitions are used for at least a `recall` fraction of them to collide with their originals.
    """

    def __init__(
        self, passages: Sequence[np.ndarray], max_edits: Sequence[int], recall: float
    ):
        self.width = min(map(len, passages))
        # A walk advances every other step on average, so this many steps rarely reach the padding, where all windows match.
        rng = np.random.default_rng(self.width)
        num_steps = self.width * 3 // 2
        self._coins = (
            rng.integers(
                1 << 32, size=(num_steps, _MAX_REPETITIONS, 1), dtype=np.uint32
            )
            | 1
        )
        self._sampled = np.zeros((num_steps, _MAX_REPETITIONS), bool)
        for segment in np.array_split(
            np.arange(num_steps), min(num_steps, _SAMPLED_STEPS)
        ):
            self._sampled[
                rng.choice(segment, _MAX_REPETITIONS), np.arange(_MAX_REPETITIONS)
            ] = True
        prefixes = np.array([passage[: self.width] for passage in passages])

        sample_ids = rng.integers(len(passages), size=_TRIALS)
        edited = np.array(
            [
                _apply_random_edits(passages[i], max_edits[i], rng)[: self.width]
                for i in sample_ids
            ]
        )
        self.repetitions = self._repetitions_for(prefixes[sample_ids], edited, recall)

        hashes = np.hstack(
            [
                self._hashes(prefixes[block], self.repetitions)
                for block in self.blocks(len(prefixes))
            ]
        )
        order = np.argsort(hashes, axis=None)
        self._keys = hashes.ravel()[order]
        self._passages = (order % len(passages)).astype(np.int32)

    def _repetitions_for(
        self, originals: np.ndarray, edited: np.ndarray, recall: float
    ) -> int:
        for limit in (64, 256, _MAX_REPETITIONS):
            recalls = np.logical_or.accumulate(
                self._hashes(edited, limit) == self._hashes(originals, limit)
            ).mean(axis=1)
            if recalls[-1] >= recall:
                return int(np.searchsorted(recalls, recall)) + 1
        raise ValueError(
            f"{limit} repetitions reach a recall of only {recalls[-1]:.3f}; allow fewer edits"
        )

    def blocks(self, num_windows: int) -> list[slice]:
        """Split `num_windows` windows into slices whose random walks fit in the CPU cache."""
        block_size = _WALKS_PER_BLOCK // self.repetitions
        return [
            slice(start, start + block_size)
            for start in range(0, num_windows, block_size)
        ]

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window index and passage index of every hash collision, as parallel arrays."""
        hashes = self._hashes(windows, self.repetitions).ravel()
        starts = np.searchsorted(self._keys, hashes)
        hits = np.flatnonzero(self._keys.take(starts, mode="clip") == hashes)
        counts = np.searchsorted(self._keys, hashes[hits], side="right") - starts[hits]
        return (
            np.repeat(hits % len(windows), counts),
            self._passages[concat_ranges(starts[hits], counts)],
        )

    def _hashes(self, windows: np.ndarray, repetitions: int) -> np.ndarray:
        """Return hashes with shape (repetitions, windows). Each step is vectorized across all random walks."""
        padded = np.full((len(windows), len(self._coins)), UNKNOWN_SYMBOL, np.uint32)
        padded[:, : self.width] = windows
        symbol_hashes = (padded + 1) * np.uint32(0x9E3779B1)
        symbol_hashes ^= symbol_hashes >> 15
        positions = np.tile(np.arange(len(windows)) * padded.shape[1], (repetitions, 1))
        hashes = np.tile(
            np.arange(1, repetitions + 1, dtype=np.uint64)[:, None], len(windows)
        )
        for multipliers, sampled in zip(
            self._coins[:, :repetitions], self._sampled[:, :repetitions], strict=True
        ):
            emitted = symbol_hashes.take(positions)
            hashes[sampled] = (
                hashes[sampled] * np.uint64(0x9E3779B97F4A7C15) + emitted[sampled]
            )
            positions += (emitted * multipliers) >> 31
        return hashes


def _apply_random_edits(
    passage: np.ndarray, num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random substitutions, insertions and deletions, padding the result to at least the original length."""
    symbols = passage.tolist()
    for relative_pos, edit_type in zip(
        rng.random(num_edits), rng.integers(3, size=num_edits), strict=True
    ):
        pos = int(relative_pos * len(symbols))
        symbols[pos : pos + 1] = ([UNKNOWN_SYMBOL], [UNKNOWN_SYMBOL, symbols[pos]], [])[
            edit_type
        ]
    return symbols + [UNKNOWN_SYMBOL] * num_edits


def find_best_match_end(passage: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `passage` to any span of `text`, and the end offset of the first such span.

    Uses the bit-parallel algorithm of Myers (1999), which stores a column of the distance matrix as two bit vectors:
    the positive and negative vertical deltas `vp` and `vn`. `hp` and `hn` are the horizontal deltas, and `d0` marks
    zero diagonal deltas.
    """
    symbol_masks: dict[int, int] = {}
    for pos, symbol in enumerate(passage):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << pos
    full_mask = (1 << len(passage)) - 1
    last_bit = len(passage) - 1
    vp = full_mask
    vn = 0
    distance = len(passage)
    best = (len(passage), 0)
    for end, symbol in enumerate(text, 1):
        eq = symbol_masks.get(symbol, 0) | vn
        d0 = ((eq & vp) + vp ^ vp) | eq
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
        if distance < best[0]:
            best = distance, end
    return best
