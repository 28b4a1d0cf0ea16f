"""Benchmark decontamination: detect exact and edited copies of benchmark items in a corpus.

For each passage length bucket, a sliding window starts at every word of a document. Windows are hashed using the CGK
embedding (`cgk.py`), and each collision with an item is verified by exact edit distance. A window is skipped only if
it provably cannot match: each edit breaks at most two word bigrams, so a match must contain the remaining ones.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from playtide.llm.cgk import UNKNOWN_SYMBOL, CgkIndex, find_best_match_end
from playtide.llm.frames import clean_text, filter_by_key, row_key
from playtide.llm.tasks import (
    apply_in_slices,
    concat_ranges,
    split_words,
    drop_empty_words,
)
from playtide.session import stored

MAX_PASSAGE_WORDS = 64

_MATCH_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        *((name, pa.int32()) for name in ("distance", "first_word", "end_word")),
    ]
)
# Passages in a length bucket differ in length by less than this factor and share the same windows.
_BUCKET_GROWTH_FACTOR = 1.2
_BYTES_PER_SLICE = 8_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float = 0.2,
    recall: float = 0.99,
    id_col: str = "doc_id",
    text_col: str = "text",
    bytes_per_pass: int = 4_000_000,
) -> DataFrame:
    """Return each document's id, a `contaminated` flag, the matched `item_ids` and the corresponding `matches`.

    `benchmark` needs an integer `item_id` and a `text` column. Text is split on ASCII whitespace, lowercased and
    stripped of non-alphanumeric characters. A document matches an item if the word-level edit distance (insertions,
    deletions and substitutions) of some span is at most `max_edit_ratio` times the item's length. Items over 64 words
    are split evenly into passages, any of which can match. Exact copies are always found, copies at the edit limit
    are found with a probability of about `recall` or higher, and nothing beyond the limit is reported. Each match has
    the `item_id`, the minimum `distance`, and the zero-based offsets `first_word` and `end_word` (exclusive) of the
    first span at that distance.

    Each pass sends tasks an index of about `bytes_per_pass` of benchmark text, so larger benchmarks take more passes.
    Null and empty texts never match, and items with a null id or no words are ignored. Texts are never truncated.
    Every input row produces an output row, including duplicates and null ids. Other columns are ignored. Empty input
    returns no rows, and an empty benchmark flags no documents.
    """
    key = row_key(id_col, text_col)
    matches_df = _find_matches(
        docs, key, text_col, benchmark, max_edit_ratio, recall, bytes_per_pass
    )
    matches_by_key = matches_df.groupBy("key").agg(
        F.sort_array(F.collect_set("match")).alias("matches")
    )
    matches = F.coalesce("matches", F.array())
    return (
        docs.select(key.alias("key"))
        .join(matches_by_key, "key", "left")
        .select(
            F.col("key.id").alias(id_col),
            F.isnotnull("matches").alias("contaminated"),
            F.array_distinct(matches["item_id"]).alias("item_ids"),
            matches.alias("matches"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float = 0.2,
    recall: float = 0.99,
    id_col: str = "doc_id",
    text_col: str = "text",
    bytes_per_pass: int = 4_000_000,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, leaving all columns unchanged."""
    key = row_key(id_col, text_col)
    matches_df = _find_matches(
        docs, key, text_col, benchmark, max_edit_ratio, recall, bytes_per_pass
    )
    return filter_by_key(docs, key, matches_df.select("key").distinct(), keep=False)


def _find_matches(
    docs: DataFrame,
    key: Column,
    text_col: str,
    benchmark: DataFrame,
    max_edit_ratio: float,
    recall: float,
    bytes_per_pass: int,
) -> DataFrame:
    """Return one row per document `key` and `match`. Documents are scanned once per pass and never shuffled."""
    if not (0 <= max_edit_ratio < 0.5 and 0 < recall <= 1):
        raise ValueError("edit_share must be in [0, 0.5) and recall in (0, 1]")
    items = (
        benchmark.select(
            F.col("item_id").cast("long"), clean_text("text").alias("text")
        )
        .dropna()
        .distinct()
    )
    num_passes = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1) / bytes_per_pass
    )
    texts = docs.select(key.alias("key"), clean_text(text_col).alias("text"))
    schema = StructType([texts.schema["key"]]).add(
        "match", from_arrow_type(_MATCH_TYPE)
    )

    def run_pass(pass_idx: int) -> DataFrame:
        shard = items.where(
            F.pmod(F.xxhash64("item_id", "text"), num_passes) == pass_idx
        ).toArrow()
        index = BenchmarkIndex(
            shard.sort_by([("item_id", "ascending"), ("text", "ascending")]),
            max_edit_ratio,
            recall,
        )

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matches = apply_in_slices(
                    index.search,
                    batch["text"],
                    pc.binary_length(batch["text"]),
                    _BYTES_PER_SLICE,
                )
                yield pa.record_batch(
                    [
                        batch["key"].take(matches.value_parent_indices()),
                        matches.flatten(),
                    ],
                    schema.names,
                )

        return stored(texts.mapInArrow(search_batches, schema))

    return reduce(lambda acc, df: acc.union(df), map(run_pass, range(num_passes)))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize with `split_words`, then lowercase each word and strip non-alphanumeric characters."""
    raw_words, codes, offsets = split_words(texts)
    return drop_empty_words(
        pc.replace_substring_regex(pc.utf8_lower(raw_words), r"[^\pL\pN]+", ""),
        codes,
        offsets,
    )


class _LengthBucket(NamedTuple):
    """Passages of similar length. A match contains at least `kept_pairs` of their bigrams within `reach` words."""

    members: np.ndarray
    walks: CgkIndex
    kept_pairs: int
    reach: int


class BenchmarkIndex:
    """Index of benchmark passages, encoded as sequences of word ids and bucketed by length."""

    def __init__(self, items: pa.Table, max_edit_ratio: float, recall: float):
        words, codes, offsets = _words(items["text"].combine_chunks())
        self._vocabulary = words.unique()
        symbols = self._symbols(words, codes)
        item_ids_by_passage = defaultdict(list)
        for item_id, start, end in zip(
            items["item_id"].to_pylist(), offsets[:-1], offsets[1:], strict=True
        ):
            if end > start:
                for passage in np.array_split(
                    symbols[start:end], math.ceil((end - start) / MAX_PASSAGE_WORDS)
                ):
                    item_ids_by_passage[tuple(passage.tolist())].append(item_id)
        self._passages = list(item_ids_by_passage)
        self._owners = list(item_ids_by_passage.values())
        lengths = np.array([len(passage) for passage in self._passages], int)
        self._edits = (max_edit_ratio * lengths + 1e-9).astype(int)

        bucket_ids = (np.log(lengths) / np.log(_BUCKET_GROWTH_FACTOR)).astype(int)
        self._sizes, bucket_masks = [], defaultdict(int)
        for bit, bucket_id in enumerate(np.unique(bucket_ids)):
            members = np.flatnonzero(bucket_ids == bucket_id)
            passages, max_edits = [
                np.array(self._passages[passage_id]) for passage_id in members
            ], self._edits[members]
            for bigram in np.concatenate(
                [self._pairs(passage) for passage in passages]
            ).tolist():
                bucket_masks[bigram] |= 1 << bit
            min_bigrams = (lengths[members] - 1 - 2 * max_edits).min()
            max_span = (lengths[members] + max_edits).max()
            self._sizes.append(
                _LengthBucket(
                    members,
                    CgkIndex(passages, max_edits, recall),
                    int(min_bigrams),
                    int(max_span),
                )
            )
        self._known_pairs = pd.Index(list(bucket_masks), dtype=np.int64)
        self._sizes_of_pair = np.array([*bucket_masks.values(), 0], np.int32)

    def _symbols(self, words: pa.Array, codes: np.ndarray) -> np.ndarray:
        return (
            pc.add(pc.index_in(words, self._vocabulary), 1)
            .fill_null(UNKNOWN_SYMBOL)
            .to_numpy()
            .astype(np.int64)[codes]
        )

    def _pairs(self, symbols: np.ndarray) -> np.ndarray:
        return symbols[:-1] * (len(self._vocabulary) + 1) + symbols[1:]

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the best match per benchmark item for each text."""
        words, codes, offsets = _words(texts)
        symbols = self._symbols(words, codes)
        best_matches = [{} for _ in range(len(texts))]
        for text_id, passage_id, span_start, span_end in self._candidates(
            symbols, offsets
        ):
            passage = self._passages[passage_id]
            span = symbols[span_start:span_end].tolist()
            distance, end = find_best_match_end(passage, span)
            if distance <= self._edits[passage_id]:
                length = find_best_match_end(passage[::-1], span[:end][::-1])[1]
                end += span_start - int(offsets[text_id])
                for item_id in self._owners[passage_id]:
                    match = item_id, distance, end - length, end
                    best_matches[text_id][item_id] = min(
                        match, best_matches[text_id].get(item_id, match)
                    )
        return pa.array(
            [list(matches.values()) for matches in best_matches], pa.list_(_MATCH_TYPE)
        )

    def _candidates(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, passage index, start, end) for each span around windows that collide with a passage."""
        bucket_masks = self._sizes_of_pair[
            self._known_pairs.get_indexer(self._pairs(symbols))
        ]
        bucket_masks[offsets[(offsets > 0) & (offsets <= len(bucket_masks))] - 1] = 0
        bigram_positions = np.flatnonzero(bucket_masks)
        for bit, bucket in enumerate(self._sizes):
            starts = _find_candidate_starts(
                bigram_positions[bucket_masks[bigram_positions] >> bit & 1 == 1],
                bucket,
                offsets,
            )
            passage_ids, hit_starts = _find_collisions(symbols, starts, bucket, offsets)
            if len(hit_starts):
                text_ids = np.searchsorted(offsets, hit_starts, side="right") - 1
                is_boundary = (
                    (np.diff(passage_ids) != 0)
                    | (np.diff(text_ids) != 0)
                    | (np.diff(hit_starts) > bucket.reach)
                )
                is_first, is_last = np.append(True, is_boundary), np.append(
                    is_boundary, True
                )
                span_starts = np.maximum(hit_starts - bucket.reach, offsets[text_ids])[
                    is_first
                ]
                span_ends = np.minimum(
                    hit_starts + 2 * bucket.reach, offsets[text_ids + 1]
                )[is_last]
                yield from zip(
                    *(
                        arr.tolist()
                        for arr in (
                            text_ids[is_first],
                            passage_ids[is_first],
                            span_starts,
                            span_ends,
                        )
                    ),
                    strict=True,
                )


def _find_candidate_starts(
    bigram_positions: np.ndarray, bucket: _LengthBucket, offsets: np.ndarray
) -> np.ndarray:
    """Return the word positions that have enough matching bigrams within `bucket.reach` words in the same text."""
    if bucket.kept_pairs <= 0:
        return np.arange(offsets[-1])
    last = bigram_positions[bucket.kept_pairs - 1 :]
    first = bigram_positions[: len(last)]
    in_range = last - first < bucket.reach - 1
    first, last = first[in_range], last[in_range]
    min_starts = np.maximum(
        last + 2 - bucket.reach,
        offsets[np.searchsorted(offsets, last, side="right") - 1],
    )
    is_valid = min_starts <= first
    first = first[is_valid]
    min_starts = min_starts[is_valid]
    min_starts[1:] = np.maximum(min_starts[1:], first[:-1] + 1)
    return concat_ranges(min_starts, first + 1 - min_starts)


def _find_collisions(
    symbols: np.ndarray, starts: np.ndarray, bucket: _LengthBucket, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the passage indices and window starts of hash collisions, deduplicated and sorted by (passage, start)."""
    encoded_pairs = [np.zeros(0, np.int64)]
    for block in bucket.walks.blocks(len(starts)):
        positions = starts[block, None] + np.arange(bucket.walks.width)
        in_bounds = (
            positions
            < offsets[np.searchsorted(offsets, starts[block], side="right"), None]
        )
        rows, passages = bucket.walks.collisions(
            np.where(in_bounds, symbols.take(positions, mode="clip"), UNKNOWN_SYMBOL)
        )
        encoded_pairs.append(
            np.unique(bucket.members[passages] * len(symbols) + starts[block][rows])
        )
    return np.divmod(np.sort(np.concatenate(encoded_pairs)), max(len(symbols), 1))
