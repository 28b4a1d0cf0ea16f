"""Exact and near-duplicate line removal using an exact set-similarity join.

The join is PPJoin (Xiao, Wang, Lin and Yu, 2008) with the bitmap filter of Sandes, Teodoro and Melo (2020),
implemented with DataFrame functions only:

1. Count word frequencies and sort each line's words from least to most frequent.
2. Deduplicate lines with the same word set, identified by over 128 bits of hashes, keeping the first occurrence.
3. Build an inverted index keyed by word and length band. Similar sets must share one of their first few words, so
   only that prefix is indexed. Postings that pass the length, positional and bitmap filters against another posting
   become candidates.
4. Verify each candidate line against its best earlier candidate. One match is enough to mark a line as a duplicate,
   so a large cluster of near duplicates costs one comparison per member.
5. Verify the unresolved lines against all their earlier candidates, which makes the result exact. A much wider
   bitmap first prunes false positives, which are common for heavily edited members of a large cluster.
"""

from contextlib import ExitStack
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions import as_column, with_pushdown_barrier
from playtide.llm.frames import (
    temp_column_name,
    prompt_shuffle_cleanup,
    shuffle_partitions,
)
from playtide.operators.joins import SaltSpec, lookup_join
from playtide.session import staged, stored

_LINE_KEY = ["doc", "line"]
_OTHER_LINE_KEY = ["other_doc", "other_line"]
_SET_COLUMNS = [*_LINE_KEY, "size", "bits", "more_bits"]
_POSTING_COLUMNS = ["position", *_SET_COLUMNS]

# Column name prefixes for the two sides of a self-join.
JoinSides = tuple[str, str]
_SIDE_PREFIXES = ("", "other_")

# A token packs a word's frequency class into the top byte and its hash into the remaining bits.
_HASH_BITS = 56
# Low token bits that postings reserve for the length band. Any resulting collisions only add candidates.
_LENGTH_BAND_BITS = 6
# Sets with at least this many words get a second 64-bit bitmap.
_SECOND_BITMAP_MIN_WORDS = 80
# Indices of the 64-bit parts of a candidate line's wide bitmap.
_WIDE_BITMAP_PARTS = range(16)
# A token is hot if it accounts for at least this fraction of the postings, so there are at most 2,000 hot tokens.
_HOT_TOKEN_FRACTION = 0.0005


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    rarity_bits: int = 21,
) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least `threshold` with an earlier line.

    Lines are split on line feeds and ordered by document id, then position. The earlier line may be in the same
    document and may itself be removed. Words are split on spaces, tabs and carriage returns, and compared without
    normalization. Word frequencies are bucketed by `rarity_bits` hash bits, which bounds the size of the lookup table
    sent to tasks and only affects performance.

    Returns every row of `docs` with deduplicated text, plus `lines_kept` and `lines_removed`, overwriting any existing
    columns with those names. Blank lines are preserved and excluded from both counts. Null and empty texts are
    unchanged. Rows with a null id are excluded from matching and keep their text. Rows with the same id are treated
    as copies of one document and keep the same lines. Texts are never truncated. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    share = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(
        F.col(id_col).alias("doc"), F.col(text_col).alias("text")
    ).dropna()
    with prompt_shuffle_cleanup(docs.sparkSession), ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df))

        word_sets = materialize(_first_occurrences(texts, rarity_bits, share))
        is_hot = F.col("token").isin(_hot_tokens(word_sets))
        candidates = materialize(_find_candidate_lines(word_sets, is_hot, share))
        candidate_texts = materialize(_get_line_texts(texts, candidates))
        resolved = materialize(
            _matched(
                _find_best_candidate_pairs(
                    _explode_candidate_postings(candidates), share
                ),
                candidate_texts,
                share,
            )
        )
        with_bitmaps = materialize(
            candidates.join(_build_wide_bitmaps(candidate_texts, resolved), _LINE_KEY)
        )
        duplicates = resolved.union(
            _matched(
                _find_unresolved_pairs(
                    _explode_candidate_postings(with_bitmaps), is_hot, share
                ),
                candidate_texts,
                share,
            )
        )
        retained_lines = stored(_get_retained_lines(word_sets, duplicates))
    return _rebuild_documents(docs, retained_lines, id_col, text_col)


def _has_word(line: Column | str) -> Column:
    return F.octet_length(F.ltrim(line, F.lit(" \t\r"))) > 0


def _words(line: Column | str) -> Column:
    """Split a line into words, with empty strings between adjacent spaces. A one-character delimiter avoids a regex."""
    text = as_column(line)
    normalized = F.when(
        text.contains("\t") | text.contains("\r"), F.translate(text, "\t\r", "  ")
    ).otherwise(text)
    return F.split(normalized, " ")


def _hash_bucket(word: Column | str, num_bits: int) -> Column:
    return F.shiftrightunsigned(F.hash(word), 32 - num_bits)


def _rarity_table(texts: DataFrame, rarity_bits: int) -> Column:
    """Return a scalar subquery for an array that maps each hash bucket to its log-scaled frequency class."""
    single_line_texts = texts.select(
        F.replace("text", F.lit("\n"), F.lit(" ")).alias("text")
    )
    words = single_line_texts.select(F.explode(_words("text")).alias("word"))
    counts = words.groupBy(_hash_bucket("word", rarity_bits).alias("bucket")).count()
    entry = (F.col("bucket").cast("long") + 1) * 128 + F.least(
        F.floor(F.log2("count") * 3), F.lit(127)
    )
    sorted_entries = counts.agg(
        with_pushdown_barrier(F.sort_array(F.collect_list(entry))).alias("entries")
    )

    def backfill_buckets(entry: Column, index: Column) -> Column:
        gap = F.shiftright(entry, 7) - F.shiftright(
            F.coalesce(F.get("entries", index - 1), F.lit(0)), 7
        )
        return F.array_repeat(F.shiftleft(entry % 128, _HASH_BITS), gap.cast("int"))

    return sorted_entries.select(
        F.flatten(F.transform("entries", backfill_buckets))
    ).scalar()


def _first_occurrences(
    texts: DataFrame, rarity_bits: int, share: Fraction
) -> DataFrame:
    """Return the first line for each distinct word set, with the size, bitmaps and prefix used by the filters."""

    def encode_token(word: Column) -> Column:
        # Spark only avoids boxing when sorting an array whose elements are non-nullable.
        frequency_class = F.coalesce(
            F.get("rarity", _hash_bucket(word, rarity_bits)), F.lit(0)
        )
        return frequency_class.bitwiseOR(
            F.shiftrightunsigned(F.xxhash64(word), 64 - _HASH_BITS)
        )

    def build_xor_bitmap(bit_expr: str) -> Column:
        return F.expr(
            f"aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft({bit_expr}, int(token & 63)))"
        )

    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line", "text")
    ).filter(_has_word("text"))
    tokens = F.sort_array(
        F.array_distinct(F.transform(F.array_remove(_words("text"), ""), encode_token))
    ).alias("tokens")
    tokenized = lines.withColumn("rarity", _rarity_table(texts, rarity_bits)).select(
        *_LINE_KEY, tokens
    )
    size = F.size("tokens").cast("long")
    max_unmatched = F.floor(
        size * (share.denominator - share.numerator) / share.denominator
    )
    return (
        tokenized.groupBy(
            F.xxhash64("tokens").alias("digest"),
            size.alias("size"),
            build_xor_bitmap("1L").alias("bits"),
            F.when(
                size >= _SECOND_BITMAP_MIN_WORDS, build_xor_bitmap("token >> 6 & 1")
            ).alias("more_bits"),
            F.slice("tokens", 1, (max_unmatched + 1).cast("int")).alias("prefix"),
        )
        .agg(F.min(F.struct(*_LINE_KEY)).alias("first"))
        .select("first.*", "size", "bits", "more_bits", "prefix")
    )


def _postings(word_sets: DataFrame) -> DataFrame:
    """Explode each prefix into one row per `token`, with its `position`."""
    exploded = word_sets.select(
        "*", F.posexplode("prefix").alias("position", "token")
    ).drop("prefix")
    return exploded.withColumn("token", _token_without_band())


def _token_without_band() -> Column:
    return F.shiftright("token", _LENGTH_BAND_BITS)


def _banded_postings(
    word_sets: DataFrame, predicate: Column, share: Fraction
) -> DataFrame:
    """Encode the length filter in the join key by emitting a posting for each band a pair's larger size can fall in.

    The larger size ranges from the posting's own set size to the largest size its remaining words can match. Bands
    grow geometrically and are wider than this range, so each posting goes to its own band and at most the next one.
    """
    numerator = share.numerator
    denominator = share.denominator
    band_ratio = max(float(share) ** -2, 1.5)
    size = F.col("size")
    band = F.floor(F.log(band_ratio, size))
    # Lower the boundary slightly so that rounding errors cannot exclude a posting from the next band.
    banded = word_sets.withColumns(
        {"band": band, "edge": F.ceil(F.pow(band_ratio, band + 1) - 0.01)}
    )
    reaches_next_band = (size - F.col("position")) * (denominator + numerator) >= (
        size + F.col("edge")
    ) * numerator
    postings = (
        _postings(banded).filter(predicate).withColumn("up", F.explode(F.lit([0, 1])))
    )
    join_key = F.shiftleft("token", _LENGTH_BAND_BITS).bitwiseOR(
        F.col("band") + F.col("up")
    )
    return postings.filter((F.col("up") == 0) | reaches_next_band).select(
        *_POSTING_COLUMNS, join_key.alias("token")
    )


def _hot_tokens(word_sets: DataFrame) -> list[int]:
    """Find skewed tokens whose postings must be spread across tasks. Sampling affects partitioning, not results."""
    sample = _postings(word_sets.sample(0.02, seed=0))
    min_count = max(20, sample.count() * _HOT_TOKEN_FRACTION)
    return [
        row.token
        for row in sample.groupBy("token")
        .count()
        .filter(F.col("count") >= min_count)
        .collect()
    ]


def _with_other_prefix(postings: DataFrame) -> DataFrame:
    return postings.withColumnsRenamed(
        {name: f"other_{name}" for name in postings.columns if name != "token"}
    )


def _pair_columns(name: str, sides: JoinSides) -> list[Column]:
    return [F.col(prefix + name) for prefix in sides]


def _bitmap_distance(sides: JoinSides = _SIDE_PREFIXES) -> Column:
    """Return a lower bound on the size of two sets' symmetric difference, given that each word flips one bit."""
    folded_xor, upper_xor = (
        left.bitwiseXOR(right)
        for left, right in (
            _pair_columns("bits", sides),
            _pair_columns("more_bits", sides),
        )
    )
    return F.coalesce(
        F.bit_count(upper_xor) + F.bit_count(upper_xor.bitwiseXOR(folded_xor)),
        F.bit_count(folded_xor),
    )


def _meets_jaccard_threshold(
    symmetric_diff_size: Column, share: Fraction, sides: JoinSides = _SIDE_PREFIXES
) -> Column:
    numerator, denominator, (size, other_size) = (
        share.numerator,
        share.denominator,
        _pair_columns("size", sides),
    )
    return symmetric_diff_size * (denominator + numerator) <= (size + other_size) * (
        denominator - numerator
    )


def _candidate_filter(share: Fraction, sides: JoinSides = _SIDE_PREFIXES) -> Column:
    """Combine the bitmap, length and positional filters. Similar sets pass all three at their first shared token."""
    numerator, denominator, (size, other_size) = (
        share.numerator,
        share.denominator,
        _pair_columns("size", sides),
    )
    position, other_position = _pair_columns("position", sides)
    length_filter = (
        F.least(size, other_size) * denominator
        >= F.greatest(size, other_size) * numerator
    )
    positional_filter = (
        F.least(size - position, other_size - other_position)
        * (denominator + numerator)
        >= (size + other_size) * numerator
    )
    return (
        _meets_jaccard_threshold(_bitmap_distance(sides), share, sides)
        & length_filter
        & positional_filter
    )


def _find_candidate_lines(
    word_sets: DataFrame, is_hot: Column, share: Fraction
) -> DataFrame:
    """Return lines that may match another line, each with the `postings` that could produce a match.

    A semi join stops at the first match without materializing pairs. Hot tokens bypass the join, which would shuffle
    all of a token's postings to one partition.
    """
    # Both sides reuse one shuffle exchange only if neither renames or computes a column.
    left, right = map(
        _banded_postings(word_sets, ~is_hot, share).alias, ("own", "other")
    )
    is_different_line = F.expr("own.doc != other.doc OR own.line != other.line")
    join_condition = (
        F.expr("own.token = other.token")
        & _candidate_filter(share, ("own.", "other."))
        & is_different_line
    )
    candidate_postings = left.join(
        right.hint("merge"), join_condition, "left_semi"
    ).withColumn("token", _token_without_band())
    sorted_postings = F.sort_array(F.collect_set(F.struct("position", "token"))).alias(
        "postings"
    )
    return (
        candidate_postings.unionByName(_postings(word_sets).filter(is_hot))
        .groupBy(*_SET_COLUMNS)
        .agg(sorted_postings)
    )


def _explode_candidate_postings(candidates: DataFrame) -> DataFrame:
    """Return one row per candidate posting, with the previous posting's token in `after`."""
    exploded = candidates.select("*", F.posexplode("postings").alias("rank", "posting"))
    previous_token = F.get("postings", F.col("rank") - 1)["token"].alias("after")
    return exploded.select("*", "posting.*", previous_token).drop(
        "postings", "rank", "posting"
    )


def _get_line_texts(texts: DataFrame, line_keys: DataFrame) -> DataFrame:
    lines_by_doc = (
        line_keys.groupBy("doc")
        .agg(F.collect_set("line").alias("wanted"))
        .hint("shuffle_hash")
    )
    split_docs = texts.join(lines_by_doc, "doc").select(
        "doc", "wanted", F.split("text", "\n").alias("lines")
    )
    return (
        split_docs.withColumn("line", F.explode("wanted"))
        .select(*_LINE_KEY, F.get("lines", "line").alias("text"))
        .distinct()
    )


def _find_best_candidate_pairs(postings: DataFrame, share: Fraction) -> DataFrame:
    """Pair each line with its closest earlier candidate by bitmap distance.

    Each token contributes one candidate: the earlier line in the same bucket with the fewest rarer words. A token's
    n postings are hashed into about sqrt(n) buckets, so buckets stay small and few lines have no predecessor.
    """
    bucket_counts = postings.groupBy("token").agg(
        F.ceil(F.sqrt(F.count("*")) / 3).alias("lists")
    )
    bucket_window = Window.partitionBy(
        "token", F.pmod(F.xxhash64("token", *_LINE_KEY), F.col("lists"))
    ).orderBy(*_LINE_KEY)
    posting_struct = F.struct(
        *(F.col(name).alias(f"other_{name}") for name in _POSTING_COLUMNS)
    )
    best_preceding = (
        F.min(posting_struct)
        .over(bucket_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("plainest")
    )
    pairs = (
        lookup_join(postings, bucket_counts, ["token"], "inner")
        .select(*_POSTING_COLUMNS, best_preceding)
        .select(*_POSTING_COLUMNS, "plainest.*")
    )
    closest = F.min(F.struct(_bitmap_distance(), *_OTHER_LINE_KEY))
    candidate_pairs = pairs.filter(_meets_jaccard_threshold(_bitmap_distance(), share))
    return candidate_pairs.groupBy(*_LINE_KEY).agg(
        *(closest[name].alias(name) for name in _OTHER_LINE_KEY)
    )


def _build_wide_bitmaps(line_texts: DataFrame, resolved: DataFrame) -> DataFrame:
    """Build each line's `wide` bitmap and flag unresolved lines as `open`.

    The bitmap is an array because a join loads every column for each pair it tests, but reads array elements lazily.
    """
    words = line_texts.select(
        *_LINE_KEY, F.explode(F.array_distinct(_words("text"))).alias("word")
    ).filter("word != ''")
    word_bits = words.withColumn(
        "bit",
        F.pmod(F.xxhash64(F.lit("wide"), "word"), 64 * len(_WIDE_BITMAP_PARTS)).cast(
            "int"
        ),
    )
    xor_aggs = (
        F.expr(f"bit_xor(shiftleft(bigint(bit >> 6 = {part}), bit))")
        for part in _WIDE_BITMAP_PARTS
    )
    bitmaps = word_bits.groupBy(*_LINE_KEY).agg(F.array(*xor_aggs).alias("wide"))
    return bitmaps.join(
        resolved.withColumn("open", F.lit(False)), _LINE_KEY, "left"
    ).fillna(True, ["open"])


def _find_unresolved_pairs(
    postings: DataFrame, is_hot: Column, share: Fraction
) -> DataFrame:
    """Pair each unresolved line with every earlier line that passes the filters, including the wide bitmap.

    Near duplicates share consecutive tokens. Two postings with the same previous token are skipped, since the pair
    was already considered for that token.
    """
    num_salts = (
        F.when(is_hot, shuffle_partitions(postings.sparkSession))
        .otherwise(1)
        .cast("long")
    )
    pairs = lookup_join(
        _with_other_prefix(postings),
        postings.filter(F.col("open")),
        ["token"],
        "inner",
        SaltSpec(num_salts, _OTHER_LINE_KEY),
    )
    is_earlier = F.struct(
        *(F.col(f"other_{name}").alias(name) for name in _LINE_KEY)
    ) < F.struct(*_LINE_KEY)
    wide_distance = F.expr(
        " + ".join(
            f"bit_count(wide[{part}] ^ other_wide[{part}])"
            for part in _WIDE_BITMAP_PARTS
        )
    )
    previous_token_differs = F.coalesce(
        F.col("after") != F.col("other_after"), F.lit(True)
    )
    is_candidate = (
        previous_token_differs
        & _candidate_filter(share)
        & is_earlier
        & _meets_jaccard_threshold(wide_distance, share)
    )
    return pairs.filter(is_candidate).select(*_LINE_KEY, *_OTHER_LINE_KEY).distinct()


def _matched(pairs: DataFrame, line_texts: DataFrame, share: Fraction) -> DataFrame:
    """Return the later line of each pair whose exact Jaccard similarity, on unhashed words, is at least `share`."""
    with_other_text = lookup_join(
        pairs, line_texts.toDF(*_OTHER_LINE_KEY, "other_text"), _OTHER_LINE_KEY, "inner"
    )
    words, other_words = (
        F.array_remove(_words(name), "") for name in ("text", "other_text")
    )
    intersection_size = F.size(F.array_intersect(words, other_words))
    union_size = F.size(F.array_union(words, other_words))
    is_similar = (
        intersection_size.cast("long") * share.denominator
        >= union_size.cast("long") * share.numerator
    )
    match_flags = (
        lookup_join(with_other_text, line_texts, _LINE_KEY, "inner")
        .groupBy(*_LINE_KEY)
        .agg(F.bool_or(is_similar).alias("similar"))
    )
    return match_flags.filter(F.col("similar")).select(*_LINE_KEY)


def _get_retained_lines(
    first_occurrences: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Collect each document's first-occurrence line numbers, excluding `duplicates`, in a single shuffle."""
    combined = first_occurrences.select(*_LINE_KEY).unionByName(
        duplicates.toDF("doc", "matched"), allowMissingColumns=True
    )
    return combined.groupBy("doc").agg(
        F.array_except(F.collect_list("line"), F.collect_list("matched")).alias("lines")
    )


def _rebuild_documents(
    docs: DataFrame, retained_lines: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    doc_col, retained_col, lines_col, blank_col = temp_cols = [
        temp_column_name(name) for name in ("doc", "staying", "lines", "blank")
    ]
    joined = docs.join(
        retained_lines.toDF(doc_col, retained_col).hint("shuffle_hash"),
        F.col(id_col) == F.col(doc_col),
        "left",
    )
    blank_positions = F.array_compact(
        F.transform(
            lines_col, lambda line, position: F.when(~_has_word(line), position)
        )
    )
    split_docs = joined.withColumn(lines_col, F.split(text_col, "\n")).withColumn(
        blank_col, with_pushdown_barrier(blank_positions)
    )
    has_null_id = F.isnull(id_col)
    retained_positions = F.coalesce(retained_col, F.array())
    n_lines = F.coalesce(F.array_size(lines_col) - F.array_size(blank_col), F.lit(0))
    n_kept = F.when(has_null_id, n_lines).otherwise(
        F.least(F.size(retained_positions), n_lines)
    )
    deduped_text = F.array_join(
        F.transform(
            F.sort_array(F.array_union(retained_positions, blank_col)),
            lambda position: F.get(lines_col, position),
        ),
        "\n",
    )
    output_columns = {
        text_col: F.when(has_null_id, F.col(text_col)).otherwise(deduped_text),
        "lines_kept": n_kept,
        "lines_removed": n_lines - n_kept,
    }
    return split_docs.withColumns(output_columns).drop(*temp_cols)
