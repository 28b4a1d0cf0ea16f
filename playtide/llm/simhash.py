"""Near-duplicate document detection using SimHash (Charikar, 2002) and vantage-point trees."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.llm.frames import filter_by_key, row_key, shingle_at
from playtide.llm.vantage import hamming_links
from playtide.operators.graph import connected_components
from playtide.operators.joins import broadcast_or_salt
from playtide.session import staged, stored

_NON_SPACE_WHITESPACE = "\t\n\v\f\r"
_LOW_32_BITS_MASK = (1 << 32) - 1


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_points: int = 30_000,
) -> DataFrame:
    """Return each document's id, 64-bit `fingerprint` and `component_id`, the smallest id in its connected component.

    ASCII letters are lowercased, words are split on ASCII whitespace, and each shingle is hashed with XXH64. A
    fingerprint bit is set if it is set in more than half of the hashes. Fingerprints within a Hamming distance of
    `max_distance` are connected. `shard_points` is the number of fingerprints indexed per task.

    A text shorter than `shingle_words` words is a single shingle. Null, empty and blank texts get fingerprint 0 and
    are matched normally. Texts are never truncated. Rows are deduplicated by id and text. Rows with a null id are also
    matched, but `component_id` is null only if the component has no other id. Other columns are ignored. Empty input
    returns no rows.
    """
    groups = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col, shard_points
    )
    return groups.select(
        F.col("key.id").alias(id_col),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_points: int = 30_000,
) -> DataFrame:
    """Keep only the row with the smallest id in each of the `near_duplicate_groups`, with all columns unchanged."""
    groups = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col, shard_points
    )
    representatives = stored(
        groups.filter(F.col("key") == F.col("first")).select("key", "copies")
    )
    retained_docs = filter_by_key(
        docs, row_key(id_col, text_col), representatives.select("key"), keep=True
    )
    return (
        retained_docs
        if representatives.filter(F.col("copies") > 1).isEmpty()
        else retained_docs.dropDuplicates([id_col, text_col])
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_col: str,
    text_col: str,
    shard_points: int,
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and number of `copies`, with its group's smallest key as `first`."""
    fingerprints = stored(
        _compute_fingerprints(docs, row_key(id_col, text_col), text_col, shingle_words)
    )
    with (
        staged(fingerprints.select("fingerprint").distinct()) as distinct_fingerprints,
        staged(
            hamming_links(distinct_fingerprints, max_distance, shard_points)
        ) as edges,
    ):
        components = stored(
            connected_components(edges, "left", "right").withColumnRenamed(
                "node", "fingerprint"
            )
        )
    with_components = broadcast_or_salt(
        fingerprints, components, ["fingerprint"], by=["key"], how="left"
    )
    members = stored(
        with_components.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_stats = members.groupBy("component").agg(
        F.min("key").alias("first"), F.count("*").alias("size")
    )
    duplicate_groups = stored(component_stats.filter(F.col("size") > 1).drop("size"))
    grouped = broadcast_or_salt(
        members, duplicate_groups, ["component"], by=["key"], how="left"
    )
    return grouped.withColumn("first", F.coalesce("first", "key"))


def _compute_fingerprints(
    docs: DataFrame, key: Column, text_col: str, shingle_words: int
) -> DataFrame:
    """Compute SimHash fingerprints. Shingles are aggregated map-side, so only one row per document is shuffled."""
    replacement_chars = string.ascii_lowercase + " " * len(_NON_SPACE_WHITESPACE)
    normalized = F.coalesce(
        F.translate(
            text_col, string.ascii_uppercase + _NON_SPACE_WHITESPACE, replacement_chars
        ),
        F.lit(""),
    )
    n_words = F.size("words")
    hashes = (
        docs.select(
            key.alias("key"),
            F.array_remove(F.split(normalized, " "), "").alias("words"),
        )
        .select("key.*", "words")
        .withColumn(
            "position",
            F.explode(
                F.sequence(F.lit(0), F.greatest(n_words - shingle_words, F.lit(0)))
            ),
        )
        .withColumn(
            "hash",
            F.when(
                n_words > 0, F.xxhash64(shingle_at("words", "position", shingle_words))
            ).otherwise(0),
        )
    )
    # Each sum packs the counts for two bit positions into its lower and upper 32 bits.
    packed_counts = [
        F.sum(F.shiftright("hash", bit).bitwiseAND(1 << 32 | 1)).alias(f"tally_{bit}")
        for bit in range(32)
    ]
    aggregated = hashes.groupBy("no_id", "id", "digest").agg(
        F.count("*").alias("shingles"),
        F.count_if(F.col("position") == 0).alias("copies"),
        *packed_counts,
    )
    bit_counts = (
        f"(shiftright(tally_{bit % 32}, {bit // 32 * 32}) & {_LOW_32_BITS_MASK})"
        for bit in range(64)
    )
    majority_bits = (
        f"shiftleft(bigint({count} * 2 > shingles), {bit})"
        for bit, count in enumerate(bit_counts)
    )
    fingerprint = F.expr(" | ".join(majority_bits)).alias("fingerprint")
    return aggregated.select(
        F.struct("no_id", "id", "digest").alias("key"), fingerprint, "copies"
    )
