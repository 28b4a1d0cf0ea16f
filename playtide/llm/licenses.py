"""License notice detection using MinHash LSH over overlapping windows, verified by exact shingle containment.

Uses only built-in DataFrame functions. Only shingles that also occur in a template are shuffled; the others cannot
contribute to containment, and dropping them from a window only increases its similarity to the templates.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.llm.frames import shingle_at
from playtide.llm.license_notices import common_notices
from playtide.operators.joins import broadcast_or_salt
from playtide.session import stored

# A notice still fits in one window if insertions make it up to this many times as long as its template.
_WINDOW_STRETCH_FACTOR = 1.25
_HASHES_PER_WINDOW = 128


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    containment: float = 0.8,
    recall: float = 0.999,
    shingle_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's ID, best matching `license` (null if none), all matched `licenses` and their `matches`.

    `templates` has `license` and `text` columns and defaults to `common_notices`. A template matches if a document
    window contains at least the `containment` fraction of its distinct shingles. LSH finds such a match with
    probability at least `recall`. Words are lowercased runs of letters and digits. Each match has the `license`,
    the `template` text, the highest `containment` and the zero-based position of its `first_word`. Matches are
    sorted by containment (descending), then template size (descending), then license.

    Null, empty and too-short texts have no matches, and templates that are null or shorter than one shingle are
    ignored. Windows cover texts of any length. Rows with the same ID, including null, are scanned as one document
    and produce one row. Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < containment <= 1 and 0 < recall < 1):
        raise ValueError("containment must be in (0, 1] and recall in (0, 1)")
    template_sets = stored(
        _build_template_sets(
            common_notices(docs.sparkSession) if templates is None else templates,
            shingle_words,
        )
    )
    template_size = F.size("wanted")
    min_similarity = F.min(
        containment
        * template_size
        / (2 * F.col("stride") + (1 - containment) * template_size)
    )
    bands, rows = choose_lsh_params(
        template_sets.agg(min_similarity).first()[0] or 1.0, recall
    )

    texts = docs.select(
        F.struct(F.col(id_col).alias("id")).alias("doc"), F.col(text_col).alias("text")
    )
    windows = stored(
        _build_windows(
            _explode_shingles(texts, shingle_words), template_sets, containment
        )
    )
    window_keys = ["doc", "stride", "window"]
    collisions = broadcast_or_salt(
        windows.select(
            *window_keys, F.explode(_band_keys("present", bands, rows)).alias("band")
        ),
        template_sets.select(
            "template_id", F.explode(_band_keys("wanted", bands, rows)).alias("band")
        ),
        ["band"],
        by=window_keys,
    )
    candidates = (
        collisions.select(*window_keys, "template_id")
        .distinct()
        .join(windows, window_keys)
    )
    verified = _verify_candidates(
        candidates.join(template_sets.drop("stride"), "template_id"), containment
    )
    doc_matches = (
        texts.select("doc")
        .distinct()
        .join(_matches_by_document(verified, template_sets), "doc", "left")
    )
    matches = F.coalesce("matches", F.array())
    return doc_matches.select(
        F.col("doc.id").alias(id_col),
        F.get(matches, 0)["license"].alias("license"),
        F.sort_array(F.array_distinct(matches["license"])).alias("licenses"),
        matches.alias("matches"),
    )


def choose_lsh_params(similarity: float, recall: float) -> tuple[int, int]:
    """Return the number of bands and rows per band needed to reach `recall` at the given Jaccard similarity.

    More rows per band reduce false positives, so this uses as many as the hash budget allows, and at least one.
    """

    def get_required_bands(rows: int) -> int:
        return (
            math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows)))
            if similarity < 1
            else 1
        )

    rows = max(
        rows
        for rows in range(1, 9)
        if rows == 1 or rows * get_required_bands(rows) <= _HASHES_PER_WINDOW
    )
    return get_required_bands(rows), rows


def _explode_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Explode each `text` into one row per `position` and `shingle`."""
    words_df = texts.withColumn(
        "words", F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    last_start = F.array_size("words") - shingle_words
    positions_df = words_df.withColumn(
        "position", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    return positions_df.withColumn(
        "shingle", shingle_at("words", "position", shingle_words)
    ).drop("words")


def _build_template_sets(templates: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each template's shingle set (`wanted`) and window `stride`.

    Strides are rounded up to a power of two so that many templates share the same windows.
    """
    distinct_templates = templates.select("license", "text").dropna().distinct()
    with_ids = distinct_templates.withColumn(
        "template_id", F.xxhash64("license", "text")
    )
    stride = F.pow(2, F.ceil(F.log2(F.count("*") * _WINDOW_STRETCH_FACTOR))).cast("int")
    by_template = _explode_shingles(with_ids, shingle_words).groupBy("template_id")
    return with_ids.join(
        by_template.agg(
            F.collect_set("shingle").alias("wanted"), stride.alias("stride")
        ),
        "template_id",
    )


def _build_windows(
    shingles: DataFrame, known: DataFrame, containment: float
) -> DataFrame:
    """Aggregate the template shingles `present` in each window, dropping windows with too few to match at their stride.

    Each window is two strides long, so any passage of up to one stride fits entirely within a window.
    """
    template_shingles = known.select(
        "stride", F.size("wanted").alias("size"), F.explode("wanted").alias("shingle")
    )
    vocabulary = stored(
        template_shingles.groupBy("shingle", "stride").agg(F.min("size").alias("size"))
    )
    hits = broadcast_or_salt(
        shingles.drop("text"), vocabulary, ["shingle"], by=["doc", "position"]
    )
    window_index = F.floor(F.col("position") / F.col("stride"))
    return (
        hits.withColumn("window", F.explode(F.array(window_index - 1, window_index)))
        .groupBy("doc", "stride", "window")
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "shingle"))).alias("hits"),
            F.min("size").alias("size"),
        )
        .withColumn("present", F.array_distinct("hits.shingle"))
        .filter(F.size("present") / F.col("size") >= containment)
        .drop("size")
    )


def _band_keys(shingles_col: str, bands: int, rows: int) -> Column:
    def hash_band(band: Column) -> Column:
        def min_hash(row: int) -> Column:
            return F.array_min(
                F.transform(
                    shingles_col, lambda shingle: F.xxhash64(band * rows + row, shingle)
                )
            )

        return F.xxhash64("stride", band, *map(min_hash, range(rows)))

    return F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), hash_band)


def _verify_candidates(candidates: DataFrame, containment: float) -> DataFrame:
    """Return the highest-containment match per document and template if it meets the threshold, earliest on ties."""
    intersection = F.array_intersect("present", "wanted")
    first_hit = F.get(
        "hits.position",
        (F.array_position("hits.shingle", F.get(intersection, 0)) - 1).cast("int"),
    )
    score = F.struct(
        (F.size(intersection) / F.size("wanted")).alias("containment"),
        (-first_hit).alias("earliness"),
    )
    best_matches = candidates.groupBy("doc", "template_id").agg(
        F.max(score).alias("best")
    )
    return best_matches.select("doc", "template_id", "best.*").filter(
        F.col("containment") >= containment
    )


def _matches_by_document(verified: DataFrame, known: DataFrame) -> DataFrame:
    enriched_df = verified.join(
        known.select("template_id", "license", "text", F.size("wanted").alias("size")),
        "template_id",
    )
    first_word = (-F.col("earliness")).alias("first_word")
    match = F.struct(
        "license", F.col("text").alias("template"), "containment", first_word
    )
    ranked_matches = F.sort_array(
        F.collect_list(
            F.struct(-F.col("containment"), -F.col("size"), match.alias("match"))
        )
    )
    return enriched_df.groupBy("doc").agg(ranked_matches["match"].alias("matches"))
