"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.llm.decontamination import find_contamination
from playtide.llm.html_extraction import extract_main_text
from playtide.llm.language import fit_language_model, identify_language
from playtide.llm.licenses import scan_licenses
from playtide.llm.line_dedup import dedup_lines
from playtide.llm.quality import fit_quality_model, score_quality
from playtide.llm.simhash import near_duplicate_groups
from playtide.llm.stages import is_held_out, plan_batches
from playtide.llm.token_counts import count_tokens
from playtide.llm.top_k import is_finite, top_k_inner_products
from playtide.sources.tables import table_path

CONTEXT_TOKENS = 2048


def _read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents, removing lines with a Jaccard similarity of at least 0.8 with an earlier line."""
    return dedup_lines(_read(spark, data_dir).select("doc_id", "text"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(_read(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other embeddings by inner product for every 50th embedding, quantized to steps of 1/256."""
    quantized = F.transform(
        "embedding", lambda x: F.when(is_finite(x), F.floor(x.cast("double") * 256))
    )
    vectors = _read(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return top_k_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained only on heuristic labels."""
    docs = _read(spark, data_dir)
    return score_quality(docs, fit_quality_model(docs))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        _read(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` documents."""
    docs = _read(spark, data_dir)
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect common license notices in each document."""
    return scan_licenses(_read(spark, data_dir))


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document tokens into batches of up to 65,536 tokens, using up to 16 length buckets."""
    return plan_batches(spark, _read(spark, data_dir), data_dir)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items in each document, allowing edits to up to 20% of an item's words."""
    return find_contamination(
        _read(spark, data_dir), _read(spark, data_dir, "benchmark")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return count_tokens(_read(spark, data_dir), "word_bpe_49k.json").select(
        "doc_id", n_bytes, "n_tokens", over_limit
    )
