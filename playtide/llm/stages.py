"""Pipeline stages that turn raw documents into training batches. Each takes `(spark, docs, data_dir)`.

Every stage except the last preserves its input columns, including extra ones. All stages accept empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.llm.decontamination import drop_contaminated
from playtide.llm.frames import temp_column_name
from playtide.llm.language import fit_language_model, filter_identified
from playtide.llm.line_dedup import dedup_lines
from playtide.llm.packing import pack_batches
from playtide.llm.simhash import drop_near_duplicates
from playtide.llm.token_counts import count_tokens
from playtide.sources.tables import table_path


def is_held_out() -> Column:
    """Flag the 25% of documents held out from language identification training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop documents with no language above 50% probability.

    Null texts and texts without letters are dropped. A null `lang` only excludes a row from training. With no training
    rows, no language is known and all rows are dropped. Duplicate rows are kept or dropped together.
    """
    return filter_identified(docs, fit_language_model(docs.filter(~is_held_out())))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicate lines, recompute `n_chars`, and drop documents whose lines were all removed.

    Null, empty and blank texts are kept, as are rows with a null id. Duplicate rows get the same result.
    """
    temp_names = {
        name: temp_column_name(name) for name in ("lines_kept", "lines_removed")
    }
    deduped = dedup_lines(docs.withColumnsRenamed(temp_names)).filter(
        "lines_kept > 0 OR lines_removed = 0"
    )
    restored = deduped.drop(*temp_names).withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )
    return restored.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep only the row with the smallest id in each SimHash group. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(
        docs, spark.read.parquet(table_path(data_dir, "benchmark"))
    )


def plan_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Count each document's tokens and pack them all into batches. A text with no tokens gets one row and no batch."""
    return pack_batches(count_tokens(docs))
