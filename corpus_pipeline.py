"""From raw documents to training batches: each stage is stored as Parquet and read again by the next."""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from playtide.llm import stages
from playtide.session import build_session, scratch_folder
from playtide.sources.tables import table_path

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("line_dedup", stages.remove_repeated_lines),
    ("simhash_near_dedup", stages.remove_near_duplicates),
    ("benchmark_decontamination", stages.remove_benchmark_leaks),
    ("packing", stages.plan_batches),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the training batch plan.

    Each stage writes to its own subdirectory of `output`, a new directory that defaults to the shared scratch folder.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    output = output or scratch_folder(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for each stage's result")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables, args.output)
