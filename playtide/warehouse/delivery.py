"""Read and validate a catalog delivery, which consists of untyped CSV rows and JSON metadata.

In both files, the record with the highest `fila` (row number) supersedes the others for its appid.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.config import Config
from playtide.functions.numbers import plain_number
from playtide.functions.text import parse_json_object
from playtide.functions.time import parse_date
from playtide.operators.frames import union_with_label
from playtide.operators.ranking import deduplicate_by_key
from playtide.schemas import DELIVERY_METADATA, DELIVERY_ROWS
from playtide.sinks.tables import replace_table
from playtide.sources.files import read_delivery_metadata, read_delivery_rows
from playtide.sources.tables import read_tables, table_path

QUARANTINE = "catalogo_quarantine"

# Numeric columns and their data types in the fact table.
MEASURE_TYPES = {
    "price": "decimal(10,2)",
    "pct_pos_total": "int",
    "average_playtime_forever": "int",
    "metacritic_score": "int",
}

_METADATA_FIELDS = (
    "genres array<string>",
    "developers array<string>",
    "publishers array<string>",
    "tags array<struct<name string>>",
)


def stage_delivery(
    spark: SparkSession, csv_path: str, metadata_path: str, target_dir: str
) -> None:
    """Load a delivery's files into two staging tables in `target_dir`, overwriting the previous delivery."""
    replace_table(
        read_delivery_rows(spark, csv_path), table_path(target_dir, DELIVERY_ROWS)
    )
    replace_table(
        read_delivery_metadata(spark, metadata_path),
        table_path(target_dir, DELIVERY_METADATA),
    )


def typed_columns() -> dict[str, Column]:
    """Return expressions that parse the date and numeric columns. Unparseable values become null."""
    numeric_columns = {
        name: plain_number(name, data_type) for name, data_type in MEASURE_TYPES.items()
    }
    return {"release_date": parse_date("release_date"), **numeric_columns}


def get_latest_rows(rows: DataFrame) -> DataFrame:
    """Return the latest CSV row for each appid, with date and numeric columns parsed."""
    return deduplicate_by_key(
        rows.filter(F.isnotnull("appid")).withColumns(typed_columns()),
        ["appid"],
        "fila",
    )


def get_latest_metadata(metadata: DataFrame) -> DataFrame:
    """Extract the primary genre, developer and publisher, and the distinct tags, from each appid's latest document.

    Invalid documents yield nulls. Documents are parsed before deduplication to avoid shuffling their long
    descriptions.
    """
    parsed = parse_json_object("documento", *_METADATA_FIELDS).alias("parsed")
    # One malformed element makes the whole parsed array null, so fall back to parsing each tag individually.
    raw_tags = F.when(
        F.isnotnull("parsed"), F.from_json("documento", "tags array<string>")["tags"]
    )
    tag_names = F.coalesce(
        "parsed.tags.name",
        F.transform(raw_tags, lambda tag: F.from_json(tag, "name string")["name"]),
    )
    documents = metadata.filter(F.isnotnull("appid")).select("*", parsed)
    extracted = documents.select(
        "appid",
        "fila",
        F.get("parsed.genres", 0).alias("genero"),
        F.get("parsed.developers", 0).alias("desarrollador"),
        F.get("parsed.publishers", 0).alias("publisher"),
        F.array_distinct(F.array_compact(tag_names)).alias("tags"),
    )
    return deduplicate_by_key(extracted, ["appid"], "fila").drop("fila")


def audit_delivery(rows: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the full records from both files that fail validation, with their `problems` and `source`."""
    parse_errors = [
        F.when((F.col(name) != "") & value.isNull(), f"bad_{name}")
        for name, value in typed_columns().items()
    ]
    missing_name = F.when(F.isnull("name") | (F.col("name") == ""), "no_name")
    invalid_json = F.when(parse_json_object("documento").isNull(), "invalid_json")
    records = union_with_label(
        {
            DELIVERY_ROWS: rows.withColumn(
                "problems", F.array(missing_name, *parse_errors)
            ),
            DELIVERY_METADATA: metadata.withColumn("problems", F.array(invalid_json)),
        },
        label="source",
    )
    problems = (
        F.when(F.isnull("appid"), F.lit(["no_appid"]))
        .when(F.isnull("matched"), F.lit(["superseded"]))
        .otherwise(
            F.array_compact(
                F.array_append("problems", F.when(~F.col("matched"), "unmatched"))
            )
        )
    )
    # The join key (source, fila) is unique, so there is no skew even if one appid dominates the delivery.
    audited = records.join(
        _get_latest_positions(records), ["source", "fila"], "left"
    ).withColumn("problems", problems)
    return audited.filter(F.array_size("problems") > 0).drop("matched")


def _get_latest_positions(records: DataFrame) -> DataFrame:
    """Return `source` and `fila` for each appid's latest records, with `matched` true if it is in both files."""
    sources = [DELIVERY_ROWS, DELIVERY_METADATA]
    by_appid = records.filter(F.isnotnull("appid")).groupBy("appid")
    return (
        by_appid.agg(
            *[
                F.max(F.when(F.col("source") == source, F.col("fila"))).alias(source)
                for source in sources
            ]
        )
        .withColumn(
            "matched", F.isnotnull(DELIVERY_ROWS) & F.isnotnull(DELIVERY_METADATA)
        )
        .unpivot("matched", sources, "source", "fila")
    )


def quarantine_delivery(spark: SparkSession, config: Config) -> DataFrame:
    """Write records that fail validation to the quarantine table and return one row per problem."""
    audited = audit_delivery(
        *read_tables(spark, config.source, DELIVERY_ROWS, DELIVERY_METADATA)
    )
    quarantined = replace_table(audited, f"{config.output}/{QUARANTINE}")
    return quarantined.select(
        "source", "fila", F.explode("problems").alias("problem"), "appid"
    )
