"""Export game events with their catalog attributes for bulk loading into a search store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide import storage
from playtide.operators.frames import empty_frame
from playtide.operators.joins import lookup_join, salt_hot_keys
from playtide.plans.catalog import Catalog
from playtide.schemas import GAME_EVENTS
from playtide.sinks.documents import to_documents, write_bulk_files

BULK_EXPORT = "bulk_export"
_EVENT_FIELDS = ("id", "appid", "evento", "cantidad", "pais")
_CATALOG_FIELDS = ("nombre_juego", "genero", "price")


def export_events(game_events: DataFrame, catalog: Catalog, root: str) -> None:
    """Enrich game events with catalog attributes and overwrite the bulk export under `root`.

    Files are split by `catalogued` so that unmatched events can be reloaded once their game is in the catalog.
    """
    attributes = catalog.current(*_CATALOG_FIELDS).withColumn("catalogued", F.lit(True))
    salt = salt_hot_keys(game_events, ["appid"], by=["id"])
    enriched = lookup_join(game_events, attributes, ["appid"], salt=salt).fillna(
        False, ["catalogued"]
    )
    documents = to_documents(enriched, GAME_EVENTS, *_EVENT_FIELDS, *_CATALOG_FIELDS)
    write_bulk_files(documents, f"{root}/{BULK_EXPORT}", "id", split_by=["catalogued"])


def read_exported_documents(spark: SparkSession, root: str) -> DataFrame:
    """Read the exported documents, each with its event `id` and JSON field count."""
    path = f"{root}/{BULK_EXPORT}"
    schema = "document string, indice string, catalogued boolean"
    partitions = storage.partition_values(spark, path, "indice")
    lines = (
        spark.read.schema(schema).text(path)
        if partitions
        else empty_frame(spark, schema)
    )
    return lines.filter(F.col("document").startswith('{"id":')).select(
        F.regexp_extract("document", r"-?\d+", 0).cast("bigint").alias("id"),
        "indice",
        "catalogued",
        F.size(F.json_object_keys("document")).alias("n_fields"),
        "document",
    )
