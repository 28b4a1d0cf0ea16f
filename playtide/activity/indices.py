"""Export stored datasets as bulk-load files for a search store's daily indices."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide import storage
from playtide.functions.text import to_json_document
from playtide.ingest.tap import producer_fields
from playtide.operators.frames import empty_frame
from playtide.plans.feeds import ROUTED_FEEDS
from playtide.schemas import (
    DATASETS,
    ENRICHED_ACTIVITY,
    FEED_NAMES,
    SENSOR_INDEX,
    SENSOR_READINGS,
    column_names,
)
from playtide.sinks.documents import text_file_options, to_documents
from playtide.sources.daily import read_daily

log = logging.getLogger(__name__)

INDEXED_DATASETS = (*FEED_NAMES, ENRICHED_ACTIVITY)


def to_index_documents(events: DataFrame, dataset: str) -> DataFrame:
    """Return each event's `indice` and `document`. NaN and infinity are invalid JSON and are omitted like nulls."""
    if dataset in ROUTED_FEEDS:
        fields = [*producer_fields(dataset), "type", "fuente"]
    else:
        fields = [
            name
            for name in column_names(DATASETS[dataset])
            if name not in ("event_ts", "feeds_down")
        ]
    finite_cols = {
        c: F.when(F.abs(c) < float("inf"), F.col(c))
        for c, dtype in events.dtypes
        if dtype == "double"
    }
    prefix = SENSOR_INDEX if dataset == SENSOR_READINGS else dataset
    return to_documents(events.withColumns(finite_cols), prefix, *fields).select(
        "indice", "document"
    )


def export_indices(
    spark: SparkSession,
    root: str,
    target: str,
    datasets: Sequence[str] = INDEXED_DATASETS,
    compression: str = "none",
) -> dict[str, int]:
    """Write text files partitioned by index under `target` and return the document count per index.

    Each document is preceded by a bulk action line naming its index. Only the exported indices are overwritten; an
    empty dataset writes nothing. `compression` is `none` or `gzip`, which produces much smaller files.
    """

    def export_dataset(dataset: str) -> dict[str, int]:
        documents = to_index_documents(read_daily(spark, root, dataset), dataset)
        counts = dict(documents.groupBy("indice").count().collect())
        if counts:
            action = to_json_document(
                F.struct(F.col("indice").alias("_index")).alias("index")
            )
            lines = documents.select(
                "indice", F.concat(action, F.lit("\n"), "document").alias("value")
            )
            writer = lines.write.partitionBy("indice").options(
                **text_file_options(compression)
            )
            writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").text(
                target
            )
        return counts

    # Export sequentially: concurrent writers to the same path would share its temporary directory.
    doc_counts = {
        index: count
        for dataset in datasets
        for index, count in sorted(export_dataset(dataset).items())
    }
    log.info("documents per index: %s", doc_counts)
    return doc_counts


def read_exported_indices(spark: SparkSession, target: str) -> DataFrame:
    """Read the exported documents, each with its index, appid, event timestamp and sorted field names."""
    schema = "document string, indice string"
    partitions = storage.partition_values(spark, target, "indice")
    lines = (
        spark.read.schema(schema).text(target)
        if partitions
        else empty_frame(spark, schema)
    )
    parsed = F.from_json("document", "appid bigint, `@timestamp` string")
    return lines.filter(~F.col("document").startswith('{"index":')).select(
        "indice",
        parsed["appid"].alias("appid"),
        parsed["@timestamp"].cast("timestamp").alias("event_ts"),
        F.array_join(F.sort_array(F.json_object_keys("document")), ",").alias("fields"),
        "document",
    )
