"""Genre KPIs over each game's latest fact, updated incrementally from a stream of facts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtide.operators.frames import union_sources
from playtide.operators.joins import join_dimension
from playtide.plans.catalog import get_latest_facts
from playtide.plans.measures import SUM_COLUMNS, fact_sums, kpi_measures
from playtide.schemas import column_names
from playtide.session import staged
from playtide.sinks.deltas import DeltaTable, latest_by_aggregates, with_bucket
from playtide.sinks.tables import Table, ensure_table
from playtide.streaming.runner import StreamRun

KPI_SCHEMA = (
    "categoria string, total_juegos bigint, precio_promedio decimal(10,2), pct_pos_promedio decimal(12,2), "
    "avg_playtime_promedio int"
)
_FACT_SCHEMA = (
    "juego_key bigint, fact_id bigint, genero_key bigint, price decimal(10,2), pct_pos_total int, "
    "average_playtime_forever int"
)
_TOTALS_SCHEMA = (
    "genero_key bigint, n_facts bigint, sum_price decimal(28,2), n_price bigint, sum_pct_pos_total bigint, "
    "n_pct_pos_total bigint, sum_average_playtime_forever bigint, n_average_playtime_forever bigint"
)


def get_fact_changes(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the `new` and `old` (if any) fact for each new or updated game. Both inputs must have one row per game."""
    new_df = incoming_df.select(
        "juego_key", F.struct(*incoming_df.columns).alias("new")
    )
    old_df = existing_df.select(
        "juego_key", F.struct(*incoming_df.columns).alias("old")
    )
    return new_df.join(old_df, "juego_key", "left").filter(
        F.isnull("old") | (F.col("new.fact_id") > F.col("old.fact_id"))
    )


def apply_fact_changes(totals_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the totals per genre key after adding the new facts and subtracting the facts they replace."""
    added_df = fact_sums(changes_df.select("new.*"), "genero_key")
    replaced_df = fact_sums(
        changes_df.filter(F.isnotnull("old")).select("old.*"), "genero_key"
    )
    retracted_df = replaced_df.withColumns({name: -F.col(name) for name in SUM_COLUMNS})
    sums = [
        F.sum(name).cast(totals_df.schema[name].dataType).alias(name)
        for name in SUM_COLUMNS
    ]
    return (
        union_sources([totals_df, added_df, retracted_df])
        .groupBy("genero_key")
        .agg(*sums)
        .filter(F.col("n_facts") > 0)
    )


def start_current_kpis(
    facts_df: DataFrame,
    load_genres: Callable[[], DataFrame],
    table: Table,
    run: StreamRun,
    num_buckets: int = 8,
) -> StreamingQuery:
    """Update the KPIs in a `KPI_SCHEMA` table after each batch. Facts may arrive out of order.

    The state is each game's latest fact, in `num_buckets` partitions, and one row of totals per genre. A batch looks
    up only its own games, and writes only the facts that are new or supersede a stored one.
    """
    latest_aggs = latest_by_aggregates("fact_id", column_names(_FACT_SCHEMA)[1:])
    state = DeltaTable(
        table.spark,
        f"{run.state}/current_facts",
        f"{_FACT_SCHEMA}, bucket int",
        latest_aggs,
        "bucket",
    )
    totals = ensure_table(table.spark, f"{run.state}/genre_totals", _TOTALS_SCHEMA)

    def upsert_facts(incoming_df: DataFrame, batch_id: str) -> None:
        existing_df = state.read(
            state.partitions_of(incoming_df),
            lambda df: df.join(incoming_df, "juego_key", "semi"),
            batch_id,
        )
        with staged(get_fact_changes(incoming_df, existing_df)) as changes_df:
            state.append(changes_df.select("new.*"), batch_id)
            totals.rewrite(
                apply_fact_changes(totals.read(), changes_df), version=batch_id
            )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if totals.version() != batch_id:
            with staged(
                with_bucket(get_latest_facts(batch_df), "juego_key", num_buckets)
            ) as incoming_df:
                state.begin(batch_id)
                upsert_facts(incoming_df, batch_id)
        genre_totals_df = join_dimension(
            totals.read(),
            load_genres().filter(F.isnotnull("nombre_genero")),
            "genero_key",
        )
        table.overwrite(
            genre_totals_df.groupBy(F.col("nombre_genero").alias("categoria")).agg(
                *kpi_measures()
            )
        )

    return run.for_each_batch(
        facts_df.select(*column_names(_FACT_SCHEMA)), process_batch
    )
