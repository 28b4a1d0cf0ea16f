"""Tests for JDBC reads and writes."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from playtide.ingest.polling import poll_game_events
from playtide.kpi.summary import run_kpi_batch, read_summary_table
from playtide.schemas import DATES, FACTS, GAME_EVENTS, GENRES, KPI_SUMMARY, TABLES
from playtide.sinks.constraints import ConstraintError, Constraints
from playtide.sinks.database import upsert_into_database
from playtide.sources.daily import read_daily
from playtide.sources.database import Database
from playtide.sources.tables import read_incremental, read_table
from tests.comparing import assert_same_rows, final_plan, rows
from tests.tables import utc_ts, append_rows, fact, seed_warehouse


@pytest.fixture(scope="module")
def database(spark, awkward_dir, tmp_path_factory) -> Database:
    """Load two tables into an embedded Derby database in the Spark JVM. The credentials are dummy test values."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )
    derby_db = Database(
        "jdbc:derby:memory:tests;create=true",
        {"user": "dw", "password": "made-up"},
        "dw",
        4,
    )
    for name in (FACTS, GAME_EVENTS):
        read_table(spark, awkward_dir, name).write.jdbc(
            derby_db.url, name, properties=dict(derby_db.properties)
        )
    return derby_db


def test_jdbc_read_is_partitioned(spark, database, awkward_dir):
    facts_df = read_table(spark, database, FACTS)
    assert facts_df.select(F.spark_partition_id()).distinct().count() == 4
    assert_same_rows(facts_df, read_table(spark, awkward_dir, FACTS))
    assert "made-up" not in repr(database)


def test_incremental_read_pushes_down_cursor_predicate(
    spark, database, frame, awkward_tables
):
    increment = read_incremental(spark, database, GAME_EVENTS, "id", last=1700)
    new_rows = [row for row in awkward_tables[GAME_EVENTS] if row[0] > 1700]
    assert_same_rows(increment.rows, frame(TABLES[GAME_EVENTS], new_rows))
    assert increment.cursor == new_rows[-1][
        0
    ] and "*GreaterThanOrEqual(id,1701)" in final_plan(increment.rows)
    assert increment.rows.select(F.spark_partition_id()).distinct().count() == 4
    empty_increment = read_incremental(
        spark, database, GAME_EVENTS, "id", last=increment.cursor
    )
    assert (
        empty_increment.cursor == increment.cursor and empty_increment.rows.count() == 0
    )


def test_polls_game_events_from_database(spark, config, database, awkward_tables):
    config = replace(config, game_database=database)
    assert [poll_game_events(spark, config) for _ in range(2)] == [True, False]
    assert read_daily(spark, config.output, GAME_EVENTS).count() == len(
        awkward_tables[GAME_EVENTS]
    )


def test_jobs_do_not_require_unused_columns(spark, config, database):
    minimal_db = replace(database, url="jdbc:derby:memory:lean;create=true")
    seed_warehouse(config.warehouse)
    append_rows(config.source, GAME_EVENTS, [{"id": 1}])
    unused_cols = (
        "arrival_ts",
        "load_ts",
        "num_reviews_total",
        "desarrollador_key",
        "publisher_key",
        "fecha",
        "anio",
    )
    for name in (GAME_EVENTS, FACTS, GENRES, DATES):
        df = read_table(spark, config.source, name).drop(*unused_cols)
        df.write.jdbc(minimal_db.url, name, properties=dict(minimal_db.properties))
    config = replace(config, warehouse=minimal_db, game_database=minimal_db)
    assert run_kpi_batch(spark, config, date(2026, 9, 10)).rows == {
        "genero": 2,
        "decada": 3,
    }
    poll_game_events(spark, config, as_of=utc_ts("11:00"))
    assert rows(read_daily(spark, config.output, GAME_EVENTS), "id", "arrival_ts") == [
        (1, utc_ts("11:00"))
    ]


@pytest.fixture
def table_in(spark, database):
    return lambda name: spark.read.jdbc(
        database.url, name, properties=dict(database.properties)
    )


def test_kpi_summary_is_mirrored_to_database(spark, config, database, table_in):
    config = replace(config, summary_database=database)
    seed_warehouse(config.warehouse)
    for day, fact_id in ((9, 6), (10, 7), (10, 8)):
        append_rows(config.warehouse, FACTS, [fact(fact_id, 1)])
        run_kpi_batch(spark, config, date(2026, 9, day))
    assert_same_rows(
        table_in(KPI_SUMMARY), read_summary_table(spark, config.output).read()
    )


def test_failed_upsert_leaves_database_unchanged(frame, database, table_in):
    def upsert(*updates: tuple, schema: str = "key int, n int") -> None:
        upsert_into_database(
            frame(schema, updates), database, "counts", Constraints(key=["key"])
        )

    upsert((1, 1), (2, 2))
    upsert((2, None), (3, 3))
    with pytest.raises(ConstraintError):
        upsert((1, 5), (1, 6))
    with pytest.raises(Exception, match="outside the range"):
        upsert((1, 5), (2, 2**40), schema="key int, n bigint")
    assert rows(table_in("counts")) == [(1, 1), (2, None), (3, 3)]
    assert (
        table_in("sys.systables")
        .filter(F.col("tablename").startswith("STAGING"))
        .count()
        == 0
    )
