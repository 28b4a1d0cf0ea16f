"""Tests for the KPI job and star schema loading."""

from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from playtide.config import Config
from playtide.kpi.breakdowns import backfill_history
from playtide.kpi.summary import run_kpi_batch, read_summary_table
from playtide.plans.catalog import read_catalog
from playtide.schemas import (
    DELIVERY_METADATA,
    DELIVERY_ROWS,
    FACTS,
    GAMES,
    GENRES,
    TABLES,
)
from playtide.sinks.tables import Table
from playtide.sources.tables import read_table
from playtide.warehouse import delivery, onboarding, star
from playtide.warehouse.merge import merge_delivery
from tests.comparing import data_file_mtimes, rows
from tests.failures import dying_at
from tests.tables import utc_ts, append_rows, fact, seed_warehouse

TODAY = date(2026, 9, 10)
EXPECTED_KPIS = [
    ("decada", "2000s", 1, Decimal("10.00"), Decimal("90.00"), 7, TODAY),
    ("decada", "2010s", 3, Decimal("0.01"), Decimal("72.50"), 68, TODAY),
    ("decada", "2020s", 1, Decimal("59.99"), None, 2, TODAY),
    ("genero", "Action", 2, Decimal("0.01"), Decimal("72.50"), 101, TODAY),
    ("genero", "RPG", 2, Decimal("59.99"), None, 3, TODAY),
]


def test_kpi_job_is_idempotent_and_preserves_other_dates(spark, config):
    seed_warehouse(config.warehouse)
    for _ in range(2):
        assert run_kpi_batch(spark, config, TODAY) == ({"genero": 2, "decada": 3}, {})
    table = read_summary_table(spark, config.output)
    assert rows(table.read()) == EXPECTED_KPIS
    run_kpi_batch(spark, config, date(2026, 9, 11))
    assert table.read().count() == 10 and rows(table.read([TODAY])) == EXPECTED_KPIS


@pytest.mark.parametrize(
    ("name", "share", "violation"),
    [(None, 1, "null_key"), ("x" * 151, 1, "too_long"), ("Odd", 1000, "overflow")],
)
def test_rejected_dimension_keeps_existing_rows_while_other_dimension_loads(
    spark, config, name, share, violation
):
    seed_warehouse(config.warehouse)
    run_kpi_batch(spark, config, TODAY)
    append_rows(config.warehouse, GENRES, [(7, name)])
    append_rows(
        config.warehouse,
        FACTS,
        [fact(6, 1, 7, fecha_key=2012, pct_pos_total=share), fact(7, 1, 1, "50.00")],
    )
    assert run_kpi_batch(spark, config, TODAY).rejected == {"genero": [violation]}
    actual = rows(read_summary_table(spark, config.output).read())
    assert actual[3:] == EXPECTED_KPIS[3:] and actual[1][:3] == ("decada", "2010s", 4)


def test_backfill_overwrites_only_requested_dates(spark, config):
    seed_warehouse(config.warehouse)
    backfill_history(spark, config, date(2026, 9, 1), date(2026, 9, 2))
    append_rows(
        config.warehouse, FACTS, [fact(6, 1), fact(7, 1, load_ts=utc_ts("03 23:59:59"))]
    )
    history_df = (
        backfill_history(spark, config, date(2026, 9, 2), date(2026, 9, 3))
        .read()
        .filter("categoria = 'Action'")
    )
    actual = rows(history_df, F.day("fecha_calculo"), "total_juegos", "total_change")
    assert actual == [(1, 2, None), (2, 3, None), (3, 4, 1)]


def test_star_schema_build_is_idempotent_and_supports_kpi_job(
    spark, awkward_dir, tmp_path
):
    warehouse = str(tmp_path / "warehouse")
    star.build_star_schema(spark, awkward_dir, warehouse, utc_ts("12:00"))
    facts = rows(read_table(spark, warehouse, FACTS))
    star.build_star_schema(spark, awkward_dir, warehouse, utc_ts("12:00"))
    assert rows(read_table(spark, warehouse, FACTS)) == facts
    integrity_df = star.check_star_integrity(
        read_table(spark, warehouse, FACTS), star.read_dimensions(spark, warehouse)
    )
    assert rows(integrity_df, "n_orphan", "n_unused") == [(0, 0)] * 5
    config = Config(awkward_dir, warehouse, f"{tmp_path}/output", f"{tmp_path}/state")
    assert run_kpi_batch(spark, config, TODAY).rows["decada"] == 2


def test_surrogate_key_collision_fails_build(spark, awkward_dir, tmp_path):
    original_conform = star.conform_delivery

    def conform_with_constant_genre_key(*args):
        return original_conform(*args).withColumn("genero_key", F.lit(1).cast("bigint"))

    with patch.object(
        star, "conform_delivery", conform_with_constant_genre_key
    ), pytest.raises(star.IntegrityError, match=GENRES):
        star.build_star_schema(spark, awkward_dir, str(tmp_path))


def test_interrupted_onboarding_recovers_without_missing_facts_or_duplicates(
    spark, config
):
    seed_warehouse(config.warehouse)
    append_rows(
        config.source,
        DELIVERY_ROWS,
        [dict(fila=appid, appid=appid, name="New") for appid in (7, 8, 9, 730)],
    )
    genres = {7: "RPG", 8: "Cards", 9: "Cards"}
    append_rows(
        config.source,
        DELIVERY_METADATA,
        [(n, n, f'{{"genres": ["{genre}"]}}') for n, genre in genres.items()],
    )
    with dying_at(onboarding, "table_path", when=lambda _, table: table == FACTS):
        onboarding.onboard_new_games(spark, config.source, config.warehouse)
    assert (
        onboarding.onboard_new_games(spark, config.source, config.warehouse).count()
        == 0
    )
    catalog = read_catalog(spark, config.warehouse)
    assert [table.count() for table in catalog] == [8, 8, 4]
    assert dict(rows(catalog.current("genero").filter("appid < 730"))) == genres


def test_quarantine_preserves_all_input_columns(spark, config):
    invalid_row = (1, 7, "Name", "soon", "9,99", None, "", "80")
    append_rows(config.source, DELIVERY_ROWS, [invalid_row])
    delivery.quarantine_delivery(spark, config)
    quarantined_df = spark.read.parquet(f"{config.output}/{delivery.QUARANTINE}").drop(
        "source", "documento"
    )
    assert rows(quarantined_df) == [
        (*invalid_row, ["bad_release_date", "bad_price", "unmatched"])
    ]


@pytest.mark.parametrize("interrupted", [False, True])
def test_merge_delivery_upserts_games_and_appends_facts_idempotently(
    spark, frame, config, interrupted
):
    append_rows(
        config.warehouse,
        GAMES,
        [(1, 10, "Same"), (2, 20, "Old key"), (3, 20, "Old name"), (4, 40, "Absent")],
    )
    append_rows(
        config.warehouse,
        FACTS,
        [fact(1, 1, 5, "1.00"), fact(2, 2, 6, "2.00", pct_pos_total=50), fact(3, 8)],
    )
    raw_values = [
        (10, "", "1.0"),
        (20, "Superseded", "9"),
        (20, "New name", "2.50"),
        (30, "New game", "3"),
    ]
    input_rows = [
        dict(fila=n, appid=appid, name=name, price=price)
        for n, (appid, name, price) in enumerate(raw_values)
    ]

    def run_merge() -> dict[str, int]:
        return merge_delivery(
            frame(TABLES[DELIVERY_ROWS], input_rows), config.warehouse, utc_ts("12:00")
        ).counts

    if interrupted:
        with dying_at(Table, "overwrite", after=True):
            run_merge()
        run_merge()
    else:
        assert run_merge() == {"unchanged": 1, "updated": 1, "inserted": 1, "absent": 1}
    expected_games = [
        (1, 10, "Same"),
        (2, 20, "Old key"),
        (3, 20, "New name"),
        (4, 40, "Absent"),
        (9, 30, "New game"),
    ]
    assert rows(read_table(spark, config.warehouse, GAMES)) == expected_games
    columns = ("fact_id", "juego_key", "genero_key", "price", "pct_pos_total")
    facts = rows(read_table(spark, config.warehouse, FACTS), *columns)
    assert len(facts) == 5 and facts[3:] == [
        (4, 3, 6, Decimal("2.50"), 50),
        (5, 9, None, Decimal("3.00"), None),
    ]
    mtimes_before = data_file_mtimes(config.warehouse)
    assert (
        run_merge() == {"unchanged": 3, "absent": 1}
        and data_file_mtimes(config.warehouse) == mtimes_before
    )
