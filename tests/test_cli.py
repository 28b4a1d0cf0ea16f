from pathlib import Path

import pytest

from playtide.cli import main
from playtide.config import load_config
from playtide.plans.catalog import read_catalog
from playtide.schemas import GAME_EVENTS, SERVER_LOGS
from playtide.sources.daily import read_daily
from tests.comparing import data_file_mtimes, rows
from tests.tables import append_rows, game_event, log_line, seed_warehouse, write_tables


@pytest.fixture
def run(spark, config, tmp_path):
    config_path = tmp_path / "playtide.toml"
    location_keys = ("source", "warehouse", "output", "state")
    config_path.write_text(
        "".join(f'{name} = "{getattr(config, name)}"\n' for name in location_keys)
    )
    return lambda *command: main(
        ["--config", str(config_path), "--as-of", "2026-09-10T12:00:00Z", *command]
    )


def test_daily_pipeline_commands_write_expected_outputs(spark, config, run, tmp_path):
    seed_warehouse(config.warehouse)
    append_rows(
        config.source,
        GAME_EVENTS,
        [game_event(1, 730, "09 10:00"), game_event(2, 730, "11:59")],
    )
    append_rows(
        config.source, SERVER_LOGS, [log_line(1, "4,730,ONLINE,42,2026-09-10 07:00:00")]
    )
    expected_outputs = {
        "ingest --tap": GAME_EVENTS,
        "ledger": "ingest_ledger",
        "recover-logs": SERVER_LOGS,
        f"rebuild {GAME_EVENTS}": GAME_EVENTS,
        f"compact {GAME_EVENTS}": GAME_EVENTS,
        "kpis": "kpi_resumen_juegos",
        "backfill-kpis 2026-09-09": "kpi_history",
        "merge": "actividad_enriquecida/day=2026-09-10",
        "backfill-merge 2026-09-09": "actividad_enriquecida/day=2026-09-09",
        "dashboard": "dashboard_series",
        "batch-view": "activity_batch_view",
        "export": "bulk_export",
        f"export-indices {config.output}/indices": "indices/indice=actividad_enriquecida-2026.09.10",
        f"backup {config.output}/vault": "vault",
        "catalog": "game_catalog",
        "stream windows": "windowed_activity",
        f"query kpi_by_genre --to {config.output}/result": "result",
    }
    for command, output in expected_outputs.items():
        assert run(*command.split()) == 0 and data_file_mtimes(
            Path(config.output) / output
        ), command
    assert read_daily(spark, config.output, GAME_EVENTS).count() == 2
    assert run("check") == 1 and data_file_mtimes(
        Path(config.output) / "quality_reports"
    )


def test_loads_initial_and_incremental_deliveries_into_warehouse(
    spark, config, run, tmp_path
):
    csv = tmp_path / "games.csv"
    metadata = tmp_path / "games.json"
    warehouse = str(tmp_path / "star")
    metadata.write_text(
        '{"appid": 7, "genres": ["Rol"]}\n{"appid": 8, "genres": ["Cartas"]}'
    )
    for command, lines in (
        ("build-star", "7,Uno,1.00"),
        ("merge-delivery", "7,Uno,2.00\n8,Dos,gratis"),
    ):
        csv.write_text(f"appid,name,price\n{lines}\n")
        assert [
            run("stage-delivery", str(csv), str(metadata)),
            run("audit-delivery"),
            run(command, warehouse),
        ] == [0] * 3
    catalog_df = read_catalog(spark, warehouse).current(
        "nombre_juego", "genero", "price"
    )
    assert rows(catalog_df) == [(7, "Uno", "Rol", 2), (8, "Dos", "Cartas", None)]
    assert rows(read_catalog(spark, warehouse).games, "appid") == [(7,), (8,)]
    assert rows(
        spark.read.parquet(f"{config.output}/catalogo_quarantine"), "appid"
    ) == [(8,)]


def test_query_respects_as_of_warehouse_and_timezone_settings(spark, config, tmp_path):
    warehouse = write_tables(tmp_path / "elsewhere", {})
    path = tmp_path / "playtide.toml"
    seed_warehouse(warehouse)
    local_times = ["2027-03-01 20:54:59", "2027-03-01 20:58:00"]
    events = [
        game_event(id, 730, "11:59", fecha_evento=local_time)
        for id, local_time in enumerate(local_times)
    ]
    append_rows(config.source, GAME_EVENTS, events)
    settings = {
        "source": config.source,
        "warehouse": warehouse,
        "output": "-",
        "state": "-",
        "zone": "Asia/Tokyo",
    }
    path.write_text(
        "".join(f'{name} = "{value}"\n' for name, value in settings.items())
    )
    main(
        [
            "--config",
            str(path),
            "--as-of",
            "2027-03-01T12:00Z",
            "query",
            "activity_documents",
            "--to",
            config.output,
        ]
    )
    assert rows(
        spark.read.parquet(config.output), "eventos_mysql_ultimos_min", "genero"
    ) == [(1, "Action")]


def test_reads_database_credentials_from_environment(tmp_path, monkeypatch):
    # The URL and credentials are dummy test values.
    monkeypatch.setenv("WAREHOUSE_PASSWORD", "made-up")
    path = tmp_path / "playtide.toml"
    path.write_text("""
        source = "in"
        output = "out"
        state = "state"
        top_k = false
        [warehouse]
        url = "jdbc:postgresql://db.example/store"
        properties = { user = "reader", password = "$WAREHOUSE_PASSWORD" }
        """)
    config = load_config(str(path))
    assert config.warehouse.properties == {"user": "reader", "password": "made-up"}
    assert "made-up" not in repr(config) and config.top_k is None
