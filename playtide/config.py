"""Configuration shared by all jobs."""

import os
import tomllib
from dataclasses import dataclass

from pyspark.sql import SparkSession

from playtide.functions.time import LOCAL_ZONE
from playtide.session import scratch_folder
from playtide.sources.database import Database
from playtide.sources.tables import Source, get_warehouse_source, get_time_zone


@dataclass(frozen=True)
class Config:
    """Storage locations and job thresholds.

    Attributes:
        source: directory containing the raw feed and catalog delivery tables.
        warehouse: directory or database containing the star schema.
        output: directory for the daily datasets and serving tables.
        state: directory for cursors, streaming checkpoints and saved counts.
        game_database: database to poll for game events instead of `source`.
        summary_database: database that stores a copy of the KPI summary for SQL clients.
        zone: time zone of the feeds that use local timestamps.
        window_minutes: lookback window of the activity merge.
        top_k: number of games the merge keeps per feed; None (`false` in TOML) keeps all.
        max_age_minutes: age at which a dataset is considered stale.
        fail_at: number of problems at which the health check fails.
        max_files_per_batch: file limit per micro-batch; None (`false` in TOML) reads all pending files.
        state_buckets: bucket count for streaming tables partitioned by key; must not change once they exist.
    """

    source: str
    warehouse: Source
    output: str
    state: str
    game_database: Database | None = None
    summary_database: Database | None = None
    zone: str = LOCAL_ZONE
    window_minutes: int = 5
    top_k: int | None = 100
    max_age_minutes: int = 30
    fail_at: int = 2
    max_files_per_batch: int | None = 1000
    state_buckets: int = 8


def load_config(path: str) -> Config:
    """Load a TOML config. Each section defines a `Database`, with `$NAME` env vars expanded in its properties."""
    with open(path, "rb") as file:
        settings = tomllib.load(file)
    return Config(**{name: _parse_setting(value) for name, value in settings.items()})


def _parse_setting(value: object) -> object:
    if isinstance(value, dict):
        properties = {
            key: os.path.expandvars(text)
            for key, text in value.get("properties", {}).items()
        }
        return Database(**value | {"properties": properties})
    return None if value is False else value


def scratch_config(spark: SparkSession, data_dir: str, **settings) -> Config:
    """Build a config for ad hoc runs that reads all tables from `data_dir` and writes to a new scratch directory."""
    temp_dir = scratch_folder(spark)
    settings = {"zone": get_time_zone(data_dir)} | settings
    return Config(
        data_dir,
        get_warehouse_source(data_dir),
        f"{temp_dir}/output",
        f"{temp_dir}/state",
        **settings,
    )
