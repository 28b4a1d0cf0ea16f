"""Command-line interface with one subcommand per job, for use with cron or any other scheduler."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from playtide.activity.export import export_events
from playtide.activity.indices import INDEXED_DATASETS, export_indices
from playtide.activity.merge import run_activity_merge
from playtide.activity.replay import backfill_runs
from playtide.activity.serving import update_batch_view, ensure_batch_view
from playtide.config import Config, load_config
from playtide.cycle.job import run_cycle
from playtide.dashboard.panels import refresh_dashboard
from playtide.definitions import ready_made_queries
from playtide.functions.time import MINUTE, Schedule, midnight, run_clock
from playtide.ingest import backup, ledger, polling, repair, streams
from playtide.ingest.compaction import Compaction
from playtide.kpi.breakdowns import backfill_history
from playtide.kpi.summary import BREAKDOWNS, DAILY_BREAKDOWNS, run_kpi_batch
from playtide.period import period_ending_at
from playtide.plans.catalog import read_catalog
from playtide.plans.feeds import PLAYER_FEEDS
from playtide.quality.health import check_health
from playtide.schemas import (
    DATASETS,
    DELIVERY_ROWS,
    FEED_NAMES,
    GAME_EVENTS,
    LOG_QUARANTINE,
)
from playtide.session import build_session
from playtide.sources.daily import read_daily
from playtide.sources.tables import InputPath, read_table
from playtide.streaming.launch import STREAMS, build_publisher, start_stream
from playtide.streaming.runner import await_queries
from playtide.warehouse.delivery import quarantine_delivery, stage_delivery
from playtide.warehouse.lookups import refresh_game_catalog
from playtide.warehouse.merge import merge_delivery
from playtide.warehouse.onboarding import onboard_new_games
from playtide.warehouse.star import build_star_schema


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="playtide", description=__doc__)
    parser.add_argument(
        "--config", required=True, help="TOML file of locations and thresholds"
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the run's time (default: now); reuse it to retry",
    )
    parser.add_argument(
        "--every",
        type=_parse_seconds,
        help="keep a stream running, with a batch every so many seconds",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_cmd(name: str, summary: str) -> ArgumentParser:
        return subparsers.add_parser(name, help=summary, description=summary)

    ingest = add_cmd("ingest", "stream the feed tables into daily datasets")
    ingest.add_argument("--feeds", nargs="+", choices=FEED_NAMES, default=FEED_NAMES)
    ingest.add_argument(
        "--tap",
        action="store_true",
        help="also echo every event for monitoring, and note the input",
    )
    add_cmd("ledger", "account for every input row of an ingest that ran with --tap")
    add_cmd("ingest-logs", "follow a folder of rotated CSV logs").add_argument("path")
    add_cmd(
        "ingest-documents", "follow a folder of forum documents in JSON lines"
    ).add_argument("path")
    add_cmd("poll-games", "take the game events above the saved id")
    add_cmd("sweep-games", "take the game events that polls have missed")
    add_cmd(
        "poll-export", "take a document store's exported documents above the saved id"
    ).add_argument("path")
    kpis = add_cmd(
        "kpis", "load the day's KPI summary; fails if a dimension is rejected"
    )
    kpis.add_argument("--by", nargs="+", choices=BREAKDOWNS, default=DAILY_BREAKDOWNS)
    add_cmd("merge", "merge recent activity with the catalog")
    add_cmd(
        "check",
        "check the datasets' health; fails at the configured number of problems",
    )
    add_cmd("cycle", "ingest what has arrived, then run kpis, merge and check")
    dashboard = add_cmd("dashboard", "refresh the dashboard's series")
    dashboard.add_argument(
        "--since", type=date.fromisoformat, help="leave earlier days as they are"
    )
    add_cmd("batch-view", "advance the daily counts per game to the last midnight")
    add_cmd("export", "write the game events as bulk files for a search store")
    export = add_cmd(
        "export-indices",
        "write stored datasets as bulk files, one folder per daily index",
    )
    export.add_argument("path")
    export.add_argument(
        "--datasets", nargs="+", choices=INDEXED_DATASETS, default=INDEXED_DATASETS
    )
    export.add_argument("--compression", choices=("gzip", "none"), default="gzip")
    add_cmd("catalog", "refresh the lookup table of games")
    stage = add_cmd(
        "stage-delivery",
        "read a catalog delivery's CSV and JSON files into the source folder",
    )
    stage.add_argument("csv")
    stage.add_argument("json")
    add_cmd("audit-delivery", "quarantine the catalog delivery's rows with problems")
    add_cmd("build-star", "build a star schema from the catalog delivery").add_argument(
        "path"
    )
    add_cmd(
        "onboard", "add the catalog delivery's new games to a warehouse folder"
    ).add_argument("path")
    add_cmd(
        "merge-delivery", "do that, and also update the folder's known games"
    ).add_argument("path")
    add_cmd("backfill-kpis", "rebuild the genre KPIs since a date").add_argument(
        "since", type=date.fromisoformat
    )
    add_cmd("backfill-merge", "add the missing merge runs since a date").add_argument(
        "since", type=date.fromisoformat
    )
    add_cmd("recover-logs", "store the quarantined log lines of the old layout")
    add_cmd("rebuild", "rewrite the days that differ from the raw feed").add_argument(
        "dataset", choices=FEED_NAMES
    )
    add_cmd("compact", "merge the small files of closed days").add_argument(
        "dataset", choices=DATASETS
    )
    add_cmd(
        "backup", "copy the changed days and the ingest positions to a folder"
    ).add_argument("path")
    add_cmd(
        "restore", "fill an empty store from the latest backup in a folder"
    ).add_argument("path")
    add_cmd("stream", "run a streaming job").add_argument("name", choices=STREAMS)
    add_cmd(
        "flush",
        "publish the open windows of the stream `published`, once its input has ended for good",
    )
    queries = ready_made_queries()
    query = add_cmd(
        "query",
        "run a ready-made query for the days up to --as-of; `query --help` lists them",
    )
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:32}{query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in queries.items()
    )
    query.add_argument("name", choices=queries, metavar="NAME")
    query.add_argument(
        "--to",
        help="a new folder for the result as Parquet (default: show the first rows)",
    )
    return parser


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def run(spark: SparkSession, config: Config, args: Namespace) -> bool:
    """Run one command and return whether it succeeded."""
    clock = run_clock(args.as_of)
    match args.command:
        case "ingest":
            streams.run_ingest(spark, config, args.feeds, args.every, args.tap)
        case "ledger":
            ledger.write_ledger(spark, config.output)
        case "ingest-logs":
            streams.ingest_log_files(spark, args.path, config, args.every)
        case "ingest-documents":
            streams.ingest_document_files(spark, args.path, config, args.every)
        case "poll-games":
            polling.poll_game_events(spark, config, as_of=clock.as_of)
        case "sweep-games":
            polling.backfill_game_events(spark, config, as_of=clock.as_of)
        case "poll-export":
            polling.poll_forum_export(spark, config, args.path)
        case "kpis":
            return not run_kpi_batch(spark, config, clock.today, args.by).rejected
        case "merge":
            run_activity_merge(spark, config, clock.as_of)
        case "check":
            return not check_health(spark, config, clock.as_of).failed
        case "cycle":
            return not run_cycle(spark, config, clock.as_of).failed
        case "dashboard":
            refresh_dashboard(spark, config, args.since)
        case "batch-view":
            events = {
                name: read_daily(spark, config.output, name) for name in PLAYER_FEEDS
            }
            update_batch_view(
                ensure_batch_view(spark, config.output), events, midnight(clock.today)
            )
        case "export":
            game_events = read_daily(spark, config.output, GAME_EVENTS)
            export_events(
                game_events, read_catalog(spark, config.warehouse), config.output
            )
        case "export-indices":
            export_indices(
                spark, config.output, args.path, args.datasets, args.compression
            )
        case "catalog":
            refresh_game_catalog(spark, config)
        case "stage-delivery":
            stage_delivery(spark, args.csv, args.json, config.source)
        case "audit-delivery":
            quarantine_delivery(spark, config)
        case "build-star":
            build_star_schema(spark, config.source, args.path, clock.as_of)
        case "onboard":
            onboard_new_games(spark, config.source, args.path, clock.as_of)
        case "merge-delivery":
            onboard_new_games(spark, config.source, args.path, clock.as_of)
            merge_delivery(
                read_table(spark, config.source, DELIVERY_ROWS), args.path, clock.as_of
            )
        case "backfill-kpis":
            backfill_history(spark, config, args.since, clock.today)
        case "backfill-merge":
            backfill_runs(
                spark,
                config,
                Schedule(
                    midnight(args.since), clock.as_of, config.window_minutes * MINUTE
                ),
            )
        case "recover-logs":
            repair.recover_old_layout(
                read_daily(spark, config.output, LOG_QUARANTINE),
                config.output,
                config.zone,
            )
        case "rebuild":
            raw = read_table(spark, config.source, args.dataset)
            repair.rebuild_days(raw, config.output, args.dataset, config.zone)
        case "compact":
            Compaction(spark, config.output, args.dataset).run(open_from=clock.today)
        case "backup":
            backup.create_backup(spark, config, args.path)
        case "restore":
            backup.restore_backup(spark, args.path, config)
        case "stream":
            await_queries(start_stream(spark, config, args.name, args.every))
        case "flush":
            build_publisher(spark, config).flush()
        case "query":
            query = ready_made_queries()[args.name]
            inputs = InputPath(config.source, config.warehouse, config.zone)
            result = query(spark, inputs, **period_ending_at(query, clock.as_of))
            if args.to:
                result.write.parquet(args.to)
            else:
                result.show(truncate=False)
    return True


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the command and return the exit status."""
    args = build_parser().parse_args(argv)
    config = load_config(args.config)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playtide").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"playtide {args.command}")
    return 0 if run(spark, config, args) else 1
