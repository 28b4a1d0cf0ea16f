"""Tests for session helpers, sources and sinks."""

import json
import shutil
from datetime import date
from functools import partial
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from playtide import storage
from playtide.functions.time import to_micros
from playtide.schemas import DELIVERY_METADATA, DELIVERY_ROWS, GAME_EVENTS
from playtide.session import (
    materialize,
    materialize_with_aggregate,
    get_checkpoint_dir,
    staged,
)
from playtide.sinks.constraints import ConstraintError, Constraints, enforce_constraints
from playtide.sinks.daily import (
    append_strict,
    append_tolerant,
    route_by_type,
    write_daily,
)
from playtide.sinks.deltas import DeltaTable
from playtide.sinks.tables import Table, ensure_table, upsert
from playtide.sources.daily import read_daily
from playtide.sources.documents import read_documents
from playtide.sources.events import RawEvents, StoredEvents, read_available
from playtide.sources.files import read_log_lines
from playtide.sources.tables import read_tables
from playtide.warehouse.delivery import stage_delivery
from tests.comparing import data_file_mtimes, rows
from tests.failures import dying_at
from tests.tables import utc_ts

EVENTS_SCHEMA = "x int, event_ts timestamp"
COUNTS_SCHEMA = "key string, n bigint, part int"


def mock_cluster_session(spark, checkpoint_dir: str | None) -> Mock:
    session = Mock(_jvm=spark._jvm, _jsc=spark._jsc)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_session_requires_checkpoint_dir(spark):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session(spark, None))
    session = mock_cluster_session(spark, "/mnt/shared")
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("/mnt/shared")
    assert get_checkpoint_dir(spark) == get_checkpoint_dir(spark)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    with staged(spark.range(5)) as staged_df:
        files = [Path(urlparse(uri).path) for uri in staged_df.inputFiles()]
        assert staged_df.count() == 5 and all(
            checkpoint_dir in file.parents for file in files
        )
    assert not any(file.exists() for file in files)
    paths_before = set(checkpoint_dir.iterdir())
    materialized_df = materialize(spark.range(5))
    assert set(checkpoint_dir.iterdir()) - paths_before and materialized_df.count() == 5


def test_write_state_overwrites_entire_file(spark, tmp_path):
    path = f"{tmp_path}/with space/state.json"
    assert storage.read_state(spark, path) == {}
    for state in ({"cursor": 2**62, "name": "ñ"}, {"cursor": 1}):
        storage.write_state(spark, path, state)
        assert storage.read_state(spark, path) == state
    assert not list(tmp_path.rglob("*.draft*"))


def test_replayed_batch_overwrites_only_its_own_rows(spark, frame, tmp_path):
    root = str(tmp_path)
    write_daily(
        frame(EVENTS_SCHEMA, [(1, utc_ts("09 23:59:59"))]), root, "events", "007"
    )
    for _ in range(2):
        result = write_daily(
            frame(EVENTS_SCHEMA, [(2, utc_ts("09 12:00")), (3, utc_ts("00:00"))]),
            root,
            "events",
            "7",
        )
    assert result == (2, ["2026-09-09", "2026-09-10"])
    assert rows(
        read_daily(spark, root, "events", schema=EVENTS_SCHEMA), "x", "batch_id"
    ) == [(1, "007"), (2, "7"), (3, "7")]
    recent_df = read_daily(
        spark, root, "events", since=date(2026, 9, 10), schema=EVENTS_SCHEMA
    )
    assert rows(recent_df, "x") == [(3,)] and len(recent_df.inputFiles()) == 1


def test_task_retry_does_not_duplicate_rows_or_counts(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss of a task")

    events_df = spark.range(0, 1000, numPartitions=2).select(
        F.col("id").cast("int").alias("x")
    )
    flaky_df = events_df.mapInArrow(fail_on_first_attempt, events_df.schema).withColumn(
        "event_ts", F.lit(utc_ts("10:00"))
    )
    assert write_daily(flaky_df, str(tmp_path), "events", "first").rows == 1000
    assert rows(
        read_daily(spark, str(tmp_path), "events", schema=EVENTS_SCHEMA), "x"
    ) == [(x,) for x in range(1000)]
    assert materialize_with_aggregate(flaky_df, F.sum("x"))[1] == sum(range(1000))


@pytest.mark.parametrize("bad", [-1, None])
def test_append_strict_writes_nothing_if_any_row_is_invalid(frame, tmp_path, bad):
    events_df = frame(EVENTS_SCHEMA, [(1, utc_ts("00:00")), (bad, utc_ts("00:00"))])
    with pytest.raises(Exception, match="rejected a row"):
        append_strict(events_df, str(tmp_path), "events", F.col("x") > 0, "first")
    assert not data_file_mtimes(tmp_path)


def test_route_by_type_rejects_duplicate_target_datasets(frame, tmp_path):
    with pytest.raises(ValueError, match="dataset of its own"):
        route_by_type(
            frame("type string", [("a",)]),
            {"a": GAME_EVENTS, "b": GAME_EVENTS},
            str(tmp_path),
            "first",
        )


def test_append_tolerant_quarantines_invalid_rows(spark, frame, tmp_path):
    root = str(tmp_path)
    reject_reason = F.when(F.col("x") < 0, "negative")
    assert append_tolerant(
        frame(EVENTS_SCHEMA, []), root, "events", reject_reason, utc_ts("12:00")
    ) == (0, 0)
    assert not list(tmp_path.iterdir())
    events_df = frame(
        EVENTS_SCHEMA,
        [(1, utc_ts("01 00:00")), (None, utc_ts("01 00:00")), (-1, utc_ts("01 00:00"))],
    )
    for _ in range(2):
        assert append_tolerant(
            events_df, root, "events", reject_reason, utc_ts("12:00")
        ) == (2, 1)
    today = date(2026, 9, 10)
    assert rows(
        read_daily(spark, root, "events", schema=EVENTS_SCHEMA), "x", "day"
    ) == [(1, today), (None, today)]
    rejects_df = read_daily(
        spark, root, "events_rejects", schema=f"{EVENTS_SCHEMA}, reason string"
    )
    assert rows(rejects_df, "x", "event_ts", "reason") == [
        (-1, utc_ts("01 00:00"), "negative")
    ]


def test_constraints(frame):
    constraints = Constraints(key=["key"], max_len={"key": 2}, types={"n": "int"})
    valid_rows = [("🎮🎮", 2**31 - 1, 0), ("b", None, 0)]
    invalid_rows = [
        (None, 1, 0),
        ("abc", 1, 0),
        ("c", 2**31, 0),
        ("d", 1, 0),
        ("d", 2, 0),
    ]
    assert (
        dict(enforce_constraints(frame(COUNTS_SCHEMA, valid_rows), constraints).dtypes)[
            "n"
        ]
        == "int"
    )
    expected = [
        ("abc", "too_long"),
        ("c", "overflow"),
        ("d", "duplicate_key"),
        (None, "null_key"),
    ]
    assert (
        rows(constraints.violations(frame(COUNTS_SCHEMA, valid_rows + invalid_rows)))
        == expected
    )
    with pytest.raises(ConstraintError, match="duplicate_key"):
        enforce_constraints(frame(COUNTS_SCHEMA, invalid_rows), constraints)


def test_upsert_preserves_other_keys_and_partitions(spark, frame, tmp_path):
    table = ensure_table(spark, f"{tmp_path}/counts", COUNTS_SCHEMA, "part")
    assert rows(table.read()) == []
    upsert(
        frame(COUNTS_SCHEMA, [("a", 1, 0), ("b", 2, 0), ("c", 3, 1)]), table, ["key"]
    )
    mtimes_before = data_file_mtimes(tmp_path / "counts/part=1")
    upsert(
        frame(COUNTS_SCHEMA, [("a", None, 0), ("d", 4, 2)]),
        ensure_table(spark, table.path, COUNTS_SCHEMA, "part"),
        ["key"],
    )
    assert rows(table.read()) == [("a", None, 0), ("b", 2, 0), ("c", 3, 1), ("d", 4, 2)]
    assert data_file_mtimes(tmp_path / "counts/part=1") == mtimes_before
    assert not list(tmp_path.rglob("staging-*"))


@pytest.mark.parametrize("part", [0, 1], ids=["stored partition", "new partition"])
@pytest.mark.parametrize("moment", ["before the overwrite", "during it", "after it"])
def test_interrupted_merge_is_applied_exactly_once(
    spark, frame, tmp_path, part, moment
):
    def merge_counts(updates: list[tuple], version: str) -> Table:
        table = ensure_table(spark, f"{tmp_path}/counts", COUNTS_SCHEMA, "part")
        table.merge(
            frame(COUNTS_SCHEMA, updates),
            lambda existing_df, new_df: existing_df.unionByName(new_df)
            .groupBy("key", "part")
            .agg(F.sum("n").alias("n")),
            version,
        )
        return table

    merge_counts([("a", 1, 0), ("b", 1, 0)], "first")
    with dying_at(Table, "overwrite", after=moment == "after it"):
        merge_counts([("a", 10, part)], "second")
    if moment == "during it":
        shutil.rmtree(tmp_path / f"counts/part={part}", ignore_errors=True)
    for _ in range(2):
        table = merge_counts([("a", 10, part)], "second")
        assert rows(table.read().groupBy("key").sum("n")) == [("a", 11), ("b", 1)]
        assert table.last_changed() == [str(part)]


def test_unpartitioned_table_must_be_reopened_after_failed_upsert(
    spark, frame, tmp_path
):
    table = ensure_table(spark, f"{tmp_path}/counts", COUNTS_SCHEMA)
    upsert(frame(COUNTS_SCHEMA, [("a", 1, 0), ("b", 2, 0)]), table, ["key"])
    with dying_at(Table, "overwrite"):
        upsert(frame(COUNTS_SCHEMA, [("a", 5, 1)]), table, ["key"])
    with pytest.raises(RuntimeError, match="interrupted"):
        upsert(frame(COUNTS_SCHEMA, [("c", 3, 0)]), table, ["key"])
    assert rows(ensure_table(spark, table.path, COUNTS_SCHEMA).read()) == [
        ("a", 5, 1),
        ("b", 2, 0),
    ]


def test_overwrite_clears_target_partition_with_no_new_rows(spark, frame, tmp_path):
    table = ensure_table(spark, f"{tmp_path}/counts", COUNTS_SCHEMA, "part")
    table.overwrite(frame(COUNTS_SCHEMA, [("a", 1, 0), ("b", 2, 1), ("c", 3, 2)]))
    assert table.overwrite(
        frame(COUNTS_SCHEMA, [("a", 5, 1)]), partitions=[0, 1, 7]
    ) == ["0", "1"]
    assert rows(table.read()) == [("a", 5, 1), ("c", 3, 2)]


@pytest.mark.parametrize(
    "make_source",
    [StoredEvents, RawEvents, lambda root: StoredEvents(f"nowhere:{root}")],
)
def test_unreachable_dataset_reads_as_empty(spark, tmp_path, caplog, make_source):
    read = partial(make_source(str(tmp_path)).read, spark)
    dfs, unreachable = read_available(spark, [GAME_EVENTS], read, EVENTS_SCHEMA)
    assert unreachable == [GAME_EVENTS] and dfs[GAME_EVENTS].count() == 0
    assert "unreachable" in caplog.text


def test_read_available_propagates_query_errors(spark):
    with pytest.raises(Exception, match="no_such_column"):
        read_available(
            spark,
            [GAME_EVENTS],
            lambda _: spark.range(1).select("no_such_column"),
            EVENTS_SCHEMA,
        )


def test_dataset_stats_scan_only_changed_partitions(spark, frame, tmp_path):
    root = f"{tmp_path}/output"
    source = StoredEvents(f"{tmp_path}/output", f"{tmp_path}/state")
    write_daily(
        frame(EVENTS_SCHEMA, [(1, utc_ts(f"0{day} 10:00")) for day in (1, 2, 5, 9)]),
        root,
        GAME_EVENTS,
        "first",
    )
    assert source.census(spark, GAME_EVENTS) == (4, to_micros(utc_ts("09 10:00")))
    (file_to_corrupt,), (file_to_delete,) = (
        data_file_mtimes(f"{root}/{GAME_EVENTS}/day=2026-09-0{day}") for day in (1, 9)
    )
    # Corrupt the file without changing its size, so census() fails if it rescans this partition.
    file_to_corrupt.write_bytes(b"?" * file_to_corrupt.stat().st_size)
    write_daily(
        frame(EVENTS_SCHEMA, [(1, utc_ts("02 11:00"))]), root, GAME_EVENTS, "second"
    )
    assert source.census(spark, GAME_EVENTS) == (5, to_micros(utc_ts("09 10:00")))
    file_to_delete.unlink()
    assert source.census(spark, GAME_EVENTS) == (4, to_micros(utc_ts("05 10:00")))


@pytest.mark.parametrize("totals", [{"n": "sum(n)"}, None], ids=["sums", "set of rows"])
def test_deltas_are_compacted_exactly_once_despite_retries_and_failure(
    spark, frame, tmp_path, totals
):
    table = DeltaTable(
        spark, f"{tmp_path}/counts", COUNTS_SCHEMA, totals, "part", fold_after=2
    )

    def write_and_verify_batch(batch_number: int) -> None:
        batch_id = f"stream-{batch_number:08d}"
        table.begin(batch_id)
        if totals:
            table.append(frame(COUNTS_SCHEMA, [("a", 1, 0)]), batch_id)
        else:
            table.replace(
                table.read(before=batch_id),
                frame(COUNTS_SCHEMA, [("a", batch_number, 0)]),
                batch_id,
            )
        assert rows(table.read()) == [("a", batch_number, 0)]

    for batch_number in (1, 2, 2):
        write_and_verify_batch(batch_number)
    with dying_at(DeltaTable, "_finish_fold"):
        write_and_verify_batch(3)
    shutil.rmtree(tmp_path / "counts/part=0")
    for batch_number in (3, 4):
        write_and_verify_batch(batch_number)
    assert len(data_file_mtimes(table.path)) == 2


def test_delivery_is_staged_in_file_order(spark, tmp_path):
    (tmp_path / "games").mkdir()
    header = "name,appid,price,required_age\n"
    (tmp_path / "games/1.csv").write_text(
        f'{header}"Uno, ""Dos""",7,"9,99",0\nTres,x,,0\n'
    )
    (tmp_path / "games/2.csv").write_text(f"{header}Uno,7,9.99,18\n")
    documents = ['{"appid": 7, "genres": ["Rol"]}', '{"genres": ']
    (tmp_path / "metadata.json").write_text("\n".join(documents))
    stage_delivery(
        spark, f"{tmp_path}/games", f"{tmp_path}/metadata.json", f"{tmp_path}/source"
    )
    delivery_df, metadata_df = read_tables(
        spark, f"{tmp_path}/source", DELIVERY_ROWS, DELIVERY_METADATA
    )
    assert rows(delivery_df, "fila", "appid", "name", "price", "release_date") == [
        (1, 7, 'Uno, "Dos"', "9,99", None),
        (2, None, "Tres", None, None),
        (3, 7, "Uno", "9.99", None),
    ]
    assert rows(metadata_df) == [(1, 7, documents[0]), (2, None, documents[1])]


def test_log_lines_are_numbered_across_file_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = {
        "a.csv": [f"line {n}" if n % 7 else "" for n in range(500)],
        "b.csv": ["", "same", "same"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\r\n" for line in lines))
    expected = [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
    assert (
        rows(read_log_lines(spark, str(tmp_path)), "archivo", "num_linea", "linea")
        == expected
    )


def test_same_named_log_files_are_distinguished_by_directory(spark, tmp_path):
    for subdir in ("a", "b"):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "s.log").write_text("one\ntwo\n")
    expected = [
        (f"{subdir}/s.log", line_number) for subdir in "ab" for line_number in (1, 2)
    ]
    for pattern in ("*/s.log", "{a,b}"):
        assert (
            rows(read_log_lines(spark, f"{tmp_path}/{pattern}"), "archivo", "num_linea")
            == expected
        )


def test_read_documents_parses_extended_json_after_cursor(spark, tmp_path):
    documents = [
        {"_id": {"$oid": "0a"}, "appid": {"$numberLong": "1"}},
        {
            "_id": {"$oid": "0b"},
            "appid": {"$numberLong": str(2**62 + 1)},
            "fecha_evento": {"$date": "soon"},
        },
        {"_id": {"$oid": "0c"}, "comentario": ""},
    ]
    (tmp_path / "export.json").write_text("\n".join(map(json.dumps, documents)))
    increment = read_documents(spark, str(tmp_path), last_id="0a")
    actual = rows(increment.rows, "object_id", "appid", "fecha_evento", "comentario")
    assert (
        actual == [("0b", 2**62 + 1, "soon", None), ("0c", None, None, "")]
        and increment.cursor == "0c"
    )
    empty_increment = read_documents(spark, str(tmp_path), last_id="0c")
    assert empty_increment.cursor == "0c" and empty_increment.rows.count() == 0
