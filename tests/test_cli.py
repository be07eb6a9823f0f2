import pytest

from tests.building import (
    noon_plus,
    make_event,
    feed,
    write_landing_file,
    make_purchase,
    rows,
    make_stored_events,
)
from tillstream import cli
from tillstream.session import scoped_settings
from tillstream.sources.event_table import EventTable
from tillstream.sources.tables import ParquetTable


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a CLI runner. If given `columns`, it saves the output and returns those columns as sorted rows."""

    def run_command(*args, columns=()):
        output_path = tmp_path_factory.mktemp("result") / "rows"
        argv = [*args, "--output", output_path] if columns else args
        cli.execute_command(spark, cli.build_parser().parse_args(list(map(str, argv))))
        return (
            sorted(rows(spark.read.parquet(str(output_path)), *columns))
            if columns
            else None
        )

    return run_command


def test_end_to_end_from_generated_files_to_reports(run, tmp_path, small_data):
    landing_args = ("--landing", tmp_path / "in")
    table_args = ("--table", tmp_path / "events")
    side_table_args = ("--side-tables", tmp_path / "side")
    run(
        "generate",
        *landing_args,
        "--catalog",
        f"{small_data}/product_catalog.parquet",
        "--events",
        200,
    )
    run(
        "ingest",
        *landing_args,
        *table_args,
        *side_table_args,
        "--checkpoint",
        tmp_path / "c",
        "--once",
        "--files-per-batch",
        100,
    )
    run(
        "maintain",
        *table_args,
        "--purge-test-rows",
        "--remove-copies",
        "--compact",
        "--summary",
        tmp_path / "summary",
    )

    assert set(
        run("audit", *landing_args, columns=["status", "name_ok", "header_ok"])
    ) == {("published", True, True)}
    assert run("report", "count", *table_args, columns=["event_count"]) == [(200,)]
    assert run(
        "sql",
        "SELECT sum(event_count) AS n FROM event_summary",
        *table_args,
        columns=["n"],
    ) == [(200,)]
    assert run("runs", *side_table_args, columns=["events", "batches"]) == [(200, 1)]


def test_ingest_compacts_previous_day_partition(spark, run, tmp_path):
    for i in range(16):
        write_landing_file(
            tmp_path / "in",
            f"{i}.csv",
            make_event(event_timestamp=noon_plus(hours=-13 if i < 8 else 0)),
        )
    path_args = (
        "--landing",
        tmp_path / "in",
        "--checkpoint",
        tmp_path / "c",
        "--side-tables",
        tmp_path / "side",
    )
    run(
        "ingest",
        "--table",
        tmp_path / "events",
        *path_args,
        "--once",
        "--clock",
        "landed",
        "--compact-after",
        8,
    )
    events = EventTable(spark, tmp_path / "events").read()
    assert (events.count(), len(events.inputFiles())) == (16, 1 + 8)


def test_watch_and_merge_process_feed(spark, run, tmp_path):
    events = [
        make_purchase(event_key="k"),
        make_purchase(event_key="k", price=5),
        make_event(event_timestamp=noon_plus(days=-2)),
    ]
    feed(spark, *events).write.parquet(f"{tmp_path}/feed")
    feed_args = ("--feed", tmp_path / "feed")
    table_args = ("--table", tmp_path / "events")
    path_args = ("--result", tmp_path / "revenue", "--checkpoint", tmp_path / "c")
    assert run(
        "watch",
        "revenue",
        *feed_args,
        *path_args,
        "--once",
        "--state-partitions",
        2,
        columns=["revenue"],
    ) == [(25,)]
    run(
        "merge",
        *feed_args,
        *table_args,
        "--newest-wins",
        "--quarantine",
        tmp_path / "bad",
        "--late-events",
        tmp_path / "late",
    )
    run("merge", *feed_args, *table_args)
    assert run("report", "revenue", *table_args, columns=["revenue"]) == [(5,)]
    assert [
        ParquetTable(spark, tmp_path / name).read().count() for name in ("bad", "late")
    ] == [1, 1]


def test_log_line_numbers_are_preserved_across_partitions(spark, run, tmp_path):
    lines = [
        f"2025-03-03 10:00:00 | ERROR    | ingest | Write of batch {n} failed: x\n\n"
        for n in range(300)
    ]
    (tmp_path / "ingest.log").write_text("".join(lines))
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        failures = run("logs", tmp_path, "--failures", columns=["line_no", "batch_no"])
    assert failures == [(2 * n + 1, n) for n in range(300)]


def test_load_prints_reconciliation_report(run, tmp_path, capsys):
    write_landing_file(tmp_path / "in", "a.csv", make_event(), make_event(user_id=None))
    run(
        "load",
        "--landing",
        tmp_path / "in",
        "--table",
        tmp_path / "events",
        "--quarantine",
        tmp_path / "bad",
    )
    assert "|a.csv|2|1|1|0|" in capsys.readouterr().out.replace(" ", "")


def test_all_reports_accept_event_table_schema(spark, tmp_path):
    table = EventTable(spark, tmp_path).create()
    table.append(make_stored_events(spark, make_event(), make_purchase()))
    assert all(report(table.read()).columns for report in cli.REPORTS.values())


def test_runs_plan_by_name(run, no_data):
    assert run(
        "plan", "event_count", "--data-dir", no_data, columns=["event_count"]
    ) == [(0,)]
