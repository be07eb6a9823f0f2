"""The command line: ``python -m tillstream <command> --help``."""

import argparse
import inspect
import logging
import os
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import groupby
from logging.handlers import WatchedFileHandler

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.events import is_real_user
from tillstream.jobs import maintenance
from tillstream.jobs.backfill import reconcile_backfill, backfill
from tillstream.jobs.merge import insert_new_keys, upsert_latest
from tillstream.jobs.quarantine import quarantine_rejects, recover_late_events
from tillstream.jobs.repair import repair as repair_table
from tillstream.operators import (
    audience,
    landing_audit,
    latency,
    reports,
    revenue,
    sessions,
    throughput,
)
from tillstream.operators.logs import batch_metrics, failure_recovery
from tillstream.operators.validation import validate_feed
from tillstream.plans.index import all_plans
from tillstream.schema import EVENT_KEY, FILE_NAME
from tillstream.session import build_session
from tillstream.sources.database import (
    Database,
    DatabaseEventTable,
    KeyedDatabaseTable,
    ReplaySafeDatabaseTable,
)
from tillstream.sources.event_table import EventTable
from tillstream.sources.feed import read_feed, stream_feed
from tillstream.sources.key_index import KeyIndex
from tillstream.sources.landing import LandingFolder
from tillstream.sources.landing_export import publish_events
from tillstream.sources.log_files import read_log_files
from tillstream.sources.synthetic import synthetic_events
from tillstream.sources.tables import DatedTable, ParquetTable
from tillstream.streaming import aggregates, alerts, dedup, journeys, runner
from tillstream.streaming.feed_ingest import (
    keyed_database_write,
    start_feed_ingest,
    start_keyed_ingest,
)
from tillstream.streaming.ingest import (
    IngestJob,
    IngestSettings,
    Overlong,
    metrics_table,
)
from tillstream.streaming.reporting import line_formatter

PASSWORD_ENV_VAR = "TILLSTREAM_JDBC_PASSWORD"

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "count": reports.event_count,
    "summary": reports.event_summary,
    "types": reports.event_type_share,
    "hours": reports.events_per_hour,
    "latest": reports.latest_inserts,
    "anomalies": reports.traffic_anomalies,
    "revenue": revenue.revenue_by_category,
    "revenue-trend": revenue.daily_trend,
    "top-products": revenue.top_products,
    "latency": latency.latency_stats,
    "latency-percentiles": latency.hourly_percentiles,
    "outages": latency.ingest_outages,
    "funnel": sessions.conversion_funnel,
    "crawlers": sessions.burst_sessions,
    "retention": audience.retention_cohorts,
    "active-users": audience.rolling_active_users,
}

STREAMING_AGGREGATES = {
    "hours": aggregates.HourlyCounts,
    "summary": aggregates.DailySummary,
    "revenue": aggregates.CategoryRevenue,
    "users": aggregates.UserTotals,
    "trending": aggregates.TrendingProducts,
    "distinct-events": dedup.DistinctEvents,
    "visits": journeys.UserVisits,
    "view-purchase-pairs": journeys.ViewPurchasePairs,
    "reject-alerts": alerts.RejectAlerts,
}

log = logging.getLogger("tillstream")


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch a landing folder and store its valid events, until interrupted."""
    if args.table:
        target = _get_stream_target(spark, args).create([FILE_NAME])
    else:
        kind = DatabaseEventTable if args.plain_append else ReplaySafeDatabaseTable
        target = kind(
            spark,
            _build_database(args),
            args.jdbc_table,
            args.overlong != Overlong.STORE,
            args.connections,
        )
        target.create([FILE_NAME] if args.skip_stored_files else [])
    settings = IngestSettings(
        checkpoint=args.checkpoint,
        side_tables=args.side_tables,
        trigger_interval=args.trigger_interval,
        files_per_batch=args.files_per_batch,
        max_file_age=args.max_file_age,
        clock="landed_at" if args.clock == "landed" else None,
        overlong=args.overlong,
        skip_stored_files=args.skip_stored_files,
    )
    with _stop_on_signal() as stop:
        IngestJob(LandingFolder(spark, args.landing), target, settings).run(stop)


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill from a landing folder in one batch run, and account for the records of every file."""
    landing = LandingFolder(spark, args.landing)
    table = EventTable(spark, args.table)
    quarantine = ParquetTable(spark, args.quarantine)
    backfill(landing, table, quarantine)
    return reconcile_backfill(landing.files(), table.read(), quarantine.read())


def watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a result current from a feed until interrupted, then show it."""
    settings = runner.StreamSettings(
        checkpoint=args.checkpoint,
        trigger_interval=args.trigger_interval,
        state_partitions=args.state_partitions,
    )
    result = STREAMING_AGGREGATES[args.name](spark, args.result, settings)
    with _stop_on_signal() as stop:
        runner.monitor_query(
            result.start(stream_feed(spark, args.feed, args.files_per_batch)), stop=stop
        )
    return result.read()


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a feed into a Parquet event table by the producer's key."""
    feed = read_feed(spark, args.feed)
    table = EventTable(spark, args.table).create([EVENT_KEY])
    if args.newest_wins:
        log.info(
            "Inserted or updated %d events",
            upsert_latest(table, validate_feed(feed)).count(),
        )
    else:
        log.info("Inserted %d events", insert_new_keys(table, validate_feed(feed)))
    if args.quarantine:
        log.info(
            "Quarantined %d rows",
            quarantine_rejects(feed, ParquetTable(spark, args.quarantine)),
        )
    if args.late_events:
        log.info(
            "Recovered %d late events",
            recover_late_events(feed, ParquetTable(spark, args.late_events)),
        )


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the first valid event of each producer key from a feed, until interrupted."""
    feed = stream_feed(spark, args.feed, args.files_per_batch)
    settings = runner.StreamSettings(
        checkpoint=args.checkpoint, trigger_interval=args.trigger_interval
    )
    if args.table:
        table = _get_stream_target(spark, args).create([EVENT_KEY])
        query = start_keyed_ingest(
            feed, table, settings, KeyIndex(table, args.key_buckets)
        )
    else:
        table = KeyedDatabaseTable(
            spark, _build_database(args), args.jdbc_table, connections=args.connections
        ).create()
        overlong = ParquetTable(
            spark, f"{args.side_tables or args.checkpoint}/overlong"
        )
        query = start_feed_ingest(feed, keyed_database_write(table, overlong), settings)
    with _stop_on_signal() as stop:
        runner.monitor_query(query, stop=stop)


def repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restore lost events and remove doubled or altered ones, going by the files of the landing folder."""
    return repair_table(
        EventTable(spark, args.table), LandingFolder(spark, args.landing)
    )


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish made-up events of the current time into a landing folder, for a load test."""
    catalog = spark.read.parquet(args.catalog)
    events = synthetic_events(
        catalog, args.events, datetime.now(UTC), args.seed, tick=timedelta(0)
    )
    log.info(
        "Published %d files", publish_events(events, args.landing, args.rows_per_file)
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the stored events as CSV files."""
    log.info(
        "Published %d files",
        publish_events(
            _read_stored_events(spark, args), args.landing, args.rows_per_file
        ),
    )


def audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check a landing folder for wrong names, wrong headers, unfinished files and copies."""
    return landing_audit.audit_files(LandingFolder(spark, args.landing).files())


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report on the stored events."""
    return REPORTS[args.name](_read_stored_events(spark, args))


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL on the views user_events and event_summary."""
    reports.register_views(_read_stored_events(spark, args))
    return spark.sql(args.query)


def runs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the throughput and the batch times of each past run of the ingest."""
    return throughput.run_report(metrics_table(spark, args.side_tables).read())


def logs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract the batch metrics, or the failed writes and their recovery, from the ingest's log files."""
    lines = read_log_files(spark, args.path)
    return failure_recovery(lines) if args.failures else batch_metrics(lines)


def maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean up, compact or summarise a Parquet event table. Stop its ingest before changing it."""
    table = EventTable(spark, args.table)
    if args.purge_test_rows:
        log.info(
            "Purged test rows from %d dates", len(maintenance.purge_test_rows(table))
        )
    if args.remove_copies:
        log.info("Removed %d copies", maintenance.remove_replayed_copies(table).count())
    if args.compact:
        log.info("Compacted %d dates", len(maintenance.compact(table)))
    if args.summary:
        log.info(
            "Summarised %d dates",
            len(maintenance.refresh_summary(table, DatedTable(spark, args.summary))),
        )
    if args.list_superseded:
        for file in table.superseded_files().toLocalIterator():
            print(file.path)


def plan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made plans over a dataset folder."""
    return all_plans()[args.name](spark, args.data_dir)


def plans() -> None:
    """List the ready-made plans and what each does."""
    for module, members in groupby(all_plans().values(), inspect.getmodule):
        print(f"\n{_docstring_summary(module)}")
        for each in members:
            print(f"  {each.__name__:30} {_docstring_summary(each)}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstream")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    parser.add_argument("--log-file", help="also append the log to this local file")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *shared: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=inspect.getdoc(run), description=inspect.getdoc(run)
        )
        options.set_defaults(run=run)
        for add_to in shared:
            add_to(options)
        return options

    options = command(
        ingest, _landing_option, _target_options, _stream_options, _compaction_option
    )
    options.add_argument(
        "--side-tables",
        required=True,
        help="folder for batch metrics and overlong events",
    )
    options.add_argument(
        "--files-per-batch", type=int, default=IngestSettings.files_per_batch
    )
    options.add_argument(
        "--max-file-age",
        default=IngestSettings.max_file_age,
        help="ignore older files, e.g. 7d",
    )
    options.add_argument(
        "--clock",
        choices=["now", "landed"],
        default="now",
        help="when events count as ingested",
    )
    options.add_argument(
        "--overlong",
        type=Overlong,
        choices=list(Overlong),
        default=IngestSettings.overlong,
    )
    options.add_argument(
        "--skip-stored-files",
        action="store_true",
        help="for a start without saved progress",
    )
    options.add_argument(
        "--plain-append",
        action="store_true",
        help="skip staging in the database: at least once",
    )

    options = command(load, _landing_option, _table_option, _output_options)
    options.add_argument(
        "--quarantine",
        required=True,
        help="folder of the table for records that are not stored",
    )

    options = command(watch, _feed_option, _stream_options, _output_options)
    options.add_argument("name", choices=STREAMING_AGGREGATES)
    options.add_argument(
        "--result", required=True, help="folder of the table that holds the result"
    )
    options.add_argument(
        "--files-per-batch", type=int, help="default: all that are new"
    )
    options.add_argument(
        "--state-partitions", type=int, help="default: the session's shuffle partitions"
    )

    options = command(merge, _feed_option, _table_option)
    options.add_argument(
        "--newest-wins",
        action="store_true",
        help="let corrections replace stored events",
    )
    options.add_argument("--quarantine", help="folder of a table for the invalid rows")
    options.add_argument(
        "--late-events",
        help="folder of a table for the rows whose only fault is their age",
    )

    options = command(
        follow, _feed_option, _target_options, _stream_options, _compaction_option
    )
    options.add_argument(
        "--files-per-batch", type=int, help="default: all that are new"
    )
    options.add_argument(
        "--key-buckets", type=int, default=1024, help="of a Parquet table's key index"
    )
    options.add_argument(
        "--side-tables",
        help="folder for events too long for a database; default: the checkpoint",
    )

    command(repair, _landing_option, _table_option, _output_options)

    options = command(generate, _landing_option, _file_size_option)
    options.add_argument(
        "--catalog",
        required=True,
        help="Parquet: product_category, slot, product_name, price",
    )
    options.add_argument("--events", type=int, default=200)
    options.add_argument("--seed", type=int, default=0)

    command(
        export, _target_options, _selection_options, _landing_option, _file_size_option
    )
    command(audit, _landing_option, _output_options)
    command(report, _target_options, _selection_options, _output_options).add_argument(
        "name", choices=REPORTS
    )
    command(sql, _target_options, _selection_options, _output_options).add_argument(
        "query"
    )
    command(runs, _output_options).add_argument(
        "--side-tables", required=True, help="as given to the ingest"
    )

    options = command(logs, _output_options)
    options.add_argument("path", help="a log file, a folder of them or a glob")
    options.add_argument("--failures", action="store_true")

    options = command(maintain, _table_option)
    options.add_argument(
        "--purge-test-rows",
        action="store_true",
        help="delete the events of test accounts",
    )
    options.add_argument(
        "--remove-copies",
        action="store_true",
        help="delete rows that differ only in their id",
    )
    options.add_argument(
        "--compact", action="store_true", help="merge the small files of each date"
    )
    options.add_argument(
        "--summary", help="folder of the daily summary table to refresh"
    )
    options.add_argument(
        "--list-superseded",
        action="store_true",
        help="print the files that are no longer read",
    )

    command(plans)
    options = command(plan, _output_options)
    options.add_argument(
        "name",
        choices=sorted(all_plans()),
        metavar="name",
        help="as listed by the command plans",
    )
    options.add_argument("--data-dir", required=True)
    return parser


def execute_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, and show or save its result if it has one."""
    result = args.run(spark, args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.run is plans:
        return plans()
    handlers = [
        logging.StreamHandler(),
        *([WatchedFileHandler(args.log_file)] if args.log_file else []),
    ]
    for handler in handlers:
        handler.setFormatter(line_formatter())
    logging.basicConfig(level=args.log_level, handlers=handlers)
    # At DEBUG, the bridge to the JVM would log every argument it passes, passwords included.
    logging.getLogger("py4j").setLevel(logging.WARNING)
    with build_session(args.master) as spark:
        execute_command(spark, args)


def _docstring_summary(documented: object) -> str:
    return inspect.getdoc(documented).splitlines()[0]


def _landing_option(options: argparse.ArgumentParser) -> None:
    options.add_argument("--landing", required=True, help="folder of CSV event files")


def _feed_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--feed",
        required=True,
        help="folder into which the feed's Parquet files are delivered",
    )


def _stream_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    pace = options.add_mutually_exclusive_group()
    pace.add_argument(
        "--trigger-interval",
        default=IngestSettings.trigger_interval,
        help="default: %(default)s",
    )
    pace.add_argument(
        "--once",
        dest="trigger_interval",
        action="store_const",
        const=None,
        help="work off what is there, then stop",
    )


def _compaction_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--compact-after",
        type=int,
        default=maintenance.QUIET_LOADS,
        metavar="BATCHES",
        help="merge a date's Parquet files once this many micro-batches have added none; 0 for never",
    )


def _table_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--table", required=True, help="folder of the Parquet event table"
    )


def _file_size_option(options: argparse.ArgumentParser) -> None:
    options.add_argument("--rows-per-file", type=int, default=10)


def _target_options(options: argparse.ArgumentParser) -> None:
    place = options.add_mutually_exclusive_group(required=True)
    place.add_argument("--table", help="folder of the Parquet event table")
    place.add_argument(
        "--jdbc-url",
        help=f"address of the database; the password is read from {PASSWORD_ENV_VAR}",
    )
    options.add_argument("--jdbc-table", default="user_events")
    options.add_argument("--jdbc-user")
    options.add_argument(
        "--jdbc-class", help="needed if the database's jar is given with --jars"
    )
    options.add_argument(
        "--connections",
        type=int,
        default=8,
        help="parallel readers or writers of the database",
    )


def _selection_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--since",
        type=_utc_time,
        help="the earliest event time, such as 2025-03-03T11:00",
    )
    options.add_argument(
        "--until", type=_utc_time, help="the first event time to leave out"
    )
    options.add_argument(
        "--real-users",
        action="store_true",
        help="leave out the events of test accounts",
    )


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _output_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    options.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print otherwise"
    )


def _build_database(args: argparse.Namespace) -> Database:
    return Database(
        args.jdbc_url, args.jdbc_user, os.environ.get(PASSWORD_ENV_VAR), args.jdbc_class
    )


def _get_stream_target(spark: SparkSession, args: argparse.Namespace) -> EventTable:
    if args.compact_after > 0:
        return maintenance.CompactingEventTable(spark, args.table, args.compact_after)
    return EventTable(spark, args.table)


def _read_stored_events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.table:
        events = (
            EventTable(spark, args.table).find(args.since, args.until).drop("load_no")
        )
    else:
        table = DatabaseEventTable(
            spark, _build_database(args), args.jdbc_table, connections=args.connections
        )
        events = table.read(since=args.since, until=args.until)
    return events.filter(is_real_user()) if args.real_users else events


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """An event that Ctrl+C or a request to terminate sets while the block runs."""
    stop = threading.Event()
    previous = {
        number: signal.signal(number, lambda *_: stop.set())
        for number in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop
    finally:
        for number, handler in previous.items():
            signal.signal(number, handler)
