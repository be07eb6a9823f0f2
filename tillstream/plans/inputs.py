"""Shared plan inputs and their SQL equivalents."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from tillstream.operators.validation import validate_feed
from tillstream.schema import EVENT_FIELDS, EVENT_KEY, TEXT_LIMITS
from tillstream.sources.datasets import read_table
from tillstream.sources.event_table import EventTable
from tillstream.sources.replay import FeedReplay, RestoredLanding
from tillstream.streaming.drills import CrashOnce, run_through_crash
from tillstream.streaming.feed_ingest import Write, start_feed_ingest
from tillstream.streaming.ingest import IngestSettings
from tillstream.streaming.runner import StreamSettings
from tillstream.workspace import create_scratch_dir

# Minimum number of micro-batches for replaying recorded input. More are used if batches would be too large.
MICRO_BATCHES = 4
MAX_FILES_PER_BATCH = 10_000


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_events")


def read_recorded_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incoming_events")


def read_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def create_empty_table(
    spark: SparkSession, extra_columns: Sequence[StructField] = ()
) -> EventTable:
    return EventTable(spark, create_scratch_dir(spark, "events")).create(extra_columns)


def create_populated_table(
    events: DataFrame, extra_columns: Sequence[StructField] = ()
) -> EventTable:
    """Create an event table containing ``events``, preserving their existing IDs."""
    table = create_empty_table(events.sparkSession, extra_columns)
    table.append(events)
    return table


def create_keyed_table(spark: SparkSession, data_dir: str) -> EventTable:
    return create_populated_table(
        read_table(spark, data_dir, "keyed_events"), [EVENT_KEY]
    )


def create_empty_landing(spark: SparkSession) -> RestoredLanding:
    return RestoredLanding(spark, create_scratch_dir(spark, "landing"))


def restore_landing(spark: SparkSession, data_dir: str) -> tuple[RestoredLanding, int]:
    """Restore all archived files to a new landing directory and return it with the CSV file count."""
    landing = create_empty_landing(spark)
    return landing, landing.restore(read_archived_files(spark, data_dir))


def files_per_batch(file_count: int, batch_count: int) -> int:
    return min(MAX_FILES_PER_BATCH, max(1, math.ceil(file_count / batch_count)))


def build_backlog_settings(
    spark: SparkSession, file_count: int, **overrides: object
) -> IngestSettings:
    """Build settings that process a backlog of ``file_count`` files using recorded arrival times, then stop."""
    return IngestSettings(
        checkpoint=create_scratch_dir(spark, "checkpoint"),
        side_tables=create_scratch_dir(spark, "side-tables"),
        trigger_interval=None,
        clock="arrived_at",
        files_per_batch=files_per_batch(file_count, MICRO_BATCHES),
        **overrides,
    )


def prepare_feed_replay(
    spark: SparkSession, data_dir: str
) -> tuple[FeedReplay, StreamSettings]:
    """Return a replay of the recorded feed, with no data delivered yet, and the settings to stream it."""
    replay = FeedReplay(
        read_recorded_feed(spark, data_dir),
        create_scratch_dir(spark, "feed"),
        MICRO_BATCHES,
    )
    checkpoint = create_scratch_dir(spark, "checkpoint")
    return replay, StreamSettings(
        checkpoint=checkpoint,
        trigger_interval=None,
        state_partitions=replay.tasks_per_batch,
    )


def create_feed_stream(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, StreamSettings]:
    """Return the full recorded feed as a stream, with settings that process all available data and stop."""
    replay, settings = prepare_feed_replay(spark, data_dir)
    replay.deliver()
    return replay.stream(), settings


def ingest_with_injected_failure(
    spark: SparkSession, data_dir: str, write: Write, after_writing: bool
) -> None:
    """Stream valid feed events to ``write``, failing once: on the second call, or the first if there is only one."""
    replay, settings = prepare_feed_replay(spark, data_dir)
    replay.deliver()
    failing_write = CrashOnce(
        write, after_writing, at_call=2 if replay.spans_batches(validate_feed) else 1
    )
    run_through_crash(
        lambda wrapped_write: start_feed_ingest(
            replay.stream(), wrapped_write, settings
        ),
        failing_write,
    )


FIELDS_SQL = ", ".join(EVENT_FIELDS)

SOUND_BUT_FOR_AGE_SQL = """(
    user_id <> '' AND product_id IS NOT NULL AND event_type IN ('view', 'purchase') AND coalesce(price, 0) >= 0
    AND coalesce(device_type IN ('mobile', 'desktop', 'tablet'), true) AND event_timestamp <= arrived_at
)"""

IS_VALID_SQL = f"coalesce({SOUND_BUT_FOR_AGE_SQL} AND event_timestamp >= arrived_at - INTERVAL 24 HOUR, false)"

IS_OVERLONG_SQL = f"coalesce({' OR '.join(f'length({name}) > {n}' for name, n in TEXT_LIMITS.items())}, false)"

SCORE_SQL = "(CASE WHEN price IS NULL THEN 0.8 WHEN product_name IS NULL THEN 0.9 ELSE 1.0 END)::DOUBLE"

VALID_FEED_SQL = f"(SELECT * FROM incoming_events WHERE {IS_VALID_SQL})"

LANDING_LINES_SQL = r"""(
    SELECT *, list_filter(
        regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '[\r\n]'), lambda l: trim(l, ' ') <> ''
    ) AS lines
    FROM landing_files
)"""

LANDING_RECORDS_SQL = rf"""(
    WITH lines AS (
        SELECT file_name, arrived_at, unnest(lines[2:]) AS line FROM {LANDING_LINES_SQL}
        WHERE suffix(file_name, '.csv')
    ), split AS (
        SELECT *, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda v: nullif(if(regexp_full_match(v, '".*"'), replace(v[2:-2], '""', '"'), v), '')
        ) AS f
        FROM lines
    )
    SELECT file_name, arrived_at, f[1] AS user_id, f[2] AS event_type, f[3] AS product_id,
        f[4] AS product_name, f[5] AS product_category,
        try_cast(if(regexp_full_match(f[6], '[+-]?(\d+\.?\d*|\.\d+)'), f[6], NULL) AS DECIMAL(10,2)) AS price,
        try_strptime(f[7], '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS event_timestamp,
        f[8] AS session_id, f[9] AS device_type,
        CASE WHEN len(f) <> 9 OR (f[6] IS NOT NULL AND price IS NULL)
            OR (f[7] IS NOT NULL AND event_timestamp IS NULL) THEN line END AS corrupt_record
    FROM split
)"""

VALID_RECORDS_SQL = f"(SELECT * FROM {LANDING_RECORDS_SQL} WHERE {IS_VALID_SQL})"
