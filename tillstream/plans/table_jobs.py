"""Append, merge, lookup and maintenance jobs for the event table."""

import logging
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import DAY, HOUR, time_bucket_index
from tillstream.functions.events import sum_prices
from tillstream.jobs import inserts, maintenance, merge
from tillstream.jobs.repair import repair
from tillstream.operators.reports import summary_changes
from tillstream.operators.validation import with_inserted_at, validate_feed
from tillstream.plans.inputs import (
    FIELDS_SQL,
    IS_OVERLONG_SQL,
    IS_VALID_SQL,
    VALID_FEED_SQL,
    VALID_RECORDS_SQL,
    create_empty_table,
    create_keyed_table,
    read_recorded_feed,
    restore_landing,
    stored_events,
    create_populated_table,
)
from tillstream.schema import EVENT_FIELDS, FILE_NAME, STORED_FIELDS
from tillstream.sources.datasets import read_table
from tillstream.sources.event_table import EventTable
from tillstream.sources.tables import DatedTable
from tillstream.workspace import materialize, create_scratch_dir

log = logging.getLogger("tables")

SECOND_APPEND_FROM = datetime(2025, 3, 24, tzinfo=UTC)
FIRST_SUMMARY_AT = datetime(2025, 4, 7, 12, tzinfo=UTC)
LOOKUP_SINCE = datetime(2025, 3, 14, 17, 30, tzinfo=UTC)
LOOKUP_UNTIL = datetime(2025, 3, 15, 2, tzinfo=UTC)
LOOKUP_CATEGORY = "Cycling"

EVENT_TABLE_APPEND_SQL = f"""
SELECT 0 AS append_no, user_id, event_type, product_id, event_timestamp, inserted_at FROM user_events
UNION ALL
SELECT if(arrived_at < '{SECOND_APPEND_FROM}', 1, 2), user_id, event_type, product_id, event_timestamp, arrived_at
FROM {VALID_FEED_SQL}
"""


def event_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's valid events to the table in two loads with increasing event IDs."""
    table = create_populated_table(stored_events(spark, data_dir))
    valid_df = validate_feed(read_recorded_feed(spark, data_dir))
    in_first_append = F.col("arrived_at") < SECOND_APPEND_FROM
    append_no = F.lit(0)
    for predicate in (in_first_append, ~in_first_append):
        append_no += (F.col("load_no") > table.state().load_no).cast("int")
        table.append(valid_df.filter(predicate))
    output_cols = (
        "user_id",
        "event_type",
        "product_id",
        "event_timestamp",
        "inserted_at",
    )
    return table.read().select("event_id", append_no.alias("append_no"), *output_cols)


EVENT_TABLE_SETUP_SQL = f"""
SELECT statement_id, row_no, {FIELDS_SQL}, if(sets_inserted_at, inserted_at, issued_at) AS inserted_at
FROM (SELECT *, issued_at AS event_timestamp FROM direct_inserts)
QUALIFY NOT bool_or(user_id IS NULL OR event_type IS NULL OR product_id IS NULL OR {IS_OVERLONG_SQL})
    OVER (PARTITION BY statement_id)
"""


def event_table_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the table and its summary view, run the manual INSERT statements and return the inserted rows.

    The temp view ``refused_statements`` lists rejected statements and the columns that violate a constraint.
    """
    statements_df = read_table(spark, data_dir, "direct_inserts")
    lineage_schema = statements_df.select("statement_id", "row_no").schema
    existing_df = stored_events(spark, data_dir).withColumns(
        dict.fromkeys(lineage_schema.names, F.lit(None))
    )
    path = create_populated_table(existing_df, lineage_schema.fields).folder.path

    table = EventTable(spark, path).create(lineage_schema.fields)
    table.define_summary_view()
    initial_load_no = table.state().load_no
    rejected_df = inserts.filter_rejected_writes(
        inserts.run_statements(table, statements_df)
    )
    rejected_df.createOrReplaceTempView("refused_statements")
    log.info("Refused %d statements", rejected_df.count())
    return table.read(after=initial_load_no).select(
        *lineage_schema.names, *STORED_FIELDS
    )


COLUMN_CONTRACT_SQL = f"""
SELECT batch_id, count(*) AS offered_rows,
    count(*) FILTER (user_id IS NULL OR event_type IS NULL OR product_id IS NULL OR event_timestamp IS NULL)
        AS null_rows,
    count(*) FILTER ({IS_OVERLONG_SQL}) AS overlong_rows,
    concat_ws(',',
        max('device_type') FILTER (length(device_type) > 50),
        max('event_timestamp') FILTER (event_timestamp IS NULL),
        max('event_type') FILTER (event_type IS NULL OR length(event_type) > 20),
        max('product_category') FILTER (length(product_category) > 100),
        max('product_id') FILTER (product_id IS NULL OR length(product_id) > 50),
        max('product_name') FILTER (length(product_name) > 200),
        max('session_id') FILTER (length(session_id) > 100),
        max('user_id') FILTER (user_id IS NULL OR length(user_id) > 50)
    ) AS broken_columns,
    if(broken_columns = '', offered_rows, 0) AS stored_rows
FROM incoming_events GROUP BY batch_id
"""


def column_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert unvalidated batches into an empty table, rejecting the whole batch on any constraint violation."""
    feed_df = read_recorded_feed(spark, data_dir)
    table = create_empty_table(spark, [feed_df.schema["batch_id"]])
    write_results_df = inserts.insert_valid_writes(
        table, with_inserted_at(feed_df, "arrived_at"), "batch_id"
    )
    stored_counts_df = (
        table.read().groupBy("batch_id").agg(F.count("*").alias("stored_rows"))
    )
    return write_results_df.join(stored_counts_df, "batch_id", "left").fillna(
        0, "stored_rows"
    )


EVENT_LOOKUP_SQL = f"""
WITH stored AS (SELECT event_id, {FIELDS_SQL}, inserted_at FROM user_events)
SELECT 'user' AS lookup, * FROM stored WHERE user_id = (SELECT arg_max(user_id, event_id) FROM stored)
UNION ALL SELECT 'type', * FROM stored WHERE event_type = 'purchase'
UNION ALL SELECT 'time', * FROM stored
    WHERE event_timestamp >= '{LOOKUP_SINCE}' AND event_timestamp < '{LOOKUP_UNTIL}'
UNION ALL SELECT 'category', * FROM stored WHERE product_category = '{LOOKUP_CATEGORY}'
"""


def event_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up stored events by user, type, time range and category, and union the results."""
    table = create_populated_table(stored_events(spark, data_dir))
    latest_user_id = table.read().agg(F.max_by("user_id", "event_id")).first()[0]
    lookups = {
        "user": table.find(user_id=latest_user_id),
        "type": table.find(event_type="purchase"),
        "time": table.find(since=LOOKUP_SINCE, until=LOOKUP_UNTIL),
        "category": table.find(product_category=LOOKUP_CATEGORY),
    }
    labeled_dfs = (
        df.select(F.lit(name).alias("lookup"), *STORED_FIELDS)
        for name, df in lookups.items()
    )
    return reduce(DataFrame.union, labeled_dfs)


INSERT_IF_ABSENT_SQL = f"""
SELECT batch_id, row_no, event_key,
    CASE WHEN NOT ok THEN 'invalid' WHEN event_key IS NULL THEN 'no_key'
        WHEN event_key IN (SELECT event_key FROM keyed_events) THEN 'already_stored'
        WHEN row_number() OVER (PARTITION BY event_key, ok ORDER BY arrived_at, batch_id, row_no) = 1
        THEN 'inserted' ELSE 'repeat' END AS outcome
FROM (SELECT DISTINCT *, {IS_VALID_SQL} AS ok FROM incoming_events)
"""


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid events with new keys into the keyed table and return the outcome for each feed row."""
    table = create_keyed_table(spark, data_dir)
    feed_df = read_recorded_feed(spark, data_dir)
    existing_df = table.read()
    merge.insert_new_keys(table, validate_feed(feed_df))
    return merge.classify_insert_outcomes(feed_df, existing_df)


UPSERT_CORRECTED_EVENTS_SQL = f"""
WITH stored AS (SELECT event_key, {FIELDS_SQL}, inserted_at FROM keyed_events),
newest AS (
    SELECT event_key, {FIELDS_SQL}, arrived_at AS inserted_at FROM {VALID_FEED_SQL} WHERE event_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY arrived_at DESC, batch_id DESC, row_no DESC) = 1
),
differing AS (SELECT * EXCLUDE inserted_at FROM newest EXCEPT SELECT * EXCLUDE inserted_at FROM stored),
changes AS (
    SELECT n.*, if(s.event_key IS NULL, 'inserted', 'updated') AS action
    FROM newest n LEFT JOIN stored s ON s.event_key = n.event_key
    WHERE n.event_key IN (SELECT event_key FROM differing) AND coalesce(s.inserted_at < n.inserted_at, true)
)
FROM changes UNION ALL SELECT *, 'unchanged' FROM stored ANTI JOIN changes USING (event_key)
"""


def upsert_corrected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert redelivered and corrected events into the keyed table, keeping the latest version per key."""
    table = create_keyed_table(spark, data_dir)
    actions_df = merge.upsert_latest(
        table, validate_feed(read_recorded_feed(spark, data_dir))
    )
    table.remove_superseded()
    merged_df = (
        table.read().join(actions_df, "event_key", "left").fillna("unchanged", "action")
    )
    return merged_df.select("event_key", *EVENT_FIELDS, "inserted_at", "action")


REPLAY_DUPLICATE_CLEANUP_SQL = f"""
SELECT event_id, min(event_id) OVER same AS kept_event_id, count(*) OVER same AS copies FROM user_events
WINDOW same AS (PARTITION BY {FIELDS_SQL}, inserted_at) QUALIFY event_id > kept_event_id
"""


def replay_duplicate_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete and return the duplicates created by replayed batches."""
    table = create_populated_table(stored_events(spark, data_dir))
    duplicates_df = maintenance.remove_replayed_copies(table)
    table.remove_superseded()
    return duplicates_df


EVENT_TABLE_REPAIR_SQL = f"""
WITH stored AS (
    SELECT *, row(file_name, {FIELDS_SQL}) AS event, row_number() OVER (PARTITION BY event ORDER BY event_id) AS copy
    FROM loaded_events
), expected AS (
    SELECT *, row(file_name, {FIELDS_SQL}) AS event, row_number() OVER (PARTITION BY event) AS copy
    FROM {VALID_RECORDS_SQL} WHERE NOT {IS_OVERLONG_SQL}
)
SELECT event_id AS kept_event_id, file_name, {FIELDS_SQL}, inserted_at
FROM stored SEMI JOIN expected USING (event, copy)
UNION ALL
SELECT event_id, file_name, {FIELDS_SQL}, inserted_at
FROM stored ANTI JOIN (SELECT file_name FROM landing_files WHERE suffix(file_name, '.csv')) USING (file_name)
UNION ALL
SELECT NULL, file_name, {FIELDS_SQL}, arrived_at FROM expected ANTI JOIN stored USING (event, copy)
"""


def event_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing events from the landing files, remove duplicate or altered rows and return the table."""
    landing, _ = restore_landing(spark, data_dir)
    table = create_populated_table(
        read_table(spark, data_dir, "loaded_events"), [FILE_NAME]
    )
    retained_event_id = F.when(
        F.col("event_id") <= table.state().last_id, F.col("event_id")
    )
    repair(table, landing, clock="arrived_at")
    table.remove_superseded()
    return table.read().select(
        "event_id",
        retained_event_id.alias("kept_event_id"),
        "file_name",
        *EVENT_FIELDS,
        "inserted_at",
    )


PURGE_TEST_ROWS_SQL = """
SELECT event_timestamp::DATE AS event_date, count(*) FILTER (user_id LIKE 'user_%') AS kept_rows,
    count(*) FILTER (user_id NOT LIKE 'user_%') AS deleted_rows,
    (sum(price) FILTER (user_id LIKE 'user_%'))::DECIMAL(20,2) AS kept_price_total
FROM user_events GROUP BY ALL
"""


def purge_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete test account rows from the table and report retained and deleted row counts per date."""
    table = create_populated_table(stored_events(spark, data_dir))
    counts_before_df = materialize(table.read().groupBy("event_date").count())
    maintenance.purge_test_rows(table)
    table.remove_superseded()
    agg_exprs = (
        F.count("*").alias("kept_rows"),
        sum_prices().alias("kept_price_total"),
    )
    daily_stats_df = counts_before_df.join(
        table.read().groupBy("event_date").agg(*agg_exprs), "event_date", "left"
    ).fillna(0, "kept_rows")
    deleted_count = F.col("count") - F.col("kept_rows")
    return daily_stats_df.select(
        "event_date",
        "kept_rows",
        deleted_count.alias("deleted_rows"),
        "kept_price_total",
    )


EVENT_SUMMARY_REFRESH_SQL = f"""
SELECT event_type, event_timestamp::DATE AS event_date, count(*) AS event_count,
    count(DISTINCT user_id) AS unique_users, avg(price) AS avg_price,
    CASE count(*) FILTER (inserted_at >= '{FIRST_SUMMARY_AT}')
        WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS action
FROM user_events GROUP BY ALL
"""


def event_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the daily summary, append newer events and incrementally refresh the affected dates."""
    events_df = stored_events(spark, data_dir)
    is_new = F.isnotnull("inserted_at") & (F.col("inserted_at") >= FIRST_SUMMARY_AT)
    table = create_populated_table(events_df.filter(~is_new))
    summary_table = DatedTable(spark, create_scratch_dir(spark, "summary"))
    maintenance.refresh_summary(table, summary_table)
    summary_before_df = summary_table.read()
    table.append(events_df.filter(is_new))
    maintenance.refresh_summary(table, summary_table)
    return summary_changes(summary_before_df, summary_table.read())


EVENT_TABLE_COMPACTION_SQL = """
SELECT event_timestamp::DATE AS event_date, count(*) AS event_count, min(event_id) AS min_event_id,
    max(event_id) AS max_event_id, sum(price)::DECIMAL(20,2) AS price_total
FROM user_events GROUP BY ALL
"""


def event_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events in one append per six-hour range of the day, then compact each date partition."""
    events_df = stored_events(spark, data_dir)
    table = create_empty_table(spark)
    hour_of_day = time_bucket_index("event_timestamp", HOUR) - 24 * time_bucket_index(
        "event_timestamp", DAY
    )
    for start_hour in range(0, 24, 6):
        table.append(events_df.filter(hour_of_day.between(start_hour, start_hour + 5)))

    def count_files(output_col: str) -> DataFrame:
        return materialize(
            maintenance.files_per_date(table.read()).select(
                "event_date", F.col("files").alias(output_col)
            )
        )

    files_before_df = count_files("files_before")
    maintenance.compact(table)
    table.remove_superseded()
    by_date = table.read().groupBy("event_date")
    daily_stats_df = by_date.agg(
        F.count("*").alias("event_count"),
        F.min("event_id").alias("min_event_id"),
        F.max("event_id").alias("max_event_id"),
        sum_prices().alias("price_total"),
    )
    return daily_stats_df.join(files_before_df, "event_date").join(
        count_files("files_after"), "event_date"
    )
