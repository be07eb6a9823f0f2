"""Validation and data quality reports for the recorded feed."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.quarantine import quarantine_rejects, recover_late_events
from tillstream.operators import dedup, drift, validation
from tillstream.operators.validation import validate_feed
from tillstream.plans.inputs import (
    FIELDS_SQL,
    IS_VALID_SQL,
    SCORE_SQL,
    SOUND_BUT_FOR_AGE_SQL,
    VALID_FEED_SQL,
    read_recorded_feed,
)
from tillstream.schema import EVENT_FIELDS, FEED_ROW
from tillstream.sources.tables import ParquetTable
from tillstream.workspace import create_scratch_dir

VALIDATE_EVENTS_SQL = f"""
SELECT batch_id, row_no, {FIELDS_SQL}, arrived_at AS inserted_at, {SCORE_SQL} AS data_quality_score
FROM {VALID_FEED_SQL}
"""


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events with a data quality score and their arrival time as ``inserted_at``."""
    valid_df = validate_feed(read_recorded_feed(spark, data_dir))
    return valid_df.select(
        *FEED_ROW, *EVENT_FIELDS, "inserted_at", "data_quality_score"
    )


QUALITY_HISTOGRAM_SQL = f"""
SELECT batch_id, {SCORE_SQL} AS data_quality_score, count(*) AS event_count FROM {VALID_FEED_SQL} GROUP BY ALL
"""


def quality_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid events by batch and data quality score."""
    return validation.quality_histogram(
        validate_feed(read_recorded_feed(spark, data_dir)), by=["batch_id"]
    )


BATCH_SAMPLE_SQL = f"""
SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY row_no)::INT AS sample_no,
    count(*) OVER (PARTITION BY batch_id) AS valid_rows, row_no, {FIELDS_SQL}, arrived_at AS inserted_at
FROM {VALID_FEED_SQL} QUALIFY sample_no <= 2
"""


def batch_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two valid rows of each batch for debugging."""
    return validation.sample_deliveries(
        validate_feed(read_recorded_feed(spark, data_dir))
    )


DAILY_DATA_QUALITY_SQL = f"""
SELECT arrived_at::DATE AS arrival_date, count(*) AS input_rows, count(*) FILTER (ok) AS valid_rows,
    count(*) FILTER (ok AND price IS NULL) AS no_price, count(*) FILTER (ok AND product_name IS NULL) AS no_name,
    count(*) FILTER (ok AND product_category IS NULL) AS no_category,
    count(*) FILTER (ok AND session_id IS NULL) AS no_session,
    count(*) FILTER (ok AND device_type IS NULL) AS no_device, avg({SCORE_SQL}) FILTER (ok) AS avg_score
FROM (SELECT *, {IS_VALID_SQL} AS ok FROM incoming_events) GROUP BY ALL
"""


def daily_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily input and valid row counts, with completeness metrics for the valid events."""
    return validation.daily_quality(read_recorded_feed(spark, data_dir))


REJECTED_EVENTS_SQL = f"""
SELECT batch_id, row_no, event_key, broken_rules[1] AS first_rule, broken_rules
FROM (
    SELECT *, list_filter([
        CASE WHEN user_id IS NULL OR event_type IS NULL OR product_id IS NULL OR event_timestamp IS NULL
            THEN 'missing_required' END,
        CASE WHEN user_id = '' THEN 'empty_user' END,
        CASE WHEN event_type NOT IN ('view', 'purchase') THEN 'bad_event_type' END,
        CASE WHEN price < 0 THEN 'negative_price' END,
        CASE WHEN device_type NOT IN ('mobile', 'desktop', 'tablet') THEN 'bad_device' END,
        CASE WHEN event_timestamp > arrived_at THEN 'future_time' END,
        CASE WHEN event_timestamp < arrived_at - INTERVAL 24 HOUR THEN 'stale_time' END
    ], lambda name: name IS NOT NULL) AS broken_rules
    FROM incoming_events WHERE NOT {IS_VALID_SQL}
)
"""


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine events that fail validation and return the rules each one violates."""
    quarantine_table = ParquetTable(spark, create_scratch_dir(spark, "quarantine"))
    quarantine_rejects(read_recorded_feed(spark, data_dir), quarantine_table)
    return quarantine_table.read().select(
        *FEED_ROW, "event_key", "first_rule", "broken_rules"
    )


RULE_VIOLATIONS_SQL = f"""
SELECT rule, (SELECT count(*) FROM incoming_events) - count(first_rule) AS passing_rows,
    count(first_rule) AS breaking_rows, count(*) FILTER (first_rule = rule) AS first_reason_rows,
    count(*) FILTER (len(broken_rules) = 1) AS only_reason_rows
FROM unnest([
    'missing_required', 'empty_user', 'bad_event_type', 'negative_price', 'bad_device', 'future_time', 'stale_time'
]) rules(rule)
LEFT JOIN (SELECT *, unnest(broken_rules) AS rule FROM ({REJECTED_EVENTS_SQL})) USING (rule) GROUP BY rule
"""


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each validation rule, count the rows that pass, fail, fail it first and fail only that rule."""
    return validation.rule_violations(read_recorded_feed(spark, data_dir))


LATE_EVENT_RECOVERY_SQL = f"""
SELECT event_timestamp::DATE AS event_date, count(*) FILTER (delay > 86400) AS late_events,
    count(*) FILTER (delay <= 86400) AS timely_events,
    coalesce(sum(price) FILTER (delay > 86400 AND event_type = 'purchase'), 0)::DECIMAL(20,2) AS late_revenue,
    max(delay) AS max_delay_s
FROM (
    SELECT *, (epoch_us(arrived_at) - epoch_us(event_timestamp)) / 1e6 AS delay
    FROM incoming_events WHERE {SOUND_BUT_FOR_AGE_SQL}
) GROUP BY ALL HAVING late_events > 0
"""


def late_event_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events rejected only for arriving late and summarize them by event date."""
    feed_df = read_recorded_feed(spark, data_dir)
    recovered_table = ParquetTable(spark, create_scratch_dir(spark, "late-events"))
    recover_late_events(feed_df, recovered_table)
    return validation.summarize_late_events(
        recovered_table.read(), validate_feed(feed_df)
    )


DEDUP_EVENTS_SQL = f"""
SELECT event_key, batch_id, row_no, arrived_at, {FIELDS_SQL}, count(*) OVER (PARTITION BY event_key) AS copies
FROM incoming_events WHERE event_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY arrived_at, batch_id, row_no) = 1
"""


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by ``event_key``, returning the first arrival and the occurrence count for each key."""
    return dedup.first_per_key(read_recorded_feed(spark, data_dir))


FEED_DISTRIBUTION_DRIFT_SQL = """
WITH counts AS (
    SELECT field, arrived_at::DATE AS day, value, count(*) AS n FROM (
        SELECT arrived_at, unnest(['event_type', 'device_type', 'product_category']) AS field,
            unnest([event_type, device_type, product_category]) AS value
        FROM incoming_events
    ) GROUP BY ALL
), sides AS (
    SELECT field, arrival_date, value, sum(if(day = arrival_date, n, 0))::BIGINT AS own,
        sum(if(day < arrival_date, n, 0))::BIGINT AS earlier
    FROM (SELECT DISTINCT day AS arrival_date FROM counts) JOIN counts ON arrival_date - day BETWEEN 0 AND 7
    GROUP BY ALL
), shares AS (
    SELECT *, (sum(own) OVER whole)::BIGINT AS day_rows, (sum(earlier) OVER whole)::BIGINT AS baseline_rows
    FROM sides WINDOW whole AS (PARTITION BY field, arrival_date)
)
SELECT field, arrival_date, day_rows, baseline_rows,
    sum(abs(own / day_rows - earlier / nullif(baseline_rows, 0))) / 2 AS distance,
    CASE WHEN baseline_rows > 0 THEN count(*) FILTER (earlier = 0) END AS new_values,
    CASE WHEN baseline_rows > 0 THEN sum(if(earlier = 0, own, 0))::BIGINT END AS new_value_rows,
    CASE WHEN baseline_rows > 0 THEN count(*) FILTER (own = 0) END AS vanished_values
FROM shares GROUP BY field, arrival_date, day_rows, baseline_rows
"""


def feed_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in the event type, device and category distributions against the previous seven days."""
    return drift.distribution_drift(read_recorded_feed(spark, data_dir))
