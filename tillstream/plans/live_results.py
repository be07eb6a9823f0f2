"""Final state of each streaming result after the recorded feed has been fully replayed."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans.inputs import (
    FIELDS_SQL,
    IS_VALID_SQL,
    MICRO_BATCHES,
    VALID_FEED_SQL,
    prepare_feed_replay,
)
from tillstream.streaming.aggregates import (
    CategoryRevenue,
    DailySummary,
    HourlyCounts,
    TrendingProducts,
    UserTotals,
)
from tillstream.streaming.alerts import RejectAlerts
from tillstream.streaming.dedup import DistinctEvents
from tillstream.streaming.journeys import UserVisits, ViewPurchasePairs
from tillstream.streaming.live import StreamingResult
from tillstream.streaming.runner import monitor_query
from tillstream.workspace import create_scratch_dir


def _run_streaming_result(
    spark: SparkSession,
    data_dir: str,
    kind: type[StreamingResult],
    restart: bool = False,
) -> StreamingResult:
    """Replay the recorded feed into a new ``kind`` instance. If ``restart`` is set, stop halfway and resume."""
    replay, settings = prepare_feed_replay(spark, data_dir)
    result = kind(spark, create_scratch_dir(spark, "result"), settings)
    for num_batches in (MICRO_BATCHES // 2, None) if restart else (None,):
        replay.deliver(num_batches)
        monitor_query(result.start(replay.stream()))
    return result


STREAM_EVENTS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', event_timestamp) AS hour, count(*) AS event_count FROM {VALID_FEED_SQL} GROUP BY ALL
"""


def stream_events_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour, including events that arrive up to a day late."""
    return _run_streaming_result(spark, data_dir, HourlyCounts).read()


STREAM_EVENT_SUMMARY_SQL = f"""
SELECT event_type, event_timestamp::DATE AS event_date, count(*) AS event_count, avg(price) AS avg_price
FROM {VALID_FEED_SQL} GROUP BY ALL
"""


def stream_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary with an approximate distinct user count."""
    return _run_streaming_result(spark, data_dir, DailySummary).read()


STREAM_REVENUE_BY_CATEGORY_SQL = f"""
SELECT product_category, count(*) AS purchases, sum(price)::DECIMAL(20,2) AS revenue,
    max(event_timestamp) AS last_purchase_at
FROM {VALID_FEED_SQL} WHERE event_type = 'purchase' GROUP BY ALL
"""


def stream_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running revenue per category, preserving state across a restart."""
    return _run_streaming_result(spark, data_dir, CategoryRevenue, restart=True).read()


STREAM_USER_TOTALS_SQL = f"""
SELECT user_id, count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    (sum(price) FILTER (event_type = 'purchase'))::DECIMAL(20,2) AS revenue,
    min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
    last(product_id ORDER BY event_timestamp, batch_id, row_no) AS last_product_id
FROM {VALID_FEED_SQL} GROUP BY ALL
"""


def stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile row per user, handling late events and preserving state across a restart."""
    return _run_streaming_result(spark, data_dir, UserTotals, restart=True).read()


STREAM_TRENDING_PRODUCTS_SQL = f"""
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id)::INT AS place,
    product_id, count(*) AS views
FROM (
    SELECT product_id,
        time_bucket(INTERVAL 15 MINUTE, event_timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {VALID_FEED_SQL} WHERE event_type = 'view'
) GROUP BY window_start, product_id QUALIFY place <= 3
"""


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed products per one-hour window, sliding every 15 minutes."""
    return _run_streaming_result(spark, data_dir, TrendingProducts).read()


STREAM_DEDUP_EVENTS_SQL = f"""
SELECT event_key, batch_id, row_no, {FIELDS_SQL} FROM {VALID_FEED_SQL} WHERE event_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_key, event_timestamp ORDER BY arrived_at, batch_id, row_no) = 1
"""


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid events by event key and timestamp."""
    return _run_streaming_result(spark, data_dir, DistinctEvents).read()


STREAM_USER_VISITS_SQL = f"""
WITH marked AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp)
        > INTERVAL 30 MINUTE AS after_pause
    FROM {VALID_FEED_SQL}
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit
    FROM marked
)
SELECT user_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS event_count,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    (sum(price) FILTER (event_type = 'purchase'))::DECIMAL(20,2) AS revenue
FROM numbered GROUP BY user_id, visit
"""


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits using a 30-minute inactivity gap."""
    return _run_streaming_result(spark, data_dir, UserVisits).read()


STREAM_VIEW_PURCHASE_JOIN_SQL = f"""
WITH events AS (SELECT DISTINCT * FROM {VALID_FEED_SQL})
SELECT p.batch_id AS purchase_batch_id, p.row_no AS purchase_row_no, v.batch_id AS view_batch_id,
    v.row_no AS view_row_no, session_id, product_id,
    (epoch_us(p.event_timestamp) - epoch_us(v.event_timestamp)) / 1e6 AS seconds_between
FROM events p JOIN events v USING (session_id, product_id)
WHERE p.event_type = 'purchase' AND v.event_type = 'view' AND seconds_between BETWEEN 0 AND 1800
"""


def stream_view_purchase_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join purchases to views of the same product in the preceding 30 minutes, regardless of arrival order."""
    return _run_streaming_result(spark, data_dir, ViewPurchasePairs).read()


STREAM_REJECT_ALERTS_SQL = f"""
SELECT date_trunc('hour', arrived_at) AS hour, count(*) AS input_rows,
    count(*) FILTER (NOT {IS_VALID_SQL}) AS rejected_rows, rejected_rows / input_rows AS reject_rate
FROM incoming_events GROUP BY 1 HAVING 5 * rejected_rows > input_rows
"""


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each hour in which validation rejected more than 20% of the input rows."""
    alerts = _run_streaming_result(spark, data_dir, RejectAlerts)
    alerts.finish()
    return alerts.read()
