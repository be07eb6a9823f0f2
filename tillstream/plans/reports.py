"""Count, revenue and latency reports for the stored events."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.events import is_real_user
from tillstream.operators import latency, reports, revenue
from tillstream.plans.inputs import stored_events

EVENT_SUMMARY_SQL = """
SELECT event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users, avg(price) AS avg_price,
    event_timestamp::DATE AS event_date
FROM user_events GROUP BY ALL
"""


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary view: event count, distinct users and mean price by event type and date."""
    return reports.define_summary_view(stored_events(spark, data_dir))


EVENT_COUNT_SQL = """
SELECT count(*) AS event_count, count(*) FILTER (user_id LIKE 'user_%') AS user_event_count FROM user_events
"""


def event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored events, both including and excluding test accounts."""
    return reports.event_count(stored_events(spark, data_dir))


EVENTS_BY_TYPE_SQL = """
SELECT event_type, count(*) AS event_count FROM user_events WHERE user_id LIKE 'user_%' GROUP BY ALL
"""


def events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type, excluding test accounts."""
    return reports.events_by_type(stored_events(spark, data_dir).filter(is_real_user()))


EVENT_TYPE_SHARE_SQL = """
SELECT event_type, count(*) AS event_count, 100 * count(*) / (SELECT count(*) FROM user_events) AS pct
FROM user_events GROUP BY event_type
"""


def event_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event type's percentage of all events."""
    return reports.event_type_share(stored_events(spark, data_dir))


EVENTS_PER_HOUR_SQL = """
SELECT date_trunc('hour', event_timestamp) AS hour, count(*) AS event_count FROM user_events GROUP BY ALL
"""


def events_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per event-time hour, in chronological order."""
    return reports.events_per_hour(stored_events(spark, data_dir))


LATEST_INSERTS_SQL = (
    "SELECT event_id, inserted_at FROM user_events ORDER BY event_id DESC LIMIT 5"
)


def latest_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insert times of the five events with the highest IDs, as a freshness check."""
    return reports.latest_inserts(stored_events(spark, data_dir))


HOURLY_TRAFFIC_ANOMALIES_SQL = f"""
WITH counts AS ({EVENTS_PER_HOUR_SQL}),
hours AS (SELECT DISTINCT hour + to_hours(24 * unnest(range(8))) AS hour FROM counts),
history AS (SELECT hour, hour - to_hours(24 * unnest(range(1, 8))) AS earlier FROM hours),
baselines AS (
    SELECT h.hour, median(coalesce(c.event_count, 0))::BIGINT AS baseline
    FROM history h LEFT JOIN counts c ON c.hour = h.earlier GROUP BY ALL
),
assessed AS (SELECT hour, coalesce(event_count, 0) AS n, baseline FROM baselines LEFT JOIN counts USING (hour))
SELECT hour, n AS event_count, baseline,
    CASE WHEN baseline = 0 THEN 'unknown' WHEN n > 3 * baseline THEN 'spike'
        WHEN 3 * n < baseline THEN 'drop' ELSE 'normal' END AS verdict
FROM assessed WHERE n + baseline > 0 AND hour <= (SELECT max(hour) FROM counts)
"""


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag traffic spikes and drops against the median for the same hour over the previous seven days."""
    return reports.traffic_anomalies(stored_events(spark, data_dir))


REVENUE_BY_CATEGORY_SQL = """
SELECT product_category, sum(price)::DECIMAL(20,2) AS revenue,
    rank() OVER (ORDER BY sum(price) DESC NULLS FIRST)::INT AS revenue_rank
FROM user_events WHERE event_type = 'purchase' GROUP BY product_category
"""


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product category in descending order."""
    return revenue.revenue_by_category(stored_events(spark, data_dir)).drop("purchases")


TOP_PRODUCTS_BY_CATEGORY_SQL = """
SELECT product_category,
    row_number() OVER (PARTITION BY product_category ORDER BY sum(price) DESC, product_id)::INT AS place,
    product_id, count(*) AS purchases, sum(price)::DECIMAL(20,2) AS revenue,
    sum(price)::DOUBLE / nullif(sum(sum(price)) OVER (PARTITION BY product_category), 0) AS revenue_share
FROM user_events WHERE event_type = 'purchase' AND price IS NOT NULL
GROUP BY product_category, product_id QUALIFY place <= 10
"""


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return revenue.top_products(stored_events(spark, data_dir))


DAILY_REVENUE_TREND_SQL = """
WITH days AS (
    SELECT product_category, event_timestamp::DATE AS event_date, sum(price)::DECIMAL(20,2) AS revenue
    FROM user_events WHERE event_type = 'purchase' AND price IS NOT NULL GROUP BY ALL
)
SELECT d.product_category, d.event_date, d.revenue,
    (d.revenue - sum(if(e.event_date = d.event_date - 1, e.revenue, 0)))::DECIMAL(20,2) AS day_change,
    sum(if(e.event_date > d.event_date - 7, e.revenue, 0))::DECIMAL(20,2) AS revenue_7d,
    sum(e.revenue)::DECIMAL(20,2) AS running_revenue
FROM days d JOIN days e
    ON e.product_category IS NOT DISTINCT FROM d.product_category AND e.event_date <= d.event_date
GROUP BY d.product_category, d.event_date, d.revenue
"""


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category with its day-over-day change, rolling seven-day total and running total."""
    return revenue.daily_trend(stored_events(spark, data_dir))


REVENUE_CUBE_SQL = """
SELECT grouping(event_date, product_category, device_type)::INT AS rolled_up, event_date, product_category,
    device_type, count(*) AS purchases, count(DISTINCT user_id) AS buyers, sum(price)::DECIMAL(20,2) AS revenue
FROM (SELECT *, event_timestamp::DATE AS event_date FROM user_events WHERE event_type = 'purchase')
GROUP BY CUBE (event_date, product_category, device_type) HAVING count(*) > 0
"""


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, buyers and revenue by date, category and device, including all subtotals."""
    return revenue.revenue_cube(stored_events(spark, data_dir))


_LATENCIES_SQL = """(
    SELECT *, (epoch_us(inserted_at) - epoch_us(event_timestamp)) / 1e6 AS latency
    FROM user_events WHERE inserted_at IS NOT NULL
)"""

LATENCY_STATS_SQL = f"""
SELECT 'all' AS scope, count(*) AS measured_rows, min(latency) AS min_s, max(latency) AS max_s,
    avg(latency) AS avg_s
FROM {_LATENCIES_SQL}
UNION ALL
SELECT 'users', count(*), min(latency), max(latency), avg(latency)
FROM {_LATENCIES_SQL} WHERE user_id LIKE 'user_%'
"""


def latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and mean event-to-insert latency, for all rows and for real users only."""
    return latency.latency_stats(stored_events(spark, data_dir))


LATENCY_PERCENTILES_BY_HOUR_SQL = f"""
SELECT hour, n AS measured_rows, rising[(50 * n + 99) // 100] AS p50_s, rising[(95 * n + 99) // 100] AS p95_s,
    rising[(99 * n + 99) // 100] AS p99_s, rising[n] AS max_s
FROM (
    SELECT date_trunc('hour', inserted_at) AS hour, count(*) AS n, list(latency ORDER BY latency) AS rising
    FROM {_LATENCIES_SQL} GROUP BY ALL
)
"""


def latency_percentiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact p50, p95, p99 and max ingest latency per hour."""
    return latency.hourly_percentiles(stored_events(spark, data_dir))


INGEST_OUTAGES_SQL = """
SELECT last_before, resumed_at, (epoch_us(resumed_at) - epoch_us(last_before)) / 1e6 AS gap_s, catch_up_rows,
    oldest_event_at
FROM (
    SELECT lag(inserted_at) OVER (ORDER BY inserted_at) AS last_before, inserted_at AS resumed_at,
        count(*) AS catch_up_rows, min(event_timestamp) AS oldest_event_at
    FROM user_events WHERE inserted_at IS NOT NULL GROUP BY inserted_at
) WHERE gap_s > 1800
"""


def ingest_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 30 minutes between inserts and summarize the catch-up write after each."""
    return latency.ingest_outages(stored_events(spark, data_dir))
