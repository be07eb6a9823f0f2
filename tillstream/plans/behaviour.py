"""Session, user and product analytics over the stored events."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import audience, baskets, catalog, graphs, sessions
from tillstream.plans.inputs import stored_events
from tillstream.sources.datasets import read_table

SESSION_SUMMARY_SQL = """
SELECT session_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
    count(*) AS event_count, count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'purchase') AS purchases, count(DISTINCT user_id) AS users,
    (sum(price) FILTER (event_type = 'purchase'))::DECIMAL(20,2) AS revenue,
    first(product_id ORDER BY event_timestamp, event_id) AS entry_product_id,
    last(product_id ORDER BY event_timestamp, event_id) AS exit_product_id
FROM user_events WHERE session_id IS NOT NULL GROUP BY ALL
"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events into one row per browser session."""
    return sessions.session_summary(stored_events(spark, data_dir))


CONVERSION_FUNNEL_SQL = """
WITH looks AS (
    SELECT * FROM user_events WHERE event_type = 'view' AND session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, product_id ORDER BY event_timestamp, event_id) = 1
), waits AS (
    SELECT product_category, device_type, (
        SELECT min(epoch_us(p.event_timestamp)) FROM user_events p
        WHERE p.event_type = 'purchase' AND p.session_id = l.session_id AND p.product_id = l.product_id
            AND p.event_timestamp >= l.event_timestamp
    ) - epoch_us(l.event_timestamp) AS wait
    FROM looks l
)
SELECT product_category, device_type, count(*) AS looks, count(wait) AS conversions,
    count(wait) / count(*) AS conversion_rate, avg(wait) / 1e6 AS avg_seconds_to_buy
FROM waits GROUP BY ALL
"""


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-session view-to-purchase conversion rate and mean time to purchase per category and device."""
    return sessions.conversion_funnel(stored_events(spark, data_dir))


PURCHASE_LAST_VIEW_SQL = """
WITH views AS (
    SELECT * FROM user_events WHERE event_type = 'view'
    QUALIFY event_id = max(event_id) OVER (PARTITION BY user_id, product_id, event_timestamp)
)
SELECT p.event_id, p.user_id, p.product_id, v.event_id AS view_event_id, v.device_type AS view_device_type,
    (epoch_us(p.event_timestamp) - epoch_us(v.event_timestamp)) / 1e6 AS seconds_since_view
FROM (SELECT * FROM user_events WHERE event_type = 'purchase') p
ASOF LEFT JOIN views v
    ON p.user_id = v.user_id AND p.product_id = v.product_id AND p.event_timestamp >= v.event_timestamp
"""


def purchase_last_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the user's latest preceding view of the product, across sessions and devices."""
    return sessions.attribute_purchases(stored_events(spark, data_dir))


BURST_SESSIONS_SQL = """
SELECT session_id, max(recent) AS peak_events,
    first(event_timestamp ORDER BY recent DESC, event_timestamp) AS peak_at,
    count(*) AS event_count, count(DISTINCT product_id) AS products
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY session_id ORDER BY epoch_us(event_timestamp) RANGE 59999999 PRECEDING
    ) AS recent
    FROM user_events WHERE session_id IS NOT NULL
) GROUP BY session_id HAVING peak_events >= 30
"""


def burst_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect crawler-like sessions with 30 or more events within a minute."""
    return sessions.burst_sessions(stored_events(spark, data_dir))


RETENTION_COHORTS_SQL = """
WITH weeks AS (
    SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (SELECT DISTINCT user_id, date_trunc('week', event_timestamp)::DATE AS week FROM user_events)
), sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(*) AS active_users, cohort_size,
    count(*) / cohort_size AS retention
FROM weeks JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, with users grouped into cohorts by their first active week."""
    return audience.retention_cohorts(stored_events(spark, data_dir))


ROLLING_ACTIVE_USERS_SQL = """
WITH active AS (
    SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, event_timestamp::DATE AS day FROM user_events)
)
SELECT event_date, count(DISTINCT user_id) FILTER (first_day = event_date) AS new_users,
    count(DISTINCT user_id) FILTER (day = event_date) AS users_1d,
    count(DISTINCT user_id) FILTER (day > event_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT day AS event_date FROM active) JOIN active ON day BETWEEN event_date - 27 AND event_date
GROUP BY ALL
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of new users and of 1-, 7- and 28-day active users for each date."""
    return audience.rolling_active_users(stored_events(spark, data_dir))


CATALOG_LOOKUP_SQL = """
SELECT event_id, slot, c.price AS list_price, coalesce(e.price, c.price) AS filled_price,
    e.price - c.price AS price_gap
FROM user_events e LEFT JOIN (
    SELECT * FROM product_catalog QUALIFY slot = min(slot) OVER (PARTITION BY product_category, product_name)
) c USING (product_category, product_name)
"""


def catalog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each event's catalog slot and list price, fill missing prices and compute price differences."""
    return catalog.match_catalog(
        stored_events(spark, data_dir), read_table(spark, data_dir, "product_catalog")
    )


PRODUCT_PRICE_HISTORY_SQL = """
WITH marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (
        PARTITION BY product_id ORDER BY event_timestamp, event_id
    ) AS changes
    FROM user_events WHERE price IS NOT NULL
), numbered AS (
    SELECT *, sum(changes::INT) OVER (PARTITION BY product_id ORDER BY event_timestamp, event_id) AS period
    FROM marked
)
SELECT product_id, period::BIGINT AS period_no, price, min(event_timestamp) AS valid_from,
    lead(min(event_timestamp)) OVER (PARTITION BY product_id ORDER BY period) AS valid_to,
    count(*) AS event_count
FROM numbered GROUP BY product_id, period, price
"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price history (SCD Type 2) from its event prices."""
    return catalog.price_history(stored_events(spark, data_dir))


PRODUCTS_VIEWED_TOGETHER_SQL = """
WITH seen AS (
    SELECT session_id, product_id, count(*) OVER (PARTITION BY product_id) AS sessions
    FROM user_events WHERE event_type = 'view' AND session_id IS NOT NULL GROUP BY session_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions_both,
    a.sessions AS sessions_a, b.sessions AS sessions_b,
    count(*) * (SELECT count(DISTINCT session_id) FROM seen) / (a.sessions * b.sessions) AS lift
FROM seen a JOIN seen b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.sessions, b.sessions HAVING count(*) >= 2
"""


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of products viewed in the same sessions."""
    return baskets.viewed_together(stored_events(spark, data_dir))


FREQUENT_BASKETS_SQL = """
WITH RECURSIVE bought AS (
    SELECT DISTINCT session_id, product_id, count(DISTINCT session_id) OVER () AS n
    FROM user_events WHERE event_type = 'purchase' AND session_id IS NOT NULL
), held AS (
    SELECT session_id, [product_id] AS products, n FROM bought
    QUALIFY count(*) OVER (PARTITION BY product_id) >= greatest(3, n / 5000)
    UNION ALL
    SELECT session_id, list_append(h.products, b.product_id), h.n
    FROM held h JOIN bought b USING (session_id) WHERE b.product_id > h.products[-1]
    QUALIFY count(*) OVER (PARTITION BY h.products, b.product_id) >= greatest(3, h.n / 5000)
)
SELECT products, len(products)::INT AS set_size, count(*) AS baskets, count(*) / n AS support
FROM held GROUP BY products, n
"""


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets, of any size, among products purchased in the same session."""
    return baskets.frequent_baskets(stored_events(spark, data_dir))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of accounts linked by shared sessions."""
    return graphs.linked_user_groups(stored_events(spark, data_dir))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the user navigation graph."""
    return graphs.product_rank(stored_events(spark, data_dir))
