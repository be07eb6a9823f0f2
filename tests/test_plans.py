"""Tests that every plan expressible in SQL matches DuckDB's result on the same tables."""

import pytest
from tillstream.plans.index import all_plans, get_reference_sql

PLANS = all_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if get_reference_sql(plan)]

UNIQUE_IDS_SQL = "SELECT count(DISTINCT event_id) = count(*)"
NEW_IDS_ABOVE_OLD_SQL = f"""
    {UNIQUE_IDS_SQL} AND min(event_id) FILTER (is_new) > max(old_id) AND bool_and(event_id = old_id)
    FROM result LEFT JOIN (SELECT event_key, event_id AS old_id FROM keyed_events) USING (event_key)
"""


@pytest.mark.parametrize("name", [name for name in PLANS if name not in PLANS_WITH_SQL])
def test_plans_without_sql_accept_empty_tables(spark, no_data, name):
    assert PLANS[name](spark, no_data).toArrow().num_rows == (
        name in ("batch_time_model", "live_ingest_latency")
    )
