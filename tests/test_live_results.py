"""Tests for stateful streams, run one micro-batch at a time and restarted from the checkpoint between batches."""

import pytest

from tests.building import noon_plus, make_event, feed, rows
from tillstream.sources.replay import FeedReplay
from tillstream.streaming import runner
from tillstream.streaming.alerts import RejectAlerts
from tillstream.streaming.dedup import DistinctEvents
from tillstream.streaming.journeys import UserVisits, ViewPurchasePairs

NEXT_NOON = noon_plus(days=1)


def make_on_time_event(event_time, **overrides):
    """Build an event whose arrival time equals its event time."""
    return make_event(event_timestamp=event_time, arrived_at=event_time, **overrides)


@pytest.fixture
def settings(tmp_path):
    return runner.StreamSettings(
        checkpoint=f"{tmp_path}/progress", trigger_interval=None, state_partitions=2
    )


def run(query) -> int:
    """Run a streaming query to completion and return the number of rows left in its state stores."""
    runner.monitor_query(query)
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_replay_delivers_feed_in_arrival_order(spark, tmp_path, settings):
    events = feed(
        spark,
        *(make_event(arrived_at=noon_plus(minutes=i * 7 % 10)) for i in range(40)),
    )
    replay = FeedReplay(events, tmp_path / "replay")
    batches = []
    replay.deliver()
    run(
        runner.start(
            replay.stream(),
            lambda batch_df, _: batches.append(rows(batch_df, "arrived_at", "row_no")),
            settings,
        )
    )
    assert len(batches) == 4
    assert [row for batch in batches for row in sorted(batch)] == sorted(
        rows(events, "arrived_at", "row_no")
    )
