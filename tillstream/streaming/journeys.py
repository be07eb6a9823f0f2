"""Streaming user journeys: sessionization and view-to-purchase attribution."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import (
    format_interval,
    seconds_between,
    time_bucket_index,
)
from tillstream.functions.events import MONEY_TYPE, is_purchase, is_view
from tillstream.schema import FEED_ROW
from tillstream.streaming import runner
from tillstream.streaming.live import StreamingResult


class UserVisits(StreamingResult):
    """Sessionizes each user's events into visits, which end after more than 30 minutes of inactivity.

    A visit stays in the state store while a late event could still extend it or merge it with another.
    It is then appended to the table and evicted from state.
    """

    pause = timedelta(minutes=30)

    def derive(self, feed: DataFrame) -> DataFrame:
        return self._present(
            self._watermarked(self._valid(feed))
            .groupBy(
                F.session_window("event_timestamp", format_interval(self.pause)),
                "user_id",
            )
            .agg(*(expr.alias(name) for name, expr in self._measures().items()))
        )

    def closed(self) -> DataFrame:
        """Return the finalized visits."""
        return super().read()

    def still_open(self) -> DataFrame:
        """Return the open visits from the state store, as of the last completed micro-batch."""
        columns = ["session_window", "user_id", *self._measures()]
        return self._present(
            runner.read_checkpoint_state(
                self.spark, self.settings.checkpoint, columns
            ).select("value.*")
        )

    def read(self) -> DataFrame:
        """Return all visits, closed and open. The result is only consistent between micro-batches."""
        return self.closed().unionByName(self.still_open())

    @staticmethod
    def _measures() -> dict[str, Column]:
        # Each aggregation buffer holds a single value, so the checkpointed state has the same columns as the result.
        return {
            "started_at": F.min("event_timestamp"),
            "ended_at": F.max("event_timestamp"),
            "event_count": F.count("*"),
            "purchases": F.count_if(is_purchase()),
            "cents": F.sum(F.when(is_purchase(), (F.col("price") * 100).cast("long"))),
        }

    @staticmethod
    def _present(visits: DataFrame) -> DataFrame:
        revenue = (F.col("cents").cast("decimal(20,0)") / 100).cast(MONEY_TYPE)
        return visits.withColumn("revenue", revenue).drop("session_window", "cents")


class ViewPurchasePairs(StreamingResult):
    """Joins each purchase to views of the same product in the same session during the preceding 30 minutes.

    Either side may arrive first. The join key includes ``lane``, a salted time bucket of that length. Each view is
    stored once, under a single salt of its bucket. Purchases are rarer, so each is replicated to ``lanes`` keys:
    every salt of its own bucket and of the previous one. Bucketing spreads a long-running session across tasks and
    avoids comparing a purchase with a whole day of views. Salting reduces skew from a burst within one bucket.
    ``lanes`` must not change for an existing checkpoint.
    """

    within = timedelta(minutes=30)
    lanes = 8

    def derive(self, feed: DataFrame) -> DataFrame:
        join_keys = ("session_id", "product_id")
        bucket = time_bucket_index("event_timestamp", self.within)
        valid_events = self._valid(feed).filter(F.isnotnull("session_id"))

        def build_join_side(condition: Column) -> DataFrame:
            events = valid_events.filter(condition).select(
                *join_keys, "event_timestamp", *FEED_ROW
            )
            return _drop_stream_duplicates(self._watermarked(events))

        num_salts = math.ceil(self.lanes / 2)
        salted_bucket = bucket * num_salts + F.pmod(F.hash(*FEED_ROW), F.lit(num_salts))
        candidate_buckets = F.sequence(
            (bucket - 1) * num_salts, (bucket + 1) * num_salts - 1
        )
        purchases = (
            build_join_side(is_purchase())
            .withColumn("lane", F.explode(candidate_buckets))
            .alias("purchase")
        )
        views = (
            build_join_side(is_view()).withColumn("lane", salted_bucket).alias("view")
        )
        viewed_at = F.col("view.event_timestamp")
        purchased_at = F.col("purchase.event_timestamp")
        key_conditions = [
            F.col(f"purchase.{key}") == F.col(f"view.{key}")
            for key in (*join_keys, "lane")
        ]
        time_condition = purchased_at.between(viewed_at, viewed_at + F.lit(self.within))
        return purchases.join(views, [*key_conditions, time_condition]).select(
            *(
                F.col(f"{side}.{name}").alias(f"{side}_{name}")
                for side in ("purchase", "view")
                for name in FEED_ROW
            ),
            *(f"purchase.{name}" for name in join_keys),
            seconds_between(viewed_at, purchased_at).alias("seconds_between"),
        )


def _drop_stream_duplicates(stream: DataFrame) -> DataFrame:
    """Deduplicate feed rows in two stages to avoid skew.

    On a stream, ``dropDuplicates`` sends all duplicates of a row to one task. Deduplicating per input partition
    first spreads a hot key across tasks, so only one row per partition reaches the final stage.
    """
    dedup_keys = [*FEED_ROW, "event_timestamp"]
    partially_deduped = stream.withColumn(
        "split", F.spark_partition_id()
    ).dropDuplicates([*dedup_keys, "split"])
    return partially_deduped.drop("split").dropDuplicates(dedup_keys)
