"""Streaming event deduplication with bounded state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.schema import EVENT_FIELDS, FEED_ORDER, FEED_ROW
from tillstream.streaming.live import StreamingResult

DEDUP_KEYS = ("event_key", "event_timestamp")


class DistinctEvents(StreamingResult):
    """Deduplicates valid events by ``event_key`` and timestamp, keeping the first to arrive.

    State holds only a count per key and timestamp, retained for as long as a duplicate could still pass validation.
    An event is new if all of its occurrences so far are in the current micro-batch. Unlike ``dropDuplicates``,
    partial aggregation merges duplicates before the shuffle, so a heavily duplicated key does not cause skew.
    """

    output_mode = "update"

    def derive(self, feed: DataFrame) -> DataFrame:
        events = self._watermarked(self._valid(feed).filter(F.isnotnull("event_key")))
        payload = F.struct(
            *(name for name in (*FEED_ORDER, *EVENT_FIELDS) if name not in DEDUP_KEYS)
        )
        counts = events.groupBy(*DEDUP_KEYS).agg(F.count("*").alias("copies_so_far"))
        return counts.unionByName(
            events.select(*DEDUP_KEYS, payload.alias("rest")), allowMissingColumns=True
        )

    def conclude(self, rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*DEDUP_KEYS)
            .agg(
                F.min("rest").alias("rest"),
                (F.count("rest") == F.max("copies_so_far")).alias("is_new"),
            )
            .filter("is_new")
            .select(*DEDUP_KEYS, "rest.*")
            .select("event_key", *FEED_ROW, *EVENT_FIELDS)
        )
