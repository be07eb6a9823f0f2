"""Hourly alerts for unusually high validation reject rates in a feed."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import format_interval
from tillstream.operators.validation import with_inserted_at
from tillstream.sources.tables import MicroBatch
from tillstream.streaming import runner
from tillstream.streaming.live import WATERMARK_MARGIN, StreamingResult


class RejectAlerts(StreamingResult):
    """Emits one alert for each hour of arrival time with a reject rate above 20%.

    A window is evaluated only after it closes, which requires later arrivals to advance the watermark.
    """

    tolerated = Fraction(1, 5)

    def derive(self, feed: DataFrame) -> DataFrame:
        return self._alerts(
            with_inserted_at(feed, "arrived_at")
            .select("arrived_at", self.rules.is_valid().alias("valid"))
            .withWatermark("arrived_at", format_interval(WATERMARK_MARGIN))
            .groupBy(F.window("arrived_at", "1 hour"))
            .agg(
                F.count("*").alias("input_rows"),
                F.count_if(~F.col("valid")).alias("rejected_rows"),
            )
        )

    def write(self, rows: DataFrame, batch: MicroBatch | None) -> None:
        # Skip existing alerts: a window flushed by ``finish`` is emitted again if the feed resumes.
        self.table.append(rows.join(self.read(), "hour", "left_anti"), batch)

    def finish(self) -> None:
        """Flush alerts for windows that are still open. Call at the end of the feed, with the stream stopped."""
        state = runner.read_checkpoint_state(
            self.spark, self.settings.checkpoint, ["input_rows", "rejected_rows"]
        )
        self.write(self._alerts(state.select("key.*", "value.*")), batch=None)

    def _alerts(self, counts: DataFrame) -> DataFrame:
        total = F.col("input_rows")
        rejected = F.col("rejected_rows")
        above_threshold = counts.filter(
            rejected * self.tolerated.denominator > total * self.tolerated.numerator
        )
        hour = F.col("window.start").alias("hour")
        return above_threshold.select(
            hour, total, rejected, (rejected / total).alias("reject_rate")
        )
