"""Streaming counts, totals and rankings over an event feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import format_interval, utc_date
from tillstream.functions.events import is_purchase, is_view, mean_price, sum_prices
from tillstream.operators.sketches import user_sketch
from tillstream.schema import FEED_ROW
from tillstream.sources.tables import MicroBatch
from tillstream.streaming.live import StreamingAggregate


class HourlyCounts(StreamingAggregate):
    """Valid event counts per hour. A window's state is evicted once no more valid events can fall into it."""

    keys = ("hour",)

    def derive(self, feed: DataFrame) -> DataFrame:
        counts = (
            self._watermarked(self._valid(feed))
            .groupBy(F.window("event_timestamp", "1 hour"))
            .count()
        )
        return counts.select(
            F.col("window.start").alias("hour"), F.col("count").alias("event_count")
        )


class DailySummary(StreamingAggregate):
    """Event count, approximate distinct users and mean price per event type and date. State per group is fixed-size."""

    keys = ("event_type", "event_date")

    def derive(self, feed: DataFrame) -> DataFrame:
        aggregates = {
            "event_count": F.count("*"),
            "unique_users": F.hll_sketch_estimate(user_sketch()),
            "avg_price": mean_price(),
        }
        return (
            self._watermarked(self._valid(feed))
            .groupBy("event_type", F.window("event_timestamp", "1 day"))
            .agg(*(expr.alias(name) for name, expr in aggregates.items()))
            .select(
                "event_type", utc_date("window.start").alias("event_date"), *aggregates
            )
        )


class CategoryRevenue(StreamingAggregate):
    """Running purchase count and revenue per product category."""

    keys = ("product_category",)

    def derive(self, feed: DataFrame) -> DataFrame:
        by_category = self._valid(feed).filter(is_purchase()).groupBy(*self.keys)
        return by_category.agg(
            F.count("*").alias("purchases"),
            sum_prices().alias("revenue"),
            F.max("event_timestamp").alias("last_purchase_at"),
        )


class UserTotals(StreamingAggregate):
    """Running totals per user. The last product is chosen by event time, so a late event cannot overwrite it."""

    keys = ("user_id",)

    def derive(self, feed: DataFrame) -> DataFrame:
        by_user = self._valid(feed).groupBy(*self.keys)
        return by_user.agg(
            F.count_if(is_view()).alias("views"),
            F.count_if(is_purchase()).alias("purchases"),
            sum_prices(is_purchase()).alias("revenue"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
            F.max_by("product_id", F.struct("event_timestamp", *FEED_ROW)).alias(
                "last_product_id"
            ),
        )


class TrendingProducts(StreamingAggregate):
    """The top N products by views in each sliding window, with the rank in ``place``.

    Counts only increase, so a product in a window's final top N was also in the top N of the micro-batch
    that last updated its count. It is therefore enough to store each micro-batch's top N per window.
    """

    keys = ("window_start", "product_id")
    places = 3
    length = timedelta(hours=1)
    every = timedelta(minutes=15)

    def derive(self, feed: DataFrame) -> DataFrame:
        return (
            self._watermarked(self._valid(feed).filter(is_view()))
            .groupBy(
                F.window(
                    "event_timestamp",
                    format_interval(self.length),
                    format_interval(self.every),
                ),
                "product_id",
            )
            .agg(F.count("*").alias("views"))
            .select(F.col("window.start").alias("window_start"), "product_id", "views")
        )

    def write(self, rows: DataFrame, batch: MicroBatch) -> None:
        super().write(self._leaders(rows), batch)

    def read(self) -> DataFrame:
        return self._leaders(super().read())

    def _leaders(self, counts: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("window_start").orderBy(F.desc("views"), "product_id")
        )
        ranked = counts.select(
            "window_start", rank.alias("place"), "product_id", "views"
        )
        return ranked.filter(F.col("place") <= self.places)
