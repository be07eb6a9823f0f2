"""Revenue reports. An event has no quantity, so revenue is the sum of the purchases' prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import event_date
from tillstream.functions.events import (
    MONEY_TYPE,
    is_purchase,
    coalesce_amount,
    sum_prices,
)


def revenue_by_category(events: DataFrame) -> DataFrame:
    """Purchases, revenue and rank per category, highest first. Unknown revenue counts as highest.

    The ranking window sees one row per category.
    """
    highest_first = F.desc_nulls_first("revenue")
    return (
        events.filter(is_purchase())
        .groupBy("product_category")
        .agg(F.count("*").alias("purchases"), sum_prices().alias("revenue"))
        .withColumn("revenue_rank", F.rank().over(Window.orderBy(highest_first)))
        .orderBy(highest_first)
    )


def top_products(events: DataFrame, places: int = 10) -> DataFrame:
    """The best-selling products of each category, with their share of its revenue.

    The category totals are joined in afterwards. Left alone in its window, the ranking is cut to
    ``places`` rows per task before the shuffle, however many products a category has.
    """
    products = (
        _filter_priced_purchases(events)
        .groupBy("product_category", "product_id")
        .agg(F.count("*").alias("purchases"), sum_prices().alias("revenue"))
    )
    ranking = Window.partitionBy("product_category").orderBy(
        F.desc("revenue"), "product_id"
    )
    leaders = products.withColumn("place", F.row_number().over(ranking)).filter(
        F.col("place") <= places
    )
    totals = (
        _filter_priced_purchases(events)
        .groupBy(F.col("product_category").alias("category"))
        .agg(sum_prices().cast("double").alias("total"))
    )
    share = F.try_divide(F.col("revenue").cast("double"), "total")
    return leaders.join(
        totals, F.col("product_category").eqNullSafe(F.col("category"))
    ).select(
        "product_category",
        "place",
        "product_id",
        "purchases",
        "revenue",
        share.alias("revenue_share"),
    )


def daily_trend(events: DataFrame) -> DataFrame:
    """Daily revenue per category, its change, a seven-day total and a running total, by calendar days."""
    calendar = Window.partitionBy("product_category").orderBy(F.unix_date("event_date"))

    def total(first_day: int, last_day: int) -> Column:
        return coalesce_amount(
            F.sum("revenue").over(calendar.rangeBetween(first_day, last_day))
        )

    days = _filter_priced_purchases(events).groupBy("product_category", event_date())
    return days.agg(sum_prices().alias("revenue")).withColumns(
        {
            "day_change": (F.col("revenue") - total(-1, -1)).cast(MONEY_TYPE),
            "revenue_7d": total(-6, 0),
            "running_revenue": total(Window.unboundedPreceding, 0),
        }
    )


def revenue_cube(events: DataFrame) -> DataFrame:
    """Purchases, distinct buyers and revenue for every subset of date, category and device.

    ``rolled_up`` adds 4, 2 and 1 for each of these that is left out, which tells subtotals from nulls.
    """
    dimensions = ("event_date", "product_category", "device_type")
    return (
        events.filter(is_purchase())
        .withColumn("event_date", event_date())
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.count("*").alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
            sum_prices().alias("revenue"),
        )
        .select("rolled_up", *dimensions, "purchases", "buyers", "revenue")
    )


def _filter_priced_purchases(events: DataFrame) -> DataFrame:
    return events.filter(is_purchase() & F.isnotnull("price"))
