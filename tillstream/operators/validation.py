"""Event validation, scoring and data quality reports. The first three functions also support streaming input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import event_date, seconds_between, utc_date
from tillstream.functions.events import is_purchase, coalesce_amount, sum_prices
from tillstream.functions.rules import (
    DEFAULT_RULES,
    ValidationRules,
    any_of,
    missing_field_checks,
    matching_condition_names,
    overlong_field_checks,
    quality_score,
)
from tillstream.schema import EVENT_FIELDS

# Maps each null-count column of the daily quality report to the optional field it covers.
COMPLETENESS_COLUMNS = {
    "no_price": "price",
    "no_name": "product_name",
    "no_category": "product_category",
    "no_session": "session_id",
    "no_device": "device_type",
}


def with_inserted_at(events: DataFrame, clock: Column | str | None = None) -> DataFrame:
    """Set ``inserted_at`` from ``clock``: an expression, a column name, or by default the current time."""
    if clock is None:
        clock = F.current_timestamp()
    return events.withColumn(
        "inserted_at", F.col(clock) if isinstance(clock, str) else clock
    )


def validate(
    events: DataFrame,
    clock: Column | str | None = None,
    rules: ValidationRules = DEFAULT_RULES,
) -> DataFrame:
    """Set ``inserted_at``, filter to valid events and add ``data_quality_score``."""
    return (
        with_inserted_at(events, clock)
        .filter(rules.is_valid())
        .withColumn("data_quality_score", quality_score())
    )


def get_rejected_events(
    events: DataFrame,
    clock: Column | str | None = None,
    rules: ValidationRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the events ``validate`` drops, with all violations in ``broken_rules`` and the first in ``first_rule``."""
    return (
        with_inserted_at(events, clock)
        .filter(~rules.is_valid())
        .withColumn("broken_rules", rules.broken())
        .withColumn("first_rule", F.get("broken_rules", 0))
    )


def validate_feed(feed: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """Return the feed rows that are valid as of their arrival time."""
    return validate(feed, "arrived_at", rules)


def late_events(feed: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """Return the late-arriving feed rows that pass every other validation rule."""
    is_late = ~rules.conditions()["stale_time"]
    return with_inserted_at(feed, "arrived_at").filter(
        rules.is_valid(waive="stale_time") & is_late
    )


def summarize_late_events(late_df: DataFrame, on_time_df: DataFrame) -> DataFrame:
    """Return late and on-time counts, late revenue and maximum delay for each date with late events."""
    late_stats = late_df.groupBy(event_date()).agg(
        F.count("*").alias("late_events"),
        coalesce_amount(sum_prices(is_purchase())).alias("late_revenue"),
        F.max(seconds_between("event_timestamp", "inserted_at")).alias("max_delay_s"),
    )
    return late_stats.join(
        on_time_df.groupBy(event_date()).count(), "event_date", "left"
    ).select(
        "event_date",
        "late_events",
        F.coalesce("count", F.lit(0)).alias("timely_events"),
        "late_revenue",
        "max_delay_s",
    )


def rule_violations(
    feed: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """For each rule, count the feed rows that pass it, fail it, fail it first, and fail only that rule.

    The last count is the number of rows that would become valid if the rule were removed.
    """
    violations = F.col("broken")

    def build_rule_counts(rule: str) -> Column:
        def count_rows(condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

        return F.struct(
            F.lit(rule).alias("rule"),
            count_rows(~F.array_contains(violations, rule)).alias("passing_rows"),
            count_rows(F.array_contains(violations, rule)).alias("breaking_rows"),
            count_rows(F.get(violations, 0) == rule).alias("first_reason_rows"),
            count_rows(violations == F.lit([rule])).alias("only_reason_rows"),
        )

    violation_counts = (
        with_inserted_at(feed, "arrived_at")
        .groupBy(rules.broken().alias("broken"))
        .count()
    )
    return violation_counts.agg(
        F.array(*map(build_rule_counts, rules.conditions())).alias("rules")
    ).select(F.inline("rules"))


def quality_histogram(valid_events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count validated events by data quality score."""
    return valid_events.groupBy(*by, "data_quality_score").agg(
        F.count("*").alias("event_count")
    )


def daily_quality(feed: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """Return input and valid row counts per arrival date, with completeness metrics for the valid events."""
    is_valid = F.col("valid")
    decimal_score = F.when(is_valid, quality_score().cast("decimal(2,1)"))
    return (
        with_inserted_at(feed, "arrived_at")
        .withColumn("valid", rules.is_valid())
        .groupBy(utc_date("arrived_at").alias("arrival_date"))
        .agg(
            F.count("*").alias("input_rows"),
            F.count_if(is_valid).alias("valid_rows"),
            *(
                F.count_if(is_valid & F.isnull(field)).alias(name)
                for name, field in COMPLETENESS_COLUMNS.items()
            ),
            F.try_divide(
                F.sum(decimal_score).cast("double"), F.count_if(is_valid)
            ).alias("avg_score"),
        )
    )


def sample_deliveries(valid_events: DataFrame, sample_size: int = 2) -> DataFrame:
    """Return the first ``sample_size`` validated rows of each feed batch, with the batch's valid row count.

    Spark applies the limit within each input task before the shuffle, so even a large batch shuffles few rows.
    """
    batch_window = Window.partitionBy("batch_id").orderBy("row_no")
    sampled = valid_events.withColumn(
        "sample_no", F.row_number().over(batch_window)
    ).filter(F.col("sample_no") <= sample_size)
    batch_counts = valid_events.groupBy("batch_id").agg(
        F.count("*").alias("valid_rows")
    )
    return sampled.join(batch_counts, "batch_id").select(
        "batch_id", "sample_no", "valid_rows", "row_no", *EVENT_FIELDS, "inserted_at"
    )


def check_constraints(events: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Check each group of rows against the event table's NOT NULL and length constraints.

    ``broken_columns`` lists the columns with violations, and is an empty string for a group that has none.
    """
    null_checks = missing_field_checks()
    length_checks = overlong_field_checks()
    violations_by_column = {
        name: F.bool_or(
            any_of(
                checks[name]
                for checks in (null_checks, length_checks)
                if name in checks
            )
        )
        for name in sorted({*null_checks, *length_checks})
    }
    return events.groupBy(*per).agg(
        F.count("*").alias("offered_rows"),
        F.count_if(any_of(null_checks.values())).alias("null_rows"),
        F.count_if(any_of(length_checks.values())).alias("overlong_rows"),
        F.array_join(matching_condition_names(violations_by_column), ",").alias(
            "broken_columns"
        ),
    )
