"""Predicates and aggregates shared by event reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,2)"

# LIKE pattern for real accounts. The underscore is a wildcard, so "user-7" matches and "user" does not.
REAL_USER_PATTERN = "user_%"


def is_view() -> Column:
    return F.col("event_type") == "view"


def is_purchase() -> Column:
    return F.col("event_type") == "purchase"


def is_real_user() -> Column:
    """Return a predicate that excludes smoke test and seed data accounts."""
    return F.col("user_id").like(REAL_USER_PATTERN)


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash over ``columns``. Spark's hash functions skip nulls, so null flags are hashed too."""
    return F.xxhash64(*columns, *map(F.isnull, columns)).alias("fingerprint")


def sum_prices(condition: Column | None = None) -> Column:
    """Return the exact sum of non-null prices, optionally filtered by ``condition``, or null if there are none."""
    return F.sum(
        "price" if condition is None else F.when(condition, F.col("price"))
    ).cast(MONEY_TYPE)


def coalesce_amount(amount: Column) -> Column:
    """Replace a null amount with 0 and cast to ``MONEY_TYPE``."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def mean_price() -> Column:
    """Return the mean of non-null prices as a double. Spark's decimal average would round to six decimal places."""
    return F.try_divide(F.sum("price").cast("double"), F.count("price"))
