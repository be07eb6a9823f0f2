"""Event validation rules, quality scoring and table constraint checks."""

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.clock import DAY, to_micros, micros_between
from tillstream.schema import DEVICE_TYPES, EVENT_TYPES, REQUIRED_FIELDS, TEXT_LIMITS

# Quality scores for a missing price, a missing product name and a complete event.
SCORE_NO_PRICE = 0.8
SCORE_NO_NAME = 0.9
SCORE_COMPLETE = 1.0


@dataclass(frozen=True)
class ValidationRules:
    """Event validation rules. Event age is measured against ``inserted_at``, never wall-clock time."""

    event_types: tuple[str, ...] = EVENT_TYPES
    device_types: tuple[str, ...] = DEVICE_TYPES
    max_age: timedelta = DAY

    def conditions(self) -> dict[str, Column]:
        """Map each rejection reason to the condition a valid event must satisfy.

        Only ``missing_required`` rejects nulls. Strings are compared exactly, without trimming.
        """
        age_micros = micros_between("event_timestamp", "inserted_at")
        return {
            "missing_required": ~any_of(missing_field_checks().values()),
            "empty_user": F.isnull("user_id") | (F.col("user_id") != ""),
            "bad_event_type": F.isnull("event_type")
            | F.col("event_type").isin(*self.event_types),
            "negative_price": F.isnull("price") | (F.col("price") >= 0),
            "bad_device": F.isnull("device_type")
            | F.col("device_type").isin(*self.device_types),
            "future_time": F.isnull("event_timestamp") | (age_micros >= 0),
            "stale_time": F.isnull("event_timestamp")
            | (age_micros <= to_micros(self.max_age)),
        }

    def is_valid(self, waive: str | None = None) -> Column:
        """Return whether the event passes all rules, skipping the one named by ``waive`` if given."""
        return reduce(
            operator.and_,
            (
                condition
                for name, condition in self.conditions().items()
                if name != waive
            ),
        )

    def broken(self) -> Column:
        """Return the names of the rules the event violates, in ``conditions`` order."""
        return matching_condition_names(
            {name: ~condition for name, condition in self.conditions().items()}
        )


DEFAULT_RULES = ValidationRules()


def quality_score() -> Column:
    """Return the lowest applicable completeness score. Only a missing price or product name lowers it."""
    return F.least(
        F.when(F.isnull("price"), SCORE_NO_PRICE),
        F.when(F.isnull("product_name"), SCORE_NO_NAME),
        F.lit(SCORE_COMPLETE),
    )


def missing_field_checks() -> dict[str, Column]:
    """Map each required field to a predicate that is true if it is null."""
    return {name: F.isnull(name) for name in REQUIRED_FIELDS}


def overlong_field_checks() -> dict[str, Column]:
    """Map each text field to a predicate that is true if it exceeds the table's length limit. Nulls yield false."""
    return {
        name: F.isnotnull(name) & (F.length(name) > limit)
        for name, limit in TEXT_LIMITS.items()
    }


def is_overlong() -> Column:
    return any_of(overlong_field_checks().values())


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
