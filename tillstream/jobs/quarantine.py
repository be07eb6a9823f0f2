"""Quarantine feed rows that fail validation so they can be inspected or loaded later."""

from pyspark.sql import DataFrame

from tillstream.functions.rules import DEFAULT_RULES, ValidationRules
from tillstream.operators.dedup import get_existing_keys, exclude_existing_keys
from tillstream.operators.validation import late_events, get_rejected_events
from tillstream.schema import FEED_ROW
from tillstream.sources.tables import ParquetTable


def quarantine_rejects(
    feed: DataFrame, table: ParquetTable, rules: ValidationRules = DEFAULT_RULES
) -> int:
    """Append invalid rows and their rule violations to ``table``, and return the number of new rows."""
    return _append_new_rows(table, get_rejected_events(feed, "arrived_at", rules))


def recover_late_events(
    feed: DataFrame, table: ParquetTable, rules: ValidationRules = DEFAULT_RULES
) -> int:
    """Append late but otherwise valid rows to ``table``, and return the number of new rows."""
    return _append_new_rows(table, late_events(feed, rules))


def _append_new_rows(table: ParquetTable, df: DataFrame) -> int:
    state = table.create(df.schema).state()
    return table.append(
        exclude_existing_keys(df, get_existing_keys(table.read(state), FEED_ROW)),
        based_on=state,
    )
