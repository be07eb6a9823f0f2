"""The event table: date-partitioned Parquet with ID generation, constraints, defaults and lookups."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillstream.functions.clock import event_date
from tillstream.operators.reports import event_summary
from tillstream.operators.validation import check_constraints, with_inserted_at
from tillstream.schema import STORED_SCHEMA
from tillstream.sources.tables import DatedTable, TableState

# Sort files by these columns so that Parquet min/max statistics can be used for data skipping.
FILE_ORDER = ("event_date", "event_type", "product_category", "user_id")
COMPACTED_FILE_OPTIONS = {
    "parquet.bloom.filter.enabled#user_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

# Also the stride between IDs generated by one task. A 64-bit ID still covers at least 10**14 events.
MAX_WRITE_TASKS = 50_000


class ConstraintViolation(ValueError):
    """Raised when a write violates a NOT NULL or maximum length constraint."""


def enforce_constraints(events: DataFrame) -> None:
    """Raise ``ConstraintViolation``, listing the offending columns, if any event violates a table constraint."""
    result = check_constraints(events).first()
    if result.broken_columns:
        raise ConstraintViolation(
            f"Refused {result.offered_rows} rows, of which {result.null_rows} lack a required value and "
            f"{result.overlong_rows} exceed a length limit. Broken columns: {result.broken_columns}"
        )


class EventTable(DatedTable):
    """A table of events with ``event_id`` and ``inserted_at`` columns, partitioned by UTC event date.

    Rows without an ID are assigned one greater than any stored so far; IDs are not consecutive. Supplied IDs
    are preserved, and the caller must ensure they are unique. ``append`` writes rows without validation;
    ``insert`` enforces constraints and applies defaults first.
    """

    def create(self, extra_columns: Sequence[StructField] = ()) -> Self:
        """Create the table if it does not exist, with ``extra_columns`` after the eleven standard columns."""
        return super().create(
            StructType([*STORED_SCHEMA, *extra_columns]).add("event_date", "date")
        )

    def insert(self, events: DataFrame, clock: Column | str | None = None) -> int:
        """Insert ``events``, rejecting the whole batch if any row violates a constraint.

        If the ``inserted_at`` column is missing, it is populated from ``clock``. Explicit nulls are preserved.
        """
        enforce_constraints(events)
        return self.append(
            events
            if "inserted_at" in events.columns
            else with_inserted_at(events, clock)
        )

    def find(
        self,
        since: datetime | None = None,
        until: datetime | None = None,
        **filters: object,
    ) -> DataFrame:
        """Return rows matching the equality ``filters``, from ``since`` (inclusive) to ``until`` (exclusive).

        Only partitions in the date range are listed, and Parquet statistics allow data skipping within them.
        """
        state = self.state()
        start, end = (ts and str(ts.astimezone(UTC).date()) for ts in (since, until))
        df = self.read(
            state,
            [date for date in state.loads if (start or date) <= date <= (end or date)],
        )
        for name, value in filters.items():
            df = df.filter(F.col(name) == F.lit(value))
        df = df.filter(F.col("event_timestamp") >= since) if since else df
        return df.filter(F.col("event_timestamp") < until) if until else df

    def define_summary_view(self, name: str = "event_summary") -> None:
        """Register the daily summary as the Spark SQL view ``name``, kept up to date on appends and deletes."""
        self.define_view(name, event_summary)

    def repack(self, files_per_date: Mapping[str, int], based_on: TableState) -> int:
        """Compact each given date partition into at most its target number of files, without changing the data."""
        file_counts = F.map_from_arrays(
            F.lit(list(files_per_date)), F.lit(list(files_per_date.values()))
        )
        file_index = F.pmod(
            F.xxhash64("event_id"), file_counts[F.col("event_date").cast("string")]
        )
        df = (
            self.read(based_on, files_per_date)
            .repartition(sum(files_per_date.values()), "event_date", file_index)
            .sortWithinPartitions(*FILE_ORDER)
        )
        return self._write(
            df, based_on, options=COMPACTED_FILE_OPTIONS, replaced=set(files_per_date)
        )

    def _arrange(self, df: DataFrame, state: TableState) -> DataFrame:
        # Task t of at most n generates ID offsets t, t + n, t + 2n, ..., so tasks need no coordination.
        # IDs are assigned after the last shuffle, so a retried task replaces all of its own output.
        row_index = "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
        # A literal first ID would be inlined into the generated code, forcing recompilation on every load.
        first_id = f"get(array({state.last_id + 1}L), least(spark_partition_id(), 0))"
        new_id = F.expr(
            f"{first_id} + ({row_index}) * {MAX_WRITE_TASKS} + spark_partition_id()"
        )
        return (
            super()
            ._arrange(df.withColumn("event_date", event_date()), state)
            .coalesce(MAX_WRITE_TASKS)
            .sortWithinPartitions(*FILE_ORDER)
            .withColumn(
                "event_id",
                F.coalesce("event_id", new_id) if "event_id" in df.columns else new_id,
            )
        )

    def _measures(self, state: TableState) -> dict[str, Column]:
        return {"last_id": F.expr(f"greatest(max(event_id), {state.last_id})")}
