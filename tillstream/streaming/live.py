"""Base classes for result tables maintained by a streaming query."""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import format_interval
from tillstream.functions.rules import DEFAULT_RULES, ValidationRules
from tillstream.operators.validation import validate_feed
from tillstream.sources.tables import MicroBatch, ParquetTable, UpsertTable
from tillstream.streaming import runner

# Spark drops an event that is exactly on the watermark, while validation accepts one exactly at the age limit.
WATERMARK_MARGIN = timedelta(minutes=1)


class StreamingResult(ABC):
    """Transforms a feed and appends the output to the table at ``path`` with exactly-once semantics.

    The feed must be read in arrival order.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: runner.StreamSettings,
        rules: ValidationRules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.settings = settings
        self.rules = rules
        self.table = self._open(path)

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start or resume the stream in the background."""
        stream = self.derive(feed)
        self.table.create(self.conclude(stream).schema)
        return runner.start(stream, self.write, self.settings, self.output_mode)

    @abstractmethod
    def derive(self, feed: DataFrame) -> DataFrame:
        """Build the streaming transformation from the unvalidated feed to the result rows."""

    def conclude(self, rows: DataFrame) -> DataFrame:
        """Apply a final stateless transformation to each micro-batch produced by ``derive``."""
        return rows

    def write(self, rows: DataFrame, batch: MicroBatch) -> None:
        self.table.append(self.conclude(rows), batch)

    def read(self) -> DataFrame:
        """Read the current result."""
        return self.table.read().drop("load_no")

    def _open(self, path: str) -> ParquetTable:
        return ParquetTable(self.spark, path)

    def _valid(self, feed: DataFrame) -> DataFrame:
        return validate_feed(feed, self.rules)

    def _watermarked(self, valid_events: DataFrame) -> DataFrame:
        """Add a watermark based on the validation age limit so that old state can be evicted.

        A valid event is not future-dated and is at most ``max_age`` old on arrival. It therefore never lags
        an earlier arrival by more than that, and the watermark never drops it. Validation must run first:
        a single future-dated event would advance the watermark and make all subsequent events look late.
        """
        return valid_events.withWatermark(
            "event_timestamp", format_interval(self.rules.max_age + WATERMARK_MARGIN)
        )


class StreamingAggregate(StreamingResult):
    """A streaming aggregate whose changed groups are upserted by ``keys`` after each micro-batch.

    Each micro-batch contains updated totals rather than deltas, so writes are idempotent.
    """

    output_mode = "update"
    keys: tuple[str, ...]

    def write(self, rows: DataFrame, batch: MicroBatch) -> None:
        self.table.upsert(self.conclude(rows), batch)

    def _open(self, path: str) -> UpsertTable:
        return UpsertTable(self.spark, path, self.keys)
