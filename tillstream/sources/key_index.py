"""An index of an event table's producer keys, which limits the files scanned when deduplicating a small batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.sources.event_table import EventTable
from tillstream.sources.tables import (
    MicroBatch,
    PartitionedTable,
    TableState,
    get_partition_values,
)

INDEXED_LOADS = "indexed-loads"


class KeyIndex(PartitionedTable):
    """An index of the keys in ``events``, hash-partitioned into ``buckets`` and sorted by key hash.

    The index may lag behind the table. Unindexed loads are scanned directly, so lookups stay exact regardless of
    which writer updated the table or when a writer crashed. Loads are indexed once ``lag`` of them are pending,
    and a bucket is compacted once it has ``lag`` files.
    """

    partition_column = "bucket"

    def __init__(self, events: EventTable, buckets: int = 64, lag: int = 16):
        super().__init__(events.spark, f"{events.folder.path}/_keys/buckets-{buckets}")
        self.events = events
        self.buckets = buckets
        self.lag = lag
        self.create(self._entries(events.read(partitions=[])).schema)

    def candidates(self, incoming: DataFrame, events_state: TableState) -> DataFrame:
        """Return stored ``event_key`` values, including at least every key in ``incoming`` that already exists."""
        state = self.state()
        indexed = self.read(
            state, get_partition_values(incoming.select(self._bucket()), "bucket")
        )
        unindexed = self.events.read(
            events_state, after=state.last_batches.get(INDEXED_LOADS, 0)
        )
        return (
            indexed.filter(_is_current(events_state))
            .select("event_key")
            .union(unindexed.select("event_key"))
        )

    def catch_up(self) -> None:
        """Index pending loads once there are at least ``lag``, or immediately if nothing is indexed yet."""
        state = self.state()
        events_state = self.events.state()
        last_indexed = state.last_batches.get(INDEXED_LOADS, 0)
        if events_state.load_no - last_indexed >= (self.lag if last_indexed else 1):
            to_compact = [
                bucket
                for bucket in state.loads
                if len(state.loads_of(bucket)) >= self.lag
            ]
            live_entries = (
                self.read(state, to_compact)
                .filter(_is_current(events_state))
                .drop("load_no")
            )
            entries = live_entries.unionByName(
                self._entries(self.events.read(events_state, after=last_indexed))
            )
            self.replace(
                to_compact,
                entries,
                based_on=state,
                batch=MicroBatch(INDEXED_LOADS, events_state.load_no),
            )
            self.remove_superseded()

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("event_key"), F.lit(self.buckets)).alias("bucket")

    def _entries(self, events: DataFrame) -> DataFrame:
        return events.select(
            "event_key",
            "event_date",
            F.col("load_no").alias("stored_by"),
            self._bucket(),
        )

    def _arrange(self, df: DataFrame, state: TableState) -> DataFrame:
        return (
            super()
            ._arrange(df, state)
            .sortWithinPartitions("bucket", F.xxhash64("event_key"))
        )


def _is_current(events_state: TableState) -> Column:
    """Return a predicate excluding entries from rewritten date partitions. Any retained rows are in a later load."""
    return events_state.is_current(
        F.col("stored_by"), F.col("event_date").cast("string")
    )
