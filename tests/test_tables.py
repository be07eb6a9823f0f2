from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.building import (
    NOON,
    noon_plus,
    sorted_column_values,
    make_event,
    get_query_plan,
    rows,
    make_stored_events,
)
from tillstream.schema import FILE_NAME, STORED_FIELDS
from tillstream.session import scoped_settings
from tillstream.sources.event_table import ConstraintViolation, EventTable
from tillstream.sources.files import Location
from tillstream.sources.tables import MicroBatch, MetadataTable, UpsertTable


@pytest.fixture
def table(spark, tmp_path):
    return EventTable(spark, tmp_path / "events").create()


def make_new_events(spark, count=3):
    return make_stored_events(
        spark,
        *(make_event(event_timestamp=noon_plus(days=-(n % 5))) for n in range(count)),
    ).drop("event_id")


def test_new_table_is_empty_and_create_is_idempotent(spark, table):
    assert table.read().count() == 0
    assert table.read().columns[:11] == list(STORED_FIELDS)
    table.append(make_new_events(spark))
    assert EventTable(spark, table.folder.path).create().read().count() == 3
    with pytest.raises(ValueError, match="file_name"):
        table.create([FILE_NAME])


def test_reading_a_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        EventTable(spark, tmp_path / "nothing").read()


def test_ids_are_unique_and_increase_across_loads(spark, table):
    table.append(
        make_stored_events(spark, make_event(event_id=10**15), make_event(event_id=-4))
    )
    for count in (40, 0, 25):
        assert (
            EventTable(spark, table.folder.path).append(make_new_events(spark, count))
            == count
        )
    loads, ids = zip(*rows(table.read().orderBy("event_id"), "load_no", "event_id"))
    assert loads == (1,) * 2 + (2,) * 40 + (3,) * 25
    assert ids[:2] == (-4, 10**15) and len(set(ids)) == 67


def test_task_retries_do_not_duplicate_rows_or_ids(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    class FlakyTable(EventTable):
        def _arrange(self, events, state):
            arranged = super()._arrange(events, state)
            return arranged.mapInArrow(fail_first_attempt, arranged.schema)

    table = FlakyTable(spark, tmp_path).create()
    assert table.append(make_new_events(spark, 50)) == 50
    ids = sorted_column_values(table.read(), "event_id")
    assert len(ids) == len(set(ids)) == 50 and table.state().last_id == ids[-1]


def test_large_date_partition_is_written_by_multiple_tasks(spark, table):
    events = spark.range(0, 40_000, 1, 8).withColumns(
        {name: F.lit(value) for name, value in make_event().items()}
    )
    events = events.withColumns(
        {"inserted_at": F.lit(NOON), "user_id": F.col("id").cast("string")}
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}
    ):
        table.append(events)
    assert len(table.read().inputFiles()) > 2
    assert table.read().select("event_id").distinct().count() == 40_000


def test_micro_batch_append_is_idempotent_per_stream(spark, table):
    batches = [
        MicroBatch("a", 0),
        MicroBatch("a", 0),
        MicroBatch("a", 1),
        MicroBatch("b", 0),
        MicroBatch("a", 1),
    ]
    assert [table.append(make_new_events(spark), batch) for batch in batches] == [
        3,
        0,
        3,
        3,
        0,
    ]
    with pytest.raises(RuntimeError, match="lost progress"):
        table.append(make_new_events(spark), MicroBatch("a", 0))


def test_write_failure_before_commit_leaves_no_data_files(spark, table, monkeypatch):
    def fail_move(*_):
        raise OSError("connection lost")

    monkeypatch.setattr(Location, "move_to", fail_move)
    with pytest.raises(OSError):
        table.append(make_new_events(spark))
    assert table.read().count() == 0
    assert not list(Path(table.folder.path).rglob("*.parquet"))


def test_rewrite_fails_after_concurrent_append(spark, table):
    state = table.state()
    EventTable(spark, table.folder.path).append(make_new_events(spark))
    with pytest.raises(FileExistsError):
        table.replace([str(NOON.date())], table.read(state), based_on=state)
    assert table.read().count() == 3


def test_snapshot_remains_readable_after_rewrite(spark, table):
    table.append(make_new_events(spark))
    snapshot = table.read()
    table.replace([str(NOON.date())], snapshot.limit(0), based_on=table.state())
    assert (snapshot.count(), table.read().count()) == (3, 2)
    [superseded] = sorted_column_values(table.superseded_files(), "path")
    assert f"event_date={NOON.date()}" in superseded


def test_constraint_violation_rejects_entire_insert_and_reports_columns(spark, table):
    with pytest.raises(ConstraintViolation, match="product_id,user_id"):
        table.insert(
            make_stored_events(
                spark,
                make_event(),
                make_event(user_id="u" * 51),
                make_event(product_id=None),
            )
        )
    assert table.read().count() == 0


def test_inserted_at_has_default_but_preserves_explicit_null(spark, table):
    table.insert(
        make_new_events(spark, 1).drop("inserted_at"), clock=F.lit(noon_plus(hours=1))
    )
    table.insert(
        make_stored_events(spark, make_event(inserted_at=None)).drop("event_id")
    )
    assert sorted_column_values(table.read(), "inserted_at") == [
        noon_plus(hours=1),
        None,
    ]


def test_time_range_lookup_prunes_date_partitions(spark, table):
    table.append(make_new_events(spark, 5))
    result = table.find(
        since=noon_plus(days=-2), until=noon_plus(days=-1), user_id="user_1"
    )
    for days in (0, -3, -4):
        [path] = Path(table.folder.path).glob(
            f"*/event_date={noon_plus(days=days).date()}/*.parquet"
        )
        path.write_text("deliberately corrupted for the test")
    assert sorted_column_values(result, "event_timestamp") == [noon_plus(days=-2)]
    assert len(result.inputFiles()) == 2
    assert "EqualTo(user_id,user_1)" in get_query_plan(result)


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    def make_totals(*pairs):
        return spark.createDataFrame(pairs, "category string, total bigint")

    table = UpsertTable(spark, tmp_path, ["category"], fold_every=2).create(
        make_totals().schema
    )
    table.upsert(make_totals(("a", 1), (None, 2), ("b", 3)), MicroBatch("s", 0))
    table.upsert(make_totals(("a", None)), MicroBatch("s", 1))
    table.upsert(make_totals(("a", 99)), MicroBatch("s", 1))
    table.upsert(make_totals((None, 5)), MicroBatch("s", 2))
    assert dict(rows(table.read())) == {"a": None, "b": 3, None: 5}
    assert not table.superseded_files().isEmpty()
    table.remove_superseded()
    assert table.superseded_files().isEmpty()
    assert table.read().count() == 3


def test_metadata_table_compaction_limits_directories_read(spark, tmp_path):
    table = MetadataTable(spark, tmp_path).create(spark.range(0).schema)
    table.fold_every = 30
    for i in range(32):
        table.record([{"id": i}])
    assert sorted_column_values(table.read(), "id") == list(range(32))
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 3


def test_summary_view_refreshes_after_every_write_in_session(spark, table):
    def query_event_count():
        return spark.sql("SELECT sum(event_count) FROM followed").first()[0]

    table.define_summary_view("followed")
    assert query_event_count() is None
    table.append(make_new_events(spark))
    assert query_event_count() == 3
    EventTable(spark, table.folder.path).append(make_new_events(spark, 2))
    assert query_event_count() == 5
    table.replace([str(NOON.date())], table.read().limit(0), based_on=table.state())
    table.remove_superseded()
    assert query_event_count() == 3


def test_remove_superseded_only_deletes_files_written_by_same_run(spark, table):
    EventTable(spark, table.folder.path).append(make_new_events(spark, 1))
    table.append(make_new_events(spark, 1))
    table.replace([str(NOON.date())], table.read().limit(0), based_on=table.state())
    assert table.remove_superseded() == 1
    [remaining_path] = sorted_column_values(table.superseded_files(), "path")
    assert "load_no=0000000001" in remaining_path
