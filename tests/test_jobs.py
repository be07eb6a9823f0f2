from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.building import (
    NOON,
    noon_plus,
    sorted_column_values,
    make_event,
    feed,
    write_landing_file,
    rows,
    make_stored_events,
)
from tillstream.jobs import merge
from tillstream.jobs.backfill import reconcile_backfill, backfill
from tillstream.jobs.inserts import insert_valid_writes, filter_rejected_writes
from tillstream.jobs.quarantine import quarantine_rejects, recover_late_events
from tillstream.jobs.repair import repair
from tillstream.operators.reports import event_summary
from tillstream.operators.validation import with_inserted_at, validate_feed
from tillstream.schema import EVENT_KEY, FILE_NAME
from tillstream.sources.event_table import EventTable
from tillstream.sources.files import Location
from tillstream.sources.key_index import KeyIndex
from tillstream.sources.landing import LandingFolder
from tillstream.sources.tables import ParquetTable

TODAY = str(NOON.date())
YESTERDAY = str(noon_plus(days=-1).date())


@pytest.fixture
def holding(spark, tmp_path):
    def make_table(*events):
        table = EventTable(spark, tmp_path / "events").create(
            [EVENT_KEY] if "event_key" in events[0] else []
        )
        table.append(make_stored_events(spark, *events))
        return table

    return make_table


def interrupted(*_, **__):
    raise OSError("interrupted")


def test_inserts_first_valid_row_per_new_key(spark, holding):
    table = holding(make_event(event_key="old"))
    existing_df = table.read()
    key_user_pairs = [
        ("old", "a"),
        ("new", ""),
        ("new", "first"),
        ("new", "second"),
        (None, "b"),
        ("", "empty"),
    ]
    incoming_df = feed(
        spark,
        *(make_event(event_key=key, user_id=user) for key, user in key_user_pairs),
    )
    assert [
        merge.insert_new_keys(table, validate_feed(incoming_df)) for _ in range(2)
    ] == [2, 0]
    assert dict(rows(table.read(), "event_key", "user_id")) == {
        "old": "user_1",
        "new": "first",
        "": "empty",
    }
    outcomes = [
        row[0]
        for row in rows(
            merge.classify_insert_outcomes(incoming_df, existing_df).orderBy("row_no"),
            "outcome",
        )
    ]
    assert outcomes == [
        "already_stored",
        "invalid",
        "inserted",
        "repeat",
        "no_key",
        "inserted",
    ]


def test_small_batch_prunes_key_index_files(spark, holding):
    table = holding(
        *(
            make_event(event_key=f"k{i}", event_timestamp=noon_plus(days=-(i % 9)))
            for i in range(200)
        )
    )
    index = KeyIndex(table, buckets=8)
    index.catch_up()
    incoming_df = validate_feed(
        feed(spark, make_event(event_key="k7"), make_event(event_key="new"))
    )
    assert (
        len(index.candidates(incoming_df, table.state()).inputFiles())
        <= 2
        < len(index.read().inputFiles())
    )
    assert [
        merge.insert_new_keys(table, incoming_df, index=index) for _ in range(2)
    ] == [1, 0]


def test_inserts_new_keys_without_broadcast_join(spark, holding, no_broadcast):
    table = holding(make_event(event_key="k1"))
    merge.insert_new_keys(
        table,
        validate_feed(
            feed(spark, make_event(), make_event(), make_event(event_key="k2"))
        ),
    )
    assert sorted_column_values(table.read(), "event_key") == ["k1", "k2"]


def test_upsert_preserves_ids_and_rewrites_only_affected_partitions(spark, holding):
    earlier = noon_plus(hours=-1)
    table = holding(
        make_event(
            event_key="moved", event_timestamp=noon_plus(days=-1), inserted_at=None
        ),
        make_event(event_key="neighbour", event_timestamp=noon_plus(days=-1)),
        make_event(event_key="same", inserted_at=earlier, price=None),
        make_event(event_key="newer", inserted_at=NOON, price=Decimal(1)),
    )
    incoming_events = [
        make_event(event_key=key) for key in ("moved", "newer", "added")
    ] + [make_event(event_key="same", price=None)]
    valid_df = validate_feed(feed(spark, *incoming_events))
    assert dict(rows(merge.upsert_latest(table, valid_df))) == {
        "moved": "updated",
        "added": "inserted",
    }
    assert rows(
        table.read().orderBy("event_id"),
        "event_key",
        "event_timestamp",
        "inserted_at",
        "load_no",
    ) == [
        ("moved", NOON, NOON, 2),
        ("neighbour", noon_plus(days=-1), NOON, 2),
        ("same", NOON, earlier, 1),
        ("newer", NOON, NOON, 1),
        ("added", NOON, NOON, 2),
    ]
    assert sorted_column_values(table.read(), "event_id")[:4] == [1, 2, 3, 4]
    assert merge.upsert_latest(table, valid_df).isEmpty() and table.state().load_no == 2


def test_invalid_row_rejects_only_its_own_batch(spark, holding):
    table = holding(make_event(user_id="old"))
    incoming_df = feed(
        spark,
        make_event(batch_id=1),
        make_event(batch_id=1, user_id=None),
        make_event(batch_id=2, user_id="new"),
    )
    write_results = insert_valid_writes(
        table, with_inserted_at(incoming_df), "batch_id"
    )
    assert rows(
        filter_rejected_writes(write_results), "batch_id", "broken_columns"
    ) == [(1, "user_id")]
    assert rows(table.read().orderBy("event_id"), "user_id") == [("old",), ("new",)]


@pytest.mark.parametrize(
    ("job", "kept"), [(quarantine_rejects, 3), (recover_late_events, 2)]
)
def test_quarantine_jobs_are_idempotent(spark, tmp_path, job, kept):
    late_event = make_event(event_timestamp=noon_plus(days=-2), row_no=1, event_key="k")
    events = feed(spark, late_event, late_event, make_event(user_id=""), make_event())
    table = ParquetTable(spark, tmp_path)
    assert [job(events, table), job(events, table)] == [kept, 0]
    assert set(events.columns) <= set(table.read().columns)


def test_backfill_rerun_recovers_from_crash_and_loads_new_files(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "in"
    write_landing_file(
        landing_dir,
        "a.csv",
        make_event(),
        make_event(),
        make_event(event_type="click"),
        make_event(user_id="u" * 51),
    )
    (landing_dir / "empty.csv").touch()
    landing = LandingFolder(spark, landing_dir)
    table = EventTable(spark, tmp_path / "events")
    quarantine = ParquetTable(spark, tmp_path / "quarantine")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "append", interrupted)
        backfill(landing, table, quarantine)
    backfill(landing, table, quarantine)
    write_landing_file(landing_dir, "b.csv", make_event())
    backfill(landing, table, quarantine)

    assert sorted_column_values(quarantine.read(), "reason") == [
        "bad_event_type",
        "overlong",
    ]
    reconciliation_df = reconcile_backfill(
        landing.files(), table.read(), quarantine.read()
    ).orderBy("file_name")
    assert rows(reconciliation_df) == [
        ("a.csv", 4, 2, 1, 1),
        ("b.csv", 1, 1, 0, 0),
        ("empty.csv", 0, 0, 0, 0),
    ]


def test_repair_preserves_valid_rows_and_is_idempotent_after_crash(
    spark, tmp_path, monkeypatch
):
    missing, duplicated, modified = (
        make_event(user_id=user_id, price=None)
        for user_id in ("lost", "doubled", "altered")
    )
    write_landing_file(tmp_path / "in", "a.csv", missing, missing, duplicated, modified)
    table = EventTable(spark, tmp_path / "events").create([FILE_NAME])
    landing = LandingFolder(spark, tmp_path / "in")
    existing_df = make_stored_events(
        spark,
        missing,
        duplicated,
        duplicated,
        modified | {"price": Decimal(1)},
        make_event(user_id="by hand"),
    )
    table.append(
        existing_df.withColumn(
            "file_name", F.when(F.col("user_id") != "by hand", "a.csv")
        )
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", interrupted)
        repair(table, landing)
    assert sorted_column_values(table.read(), "event_id") == [1, 2, 3, 4, 5]

    assert [rows(repair(table, landing)) for _ in range(2)] == [[("a.csv", 2, 2)], []]
    assert sorted_column_values(table.read().filter("event_id <= 5"), "event_id") == [
        1,
        2,
        5,
    ]
    assert sorted_column_values(
        table.read().filter("event_id > 5 AND price IS NULL"), "user_id"
    ) == ["altered", "lost"]
    assert table.state().load_no == 2
