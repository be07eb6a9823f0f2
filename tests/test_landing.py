import csv
import io
import re
from collections import Counter
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.building import (
    CSV_HEADER,
    NOON,
    noon_plus,
    sorted_column_values,
    csv_line,
    make_event,
    write_landing_file,
    get_query_plan,
    capture_query_plans,
    rows,
    make_stored_events,
    table,
)
from tillstream.operators.landing_audit import audit_files, hourly_backlog, reconcile
from tillstream.operators.validation import validate
from tillstream.schema import EVENT_FIELDS
from tillstream.session import scoped_settings
from tillstream.sources import landing_export
from tillstream.sources.landing import LandingFolder
from tillstream.sources.landing_export import publish_events, read_published
from tillstream.sources.replay import RestoredLanding
from tillstream.sources.tables import MetadataTable
from tillstream.streaming import runner

VALID_LINE = csv_line(make_event())

# Synthetic CSV lines, most deliberately corrupted: (line, fields that differ from the default event, is_corrupt).
LINE_CASES = [
    (VALID_LINE, {}, False),
    (
        csv_line(make_event(product_name='a "b", c\\')),
        {"product_name": 'a "b", c\\'},
        False,
    ),
    (VALID_LINE.replace("Lamp", '""'), {"product_name": None}, False),
    (VALID_LINE.replace("user_1", " "), {"user_id": " "}, False),
    ("#" + VALID_LINE, {"user_id": "#user_1"}, False),
    (VALID_LINE.replace("20.00", "1.005"), {"price": Decimal("1.01")}, False),
    (VALID_LINE.replace("20.00", "-0.004"), {"price": Decimal("0.00")}, False),
    (VALID_LINE.replace("20.00", "abc"), {"price": None}, True),
    (VALID_LINE.replace("20.00", "123456789.00"), {"price": None}, True),
    (VALID_LINE.replace("20.00", "1e99999999"), {"price": None}, True),
    (VALID_LINE.replace("03-09", "02-31"), {"event_timestamp": None}, True),
    (VALID_LINE.replace("09 12:00:00", "09T12:00:00"), {}, False),
    (
        VALID_LINE.replace("12:00:00", "12:00:00.250"),
        {"event_timestamp": noon_plus(milliseconds=250)},
        False,
    ),
    (VALID_LINE.replace("09 12:00:00", "09T13:00:00+01:00"), {}, False),
    (VALID_LINE.replace(" 12:00:00", ""), {"event_timestamp": None}, True),
    (VALID_LINE.replace("12:00:00", "24:00:00"), {"event_timestamp": None}, True),
    (VALID_LINE.replace("12:00:00", "12:00:60"), {"event_timestamp": None}, True),
    (VALID_LINE.removesuffix(",mobile"), {"device_type": None}, True),
    (VALID_LINE + ",spare", {}, True),
    (VALID_LINE + ",x" * 30_000, {}, True),
    (
        csv_line(make_event(product_name="," * 30_000)),
        {"product_name": "," * 30_000},
        False,
    ),
]


def test_corrupt_records_are_kept_with_raw_line(spark, tmp_path):
    write_landing_file(tmp_path, "a.csv", *(line for line, _, _ in LINE_CASES))
    expected = [
        (*make_event(**overrides).values(), line if is_corrupt else None)
        for line, overrides, is_corrupt in LINE_CASES
    ]
    records = LandingFolder(spark, tmp_path).read()
    assert rows(records, *EVENT_FIELDS, "corrupt_record") == expected
    assert records.filter(F.isnotnull("corrupt_record")).count() == sum(
        is_corrupt for _, _, is_corrupt in LINE_CASES
    )


def test_csv_quoting_round_trips(spark, tmp_path):
    texts = list(
        map(
            "".join,
            product(
                ["", "a", " ", '"', ",", "\\", "\t", "#", "\0", "\u2028"], repeat=4
            ),
        )
    )
    text_columns = ("user_id", "product_name", "device_type")
    write_landing_file(
        tmp_path,
        "a.csv",
        *(make_event(**dict.fromkeys(text_columns, text)) for text in texts),
    )
    decoded = rows(
        LandingFolder(spark, tmp_path).read(), *text_columns, "corrupt_record"
    )
    assert [
        (text, row)
        for text, row in zip(texts, decoded, strict=True)
        if row != (*[text or None] * 3, None)
    ] == []


def test_only_completed_csv_files_are_read(spark, tmp_path):
    for name in ("a b+c.csv", "b.csv.tmp", "c.txt"):
        write_landing_file(tmp_path, name, make_event())
    assert rows(LandingFolder(spark, tmp_path).read(), "file_name", "landed_at") == [
        ("a b+c.csv", NOON)
    ]


def read_as_stream(landing, checkpoint):
    """Return the records from all micro-batches and the total input row count from their progress reports."""
    records = []
    progress = MetadataTable(landing.spark, f"{checkpoint}/reports")
    settings = runner.StreamSettings(checkpoint=str(checkpoint), trigger_interval=None)
    runner.monitor_query(
        runner.start(
            landing.stream(10),
            lambda batch_df, _: records.extend(rows(batch_df)),
            settings,
        ),
        progress,
    )
    return records, sum(sorted_column_values(progress.read(), "input_rows"))


def test_lines_of_only_tabs_or_control_characters_are_not_blank(spark, tmp_path):
    write_landing_file(
        tmp_path / "in", "a.csv", make_event(), "\t", "  ", "\x01", make_event()
    )
    (tmp_path / "in" / "b.csv").write_text(f" \n\t\n{VALID_LINE}\n")
    landing = LandingFolder(spark, tmp_path / "in")
    expected = {
        ("a.csv", "user_1", None): 2,
        ("a.csv", "\t", "\t"): 1,
        ("a.csv", "\x01", "\x01"): 1,
    }
    expected["b.csv", "user_1", None] = 1
    assert (
        Counter(rows(landing.read(), "file_name", "user_id", "corrupt_record"))
        == expected
    )
    streamed, input_rows = read_as_stream(landing, tmp_path / "progress")
    assert (Counter(streamed), input_rows) == (Counter(rows(landing.read())), 5)


def test_special_file_names_are_read_and_hidden_files_are_reported(
    spark, tmp_path, caplog
):
    readable = ["a 12:00.csv", "x:y[1]*.csv", "\u65e5" * 30 + ".csv"]
    hidden = [".b.csv", "_a.csv"]
    for name in readable + hidden:
        write_landing_file(tmp_path / "in", name, make_event())
    landing = LandingFolder(spark, tmp_path / "in")
    assert sorted_column_values(landing.read(), "file_name") == readable
    assert all(name in caplog.text for name in hidden)
    statuses = dict(rows(audit_files(landing.files()), "file_name", "status"))
    assert statuses == dict.fromkeys(readable, "published") | dict.fromkeys(
        hidden, "hidden"
    )
    assert (
        sorted(
            record[0] for record in read_as_stream(landing, tmp_path / "progress")[0]
        )
        == readable
    )


def test_large_file_is_split_across_partitions_and_only_header_is_dropped(
    spark, tmp_path
):
    write_landing_file(
        tmp_path, "a.csv", *(make_event(price=Decimal(i)) for i in range(500))
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        records = (
            LandingFolder(spark, tmp_path)
            .read()
            .withColumn("task", F.spark_partition_id())
        )
        assert sorted_column_values(records, "price") == list(range(500))
        assert len(set(sorted_column_values(records, "task"))) > 4


def test_validation_parses_each_line_once(spark, tmp_path):
    write_landing_file(tmp_path, "a.csv", make_event())
    assert (
        get_query_plan(validate(LandingFolder(spark, tmp_path).read())).count(
            "regexp_extract_all"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["../a~.csv", "\u65e5" * 80 + ".csv"], ids=["upward", "long"]
)
def test_restore_preserves_file_metadata_and_prevents_path_traversal(
    spark, tmp_path, name
):
    timestamps = {
        "landed_at": noon_plus(days=-9),
        "arrived_at": noon_plus(microseconds=7),
    }
    archive = table(
        spark,
        "landing_files",
        [{"file_name": name, "content": f"{CSV_HEADER}\n{VALID_LINE}", **timestamps}],
    )
    landing = RestoredLanding(spark, tmp_path / "in")
    assert landing.restore(archive) == 1
    assert rows(landing.read(), "file_name", *timestamps) == [
        (name, *timestamps.values())
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_audit_reports_status_and_duplicates_for_files_on_disk(spark, tmp_path):
    original = "events_20250309_120000_1.csv"
    for name in (original, "a copy.csv", "b.csv.tmp"):
        write_landing_file(tmp_path, name, make_event(), "  ")
    (tmp_path / "empty.txt").touch()
    assert rows(
        audit_files(LandingFolder(spark, tmp_path).files()).orderBy("file_name")
    ) == [
        ("a copy.csv", "published", False, True, 1, original),
        ("b.csv.tmp", "unfinished", False, True, 1, original),
        ("empty.txt", "foreign", False, False, 0, None),
        (original, "published", True, True, 1, None),
    ]


def test_backlog_excludes_files_read_before_their_landing_time(spark):
    files = [
        {"file_name": "slow.csv", "landed_at": NOON, "arrived_at": noon_plus(hours=2)},
        {
            "file_name": "skewed.csv",
            "landed_at": noon_plus(hours=2),
            "arrived_at": NOON,
        },
    ]
    backlog = hourly_backlog(table(spark, "landing_files", files)).orderBy("hour")
    assert rows(backlog) == [
        (NOON, 1, 1, 1, -7200.0),
        (noon_plus(hours=2), 1, 1, 0, 7200.0),
    ]


def test_reconciliation_detects_missing_duplicate_and_modified_events(spark):
    def make_file_events(**events_by_file):
        events = make_stored_events(
            spark,
            *(
                event | {"user_id": name}
                for name, file_events in events_by_file.items()
                for event in file_events
            ),
        )
        return events.withColumn("file_name", F.col("user_id"))

    original = make_event(product_category=None)
    column_shifted = make_event(product_name=None, product_category="Lamp")
    expected = make_file_events(
        altered=[original],
        doubled=[make_event()],
        lost=[make_event()],
        right=[make_event()] * 2,
    )
    actual = make_file_events(
        altered=[column_shifted], doubled=[make_event()] * 2, right=[make_event()] * 2
    )
    assert rows(reconcile(expected, actual).orderBy("file_name")) == [
        ("altered", 1, 1, 1, 1),
        ("doubled", 1, 2, 0, 1),
        ("lost", 1, 0, 1, 0),
        ("right", 2, 2, 0, 0),
    ]


def test_published_files_are_numbered_row_limited_and_ingestible(spark, tmp_path):
    output_dir = tmp_path / "out box"
    events = make_stored_events(
        spark, *(make_event(price=Decimal(i)) for i in range(25))
    ).coalesce(1)
    assert publish_events(events, output_dir) == 3
    file_numbers = [
        re.fullmatch(r"events_\d{8}_\d{6}_(\d+)\.csv", path.name)[1]
        for path in output_dir.iterdir()
    ]
    assert sorted(file_numbers) == ["1", "2", "3"]
    assert all(
        path.read_text().startswith(CSV_HEADER + "\n") for path in output_dir.iterdir()
    )
    records = LandingFolder(spark, output_dir).read()
    assert sorted(Counter(sorted_column_values(records, "file_name")).values()) == [
        5,
        10,
        10,
    ]
    assert sorted_column_values(records, "price") == list(range(25))


@pytest.fixture(params=["few files", "many files"])
def export_size(request, monkeypatch):
    """Run a test twice: with the default single-task limit, and with distributed file numbering forced."""
    if request.param == "many files":
        monkeypatch.setattr(landing_export, "MAX_NAMES_IN_ONE_TASK", 0)
    return request.param


def test_export_scans_files_once_for_numbering(spark, tmp_path, export_size):
    events = make_stored_events(
        spark, *(make_event(price=Decimal(i)) for i in range(1, 121))
    ).coalesce(1)
    plans = capture_query_plans(
        spark, lambda: publish_events(events, tmp_path, rows_per_file=1)
    )
    assert sum("Scan binaryFile" in plan for plan in plans) == 1
    assert any("_piece" in plan for plan in plans) == (export_size == "many files")
    file_number = F.regexp_extract("file_name", r"_(\d+)\.csv$", 1).cast("int")
    assert sorted(
        rows(read_published(spark, tmp_path).select(file_number, "price"))
    ) == [(n, n) for n in range(1, 121)]


def test_export_keeps_duplicate_and_blank_rows_and_skips_empty_files(
    spark, tmp_path, export_size
):
    null_event = dict.fromkeys(EVENT_FIELDS)
    events = [
        make_event(event_id=7),
        make_event(event_id=7),
        null_event,
        null_event | {"user_id": ""},
    ]
    # The first partition is empty, so its task writes a header-only file.
    empty_df = (
        make_stored_events(spark, make_event())
        .repartition(1)
        .filter(F.rand() > F.col("price"))
    )
    assert publish_events(empty_df, tmp_path) == 0
    assert (
        publish_events(
            empty_df.union(make_stored_events(spark, *events)),
            tmp_path,
            rows_per_file=1,
        )
        == 4
    )
    assert sorted(path.stem.rpartition("_")[2] for path in tmp_path.iterdir()) == [
        "1",
        "2",
        "3",
        "4",
    ]
    published = Counter(rows(read_published(spark, tmp_path), *EVENT_FIELDS))
    assert published == {tuple(make_event().values()): 2, tuple(null_event.values()): 2}


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(st.lists(st.text(max_size=6), min_size=30, max_size=30))
def test_export_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    output_dir = tmp_path_factory.mktemp("export")
    texts += map(
        "".join,
        product(
            ["", "a", " ", '"', ",", "\\", "\r", "\n", "\t", "#", "\0", "\ufeff"],
            repeat=3,
        ),
    )
    text_columns = ("user_id", "product_name", "device_type")
    publish_events(
        make_stored_events(
            spark, *(make_event(**dict.fromkeys(text_columns, text)) for text in texts)
        ),
        output_dir,
        rows_per_file=500,
    )
    assert Counter(rows(read_published(spark, output_dir), *text_columns)) == Counter(
        (text or None,) * 3 for text in texts
    )
    files = [
        io.StringIO(path.read_bytes().decode(), newline="")
        for path in output_dir.iterdir()
    ]
    assert Counter(
        row["product_name"] for file in files for row in csv.DictReader(file)
    ) == Counter(texts)


def test_export_warns_about_embedded_line_breaks(spark, tmp_path, caplog):
    publish_events(
        make_stored_events(
            spark,
            make_event(),
            make_event(product_name="two\nlines"),
            make_event(session_id="a\r"),
        ),
        tmp_path,
    )
    assert "2 exported events have line breaks" in caplog.text


def test_exports_never_overwrite_each_other_or_publish_empty_files(spark, tmp_path):
    events = make_stored_events(spark, make_event())
    assert [
        publish_events(df, tmp_path)
        for df in (events, events.repartition(4), events.limit(0))
    ] == [1, 1, 0]
    assert read_published(spark, tmp_path).count() == len(list(tmp_path.iterdir())) == 2


def test_failed_export_is_cleaned_up_and_retried(spark, tmp_path, monkeypatch):
    write_csv = DataFrameWriter.csv
    failures = iter([True, True, True, False])

    def fail_after_writing(*args, **options):
        write_csv(*args, **options)
        if next(failures):
            raise OSError("disk full")

    monkeypatch.setattr(DataFrameWriter, "csv", fail_after_writing)
    with pytest.raises(OSError, match="disk full"):
        publish_events(
            make_stored_events(spark, make_event()),
            tmp_path,
            attempts=2,
            retry_delay_s=0,
        )
    assert list(tmp_path.iterdir()) == []
    publish_events(
        make_stored_events(spark, make_event()), tmp_path, attempts=2, retry_delay_s=0
    )
    assert rows(read_published(spark, tmp_path), *EVENT_FIELDS) == [
        tuple(make_event().values())
    ]
