"""Audit reports on landing folder files (``file_name``, ``landed_at``, ``arrived_at`` and ``content``)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import seconds_between, utc_hour
from tillstream.functions.events import fingerprint
from tillstream.operators.skew import lookup_join
from tillstream.schema import CSV_HEADER, EVENT_FIELDS
from tillstream.workspace import materialize

# File naming convention used by producers.
FILE_NAME_PATTERN = r"\Aevents_\d{8}_\d{6}_\d+\.csv\z"

_STARTS_WITH_HEADER = rf"\A(?:[ \r\n]*[\r\n])?{CSV_HEADER}(?:[\r\n]|\z)"
_NON_BLANK_LINE = r"[^ \r\n][^\r\n]*"


def is_published() -> Column:
    """Return a predicate matching the files that the ingest job reads."""
    return F.col("file_name").endswith(".csv")


def audit_files(files: DataFrame) -> DataFrame:
    """Validate each file's name and header, count its records, and identify the original if it is a duplicate.

    Contents are read once and compared by their SHA-256 digest, so they are never shuffled.
    """
    text = F.regexp_replace("content", r"\A\uFEFF", "")
    status = (
        F.when(F.isnull("content"), "hidden")
        .when(is_published(), "published")
        .when(F.col("file_name").endswith(".csv.tmp"), "unfinished")
        .otherwise("foreign")
    )
    file_metadata = materialize(
        files.select(
            "file_name",
            "landed_at",
            status.alias("status"),
            F.col("file_name").rlike(FILE_NAME_PATTERN).alias("name_ok"),
            text.rlike(_STARTS_WITH_HEADER).alias("header_ok"),
            F.greatest(F.regexp_count(text, F.lit(_NON_BLANK_LINE)) - 1, F.lit(0))
            .cast("long")
            .alias("records"),
            F.sha2("content", 256).alias("digest"),
        )
    )
    originals = (
        file_metadata.filter(F.col("records") > 0)
        .groupBy("digest")
        .agg(
            F.min_by("file_name", F.struct("landed_at", "file_name")).alias("original")
        )
    )
    copy_of = F.nullif("original", "file_name")
    return lookup_join(file_metadata, originals, ["digest"], how="left").select(
        "file_name",
        "status",
        "name_ok",
        "header_ok",
        "records",
        copy_of.alias("copy_of"),
    )


def extract_record_lines(files: DataFrame) -> DataFrame:
    """Extract each record ``line`` from the published files' contents, independently of the landing folder reader."""
    lines = F.split(F.regexp_replace("content", r"\A\uFEFF", ""), r"[\r\n]")
    non_blank = F.posexplode(F.filter(lines, lambda line: F.trim(line) != "")).alias(
        "number", "line"
    )
    return (
        files.filter(is_published())
        .select("*", non_blank)
        .filter(F.col("number") > 0)
        .drop("content", "number")
    )


def reconcile(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Reconcile each file's expected events with its stored events, comparing all fields.

    ``missing_rows`` were lost or altered, and ``surplus_rows`` duplicated or altered. Events are compared by a
    64-bit fingerprint of their nine fields, so only file names and numbers are shuffled.
    """

    def fingerprint_events(events: DataFrame, is_stored: bool) -> DataFrame:
        return events.select(
            "file_name", fingerprint(EVENT_FIELDS), F.lit(is_stored).alias("is_stored")
        )

    expected_count = F.col("wanted")
    stored_count = F.col("found")
    return (
        fingerprint_events(expected, False)
        .union(fingerprint_events(stored, True))
        .groupBy("file_name", "fingerprint")
        .agg(
            F.count_if(~F.col("is_stored")).alias("wanted"),
            F.count_if("is_stored").alias("found"),
        )
        .groupBy("file_name")
        .agg(
            F.sum(expected_count).alias("expected_rows"),
            F.sum(stored_count).alias("stored_rows"),
            F.sum(F.greatest(expected_count - stored_count, F.lit(0))).alias(
                "missing_rows"
            ),
            F.sum(F.greatest(stored_count - expected_count, F.lit(0))).alias(
                "surplus_rows"
            ),
        )
    )


def hourly_backlog(files: DataFrame) -> DataFrame:
    """Count the files landed and read in each hour, and the backlog at the end of that hour."""
    wait_seconds = seconds_between("landed_at", "arrived_at")
    # With clock skew, a file can appear to be read before it lands. Such a file never enters the backlog.
    queued = (wait_seconds > 0).cast("long")

    def build_delta(timestamp_col: str, queue_change: Column, wait_s: Column) -> Column:
        return F.struct(
            utc_hour(timestamp_col).alias("hour"),
            queue_change.alias("change"),
            wait_s.alias("wait_s"),
        )

    deltas = F.array(
        build_delta("landed_at", queued, F.lit(None)),
        build_delta("arrived_at", -queued, wait_seconds),
    )
    hourly_stats = (
        files.filter(is_published())
        .select(F.inline(deltas))
        .groupBy("hour")
        .agg(
            F.count_if(F.isnull("wait_s")).alias("files_landed"),
            F.count("wait_s").alias("files_read"),
            F.sum("change").alias("change"),
            F.max("wait_s").alias("max_wait_s"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per hour.
    backlog = F.sum("change").over(Window.orderBy("hour"))
    return hourly_stats.select(
        "hour",
        "files_landed",
        "files_read",
        backlog.alias("waiting_at_end"),
        "max_wait_s",
    )
