"""Batch and streaming readers for the landing directory where producers publish event CSV files."""

import logging
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.schema import EVENT_FIELDS, EVENT_SCHEMA
from tillstream.sources.files import Location

log = logging.getLogger("landing")

# Spark's default maxFileAge silently skips files more than a week older than the latest file seen.
NO_AGE_LIMIT = "36500d"

# In-progress "*.csv.tmp" files are not matched. Spark readers cannot be configured to read hidden files.
PUBLISHED_FILE_GLOB = "*.csv"
HIDDEN_FILE_GLOB = "[._]*.csv"

# Matches a field and its trailing comma. Quoted fields allow commas and doubled quotes; unmatched quotes are literal.
_FIELD = r'((?:"[^"]*+")++|[^,]*+),'
_PLAIN_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"
_LOCAL_TIME = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,9})?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


class LandingFolder:
    """A directory of CSV files, each with a header followed by one event per line. Fields are mapped by position.

    Empty and space-only lines are dropped, then each file's first line is skipped without validation. Every other
    line yields a record, even if malformed: ``file_name``, ``landed_at`` (the file's modification time), the nine
    event fields, and ``corrupt_record``. Files whose names start with ``_`` or ``.`` are skipped with a warning.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.folder = Location(spark, path)

    def read(self) -> DataFrame:
        """Read the records from all files currently in the directory."""
        self.report_hidden_files()
        reader = self.spark.read.options(**self.folder.options_for_any_name())
        return self._decode(reader.text(self.path, pathGlobFilter=PUBLISHED_FILE_GLOB))

    def stream(
        self, files_per_batch: int = 1, max_file_age: str = NO_AGE_LIMIT
    ) -> DataFrame:
        """Stream records as files arrive, processing each file once, oldest first.

        The observed metric ``input`` reports the record count. Spark's own input row count includes dropped lines.
        """
        self.report_hidden_files()
        source_options = {
            "maxFilesPerTrigger": files_per_batch,
            "maxFileAge": max_file_age,
        }
        reader = self.spark.readStream.options(
            **self.folder.options_for_any_name(), **source_options
        )
        # If a file name contains a glob character, as in "events[1].csv", Spark reads all other files in that
        # micro-batch twice. recursiveFileLookup avoids this, but subdirectories must then be filtered out.
        lines = reader.text(
            self.path, pathGlobFilter=PUBLISHED_FILE_GLOB, recursiveFileLookup=True
        )
        top_level_path = F.concat(
            F.lit(f"{self.folder.uri_path()}/"), "_metadata.file_name"
        )
        records = self._decode(
            lines.filter(F.col("_metadata.file_path").endswith(top_level_path))
        )
        return records.observe("input", F.count("*").alias("records"))

    def files(self) -> DataFrame:
        """Return one row per file, CSV or not. Empty files lack ``landed_at``; hidden ones also lack ``content``."""
        scan = self.spark.read.load(
            self.path, "binaryFile", **self.folder.options_for_any_name()
        )
        non_empty = scan.select(
            "_metadata.file_name", "modificationTime", F.col("content").cast("string")
        )
        # Scans skip empty files, so recover them from Spark's cached file listing.
        listed = _input_files(scan).select(
            F.substring_index("value", "/", -1).alias("file_name")
        )
        empty = listed.join(non_empty, "file_name", "left_anti").select(
            "file_name", F.lit(None), F.lit("")
        )
        visible = non_empty.union(empty).withColumn(
            "file_name", unescape_name(F.col("file_name"))
        )
        hidden_names = pa.table(
            {"name": pa.array(self.report_hidden_files(), pa.string())}
        )
        hidden = self.spark.createDataFrame(hidden_names).select(
            "name", F.lit(None), F.lit(None)
        )
        return self._identify(
            visible.union(hidden).withColumnRenamed("modificationTime", "landed_at")
        )

    def report_hidden_files(self) -> list[str]:
        """Log a warning for hidden CSV files, which cannot be read until renamed, and return their names."""
        names = self.folder.names(HIDDEN_FILE_GLOB)
        if names:
            log.warning(
                "%d files in %s are not read, as their names hide them: %s",
                len(names),
                self.path,
                names[:10],
            )
        return names

    def _identify(self, df: DataFrame) -> DataFrame:
        """Derive columns from the on-disk ``file_name``. This is a no-op unless overridden."""
        return df

    def _decode(self, lines: DataFrame) -> DataFrame:
        non_blank = lines.filter(F.trim("value") != "").select(
            unescape_name(F.col("_metadata.file_name")).alias("file_name"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.make_valid_utf8("value").alias("line"),
            _is_first_line().alias("is_header"),
        )
        return parse_lines(
            self._identify(non_blank.filter("not is_header").drop("is_header"))
        )


def _is_first_line() -> Column:
    """Flag the first line of each file's first split. Large files remain splittable.

    Spark's CSV reader can skip headers, but it also drops lines containing only tabs or control characters.
    Only one integer per line is sent to the Python UDF.
    """

    @F.arrow_udf("boolean")
    def is_new_file(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_hash = pa.nulls(1, pa.int64())
        for hashes in batches:
            lagged_hashes = pa.concat_arrays([last_hash, hashes])
            last_hash = lagged_hashes[-1:]
            yield pc.coalesce(
                pc.not_equal(hashes, lagged_hashes[:-1]), hashes.is_valid()
            )

    path_hash = F.when(
        F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path")
    )
    return is_new_file.asNondeterministic()(path_hash)


def _input_files(scan: DataFrame) -> DataFrame:
    """Return the input file paths of ``scan`` in a ``value`` column, without transferring them out of the JVM."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace the ``line`` column with the nine parsed event fields and ``corrupt_record``.

    Empty, missing and unparseable fields become null, and extra fields are ignored. ``corrupt_record`` holds the
    raw line if the field count is wrong or a field fails to parse. Timestamps may include a ``T`` separator,
    fractional seconds and a zone offset, which defaults to UTC.

    Spark's CSV parser is avoided because two kinds of input would block a stream permanently: it fails on lines
    with tens of thousands of fields, and takes minutes to parse a price like ``1e99999999``.
    """

    def extract_field(index: int) -> Column:
        raw = F.get("fields", index)
        is_quoted = raw.startswith('"') & raw.endswith('"') & (raw != '"')
        unquoted = F.replace(
            raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(raw.isin("", '""'), None).when(is_quoted, unquoted).otherwise(raw)

    def evaluate_once(columns: dict[str, Column]) -> Column:
        # Use a generator, because the optimizer would inline a projection into every downstream filter.
        return F.inline_outer(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        )

    string_fields = {
        name: extract_field(index) for index, name in enumerate(EVENT_FIELDS)
    }
    price = string_fields["price"]
    ts = string_fields["event_timestamp"]
    zoned_ts = F.when(ts.rlike(rf"{_LOCAL_TIME}\z"), F.concat(ts, F.lit("Z")))
    typed_fields = {
        "price": F.when(price.rlike(_PLAIN_DECIMAL), price).try_cast(
            EVENT_SCHEMA["price"].dataType
        ),
        "event_timestamp": zoned_ts.when(
            ts.rlike(rf"{_LOCAL_TIME}{_ZONE}\z"), ts
        ).try_cast("timestamp"),
    }
    parse_failed = F.isnotnull(price) & F.isnull("price") | F.isnotnull(ts) & F.isnull(
        "event_timestamp"
    )
    return (
        lines.select(
            "*",
            evaluate_once(
                {
                    "fields": F.regexp_extract_all(
                        F.concat("line", F.lit(",")), F.lit(_FIELD)
                    )
                }
            ),
        )
        .select("*", evaluate_once(string_fields | typed_fields))
        .withColumn(
            "corrupt_record",
            F.when(
                (F.size("fields") != len(EVENT_FIELDS)) | parse_failed, F.col("line")
            ),
        )
        .drop("line", "fields")
    )


def unescape_name(name: Column) -> Column:
    """Decode a URI-encoded file name as reported by Spark, preserving literal plus signs."""
    return F.when(
        name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    ).otherwise(name)
