"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, closing, contextmanager

from pyspark.sql import SparkSession

from tillstream.session import scoped_settings

_DISCOVERY = "spark.sql.sources.parallelPartitionDiscovery"

# On a mounted file system, up to this many paths are listed without a Spark job.
PARALLEL_LISTING_THRESHOLD = 2048
CONCURRENT_CALLS = 32


class Location:
    """A file or directory on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._filesystem = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self._filesystem.exists(self._hadoop_path)

    def make_folder(self) -> None:
        self._filesystem.mkdirs(self._hadoop_path)

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. Fail if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._filesystem.deleteOnExit(self._hadoop_path)

    def glob(self, pattern: str) -> list[Location]:
        """Return the entries under this directory that match ``pattern``, sorted by path."""
        return [
            Location(self.spark, match.getPath().toString())
            for match in self._matches(pattern)
        ]

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names that match ``pattern``. Unlike ``glob``, this supports any file name."""
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        entries = (
            self._filesystem.listStatus(self._hadoop_path, glob_filter)
            if self.exists()
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def last(self, pattern: str) -> Location | None:
        """Return the last ``glob`` match, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return (
            Location(self.spark, matches[-1].getPath().toString()) if matches else None
        )

    def _matches(self, pattern: str):
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        return (
            self._filesystem.globStatus(
                Location(self.spark, f"{escaped_path}/{pattern}")._hadoop_path
            )
            or []
        )

    def read_bytes(self) -> bytes:
        with closing(self._filesystem.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file. Fail if it already exists."""
        with closing(self._filesystem.create(self._hadoop_path, False)) as stream:
            stream.write(content)

    def set_modified(self, epoch_millis: int) -> None:
        self._filesystem.setTimes(self._hadoop_path, epoch_millis, -1)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``. If multiple processes race for the same target, only one succeeds."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._filesystem.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not rename {self.path} to {target.path}")
        # If the target directory was created after the check above, Hadoop moves the source inside it.
        if (
            self._filesystem.isDirectory(target._hadoop_path)
            and (target / self.name).exists()
        ):
            raise FileExistsError(target.path)

    def remove(self) -> None:
        """Permanently delete this file or directory. Use only on paths created by the current job."""
        self._filesystem.delete(self._hadoop_path, True)

    @contextmanager
    def staging(self, prefix: str = "_staging") -> Iterator[Location]:
        """Yield a new staging subdirectory and delete it on exit. The default prefix hides it from Spark readers."""
        staging_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        staging_dir.make_folder()
        try:
            yield staging_dir
        finally:
            staging_dir.remove()

    def mounted_path(self) -> str | None:
        """Return the local path for Python file I/O, or None on file systems that require Hadoop, such as HDFS."""
        uri = self._uri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def reading_many_files(self) -> AbstractContextManager[None]:
        """Temporarily tune the session to read many small files. By default, Spark runs one listing task per path."""
        settings = {
            f"{_DISCOVERY}.parallelism": self.spark.sparkContext.defaultParallelism
        }
        if self.mounted_path():
            # Opening a mounted file is cheap, whereas a listing task would spawn a process per file.
            settings |= {
                f"{_DISCOVERY}.threshold": PARALLEL_LISTING_THRESHOLD,
                "spark.sql.files.openCostInBytes": "16k",
            }
        return scoped_settings(self.spark, settings)

    def options_for_any_name(self) -> dict[str, str]:
        """Return reader options for arbitrary file names. A colon breaks Hadoop's local checksum file lookup."""
        raw_fs_opts = {
            "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "fs.file.impl.disable.cache": "true",
        }
        return raw_fs_opts if self.mounted_path() else {}

    def uri_path(self) -> str:
        """Return the absolute path, URI-encoded to match the file paths that Spark reports."""
        return self._uri().getRawPath()

    def _uri(self):
        return self._filesystem.makeQualified(self._hadoop_path).toUri()


def call_concurrently(func: Callable[..., object], arg_tuples: Iterable[tuple]) -> None:
    """Call ``func`` with each argument tuple in a thread pool, since file system calls are I/O-bound.

    The number of pending calls is bounded. The first error is propagated.
    """
    with ThreadPoolExecutor(CONCURRENT_CALLS) as pool:
        futures = deque()
        for args in arg_tuples:
            futures.append(pool.submit(func, *args))
            if len(futures) > 4 * CONCURRENT_CALLS:
                futures.popleft().result()
        for future in futures:
            future.result()
