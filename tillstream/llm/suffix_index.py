"""A log-structured index of sparse suffix arrays that finds long matches incrementally across document batches.

Each batch gets its own array, which is merge-joined against the existing levels. Two levels with the same number
of batches are merged into one (Bentley and Saxe, 1980), so n batches produce at most log2(n) + 1 levels.

A full suffix array would be several times the size of the corpus. These arrays store only the suffixes sampled by
winnowing (Grabowski and Raniszewski, 2017), sorted by their first ``depth`` bytes. Identical windows sample the same
suffix, so no window-length duplicate is missed. Each level is a table bucketed and sorted by suffix, so scans and
merges run as bucketed joins without a shuffle.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.execution import (
    KEY_TYPE,
    STAGED_JOB_SETTINGS,
    coalesce_batches,
    map_texts,
)
from tillstream.llm.hashing import Picks, RollingHash, winnow
from tillstream.llm.texts import (
    RaggedArray,
    iter_byte_segments,
    byte_slices,
    run_start_mask,
)
from tillstream.session import parallelism, scoped_settings
from tillstream.workspace import materialize, materialized, temporary_dir

# Map-side combine: each task sorts and deduplicates this many suffixes at a time, so a hot suffix cannot skew a shard.
COMBINE_BATCH_ROWS = 2**18

_SCAN_SETTINGS = STAGED_JOB_SETTINGS | {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true"
}


@dataclass(frozen=True)
class SuffixSampling:
    """Samples one suffix from the first ``choices`` positions of each sliding window of ``window`` bytes."""

    window: int

    @property
    def choices(self) -> int:
        """The number of candidate positions per window: a perfect square, about four fifths of the window size.

        On average, one in ``choices / 2`` suffixes is sampled.
        """
        return max(1, math.isqrt(self.window * 5 // 6)) ** 2

    @property
    def depth(self) -> int:
        """The number of leading bytes of a suffix that lie inside every window that could have sampled it."""
        return self.window - self.choices + 1

    def pick(self, texts: RaggedArray) -> tuple[Picks, np.ndarray]:
        """Return the sampled suffixes in ascending position order, and the hash of each one's first ``depth`` bytes."""
        parts = []
        for segment_offset, segment in iter_byte_segments(texts, self.window - 1):
            hashes = RollingHash(segment.values).sliding(self.depth)
            text_indices, *offsets = winnow(
                hashes, self.choices, self.window, segment.offsets
            )
            parts.append(
                [
                    text_indices,
                    *(segment_offset + offset for offset in offsets),
                    hashes[offsets[0]].view(np.int64),
                ]
            )
        text_indices, positions, first, last, hashes = np.hstack(parts)
        # Windows that sample the same suffix may span multiple segments, so merge their entries.
        is_run_start = run_start_mask(positions)
        return (
            Picks(
                text_indices[is_run_start],
                positions[is_run_start],
                first[is_run_start],
                last[np.roll(is_run_start, -1)],
            ),
            hashes[is_run_start],
        )


@dataclass(frozen=True)
class IndexLevel:
    """A suffix array covering a number of ``batches``. Each row has a ``suffix`` and its ``key`` and ``offset``."""

    batches: int
    rows: DataFrame
    storage: ExitStack

    def distinct(self, alias: str) -> DataFrame:
        """Return one location per suffix as a struct named ``alias``. The others were already reported as matches."""
        return (
            self.rows.filter("leads")
            .select("suffix", F.struct("key", "offset").alias(alias))
            .hint("merge")
        )


class SuffixIndex:
    """An incremental suffix index. Use it as a context manager so that its levels are deleted on exit."""

    def __init__(
        self, spark: SparkSession, sampling: SuffixSampling, shards: int | None = None
    ):
        self.spark, self.sampling = spark, sampling
        self.shards = shards or parallelism(spark)
        self.levels: list[IndexLevel] = []

    def __enter__(self) -> SuffixIndex:
        return self

    def __exit__(self, *_: object) -> None:
        while self.levels:
            self.levels.pop().storage.close()

    def add(self, documents: DataFrame) -> DataFrame:
        """Index a batch and return the ``key`` and ``offset`` of each new or existing suffix that gains a match.

        Suffixes match if their first ``sampling.depth`` bytes are equal. Only the first of several identical suffixes
        in a document is reported. Levels are merged before a batch is added, which avoids a merge after the last one.
        """
        with scoped_settings(self.spark, _SCAN_SETTINGS):
            while (
                len(self.levels) > 1
                and self.levels[-1].batches == self.levels[-2].batches
            ):
                self._merge_newest()
            with materialized(self._sorted_runs(documents)) as runs:
                self.levels.append(self._store(self._suffix_array(runs), batches=1))
                *old_levels, new_level = self.levels
                batch_matches = [
                    df.filter("repeated").select("key", "offset")
                    for df in (runs, new_level.rows)
                ]
                cross_batch_matches = [
                    _merge_join_suffixes(new_level, level) for level in old_levels
                ]
                return materialize(
                    reduce(DataFrame.union, batch_matches + cross_batch_matches).hint(
                        "rebalance"
                    )
                )

    def _sorted_runs(self, documents: DataFrame) -> DataFrame:
        """Return sorted runs of sampled suffixes. A suffix ``repeated`` in a run is null in all but its first row."""
        sampling = self.sampling

        def sort_runs(
            blocks: Iterator[tuple[pa.Array, RaggedArray]],
        ) -> Iterator[pa.RecordBatch]:
            for run in coalesce_batches(
                (_sample_suffixes(keys, texts, sampling) for keys, texts in blocks),
                COMBINE_BATCH_ROWS,
            ):
                run = run.sort_by("suffix")
                suffix = run["suffix"]
                adjacent_equal = pc.equal(suffix[1:], suffix[:-1]).to_numpy(
                    zero_copy_only=False
                )
                equals_prev = np.append(False, adjacent_equal)
                equals_next = np.append(adjacent_equal, False)
                columns = [
                    pc.if_else(equals_prev, None, suffix),
                    pc.or_(run["repeated"], equals_prev | equals_next),
                ]
                yield pa.record_batch(
                    [run["key"], run["offset"], *columns], schema=run.schema
                )

        return map_texts(
            documents,
            sort_runs,
            f"key {KEY_TYPE}, offset int, suffix binary, repeated boolean",
        )

    def _suffix_array(self, runs: DataFrame) -> DataFrame:
        suffix_window = Window.partitionBy("suffix").orderBy("key", "offset")
        is_first = F.isnull(F.lag("offset").over(suffix_window))
        is_new_duplicate = ~F.col("repeated") & (
            ~is_first | F.isnotnull(F.lead("offset").over(suffix_window))
        )
        partitioned_df = runs.filter(F.isnotnull("suffix")).repartition(
            self.shards, "suffix"
        )
        return partitioned_df.withColumns(
            {"leads": is_first, "repeated": is_new_duplicate}
        )

    def _merge_newest(self) -> None:
        first, second = self.levels[-2:]
        joined_df = first.distinct("first").join(
            second.distinct("second"), "suffix", "full"
        )
        locations = joined_df.select(
            "suffix", F.coalesce("first", "second").alias("place")
        )
        merged = self._store(
            locations.select("suffix", "place.*", F.lit(True).alias("leads")),
            2 * first.batches,
        )
        self.levels[-2:] = [merged]
        first.storage.close()
        second.storage.close()

    def _store(self, df: DataFrame, batches: int) -> IndexLevel:
        table_name = f"suffix_level_{uuid.uuid4().hex}"
        with ExitStack() as stack:
            temp_dir = stack.enter_context(temporary_dir(self.spark, "suffixes"))
            stack.callback(self.spark.sql, f"DROP TABLE IF EXISTS {table_name}")
            writer = df.write.bucketBy(self.shards, "suffix").sortBy("suffix")
            writer.saveAsTable(
                table_name, "parquet", path=temp_dir.path, compression="zstd"
            )
            return IndexLevel(batches, self.spark.table(table_name), stack.pop_all())


def _merge_join_suffixes(new: IndexLevel, old: IndexLevel) -> DataFrame:
    """Sort-merge join two levels and return both locations of each shared suffix."""
    return (
        new.distinct("new")
        .join(old.distinct("old"), "suffix")
        .select(F.inline(F.array("new", "old")))
    )


def _sample_suffixes(
    keys: pa.Array, texts: RaggedArray, sampling: SuffixSampling
) -> pa.RecordBatch:
    """Return the first occurrence of each sampled suffix per text. Periodic text samples the same suffix many times."""
    samples, hashes = sampling.pick(texts)
    order = np.lexsort((hashes, samples.text))
    run_starts = np.flatnonzero(run_start_mask(samples.text[order], hashes[order]))
    text_indices, positions, *_ = samples.take(order[run_starts])
    return pa.record_batch(
        {
            "key": keys.take(text_indices),
            "offset": (positions - texts.offsets[text_indices]).astype(np.int32),
            "suffix": byte_slices(texts.values, positions, positions + sampling.depth),
            "repeated": np.diff(run_starts, append=len(samples.text)) > 1,
        }
    )
