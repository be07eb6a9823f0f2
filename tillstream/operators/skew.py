"""Skew-aware joins and ordered scans that stay balanced when one key has a large share of all rows.

Both use a fixed-size sample to detect hot keys that would overload a task. Only those keys are split; without
any, the plan is a plain join or window. The sample affects only partitioning, never which rows are processed,
so results are exact. The input is read more than once: materialize it first if it is expensive to compute or
nondeterministic.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType
from pyspark.sql.window import WindowSpec

from tillstream.session import fits_broadcast, parallelism

SPLITS_PER_TASK = 2
SAMPLED_ROWS_PER_SPLIT = 50

_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup_df`` that has few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise hot keys are salted by row hash and input
    partition id, both of which are stable across retries, and the matching lookup rows are replicated for
    each salt value. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    hot_keys = _detect_hot_keys(df, keys)
    if not hot_keys:
        return df.join(lookup_df, keys, how)

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return _mark_hot_keys(side_df, keys, hot_keys).select(
            *side_df.columns, salt.alias("_piece")
        )

    num_splits = F.coalesce("_pieces", F.lit(1))
    # Offset the salt by partition id to spread identical rows from different partitions round-robin across splits.
    left = add_salt(
        df,
        (F.pmod(F.xxhash64(*df.columns), num_splits) + F.spark_partition_id())
        % num_splits,
    )
    right = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_splits - 1)))
    return left.join(right, [*keys, "_piece"], how).drop("_piece")


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    fits_one_task: bool = False,
    **lag_exprs: Column,
) -> DataFrame:
    """Scan each group of ``keys`` in ascending ``order``, which must have no ties.

    Adds a 1-based row number, ``position``, and one column per entry in ``lag_exprs`` with that expression's
    last non-null value over the group's preceding rows. Without keys, all rows form one group.

    Hot keys are range-partitioned into splits that are scanned in parallel. State from earlier splits is
    carried over through a summary with one row per split. Set ``fits_one_task`` for input known to fit in a
    single task: hot key detection is skipped and the input is read only once.
    """
    columns = df.columns
    group_key = F.struct(*keys) if keys else F.lit(True)
    sort_exprs = [
        F.xxhash64(group_key),
        *(F.col(expr) if isinstance(expr, str) else expr for expr in order),
    ]
    sort_key = F.struct(
        *(expr.alias(f"by_{index}") for index, expr in enumerate(sort_exprs))
    )
    df = df.withColumns({"_key": group_key, "_order": sort_key, **lag_exprs})

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        window = window.orderBy(*order)
        last_values = {name: _last_non_null_before(name, window) for name in lag_exprs}
        return {"position": F.row_number().over(window).cast("long"), **last_values}

    hot_keys = (
        []
        if fits_one_task
        else _detect_hot_keys(df, ["_key"], _sampled_split_boundaries().alias("cuts"))
    )
    if not hot_keys:
        group_window = Window.partitionBy(*(keys or ["_key"]))
        return df.withColumns(build_window_columns(group_window)).select(
            *columns, "position", *lag_exprs
        )

    split_index = F.when(
        F.isnotnull("_pieces"),
        _find_split_index(hot_keys, df.schema["_order"].dataType),
    )
    df = _mark_hot_keys(df, ["_key"], hot_keys).withColumn("_piece", split_index)
    carryover = _compute_split_carryover(
        df.filter(F.isnotnull("_pieces")), list(lag_exprs)
    )
    return (
        df.withColumns(build_window_columns(Window.partitionBy(*keys, "_piece")))
        .withColumn("_key", group_key)
        .join(F.broadcast(carryover), ["_key", "_piece"], "left")
        .select(
            *columns,
            (F.col("position") + F.coalesce("_rows_before", F.lit(0))).alias(
                "position"
            ),
            *(F.coalesce(name, f"_carried_{name}").alias(name) for name in lag_exprs),
        )
    )


def explode_range(
    df: DataFrame, end: Column, col_name: str, step: int = 10_000
) -> DataFrame:
    """Repeat each row with ``col_name`` from 1 to ``end`` inclusive, spread across tasks in chunks of ``step``."""
    chunk_starts = df.filter(end >= 1).withColumn(
        col_name, F.explode(F.sequence(F.lit(1), end, F.lit(step)))
    )
    chunks = chunk_starts.repartition(
        parallelism(df.sparkSession), *chunk_starts.columns
    )
    return chunks.withColumn(
        col_name,
        F.explode(F.sequence(col_name, F.least(F.col(col_name) + step - 1, end))),
    )


def _get_max_splits(df: DataFrame) -> int:
    return SPLITS_PER_TASK * parallelism(df.sparkSession)


def _detect_hot_keys(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> list[Row]:
    """Return each key hash (``group``) needing two or more splits (``pieces``), with ``agg_exprs`` over its sample.

    The sizes of the sample and the result scale with the session's parallelism, not with the data. Collecting
    the result to the driver ensures that every use, including task retries, gets the same split boundaries.
    Keys with colliding hashes share boundaries, which is harmless: any group may be split anywhere.
    """
    row_count = df.count()
    if row_count < 2 * SAMPLED_ROWS_PER_SPLIT:
        return []
    return sorted(
        df.sample(
            fraction=min(1.0, _get_max_splits(df) * SAMPLED_ROWS_PER_SPLIT / row_count),
            seed=0,
        )
        .groupBy(F.xxhash64(*keys).alias("group"))
        .agg(F.floor(F.count("*") / SAMPLED_ROWS_PER_SPLIT).alias("pieces"), *agg_exprs)
        .filter(F.col("pieces") >= 2)
        .collect()
    )


def _mark_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: list[Row]
) -> DataFrame:
    """Add ``_pieces``, the split count for each row's key, which is null unless the key is hot."""
    hot_table = pa.table(
        {
            "_group": [row.group for row in hot_keys],
            "_pieces": [row.pieces for row in hot_keys],
        }
    )
    split_counts = F.broadcast(df.sparkSession.createDataFrame(hot_table))
    return (
        df.withColumn("_group", F.xxhash64(*keys))
        .join(split_counts, "_group", "left")
        .drop("_group")
    )


def _sampled_split_boundaries() -> Column:
    """Return the ``_order`` values that divide a group's sampled rows into splits, as JSON strings."""
    sorted_values = F.sort_array(F.collect_list("_order"))
    boundaries = F.filter(
        sorted_values, lambda _, index: (index + 1) % SAMPLED_ROWS_PER_SPLIT == 0
    )
    return F.transform(
        boundaries, lambda boundary: F.to_json(boundary, _JSON_TIMESTAMP_OPTIONS)
    )


def _find_split_index(hot_keys: list[Row], order_type: DataType) -> Column:
    """Count the split boundaries below a row's ``_order`` using binary search.

    The boundaries form a single constant array, because joining them in would copy them into every row.
    """
    json_boundaries = [boundary for hot_key in hot_keys for boundary in hot_key.cuts]
    boundaries = F.from_json(
        F.lit(f"[{','.join(json_boundaries)}]"),
        ArrayType(order_type),
        _JSON_TIMESTAMP_OPTIONS,
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries, index + stride - 1) < F.col("_order"), index + stride
        ).otherwise(index)

    strides = [2**power for power in reversed(range(len(json_boundaries).bit_length()))]
    return F.aggregate(F.lit(strides), F.lit(0), advance)


def _compute_split_carryover(hot_df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return one row per split with the row count and last non-null values of its group's preceding splits."""
    split_summaries = hot_df.groupBy("_key", "_piece").agg(
        F.count("*").alias("_rows"),
        *(
            F.max_by(name, F.when(F.isnotnull(name), F.col("_order"))).alias(name)
            for name in col_names
        ),
    )
    group_window = Window.partitionBy("_key").orderBy("_piece")
    return split_summaries.select(
        "_key",
        "_piece",
        (F.sum("_rows").over(group_window) - F.col("_rows")).alias("_rows_before"),
        *(
            _last_non_null_before(name, group_window).alias(f"_carried_{name}")
            for name in col_names
        ),
    )


def _last_non_null_before(col_name: str, window: WindowSpec) -> Column:
    return F.last(col_name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
