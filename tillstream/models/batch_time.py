"""Regression of micro-batch processing time on batch size and warm-up, for tuning triggers and file limits."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.throughput import mark_warmup


@dataclass(frozen=True)
class BatchTimeModel:
    """``processing_time_ms = base_ms + ms_per_record * record_count``, plus ``warmup_ms`` for a warm-up batch.

    All fields except ``batches`` are None if there is no unique fit. ``r_squared`` is also None if all
    processing times are equal.
    """

    batches: int
    base_ms: float | None = None
    ms_per_record: float | None = None
    warmup_ms: float | None = None
    r_squared: float | None = None


def fit_batch_times(timings: DataFrame) -> BatchTimeModel:
    """Fit ordinary least squares in one aggregation, using exact sums to detect singular systems reliably."""
    terms = {
        "1": F.lit(1),
        "x": F.col("record_count"),
        "w": F.col("is_warmup"),
        "y": F.col("processing_time_ms"),
    }
    decimals = {name: term.cast("decimal(19,0)") for name, term in terms.items()}
    sum_exprs = (
        F.sum(decimals[a] * decimals[b]).alias(a + b)
        for a, b in combinations_with_replacement(terms, 2)
    )
    sums = {
        name: int(total or 0)
        for name, total in mark_warmup(timings).agg(*sum_exprs).first().asDict().items()
    }
    n = sums["11"]

    def scaled_covariance(a: str, b: str) -> int:
        return n * sums[a + b] - sums["1" + a] * sums["1" + b]

    xx, xw, xy, ww, wy, yy = (
        scaled_covariance(a, b) for a, b in combinations_with_replacement("xwy", 2)
    )
    determinant = xx * ww - xw * xw
    if not determinant:
        return BatchTimeModel(n)
    per_record = Fraction(xy * ww - wy * xw, determinant)
    warmup = Fraction(wy * xx - xy * xw, determinant)
    intercept = (sums["1y"] - per_record * sums["1x"] - warmup * sums["1w"]) / n
    r_squared = float((per_record * xy + warmup * wy) / yy) if yy else None
    return BatchTimeModel(
        n, float(intercept), float(per_record), float(warmup), r_squared
    )
