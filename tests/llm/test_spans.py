from pyspark.sql import functions as F

from tests.llm.corpus import as_multiset
from tillstream.llm.spans import merge_spans


def test_merges_overlapping_and_adjacent_spans_ignoring_duplicates(spark):
    rows = [(1, 0, 10), (1, 2, 4), (1, 10, 12), (1, 13, 15), (2, 11, 14)]
    spans = spark.createDataFrame(rows * 100, "key int, start int, end int")
    merged = merge_spans(spans, F.count("*"))
    assert as_multiset(merged.collect()) == as_multiset(
        [(1, 0, 12, 3), (1, 13, 15, 1), (2, 11, 14, 1)]
    )
