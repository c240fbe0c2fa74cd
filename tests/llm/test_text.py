"""Tests for array search and substring helpers against their plain Python equivalents."""

from itertools import combinations_with_replacement

from pyspark.sql.functions import col, lit

from habitline.llm.text import paged_substring, split_into_pages, sorted_contains


def test_sorted_contains_matches_python_membership(spark):
    sorted_arrays = [list(range(0, 2 * size, 2)) for size in range(19)]
    cases = [(values, target) for values in sorted_arrays for target in range(-1, 39)]
    df = spark.createDataFrame(cases, "values ARRAY<INT>, wanted INT")
    actual = df.select(sorted_contains(col("values"), col("wanted"))).collect()
    assert [row[0] for row in actual] == [target in values for values, target in cases]


def test_paged_substring_indexes_by_code_point_across_pages(spark):
    text = ("aé😀\r\n\u2028z" * 500)[:3072]
    cases = list(
        combinations_with_replacement([0, 1, 1023, 1024, 1025, 2048, 3071, 3072], 2)
    )
    df = spark.createDataFrame(cases, "start INT, end INT")
    actual = df.select(
        paged_substring(split_into_pages(lit(text)), col("start"), col("end"))
    ).collect()
    assert [row[0] for row in actual] == [text[start:end] for start, end in cases]
