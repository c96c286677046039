"""Boundary cases for histograms and equal-width buckets."""

from pyspark.sql import functions as F

from cardlens.operators.bins import histogram, equal_width_bucket
from tests.helpers import frame, sorted_rows


def collect_histogram(spark, values):
    df = frame(spark, "n bigint", [(value,) for value in values])
    return sorted_rows(histogram(df, F.col("n"), 3))


def collect_range_classes(spark, values):
    df = frame(spark, "n bigint", [(value,) for value in values])
    return dict(
        sorted_rows(
            df.select("n", equal_width_bucket(df, "n", ["LOW", "MIDDLE", "HIGH"]))
        )
    )


def test_bins_include_lower_edge_and_last_bin_includes_upper_edge(spark):
    assert collect_histogram(spark, [0, 3, 6, 9, None]) == [
        (1, 0, 3, 1),
        (2, 3, 6, 1),
        (3, 6, 9, 2),
    ]


def test_constant_values_fall_in_middle_bin_of_widened_range(spark):
    bins = collect_histogram(spark, [5, 5])
    assert [count for *_, count in bins] == [0, 2, 0]
    assert (bins[0][1], bins[-1][2]) == (4.5, 5.5)
    assert [count for *_, count in collect_histogram(spark, [2**62])] == [0, 1, 0]


def test_all_null_input_returns_no_bins(spark):
    assert collect_histogram(spark, [None]) == []


def test_large_values_just_below_edge_fall_in_lower_bin(spark):
    max_value = 2**53
    counts = [
        count
        for *_, count in collect_histogram(spark, [0, 2 * max_value // 3, max_value])
    ]
    assert counts == [1, 1, 1]


def test_bucket_edges_are_rounded_down(spark):
    expected = {1: "LOW", 31: "LOW", 32: "MIDDLE", 63: "MIDDLE", 64: "HIGH", 96: "HIGH"}
    assert collect_range_classes(spark, expected) == expected
    assert collect_range_classes(spark, [4, 4]) == {4: "HIGH"}
