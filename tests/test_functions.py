from datetime import date
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from shoplens.functions.calendar import as_of_join, fill_gaps
from shoplens.functions.expressions import clip, correlation, literal, round_half_even
from shoplens.functions.frames import create_literal_df, get_top_k_groups
from shoplens.functions.joins import detect_hot_keys, lookup, join_group_totals
from shoplens.functions.quantiles import compute_exact_quantiles
from shoplens.functions.ranking import SLICE_COL, sort_rows
from shoplens.functions.windows import Timeline, at_or_above_mean
from tests.comparison import collect_column, get_physical_plan, collect_sorted_rows

FACT_ROWS = 120_000
TIED_OR_SPARSE_INTS = st.integers(-3, 3) | st.integers(-1_000_000, 1_000_000)


@pytest.fixture(scope="module")
def wide_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def skewed_tables(spark):
    """Return a skewed fact table (1/3 key 7, 1/3 null keys) and a dimension missing some keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    fact_df = spark.range(FACT_ROWS, numPartitions=32).selectExpr("id", key_expr)
    return fact_df, spark.range(FACT_ROWS // 2).selectExpr(
        "id AS key", "id * 2 AS attribute"
    )


def test_hot_keys_include_null(wide_spark):
    fact_df, _ = skewed_tables(wide_spark)
    assert set(detect_hot_keys(fact_df, "key")) == {7, None}


def test_salt_bucket_counts_are_proportional_to_key_frequency(wide_spark):
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN -1 WHEN id % 10 = 1 THEN -2 ELSE id END AS key"
    )
    salt_buckets = detect_hot_keys(
        wide_spark.range(10 * FACT_ROWS).selectExpr(key_expr), "key"
    )
    assert salt_buckets == {-1: pytest.approx(32, abs=1), -2: 7}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(shuffling_spark, how):
    fact_df, dim_df = skewed_tables(shuffling_spark)
    salted_df = lookup(fact_df, dim_df, "key", how)
    unsalted_df = fact_df.join(dim_df, "key", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert salted_df.toArrow().sort_by("id") == unsalted_df.toArrow().sort_by("id")


def test_salted_lookup_reduces_partition_skew(wide_spark):
    def get_max_partition_rows(df):
        return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]

    fact_df, dim_df = skewed_tables(wide_spark)
    assert get_max_partition_rows(fact_df.join(dim_df, "key", "left")) > FACT_ROWS / 3
    assert get_max_partition_rows(lookup(fact_df, dim_df, "key")) < FACT_ROWS / 10


def test_salted_lookup_spreads_duplicate_rows_across_partitions(wide_spark):
    fact_df, dim_df = skewed_tables(wide_spark)
    joined_df = lookup(fact_df.select("key"), dim_df, "key").where("key = 7")
    assert joined_df.select(spark_partition_id()).distinct().count() > 8


def test_small_dimension_is_broadcast_unsalted(spark):
    plan = get_physical_plan(lookup(*skewed_tables(spark), "key"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_join_group_totals_is_null_safe(spark):
    df = create_literal_df(
        spark, [("a", 1), (None, 2), (None, 3)], "label string, n int"
    )
    totals_df = df.groupBy("label").agg(F.sum("n").alias("total"))
    assert collect_column(
        join_group_totals(df, totals_df, ["label"]), "total", by="n"
    ) == [1, 5, 5]


def test_running_totals_handle_ties_across_slice_boundaries(shuffling_spark):
    df = shuffling_spark.range(2000).selectExpr(
        "id", "IF(id % 10 = 0, id, 5) AS amount"
    )
    sorted_rows = sort_rows(df, [desc("amount"), "id"])
    expected = sorted(df.collect(), key=lambda row: (-row.amount, row.id))
    result_pdf = (
        sorted_rows.running_totals(rank="1", held="amount").orderBy("rank").toPandas()
    )
    assert list(result_pdf["rank"]) == list(range(1, 2001))
    assert list(result_pdf["id"]) == [row.id for row in expected]
    assert list(result_pdf["held"]) == list(accumulate(row.amount for row in expected))
    assert set(result_pdf["held_end"]) == {sum(row.amount for row in expected)}
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                sorted_rows.slices.groupBy(SLICE_COL).count()
            )
        )
        < 800
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(st.booleans(), TIED_OR_SPARSE_INTS), max_size=60))
def test_exact_quantiles_match_numpy(shuffling_spark, pairs):
    probabilities = {"p0": 0, "p20": 0.2, "p50": 0.5, "p99": 0.99, "p100": 1}
    df = create_literal_df(
        shuffling_spark, [*pairs, (True, None)], "side boolean, x bigint"
    )
    result = collect_sorted_rows(
        compute_exact_quantiles(df, "x", ["side"], **probabilities)
    )
    assert {side for side, *_ in result} == {side for side, _ in pairs}
    for side, n, *quantiles in result:
        values = [x for group, x in pairs if group == side]
        assert n == len(values)
        expected = np.quantile(values, list(probabilities.values()))
        assert list(map(float, quantiles)) == pytest.approx(expected, abs=1e-6)


def test_decimal_quantiles_are_exact(spark):
    amounts = [
        (Decimal(text),) for text in ("99999999999999.0001", "99999999999999.0002")
    ]
    df = create_literal_df(spark, amounts, "x decimal(18, 4)")
    assert compute_exact_quantiles(df, "x", q=0.25).first().q == Decimal(
        "99999999999999.000125"
    )


def test_gaps_are_filled_per_series(spark):
    january = date(2020, 1, 1)
    march = date(2020, 3, 1)
    sparse_rows = [("a", january, 5, 9), ("a", march, 6, 8), ("b", march, 7, 1)]
    series_df = create_literal_df(
        spark, sparse_rows, "key string, month date, sold int, stock int"
    )
    filled_df = fill_gaps(
        series_df, Timeline("month", ["key"]), "month", ["stock"], date(2020, 4, 30)
    )
    assert [
        (key, month.month, sold, stock)
        for key, month, sold, stock in collect_sorted_rows(filled_df)
    ] == [
        ("a", 1, 5, 9),
        ("a", 2, 0, 9),
        ("a", 3, 6, 8),
        ("a", 4, 0, 8),
        ("b", 3, 7, 1),
        ("b", 4, 0, 1),
    ]


def test_as_of_join_uses_latest_value_even_if_null(spark):
    dates_df = create_literal_df(
        spark, [(date(2020, 1, day),) for day in (1, 3, 4, 9)], "day date"
    )
    readings = [
        (date(2020, 1, 2), 10),
        (date(2020, 1, 4), 20),
        (date(2020, 1, 8), None),
    ]
    joined_df = as_of_join(
        dates_df,
        create_literal_df(spark, readings, "day date, level int"),
        Timeline("day"),
    )
    assert collect_column(joined_df, "level", by="day") == [None, 10, 20, None]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (round_half_even("75 + 25 * 0.93D", 1), 98.2),
        (round_half_even("75 + 25 * 0.966D", 1), 99.2),
        (round_half_even("2.675D", 2), 2.68),
        (clip("double(NULL)", 0, 1), None),
        (literal("it's \\ ${spark.master}"), "it's \\ ${spark.master}"),
    ],
)
def test_sql_expression_evaluates_to_expected_value(spark, expression, expected):
    assert spark.range(1).selectExpr(expression).first()[0] == expected


def test_correlation_with_a_constant_is_null(spark):
    df = spark.range(99, numPartitions=7).selectExpr("double(id) AS x", "0.1D AS y")
    assert df.selectExpr(correlation("x", "y")).first()[0] is None


def test_identical_values_are_all_at_or_above_mean(spark):
    df = spark.range(3).selectExpr("0.1D AS x")
    assert collect_sorted_rows(df.selectExpr(at_or_above_mean("x"))) == [(True,)] * 3


def test_top_k_groups_breaks_ties_by_ascending_key_nulls_last(spark):
    groups_df = create_literal_df(
        spark, [(None, 2), (12, 2), (3, 2), (1, None)], "plan int, value int"
    )
    assert [
        row.plan for row in get_top_k_groups(groups_df, "plan", "value", 4).collect()
    ] == [3, 12, None]
