import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lead, spark_partition_id

from tallygrid.operators.skew import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    range_partitioned_window,
)
from tests.support import assert_same_rows, executed_plan


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where 1/3 of keys are 0, 1/6 are null and the rest are spread out."""
    return spark.range(num_rows).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 1000 END AS key"
    )


def max_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_broadcast_size_check_includes_strings_nested_in_structs(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "1000")
    assert Lookup.of(
        session.range(10).selectExpr("id", "struct('short' AS text) AS s"), "id"
    ).fits
    assert not Lookup.of(
        session.sql("SELECT struct(repeat('é', 500) AS text) AS s"), "s"
    ).fits
    assert not Lookup.of(session.range(100), "id").fits


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(large_spark, how):
    skewed_df = make_skewed_df(large_spark, 30_000)
    lookup_df = large_spark.range(900).selectExpr("id AS key", "-id AS value")
    joined_df = Lookup.of(lookup_df, "key").join(skewed_df, how, spread_by=["id"])
    assert "SortMergeJoin" in executed_plan(joined_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


def test_salting_rejects_mismatched_join_key_types(large_spark):
    lookup = Lookup.of(large_spark.range(3).selectExpr("int(id) AS key"), "key")
    with pytest.raises(TypeError, match="same types"):
        lookup.join(make_skewed_df(large_spark, 9), "inner", spread_by=["id"])


def test_salting_distributes_hot_key_across_partitions(large_spark):
    skewed_df = make_skewed_df(large_spark, 120_000)
    lookup_df = large_spark.range(1000).selectExpr("id AS key", "-id AS value")
    assert max_partition_share(skewed_df.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        max_partition_share(
            Lookup.of(lookup_df, "key").join(skewed_df, "left", spread_by=["id"])
        )
        < 1 / 4
    )


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_range_partitioned_window_matches_standard_window(large_spark, size):
    skewed_df = make_skewed_df(large_spark, size).selectExpr(
        "*", "nullif(id % 5, 0) AS mark"
    )
    window = Window.partitionBy("key").orderBy("id")
    assert_same_rows(
        range_partitioned_window(
            skewed_df, ["key"], ["id"], {"place": "1", "so_far": "id"}, {"next": "mark"}
        ),
        skewed_df.select(
            "*",
            count("*").over(window),
            F.sum("id").over(window),
            lead("mark").over(window),
        ),
    )


def test_range_partitioned_window_splits_single_group_across_partitions(large_spark):
    single_key_df = large_spark.range(50_000).selectExpr("id", "0 AS key")
    ranked_df = range_partitioned_window(single_key_df, ["key"], ["id"], {"place": "1"})
    assert max_partition_share(ranked_df.filter("place > 0")) < 1 / 4
