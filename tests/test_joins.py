"""Skew-aware joins match plain joins and spread hot keys across tasks."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import bit_xor, count, spark_partition_id, xxhash64

from ratecraft.operators import joins
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 = 1 THEN NULL ELSE id % 1000 END"
    )
    return spark.range(200_000).selectExpr("id", f"int({key_expr}) AS key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(500).selectExpr("id AS key", "id * 2 AS value")
    joined = joins.lookup_join(skewed, lookup_df, "key", how)
    assert_same_rows(joined, skewed.join(lookup_df, "key", how).select(joined.columns))


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed):
    assert (
        max_partition_fraction(
            joins.lookup_join(skewed, spark.range(1000).toDF("key"), "key")
        )
        < 0.3
    )


def test_hot_keys_are_computed_once_and_reused_for_subsets(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "_hot_keys", hot_keys_spy := Mock(wraps=joins._hot_keys))
    hot_keys = joins.make_hot_key_provider(skewed)
    lookup_df = spark.range(1000).toDF("key")
    assert not hot_keys_spy.called
    for subset in (skewed, skewed.filter("id % 3 = 0")):
        joined = joins.lookup_join(subset, lookup_df, "key", hot_keys=hot_keys)
        assert joined.count() == subset.join(lookup_df, "key").count()
        assert max_partition_fraction(joined) < 0.3
    assert hot_keys_spy.call_count == 1


def test_hot_keys_from_another_dataframe_do_not_change_result(spark, skewed):
    key_exprs = [
        "string(key) AS name",
        "unhex(md5(string(key))) AS digest",
        "key > 3 AS flag",
    ]
    df = spark.range(20).toDF("key").selectExpr("key", *key_exprs)
    join_keys = ["name", "digest", "flag"]
    lookup_df = df.filter("key % 2 = 1").withColumnRenamed("key", "value")
    joined = joins.lookup_join(
        df,
        lookup_df,
        join_keys,
        "left",
        joins.make_hot_key_provider(skewed.selectExpr(*key_exprs)),
    )
    assert_same_rows(
        joined, df.join(lookup_df, join_keys, "left").select(joined.columns)
    )


def test_join_groups_splits_large_group_into_blocks(spark):
    left = spark.range(3000).selectExpr("id AS a", "if(id < 2900, 0, id) AS key")
    right = spark.range(3100).selectExpr("id AS b", "if(id < 2000, 0, id) AS key")
    joined = joins.join_groups(
        *joins.with_group_sizes(left, right, ["key"]), ["key"], ("a", "b"), 16
    )
    checksum_aggs = [count("*"), bit_xor(xxhash64("a", "b"))]
    assert (
        joined.agg(*checksum_aggs).first()
        == left.join(right, "key").agg(*checksum_aggs).first()
    )
    assert max_partition_fraction(joined) < 0.3
