"""Replication of packed rows to tiles is balanced across tasks by output size."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from ratecraft.operators.tiles import Tiling


def test_replicating_small_input_to_many_tiles_avoids_partition_skew(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    packed_df = spark.range(200).selectExpr(
        "id AS user_id", "sequence(id, id + 99) AS item_id"
    )
    keys_df = spark.range(200 * 48).selectExpr(
        "0 AS cell", "id DIV 200 tile", "id % 200 user_id"
    )
    tiled_df = Tiling({}, 48).packs_for(keys_df, packed_df, "user_id")
    partitions = (
        tiled_df.groupBy(spark_partition_id()).agg(F.sum(F.size("item_id"))).collect()
    )
    sizes = [size for _, size in partitions]
    assert sum(sizes) == 48 * 200 * 100 and max(sizes) < 0.25 * sum(sizes)
