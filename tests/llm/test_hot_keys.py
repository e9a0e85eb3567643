import pytest
from pyspark.sql.functions import expr, spark_partition_id

from widescore.llm.hot_keys import join_skewed_groups, broadcast_or_salted_join

JOINS = [
    lambda df, counts_df: broadcast_or_salted_join(df, counts_df, ["key"], "left"),
    lambda df, counts_df: join_skewed_groups(df, counts_df, "key", "count"),
]


@pytest.mark.parametrize("join", JOINS)
def test_join_spreads_hot_key_across_partitions(
    spark, beyond_broadcast, configure, join
):
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(0, 9000, 1, 8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    joined = (
        join(skewed_df, skewed_df.groupBy("key").count())
        .withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
    )
    assert sorted(zip(joined["id"], joined["count"])) == [
        (i, 1 if i % 3 else 3000) for i in range(9000)
    ]
    assert joined["task"].value_counts().max() < 1500
