"""Test the skew join, which salts hot keys."""

from pyspark.sql.functions import col, expr, lit, repeat, spark_partition_id

from hazeline.llm import joins
from tests.builders import settings
from tests.llm.corpus import get_executed_plan


def test_hot_key_is_distributed_across_partitions(spark, salted):
    skewed_df = spark.range(6000).withColumn("key", expr("if(id % 3 = 0, -1, id)"))
    lookup_df = skewed_df.where("key < 3000").groupBy("key").count()
    fixed_partitions_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "12",
    }
    with settings(spark, fixed_partitions_conf):
        joined_df = joins.skew_join(
            skewed_df, lookup_df, "key", uses="count", spread=skewed_df.id, how="left"
        )
        actual = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(actual.id) == list(range(6000))
    assert actual["count"].fillna(0).value_counts().to_dict() == {
        0: 2000,
        1: 2000,
        2000: 2000,
    }
    assert actual.task.value_counts().max() < 2 * 6000 / 12


def test_lookup_with_few_wide_rows_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    lookup_df = spark.range(2).withColumns(
        {"uses": lit(1), "wide": repeat(lit("x"), 600)}
    )
    joined_df = joins.skew_join(
        spark.range(9), lookup_df, "id", uses="uses", spread=col("id")
    )
    assert "SortMergeJoin" in get_executed_plan(joined_df)
