import random

from pyspark.sql import functions as F

from airlag.llm.components import connected_components
from airlag.llm.relational import salted_join_groups, deduplicate_by_id, anti_join_by_id
from tests.llm.corpus import table


def test_deduplicates_by_id_and_drops_null_ids(spark):
    df = table(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")],
        "doc_id long, text string",
    )
    result = deduplicate_by_id(df.withColumn("a.map", F.create_map(F.lit(1), F.lit(2))))
    assert result.columns == [*df.columns, "a.map"]
    assert sorted(row[:2] for row in result.collect()) == [(1, "b"), (2, None)]


def test_anti_join_removes_only_matching_ids(spark):
    ids = [-(2**63), -65, -1, 0, 63, 64, 2**40, 2**63 - 1]
    df = table(spark, [(doc_id,) for doc_id in ids], "doc_id long")
    excluded_ids = spark.createDataFrame(
        [(doc_id,) for doc_id in [*ids[::2], 7, None]], "doc_id long"
    )
    result = anti_join_by_id(df, excluded_ids)
    assert result.columns == df.columns
    assert sorted(row.doc_id for row in result.collect()) == ids[1::2]


def test_salted_join_distributes_skewed_key_across_partitions(spark, as_if_large):
    df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    group_sizes = df.groupBy("key").agg(F.count("*").alias("group_size"))
    joined_rows = (
        salted_join_groups(df, group_sizes, "key", F.col("id"))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row.id for row in joined_rows) == list(range(9000))
    assert {row.group_size for row in joined_rows if row.key == -1} == {3000}
    assert len({row.task for row in joined_rows if row.key == -1}) >= 3


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    pairs = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 400))]
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], "node long, other long"
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )
    assert sorted(connected_components(edges).collect()) == sorted(expected.items())
