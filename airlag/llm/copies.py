"""Number rows with duplicate ids so that even heavily duplicated rows can be distributed across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.llm.relational import shuffle_partitions, split_by_bitmap_filter, stored
from airlag.operators.running import with_running_totals

MAX_ROWS_PER_COPY_GROUP = 16
_COPIES_PER_ROW = 10_000


def with_first_copy(df: DataFrame) -> DataFrame:
    """Add `first_copy`, an offset for numbering the rows of each (`doc_id`, `first_copy`) group without collisions.

    Each group has at most `MAX_ROWS_PER_COPY_GROUP` rows. For more frequent ids, including null, every
    row gets its own offset. Offsets are derived from row content, so task retries are deterministic.
    """
    zero_offset = F.lit(0).cast("long").alias("first_copy")
    keyed = df.select(F.xxhash64("doc_id").alias("key"), F.struct("*").alias("row"))
    hot_keys = stored(
        keyed.groupBy("key").count().filter(F.col("count") > MAX_ROWS_PER_COPY_GROUP),
        "crowded-ids",
    )
    if hot_keys.isEmpty():
        return df.select("*", zero_offset)

    candidates, non_candidates = split_by_bitmap_filter(keyed, hot_keys, "key")
    row_counts = (
        candidates.groupBy("key", "row")
        .count()
        .withColumn("digest", F.sha2(F.to_json("row"), 256))
    )
    last_index = F.col("count_before") + F.col("count") - 1
    copy_indices = F.sequence(
        "first", F.least(F.col("first") + _COPIES_PER_ROW - 1, last_index)
    )
    numbered = (
        with_running_totals(row_counts, ["key"], ["digest"], ["count"])
        .withColumn(
            "first",
            F.explode(F.sequence("count_before", last_index, F.lit(_COPIES_PER_ROW))),
        )
        .repartition(shuffle_partitions(df.sparkSession), "key", "first")
        .select("row.*", F.explode(copy_indices).alias("first_copy"))
    )
    return non_candidates.select("row.*", zero_offset).union(numbered)
