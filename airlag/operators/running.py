"""Running totals and row numbers over groups of any size.

A window function sends a whole group to one task. This module range-partitions rows into blocks so
that a large group spans many of them. Each block is summed in its own task, starting from an offset
row that holds the sum of the preceding blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlag.functions.coercion import null_to_zero
from airlag.sources.workspace import materialize


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """For each of `value_cols`, add `<name>_before` (the sum over the group's preceding rows) and `<name>_total`.

    Group columns must not be null, and `order_by` must be unique within a group.
    """
    # Range bounds are sampled, so materialize to fix the block assignments before they are reused.
    blocks_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*group_cols)
    preceding_blocks = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        blocks_df.groupBy(*group_cols, "_block")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .withColumns(
            {f"{name}_total": F.sum(name).over(group_window) for name in value_cols}
        )
        .withColumns(
            {
                name: null_to_zero(F.sum(name).over(preceding_blocks))
                for name in value_cols
            }
        )
        .withColumn("_opens_block", F.lit(True))
    )

    block_window = Window.partitionBy(*group_cols, "_block").orderBy(
        F.desc_nulls_last("_opens_block"), *order_by
    )
    preceding_rows = block_window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = {
        f"{name}_before": F.sum(name).over(preceding_rows) for name in value_cols
    }
    group_totals = {
        f"{name}_total": F.max(f"{name}_total").over(preceding_rows)
        for name in value_cols
    }
    return (
        blocks_df.unionByName(offsets_df, allowMissingColumns=True)
        .repartitionById(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_block"
        )
        .withColumns(running_totals | group_totals)
        .filter(F.col("_opens_block").isNull())
        .select(*df.columns, *running_totals, *group_totals)
    )


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add `place`, the 1-based row number within each group, and `group_size`."""
    counted_df = df.withColumns({"_all": F.lit(0), "_rows": F.lit(1)})
    counted_df = with_running_totals(
        counted_df, group_cols or ["_all"], order_by, ["_rows"]
    )
    return counted_df.select(
        *df.columns,
        (F.col("_rows_before") + 1).alias("place"),
        F.col("_rows_total").alias("group_size"),
    )
