"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from airlag.functions.arithmetic import row_sum, total
from airlag.functions.coercion import null_to_zero
from airlag.sources.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.airlag.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_SLOT_BYTES = 8


def _estimate_size_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's size in bytes within a row: a fixed-width slot plus any variable-length data."""
    slot = F.lit(_SLOT_BYTES).cast("long")
    if isinstance(dtype, StringType | BinaryType):
        return slot + null_to_zero(F.octet_length(value))
    if isinstance(dtype, StructType):
        return row_sum(
            [
                slot,
                *(
                    _estimate_size_bytes(value[field.name], field.dataType)
                    for field in dtype
                ),
            ]
        )
    if isinstance(dtype, ArrayType):
        return F.coalesce(
            F.aggregate(
                value,
                slot,
                lambda acc, item: acc + _estimate_size_bytes(item, dtype.elementType),
            ),
            slot,
        )
    if isinstance(dtype, MapType):
        keys = F.map_keys(value)
        values = F.map_values(value)
        return _estimate_size_bytes(
            keys, ArrayType(dtype.keyType)
        ) + _estimate_size_bytes(values, ArrayType(dtype.valueType))
    return slot


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's estimated size is within the broadcast limit."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return (
        df.agg(total(_estimate_size_bytes(F.struct("*"), df.schema))).first()[0]
        <= limit
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have at most one row per join key.

    The lookup table is broadcast if it is small enough. Otherwise the join is salted with the hash
    of `spread_by`, and each lookup row is replicated only to the salts that occur for its key. A rare
    key is therefore copied once, while a hot key is spread across all tasks. Omit `spread_by` only
    when the join keys cannot be skewed.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    if spread_by is None:
        return df.join(lookup_df, list(join_keys), how)
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")
