"""DataFrame helpers shared by the corpus operators. All use only the native DataFrame API."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.operators.ranking import top_per_group
from airlag.sources.workspace import new_scratch_path

# Word separators, for use inside a regex character class.
WHITE_SPACE_CHARS = r"\x20\x09-\x0D"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BITMAP_WORDS = 1 << 20
_ROWS_PER_SALT = 256
_SALTED_KEYS = 10_000


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup within the block, so each write frees its shuffle files on completion."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet in shared storage, so it is computed once and survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with releasing_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `content_col` for each id.

    The id column is checked for duplicates first, so full rows are only shuffled if there are any.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return non_null_df
    rank_col = unique_column_name(df, "place")
    return top_per_group(
        non_null_df, [key], [F.desc(content_col), F.to_json(F.struct("*"))], 1, rank_col
    ).drop(rank_col)


def split_by_bitmap_filter(
    df: DataFrame, ids_df: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose integer id may be in `ids_df` and rows whose id is not.

    The ids are hashed into a broadcast bitmap of at most 2**20 words. The false positive rate
    grows as the bitmap fills up; there are no false negatives.
    """
    id_value = F.col(key).cast("long")
    word_index = F.pmod(F.xxhash64(F.shiftright(id_value, 6)), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), id_value.bitwiseAND(63).cast("int")
    )
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    bitmap = F.broadcast(
        ids_df.groupBy(word_index.alias(word_col)).agg(
            F.bit_or(bit_mask).alias(bits_col)
        )
    )
    is_set = (word_index == F.col(word_col)) & (
        bit_mask.bitwiseAND(F.col(bits_col)) != 0
    )
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def anti_join_by_id(df: DataFrame, ids_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows of `df` whose id is not in `ids_df`, shuffling only candidate matches."""
    ids_df = stored(ids_df.select(key), "listed-ids")
    candidates_df, unmatched_df = split_by_bitmap_filter(df, ids_df, key)
    return unmatched_df.unionByName(candidates_df.join(ids_df, key, "left_anti"))


def left_join_by_id(
    df: DataFrame, lookup_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Left-join a wide `df` to a materialized `lookup_df`, shuffling only candidate matches."""
    candidates_df, unmatched_df = split_by_bitmap_filter(df, lookup_df, key)
    return candidates_df.join(lookup_df, key, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def salted_join_groups(
    df: DataFrame, groups_df: DataFrame, key: str, salt_by: Column, how: str = "inner"
) -> DataFrame:
    """Join `df` to a materialized `groups_df`, which has one row per key with its row count in `group_size`.

    The 10,000 largest groups are salted in proportion to their size. This bounds the broadcast size
    and ensures that no unsalted key has more than 1/10,000 of the rows.
    """
    max_salts = F.lit(shuffle_partitions(df.sparkSession))
    hot_keys = (
        groups_df.filter(F.col("group_size") > _ROWS_PER_SALT)
        .orderBy(F.desc("group_size"), key)
        .limit(_SALTED_KEYS)
    )
    hot_keys = F.broadcast(
        hot_keys.select(
            key,
            F.least(F.ceil(F.col("group_size") / _ROWS_PER_SALT), max_salts).alias(
                "_salts"
            ),
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), num_salts)
    )
    replicated_df = groups_df.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )
