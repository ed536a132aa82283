"""Label encoding for carrier and airport codes, stored as a table so the mapping need not fit in memory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.operators.lookup import join_lookup
from airlag.operators.running import with_row_number
from airlag.schema import ROUTE
from airlag.sources.datasets import read_table
from airlag.sources.tables import VersionedTable
from airlag.sources.workspace import new_scratch_path


def rank_distinct_codes(routes: DataFrame) -> DataFrame:
    """Return distinct carriers and airports as `kind` and `code`, with the rank within each kind as `place`."""
    codes = routes.unpivot([], ROUTE, "kind", "code").dropna().distinct()
    return with_row_number(codes, ["kind"], ["code"]).select("kind", "code", "place")


def fit_encoding(routes: DataFrame) -> DataFrame:
    """Assign consecutive zero-based indices to the codes of each kind, in sorted order."""
    return rank_distinct_codes(routes).select(
        "kind", "code", (F.col("place") - 1).alias("encoded")
    )


def with_encoded_codes(df: DataFrame, encoding: DataFrame) -> DataFrame:
    """Add `carrier_encoded` and `airport_encoded`. Unseen codes are encoded as null."""
    for kind, salt_key in zip(ROUTE, reversed(ROUTE)):
        lookup = (
            encoding.filter(F.col("kind") == kind)
            .select("code", "encoded")
            .toDF(kind, f"{kind}_encoded")
        )
        df = join_lookup(df, lookup, [kind], spread_by=salt_key)
    return df


def label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every code in the landing table, and store the encoding for use in scoring."""
    encoding = fit_encoding(read_table(spark, data_dir, "flights"))
    return VersionedTable(spark, new_scratch_path(spark, "encoding")).replace(encoding)
