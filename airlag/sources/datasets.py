"""Batch and streaming readers for input tables."""

from pyspark.sql import DataFrame, SparkSession

from airlag.sources import files
from airlag.sources.tables import VersionedTable

BATCH_BYTES_SETTING = "spark.airlag.maxBatchBytes"
DEFAULT_BATCH_BYTES = 1024**4


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` in `data_dir`, which may be a Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the versioned table at `path`, falling back to plain Parquet."""
    table = VersionedTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_path(spark, table_path(data_dir, name))


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, so that a large backlog is committed incrementally."""
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))


def stream_path(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Stream existing and new Parquet files at `path`. If `schema` is omitted, a file must exist to infer it from."""
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    reader = reader.option("maxBytesPerTrigger", batch_bytes(spark))
    if files.is_file(spark, path):
        # The file source accepts a folder or a glob but not a single file, so convert the path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_path(spark, table_path(data_dir, name))
