"""Run NumPy and Arrow code inside Spark tasks, on batches and shards of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airlag.llm.relational import shuffle_partitions, text_or_empty
from airlag.sources import files
from airlag.sources.workspace import new_scratch_path

_ARCHIVE = "airlag-modules.zip"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Make airlag importable on executors that don't have it installed, and limit the Arrow batch size.

    With Spark's default batch size, each task would hold several copies of 10,000 documents in memory.
    A batch size already configured on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 << 20)
    if any(name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    path = f"{new_scratch_path(spark, 'modules')}/{_ARCHIVE}"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def slice_batch(
    batch: pa.RecordBatch, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices with about `max_bytes` of `column` each."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
    _, starts, counts = np.unique(
        (np.cumsum(sizes) - sizes) // max_bytes, return_index=True, return_counts=True
    )
    return (batch.slice(start, count) for start, count in zip(starts, counts))


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_by: str | None = None,
    max_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply `func` to each batch, or to each slice if `slice_by` is set. It must return a dict of `schema`'s columns."""
    prepare_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in (
                slice_batch(batch, slice_by, max_bytes) if slice_by else [batch]
            ):
                yield pa.RecordBatch.from_pydict(func(batch_slice), output_schema)
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_batches, schema)


def as_bytes(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `doc_id`, `text` as UTF-8 bytes (empty if null), and `extra_cols`."""
    return docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().cast("binary").alias("text"),
        *extra_cols,
    )


def decode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode bytes to strings. Spark allows invalid UTF-8, which is replaced with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def hash_shard(key: str | Column, num_shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_shards)).cast("int")


def group_evenly(df: DataFrame, column: str, num_groups: int) -> GroupedData:
    """Group by a column of integer ids below `num_groups`, distributing the groups evenly across partitions."""
    prepare_workers(df.sparkSession)
    return df.repartitionById(
        min(num_groups, shuffle_partitions(df.sparkSession)), column
    ).groupBy(column)


def map_shards(
    df: DataFrame,
    func: Callable[[pa.Table], dict],
    schema: str,
    shard_by: str | Column,
    num_shards: int,
) -> DataFrame:
    """Hash-partition `df` by `shard_by` into `num_shards` shards and apply `func` to each. `shard` holds the shard id."""
    output_schema = arrow_schema(schema)
    groups = group_evenly(
        df.withColumn("shard", hash_shard(shard_by, num_shards)), "shard", num_shards
    )
    return groups.applyInArrow(
        lambda table: pa.Table.from_pydict(func(table), output_schema), schema
    )
