"""Read and write UTF-8 CSV files with a header, preserving field values as is."""

import csv
from collections import Counter, defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airlag.functions.coercion import null_to_empty
from airlag.schema import require_columns
from airlag.sources import files

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Return the column names in a file's header. As in Spark, empty or duplicate names get an index suffix."""
    with closing(files.read_lines(spark, path)) as lines:
        header = next(
            csv.reader(
                filter(str.strip, (line.removeprefix("\ufeff") for line in lines))
            ),
            [],
        )
    counts = Counter(name.lower() for name in header)
    return tuple(
        name if name and counts[name.lower()] == 1 else f"{name or '_c'}{i}"
        for i, name in enumerate(header)
    )


def _group_paths_by_header(
    spark: SparkSession, paths: Sequence[str]
) -> dict[tuple[str, ...], list[str]]:
    """Group paths by header. Spark applies one schema to all files in a read, so each group is read separately."""
    paths_by_header = defaultdict(list)
    with ThreadPoolExecutor() as pool:
        for path, header in zip(paths, pool.map(partial(_read_header, spark), paths)):
            paths_by_header[header].append(path)
    return paths_by_header


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    required_cols: Sequence[str],
    line_breaks: bool = True,
) -> DataFrame:
    """Read all columns as strings under their header names, adding `source_file` if it is absent.

    Column order may differ between files, but each must contain `required_cols`. Parsing does not
    depend on file size. `line_breaks` allows multiline values, which makes files non-splittable (one
    task each); set it to False if no value contains a newline, so large files can be read in parallel.
    """
    dfs = []
    for header, group_paths in _group_paths_by_header(spark, paths).items():
        require_columns(header, required_cols, group_paths[0])
        reader = spark.read.schema(
            StructType([StructField(name, StringType()) for name in header])
        )
        raw_df = reader.options(**_CSV_OPTIONS, header=True, multiLine=line_breaks).csv(
            [*map(files.literal_pattern, group_paths)]
        )
        source_file = (
            null_to_empty("source_file")
            if "source_file" in header
            else F.col("_metadata.file_path")
        )
        dfs.append(raw_df.withColumn("source_file", source_file))
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def read_csv(
    spark: SparkSession,
    path: str,
    required_cols: Sequence[str],
    line_breaks: bool = True,
) -> DataFrame:
    """Read a file, directory or glob pattern with `read_csv_files`."""
    return read_csv_files(
        spark,
        [file.path for file in files.list_data_files(spark, path)],
        required_cols,
        line_breaks,
    )


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files to a new directory. Sort order is preserved when the files are read in filename order."""
    if files.exists(df.sparkSession, folder):
        raise FileExistsError(
            f"{folder} exists already; reports are never overwritten, so name a new target"
        )
    df.write.options(**_CSV_OPTIONS, header=True).partitionBy(*partition_by).csv(folder)
