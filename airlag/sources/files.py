"""Utilities for small-file I/O and folder listings on any Hadoop-compatible file system."""

import hashlib
import json
import re
from collections.abc import Iterator
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    """File metadata: full path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_pattern(path: str) -> str:
    """Escape glob characters so that Spark readers match `path` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in `folder`, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """Return a sorted list of the non-empty files that Spark would read at `path`, without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path", "length", "unix_millis(modificationTime)")
    )
    if data_files := sorted(map(DataFile._make, files_df.collect())):
        return data_files
    raise FileNotFoundError(f"there is no data at {path}")


def short_digest(content: Any) -> str:
    """Return a truncated SHA-256 digest of a JSON-serializable value, such as the result of `list_data_files`."""
    return hashlib.sha256(json.dumps(content).encode()).hexdigest()[:16]


def read_lines(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the lines of a UTF-8 file, decompressing it if needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    jvm = spark._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    ).getCodec(hadoop_path)
    stream = (
        fs.open(hadoop_path)
        if codec is None
        else codec.createInputStream(fs.open(hadoop_path))
    )
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        yield from iter(reader.readLine, None)
    finally:
        reader.close()


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or folder to its final `path`. An existing `path` is never overwritten."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    if not fs.rename(_get_filesystem_and_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"could not rename {staging_path} to {path}")


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. The caller must have named and written it in the current run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by writing to a staging path and renaming it."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish(spark, staging_path, path)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_bytes(spark, path, json.dumps(content, indent=2, default=str).encode())
