"""Write web pages as WARC archives, make whole-file gzip archives seekable, and read records by offset.

An archive compressed as one gzip stream is not splittable: one task must read it from the start. The
normaliser decompresses it once and writes each record as a separate gzip member, with a sidecar
index of offsets. After that any task can read any record.
"""

import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.llm import relational
from airlag.llm.relational import (
    left_join_by_id,
    salted_join_groups,
    deduplicate_by_id,
    stored,
    text_or_empty,
)
from airlag.llm.tasks import arrow_schema, map_batches, prepare_workers
from airlag.llm.warc_format import (
    BLANK_LINE,
    MalformedRecord,
    create_file,
    open_file,
    read_records,
)
from airlag.sources import files

INDEX_SUFFIX = ".index.json"
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, target_uri string"
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, http_headers string, payload binary"
)

# The WARC fields that become columns; the index holds the first three.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_INDEX_FIELDS = ("record_id", "record_type", "target_uri")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 2 << 20


def sha1_base32(payload: Column) -> Column:
    """Return the base-32 SHA-1 digest used in WARC files. Every ten hex digits become eight base-32 digits."""

    def hex_to_base32(digest: Column) -> Column:
        digits = F.concat(
            *(
                F.lpad(F.conv(F.substring(digest, pos, 10), 16, 32), 8, "0")
                for pos in range(1, 40, 10)
            )
        )
        return F.translate(
            digits,
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]


def _record_id(page_id_col: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(page_id_col).cast("string"), F.lit(">"))


def parse_page_id(record_id_col: str) -> Column:
    """Extract the `page_id` from a record id generated by `write_archives`; return null for any other id."""
    return F.regexp_extract(record_id_col, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate the payload of a page with a larger id, with the largest such id as `response_id`."""
    digests = pages.filter(F.length("payload") >= min_bytes)
    digests = stored(
        digests.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest")),
        "payload-digests",
    )
    groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("group_size")
    )
    groups = stored(groups.filter(F.col("group_size") > 1), "equal-payloads")
    members = salted_join_groups(digests, groups, "digest", F.col("page_id"))
    return stored(
        members.filter(F.col("page_id") != F.col("response_id")).select(
            "page_id", "response_id"
        ),
        "revisits",
    )


def write_archives(
    pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 0
) -> None:
    """Write one record per page (`page_id`, `url`, `html`) into a new folder of whole-file gzip archives.

    Among identical payloads of at least `min_revisit_bytes`, the page with the largest id is the response.
    The others are revisits, which hold only the HTTP headers. Null html becomes empty, a null url becomes
    `about:blank`, and line breaks in a url are percent-encoded. Rows with a null id are dropped,
    and the rest are deduplicated by id. Empty input produces an archive with no records.
    """
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    pages = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    pages = left_join_by_id(pages, _find_revisits(pages, min_revisit_bytes), "page_id")

    is_revisit = F.col("response_id").isNotNull()
    header_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    http_headers = F.concat(
        F.lit(header_prefix),
        F.length("payload").cast("string"),
        F.lit(BLANK_LINE.decode()),
    )
    block = F.concat(
        http_headers, F.when(is_revisit, "").otherwise(F.col("payload").cast("string"))
    )
    uri = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.coalesce(uri, F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1_base32(F.col("payload"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("response_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()
    )
    record = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines, F.lit(""), "block")
    writer = (
        pages.withColumn("block", block)
        .select(record)
        .write.option("zlib.compress.level", "BEST_SPEED")
    )
    with relational.releasing_shuffles(pages.sparkSession):
        writer.text(folder, compression="gzip", lineSep=BLANK_LINE.decode())


def _normalise_file(source: str, folder: str, compression_level: int) -> dict:
    stem = source.rpartition("/")[2].partition(".")[0]
    archive = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    record_count, offset, error = 0, 0, None
    # The archive is committed first, so an index never points into a missing file.
    with create_file(f"{folder}/{archive}{INDEX_SUFFIX}") as index, create_file(
        f"{folder}/{archive}"
    ) as output:
        with open_file(source) as compressed, gzip.GzipFile(
            fileobj=compressed, mode="rb"
        ) as decompressed:
            try:
                for record in read_records(decompressed):
                    length = output.write(
                        zlib.compress(record.to_bytes(), compression_level, _GZIP_WBITS)
                    )
                    entry = {"archive": archive, "offset": offset, "length": length}
                    entry |= {
                        name: record.fields.get(_FIELDS[name]) for name in _INDEX_FIELDS
                    }
                    index.write(f"{json.dumps(entry)}\n".encode())
                    record_count, offset = record_count + 1, offset + length
            except (MalformedRecord, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                error = str(exc)
    return {
        "source": source,
        "archive": archive,
        "records": record_count,
        "bytes": offset,
        "error": error,
    }


def normalise_archives(
    spark: SparkSession, source: str, folder: str, compression_level: int = 3
) -> DataFrame:
    """Rewrite the gzip archives at `source` into a new `folder`, one member per record, each with an index.

    Returns a row per file: `source`, `archive`, `records`, `bytes` and `error`. For a corrupt file,
    the complete records before the failure are kept, and `error` describes it. Multi-member gzip
    input is also supported. A task streams its files and holds one record in memory at a
    time; executors access both folders through Arrow's file systems.
    """
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    schema = "source string, archive string, records long, bytes long, error string"
    fields = arrow_schema(schema)

    def normalise_batch(batch: pa.RecordBatch) -> dict:
        reports = [
            _normalise_file(path, folder, compression_level)
            for path in batch["path"].to_pylist()
        ]
        return pa.RecordBatch.from_pylist(reports, fields).to_pydict()

    paths = spark.read.format("binaryFile").load(source).select("path")
    report = stored(map_batches(paths, normalise_batch, schema), "normalised-archives")
    files.write_bytes(spark, f"{folder}/_SUCCESS", b"")
    return report


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes of a normalised folder: one row per record, with the columns of `INDEX_SCHEMA`."""
    return spark.read.json(
        folder, INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def _parse_record_row(gzip_member: bytes) -> dict:
    (record,) = read_records(io.BytesIO(zlib.decompress(gzip_member, _GZIP_WBITS)))
    http_headers, payload = record.http_parts()
    fields = {name: record.fields.get(field) for name, field in _FIELDS.items()}
    return fields | {"http_headers": http_headers, "payload": payload}


def _read_ranges(
    batches: Iterator[pa.RecordBatch], folder: str, fields: pa.Schema
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for (archive, _), range_entries in groupby(
        entries, lambda entry: (entry["archive"], entry["range"])
    ):
        spans = [
            (entry["offset"], entry["offset"] + entry["length"])
            for entry in range_entries
        ]
        range_start, range_end = spans[0][0], spans[-1][1]
        with open_file(f"{folder}/{archive}") as file:
            content = file.read_at(range_end - range_start, range_start)
        rows = [
            _parse_record_row(content[start - range_start : end - range_start])
            for start, end in spans
        ]
        yield pa.RecordBatch.from_pylist(rows, fields)


def fetch_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records referenced by the index rows, with the columns of `RECORD_SCHEMA`.

    Filter the index first to read a subset. Nearby records are fetched in one range read, and
    a large archive is split across many tasks.
    """
    spark = index.sparkSession
    prepare_workers(spark)
    entries = index.select(
        "archive",
        "offset",
        "length",
        F.floor(F.col("offset") / _READ_BYTES).alias("range"),
    )
    entries = entries.repartition(
        relational.shuffle_partitions(spark), "archive", "range"
    )
    read_partition = partial(
        _read_ranges, folder=folder, fields=arrow_schema(RECORD_SCHEMA)
    )
    return entries.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )
