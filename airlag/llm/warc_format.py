"""Parse and serialise WARC records (ISO 28500), with file helpers for streaming them in Spark tasks."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple
from uuid import uuid4

from pyarrow import NativeFile, fs

BLANK_LINE = b"\r\n\r\n"
_MAX_LINE = 1 << 24


class MalformedRecord(ValueError):
    """Raised when the next WARC record in a stream is invalid or truncated."""


class Record(NamedTuple):
    """A WARC record's raw header, its fields keyed by lower-cased name, and its content block."""

    header: bytes
    fields: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        return self.header + self.block + BLANK_LINE

    def http_parts(self) -> tuple[str | None, bytes]:
        """Split the block into its HTTP headers (None for non-HTTP content) and its payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return None, self.block
        headers, _, payload = self.block.partition(BLANK_LINE)
        return headers.decode(errors="replace"), payload


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip(" \t\r") for name, colon, value in lines if colon}


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes in chunks, so that a corrupt length can't allocate more memory than the content needs."""
    chunks = []
    while length and (chunk := stream.read(min(length, _MAX_LINE))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise MalformedRecord("the content is cut short")
    return b"".join(chunks)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed stream. Only Content-Length delimits a block, regardless of its content."""
    while line := stream.readline(_MAX_LINE):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedRecord("a record must begin with WARC/")
        lines = [line]
        while line.strip():
            lines.append(line := stream.readline(_MAX_LINE))
        header = b"".join(lines)
        fields = _parse_header_fields(header)
        if not line or not fields.get("content-length", "").isdecimal():
            raise MalformedRecord("the header is cut short or has no Content-Length")
        yield Record(header, fields, _read_block(stream, int(fields["content-length"])))


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and a path within it."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def open_file(path: str) -> NativeFile:
    filesystem, resolved_path = _resolve_path(path)
    return filesystem.open_input_file(resolved_path)


@contextmanager
def create_file(path: str) -> Iterator[NativeFile]:
    """Write to a hidden per-attempt temp file, then rename it, so a failed task leaves no partial file at `path`."""
    filesystem, resolved_path = _resolve_path(path)
    folder = resolved_path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, resolved_path)
