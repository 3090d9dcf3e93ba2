"""Write web pages as WARC files (ISO 28500), and scan WARC files, including corrupt ones.

Each task streams one file split, a record at a time. Spark's built-in sources would load a whole
file into memory, so tasks open files through Arrow's file systems: ``file``, ``hdfs``, ``s3`` or
``gs``.
"""

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvigil.session import shuffle_partitions
from logvigil.sources import files
from logvigil.sources.scratch import store

_GZIP_START = b"\x1f\x8b\x08"
_PLAIN_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_HEADER = re.compile(rb"WARC/1\.\d\r\n((?:[^\r\n]+\r\n)*)\r\n")
_MAX_HEADER_BYTES = 2**20
_STEP_BYTES = 2**12
_BUFFER_BYTES = 2**20


class WarcSegment(NamedTuple):
    """A byte range of a file: either one record, or corrupt data with no headers and no block."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes | None


def write_warc(
    pages: DataFrame, output_dir: str, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write each partition as one ``.warc.gz`` file; return each ``file`` and its ``records``.

    Each page (``page_id``, ``url``, ``html``) becomes one individually compressed resource record
    dated ``date``. Its record id is derived from the three values, so duplicate rows share it. Null
    URLs and HTML are written as empty. Each file is written atomically, even if its task is
    retried.
    """
    spark = pages.sparkSession
    files.require_absent(spark, output_dir)
    output_dir = files.qualify_path(spark, output_dir)
    fs, root = open_location(output_dir)
    fs.create_dir(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{root}/_pending-{uuid.uuid4().hex}"
        record_count = 0
        with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
            for batch in batches:
                for page in zip(*batch.columns):
                    record = _format_record(*(value.as_py() for value in page), date)
                    stream.write(zlib.compress(record, 3, _GZIP_FORMAT))
                record_count += len(batch)
        fs.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch({"file": [file_name], "records": [record_count]})

    binary_df = pages.select(
        "page_id", F.col("url").cast("binary"), F.col("html").cast("binary")
    )
    return store(binary_df.mapInArrow(write_partition, "file string, records long"))


def list_warc_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """List WARC files recursively, with full ``path``, relative ``file`` name and ``length``."""
    root = files.qualify_path(spark, input_dir)
    listing = spark.read.format("binaryFile").load(
        root, recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return listing.select(
        "path", F.substr("path", F.lit(len(root) + 2)).alias("file"), "length"
    )


def split_warc_files(
    spark: SparkSession, input_dir: str, split_bytes: int
) -> DataFrame:
    """Return each split's ``path``, ``file``, ``start`` and ``stop``, evenly partitioned."""
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes)
    )
    splits = list_warc_files(spark, input_dir).select(
        "path", "file", F.explode(starts).alias("start")
    )
    num_tasks = max(
        shuffle_partitions(spark), files.total_size(spark, input_dir) // split_bytes
    )
    partitioned = splits.repartitionByRange(num_tasks, "file", "start")
    return partitioned.withColumn("stop", F.col("start") + split_bytes)


def open_location(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and a path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def open_warc(path: str) -> BinaryIO:
    fs, location = open_location(path)
    return io.BufferedReader(fs.open_input_file(location), _BUFFER_BYTES)


def scan_warc(
    stream: BinaryIO, start: int = 0, stop: int | None = None
) -> Iterator[WarcSegment]:
    """Yield segments that cover each byte once. A corrupt segment ends at the next valid record.

    The split ``[start, stop)`` yields the records that begin in it and any corrupt data following
    them. Together, the splits yield the segments of the whole file. The one exception is a split
    that starts inside a record embedding another verbatim: the rest of that record is read twice.
    """
    size = stream.seek(0, io.SEEK_END)
    stop = size if stop is None else min(stop, size)
    record = _next_record(stream, start, stop if start else size, size)
    position = 0
    if start:
        position = record.offset if record else size
    while record:
        if position < record.offset:
            yield WarcSegment(position, record.offset - position, {}, None)
        if record.offset >= stop:
            return
        yield record
        position = record.offset + record.length
        record = _next_record(stream, position, size, size)
    if position < size:
        yield WarcSegment(position, size - position, {}, None)


def digest_range(stream: BinaryIO, offset: int, length: int) -> bytes:
    """Return the SHA-256 digest of a byte range as stored in the file."""
    stream.seek(offset)
    digest = hashlib.sha256()
    for bytes_read in range(0, length, _BUFFER_BYTES):
        digest.update(stream.read(min(length - bytes_read, _BUFFER_BYTES)))
    return digest.digest()


def _format_record(
    page_id: int | None, url: bytes | None, html: bytes | None, date: str
) -> bytes:
    target, block = quote(url or b"", safe="%/:?#[]@!$&'()*+,;="), html or b""
    digest = hashlib.sha256(block).hexdigest()
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target} {digest}').urn}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Block-Digest: sha256:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    )
    return "\r\n".join(header).encode() + _BLANK_LINE + block + _BLANK_LINE


def _next_record(
    stream: BinaryIO, offset: int, stop: int, size: int
) -> WarcSegment | None:
    """Return the first valid record that starts in ``[offset, stop)``, if any."""
    while offset < stop:
        if record := _read_record(stream, offset, size):
            return record
        offset = _next_candidate_offset(stream, offset + 1, stop)
    return None


def _read_record(stream: BinaryIO, offset: int, size: int) -> WarcSegment | None:
    """Read the uncompressed or gzipped record at ``offset``; return None if it is invalid."""
    stream.seek(offset)
    magic = stream.read(len(_PLAIN_START))
    stream.seek(offset)
    if magic.startswith(_GZIP_START):
        content = _decompress_member(stream)
        parsed = _parse_record(io.BytesIO(content), len(content))
    else:
        parsed = _parse_record(stream, size) if magic == _PLAIN_START else None
    return parsed and WarcSegment(offset, stream.tell() - offset, *parsed)


def _decompress_member(stream: BinaryIO) -> bytes:
    """Decompress one gzip member, leaving the stream at its end; return empty bytes if corrupt."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    parts = []
    try:
        while not decompressor.eof and (chunk := stream.read(_STEP_BYTES)):
            parts.append(decompressor.decompress(chunk))
    except zlib.error:
        return b""
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return b"".join(parts) if decompressor.eof else b""


def _parse_record(stream: BinaryIO, size: int) -> tuple[dict[str, str], bytes] | None:
    """Parse an uncompressed record into its headers, keyed by lowercase name, and content block."""
    start = stream.tell()
    head = stream.read(_STEP_BYTES)
    if _BLANK_LINE not in head:
        head += stream.read(_MAX_HEADER_BYTES)
    if not (match := _HEADER.match(head)):
        return None
    lines = (
        line.partition(":")
        for line in match[1].decode(errors="replace").split("\r\n")[:-1]
    )
    headers = {name.lower(): value.strip() for name, _, value in lines}
    length = headers.get("content-length", "")
    if (
        not re.fullmatch("[0-9]{1,18}", length)
        or start + match.end() + int(length) > size
    ):
        return None
    stream.seek(start + match.end())
    block = stream.read(int(length))
    return (headers, block) if stream.read(len(_BLANK_LINE)) == _BLANK_LINE else None


def _next_candidate_offset(stream: BinaryIO, offset: int, stop: int) -> int:
    """Return the next possible record offset, or at least ``stop`` if there is none before it."""
    for start in range(offset, stop, _STEP_BYTES):
        stream.seek(start)
        chunk = stream.read(_STEP_BYTES + len(_PLAIN_START))
        if matches := [
            pos for pos in map(chunk.find, (_GZIP_START, _PLAIN_START)) if pos >= 0
        ]:
            return start + min(matches)
    return stop
