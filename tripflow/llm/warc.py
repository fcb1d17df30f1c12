"""Read and write WARC files (ISO 28500) as DataFrames of records.

Each row holds a record's full ``header`` as text and its ``block`` as bytes; common header fields are also extracted
into columns. Tasks stream files through PyArrow's file systems, so no file needs to fit in memory.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple, Self
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from tripflow.storage import files

# Maps each extracted column to the lowercase name of its header field.
FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "block_digest": "warc-block-digest",
}
RECORD_SCHEMA = ", ".join(
    [*(f"{name} string" for name in FIELD_COLUMNS), "header string", "block binary"]
)
COMPRESSION_LEVEL = 3
# Custom record type that reports a corrupt file. The standard requires readers to skip unknown types.
CORRUPT_RECORD_TYPE = "damage"

# By convention, metadata and extracted text records are written to separate WAT and WET files.
_SUFFIXES = {"metadata": "warc.wat.gz", "conversion": "warc.wet.gz"}
_HEADER_FIELD_PATTERN = re.compile(r"^([^\s:]+):[ \t]*(.*(?:\n[ \t].*)*)", re.MULTILINE)
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_BATCH_BYTES = 4 << 20


class Record(NamedTuple):
    """A WARC record. ``fields`` maps each lowercase header field name to its first value."""

    header: str
    fields: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, header: str, block: bytes) -> Self:
        """Parse a record from its raw header text and content block."""
        return cls(header, first_value_by_field(parse_header_fields(header)), block)

    @classmethod
    def build(cls, fields: Mapping[str, str | None], block: bytes) -> Self:
        """Build a record from the non-empty ``fields``, adding the block's digest and content length."""
        header_fields = {name: value for name, value in fields.items() if value}
        header_fields |= {
            "WARC-Block-Digest": digest(block),
            "Content-Length": str(len(block)),
        }
        header = "".join(
            [
                "WARC/1.1\r\n",
                *(f"{name}: {value}\r\n" for name, value in header_fields.items()),
            ]
        )
        return cls(
            header,
            {name.lower(): value for name, value in header_fields.items()},
            block,
        )


def parse_header_fields(header: str) -> list[tuple[str, str]]:
    """Parse a WARC or HTTP header into ordered (name, value) pairs, unfolding continuation lines."""
    return [
        (name, (_LINE_FOLD_PATTERN.sub(" ", value) if "\n" in value else value).strip())
        for name, value in _HEADER_FIELD_PATTERN.findall(header)
    ]


def first_value_by_field(fields: list[tuple[str, str]]) -> dict[str, str]:
    """Map each lowercase field name to its first value."""
    return {name.lower(): value for name, value in reversed(fields)}


def digest(content: bytes) -> str:
    """Compute the conventional WARC digest, a Base32-encoded SHA-1."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def record_id(*key_parts: str) -> str:
    """A WARC-Record-ID that is the same whenever the ``names`` are."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(key_parts))}>"


def verify_digest(expected: str | None, content: bytes) -> bool | None:
    """Check ``content`` against a hex or Base32 digest. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def to_record_batches(records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches of bounded size that follow ``RECORD_SCHEMA``."""
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        if (
            buffered_bytes := buffered_bytes + len(record.header) + len(record.block)
        ) >= _BATCH_BYTES:
            yield _to_record_batch(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _to_record_batch(buffer)


def read_archives(
    spark: SparkSession, path: str, permissive: bool = False
) -> DataFrame:
    """Read all plain or gzipped WARC files under ``path``. A corrupt file fails the job with an error naming it.

    With ``permissive``, a corrupt file instead yields the records read before the error, followed by a
    ``CORRUPT_RECORD_TYPE`` record with the file as its target URI and the error message as its block.
    """
    now = _utc_timestamp()

    def read_file(file_path: str) -> Iterator[Record]:
        file_system, fs_path = _resolve_filesystem(file_path)
        with file_system.open_input_stream(fs_path) as stream:
            try:
                yield from _parse_records(io.BufferedReader(stream))
            except (OSError, ValueError) as error:
                if not permissive:
                    raise ValueError(
                        f"{file_path} is not a whole WARC file: {error}"
                    ) from error
                fields = {
                    "WARC-Type": CORRUPT_RECORD_TYPE,
                    "WARC-Record-ID": record_id(CORRUPT_RECORD_TYPE, file_path, now),
                    "WARC-Date": now,
                }
                yield Record.build(
                    fields | {"WARC-Target-URI": quote(file_path, safe="/:@")},
                    str(error).encode(),
                )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_paths = (
            file_path for batch in batches for file_path in batch["path"].to_pylist()
        )
        yield from to_record_batches(
            record for file_path in file_paths for record in read_file(file_path)
        )

    files_df = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.warc*", recursiveFileLookup=True
    )
    return files_df.select("path").mapInArrow(read_partition, RECORD_SCHEMA)


def write_archives(
    records_df: DataFrame,
    output_dir: str,
    compression_level: int = COMPRESSION_LEVEL,
    info: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write records to a new directory, one gzip member per record, and return an index of their locations.

    Each partition writes one file per format (WARC, WAT or WET) to a hidden temporary path and renames it on completion,
    so a retried task overwrites its own earlier output. The index (record_id, file, offset, length) allows random
    access to a single record; it is saved under ``_index`` once all files are complete. If ``info`` is given, each
    file starts with a ``warcinfo`` record containing the filename and those fields; that record is not indexed.
    """
    spark = records_df.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    output_dir = files.qualify_path(spark, output_dir)
    block = coalesce("block", lit(b""))
    record_bytes = concat(
        col("header").cast("binary"), lit(b"\r\n"), block, lit(b"\r\n\r\n")
    )
    serialised_df = records_df.filter(col("header").isNotNull()).select(
        "record_id", "record_type", record_bytes.alias("content")
    )
    now = _utc_timestamp()

    def build_file_header(filename: str) -> bytes:
        return (
            _compress_gzip_member(
                _build_warcinfo_record(output_dir, filename, now, info),
                compression_level,
            )
            if info
            else b""
        )

    index_df = serialised_df.mapInArrow(
        lambda batches: _write_partition(
            batches, output_dir, compression_level, build_file_header
        ),
        "record_id string, file string, offset long, length long",
    )
    index_df.write.parquet(f"{output_dir}/_index/records")
    return spark.read.schema(index_df.schema).parquet(f"{output_dir}/_index/records")


def _utc_timestamp() -> str:
    return datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def _to_record_batch(records: list[Record]) -> pa.RecordBatch:
    string_columns = {
        column: [record.fields.get(name) for record in records]
        for column, name in FIELD_COLUMNS.items()
    }
    string_columns["header"] = [record.header for record in records]
    columns = {
        name: pa.array(values, pa.string()) for name, values in string_columns.items()
    }
    return pa.record_batch(
        columns | {"block": pa.array([record.block for record in records], pa.binary())}
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        header_lines = [line]
        while (line := stream.readline()).rstrip(b"\r\n"):
            header_lines.append(line)
        record = Record.parse(b"".join(header_lines).decode(errors="replace"), b"")
        content_length = record.fields.get("content-length", "")
        if not content_length.isdecimal() or len(
            block := stream.read(int(content_length))
        ) < int(content_length):
            raise ValueError(
                f"record {record.fields.get('warc-record-id')} is cut off or has no length"
            )
        yield record._replace(block=block)


def _build_warcinfo_record(
    output_dir: str, filename: str, date: str, info: Mapping[str, str]
) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(output_dir, filename, date),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    record = Record.build(
        fields,
        "".join(f"{field}: {value}\r\n" for field, value in info.items()).encode(),
    )
    return b"%s\r\n%s\r\n\r\n" % (record.header.encode(), record.block)


def _compress_gzip_member(content: bytes | pa.Buffer, compression_level: int) -> bytes:
    return zlib.compress(content, compression_level, wbits=31)


def _write_partition(
    batches: Iterable[pa.RecordBatch],
    output_dir: str,
    compression_level: int,
    build_file_header: Callable[[str], bytes],
) -> Iterator[pa.RecordBatch]:
    file_system, fs_path = _resolve_filesystem(output_dir)
    file_system.create_dir(fs_path)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    streams = {}
    with ExitStack() as open_files:
        for batch in batches:
            filenames, offsets, lengths = [], [], []
            for record_type, content in zip(
                batch["record_type"].to_pylist(), batch["content"]
            ):
                filename = (
                    f"part-{partition_id:05d}.{_SUFFIXES.get(record_type, 'warc.gz')}"
                )
                if filename not in streams:
                    temp_stream = file_system.open_output_stream(
                        f"{fs_path}/.{attempt_id}-{filename}", None, 1 << 20
                    )
                    streams[filename] = open_files.enter_context(temp_stream)
                    temp_stream.write(build_file_header(filename))
                filenames.append(filename)
                offsets.append(streams[filename].tell())
                lengths.append(
                    streams[filename].write(
                        _compress_gzip_member(content.as_buffer(), compression_level)
                    )
                )
            index_columns = (
                pa.array(filenames, pa.string()),
                pa.array(offsets, pa.int64()),
                pa.array(lengths, pa.int64()),
            )
            yield pa.record_batch(
                [batch["record_id"], *index_columns],
                ["record_id", "file", "offset", "length"],
            )
    for filename in streams:
        file_system.move(f"{fs_path}/.{attempt_id}-{filename}", f"{fs_path}/{filename}")
