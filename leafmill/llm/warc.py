"""Read and write WARC files (ISO 28500) as rows of ``headers map<string,string>`` and ``block binary``."""

import base64
import gzip
import hashlib
import io
import re
import time
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import islice, product
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leafmill.llm.arrays import SLICE_BYTES, split_batches
from leafmill.sources.folders import open_file, publishing
from leafmill.sources.locations import Location
from leafmill.sources.staging import materialize

RECORD_SCHEMA = pa.schema(
    {"headers": pa.map_(pa.string(), pa.string()), "block": pa.binary()}
)
_READ_SCHEMA = pa.schema(
    [
        *RECORD_SCHEMA,
        ("file", pa.string()),
        ("position", pa.int64()),
        ("problem", pa.string()),
    ]
)

# Field names are case-insensitive. Those used in lookups are normalized to their canonical case on read.
_STANDARD_FIELDS = (
    "WARC-Type",
    "WARC-Record-ID",
    "WARC-Date",
    "WARC-Target-URI",
    "WARC-Refers-To",
    "WARC-Concurrent-To",
    "WARC-Block-Digest",
    "WARC-Payload-Digest",
    "WARC-Truncated",
    "Content-Type",
    "Content-Length",
)
_CANONICAL_FIELD_NAMES = {name.lower(): name for name in _STANDARD_FIELDS}
_MAX_LINE_BYTES = 1 << 20
_CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,10}")

# Format digests and ids manually: every record has several, and the base64 and uuid modules cost more than the hashing.
_ID_NAMESPACE = uuid.NAMESPACE_URL.bytes
_BASE32_PAIRS = [
    "".join(pair) for pair in product("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", repeat=2)
]


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        """The record with its true ``Content-Length``. Null fields are left out; line breaks become spaces."""
        fields = {**self.headers, "Content-Length": len(self.block)}
        lines = [
            f"{name}: {value}" for name, value in fields.items() if value is not None
        ]
        if "\r" in (joined := "".join(lines)) or "\n" in joined:
            lines = [line.replace("\r", " ").replace("\n", " ") for line in lines]
        return b"".join(
            [
                b"WARC/1.1\r\n",
                "\r\n".join(lines).encode(),
                b"\r\n\r\n",
                self.block,
                b"\r\n\r\n",
            ]
        )


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<Base32>`` format that is conventional in web archives."""
    digest_int = int.from_bytes(hashlib.sha1(content).digest())
    return "sha1:" + "".join(
        [_BASE32_PAIRS[digest_int >> shift & 1023] for shift in range(150, -1, -10)]
    )


def digest_matches(expected: str | None, content: bytes) -> bool | None:
    """Check content against a labelled Base32 or hex digest. Return None for a missing digest or unknown algorithm."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    if algorithm == "sha1" and len(value) == 32:
        return expected.lower() == digest(content).lower()
    actual = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )


def record_id(*parts: object) -> str:
    """Return a deterministic version 5 UUID for ``parts``, so that ids are stable across task retries and reruns."""
    digits = hashlib.sha1(
        _ID_NAMESPACE + " ".join(map(str, parts)).encode()
    ).hexdigest()
    variant = "89ab"[int(digits[16], 16) % 4]
    return f"<urn:uuid:{digits[:8]}-{digits[8:12]}-5{digits[13:16]}-{variant}{digits[17:20]}-{digits[20:32]}>"


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    """Yield a :class:`Record` for each row of the batches. Null headers and null blocks are treated as empty."""
    for batch in split_batches(batches, "block"):
        # Converting all names and values in bulk is several times faster than converting each map separately.
        header_entries = batch["headers"].cast(
            pa.list_(pa.struct({"key": pa.string(), "value": pa.string()}))
        )
        names, values = header_entries.flatten().flatten()
        fields = zip(_to_pylist(names.dictionary_encode()), _to_pylist(values))
        for count, block in zip(
            _to_pylist(header_entries.value_lengths().fill_null(0)),
            _to_pylist(batch["block"]),
        ):
            yield Record(dict(islice(fields, count)), block or b"")


def _to_pylist(column: pa.Array) -> list:
    """Convert to a list via NumPy. ``to_pylist`` is slower because it creates an Arrow scalar for each value."""
    return column.to_numpy(zero_copy_only=False).tolist()


def as_batches(
    rows: Iterable[tuple], schema: pa.Schema = RECORD_SCHEMA
) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded Arrow batches. Each row must start with a record's headers and block."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += 512 + len(row[1] or b"")
        if buffered_bytes >= SLICE_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffered_rows))), schema=schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.record_batch(list(map(list, zip(*buffered_rows))), schema=schema)


def read_warc(folder: Location, pattern: str = "*.{warc,wat,wet}{,.gz}") -> DataFrame:
    """Recursively read a folder of plain or gzipped WARC files as ``headers, block, file, position, problem``.

    Files are streamed, so they can be any size. ``position`` is the record's zero-based index in its file, and repeated
    fields are joined with commas. A corrupt file yields its valid records up to the corruption, followed by one row
    with null ``headers`` and ``block`` and the error message in ``problem``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return as_batches(
            (row for path in paths for row in _read_warc_file(path)), _READ_SCHEMA
        )

    reader = folder.spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return (
        reader.load(folder.path)
        .select("path")
        .mapInArrow(read_partition, from_arrow_schema(_READ_SCHEMA))
    )


def write_warc(
    records: DataFrame,
    folder: Location,
    extension: Column | None = None,
    level: int = 1,
) -> DataFrame:
    """Write each partition as ``part-N.<extension>.gz`` in a new folder, and return ``file, n_records``.

    ``extension`` can route records to a small number of different files, and defaults to ``warc``. Each file starts
    with a warcinfo record, and each record is a separate gzip member, compressed at the given ``level``.
    """
    if folder.names():
        raise FileExistsError(f"{folder} is not empty.")
    folder.make_folder()
    root = folder.qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams = {}
        counts = {}
        partition_id = TaskContext.get().partitionId()
        with ExitStack() as open_files:
            for batch in batches:
                for file_extension, record in zip(
                    _to_pylist(batch["extension"]), iter_records([batch])
                ):
                    name = f"part-{partition_id:05d}.{file_extension}.gz"
                    if name not in streams:
                        streams[name], counts[name] = (
                            open_files.enter_context(publishing(f"{root}/{name}")),
                            0,
                        )
                        streams[name].write(
                            gzip.compress(
                                _build_warcinfo_record(name).to_bytes(), level, mtime=0
                            )
                        )
                    streams[name].write(
                        gzip.compress(record.to_bytes(), level, mtime=0)
                    )
                    counts[name] += 1
        if counts:
            yield pa.record_batch(
                {"file": list(counts), "n_records": list(counts.values())}
            )

    with_extension = records.select(
        "headers",
        "block",
        (F.lit("warc") if extension is None else extension).alias("extension"),
    )
    return materialize(
        with_extension.mapInArrow(write_partition, "file string, n_records bigint")
    )


def _build_warcinfo_record(name: str) -> Record:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime()),
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return Record(headers, b"software: leafmill\r\nformat: WARC File Format 1.1\r\n")


class _MultiMemberGzipReader(io.RawIOBase):
    """Reader for concatenated gzip members. The gzip module would copy its whole buffer for each small member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._member = None
        self._rest = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and (
            (compressed := self._rest or self._file.read(1 << 14)) or self._member
        ):
            decompressor = self._member or zlib.decompressobj(zlib.MAX_WBITS + 16)
            content = decompressor.decompress(compressed, len(buffer))
            if not (content or compressed or decompressor.eof):
                raise ValueError("The file ends within a gzip member.")
            self._member, self._rest = (
                (None, decompressor.unused_data)
                if decompressor.eof
                else (decompressor, decompressor.unconsumed_tail)
            )
        buffer[: len(content)] = content
        return len(content)


def _read_warc_file(path: str) -> Iterator[tuple]:
    with open_file(path) as file:
        stream, position = io.BufferedReader(file, 1 << 20), 0
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = io.BufferedReader(_MultiMemberGzipReader(stream), 1 << 16)
        try:
            while record := _read_next_record(stream):
                yield *record, path, position, None
                position += 1
        except (ValueError, zlib.error) as error:
            yield None, None, path, position, str(error)


def _read_next_record(stream: BinaryIO) -> Record | None:
    while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError("A record does not begin with a WARC version.")

    headers, name = {}, None
    for raw_line in stream:
        if not (line := raw_line.decode("utf-8", "replace").rstrip("\r\n")):
            break
        if name and line[0] in " \t":
            headers[name] += " " + line.strip()
            continue
        name, _, value = line.partition(":")
        name = _CANONICAL_FIELD_NAMES.get(name.lower(), name)
        headers[name] = (
            f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
        )

    if (
        not _CONTENT_LENGTH_PATTERN.fullmatch(
            length := headers.get("Content-Length", "")
        )
        or int(length) >= 1 << 31
    ):
        raise ValueError("A record has no usable Content-Length.")
    block = stream.read(int(length))
    if len(block) < int(length):
        raise ValueError("The file ends within a record.")
    return Record(headers, block)
