"""Builders for small test files, documents and tables. All content is synthetic."""

import hashlib
import io
import json
import os
import random
import time
import warnings
import zipfile
import zlib
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from leafmill.formats import png
from leafmill.sources.inputs import SCHEMAS

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
UPDATED = "KNOWLEDGE_SOURCE_STATE_UPDATED"
WORDS = "the of invoice contract budget travel Policy naïve кофе さくら 2025 x9".split()

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


class Inputs:
    """A directory of input tables where each batch of rows is appended as a new Parquet file."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)
        self._deliveries = 0
        self._started = time.time() - 1_000
        for name in SCHEMAS:
            (folder / f"{name}.parquet").mkdir(parents=True)

    def add(self, **tables: list[tuple]) -> str:
        """Append rows to the named tables and return the input directory path."""
        self._deliveries += 1
        for name, rows in tables.items():
            columns = map(str.split, SCHEMAS[name].split(","))
            schema = pa.schema(
                (column, _ARROW_TYPES[data_type]) for column, data_type in columns
            )
            part_file = (
                self.folder / f"{name}.parquet" / f"part-{self._deliveries}.parquet"
            )
            pq.write_table(
                pa.Table.from_pylist(
                    [dict(zip(schema.names, row)) for row in rows], schema
                ),
                part_file,
            )
            os.utime(part_file, (self._started + self._deliveries,) * 2)
        return self.path


def make_timestamp(seconds: float = 0, days: float = 0) -> datetime:
    """Return the timestamp at the given offset from 2025-02-01 00:00 UTC."""
    return datetime(2025, 2, 1, tzinfo=timezone.utc) + timedelta(
        days=days, seconds=seconds
    )


def sha256(value: bytes | str) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def write(path: str, content: bytes, seconds: float = 0, days: float = 0) -> tuple:
    """Build a ``volume_files`` row."""
    return path, make_timestamp(seconds, days), len(content), content


def make_reply_row(
    reply_id: int, content: bytes, body: str | None, seconds: float = 0
) -> tuple:
    """Build a ``parser_replies`` row."""
    return reply_id, sha256(content), make_timestamp(seconds), body


def make_change_row(key: str, path: str, text: str, kind: str, version: int) -> tuple:
    """Build an ``index_changes`` row."""
    return (
        f"hash-{key}",
        path,
        0,
        "text",
        0,
        None,
        key,
        text,
        kind,
        version,
        make_timestamp(days=version - 1800),
    )


def entry(key: str, text: str, path: str, embedding: list | None) -> tuple:
    """Build an ``index_entries`` row consistent with :func:`make_change_row`."""
    return key, 0, text, path, f"hash-{key}", embedding


def make_axis_vector(axis: int, magnitude: float = 1.0) -> list[float]:
    """Return a 64-dimensional vector along the given axis."""
    return [magnitude * (i == axis) for i in range(64)]


# One example of each kind of invalid vector.
INVALID_VECTORS = [
    None,
    [],
    [1.0] * 63,
    [0.0] * 64,
    *(
        [invalid_value, *make_axis_vector(0)[:63]]
        for invalid_value in (np.nan, -np.inf, None)
    ),
]


def document(*texts: str) -> str:
    """Build the JSON for a parsed document with one element per text."""
    elements = [
        {"id": i, "type": "text", "page_id": 0, "content": text}
        for i, text in enumerate(texts)
    ]
    return json.dumps({"document": {"pages": [], "elements": elements}})


def status(*sources: dict) -> str:
    """Build the JSON response body of an assistant status poll."""
    return json.dumps({"knowledge_assistant": {"knowledge_sources": sources}})


def make_knowledge_source(
    updated_ms, state: str | None = UPDATED, kind: str = "files"
) -> dict:
    return {
        f"{kind}_source": {"name": kind},
        "state": state,
        "last_successful_update_timestamp_ms": updated_ms,
    }


def make_png(*comments: bytes) -> bytes:
    texts = b"".join(png.build_chunk(b"tEXt", comment) for comment in comments)
    return (
        png.SIGNATURE
        + png.build_chunk(b"IHDR", bytes(13))
        + texts
        + png.build_chunk(b"IEND", b"")
    )


def svg_file(*texts: str) -> bytes:
    lines = "".join(
        f'<text x="4" y="{20 * i + 20}">{text}</text>' for i, text in enumerate(texts)
    )
    return f'<svg width="200" height="100">{lines}</svg>'.encode()


def make_pdf(*content_streams: bytes, compress: bool = False) -> bytes:
    """Build a PDF with one page per content stream. Page objects are written in reverse order."""
    page_refs = b" ".join(
        b"%d 0 R" % (10 + 2 * page) for page in range(len(content_streams))
    )
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%s] >>" % page_refs,
    }
    for page, stream in reversed(list(enumerate(content_streams))):
        data, stream_filter = (
            (zlib.compress(stream), b"/Filter /FlateDecode")
            if compress
            else (stream, b"")
        )
        objects[10 + 2 * page] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            11 + 2 * page
        )
        objects[11 + 2 * page] = b"<< /Length %d %s >>\nstream\n%s\nendstream" % (
            len(data),
            stream_filter,
            data,
        )
    body = b"".join(b"%d 0 obj\n%s\nendobj\n" % item for item in objects.items())
    return b"%PDF-1.4\n" + body + b"trailer << /Root 1 0 R >>\n%%EOF\n"


def make_zip(*members: tuple[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def make_docx(body: str) -> bytes:
    return make_zip(
        ("[Content_Types].xml", "<Types/>"),
        ("word/document.xml", f"<w:document>{body}</w:document>"),
    )


def make_pptx(slides: dict[int, str]) -> bytes:
    parts = [
        (f"ppt/slides/slide{number}.xml", f"<a:p><a:t>{text}</a:t></a:p>")
        for number, text in slides.items()
    ]
    return make_zip(("[Content_Types].xml", "<Types/>"), *parts)


def generate_skewed_volume(seed: int) -> dict[str, list[tuple]]:
    """Generate file writes, removals and parser replies with low-cardinality paths, contents and timestamps.

    The low cardinality forces every kind of tie. A single logo image accounts for about a third of the writes.
    Rows are unordered and include duplicates.
    """
    rng = random.Random(seed)
    images = [
        make_png(b"logo"),
        *(make_png(b"%d" % i) for i in range(40)),
        svg_file("drawn"),
    ]
    contents = [*images, b"", b"notes", b"\xff\xfe"]
    paths = [
        f"dbfs:/v/{'ab'[i % 2]}/{i}.{rng.choice(['png', 'TXT', 'jpeg'])}"
        for i in range(90)
    ]
    paths += ["/v/a/0.png", "bare", "dbfs:/v/.profile"]
    time_offsets = [
        day * 86_400 + second
        for day in (0, 14, 20, 42)
        for second in (0, 1e-6, 30, 60, 90, 121, 3600, 3630)
    ]

    versions = {
        (rng.choice(paths), rng.choice(time_offsets)): (
            images[0] if rng.random() < 1 / 3 else rng.choice(contents)
        )
        for _ in range(150)
    }
    writes = [
        write(path, content, second) for (path, second), content in versions.items()
    ]
    scheme_prefixes = ["dbfs:", "dbfs://", "", "DBFS:"]
    removals = [
        (
            rng.choice(scheme_prefixes) + rng.choice(paths).removeprefix("dbfs:"),
            make_timestamp(rng.choice(time_offsets)),
        )
        for _ in range(160)
    ]
    bodies = [
        document("one", " two \n\n"),
        document("other"),
        document(),
        '{"error_status":[]}',
        "{",
        None,
    ]
    replies = [
        make_reply_row(
            reply_id,
            rng.choice([images[0], rng.choice(images)]),
            rng.choice(bodies),
            rng.choice(time_offsets),
        )
        for reply_id in range(90)
    ]
    return {
        "volume_files": writes + writes[:10],
        "file_removals": [*removals, (None, make_timestamp())],
        "parser_replies": replies + replies[:5],
    }


def generate_skewed_change_feed(seed: int) -> list[tuple]:
    """Generate unordered changes with many ties per commit, duplicates, and a hot key in a third of the rows."""
    rng = random.Random(seed)
    change_types = [
        "insert",
        "insert",
        "update_postimage",
        "update_preimage",
        "delete",
        "delete",
        "INSERT",
    ]
    changes = [
        make_change_row(
            "logo" if i % 3 == 0 else f"key-{rng.randrange(25)}",
            f"dbfs:/v/{rng.randrange(30 if i % 3 == 0 else 3)}",
            rng.choice(["red", "Red", "green leaf"]),
            rng.choice(change_types),
            rng.randrange(1790, 1810),
        )
        for i in range(450)
    ]
    return changes + changes[:20]


def generate_skewed_index(seed: int, size: int = 150) -> dict[str, list[tuple]]:
    """Generate index entries and questions with embeddings clustered around a few topics.

    About a third of the entries share the same footer passage, and some have invalid embeddings.
    """
    rng = random.Random(seed)
    np_rng = np.random.default_rng(seed)
    centroids = np_rng.standard_normal((8, 64))

    def generate_embedding() -> list[float]:
        return list(
            (rng.choice(centroids) + 0.32 * np_rng.standard_normal(64))
            * rng.choice([0.01, 1, 7])
        )

    def generate_text() -> str:
        return " ".join(rng.choices(WORDS, k=rng.randrange(1, 9)))

    footer = "Page footer, the same everywhere", generate_embedding()
    passages = [
        footer if i % 3 == 0 else (generate_text(), generate_embedding())
        for i in range(size)
    ]
    passages += [
        ("?!", generate_embedding()),
        *((generate_text(), invalid_vector) for invalid_vector in INVALID_VECTORS),
    ]
    folders = ["dbfs:/v/a/", "dbfs:/v/a/deep/", "dbfs:/v/ab/", "dbfs:/v/b%/"]
    entries = [
        (
            sha256(str(i)),
            i,
            passage_text,
            f"{folders[i // 4 % 4]}{i // 4}.png",
            f"c{i // 4}",
            embedding,
        )
        for i, (passage_text, embedding) in enumerate(passages)
    ]
    questions = [
        footer,
        (None, generate_embedding()),
        ("", generate_embedding()),
        ("unheard", generate_embedding()),
        *((generate_text(), generate_embedding()) for _ in range(20)),
    ]
    questions += [
        (generate_text().upper(), invalid_vector) for invalid_vector in INVALID_VECTORS
    ]
    scopes = [
        *folders,
        "dbfs:/v/a",
        "dbfs:/v/a/0.png",
        "dbfs:/v/a/d",
        "dbfs:/v/_/",
        "DBFS:/",
        "db",
        "",
        None,
    ]
    log_rows = [
        (i, make_timestamp(i), scopes[i % len(scopes)], *question)
        for i, question in enumerate(questions * 2)
    ]
    return {
        "index_entries": entries,
        "standing_questions": [(i, *question) for i, question in enumerate(questions)],
        "question_log": log_rows + log_rows[:5],
    }
