"""Recursive extraction of nested zip and gzip archives."""

import codecs
import gzip
import hashlib
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple

ZIP_SIGNATURE = b"PK\x03\x04"
GZIP_SIGNATURE = b"\x1f\x8b"

# Limit the recursion depth, since an archive can contain itself (a zip quine).
MAX_DEPTH = 16

# A zip archive with this member is an Office file, which is treated as a single document and not extracted.
_OFFICE_MEMBER = "[Content_Types].xml"

_BLOCK_BYTES = 1 << 20
_SAMPLE_BYTES = 64

# Nested archives up to this size are buffered in memory. Larger ones are streamed from the parent, with slower seeks.
_HELD_BYTES = 64 << 20

# Optional prefix before a text format's signature: a byte-order mark, whitespace and an XML declaration.
_PREAMBLE = re.compile(
    rb"(?i)(\xef\xbb\xbf)?(?:([ \t\r\n])[ \t\r\n]*)?(?:(<\?xml)[^>]*(?:(>)[ \t\r\n]*)?)?"
)

_CORRUPTION_ERRORS = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error)
_READ_ERRORS = (
    *_CORRUPTION_ERRORS,
    OSError,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class Leaf(NamedTuple):
    """A file that is not extracted further, with its path as a list of archive member names.

    ``sample`` is a short byte string that yields the same detected MIME type as the full file.
    """

    members: list[str]
    length: int
    content_hash: str
    sample: bytes
    damaged: bool = False


Opener = Callable[[], BinaryIO]


def leaves(content: bytes) -> Iterator[Leaf]:
    """Recursively yield leaf files of any size. An archive that can't be fully read is yielded as a damaged leaf."""
    opener = partial(io.BytesIO, content)
    return _extract_recursively(_summary([], opener), opener)


def _extract_recursively(file: Leaf, opener: Opener) -> Iterator[Leaf]:
    if len(file.members) >= MAX_DEPTH or not file.sample.startswith(
        (ZIP_SIGNATURE, GZIP_SIGNATURE)
    ):
        yield file
        return
    if file.length <= _HELD_BYTES:
        opener = partial(io.BytesIO, opener().read())
    try:
        children = [
            (_summary([*file.members, name], member), member)
            for name, member in _list_members(file, opener)
        ]
    except _READ_ERRORS:
        yield file._replace(damaged=True)
        return
    if any(child.members[-1] == _OFFICE_MEMBER for child, _ in children):
        yield file
        return
    for child in children:
        yield from _extract_recursively(*child)


def _list_members(archive: Leaf, opener: Opener) -> list[tuple[str, Opener]]:
    if archive.sample.startswith(GZIP_SIGNATURE):
        return [("", lambda: gzip.open(opener()))]
    zip_file = zipfile.ZipFile(opener())
    return [
        (info.filename, partial(zip_file.open, info))
        for info in zip_file.infolist()
        if info.filename[-1:] != "/"
    ]


def _summary(members: list[str], opener: Opener) -> Leaf:
    """Compute a file's size, hash and type detection sample in a single streaming pass."""
    length, digest, header = 0, hashlib.sha256(), b""
    decoder = codecs.getincrementaldecoder("utf-8")()
    is_text = True
    with opener() as stream:
        for block in chain(iter(partial(stream.read, _BLOCK_BYTES), b""), [b""]):
            length += len(block)
            digest.update(block)
            if len(header) < _SAMPLE_BYTES:
                header = _PREAMBLE.sub(rb"\1\2\3\4", header + block, count=1)[
                    :_SAMPLE_BYTES
                ]
            is_text = is_text and _can_decode(decoder, block)
    # The sample must be valid UTF-8 if and only if the file is. Byte 0xC0 is never valid UTF-8.
    sample = header.decode(errors="ignore").encode() if is_text else header + b"\xc0"
    return Leaf(members, length, digest.hexdigest(), sample)


def _can_decode(decoder: codecs.IncrementalDecoder, block: bytes) -> bool:
    try:
        decoder.decode(block, final=not block)
    except UnicodeDecodeError:
        return False
    return True
