"""Reading and writing PNG chunks."""

import json
import struct
import zlib
from collections.abc import Iterator

SIGNATURE = b"\x89PNG\r\n\x1a\n"


def chunks(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Yield the type and data of each chunk before IEND. Raises ``ValueError`` if the file is truncated or corrupt."""
    offset = len(SIGNATURE)
    while True:
        if offset + 12 > len(content):
            raise ValueError("the file ends before its IEND chunk")
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        end = offset + 8 + size
        if end + 4 > len(content):
            raise ValueError(f"chunk {chunk_type!r} is cut short")
        if zlib.crc32(content[offset + 4 : end]) != int.from_bytes(
            content[end : end + 4], "big"
        ):
            raise ValueError(f"chunk {chunk_type!r} has a wrong checksum")
        if chunk_type == b"IEND":
            return
        yield chunk_type, content[offset + 8 : end]
        offset = end + 4


def build_chunk(chunk_type: bytes, data: bytes) -> bytes:
    """Serialize a chunk, including its length and CRC."""
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def text_chunks_document(content: bytes) -> str:
    """Return document JSON with one element per tEXt chunk. Used as a parser plugin."""
    texts = [
        data.partition(b"\0")[2].decode("latin-1")
        for tag, data in chunks(content)
        if tag == b"tEXt"
    ]
    elements = [
        {"id": index, "type": "text", "page_id": 0, "content": text}
        for index, text in enumerate(texts)
    ]
    return json.dumps({"document": {"pages": [], "elements": elements}})
