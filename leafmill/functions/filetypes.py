"""Content hashing, content-based MIME type detection and MIME string parsing."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from leafmill.functions.text import strip

# Maps a binary column to a MIME type column.
Detector = Callable[[Column], Column]

EMPTY = "inode/x-empty"
UNKNOWN = "application/octet-stream"
PNG = "image/png"
SVG = "image/svg+xml"
PDF = "application/pdf"
ZIP = "application/zip"
GZIP = "application/gzip"
HTML = "text/html"
PLAIN_TEXT = "text/plain"

# Default LIKE pattern for the MIME types sent to the document parser. Jobs can override it.
IMAGES = "image/%"

# Binary formats: MIME type, standard extension, and published magic bytes as a regex over hex digits.
_SIGNATURES = (
    (PNG, "png", "89504E470D0A1A0A"),
    ("image/jpeg", "jpg", "FFD8FF"),
    ("image/gif", "gif", "474946383[79]61"),
    ("image/webp", "webp", "52494646.{8}57454250"),
    ("image/bmp", "bmp", "424D.{8}00000000"),
    ("image/tiff", "tiff", "49492A00|4D4D002A"),
    (PDF, "pdf", "255044462D"),
    (ZIP, "zip", "504B0304"),
    (GZIP, "gz", "1F8B"),
)
_SIGNATURE_BYTES = 12

# Text formats: MIME type, standard extension, and the prefix expected after any byte-order mark and whitespace.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_TEXT_SIGNATURES = (
    (SVG, "svg", rf"(?:<\?xml[^>]*+>{_WHITESPACE_PATTERN})?<svg"),
    (HTML, "html", "<!doctype html|<html"),
    ("text/xml", "xml", r"<\?xml"),
    ("application/json", "json", r"[{\[]"),
)
# Possible first bytes of these text formats. Other files are not decoded for text signature matching.
_TEXT_LEADING_BYTES = b"\xef \t\r\n<{["


def content_hash(content: Column) -> Column:
    """Return the SHA-256 of the content as a lowercase hex string."""
    return F.sha2(content, 256)


def detect_mime_type(content: Column) -> Column:
    """Detect the MIME type from the content. File names are ignored because they are often wrong."""
    header_hex = F.hex(F.substring(content, 1, _SIGNATURE_BYTES))
    text = content.cast("string")
    may_match = F.contains(F.lit(_TEXT_LEADING_BYTES), F.substring(content, 1, 1))

    detected = F.when(F.length(content) == 0, EMPTY)
    for mime_type, _, signature in _SIGNATURES:
        detected = detected.when(header_hex.rlike(f"^(?:{signature})"), mime_type)
    for mime_type, _, prefix in _TEXT_SIGNATURES:
        detected = detected.when(
            may_match & text.rlike(rf"^\ufeff?{_WHITESPACE_PATTERN}(?i:{prefix})"),
            mime_type,
        )
    return detected.when(F.is_valid_utf8(text), PLAIN_TEXT).when(
        content.isNotNull(), UNKNOWN
    )


def usual_extension(mime_type: Column) -> Column:
    """Return the standard file extension for a detected MIME type, or null for empty or unknown content."""
    extensions = {
        mime: extension for mime, extension, _ in _SIGNATURES + _TEXT_SIGNATURES
    } | {PLAIN_TEXT: "txt"}
    map_entries = ",".join(
        f"{mime}:{extension}" for mime, extension in extensions.items()
    )
    return F.try_element_at(F.str_to_map(F.lit(map_entries)), mime_type)


def is_image(mime_type: Column) -> Column:
    """Check whether the raw MIME string starts with ``image/``. Returns false for null."""
    return mime_type.isNotNull() & mime_type.like(IMAGES)


def parse_mime(mime_type: Column) -> Column:
    """Parse a MIME string into ``struct(mime_value, main_type, sub_type)``.

    The value is trimmed with its case preserved. Both parts are lowercased, and a missing subtype is an empty string.
    Returns null if the string is blank or contains more than one slash.
    """
    value = strip(mime_type)
    parts = F.struct(
        value.alias("mime_value"),
        F.lower(F.split_part(value, F.lit("/"), F.lit(1))).alias("main_type"),
        F.lower(F.split_part(value, F.lit("/"), F.lit(2))).alias("sub_type"),
    )
    return F.when((value != "") & (F.regexp_count(value, F.lit("/")) <= 1), parts)
