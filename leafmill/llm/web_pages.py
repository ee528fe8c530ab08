"""Parse the status and headers of archived HTTP responses, and extract the text, title and links from their HTML."""

import html
import re
import zlib
from typing import NamedTuple

# Decompression stops at this limit and reports the response as too large, so a decompression bomb can't crash the task.
MAX_INFLATED_BYTES = 256 << 20

# HTML elements that begin or end a line of text.
_BLOCK_ELEMENTS = (
    "address article aside blockquote br dd div dl dt figcaption footer form h1 h2 h3 h4 h5 h6 header hr li main nav "
    "ol option p pre section table td th title tr ul"
)
_BLOCK_TAGS = frozenset(
    slash + name for name in _BLOCK_ELEMENTS.split() for slash in ("", "/")
)

# All Unicode whitespace except space and line feed. The highest code point is the ideographic space (U+3000).
_OTHER_WHITESPACE = [
    space for space in map(chr, range(0x3001)) if space.isspace() and space not in " \n"
]
# Two or more spaces. Unlike " {2,}", this has a literal prefix, which is much faster to search for.
_REPEATED_SPACES = re.compile("   *")

# Unclosed markup matches to the end of the page, so every pattern runs in linear time.
_NON_VISIBLE_HTML = re.compile(
    r"(?is)<(?=[!st])(?:!--.*?(?:-->|\Z)|(script|style|template)\b(?:[^<]++|<(?!/\1\s*+>))*+(?:</\1\s*+>)?)"
)
# Captures a run of bare tags like </a></li><li>, which can only add a line break, or one tag's name and attributes.
_TAGS = re.compile(
    r"<(?:(?!title>)(/?[a-z][a-z0-9]*+(?=>)(?:><(?!title>)/?[a-z][a-z0-9]*+(?=>))*+)>"
    r"""|([/!?]?[A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?)"""
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_HEADER_END = re.compile(rb"\n\r?\n")
_STATUS_LINE = re.compile(r"HTTP/\S+ +([0-9]{3})")
_CHARSET = re.compile(r"""(?i)charset\s*=\s*["']?([\w-]+)""")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,8})(?:[ ;][^\n]*)?\r?\n")
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "iframe": "src",
    "img": "src",
}


class Response(NamedTuple):
    """An HTTP response with lowercase header names and the raw, undecoded payload."""

    status: int
    fields: dict[str, str]
    payload: bytes

    @property
    def media_type(self) -> str:
        return self.fields.get("content-type", "").partition(";")[0].strip().lower()

    def text(self) -> str:
        """Remove transfer and content encoding, then decode the payload with its declared charset or else UTF-8."""
        body = self.payload
        encoding = self.fields.get("content-encoding", "").lower()
        if "chunked" in self.fields.get("transfer-encoding", "").lower():
            body = _decode_chunked(body)
        if encoding not in ("", "identity"):
            body = _decompress_body(body, encoding)
        charset_match = _CHARSET.search(
            self.fields.get("content-type", "") + ";" + body[:1024].decode("latin-1")
        )
        try:
            return body.decode(
                charset_match[1] if charset_match else "utf-8", "replace"
            ).removeprefix("\ufeff")
        except (LookupError, UnicodeError):
            return body.decode("utf-8-sig", "replace")


class Page(NamedTuple):
    text: str
    title: str | None
    metas: dict[str, str]
    links: list[dict[str, str]]


def parse_response(message: bytes) -> Response:
    """Parse an HTTP response into its status, headers and payload. Repeated headers are joined with commas."""
    header_bytes, *payload = _HEADER_END.split(message, maxsplit=1)
    status_line, *lines = header_bytes.decode("latin-1").split("\n")
    if not (status_match := _STATUS_LINE.match(status_line)):
        raise ValueError("The block is not an HTTP response.")
    headers: dict[str, str] = {}
    for name, _, value in (line.partition(":") for line in lines if ":" in line):
        name = name.strip().lower()
        headers[name] = (
            f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
        )
    return Response(int(status_match[1]), headers, b"".join(payload))


def parse_html(markup: str) -> Page:
    """Extract the visible text (one line per block element), the first title, the named meta elements and the links."""
    parts = _TAGS.split(_NON_VISIBLE_HTML.sub("", markup))
    text_fragments = [parts[0].replace("\n", " ")]
    title = None
    metas = {}
    links = []
    for bare_tags, name, attributes, tail_text in zip(
        parts[1::4], parts[2::4], parts[3::4], parts[4::4]
    ):
        if bare_tags:
            if not _BLOCK_TAGS.isdisjoint(bare_tags.split("><")):
                text_fragments.append("\n")
        elif (name := name.lower()) in _BLOCK_TAGS:
            text_fragments.append("\n")
            if title is None and name == "title":
                title = " ".join(html.unescape(tail_text).split())
        elif name in _LINK_ATTRIBUTES:
            if url := _get_attribute(attributes, _LINK_ATTRIBUTES[name]):
                links.append({"tag": name, "url": url})
        elif name == "meta" and (
            meta_name := _get_attribute(attributes, "name")
            or _get_attribute(attributes, "property")
        ):
            metas.setdefault(meta_name, _get_attribute(attributes, "content"))
        if tail_text:
            text_fragments.append(tail_text.replace("\n", " "))
    return Page(_normalize_text("".join(text_fragments)), title, metas, links)


def _normalize_text(text: str) -> str:
    """Decode HTML entities, collapse whitespace and drop blank lines, in a few passes over the whole text."""
    if "&" in text:
        text = "\n".join(
            [
                html.unescape(line).replace("\n", " ")
                for line in text.split("\n")
                if line
            ]
        )
    for space in _OTHER_WHITESPACE:
        if space in text:
            text = text.replace(space, " ")
    return "\n".join(
        filter(None, map(str.strip, _REPEATED_SPACES.sub(" ", text).split("\n")))
    )


def _get_attribute(attributes: str, attribute_name: str) -> str:
    """Return the value of the first attribute with the given name, or an empty string if there is none."""
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(attributes):
        if name.lower() == attribute_name:
            return html.unescape(double_quoted or single_quoted or unquoted)
    return ""


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers store the decoded body but keep the header, so a payload that is not chunked is returned unchanged.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(payload, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(payload[size_match.end() : offset])
    return b"".join(chunks) if chunks else payload


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"The content encoding {encoding} is not supported.")
    decompressor = zlib.decompressobj(zlib.MAX_WBITS + 32)
    try:
        decompressed = decompressor.decompress(body, MAX_INFLATED_BYTES)
    except zlib.error as error:
        raise ValueError(f"The payload can't be inflated: {error}") from error
    if decompressor.unconsumed_tail:
        raise ValueError("The inflated payload is too large.")
    return decompressed
