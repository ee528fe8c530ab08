"""Extract visible text from HTML and SVG, and split plain text into pages and lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leafmill.functions.text import has_text

# Entities to decode. The ampersand must come last to avoid double decoding.
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}
_XML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}

# HTML tags that delimit text blocks.
_BLOCK_TAGS = "title|h[1-6]|p|div|li|tr|td|th|br|blockquote|pre|header|footer"

_NAME_END = r"(?![^\s/>])"
_NON_CONTENT_PATTERN = rf"(?is)<!--.*?(?:-->|\z)|<(script|style){_NAME_END}.*?(?:</\1{_NAME_END}[^>]*+>?|\z)"
# Captures "<" for block tags only. Every other "<" is removed with its tag, so those left act as block delimiters.
_TAG = rf"(?i)(?:(<)/?(?:{_BLOCK_TAGS}){_NAME_END}|<)[^>]*+>?"

_SVG_TEXT = r"(?s)<text(?:\s[^>]*+)?(?<!/)>(.*?)</text\s*>"


def _decode_entities(text: Column, entities: dict[str, str]) -> Column:
    for entity, character in entities.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def html_blocks(html: Column) -> Column:
    """Extract non-empty blocks of visible text in document order. Unclosed markup extends to the end of the file."""
    delimited = F.regexp_replace(
        F.regexp_replace(html, _NON_CONTENT_PATTERN, ""), _TAG, "$1"
    )
    blocks = F.transform(
        F.split(delimited, "<+"),
        lambda block: F.trim(
            F.regexp_replace(
                _decode_entities(block, _HTML_ENTITIES), r"[ \t\r\n]+", " "
            )
        ),
    )
    return F.array_remove(blocks, "")


def svg_texts(svg: Column) -> Column:
    """Extract the content of each SVG ``text`` element, stripping nested tags and preserving whitespace."""
    return F.transform(
        F.regexp_extract_all(svg, F.lit(_SVG_TEXT), 1),
        lambda inner_xml: _decode_entities(
            F.regexp_replace(inner_xml, "<[^>]*+>", ""), _XML_ENTITIES
        ),
    )


def split_pages(text: Column) -> Column:
    """Split plain text into pages on form feeds, keeping empty pages."""
    return F.split(text, "\f")


def split_lines(text: Column) -> Column:
    """Split plain text into one ``struct(page_id, content)`` per non-blank line."""
    return F.flatten(
        F.transform(
            split_pages(text),
            lambda page, page_id: with_page_id(
                F.filter(F.split(page, "\n"), has_text), page_id
            ),
        )
    )


def with_page_id(texts: Column, page_id: Column) -> Column:
    """Wrap each text in a ``struct(page_id, content)``."""
    return F.transform(
        texts,
        lambda text: F.struct(
            page_id.cast("bigint").alias("page_id"), text.alias("content")
        ),
    )
