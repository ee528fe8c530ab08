"""Text cleaning, tokenization, case conversion and decoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the separators U+001C to U+001F. Neither `\s` nor `trim` covers this set.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# The same set for regexes. Single characters plus one Unicode category match much faster than a list of ranges.
_SPACES = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"

BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_text(text: Column) -> Column:
    """Check for any non-whitespace character. Returns null for null input. Cheaper than cleaning the text first."""
    return text.rlike(f"[^{_SPACES}]")


def clean_text(text: Column) -> Column:
    """Normalize text for indexing by trimming it and removing blank lines and trailing whitespace on each line.

    Preserves indentation and returns null for blank text. The regex only matches from the start of a whitespace run,
    which keeps matching time linear on long runs without a newline.
    """
    space = f"[{_SPACES}]"
    line_end = rf"{space}(?<!{space}{space}){space}*\n"
    cleaned = F.when(
        text.contains("\n"), F.regexp_replace(text, line_end, "\n")
    ).otherwise(text)
    return F.when(has_text(text), strip(cleaned))


def tokens(text: Column) -> Column:
    """Split text into lowercase runs of Unicode letters and numbers, preserving order and duplicates."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0),
        lambda token: F.lower(token),
    )


def snake_case(name: Column) -> Column:
    """Convert a name to snake case, keeping only ASCII words: ``myHTTPApp.v2`` becomes ``my_http_app_v2``."""
    word_pattern = "[A-Z]+(?=[A-Z][a-z])|[A-Z]+[a-z0-9]*|[a-z0-9]+"
    return F.lower(
        F.array_join(F.regexp_extract_all(name, F.lit(word_pattern), 0), "_")
    )


def drop_byte_order_mark(content: Column) -> Column:
    """Remove a single leading UTF-8 byte-order mark, if present."""
    has_bom = F.startswith(content, F.lit(BYTE_ORDER_MARK))
    return F.when(
        has_bom, F.substr(content, F.lit(len(BYTE_ORDER_MARK) + 1))
    ).otherwise(content)


def decode_text(content: Column) -> Column:
    """Decode bytes as UTF-8, removing the byte-order mark and replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(drop_byte_order_mark(content).cast("string"))
