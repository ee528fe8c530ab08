"""Conversion of file bytes to a format the parser can read, using an ordered list of converters."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.functions.filetypes import PLAIN_TEXT, PNG, parse_mime
from leafmill.functions.markup import svg_texts
from leafmill.functions.per_value import per_value
from leafmill.functions.text import drop_byte_order_mark
from leafmill.operators.skew import lookup_join, repartition_across_cores
from leafmill.sources.staging import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Converter:
    """A file conversion defined by column expressions.

    ``applies`` is a predicate on the :func:`parse_mime` struct. ``convert`` takes bytes that passed ``accepts`` and
    returns a :func:`success_result`, or null on failure. ``output_type`` is the output MIME type, if it is fixed.
    """

    name: str
    applies: Callable[[Column], Column]
    convert: Callable[[Column], Column]
    accepts: Callable[[Column], Column] = F.isnotnull
    output_type: str | None = None


def success_result(content: Column) -> Column:
    """Wrap the output of a successful conversion. Null content means there is nothing left to parse."""
    return F.struct(content.alias("content"))


def is_svg(mime: Column) -> Column:
    return (mime["main_type"] == "image") & mime["sub_type"].startswith("svg")


def is_whole_svg(content: Column) -> Column:
    return F.contains(content, F.lit(b"</svg>")) & F.is_valid_utf8(
        content.cast("string")
    )


def make_conversion_udf(
    convert: Callable[[bytes], bytes | None],
) -> Callable[[Column], Column]:
    """Wrap a Python function as a batched UDF for ``Converter.convert``. Exceptions count as failed conversions."""

    def try_convert(content: bytes) -> dict | None:
        try:
            result = convert(content)
            return {"content": None if result is None else bytes(result)}
        except Exception as error:
            log.warning("A converter failed: %r", error)
            return None

    return per_value(try_convert, "struct<content:binary>")


def python_converter(
    name: str,
    applies: Callable[[str, str], bool],
    convert: Callable[[bytes], bytes | None],
) -> Converter:
    """Build a converter from Python functions. ``applies`` takes type and subtype; raising skips the converter."""

    def safe_applies(mime_type: str) -> bool:
        try:
            return bool(applies(*mime_type.split("/")))
        except Exception as error:
            log.warning("The test of converter %s failed: %r", name, error)
            return False

    def applies_expr(mime: Column) -> Column:
        return per_value(safe_applies, "boolean")(
            F.concat(mime["main_type"], F.lit("/"), mime["sub_type"])
        )

    return Converter(name, applies_expr, make_conversion_udf(convert))


def svg_to_png(render: Callable[[bytes], bytes]) -> Converter:
    """Build a converter that uses the given renderer to rasterize SVGs for a vision model."""
    return Converter("svg_to_png", is_svg, make_conversion_udf(render), output_type=PNG)


def _svg_to_text(content: Column) -> Column:
    texts = svg_texts(content.cast("string"))
    return success_result(
        F.when(F.size(texts) > 0, F.array_join(texts, "\n").cast("binary"))
    )


SVG_TO_TEXT = Converter("svg_to_text", is_svg, _svg_to_text, is_whole_svg, PLAIN_TEXT)
DROP_BYTE_ORDER_MARK = Converter(
    "drop_byte_order_mark",
    lambda mime: mime["main_type"] == "text",
    lambda content: success_result(drop_byte_order_mark(content)),
)
STANDARD_CONVERTERS = (SVG_TO_TEXT, DROP_BYTE_ORDER_MARK)


def convert(
    files: DataFrame, converters: Sequence[Converter] = STANDARD_CONVERTERS
) -> DataFrame:
    """Replace ``content`` with the result of the first converter that applies to ``mime_type`` and succeeds.

    Adds ``converted``, whether the bytes changed; ``converted_type``, if that converter declares one; and
    ``failed_converters``, the names of those that were tried and failed. Empty files and files with no successful
    conversion keep their original bytes. Supports streaming DataFrames.
    """
    content = F.col("content")
    result = F.col("_result")
    files = files.withColumns(
        {
            "_mime": F.when(F.length(content) > 0, parse_mime(F.col("mime_type"))),
            "_result": F.lit(None).cast("struct<content:binary>"),
            "converted_type": F.lit(None).cast("string"),
            "failed_converters": F.array().cast("array<string>"),
        }
    )
    for converter in converters:
        files = _apply_converter(files, converter)
    new_content = F.when(result.isNotNull(), result["content"]).otherwise(content)
    converted = files.withColumns(
        {"converted": ~new_content.eqNullSafe(content), "content": new_content}
    )
    return converted.drop("_mime", "_result")


def _apply_converter(files: DataFrame, converter: Converter) -> DataFrame:
    mime, attempted, input_content, result = map(
        F.col, ("_mime", "_tried", "_given", "_result")
    )
    content = F.col("content")
    failures = F.col("failed_converters")
    updated_failures = F.when(
        attempted & result.isNull(), F.array_append(failures, converter.name)
    ).otherwise(failures)
    converted_type = F.when(
        attempted & result.isNotNull(), converter.output_type
    ).otherwise(F.col("converted_type"))
    # Python UDFs run on every row regardless of the enclosing condition, so pass null for rows they should skip.
    return (
        files.withColumn(
            "_tried", result.isNull() & mime.isNotNull() & converter.applies(mime)
        )
        .withColumn("_given", F.when(attempted & converter.accepts(content), content))
        .withColumn(
            "_result",
            F.when(
                input_content.isNotNull(), converter.convert(input_content)
            ).otherwise(result),
        )
        .withColumns(
            {"failed_converters": updated_failures, "converted_type": converted_type}
        )
        .drop("_tried", "_given")
    )


def convert_distinct_contents(
    files: DataFrame, converters: Sequence[Converter]
) -> DataFrame:
    """Run :func:`convert` once per ``content_hash``, for expensive converters.

    Batch only. Assumes that ``content_hash`` determines a file's MIME type.
    """
    files = materialize(files)
    contents = files.select("content_hash", "mime_type", "content").dropDuplicates(
        ["content_hash"]
    )
    converted = convert(
        repartition_across_cores(contents, "content_hash"), converters
    ).drop("mime_type")
    return lookup_join(
        files.drop("content"), converted, ["content_hash"], spread_by=["path"]
    )
