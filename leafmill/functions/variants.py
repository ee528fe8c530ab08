"""Strict parsing of loosely typed JSON stored in VARIANT columns.

A plain variant cast is lenient: it coerces ``"12"``, ``12.5`` and ``true`` to integers. Because keys are built from
these values, the functions here return null on a type mismatch instead.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The sentinel is random so that input text cannot spoof the end-of-input marker.
_END_SENTINEL = uuid.uuid4().hex

# try_parse_json rejects longer strings. The from_json fallback accepts any length and is as strict with these options.
_FAST_PARSER_MAX_CHARS = 20_000_000
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only exposes this as a session config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column) -> Column:
    """Parse JSON into a variant. Returns null unless the entire text is exactly one valid value of at most 128 MB.

    Spark ignores content after the first value, so the text is wrapped in an array that must end with a sentinel.
    """
    allow_duplicate_keys(SparkSession.active())
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    fast_path = F.when(
        F.octet_length(text) <= _FAST_PARSER_MAX_CHARS, F.try_parse_json(wrapped)
    )
    return _evaluate_once(
        fast_path.otherwise(
            F.from_json(wrapped, "array<variant>", _STRICT_OPTIONS).try_cast("variant")
        ),
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "string") == _END_SENTINEL,
            field(pair, "$[0]"),
        ),
    )


def field(value: Column, path: str) -> Column:
    """Return the variant at a JSON path such as ``$.document.pages``, or null if the path does not exist."""
    return F.try_variant_get(value, path, "variant")


def is_object(value: Column) -> Column:
    """Check whether the variant is a JSON object. Returns false for null."""
    return value.try_cast("struct<>").isNotNull()


def json_type(value: Column) -> Column:
    """Return ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``, or SQL NULL if missing."""
    type_by_first_char = F.str_to_map(
        F.lit('[:array,":string,t:boolean,f:boolean,n:null')
    )
    type_name = F.coalesce(
        F.try_element_at(type_by_first_char, F.left(F.to_json(value), F.lit(1))),
        F.lit("number"),
    )
    return F.when(is_object(value), "object").when(value.isNotNull(), type_name)


def is_non_empty_object(value: Column) -> Column:
    """Check whether the variant is a JSON object with at least one field. Returns false for null."""
    return is_object(value) & (F.to_json(value) != "{}")


def integer_value(value: Column, data_type: str = "bigint") -> Column:
    """Cast the variant to ``data_type`` if it is an integral JSON number within range, otherwise return null."""
    literal = F.to_json(value)
    int_value = value.try_cast(data_type)
    is_number = F.ascii(literal).between(ord("-"), ord("9"))
    is_integral = (literal == int_value.cast("string")) | (
        literal.rlike(r"\.0$|E")
        & (value.try_cast("double") == int_value.cast("double"))
    )
    return F.when(is_number & is_integral, int_value)


def string_value(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.to_json(value).startswith('"'), value.try_cast("string"))


def as_struct_array(value: Column, fields: str) -> Column:
    """Cast the variant to an array of structs with the given fields, or return null if it is not a list of records.

    Accepts an array of objects and nulls, or a single object, which is wrapped in a one-element array.
    """

    def cast_records(variant: Column) -> Column:
        elements = variant.try_cast("array<variant>")
        is_valid = F.forall(
            elements, lambda element: is_object(element) | F.is_variant_null(element)
        )
        records = F.when(is_valid, variant.try_cast(f"array<struct<{fields}>>"))
        return records.when(
            is_object(variant), F.array(variant.try_cast(f"struct<{fields}>"))
        )

    return _evaluate_once(value, cast_records)
