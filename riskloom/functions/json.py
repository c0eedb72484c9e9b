"""Strict reading of JSON text: one object, with each value's own JSON type.

Values are variants, so a number, a quoted number and a missing value stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TEXT = r"^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def json_object(text: Column, fields) -> Column:
    """The named ``fields`` of one JSON object as a struct of variants; NULL if ``text`` is anything else.

    The text is parsed once, as the first item of an array that ends with an empty
    object.  Text after the object changes the array's length or breaks it.
    """
    schema = "array<struct<" + ", ".join(f"`{f}`: variant" for f in fields) + ">>"
    wrapped = F.concat(F.lit("["), text, F.lit(",{}]"))
    parsed = F.from_json(wrapped, schema, {"allowSingleQuotes": "false"})
    return F.get(F.transform(F.array(parsed), lambda a: F.when(F.size(a) == 2, F.get(a, 0))), 0)


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def is_missing(value: Column) -> Column:
    """True for an absent key and for JSON null."""
    return F.coalesce(_kind(value) == "VOID", F.lit(True))


def json_string(value: Column) -> Column:
    """The text of a JSON string, exactly as sent; NULL for any other value."""
    return F.when(_kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def json_number(value: Column) -> Column:
    """A JSON number as a double, the bare NaN token included; NULL for any other value."""
    is_number = _kind(value).rlike("^(BIGINT|DOUBLE|DECIMAL)")
    return F.when(is_number, F.try_variant_get(value, "$", "double"))


def number_or_text(value: Column) -> Column:
    """A finite JSON number, or text that spells one, as a double; NULL for any other value."""
    text = json_string(value)
    number = F.coalesce(json_number(value), F.when(text.rlike(_NUMBER_TEXT), text.try_cast("double")))
    return F.when(F.abs(number) < float("inf"), number)
