"""Typed fields of the people JSON Lines export.

Values are read as text first and converted afterwards, because the export is
loose: ids may be quoted, ages may be written 12, 12.0 or "12".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .binding import let

PEOPLE_TEXT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("nation", T.StringType()),
])
# Text of any kind of id and age; names and nations keep their JSON type.
PEOPLE_TYPED_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.VariantType()),
    T.StructField("age", T.StringType()),
    T.StructField("nation", T.VariantType()),
])
NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def parse_object(line: Column, schema: T.StructType = PEOPLE_TEXT_SCHEMA) -> Column:
    """Struct of the line's fields; NULL when the line is not one JSON object.

    The line is read as the only element of an array, because a parser that
    expects an object stops at its end and accepts whatever follows.
    """
    body = F.regexp_replace(line, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    elements = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(schema),
                           {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return let(elements, lambda found: F.when(
        body.startswith("{") & body.endswith("}") & (F.size(found) == 1), F.get(found, F.lit(0))))


def integer_id(text: Column) -> Column:
    """A JSON integer or a string of digits, as BIGINT."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))


def numeric_age(text: Column) -> Column:
    """A JSON number or a numeric string, as BIGINT; anything else is NULL."""
    return number(text).try_cast("bigint")


def number(text: Column) -> Column:
    """A JSON number or a numeric string as a decimal; anything else is NULL."""
    text = F.trim(text)
    return F.when(text.rlike(NUMBER), text.try_cast("decimal(38,10)"))


def string_only(value: Column) -> Column:
    """The text of a JSON string; NULL for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
