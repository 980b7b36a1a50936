"""Lenient typing of JSON leaves that were read as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# an integer written either as a JSON number or as a string of digits
DIGITS = r"^-?[0-9]+$"


def digits_to_long(c: Column) -> Column:
    """BIGINT from a JSON integer or digit string read as text; null for anything else."""
    return F.when(c.rlike(DIGITS), c.try_cast("bigint"))


def long_or_zero(c: Column) -> Column:
    """Counts and durations: the integer or digit string given, else 0."""
    return F.coalesce(digits_to_long(c), F.lit(0).cast("bigint"))


def id_to_long(c: Column) -> Column:
    """Ids: BIGINT when the text is an integer, null when absent or not a number."""
    return c.try_cast("bigint")


def money(c: Column) -> Column:
    """DECIMAL(16,2) from a JSON number or numeric string; absent or null gives 0.00."""
    return F.coalesce(c.try_cast("decimal(16,2)"), F.lit(0).cast("decimal(16,2)"))


# Only what the JSON standard allows counts as JSON.
STRICT_JSON = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_alone(text: Column, fields: T.StructType) -> Column:
    """Parse a text that should be one JSON object; ``sole_object`` then gives the object.

    The parser stops behind the first complete value. The text is therefore read as the only element of an array that
    another field follows: text behind the object, or a second object, then shows.
    """
    wrapper = T.StructType([T.StructField("only", T.ArrayType(fields)), T.StructField("end", T.StringType()), T.StructField("_corrupt", T.StringType())])
    return F.from_json(F.concat(F.lit('{"only":['), text, F.lit('],"end":1}')), wrapper, STRICT_JSON)


def sole_object(parsed: Column) -> Column:
    """The fields of the object, or null if the text was anything but one JSON object that fits them."""
    whole = parsed["_corrupt"].isNull() & parsed["end"].isNotNull() & (F.size(parsed["only"]) == 1)
    return F.when(whole, parsed["only"][0])
