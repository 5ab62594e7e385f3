"""Strict JSON parsing. By default, `from_json` accepts single quotes, NaN and trailing text after the first value."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideline.functions.columns import ColumnOrName, as_column

UNLIMITED_SIZE_OPTIONS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_SIZE_OPTIONS,
}

STRING_MARKER = " "
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'

# Captures the text before the next unquoted number, then the number itself if it is valid and in a value position.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,\]}])"
)
# Matches the strings Spark can produce when it reads a number other than a plain integer as a string.
_MAYBE_REFORMATTED_NUMBER = r'\A(?:0\z|-?[0-9]++[.eE][-+0-9eE]++\z|"?-?Infinity)'

# Randomly generated per process so that input cannot be crafted to contain it.
_END_SENTINEL = uuid.uuid4().hex


def parse_object(text: ColumnOrName, fields: str) -> Column:
    """Parse `fields` (a DDL list) from a string containing exactly one JSON object. Return null for any other input.

    The input is parsed as the first element of an array, followed by a sentinel. The sentinel is read as the second
    element only if the input is complete and has no trailing content.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"_end":"{_END_SENTINEL}"}}]'))
    parsed = F.from_json(
        wrapped, f"array<struct<{fields}, _end string>>", STRICT_JSON_OPTIONS
    )
    valid = F.filter(
        F.array(parsed),
        lambda values: (F.size(values) == 2)
        & (F.get(values, 1)["_end"] == _END_SENTINEL),
    )
    return F.get(F.get(valid, 0), 0)


def is_json(text: ColumnOrName) -> Column:
    """Check whether a string is exactly one JSON value of any type."""
    values = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return F.slice(values, 2, 2).eqNullSafe(F.array(F.lit(_END_SENTINEL)))


def quote_numbers(text: ColumnOrName) -> Column:
    """Quote JSON numbers so that Spark does not reformat `1.10`, `1e3` or `-0` when reading them as strings.

    Invalid JSON stays invalid. This is slow, so use it only where `may_be_respelled` is true.
    """
    return F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')


def may_be_respelled(value: Column) -> Column:
    """Check whether a string parsed from JSON could be a number that Spark reformatted."""
    return value.rlike(_MAYBE_REFORMATTED_NUMBER)


def string_value(variant: Column) -> Column:
    """Return the value of a variant field if it is a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def mark_strings(text: ColumnOrName) -> Column:
    """Prefix every JSON string and key with `STRING_MARKER` so that `marked_type` can distinguish "12" from 12.

    The marker is a space, which is harmless after a closing quote. Only input with escaped quotes needs the regex.
    """
    regex_marked = F.regexp_replace(text, _STRING_TOKEN, f'"{STRING_MARKER}$1"')
    all_quotes_marked = F.replace(text, F.lit('"'), F.lit(f'"{STRING_MARKER}'))
    return F.when(as_column(text).contains('\\"'), regex_marked).otherwise(
        all_quotes_marked
    )


def marked_type(value: ColumnOrName) -> Column:
    """Return the JSON type of a value read as a string from the output of `mark_strings`."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(as_column(value).isNull(), "null")
        .when(first_char == STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def compact_json(value: Column) -> Column:
    """Serialise to compact JSON, with lowercase hex digits in control character escapes."""
    text = F.to_json(value)
    for digit in "ABCDEF":
        text = F.regexp_replace(
            text, rf"(?<!\\)((?:\\\\)*+\\u00[01]){digit}", "$1" + digit.lower()
        )
    return text
