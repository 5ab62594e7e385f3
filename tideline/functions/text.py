"""Hashing, encoding and splitting of file contents."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideline.functions.columns import ColumnOrName, as_column


def content_hash(text: ColumnOrName) -> Column:
    """Return the content id: the lowercase hex SHA-256 of the UTF-8 bytes."""
    return F.sha2(text, 256)


def byte_size(text: ColumnOrName) -> Column:
    return F.octet_length(text).cast("bigint")


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 18 ASCII digits, which always fits in a bigint. Return null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def ascii_lower(text: ColumnOrName) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: ColumnOrName) -> Column:
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def replace_first(text: ColumnOrName, search: str, replacement: ColumnOrName) -> Column:
    """Replace the first occurrence of `search`, if any, with the literal `replacement`."""
    position = F.instr(text, search)
    return F.when(
        position > 0, F.overlay(text, replacement, position, len(search))
    ).otherwise(as_column(text))


def text_lines(text: ColumnOrName) -> Column:
    """Split text on LF or CRLF, dropping empty lines and the byte order mark."""
    return F.array_remove(F.split(text, r"\A\x{FEFF}|\r?\n|\r\z"), "")


def encode_base64(text: ColumnOrName) -> Column:
    """Encode the UTF-8 bytes as padded base64 without line breaks."""
    return _remove_line_breaks(F.base64(as_column(text).cast("binary")))


def decode_base64(encoded: ColumnOrName) -> Column:
    """Decode padded base64 to a string, ignoring line breaks. Return null for malformed input.

    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    stripped = _remove_line_breaks(encoded)
    is_valid = (F.octet_length(stripped) % 4 == 0) & stripped.rlike(
        r"\A[A-Za-z0-9+/]*+={0,2}\z"
    )
    return F.when(
        is_valid,
        F.make_valid_utf8(F.try_to_binary(stripped, F.lit("base64")).cast("string")),
    )


def _remove_line_breaks(text: ColumnOrName) -> Column:
    return F.replace(F.replace(text, F.lit("\n")), F.lit("\r"))
