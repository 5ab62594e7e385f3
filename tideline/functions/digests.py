"""Binary encoding of commit ids and content hashes. Hex is twice as large, and shuffles do not compress it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HEX, _TEXT = b"\0", b"\1"


def pack_hex_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Encode string columns as binary, halving the size of lowercase hex values. Distinct values stay distinct."""

    def pack(text: Column) -> Column:
        digest = F.unhex(text)
        tagged_text = F.concat(F.lit(_TEXT), text.cast("binary"))
        return F.when(
            F.lower(F.hex(digest)) == text, F.concat(F.lit(_HEX), digest)
        ).otherwise(tagged_text)

    return df.withColumns({name: pack(F.col(name)) for name in column_names})


def unpack_hex_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Restore the string columns encoded by `pack_hex_columns`."""

    def unpack(value: Column) -> Column:
        is_hex = F.substring(value, 1, 1) == F.lit(_HEX)
        payload = F.substr(value, F.lit(2))
        return F.when(is_hex, F.lower(F.hex(payload))).otherwise(payload.cast("string"))

    return df.withColumns({name: unpack(F.col(name)) for name in column_names})
