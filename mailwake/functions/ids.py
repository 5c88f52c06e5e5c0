"""Convert the provider's hexadecimal ids to and from binary, which takes about half the space."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    lit,
    lower,
    octet_length,
    replace,
    substring,
    unhex,
    when,
)

from mailwake.functions import ColumnOrName

# 1-based start position and length of each digit group in the 8-4-4-4-12 UUID format.
_UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def pack_id(text: ColumnOrName) -> Column:
    """Convert an id of 32 or 36 hex digits, ignoring dashes, to 16 or 18 bytes. Return null for any other input."""
    digits = replace(text, lit("-"))
    return when(octet_length(digits).isin(32, 36), unhex(digits))


def unpack_id(packed: ColumnOrName) -> Column:
    """Format a packed id as lowercase hex: UUID format for 16 bytes, without dashes otherwise."""
    digits = lower(F.hex(packed))
    dashed = concat_ws(
        "-", *(substring(digits, start, length) for start, length in _UUID_GROUPS)
    )
    return when(octet_length(digits) == 32, dashed).otherwise(digits)
