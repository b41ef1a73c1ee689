"""Text helpers: id lists, exact keys, white space, seeded draw hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A canonical decimal integer: no sign, no white space, no leading zero.
CANONICAL_INT_PATTERN = r"^(0|[1-9][0-9]*)\z"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def to_bigint(col: Column) -> Column:
    """Text stripped of surrounding white space, read as a bigint; null if it is not one."""
    return strip_whitespace(col).try_cast("bigint")


def canonical_key_id(key: Column) -> Column:
    """The id of a key that is a canonical decimal integer, else null."""
    return F.when(key.rlike(CANONICAL_INT_PATTERN), key.try_cast("bigint"))


# The decimal text Spark and Python print for an integer: an optional minus
# sign (not before zero), no white space, no leading zero.
DECIMAL_TEXT_PATTERN = r"^(0|-?[1-9][0-9]*)\z"


def decimal_key_id(key: Column) -> Column:
    """The integer whose printed form is exactly ``key``, else null.

    ``key == str(id)`` holds exactly when this returns ``id``, so a lookup by
    the text of an id can join on this integer instead.
    """
    return F.when(key.rlike(DECIMAL_TEXT_PATTERN), key.try_cast("bigint"))


def id_list_text(ids: Column) -> Column:
    """Print an array of ids as '[12, 5, 7]', the store's list format."""
    return F.concat(F.lit("["), F.array_join(F.transform(ids, lambda x: x.cast("string")), ", "), F.lit("]"))


def draw_hash(seed: Column, user: Column, item: Column, draw: Column) -> Column:
    """Unsigned 32-bit value of the first 8 hex digits of md5('seed:user:item:draw')."""
    text = F.concat_ws(":", seed.cast("string"), user.cast("string"), item.cast("string"), draw.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
