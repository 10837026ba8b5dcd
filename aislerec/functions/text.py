"""Column expressions for text rules shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal integer after surrounding blanks are removed.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank_or_null(c: Column | str) -> Column:
    """Null or the empty string (a text of blanks is not empty)."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def parse_int64(c: Column | str) -> Column:
    """Text to BIGINT: surrounding blanks removed, then an optional sign and
    ASCII digits that fit 64 bits.  Anything else gives NULL."""
    trimmed = F.trim(col_of(c))
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("bigint"))


def parse_int32(c: Column | str) -> Column:
    """Like ``parse_int64`` but the value must also fit 32 bits."""
    trimmed = F.trim(col_of(c))
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("int"))


def fits_int32(c: Column | str) -> Column:
    c = col_of(c)
    return c.between(F.lit(-2147483648), F.lit(2147483647))


def name_length(c: Column | str) -> Column:
    """Length in Unicode code points (an emoji counts once); NULL stays NULL."""
    return F.length(col_of(c)).cast("int")


def contains_ignoring_case(c: Column | str, term: str) -> Column:
    """Literal substring test after lower-casing both sides."""
    return F.contains(F.lower(col_of(c)), F.lower(F.lit(term)))


def asset_key(filename: Column | str) -> Column:
    """File name with its first exact ``.jpg`` removed (case-sensitive)."""
    return F.regexp_replace(col_of(filename), r"(?s)^(.*?)\.jpg", "$1")


def asset_lookup_key(name: Column | str) -> Column:
    """Product name as the image list writes it: every ``/`` becomes ``:``."""
    return F.translate(col_of(name), "/", ":")


def utc_wall_time(instant: Column | str) -> Column:
    """A TIMESTAMP (an instant) as naive UTC wall time, whatever the
    session time zone is."""
    local = col_of(instant).cast("timestamp_ntz")
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), local)
