"""Column expressions that clean and check delivered cells.

Every function takes and returns a ``Column`` built from ``pyspark.sql.functions``,
so the checks run inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.schemas import (
    AMOUNT_TYPE,
    MAX_GROUP,
    MAX_NAME,
    MAX_RECEIPT,
    MAX_ROLE,
    MISSING_TOKENS,
)

# A plain decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A number whose digits are all zero, whatever its exponent.
ZERO_PATTERN = r"^[+-]?[0.]*0[0.]*([eE][+-]?[0-9]+)?\z"
# Infinity spelled out, any case, optional sign.
INFINITY_PATTERN = r"^[+-]?(?i:inf|infinity)\z"

# 32 hex digits, a hyphen allowed after any group of four, optionally in one
# pair of braces.
_UUID_BODY = "(?:[0-9a-fA-F]{4}-?){7}[0-9a-fA-F]{4}"
UUID_PATTERN = r"^(?:\{" + _UUID_BODY + r"\}|" + _UUID_BODY + r")\z"
# The canonical spelling itself, which most delivered tokens already use.
CANONICAL_UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"

# yyyy-MM-dd, optionally a space or T and HH:mm[:ss[.ffffff]], optionally Z or
# a +HH:mm / -HH:mm offset, which is dropped rather than applied.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)"
    r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?)?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """Null when the cell is null or one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(MISSING_TOKENS), c)


def amount_text(c: Column | str) -> Column:
    """Money text with every '$' removed and outer spaces and tabs stripped."""
    no_dollar = F.replace(_col(c), F.lit("$"), F.lit(""))
    return F.regexp_replace(no_dollar, r"^[ \t]+|[ \t]+\z", "")


def amount_from_text(text: Column) -> Column:
    """decimal(12,2) from cleaned money text; null unless a plain number that fits."""
    zero = text.rlike(NUMBER_PATTERN) & text.rlike(ZERO_PATTERN)
    return F.when(zero, F.lit(0).cast(AMOUNT_TYPE)).when(text.rlike(NUMBER_PATTERN), text.try_cast(AMOUNT_TYPE))


def amount_status_from(text: Column, value: Column) -> Column:
    """'ok', 'overflow' or 'not_number' from cleaned money text and its value."""
    return (
        F.when(value.isNotNull(), F.lit("ok"))
        .when(text.rlike(NUMBER_PATTERN) | text.rlike(INFINITY_PATTERN), F.lit("overflow"))
        .otherwise(F.lit("not_number"))
    )


def clean_amount(c: Column | str) -> Column:
    """decimal(12,2) amount, rounded half away from zero; null if unusable.

    Null for a missing cell, text that is not a plain number, an infinity, or
    a value that rounds to 10^10 or more in magnitude.
    """
    return amount_from_text(amount_text(missing_to_null(c)))


def amount_status(c: Column | str) -> Column:
    """'ok', 'overflow' (too large or infinite) or 'not_number'."""
    text = amount_text(missing_to_null(c))
    return amount_status_from(text, amount_from_text(text))


def normalize_uuid(c: Column | str) -> Column:
    """Canonical lower-case 8-4-4-4-12 UUID text, or null when not a UUID.

    Tokens already in canonical form pass with one pattern test; others are
    checked against the accepted spellings, stripped of braces and hyphens,
    lower-cased and regrouped by one regex rewrite.
    """
    c = _col(c)
    digits = F.lower(F.translate(c, "{}-", ""))
    canonical = F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return F.when(c.rlike(CANONICAL_UUID_PATTERN), c).when(c.rlike(UUID_PATTERN), canonical)


def parse_timestamp(c: Column | str) -> Column:
    """timestamp_ntz from ISO-like text, zone suffix dropped; null if invalid."""
    c = _col(c)
    text = F.rtrim(F.regexp_replace(c, TIMESTAMP_PATTERN, "$1 $2"))
    return F.when(c.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def text_too_long(c: Column | str, limit: int) -> Column:
    """True when the text, trailing spaces removed, has more than ``limit`` characters.

    Null cells are never too long (the result is false).
    """
    c = _col(c)
    return F.coalesce(F.length(F.rtrim(c)) > F.lit(limit), F.lit(False))


def receipt_too_long(c: Column | str) -> Column:
    return text_too_long(c, MAX_RECEIPT)


def role_too_long(c: Column | str) -> Column:
    return text_too_long(c, MAX_ROLE)


def group_too_long(c: Column | str) -> Column:
    return text_too_long(c, MAX_GROUP)


def name_too_long(c: Column | str) -> Column:
    return text_too_long(c, MAX_NAME)


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp without zone holding ``value``'s wall-clock time.

    Built from text, so the session time zone cannot shift it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def is_picked(file_name: Column | str) -> Column:
    """A delivery is picked up when its name ends in '.csv' (case-sensitive)."""
    return _col(file_name).endswith(".csv")


def file_kind(file_name: Column | str) -> Column:
    """'stores', 'sales' or 'ignored' for picked names; null when not picked."""
    name = _col(file_name)
    return F.when(
        is_picked(name),
        F.when(name.contains("stores"), F.lit("stores"))
        .when(name.contains("sales"), F.lit("sales"))
        .otherwise(F.lit("ignored")),
    )


def batch_date_from_name(file_name: Column | str, as_of: Column | dt.date) -> Column:
    """Batch date from the second '_' piece of the name, else ``as_of``.

    The piece, with every '.csv' removed, must be eight digits forming a valid
    yyyyMMdd calendar date.
    """
    piece = F.get(F.split(_col(file_name), "_"), 1)
    digits = F.replace(piece, F.lit(".csv"), F.lit(""))
    parsed = F.when(digits.rlike("^[0-9]{8}$"), F.try_to_date(digits, "yyyyMMdd"))
    fallback = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.coalesce(parsed, fallback)


def normalize_role(c: Column | str) -> Column:
    """Role with outer white space removed, first letter upper case, rest lower."""
    t = F.trim(_col(c), F.lit(" \t\r\n"))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


_NO_UUID = bytearray(17)


def pack_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the text columns ``keys`` as bytes, to be shuffled: 16 for a canonical UUID, more for any other text."""

    def packed(key: str) -> Column:
        short = F.unhex(F.translate(key, "-", ""))
        return F.when(F.col(key).rlike(CANONICAL_UUID_PATTERN), short).otherwise(F.concat(F.lit(_NO_UUID), F.col(key).cast("binary")))

    return rows.withColumns({key: packed(key) for key in keys})


def unpack_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The texts that :func:`pack_keys` made into bytes."""

    def text(key: str) -> Column:
        digits = F.lower(F.hex(key))
        uuid = F.concat_ws("-", *[F.substring(digits, at, size) for at, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
        other = F.expr(f"substring(`{key}`, {len(_NO_UUID) + 1})").cast("string")
        return F.when(F.octet_length(key) == 16, uuid).otherwise(other)

    return rows.withColumns({key: text(key) for key in keys})
