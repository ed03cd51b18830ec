"""Helpers for parsing scalar JSON values and serializing evidence as JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changescope.functions import ColumnOrName, as_column

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_ISO_TIME = "yyyy-MM-dd[['T'][ ]HH:mm[:ss][.SSSSSSSSS]][XXX][X]"
_WITHOUT_OFFSET = r"\A[\d-]+(?:[T ][\d:.]+)?\z"


def as_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse a JSON number or numeric string as an integer. Return null on invalid input or overflow."""
    return as_column(text).try_cast(data_type)


def as_flag(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false``. Return null for anything else, including 1 and "yes", which a cast would accept."""
    text = as_column(text)
    return F.when(text.isin("true", "false"), text == "true")


def as_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null on invalid input."""
    return F.try_to_timestamp(
        F.regexp_replace(text, _WITHOUT_OFFSET, "$0Z"), F.lit(_ISO_TIME)
    )


def nested_id(json_text: ColumnOrName) -> Column:
    """Extract the 64-bit ``id`` from a nested object such as a payload's owner or parent."""
    return as_integer(F.get_json_object(json_text, "$.id"))


def json_object(*columns: str, **aliased_columns: ColumnOrName) -> Column:
    """Serialize the columns as a JSON object, preserving nulls and writing timestamps in UTC."""
    fields = [
        *columns,
        *(as_column(value).alias(key) for key, value in aliased_columns.items()),
    ]
    return F.to_json(F.struct(*fields), _WRITE_OPTIONS)


def merge_objects(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Merge two non-empty JSON objects with disjoint keys.

    The strings are concatenated directly because parsing would turn a decimal such as 1.500 into 1.5.
    """
    return F.concat(
        F.left(left, F.length(left) - 1), F.lit(","), F.substr(right, F.lit(2))
    )


def fingerprint(*columns: str) -> Column:
    """Return a deterministic SHA-256 hash of the columns.

    Hashing them as a JSON object distinguishes null, '' and false, and detects a value that moves from one
    column to another.
    """
    return F.sha2(json_object(*columns), 256)
