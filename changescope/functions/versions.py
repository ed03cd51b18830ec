"""Helpers for parsing and comparing version numbers in release tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changescope.functions import ColumnOrName, as_column

VERSION_PARTS = ("major", "minor", "patch")

# Match the leftmost major.minor.patch that is not followed by another one, so a runtime or platform version
# in the prefix is skipped.
_VERSION = r"(?<!\d)(\d++\.\d++\.\d++)(?!.*\d\.\d+\.\d)"
_DATE = r"(?<!\d)(?:19|20)\d\d[.-]\d\d?[.-]\d\d?(?!\d)"

# Recognized prerelease label prefixes.
_PRERELEASE_WORDS = ("alpha", "beta", "rc", "pre", "dev", "canary", "next", "snapshot")
_PRERELEASE = rf"\d\.\d+\.\d+-((?:{'|'.join(_PRERELEASE_WORDS)})[0-9A-Za-z.-]*)"


def is_date_version(tag: ColumnOrName) -> Column:
    """Return whether a tag contains a date, such as ``2026.8.31``, which carries no compatibility information."""
    return as_column(tag).rlike(_DATE)


def version_numbers(tag: ColumnOrName) -> Column:
    """Parse a tag into ``[major, minor, patch]``. Return null for dates, missing versions and 32-bit overflow."""
    version = F.regexp_extract(tag, rf"(?s)\A(?!.*{_DATE}).*?{_VERSION}", 1)
    parts = F.split(version, r"\.").try_cast("array<int>")
    return F.when(F.sort_array(parts)[0].isNotNull(), parts)


def tag_prefix(tag: ColumnOrName) -> Column:
    """Return the component prefix before the version and its optional v, or the whole tag if it has no version."""
    return F.regexp_replace(tag, rf"(?s)[vV]?{_VERSION}.*", "")


def prerelease_label(tag: ColumnOrName) -> Column:
    """Extract the prerelease label, such as ``rc.1`` from ``1.2.3-rc.1``. Return null if there is none."""
    return F.nullif(F.regexp_extract(tag, _PRERELEASE, 1), F.lit(""))


def classify_version_change(old_col: str, new_col: str) -> Column:
    """Classify the change between two :func:`version_numbers` columns as major, minor, patch, same or rollback.

    The result is null if either version is null.
    """
    bump_cases = " ".join(
        f"WHEN {new_col}[{i}] > {old_col}[{i}] THEN '{part}'"
        for i, part in enumerate(VERSION_PARTS)
    )
    return F.expr(
        f"CASE WHEN {new_col} = {old_col} THEN 'same' WHEN {new_col} < {old_col} THEN 'rollback' {bump_cases} END"
    )
