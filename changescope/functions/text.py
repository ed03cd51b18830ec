"""Helpers for repository names, topic lists and label lookups."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from changescope.functions import ColumnOrName


def owner_of(full_name: ColumnOrName) -> Column:
    """Extract the owner from ``owner/name``, or return the whole string if it has no slash."""
    return F.substring_index(full_name, "/", 1)


def name_of(full_name: ColumnOrName) -> Column:
    """Extract the second segment of ``owner/name``, or return '' if it has no slash."""
    return F.split_part(full_name, F.lit("/"), F.lit(2))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, matching how hosted repository names are compared."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sorted_list_text(items: ColumnOrName) -> Column:
    """Join an array's non-null elements with commas, in byte order. Return '' for a null or empty array."""
    return F.concat_ws(",", F.sort_array(items))


def distinct_items(items: ColumnOrName) -> Column:
    """Deduplicate an array and drop its null elements. A null array is treated as empty."""
    return F.coalesce(F.array_except(items, F.array(F.lit(None))), F.array())


def lookup(mapping: Mapping[str, str], key: ColumnOrName) -> Column:
    """Look up ``key`` in a small, static mapping. Return null if the key is missing."""
    entries = ", ".join(sql_text(text) for entry in mapping.items() for text in entry)
    return F.try_element_at(F.expr(f"map({entries})"), key)


def sql_text(text: str) -> str:
    """Quote a string as a SQL literal. Dollar signs are escaped to prevent Spark's ``${...}`` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
