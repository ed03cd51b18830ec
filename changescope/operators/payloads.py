"""Strict, single-pass parsing of a JSON column."""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.operators.columns import with_column_no_pushdown

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
# A random field name, so that it is very unlikely to occur in the input.
_SENTINEL = f"seal_{secrets.token_hex(12)}"


def build_string_struct_type(field_names: Iterable[str]) -> str:
    """Build a DDL struct type of string fields, so that a type mismatch in one field cannot affect the others."""
    return f"struct<{', '.join(f'`{name}`: string' for name in field_names)}>"


def with_json_object(
    df: DataFrame, source_col: str, data_type: str, output_col: str
) -> DataFrame:
    """Parse ``source_col`` into ``output_col``, a struct or map that is null unless the input is exactly one JSON object.

    ``{output_col}_is_readable`` is true for a JSON object, JSON null or SQL NULL.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the input is wrapped in
    an envelope as the first element of a two-element array. The array's key and its second element use a sentinel
    that the input cannot supply, so the envelope parses intact only if the input is exactly one value.
    """
    is_struct = data_type.startswith("struct<")
    element_type = (
        f"{data_type.removesuffix('>')}, {_SENTINEL}: string>"
        if is_struct
        else data_type
    )
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL}":['),
            F.coalesce(source_col, F.lit("null")),
            F.lit(f',{{"{_SENTINEL}":""}}]}}'),
        ),
        f"{_SENTINEL} array<{element_type}>, damaged string",
        _STRICT_JSON_OPTIONS,
    )
    values = F.col("_envelope")[_SENTINEL]
    is_valid = (
        F.col("_envelope.damaged").isNull()
        & (F.size(values) == 2)
        & F.get(values, 1)[_SENTINEL].isNotNull()
    )
    value = F.get(values, 0).dropFields(_SENTINEL) if is_struct else F.get(values, 0)
    parsed_cols = {
        output_col: F.when(is_valid, value),
        f"{output_col}_is_readable": is_valid.eqNullSafe(True),
    }
    return (
        with_column_no_pushdown(df, "_envelope", envelope)
        .withColumns(parsed_cols)
        .drop("_envelope")
    )
