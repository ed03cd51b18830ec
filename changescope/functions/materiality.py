"""Conversions between change types, materiality levels and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changescope.functions import ColumnOrName, as_column
from changescope.functions.text import lookup
from changescope.vocabulary import BASE_MATERIALITY, MATERIALITY_LEVELS, MATERIAL_LEVELS


def base_level(change_type: ColumnOrName) -> Column:
    """Return a change type's materiality level before priority and inactivity adjustments."""
    return lookup(BASE_MATERIALITY, change_type)


def score_of(level: ColumnOrName) -> Column:
    """Map a materiality level to a score from 1 (low) to 4 (critical). Unknown levels default to 1."""
    return F.greatest(
        F.array_position(F.lit(list(MATERIALITY_LEVELS)), as_column(level)), F.lit(1)
    ).cast("int")


def level_of(score: ColumnOrName) -> Column:
    """Map a score from 1 to 4 to its materiality level."""
    return F.element_at(F.lit(list(MATERIALITY_LEVELS)), as_column(score))


def clamp_score(score: Column) -> Column:
    """Clamp an adjusted score to the valid range."""
    return F.greatest(F.lit(1), F.least(F.lit(len(MATERIALITY_LEVELS)), score))


def is_material(level: ColumnOrName) -> Column:
    """Return whether a level is one of the high-importance ``MATERIAL_LEVELS``."""
    return as_column(level).isin(*MATERIAL_LEVELS)
