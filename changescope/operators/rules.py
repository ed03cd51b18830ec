"""Match a text column against a table of regular expressions."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changescope.functions import ColumnOrName
from changescope.functions.text import sql_text
from changescope.operators.columns import with_column_no_pushdown

logger = logging.getLogger(__name__)

# Rules are inlined as plan literals in batches of this size, so expression size stays bounded as the table grows.
_RULES_PER_STEP = 250
MAX_EXCERPT_LENGTH = 300

# A non-ASCII character, or an escape sequence that can represent one.
_NON_ASCII = re.compile(r"[^\x00-\x7f]|\\[0NPpux]")
# A dollar sign that is not quoted, escaped or part of a character class.
_END_ANCHOR = re.compile(r"\\Q.*?\\E|\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|(\$)", re.DOTALL)
# A pattern whose last \Q has no closing \E.
_OPEN_QUOTE = re.compile(r"(?:\\Q.*?\\E|\\[^Q]|[^\\])*+\\Q", re.DOTALL)
# Terminates a pattern's trailing comment, if any. Otherwise it is ignored as whitespace.
_END_OF_COMMENT = "(?x)\n"


class Rule(NamedTuple):
    """A valid Java regular expression and the marker ID reported for its matches."""

    marker_id: str
    pattern: str


def is_valid_pattern(pattern: ColumnOrName) -> Column:
    """Return whether the pattern compiles as a Java regular expression."""
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("matches"), pattern, F.lit("")
    ).isNotNull()


def _make_embeddable(pattern: str) -> str:
    """Rewrite a valid pattern so that it can be embedded as a group in a larger pattern."""
    terminated_pattern = (
        pattern + (r"\E" if _OPEN_QUOTE.match(pattern) else "") + _END_OF_COMMENT
    )
    # Java's $ also matches before a trailing line break; in a rule it must match only at the end of the input.
    return _END_ANCHOR.sub(
        lambda match: r"\z" if match[1] else match[0], terminated_pattern
    )


def compile_rules(rules_df: DataFrame) -> list[Rule]:
    """Collect rules from a table of ``marker_id`` and ``pattern``. Invalid rules are logged and skipped."""
    is_valid_rule = F.col("marker_id").isNotNull() & is_valid_pattern("pattern")
    rules = []
    for marker_id, pattern, is_valid in rules_df.select(
        "marker_id", "pattern", is_valid_rule
    ).collect():
        if is_valid:
            rules.append(Rule(marker_id, _make_embeddable(pattern)))
        else:
            logger.warning(
                "rule %s (%r) is skipped: it needs an id and a valid regular expression",
                marker_id,
                pattern,
            )
    return sorted(rules)


def _get_regex_flags(pattern: str) -> str:
    """Return inline case-insensitive and DOTALL flags. Unicode case folding is slow, so it is enabled only if needed."""
    return "(?isu)" if _NON_ASCII.search(pattern) else "(?is)"


def match_rules(df: DataFrame, text_col: str, rules: Sequence[Rule]) -> DataFrame:
    """Search the full text in ``text_col`` with every rule.

    Adds ``matched_markers`` (the sorted IDs), ``markers_matched`` (their count), ``matched_marker_ids`` (the IDs,
    comma-separated) and ``matched_text``, an excerpt for display. Each rule's first match is expanded to whole
    lines, and the lexicographically smallest becomes the excerpt. Both string columns are null if nothing matches.

    Patterns are literals, so each is compiled once per task and no rows are duplicated or shuffled.
    """

    def build_match_expr(rule: Rule) -> str:
        # Anchoring at the start of a line keeps the search linear in the line length.
        line_pattern = rf"{_get_regex_flags(rule.pattern)}(?:\A|(?<=\n))[^\n]*(?:{rule.pattern})[^\n]*"
        match_entry = f"array({sql_text(rule.marker_id)}, regexp_extract(`{text_col}`, {sql_text(line_pattern)}, 0))"
        return f"if(`{text_col}` RLIKE {sql_text(_get_regex_flags(rule.pattern) + rule.pattern)}, {match_entry}, NULL)"

    df = df.withColumn("_hits", F.array().cast("array<array<string>>"))
    for rule_batch in batched(sorted(rules), _RULES_PER_STEP):
        hits = F.expr(
            f"concat(_earlier_hits, array_compact(array({', '.join(map(build_match_expr, rule_batch))})))"
        )
        df = with_column_no_pushdown(
            df.withColumnRenamed("_hits", "_earlier_hits"), "_hits", hits
        ).drop("_earlier_hits")
    return df.selectExpr(
        "* EXCEPT (_hits)",
        "transform(_hits, hit -> hit[0]) AS matched_markers",
        "CAST(size(_hits) AS BIGINT) AS markers_matched",
        "if(size(_hits) > 0, array_join(transform(_hits, hit -> hit[0]), ','), NULL) AS matched_marker_ids",
        f"left(trim(array_min(transform(_hits, hit -> hit[1]))), {MAX_EXCERPT_LENGTH}) AS matched_text",
    )
