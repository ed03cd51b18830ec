"""Split documents into size-limited pages without a sequential scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.operators.ranking import with_running_total
from changescope.sources.scratch import materialize


def paginate(paragraphs_df: DataFrame, max_bytes: int) -> DataFrame:
    """Add ``page_no``, ``page_bytes`` and ``place_on_page`` to ``(week_label, paragraph_no, paragraph)`` rows.

    A page consists of paragraphs separated by blank lines, plus a trailing newline. Its UTF-8 size is at most
    ``max_bytes`` unless it holds a single paragraph. A document within the limit stays on one page. Longer documents
    are split into buckets of three quarters of ``max_bytes``, and each paragraph is assigned to the bucket it starts
    in. A paragraph that overflows the remaining quarter gets its own page. Page assignment therefore depends only on
    a paragraph's byte offsets.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    # Sizes include two newlines per paragraph, but the last paragraph on a page has only one, so allow an extra byte.
    capacity = max_bytes + 1
    bucket_bytes = max_bytes - max_bytes // 4
    sized_df = materialize(
        paragraphs_df.withColumn("size", F.octet_length("paragraph") + 2),
        "sized_paragraphs",
    )
    slot_expr = f"2 * ((end - size) div {bucket_bytes}) + if((end - size) % {bucket_bytes} + size > {capacity}, 1, 0)"
    slotted_df = with_running_total(
        sized_df, "week_label", "paragraph_no", "size", "end", "total"
    ).selectExpr(*sized_df.columns, f"if(total <= {capacity}, 0, {slot_expr}) AS slot")
    slotted_df = materialize(slotted_df, "slotted_paragraphs")
    pages_df = slotted_df.groupBy("week_label", "slot").agg(
        F.expr("sum(size) - 1 AS page_bytes"),
        F.expr("min(paragraph_no) AS opening"),
        F.expr("1 AS pages"),
    )
    pages_df = with_running_total(
        pages_df, "week_label", "slot", "pages", "page_no", "page_count"
    )
    return slotted_df.join(pages_df, ["week_label", "slot"]).selectExpr(
        *paragraphs_df.columns,
        "page_no",
        "page_bytes",
        "paragraph_no - opening + 1 AS place_on_page",
    )
