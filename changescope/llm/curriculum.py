"""Mix data sources using weights that change over the course of training, with DataFrame functions only.

A schedule defines each source's weight at a few knots of training progress, which runs from 0 to 1. The weights at
each knot are normalized to shares, which are linearly interpolated between knots. The integral of a source's share is
its cumulative demand for words. Each source's documents are randomly ordered and concatenated, epoch by epoch, and each
draw (one use of a document) is scheduled where the demand reaches its midpoint. Sorting all draws by that progress
value gives the training order.

Planning shuffles only ids and sizes, and no single task sorts or sums an entire source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changescope.llm.frames import left_join_results, document_key
from changescope.operators.ranking import number_rows, with_running_total
from changescope.operators.skew import salted_join
from changescope.sources.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_DRAWS_PER_TASK = 4096


@dataclass(frozen=True)
class MixSettings:
    """Settings for the training budget and document sampling.

    Attributes:
        knots: The training progress at which each of a source's weights applies. Repeat a knot for a step change.
        budget_share: The training budget in words, as a multiple of the corpus word count.
        max_epochs: The maximum number of uses per document. A source's shortfall is redistributed to the others by weight.
        seed: The random seed for the document order in each epoch.
    """

    knots: Sequence[float] = (0.0, 1.0)
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if list(self.knots) != sorted(self.knots) or (
            *self.knots[:1],
            *self.knots[-1:],
        ) != (0, 1):
            raise ValueError("knots must rise from 0 to 1")
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "budget_share must not be negative, and max_epochs must be at least 1"
            )


def _deterministic_sum(expr: str, scale: int) -> Column:
    """Sum doubles as decimals so that the result does not depend on the aggregation order."""
    return F.expr(f"double(nvl(sum(CAST({expr} AS DECIMAL(38, {scale}))), 0))")


def _with_demand(sources: DataFrame, knots: Sequence[float]) -> DataFrame:
    """Add the ``shares`` and cumulative ``demand`` at each knot, and the total demand as ``weight``."""
    weights = [f"greatest(nanvl(get(weights, {i}), 0D), 0D)" for i in range(len(knots))]
    totals = sources.agg(
        *(_deterministic_sum(weight, 12) for weight in weights)
    ).first()
    shares = [F.expr(weight) / (total or 1.0) for weight, total in zip(weights, totals)]
    demand = [F.lit(0.0)]
    for i, (start, end) in enumerate(pairwise(knots)):
        demand.append(
            demand[-1]
            + (F.col("shares")[i] + F.col("shares")[i + 1]) * ((end - start) / 2)
        )
    return sources.withColumn("shares", F.array(shares)).withColumns(
        {"demand": F.array(demand), "weight": demand[-1]}
    )


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its capacity."""
    capacity = F.col("source_size") * settings.max_epochs
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = (F.col("weight") > 0) & (
            F.col("weight") * words_per_weight >= capacity
        )
        total_words, n_capped, capped_words, uncapped_weight = (
            sources.withColumn("is_full", is_capped)
            .agg(
                F.sum("source_size"),
                F.count_if("is_full"),
                F.sum(F.when(F.col("is_full"), capacity).otherwise(0)),
                _deterministic_sum("if(is_full, 0, weight)", 30),
            )
            .first()
        )
        if n_capped == prev_n_capped:
            break
        new_rate = (
            (settings.budget_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else inf
        )
        words_per_weight = max(new_rate, words_per_weight)
        prev_n_capped = n_capped
    target = F.when(
        F.col("weight") > 0, F.least(F.col("weight") * words_per_weight, capacity)
    ).otherwise(0.0)
    return sources.withColumns(
        {"target": target, "quota": F.round(target).cast("long")}
    )


def _with_cumulative_offsets(
    df: DataFrame, group_col: str, order_cols: Sequence[str], length_col: str
) -> DataFrame:
    """Add each row's one-based ``position`` and start ``offset`` within its group."""
    numbered = materialize(
        number_rows(df, order_cols, "position", within=[group_col]), "positions"
    )
    running_totals = with_running_total(
        numbered, group_col, "position", length_col, "offset", "total", _DRAWS_PER_TASK
    )
    return running_totals.withColumn(
        "offset", F.col("offset") - F.col(length_col)
    ).drop("total")


def _with_progress(draws: DataFrame, knots: Sequence[float]) -> DataFrame:
    """Add ``progress`` by inverting the piecewise quadratic demand function at the midpoint of each draw."""
    return (
        draws.withColumn("knots", F.lit([float(knot) for knot in knots]))
        .withColumn("due", F.expr("(offset + taken / 2) / quota * weight"))
        .withColumn("k", F.expr("size(filter(demand, so_far -> so_far < due)) - 1"))
        .selectExpr(
            "*",
            "due - demand[k] AS rest",
            "(shares[k + 1] - shares[k]) / (knots[k + 1] - knots[k]) AS slope",
        )
        .withColumn(
            "share",
            F.expr("sqrt(greatest(shares[k] * shares[k] + 2 * slope * rest, 0D))"),
        )
        .withColumn("progress", F.expr("knots[k] + 2 * rest / (shares[k] + share)"))
    )


def _build_draws(
    sizes: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return one row per use of a document, numbered in training order."""
    active_sources = sources.filter("quota > 0")
    epochs = active_sources.selectExpr(
        "source", "int((quota - 1) div source_size) AS last_epoch"
    )
    doc_epochs = (
        salted_join(sizes.filter("size > 0"), epochs, ["source"], "doc", "inner")
        .selectExpr(
            "doc", "source", "size", "explode(sequence(0, last_epoch)) AS epoch"
        )
        .withColumn("lot", F.xxhash64(F.lit(settings.seed), "epoch", "doc"))
    )
    with_offsets = _with_cumulative_offsets(
        doc_epochs, "source", ["epoch", "lot", "doc"], "size"
    )
    within_quota = salted_join(
        with_offsets, active_sources, ["source"], "position", "inner"
    ).filter("offset < quota")
    scheduled = _with_progress(
        within_quota.withColumn("taken", F.expr("least(size, quota - offset)")),
        settings.knots,
    )
    scheduled = materialize(
        scheduled.selectExpr("doc", "epoch", "taken", "progress", "0 AS run"),
        "timed-draws",
    )
    return _with_cumulative_offsets(
        scheduled, "run", ["progress", "doc", "epoch"], "taken"
    ).drop("run")


@dataclass(frozen=True)
class Curriculum:
    """The plan returned by :func:`plan_curriculum`. ``draws`` has one row per use of a document."""

    docs: DataFrame
    key: Column
    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame

    def in_training_order(self) -> DataFrame:
        """Return the documents, once per use, globally sorted by ``position`` so that output files are in order.

        Adds a one-based ``position``, the draw's scheduled ``progress``, its start ``offset`` in words, a zero-based
        ``epoch``, and the number of words ``taken``. Existing columns with these names are replaced.
        """
        return (
            left_join_results(self.docs, self.key, self.draws)
            .filter("position IS NOT NULL")
            .orderBy("position")
        )

    def usage(self) -> DataFrame:
        """Return each document's ``id``, ``size``, ``source_size``, source ``target``, words ``taken`` and ``positions``."""
        doc_usage = self.draws.groupBy("doc").agg(
            F.expr("sum(taken) AS taken"), F.expr("collect_list(position) AS places")
        )
        targets = self.sources.select("source", "source_size", "target")
        return (
            salted_join(self.sizes, targets, ["source"], "doc")
            .join(doc_usage, "doc", "left")
            .selectExpr(
                "doc.id",
                "size",
                "source_size",
                "target",
                "nvl(taken, 0) AS taken",
                "sort_array(nvl(places, array())) AS positions",
            )
        )


def plan_curriculum(
    docs: DataFrame,
    schedule: DataFrame,
    settings: MixSettings = MixSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Curriculum:
    """Select and order documents for training. ``schedule`` has a ``source`` and its ``weights``, one per knot.

    A document's size is its word count, split on ASCII whitespace, with no length limit. Each source meets its target
    to the nearest word: its last draw may be truncated, and all other draws are whole documents. Within a source,
    document usage counts differ by at most one.

    A null source is treated like any other. Sources missing from the schedule and null, empty or blank texts are never
    sampled. Missing, null or negative weights count as 0, and if a source has several schedule rows, the greatest is
    used. Rows with the same id (including null), text and source are treated as one document and share its draws. Ties
    in progress are broken by id. Empty input gives an empty plan. Other columns are ignored.
    """
    source = F.col(source_col).cast("string")
    key = document_key(id_col, text_col).withField("source", source)
    n_words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(_WORD)), F.lit(0)).cast(
        "long"
    )
    sizes = docs.select(
        key.alias("doc"),
        F.struct(source.alias("name")).alias("source"),
        n_words.alias("size"),
    )
    sizes = materialize(sizes.distinct(), "sizes")
    weights = schedule.groupBy(F.expr("struct(string(source) AS name) AS source")).agg(
        F.max(F.col("weights").cast("array<double>")).alias("weights")
    )
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "source", "left")
    )
    sources = _with_targets(
        _with_demand(materialize(sources, "source-sizes"), settings.knots), settings
    )
    sources = materialize(sources, "source-targets")
    return Curriculum(
        docs,
        key,
        sizes,
        sources,
        materialize(_build_draws(sizes, sources, settings), "draws"),
    )


def ramp_from_uniform(weights: DataFrame) -> DataFrame:
    """Build a linear schedule over knots 0 and 1 in which each ``source`` averages its given ``weight``.

    The schedule starts as close to uniform as possible without any weight ending below 0. ``weights`` is read twice.
    """
    total, count, min_weight = weights.agg(
        _deterministic_sum("weight", 12), F.count("weight"), F.min("weight")
    ).first()
    mean = total / (count or 1)
    min_weight = float(min_weight or 0)
    delta = (mean - F.col("weight")) * (
        min_weight / (mean - min_weight) if mean > 2 * min_weight else 1.0
    )
    return weights.select(
        "source",
        F.array(F.col("weight") + delta, F.col("weight") - delta).alias("weights"),
    )
