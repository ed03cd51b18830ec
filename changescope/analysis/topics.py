"""Topic frequency and adoption trends across watched repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.functions.dates import month_start, week_start
from changescope.functions.text import distinct_items
from changescope.operators.timeseries import with_deltas, with_previous
from changescope.vocabulary import DATE_COL, REPO_ID_COL


def topic_trends(repo_days: DataFrame) -> DataFrame:
    """Aggregate repository counts, adoptions, drops and stars gained per week and topic."""
    topic_sets = repo_days.withColumn(
        "topic_set", F.sort_array(distinct_items("topic_list"))
    )
    transitions = with_previous(
        with_deltas(topic_sets, REPO_ID_COL, DATE_COL, "stars"),
        REPO_ID_COL,
        DATE_COL,
        ["topic_set"],
    )
    # Topics rarely change within a week, so pre-aggregate the daily rows before exploding the arrays.
    weekly_transitions = transitions.groupBy(
        REPO_ID_COL,
        week_start(DATE_COL).alias("week_start"),
        "topic_set",
        F.expr("nvl(previous_topic_set, topic_set) AS before"),
    ).agg(F.expr("count(*) AS days"), F.expr("nvl(sum(stars_delta_day), 0) AS gained"))
    topic_diff_expr = """inline(concat(
        transform(array_intersect(topic_set, before), topic -> named_struct('topic', topic, 'step', 0)),
        transform(array_except(topic_set, before), topic -> named_struct('topic', topic, 'step', 1)),
        transform(array_except(before, topic_set), topic -> named_struct('topic', topic, 'step', -1))))"""
    return (
        weekly_transitions.selectExpr(
            REPO_ID_COL, "week_start", "days", "gained", topic_diff_expr
        )
        .groupBy("week_start", "topic")
        .agg(
            F.expr(f"count(DISTINCT if(step >= 0, {REPO_ID_COL}, NULL)) AS repos"),
            F.expr("sum(if(step > 0, days, 0)) AS adoptions"),
            F.expr("sum(if(step < 0, days, 0)) AS drops"),
            F.expr("sum(if(step >= 0, gained, 0)) AS stars_gained"),
        )
    )


def find_frequent_topics(log: DataFrame, min_percent: float = 2) -> DataFrame:
    """Return topics that appear in at least ``min_percent`` of a month's observations, with their ``topic_count``.

    Map-side aggregation means only partial counts are shuffled, so exact counting scales to large inputs.
    """
    observations = log.select(month_start(DATE_COL).alias("month_start"), "topics")
    # Small enough to broadcast: one row per calendar month.
    monthly_totals = F.broadcast(
        observations.groupBy("month_start").agg(F.expr("count(*) AS observations"))
    )
    return (
        observations.select(
            "month_start", F.explode(distinct_items("topics")).alias("topic")
        )
        .groupBy("month_start", "topic")
        .agg(F.expr("count(*) AS topic_count"))
        .join(monthly_totals, "month_start")
        .filter(F.col("topic_count") * 100 >= F.col("observations") * min_percent)
        .select("month_start", "topic", "observations", "topic_count")
    )
