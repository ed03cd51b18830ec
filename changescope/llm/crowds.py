"""Exact similarity search for sets whose MinHash buckets are too large for pairwise comparison.

Oversized buckets come from large near-duplicate clusters, where almost every pair matches and a few edges are enough,
and from passages shared by many documents, where almost no pair matches. Prefix filtering (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008) separates the two cases: with shingles ordered from rare to
common, two similar sets must share a prefix shingle. Sets that share only a passage have unique shingles in their
prefixes and are pruned. Each remaining set is first compared with one representative set, the ``leader``. While an
exhaustive search across connected components is still expensive, each component is compared with a few likely
matches, which merges a cluster of loosely similar texts in a few rounds. Only the components that remain disconnected
are searched exhaustively.

Lookup tables are materialized before joining so that adaptive query execution can split partitions skewed by a
frequent shingle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.operators.sieve import apply_bloom_filter, bloom_filter_join
from changescope.sources.scratch import materialize

# Each shingle flips one of 512 bits, so the Hamming distance between two parity bitmaps is a lower bound on the number
# of shingles in which the sets differ.
_PARITY_WORDS = 8
_TRIES_PER_COMPONENT = 4
_HOLDERS_PER_LANE = 1024


def _parity_expr(word: int) -> str:
    return (
        f"aggregate(shared, 0L, (bits, x) -> if(pmod(shiftright(x, 6), {_PARITY_WORDS}) = {word}, "
        "bits ^ shiftleft(1L, CAST(x & 63 AS INT)), bits))"
    )


class CandidatePairGenerator:
    """Generates pairs ``(a, b)`` from ``sets`` of ``(node, size, shingles)`` that may reach ``min_percent`` similarity."""

    def __init__(self, sets: DataFrame, min_percent: int):
        self._percent = min_percent
        exploded = sets.selectExpr("node", "size", "explode(shingles) AS shingle")
        shingle_counts = materialize(
            exploded.groupBy("shingle").count().filter("count > 1"), "shared-shingles"
        )
        profiles = (
            apply_bloom_filter(exploded, shingle_counts, ["shingle"])
            .join(shingle_counts, "shingle")
            # Each partition has few shingles of any one set, so partial aggregation before the shuffle would not help.
            .repartition("node")
            .groupBy("node", "size")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(count, shingle))).shingle AS shared"
                )
            )
            .withColumn(
                "prefix_length",
                F.expr(f"size(shared) - (size * {min_percent} + 99) div 100 + 1"),
            )
            .filter("prefix_length > 0")
            .selectExpr(
                "node",
                "size",
                "size - size(shared) AS own",
                f"array({', '.join(map(_parity_expr, range(_PARITY_WORDS)))}) AS parity",
                "slice(shared, 1, CAST(prefix_length AS INT)) AS prefix",
            )
        )
        self._profiles = materialize(profiles, "prefixes")
        # The smaller set of a similar pair has reach >= size at their first common shingle.
        leader_filter = "FILTER (WHERE reach >= size)"
        leaders = (
            self._entries(self._profiles)
            .groupBy("shingle")
            .agg(
                F.expr(
                    f"max(struct(reach - size AS slack, node, size, reach)) {leader_filter} AS leader"
                ),
                F.expr(f"min(size) {leader_filter} AS min_size"),
                F.expr(f"max(reach) {leader_filter} AS max_reach"),
                F.expr("count(*) AS holders"),
            )
        )
        self._leaders = materialize(
            leaders.filter("leader IS NOT NULL"), "prefix-leaders"
        )

    def _entries(self, profiles: DataFrame) -> DataFrame:
        """Return one row per prefix shingle. ``reach`` is the maximum size of a match whose first shared shingle it is."""
        reach_expr = f"((size - own - position) * {100 + self._percent}) div {self._percent} - size"
        entries = profiles.selectExpr("*", "posexplode(prefix) AS (position, shingle)")
        return entries.withColumn("reach", F.expr(reach_expr)).drop(
            "prefix", "position"
        )

    def likely_pairs(self) -> DataFrame:
        """Pair each set with at most one leader, choosing the leader that overlaps most with other sets."""
        return (
            self._entries(self._profiles)
            .join(self._leaders, "shingle")
            .filter(
                "node != leader.node AND size <= leader.reach AND leader.size <= reach"
            )
            .groupBy(F.col("node").alias("a"))
            .agg(F.expr("max(leader).node AS b"))
        )

    def between(self, components: DataFrame) -> CrossComponentPairs:
        """Return the candidates left to search, given the connected ``components`` as ``(node, root)`` rows."""
        with_roots = self._profiles.join(components, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        leader_roots = (
            self._leaders.withColumn("node", F.col("leader.node"))
            .join(components, "node", "left")
            .selectExpr(
                "shingle",
                "min_size",
                "max_reach",
                "holders",
                "coalesce(root, node) AS home",
            )
        )
        return CrossComponentPairs(
            self._entries(materialize(with_roots, "rooted-prefixes")),
            leader_roots,
            self._percent,
        )


class CrossComponentPairs:
    """Candidate pairs whose sets belong to different connected components.

    At least one set of each pair is outside ``home``, the component of their shared shingle's leader. Only these
    external sets are compared with the other sets containing the shingle, which avoids comparisons within a component.
    """

    _SET = "struct(node, root, size, own, reach, parity)"
    _DIFFERING = " + ".join(
        [
            "own + a.own",
            *(f"bit_count(parity[{n}] ^ a.parity[{n}])" for n in range(_PARITY_WORDS)),
        ]
    )

    def __init__(self, entries: DataFrame, leader_roots: DataFrame, min_percent: int):
        self._entries, self._homes = entries, leader_roots
        external = entries.join(leader_roots, "shingle").filter(
            "root != home AND min_size <= reach AND size <= max_reach"
        )
        self._strays = materialize(
            external.selectExpr("shingle", "holders", f"{self._SET} AS a"), "strays"
        )
        may_be_similar = f"({self._DIFFERING}) * {100 + min_percent} <= (size + a.size) * {100 - min_percent}"
        self._may_link = f"root != a.root AND {may_be_similar}"

    def is_costly(self) -> bool:
        """Return whether :meth:`all_pairs` would average more than two comparisons per prefix shingle entry."""
        cost_terms = self._strays.select("holders").union(
            self._homes.selectExpr("-2 * holders")
        )
        return bool(cost_terms.agg(F.sum("holders") > 0).first()[0])

    def promising_pairs(self, seed: int) -> DataFrame:
        """Sample a few pairs per component: order each shingle's sets randomly and keep the closest adjacent pairs."""
        cross_component_shingles = materialize(
            self._strays.select("shingle", "holders").distinct(), "contested-shingles"
        )
        salt = f"pmod(xxhash64({seed}, node), holders div {_HOLDERS_PER_LANE} + 1)"
        previous_set = f"lag({self._SET}) OVER (PARTITION BY shingle, {salt} ORDER BY xxhash64({seed}, shingle, node))"
        return (
            bloom_filter_join(self._entries, cross_component_shingles, ["shingle"])
            .withColumn("a", F.expr(previous_set))
            .filter(self._may_link)
            .groupBy(
                "root",
                F.expr(f"pmod(xxhash64({seed}, node, a.node), {_TRIES_PER_COMPONENT})"),
            )
            .agg(
                F.expr(
                    f"min(struct(({self._DIFFERING}) / (size + a.size), node, a.node AS other)) AS best"
                )
            )
            .selectExpr(
                "least(best.node, best.other) AS a",
                "greatest(best.node, best.other) AS b",
            )
            .distinct()
        )

    def all_pairs(self) -> DataFrame:
        return (
            bloom_filter_join(self._entries, self._strays, ["shingle"])
            .filter(f"size <= a.reach AND a.size <= reach AND {self._may_link}")
            .selectExpr("least(node, a.node) AS a", "greatest(node, a.node) AS b")
            .distinct()
        )
