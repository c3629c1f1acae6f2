"""Cluster similar sets into connected components with as few pairwise comparisons as possible.

Only the components matter, not every edge within them. Pairs that are already connected are skipped, so a
component of a million near duplicates costs only a few comparisons per member.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    bit_count,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    min_by,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from tillbeat.operators.components import component_labels
from tillbeat.operators.ranking import limit_per_group
from tillbeat.operators.skew import Crowding, skew_join
from tillbeat.sources.scratch import WorkingTables

INITIAL_ATTEMPTS = 2
PARITY_WORDS = 8

_PAIR_COLUMNS = ["node", "other"]


class ConnectedComponents:
    """Connected components of ``sets`` (``node``, ``size``, ``shingles``), based on the edges verified so far.

    Two sets share an edge if their Jaccard similarity is at least ``min_percent``.
    """

    def __init__(self, sets: DataFrame, min_percent: int, scratch: WorkingTables):
        self._sets = sets
        self._percent = min_percent
        self._work = scratch
        self._links: list[DataFrame] = []
        self.labels = sets.selectExpr("node", "node AS component").limit(0)

    def labelled(
        self, df: DataFrame, node_col: str = "node", group_col: str = "group"
    ) -> DataFrame:
        """Add each node's current component as ``group_col``. ``df`` must not be skewed on ``node_col``."""
        labels = self.labels.toDF(node_col, group_col)
        return (
            df.drop(group_col)
            .join(labels, node_col, "left")
            .withColumn(group_col, coalesce(group_col, node_col))
        )

    def settle_candidates(self, candidates: DataFrame) -> None:
        """Connect all pairs in ``candidates`` (``node``, ``other``, ``closeness``) that meet the similarity threshold.

        Each component verifies its closest candidates first, and four times as many in each later pass. The first
        pass connects most groups of near duplicates, so their remaining candidates can be skipped.
        """
        pending = candidates.withColumns(
            {"group": col("node"), "other_group": col("other")}
        )
        pairs_per_group = INITIAL_ATTEMPTS
        max_pending = INITIAL_ATTEMPTS * self._sets.count()
        while pending.count() > max_pending:
            by_endpoint = pending.withColumn(
                "asker", explode(array("group", "other_group"))
            )
            group_candidates = by_endpoint.select(
                "asker", "closeness", struct(*_PAIR_COLUMNS).alias("pair")
            )
            closest = limit_per_group(
                group_candidates, ["asker"], "closeness", pairs_per_group, "pair"
            )
            checked = self._work.store(closest.select("pair.*").distinct())
            self._merge(self._confirmed(checked, self._sets))
            unchecked = self.labelled(
                self.labelled(pending.join(checked, _PAIR_COLUMNS, "left_anti")),
                "other",
                "other_group",
            )
            previous = pending
            pending = self._work.store(unchecked.filter("group != other_group"))
            self._work.discard(previous, checked)
            pairs_per_group *= 4
        self._merge(self._confirmed(pending, self._sets))

    def settle_among(self, nodes: DataFrame) -> None:
        """Connect all similar sets among ``nodes`` with an exact similarity join that needs no candidate pairs.

        Uses prefix filtering with positional bounds (Xiao et al., "Efficient similarity joins for near duplicate
        detection", 2008), across components only. Each set is joined to one summary per shingle and component, and is
        compared with that component's individual members only if it doesn't match the summary's smallest set.
        """
        sets = self._work.store(
            self._sets.join(self.labelled(nodes), "node"), bulky=True
        )
        entries = self._work.store(self._prefix_entries(sets), bulky=True)
        renames = {
            name: f"other_{name}"
            for name in ("group", "size", "largest_partner", "parity")
        }
        index_entries = entries.filter("size <= largest_partner").withColumnsRenamed(
            {"node": "other", **renames}
        )
        summaries = index_entries.groupBy("shingle", "other_group").agg(
            min_by("other", struct("other_size", "other")).alias("other"),
            F.min("other_size").alias("other_size"),
            F.max("other_largest_partner").alias("other_largest_partner"),
            when(count("*") == 1, any_value("other_parity")).alias("other_parity"),
        )
        is_candidate = self._may_be_linked()
        summary_matches = self._work.store(
            skew_join(entries, summaries, ["shingle"]).filter(is_candidate)
        )
        if summary_matches.isEmpty():
            return
        ordered_pair = least(*_PAIR_COLUMNS).alias("node"), greatest(
            *_PAIR_COLUMNS
        ).alias("other")
        checked = self._work.store(summary_matches.select(*ordered_pair).distinct())
        edges = self._confirmed(checked, sets)

        symmetric_edges = edges.union(edges.select("other", "node"))
        connected = summary_matches.join(
            symmetric_edges, _PAIR_COLUMNS, "left_semi"
        ).select("node", "other_group")
        unconnected = summary_matches.join(
            connected, connected.columns, "left_anti"
        ).select(*entries.columns, "other_group")
        member_matches = skew_join(
            index_entries, unconnected, ["shingle", "other_group"]
        ).filter(is_candidate)
        self._merge(
            edges.union(
                self._confirmed(
                    self._work.store(
                        member_matches.select(*ordered_pair).subtract(checked)
                    ),
                    sets,
                )
            )
        )

    def _may_be_linked(self) -> Column:
        """Return whether an entry and a smaller entry, or a summary of smaller entries, pass all pruning filters.

        Each shingle flips one bit of its set's ``parity``, so the Hamming distance is a lower bound on differing shingles.
        """
        hamming_distance = sum(
            bit_count(
                col("parity.bits")[word].bitwiseXOR(col("other_parity.bits")[word])
            )
            for word in range(PARITY_WORDS)
        )
        max_overlap = (
            col("parity.shingles") + col("other_parity.shingles") - hamming_distance
        ) / 2
        sizes_compatible = expr(
            "other_size <= least(size, largest_partner) AND size <= other_largest_partner"
        )
        return (
            expr("group != other_group")
            & sizes_compatible
            & (isnull("other_parity") | self._suffices(max_overlap))
        )

    def _suffices(self, overlap: Column) -> Column:
        """Return whether sets of ``size`` and ``other_size`` sharing ``overlap`` shingles meet the Jaccard threshold."""
        return (100 + self._percent) * overlap >= self._percent * (
            col("size") + col("other_size")
        )

    def _prefix_entries(self, sets: DataFrame) -> DataFrame:
        """Return each set's prefix: shingles that could be the rarest it shares with a match in another component.

        The intersection is then limited to that shingle and the more frequent ones, which bounds the size of a match
        (``largest_partner``). Shingles from boilerplate shared by many documents are too frequent to be in the prefix.
        """
        postings = sets.select(
            "node", "group", "size", explode("shingles").alias("shingle")
        )
        spans_groups = expr("min(group) < max(group) AS bridges")
        frequencies = postings.groupBy("shingle").agg(
            count("*").alias("holders"), spans_groups
        )
        cross_group_shingles = self._work.store(
            frequencies.filter("bridges").drop("bridges"), bulky=True
        )
        by_set = skew_join(postings, cross_group_shingles, ["shingle"]).groupBy(
            "node", "group", "size"
        )
        word_index = pmod(shiftright("shingle", 6), PARITY_WORDS)
        bit_mask = expr("shiftleft(1L, int(shingle & 63))")
        parity_words = [
            bit_xor(when(word_index == word, bit_mask).otherwise(0))
            for word in range(PARITY_WORDS)
        ]
        ranked = by_set.agg(
            sort_array(collect_list(struct("holders", "shingle")), asc=False).alias(
                "ranked"
            ),
            struct(
                count("*").alias("shingles"), array(parity_words).alias("bits")
            ).alias("parity"),
        )
        entries = ranked.select(
            "*", posexplode("ranked.shingle").alias("commoner", "shingle")
        ).drop("ranked")
        max_overlap = col("commoner").cast("bigint") + 1
        min_percent = self._percent
        max_match_size = floor(max_overlap * (100 + min_percent) / min_percent) - col(
            "size"
        )
        prefix_entries = entries.filter(100 * max_overlap >= min_percent * col("size"))
        return prefix_entries.withColumn("largest_partner", max_match_size).drop(
            "commoner"
        )

    def _confirmed(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Filter the materialized ``pairs`` to those whose full ``sets`` meet the Jaccard threshold."""
        pairs = pairs.select(*_PAIR_COLUMNS)
        sets = sets.select("node", "size", "shingles")
        node_skew = Crowding.measure(
            pairs.select(explode(array(*_PAIR_COLUMNS)).alias("node")), ["node"]
        )
        if not node_skew.row_count:
            return pairs.limit(0)
        # Use the same join key name for both endpoints so that both joins reuse one shuffle of the sets.
        with_other_set = node_skew.join(pairs, sets, ["node"]).toDF(
            "other", "node", "other_size", "other_shingles"
        )
        is_similar = self._suffices(
            size(array_intersect("shingles", "other_shingles")).cast("bigint")
        )
        return self._work.store(
            node_skew.join(with_other_set, sets, ["node"])
            .filter(is_similar)
            .select(*_PAIR_COLUMNS),
            bulky=True,
        )

    def _merge(self, edges: DataFrame) -> None:
        if edges.isEmpty():
            return
        self._links.append(edges)
        with WorkingTables(self._work.max_tasks) as scratch:
            labels = self._work.store(
                component_labels(reduce(DataFrame.union, self._links), scratch)
            )
        self._work.discard(self.labels)
        self.labels = labels
